"""Sales reports over the sales lines and the star.

Every report is a grouped aggregate whose map-side partial aggregation
collapses hot keys before the shuffle; joins to the calendar and the source
table use dimensions whose size is fixed by their definition (a bounded date
range, two source rows), so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import line_amount
from starloom.operators.keys import grouped_rank
from starloom.plans.star import dim_date, dim_source_system

FLAGSHIP_CALENDAR = ("1995-01-01", "2030-12-31")


def revenue_by_source_quarter(
    spark: SparkSession, lines: DataFrame, calendar: tuple[str, str] = FLAGSHIP_CALENDAR
) -> DataFrame:
    """Units and revenue per source system, year and quarter.

    Lines join the calendar on their date key (lines with no date, or a
    date outside the calendar, drop) and the source-system dimension.
    """
    cal = F.broadcast(dim_date(spark, *calendar).select("datekey", "year", "quarter"))
    sources = F.broadcast(dim_source_system(spark).select("sourcesystemkey", "source_system_name"))
    return (
        lines.select("datekey", "sourcesystemkey", "salesquantity", "totalamount")
        .join(cal, "datekey")
        .join(sources, "sourcesystemkey")
        .groupBy("source_system_name", "year", "quarter")
        .agg(
            F.sum("salesquantity").cast("bigint").alias("total_quantity"),
            F.sum("totalamount").cast("decimal(38,4)").alias("total_amount"),
        )
    )


def _month_index(year, month):
    return year * F.lit(12) + month - F.lit(1)


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per source and calendar month of the sale."""
    dated = lines.where(F.col("sale_ts").isNotNull())
    return dated.groupBy(
        "sourcesystemkey",
        F.year("sale_ts").cast("int").alias("year"),
        F.month("sale_ts").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("salesquantity").cast("bigint").alias("quantity"),
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )


def running_revenue_by_month(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with its running total per source.

    The window holds one row per source and month, so its groups are bounded
    by the calendar span, not by the number of sales.
    """
    w = (
        Window.partitionBy("sourcesystemkey")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "sourcesystemkey", "year", "month", "revenue",
        F.sum("revenue").over(w).cast("decimal(38,4)").alias("running_revenue"),
    )


def _growth(current, previous):
    return F.when(
        current.isNotNull() & previous.isNotNull() & (previous != 0),
        (current - previous).cast("double") / previous.cast("double"),
    )


def _previous_revenue(period: str) -> Column:
    """Revenue of the row before, if its ``period`` is the one just before; else NULL."""
    by_period = Window.partitionBy("sourcesystemkey").orderBy(period)
    adjacent = F.lag(period).over(by_period) == F.col(period) - 1
    return F.when(adjacent, F.lag("revenue").over(by_period)).cast("decimal(38,4)")


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Revenue change against the immediately preceding calendar month."""
    numbered = monthly.withColumn("_m", _month_index(F.col("year"), F.col("month")))
    return numbered.withColumn("previous_revenue", _previous_revenue("_m")).select(
        "sourcesystemkey", "year", "month", "revenue", "previous_revenue",
        _growth(F.col("revenue"), F.col("previous_revenue")).alias("growth"),
    )


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Yearly revenue and its change against the previous year."""
    yearly = monthly.groupBy("sourcesystemkey", "year").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    return yearly.withColumn("previous_revenue", _previous_revenue("year")).select(
        "sourcesystemkey", "year", "revenue", "previous_revenue",
        _growth(F.col("revenue"), F.col("previous_revenue")).alias("growth"),
    )


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines and revenue per source and ISO weekday of dated sales."""
    dated = lines.where(F.col("datekey").isNotNull())
    return dated.groupBy(
        "sourcesystemkey", (F.weekday("sale_ts") + 1).cast("int").alias("dayofweek")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )


def top_by_revenue(
    per_entity: DataFrame, entity: str, k: int = 10, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The ``k`` entities with the highest revenue per source, ties by id.

    ``row_number() <= k`` over a per-source window is planned with a
    partial per-partition group limit before the shuffle, so each source
    ships at most ``k`` rows per map partition instead of every entity.
    """
    w = Window.partitionBy("sourcesystemkey").orderBy(F.col("revenue").desc(), F.col(entity).asc())
    ranked = per_entity.where(F.col("revenue").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "sourcesystemkey", F.col("rank").cast("int"), entity,
        F.col("revenue").cast("decimal(38,4)"), *extra,
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per source."""
    per_product = lines.groupBy("sourcesystemkey", "product_id").agg(F.sum("totalamount").alias("revenue"))
    return top_by_revenue(per_product, "product_id", k)


def top_customers_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue per source, with their orders."""
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("sourcesystemkey", "customer_id")
        .agg(
            F.sum("totalamount").alias("revenue"),
            F.countDistinct("header_id").alias("orders"),
        )
    )
    return top_by_revenue(per_customer, "customer_id", k, ("orders",))


def sales_by_employee_year(lines_with_employee: DataFrame) -> DataFrame:
    """Lines and revenue per credited employee and year of the sale."""
    kept = lines_with_employee.where(F.col("employee_id").isNotNull() & F.col("sale_ts").isNotNull())
    return kept.groupBy("employee_id", F.year("sale_ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )


def sales_by_customer_country(fact: DataFrame, dimcustomer: DataFrame) -> DataFrame:
    """Fact revenue per source and customer country (NULL: unknown customer)."""
    countries = dimcustomer.select(F.col("customerkey").alias("_ck"), "country")
    joined = fact.join(countries, fact["customerkey"] == countries["_ck"], "left")
    return joined.groupBy("sourcesystemkey", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )


def revenue_by_billing_country(music_pairs: DataFrame) -> DataFrame:
    """Music revenue and invoices per billing country as stored."""
    return music_pairs.groupBy(F.col("billingcountry").alias("billing_country")).agg(
        F.countDistinct("invoiceid").alias("invoices"),
        F.sum(line_amount("quantity", "unitprice")).cast("decimal(38,4)").alias("revenue"),
    )


def revenue_by_code(pairs: DataFrame, items: DataFrame, item_id: str, code: str,
                    lookup: DataFrame, lookup_name: str, key_name: str, name_col: str) -> DataFrame:
    """Revenue per item code (genre or category), unknown codes included.

    ``items`` maps an item id to its code (left join: a missing item gives a
    NULL code); ``lookup`` names the code (left join, broadcast when proven
    small).
    """
    it = items.select(F.col(item_id).alias("_item"), F.col(code).alias(key_name))
    with_code = pairs.join(it, pairs[item_id] == it["_item"], "left")
    names = lookup.select(F.col(code).alias("_code"), F.col(lookup_name).alias(name_col))
    named = with_code.join(names, with_code[key_name] == names["_code"], "left")
    return named.groupBy(key_name, name_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(line_amount("quantity", "unitprice")).cast("decimal(38,4)").alias("revenue"),
    ).select(F.col(key_name).cast("bigint"), name_col, "lines", "quantity", "revenue")


def product_rank_within_genre(music_pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Tracks ranked by revenue inside their genre; ties share a rank.

    The ranking never gathers a genre into one task (see
    :func:`starloom.operators.keys.grouped_rank`).
    """
    per_track = (
        music_pairs.groupBy("trackid")
        .agg(F.sum(line_amount("quantity", "unitprice")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    with_genre = per_track.join(tracks.select("trackid", "genreid"), "trackid")
    ranked = grouped_rank(with_genre, ["genreid"], "revenue", ["trackid"], "rank")
    return ranked.select(
        F.col("genreid").cast("bigint"), F.col("trackid").cast("bigint"),
        F.col("revenue").cast("decimal(38,4)"), F.col("rank").cast("int"),
    )


def net_revenue_with_discount(goods_pairs: DataFrame) -> DataFrame:
    """Goods revenue per year before and after line discounts."""
    dated = goods_pairs.where(F.col("orderdate").isNotNull())
    gross = line_amount("quantity", "unitprice")
    net = gross * (F.lit(1) - F.col("discount").cast("decimal(5,4)"))
    return dated.groupBy(F.year("orderdate").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum(gross), 4).cast("decimal(38,4)").alias("gross"),
        F.round(F.sum(net), 4).cast("decimal(38,4)").alias("net"),
    )


def revenue_rollup_by_period(lines: DataFrame) -> DataFrame:
    """Lines and revenue with subtotals: per source, year and quarter, per
    source and year, per source, and a grand total.

    ``level`` names the grouping (quarter, year, source, total); the rolled-up
    columns are NULL on subtotal rows.  One rollup aggregate with map-side
    partial aggregation, whatever the number of levels.
    """
    dated = lines.where(F.col("sale_ts").isNotNull()).select(
        "sourcesystemkey",
        F.year("sale_ts").cast("int").alias("year"),
        F.quarter("sale_ts").cast("int").alias("quarter"),
        "totalamount",
    )
    gid = F.grouping_id("sourcesystemkey", "year", "quarter")
    rolled = dated.rollup("sourcesystemkey", "year", "quarter").agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, "quarter").when(F.col("_gid") == 1, "year")
        .when(F.col("_gid") == 3, "source").otherwise("total")
    )
    return rolled.select("sourcesystemkey", "year", "quarter", level.alias("level"), "lines", "revenue")
