"""Customer analytics over the sales lines.

A *purchase* is a header (invoice or order) with at least one line.  The
customer id is the source-prefixed natural id exactly as stored; lines with
a NULL customer id are left out.  All per-customer measures are grouped
aggregates; scores that need an order inside a source are computed with the
distributed numbering of :mod:`starloom.operators.keys`, never by gathering
a source's customers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import grouped_positions, ntile_scores


def _known(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def first_last_purchase(lines: DataFrame) -> DataFrame:
    """First and last purchase time and distinct purchases per customer id."""
    return _known(lines).groupBy("customer_id").agg(
        F.min("sale_ts").alias("first_purchase"),
        F.max("sale_ts").alias("last_purchase"),
        F.countDistinct("header_id").alias("purchases"),
    )


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Exact distinct purchasing customers per source and month."""
    dated = _known(lines).where(F.col("sale_ts").isNotNull())
    return dated.groupBy(
        "sourcesystemkey",
        F.year("sale_ts").cast("int").alias("year"),
        F.month("sale_ts").cast("int").alias("month"),
    ).agg(F.countDistinct("customer_id").alias("active_customers"))


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per source and month."""
    dated = _known(lines).where(F.col("sale_ts").isNotNull())
    return dated.groupBy(
        "sourcesystemkey",
        F.year("sale_ts").cast("int").alias("year"),
        F.month("sale_ts").cast("int").alias("month"),
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month buying again k months later."""
    dated = _known(lines).where(F.col("sale_ts").isNotNull())
    months = dated.select(
        "sourcesystemkey", "customer_id",
        (F.year("sale_ts") * 12 + F.month("sale_ts") - 1).alias("_m"),
    ).distinct()
    first = months.groupBy("sourcesystemkey", "customer_id").agg(F.min("_m").alias("_first"))
    sizes = first.groupBy("sourcesystemkey", "_first").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(first, ["sourcesystemkey", "customer_id"])
    counts = active.groupBy("sourcesystemkey", "_first", (F.col("_m") - F.col("_first")).alias("_k")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    joined = counts.join(sizes, ["sourcesystemkey", "_first"])
    cohort = (F.floor(F.col("_first") / 12) * 100 + F.col("_first") % 12 + 1).cast("int")
    return joined.select(
        "sourcesystemkey", cohort.alias("cohort"), F.col("_k").cast("int").alias("months_since"),
        "customers", "cohort_size",
    )


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Customers, repeat customers (two or more purchases) and their share, per source."""
    per_customer = _known(lines).groupBy("sourcesystemkey", "customer_id").agg(
        F.countDistinct("header_id").alias("_p")
    )
    return per_customer.groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_p") >= 2, 1)).alias("repeat_customers"),
    ).withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def lifetime_value(lines: DataFrame) -> DataFrame:
    """Revenue, purchases and active span of every customer."""
    return _known(lines).groupBy("sourcesystemkey", "customer_id").agg(
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
        F.countDistinct("header_id").alias("purchases"),
        F.datediff(F.to_date(F.max("sale_ts")), F.to_date(F.min("sale_ts"))).cast("int").alias("active_days"),
        F.max("sale_ts").alias("last_purchase"),
    )


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Revenue, purchases and active days per customer id."""
    return lifetime_value(lines).select("customer_id", "revenue", "purchases", "active_days")


def rfm_segments(lines: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``buckets`` within a source.

    Customers with a parsed purchase date and non-NULL revenue are scored.
    Recency is days from the customer's last purchase to the source's latest
    purchase.  Each measure is ordered (recency descending, the others
    ascending, ties by customer id) and split into ``buckets`` groups whose
    sizes differ by at most one, larger groups first; higher is better.
    """
    clv = lifetime_value(lines).where(F.col("last_purchase").isNotNull() & F.col("revenue").isNotNull())
    latest = (
        _known(lines).where(F.col("sale_ts").isNotNull())
        .groupBy("sourcesystemkey").agg(F.max("sale_ts").alias("_latest"))
    )
    base = clv.join(F.broadcast(latest), "sourcesystemkey").select(
        "sourcesystemkey", "customer_id",
        F.datediff(F.to_date("_latest"), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        F.col("purchases").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    scored = base
    for measure, score, direction in (
        ("recency_days", "r_score", F.col("recency_days").desc()),
        ("frequency", "f_score", F.col("frequency").asc()),
        ("monetary", "m_score", F.col("monetary").asc()),
    ):
        positioned = grouped_positions(scored, ["sourcesystemkey"], [direction, "customer_id"], "_pos")
        scored = positioned.select(
            *[positioned[c] for c in scored.columns],
            ntile_scores(F.col("_pos"), F.col("group_size"), buckets).alias(score),
        )
    return scored.select(
        "sourcesystemkey", "customer_id", "recency_days", "frequency",
        F.col("monetary").cast("decimal(38,4)"), "r_score", "f_score", "m_score",
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """One row per basket: lines, value and date of an invoice or order."""
    return lines.groupBy("sourcesystemkey", "header_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("totalamount").alias("value"),
        F.max("sale_ts").alias("sale_ts"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of baskets per source and line count."""
    return basket_sizes(lines).groupBy("sourcesystemkey", "line_count").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def average_order_value(lines: DataFrame) -> DataFrame:
    """Dated baskets with a value: count, mean value and mean lines per source and year."""
    baskets = basket_sizes(lines).where(F.col("sale_ts").isNotNull() & F.col("value").isNotNull())
    return baskets.groupBy("sourcesystemkey", F.year("sale_ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.avg(F.col("line_count").cast("double")).alias("avg_lines"),
    )


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per source.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most 1/``accuracy`` of the baskets.
    """
    baskets = basket_sizes(lines).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return baskets.groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).alias("baskets"), q.alias("_q")
    ).select(
        "sourcesystemkey", "baskets",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def support_rep_customer_load(customers: DataFrame, employees: DataFrame, invoices: DataFrame,
                              invoice_lines: DataFrame) -> DataFrame:
    """Customers and revenue handled by each support rep (NULL is a group)."""
    from starloom.functions.keys import line_amount

    per_invoice = invoice_lines.groupBy("invoiceid").agg(
        F.sum(line_amount("quantity", "unitprice")).alias("_amount")
    )
    per_customer = (
        invoices.select("invoiceid", "customerid").join(per_invoice, "invoiceid")
        .groupBy("customerid").agg(F.sum("_amount").alias("_revenue"))
    )
    reps = employees.select(F.col("employeeid").alias("_rep")).distinct().withColumn("_known", F.lit(True))
    cust = customers.select("customerid", "supportrepid").join(per_customer, "customerid", "left")
    per_rep = cust.groupBy("supportrepid").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_revenue").cast("decimal(38,4)").alias("revenue"),
    )
    joined = per_rep.join(reps, per_rep["supportrepid"] == reps["_rep"], "left")
    return joined.select(
        F.col("supportrepid").cast("bigint").alias("support_rep_id"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("rep_known"),
        "customers", "revenue",
    )


def month_snapshots(lines: DataFrame, last_month: str = "2026-12") -> DataFrame:
    """Every customer's months from its first purchase to ``last_month``, quiet ones included.

    Sales without a date or after ``last_month`` are left out.  ``quiet_months``
    counts the months since the last one with a purchase.  Each month with a
    purchase is repeated until the next one, so the running total only needs a
    customer's active months, of which there are no more than the calendar has.
    """
    end = F.to_date(F.lit(f"{last_month}-01"))
    month = F.trunc("sale_ts", "month")
    active = (
        _known(lines).withColumn("month", month).where(F.col("month") <= end)
        .groupBy("customer_id", "month")
        .agg(F.countDistinct("header_id").alias("purchases"), F.coalesce(F.sum("totalamount"), F.lit(0)).alias("revenue"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), end)
    lasting = active.select(
        "*",
        F.sum("revenue").over(in_time).cast("decimal(38,4)").alias("revenue_to_date"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
    )
    bought = F.col("quiet_months") == 0
    return lasting.select("*", F.posexplode("months").alias("quiet_months", "of")).select(
        "customer_id",
        F.col("of").alias("month"),
        F.when(bought, F.col("purchases")).otherwise(0).alias("purchases"),
        F.when(bought, F.col("revenue")).otherwise(0).cast("decimal(38,4)").alias("revenue"),
        "revenue_to_date",
        "quiet_months",
    )


def customer_360(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each real customer with what it spent in each store and when it last bought.

    ``sales`` has ``source`` (``music``, ``goods`` or ``web``), ``customer_id``,
    ``totalamount`` and ``sale_ts``; ``accounts`` says which ``master_id`` an account
    belongs to and how many ``accounts`` that has.  Sales of no known account
    are summed up in a row without ``master_id``, so each column adds up to all sales.
    """
    stores = ("music", "goods", "web")
    spent = sales.groupBy("customer_id").agg(
        *(F.sum(F.when(F.col("source") == store, F.col("totalamount"))).alias(f"{store}_revenue") for store in stores),
        F.max("sale_ts").alias("last_purchase"),
    )
    return spent.join(accounts, "customer_id", "full").groupBy("master_id").agg(
        F.coalesce(F.max("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        *(F.sum(f"{store}_revenue").cast("decimal(38,4)").alias(f"{store}_revenue") for store in stores),
        F.max("last_purchase").alias("last_purchase"),
    )
