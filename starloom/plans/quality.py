"""Data-quality checks of the raw layer and of the star.

Each check is a grouped aggregate or an anti/left join with pre-aggregated
counts, so hot keys are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import parse_timestamp
from starloom.functions.keys import line_amount, namespace_key
from starloom.operators.clean import parse_schema
from starloom.session import stage

CALENDAR_FIRST_KEY = 20000101
CALENDAR_LAST_KEY = 20301231


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_lines(sources: Sequence[tuple[str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Lines whose header is missing, per source.

    ``sources`` holds ``(code, lines, headers, id column)``.  A NULL header
    id is an orphan.  Repeated lines count each time.
    """
    frames = []
    for code, lines, headers, key in sources:
        ids = headers.select(F.col(key).alias("_hid")).distinct()
        orphans = lines.join(ids, lines[key] == ids["_hid"], "left_anti")
        frames.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_lines"),
                F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("orphan_quantity"),
            ).select(F.lit(code).alias("sourcesystemkey"), "orphan_lines", "orphan_quantity")
        )
    return _union(frames)


def unmatched_fact_lookups(fact: DataFrame) -> DataFrame:
    """Fact rows and NULL keys per source, showing where lookups miss."""

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}")

    return fact.groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        nulls("datekey"), nulls("customerkey"), nulls("employeekey"), nulls("productkey"),
    )


def dates_outside_calendar(fact: DataFrame, first: int = CALENDAR_FIRST_KEY, last: int = CALENDAR_LAST_KEY) -> DataFrame:
    """Fact rows per source whose date key is NULL or outside the calendar."""
    dk = F.col("datekey")
    return fact.groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(dk < first, 1)).alias("before_calendar"),
        F.count(F.when(dk > last, 1)).alias("after_calendar"),
        F.count(F.when(dk.isNull(), 1)).alias("null_date"),
    )


def duplicate_natural_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Natural ids held by several dimension rows, with distinct versions.

    Rows are first collapsed to distinct versions (NULL equals NULL) with
    their copy counts, so a heavily copied id is combined map-side.
    """
    versions = rows.where(F.col(id_col).isNotNull()).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(id_col)
        .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") >= 2)
    )


def unparseable_dates(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], formats: Sequence[str] = ()
) -> DataFrame:
    """Distinct non-NULL date texts that do not parse, with their row counts.

    ``tables`` maps a table's name to its rows and its date columns, which are
    all checked in one scan.
    """
    frames = []
    for table, (rows, columns) in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        bad = rows.select(F.inline(cells)).where(
            F.col("raw_value").isNotNull() & parse_timestamp("raw_value", formats).isNull()
        )
        counted = bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counted.select(F.lit(table).alias("table_name"), "column_name", "raw_value", "row_count"))
    return _union(frames)


def invoice_total_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stated total disagrees with the sum of their lines.

    Lines are aggregated per invoice before the join, so an invoice with
    very many lines is combined map-side.
    """
    per_invoice = lines.groupBy(F.col("invoiceid").alias("_iid")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_amount("quantity", "unitprice")).cast("decimal(38,4)").alias("line_total"),
    )
    joined = invoices.join(per_invoice, invoices["invoiceid"] == per_invoice["_iid"], "left")
    stated = F.col("total")
    line_total = F.col("line_total")
    differs = stated.isNull() | line_total.isNull() | (F.round(stated, 2).cast("decimal(38,4)") != line_total)
    return joined.where(differs).select(
        F.col("invoiceid").cast("bigint").alias("InvoiceId"),
        stated.cast("double").alias("stated_total"),
        line_total,
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def price_deviation_from_list(sources: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per product, sales lines charged a price other than the list price.

    ``sources`` holds ``(code, lines, line id column, products, product id
    column)``; both tables carry ``unitprice``.  Lines without a product are
    ignored.
    """
    frames = []
    for code, lines, line_key, products, product_key in sources:
        prod = products.select(F.col(product_key).alias("_pid"), F.col("unitprice").alias("list_price"))
        # Counted per price first, so a product on very many lines joins as a few rows.
        charged = lines.groupBy(F.col(line_key).alias("_lid"), F.col("unitprice").alias("_price")).agg(F.count(F.lit(1)).alias("_n"))
        matched = charged.join(prod, F.col("_lid") == F.col("_pid"))
        off = F.col("_price").isNotNull() & (F.col("_price") != F.col("list_price"))
        per = matched.groupBy("_pid", "list_price").agg(
            F.sum("_n").alias("lines"),
            F.coalesce(F.sum(F.when(off, F.col("_n"))), F.lit(0)).alias("off_list_lines"),
            F.min("_price").alias("min_price"),
            F.max("_price").alias("max_price"),
        )
        frames.append(
            per.where(F.col("off_list_lines") > 0).select(
                namespace_key(code, F.col("_pid")).alias("product_id"),
                F.col("list_price").cast("double"), "lines", "off_list_lines",
                F.col("min_price").cast("double"), F.col("max_price").cast("double"),
            )
        )
    return _union(frames)


QUARANTINE_REASONS = ("missing_header", "null_quantity", "nonpositive_quantity", "null_price")


def split_invalid_lines(lines: DataFrame, headers: DataFrame, key: str,
                        quantity: str = "Quantity", price: str = "UnitPrice") -> tuple[DataFrame, DataFrame]:
    """Split order lines into loadable lines and a quarantine with reasons.

    The first applicable reason wins: missing_header, null_quantity,
    nonpositive_quantity, null_price.  Every input row lands in exactly one
    of the two outputs.
    """
    ids = headers.select(F.col(key).alias("_hid")).distinct().withColumn("_has_header", F.lit(True))
    flagged = lines.join(ids, lines[key] == ids["_hid"], "left")
    q, p = F.col(quantity), F.col(price)
    reason = (
        F.when(F.col("_has_header").isNull(), "missing_header")
        .when(q.isNull(), "null_quantity")
        .when(q <= 0, "nonpositive_quantity")
        .when(p.isNull(), "null_price")
    )
    # Both outputs are read, so the join and the checks run once.
    tagged = stage(flagged.select(*[lines[c] for c in lines.columns], reason.alias("reason")), "checked-lines")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def _cell_text(field: T.StructField):
    """A short text form of a value that is equal exactly when the values are.

    A SHA-256 digest of 64 characters stands for each text that is at least as
    long, so the two cannot be confused.
    """
    c = F.col(field.name)
    if isinstance(field.dataType, T.BinaryType):
        return F.when(F.octet_length(c) < 32, F.hex(c)).otherwise(F.sha2(c, 256))
    if isinstance(field.dataType, T.StringType):
        return F.when(F.octet_length(c) < 64, c).otherwise(F.sha2(c, 256))
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # 0.0 and -0.0 are one value.
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    The table is unpivoted into (column, value) cells and counted per cell
    value with a map-side partial aggregate, so a value repeated in a third
    of the rows (a NULL, say) is collapsed before the shuffle, and distinct
    values are spread over tasks by hash.  Every column gets a row, even when
    the table is empty.
    """
    fields = df.schema.fields
    cells = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), _cell_text(f).alias("v")) for i, f in enumerate(fields)
        ])).alias("e")
    ).select("e.i", "e.v")
    per_value = cells.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("_nulls"),
        F.count("v").alias("_distinct"),
    )
    columns = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "i int, column_name string"
    )
    joined = columns.join(F.broadcast(per_col), "i", "left")
    return joined.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.col("_distinct"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    return _union([profile_table(n, df) for n, df in tables.items()])


def fact_reconciliation(
    sources: Sequence[tuple[str, DataFrame, DataFrame, str]], fact_rows: DataFrame
) -> DataFrame:
    """Where each source's lines go on the way into the fact.

    ``sources`` holds ``(code, lines, headers, id column)``.  Per source:
    raw_lines, orphan_lines (no header), paired_lines (line-header pairs,
    repeated header rows multiply), fact_rows, and lookup_extra_rows
    (fact_rows - paired_lines: rows added by natural ids held more than once
    in a dimension).  All counts are grouped aggregates; header ids are
    reduced to (id, copies) before the join so a hot header is one row.
    """
    frames = []
    for code, lines, headers, key in sources:
        copies = headers.groupBy(F.col(key).alias("_hid")).agg(F.count(F.lit(1)).alias("_copies"))
        joined = lines.select(F.col(key).alias("_lid")).join(copies, F.col("_lid") == F.col("_hid"), "left")
        frames.append(
            joined.agg(
                F.count(F.lit(1)).alias("raw_lines"),
                F.count(F.when(F.col("_copies").isNull(), 1)).alias("orphan_lines"),
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("paired_lines"),
            ).select(F.lit(code).alias("sourcesystemkey"), "raw_lines", "orphan_lines", "paired_lines")
        )
    counted = fact_rows.groupBy("sourcesystemkey").agg(F.count(F.lit(1)).alias("fact_rows"))
    per_source = _union(frames).join(counted, "sourcesystemkey", "left")
    fact = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return per_source.select(
        "sourcesystemkey", "raw_lines", "orphan_lines", "paired_lines",
        fact.alias("fact_rows"), (fact - F.col("paired_lines")).alias("lookup_extra_rows"),
    )


def near_miss_ids(references: DataFrame, ref_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Referenced ids with no exact match that would match after trimming and
    upper-casing, with how many references hold each and the ids they match.

    Both sides are reduced to distinct values before the joins, so a hot id
    is one row.
    """
    refs = references.where(F.col(ref_col).isNotNull()).groupBy(F.col(ref_col).alias("raw_id")).agg(
        F.count(F.lit(1)).alias("references")
    )
    exact = keys.select(F.col(key_col).alias("raw_id")).distinct()
    missing = refs.join(exact, "raw_id", "left_anti")
    folded = keys.select(F.upper(F.trim(F.col(key_col))).alias("_fold"), F.col(key_col).alias("_key")).distinct()
    matched = missing.join(folded, F.upper(F.trim(F.col("raw_id"))) == F.col("_fold"))
    return matched.groupBy("raw_id", "references").agg(F.array_sort(F.collect_set("_key")).alias("matching_ids"))


def values_over_declared_length(tables: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Text values that their declared column would refuse.

    ``tables`` maps a table's name to its rows, its id column and its declared
    schema.  A value is too long if more than blanks would have to be cut.
    """
    frames = []
    for name, (rows, id_col, schema) in tables.items():
        declared = [(c, int(t[len("varchar("):-1])) for c, t in parse_schema(schema) if t.startswith("varchar(")]
        values = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(length).alias("declared_length"))
            for c, length in declared
        ])
        cells = rows.select(F.col(id_col).alias("source_id"), F.inline(values))
        frames.append(
            cells.where(F.length(F.rtrim("value")) > F.col("declared_length")).select(
                F.lit(name).alias("table_name"), "column_name", "source_id",
                F.length("value").alias("value_length"), "declared_length",
            )
        )
    return _union(frames)
