"""Runnable jobs: each reads a folder of store tables and returns a DataFrame.

The folder holds one parquet file per table, named ``music_<table>`` for the
digital music store and ``goods_<table>`` for the physical goods store.
Jobs that write tables put them under the session's work folder
(:func:`starloom.session.work_root`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key as date_key_expr
from starloom.functions.dates import date_parts as date_parts_expr
from starloom.functions.dates import parse_timestamp
from starloom.functions.keys import line_amount as line_amount_expr
from starloom.functions.keys import namespace_key as namespace_key_expr
from starloom.operators import clean, hierarchy, joins, keys
from starloom.plans import raw as rawmod
from starloom.plans import customers, history, operations, quality, reports, star
from starloom.plans.sales import goods_sales_lines, music_sales_lines, sales_lines
from starloom.session import new_run_id, run_concurrently, stage, work_root
from starloom.sources import store
from starloom.sources.databases import ParquetFolderSource, scan_table as scan_source_table, store_sources

STORE_TABLES = [
    "music_genre", "music_employee", "music_customer", "music_track", "music_invoice",
    "music_invoice_line", "goods_categories", "goods_employees", "goods_customers",
    "goods_products", "goods_orders", "goods_order_details",
]


def _raw(spark: SparkSession, folder: str) -> rawmod.RawLayer:
    return rawmod.RawLayer.from_store_folder(spark, folder)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return rawmod.source_table(spark, folder, name)


# ------------------------------------------------------------- ingestion


def ingest_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Land every table of both stores as ``{prefix}_raw_{table}``."""
    return rawmod.ingest_store_databases(spark, folder, work_root(spark, "raw"))


def ingest_selected_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land four goods tables under ``nw_`` and three music tables under ``cnk_``."""
    sources = store_sources(spark, folder)
    target = work_root(spark, "selected")
    rows = rawmod.land_tables(
        sources["goods"], "nw", target, ["orders", "order_details", "products", "customers"],
        template="{prefix}_{table}",
    )
    rows += rawmod.land_tables(
        sources["music"], "cnk", target, ["invoice", "track", "customer"], template="{prefix}_{table}"
    )
    return rawmod.report_frame(spark, rows)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed per input table, counted during the write."""
    sources = store_sources(spark, folder)
    target = work_root(spark, "row_counts", new_run_id())
    rows = []
    for store_prefix, raw_prefix in (("music", rawmod.MUSIC_PREFIX), ("goods", rawmod.GOODS_PREFIX)):
        landed = rawmod.land_tables(sources[store_prefix], raw_prefix, target)
        names = sources[store_prefix].table_names()
        by_landed = {rawmod.landed_name(raw_prefix, t): f"{store_prefix}_{t}" for t in names}
        rows += [(by_landed[n], c) for n, c in landed]
    return rawmod.report_frame(spark, rows)


def scan_table(spark: SparkSession, folder: str, table: str = "goods_order_details") -> DataFrame:
    """Read one whole table in parallel with its stored schema, every row exactly once."""
    prefix, _, rest = table.partition("_")
    return scan_source_table(ParquetFolderSource(spark, folder, prefix + "_"), rest)


def write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a copy of the goods orders table and read it back."""
    return store.write_replace(_table(spark, folder, "goods_orders"), work_root(spark, "replace", "orders_copy"))


def create_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate a genre table from a query over the music genres."""
    genres = _table(spark, folder, "music_genre").select(
        F.col("GenreId").alias("genreid"), F.col("Name").alias("name")
    )
    return store.create_table_as(spark, work_root(spark, "ctas", "genre"), genres)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends into a table whose identity continues from its maximum."""
    path = work_root(spark, "insert_select", new_run_id())
    store.create_empty(spark, path, "k bigint, code bigint, label string")
    genres = _table(spark, folder, "music_genre").select("GenreId", "Name")
    store.insert_select(spark, path, genres, "k", ["code", "label"])
    categories = _table(spark, folder, "goods_categories").select("CategoryID", "CategoryName")
    store.insert_select(spark, path, categories, "k", ["code", "label"])
    return spark.read.parquet(path)


# ------------------------------------------------------------ operators


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Goods order details with lower-cased column names (spaces become underscores)."""
    return clean.normalize_columns(_table(spark, folder, "goods_order_details"))


def coerce_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Goods orders with their date columns parsed; text that does not parse becomes NULL."""
    return clean.coerce_temporal(_table(spark, folder, "goods_orders"))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Goods customers on the shared customer columns, tagged ``NWD``."""
    customers = _raw(spark, folder)["nw_raw_customers"]
    return star.goods_customers(customers).withColumn("source_code", F.lit(star.GOODS))


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Music tracks cast to a declared schema; over-long text or overflow fails the job."""
    tracks = _table(spark, folder, "music_track")
    return clean.enforce_schema(
        tracks,
        "trackid bigint, name varchar(200), genreid int, composer varchar(220), "
        "unitprice decimal(18,4), milliseconds int",
    )


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both stores' employees conformed and stacked, duplicates kept."""
    raw = _raw(spark, folder)
    return star.conformed_employees(raw, with_source=True).select(
        "employee_id", "firstname", "lastname", "title", "country", "source_code"
    )


def namespace_key(spark: SparkSession, folder: str) -> DataFrame:
    """Goods orders' customer and employee ids prefixed with the source code."""
    orders = _table(spark, folder, "goods_orders")
    return orders.select(
        "OrderID",
        namespace_key_expr(star.GOODS, "CustomerID").alias("customer_id"),
        namespace_key_expr(star.GOODS, "EmployeeID").alias("employee_id"),
    )


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice's date as an integer yyyymmdd key (NULL when the text does not parse)."""
    invoices = _table(spark, folder, "music_invoice")
    return invoices.select("InvoiceId", date_key_expr(parse_timestamp("InvoiceDate")).alias("datekey"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts (date, year, quarter, month, ISO week, day, ISO weekday) of each order date."""
    orders = _table(spark, folder, "goods_orders")
    parts = date_parts_expr(parse_timestamp("OrderDate"))
    return orders.select("OrderID", *[v.alias(k) for k, v in parts.items()])


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Exact gross value of each order line: quantity times unit price in decimal."""
    details = _table(spark, folder, "goods_order_details")
    return details.select(
        "OrderID", "ProductID",
        F.col("Quantity").cast("int").alias("quantity"),
        F.col("UnitPrice").cast("decimal(18,4)").alias("unitprice"),
        line_amount_expr("Quantity", "UnitPrice").alias("amount"),
    )


def join_lines_to_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines paired with their order header (lines without a header drop)."""
    details = _table(spark, folder, "goods_order_details")
    orders = _table(spark, folder, "goods_orders")
    pairs = joins.join_lines_to_headers(details, orders, "OrderID", ["CustomerID", "EmployeeID", "OrderDate"])
    return pairs.select("OrderID", "ProductID", "Quantity", "UnitPrice", "CustomerID", "EmployeeID", "OrderDate")


def enrich_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with their genre name; unknown genres keep the track with a NULL name."""
    tracks = _table(spark, folder, "music_track").select("TrackId", "Name", "GenreId", "Composer")
    genres = _table(spark, folder, "music_genre")
    return joins.enrich_lookup(tracks, genres, "GenreId", [("Name", "GenreName")])


def _stored_dimensions(spark: SparkSession, raw, names=("dimcustomer", "dimemployee", "dimproduct")) -> dict:
    """Build dimensions into an unpublished work run and read them back.

    These copies only serve key lookups and are never published, so text
    lengths are not checked; the keys equal those of the published star.
    """
    run = store.Run(spark, work_root(spark, "dimensions"))
    builders = {"dimcustomer": star.dim_customer, "dimemployee": star.dim_employee, "dimproduct": star.dim_product}
    run_concurrently([lambda n=n: run.write(n, builders[n](raw, check_lengths=False)) for n in names])
    return {name: run.read(name) for name in names}


def lookup_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the product dimension's key for their prefixed product id."""
    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw, ("dimproduct",))
    details = _table(spark, folder, "goods_order_details").select("OrderID", "ProductID", "Quantity")
    out = joins.lookup_surrogate_key(
        details, dims["dimproduct"], namespace_key_expr(star.GOODS, F.col("ProductID")),
        "product_id", "productkey", keep_dim_id="product_id",
    )
    return out.select("OrderID", "ProductID", "Quantity", "productkey", "product_id")


def lookup_via_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with the employee key of their customer's support rep (two-hop lookup)."""
    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw, ("dimemployee",))
    invoices = _table(spark, folder, "music_invoice").select("InvoiceId", "CustomerId")
    customers = _table(spark, folder, "music_customer")
    out = joins.lookup_via_bridge(
        invoices, customers, "CustomerId", "CustomerId", "SupportRepId",
        dims["dimemployee"], star.MUSIC, "employee_id", "employeekey", keep_dim_id="employee_id",
    )
    return out.select("InvoiceId", "CustomerId", "SupportRepId", "employeekey", "employee_id")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Goods customers numbered 1..N by customer code, then every other column."""
    customers = _table(spark, folder, "goods_customers")
    return keys.assign_surrogate_keys(customers, "k", ["CustomerID"])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes that break a primary key: NULL or held by several rows."""
    customers = _table(spark, folder, "goods_customers")
    return keys.primary_key_violations(customers, ["CustomerID"]).select(
        F.col("CustomerID").alias("key_value"), "row_count"
    )


def dedupe_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order-detail row once."""
    return clean.dedupe_rows(_table(spark, folder, "goods_order_details"))


# ------------------------------------------------------------- the star


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension of both stores; over-long text fails the job."""
    return star.dim_customer(_raw(spark, folder))


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """The employee dimension of both stores."""
    return star.dim_employee(_raw(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: tracks with genre and composer, goods with category."""
    return star.dim_product(_raw(spark, folder))


def fact_sales_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Music fact rows: one per invoice line with an invoice, keys looked up."""
    raw = _raw(spark, folder)
    return star.fact_sales_invoices(raw, _stored_dimensions(spark, raw))


def fact_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Goods fact rows: one per order detail with an order, keys looked up."""
    raw = _raw(spark, folder)
    return star.fact_sales_orders(raw, _stored_dimensions(spark, raw))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact once (as a run of its own), check its key, read it back."""
    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw)

    def checks(run: store.Run) -> None:
        keys.check_primary_key(run.read("factsales"), ["factsalekey"], "factsales")

    run = store.publish_tables(
        spark, work_root(spark, "fact_sales"), {"factsales": star.fact_sales(raw, dims)}, checks
    )
    return run.read("factsales")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the six star tables from the cleaned sources."""
    run = star.build_star_schema(spark, _raw(spark, folder), work_root(spark, "star"))
    return star.star_report(run)


def publish_star_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star under lasting names; describe its columns as a new session sees them."""
    run = star.build_star_schema(spark, _raw(spark, folder), work_root(spark, "star_catalog"))
    store.publish_views(run, star.STAR_TABLES)
    return store.describe_tables(spark.newSession(), star.STAR_TABLES)


def onboard_web_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star with the web shop as a third source and summarise each source."""
    purchases = clean.normalize_columns(_table(spark, folder, "goods_web_purchases"))
    web = {
        star.WEB_CUSTOMERS: clean.normalize_columns(_table(spark, folder, "goods_web_customers")),
        star.WEB_PURCHASES: purchases.withColumn("purchasedat", parse_timestamp("purchasedat")),
    }
    run = star.build_star_schema(spark, {**_raw(spark, folder), **web}, work_root(spark, "star_with_web"))
    return star.source_summary(run)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Land both stores, then rebuild and publish the star from the landed tables."""
    target = work_root(spark, "warehouse", "raw")
    landed = rawmod.ingest_store_databases(spark, folder, target)
    names = [r["table_name"] for r in landed.collect()]
    raw = rawmod.RawLayer.from_landed(spark, target, names)
    run = star.build_star_schema(spark, raw, work_root(spark, "warehouse", "star"))
    return star.star_report(run)


def rebuild_after_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """A complete build, a build stopped midway, then a fresh build.

    Readers keep the first star while the second is incomplete; the third
    publishes without any cleanup of the stopped run's leftovers.
    """
    raw = _raw(spark, folder)
    root = work_root(spark, "rebuild", new_run_id())
    first = star.build_star_schema(spark, raw, root)
    try:
        star.build_star_schema(spark, raw, root, stop_after="dimproduct")
    except store.PublishError:
        pass
    if store.current_run(spark, root) != first.run_id:
        raise store.PublishError("a stopped build changed the published star")
    star.build_star_schema(spark, raw, root)
    return store.published_report(spark, root, star.STAR_TABLES)


# -------------------------------------------------------------- reports


def revenue_by_source_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per source system, year and quarter, over a calendar from 1995."""
    return reports.revenue_by_source_quarter(spark, sales_lines(_raw(spark, folder)))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_lines(_raw(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_month(_lines(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per source and month."""
    return _monthly(spark, folder)


def running_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per source with its running total."""
    return reports.running_revenue_by_month(_monthly(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue change against the preceding calendar month, per source."""
    return reports.month_over_month_growth(_monthly(spark, folder))


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue change against the previous year, per source."""
    return reports.year_over_year_growth(_monthly(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per source and ISO weekday."""
    return reports.revenue_by_weekday(_lines(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products of each source."""
    return reports.top_products_by_revenue(_lines(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest revenue in each source."""
    return reports.top_customers_by_revenue(_lines(spark, folder))


def sales_by_employee_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per credited employee and year."""
    from starloom.plans.sales import sales_lines_with_employee

    return reports.sales_by_employee_year(sales_lines_with_employee(_raw(spark, folder)))


def _fact_and_dims(spark: SparkSession, folder: str):
    """Unkeyed fact rows and the stored dimensions they were looked up in."""
    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw)
    return star.fact_rows(raw, dims), dims


def sales_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fact revenue per source and customer country (NULL for unknown customers)."""
    fact, dims = _fact_and_dims(spark, folder)
    return reports.sales_by_customer_country(fact, dims["dimcustomer"])


def revenue_by_billing_country(spark: SparkSession, folder: str) -> DataFrame:
    """Music revenue and invoices per billing country."""
    raw = _raw(spark, folder)
    pairs = joins.join_lines_to_headers(
        raw["chinook_raw_invoice_line"], raw["chinook_raw_invoice"], "invoiceid", ["billingcountry"]
    )
    return reports.revenue_by_billing_country(pairs)


def revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Music revenue and units per genre, unknown genres included."""
    raw = _raw(spark, folder)
    return reports.revenue_by_code(
        star.invoice_line_pairs(raw), raw["chinook_raw_track"], "trackid", "genreid",
        raw["chinook_raw_genre"], "name", "genrekey", "genrename",
    )


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Goods revenue and units per product category, unknown categories included."""
    raw = _raw(spark, folder)
    return reports.revenue_by_code(
        star.order_detail_pairs(raw), raw["nw_raw_products"], "productid", "categoryid",
        raw["nw_raw_categories"], "categoryname", "categorykey", "categoryname",
    )


def product_rank_within_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks ranked by revenue within their genre."""
    raw = _raw(spark, folder)
    return reports.product_rank_within_genre(star.invoice_line_pairs(raw), raw["chinook_raw_track"])


def net_revenue_with_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Goods revenue per year before and after line discounts."""
    raw = _raw(spark, folder)
    pairs = joins.join_lines_to_headers(raw["nw_raw_order_details"], raw["nw_raw_orders"], "orderid", ["orderdate"])
    return reports.net_revenue_with_discount(pairs)


# -------------------------------------------------------------- quality


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per source that the fact drops because their header is missing."""
    raw = _raw(spark, folder)
    return quality.orphan_lines([
        (star.MUSIC, raw["chinook_raw_invoice_line"], raw["chinook_raw_invoice"], "invoiceid"),
        (star.GOODS, raw["nw_raw_order_details"], raw["nw_raw_orders"], "orderid"),
    ])


def _match_only_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows looked up against the conformed dimension rows with a
    constant marker as key.

    A lookup's hits and misses, and the rows it multiplies, depend only on
    the natural ids, so checks that count NULL keys or rows need neither the
    surrogate-key numbering of the dimensions nor their storage.
    """
    raw = _raw(spark, folder)
    marker = F.lit(1).cast("bigint")
    dims = {
        "dimcustomer": star.conformed_customers(raw).select("customer_id", marker.alias("customerkey")),
        "dimemployee": star.conformed_employees(raw).select("employee_id", marker.alias("employeekey")),
        "dimproduct": star.conformed_products(raw).select("product_id", marker.alias("productkey")),
    }
    return star.fact_rows(raw, dims)


def unmatched_fact_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per source whose date, customer, employee or product key is NULL."""
    return quality.unmatched_fact_lookups(_match_only_fact_rows(spark, folder))


def dates_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines (line-header pairs, as in the fact before key lookups) per
    source whose date key is NULL or outside the default calendar."""
    return quality.dates_outside_calendar(_lines(spark, folder))


def duplicate_natural_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids held by several dimension rows, with their distinct versions."""
    raw = _raw(spark, folder)
    return quality.duplicate_natural_ids(star.conformed_customers(raw), "customer_id")


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts that do not parse, per table and column, with their row counts."""
    def t(name: str) -> DataFrame:
        return _table(spark, folder, name)

    return quality.unparseable_dates({
        "music_invoice": (t("music_invoice"), ["InvoiceDate"]),
        "music_employee": (t("music_employee"), ["BirthDate", "HireDate"]),
        "goods_orders": (t("goods_orders"), ["OrderDate", "RequiredDate", "ShippedDate"]),
        "goods_employees": (t("goods_employees"), ["BirthDate", "HireDate"]),
    })


def values_over_declared_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text values that are too long for their column of the star, which would stop its build."""
    raw = _raw(spark, folder)
    return quality.values_over_declared_length({
        "dimcustomer": (star.conformed_customers(raw), "customer_id", star.DIMCUSTOMER_LIMITS),
        "dimemployee": (star.conformed_employees(raw), "employee_id", star.DIMEMPLOYEE_SCHEMA),
        "dimproduct": (star.conformed_products(raw), "product_id", star.DIMPRODUCT_SCHEMA),
    })


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose stated total disagrees with the sum of their lines."""
    raw = _raw(spark, folder)
    return quality.invoice_total_reconciliation(raw["chinook_raw_invoice"], raw["chinook_raw_invoice_line"])


def price_deviation_from_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose lines were charged a price other than the list price."""
    raw = _raw(spark, folder)
    return quality.price_deviation_from_list([
        (star.MUSIC, raw["chinook_raw_invoice_line"], "trackid", raw["chinook_raw_track"], "trackid"),
        (star.GOODS, raw["nw_raw_order_details"], "productid", raw["nw_raw_products"], "productid"),
    ])


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined goods lines as one run; return the quarantine."""
    details = _table(spark, folder, "goods_order_details")
    orders = _table(spark, folder, "goods_orders")
    clean_lines, quarantine = quality.split_invalid_lines(details, orders, "OrderID")

    def checks(run: store.Run) -> None:
        total = run.row_counts["clean"] + run.row_counts["quarantine"]
        expected = details.count()
        if total != expected:
            raise store.PublishError(f"clean plus quarantined rows {total} != input rows {expected}")

    run = store.publish_tables(
        spark, work_root(spark, "quarantine"), {"clean": clean_lines, "quarantine": quarantine}, checks
    )
    return run.read("quarantine")


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every store table."""
    return quality.profile_tables({name: _table(spark, folder, name) for name in STORE_TABLES})


# ------------------------------------------------------------ customers


def customer_first_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase and purchase count per customer id."""
    return customers.first_last_purchase(_lines(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchasing customers per source and month."""
    return customers.monthly_active_customers(_lines(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct purchasing customers per source and month (HyperLogLog++)."""
    return customers.approx_distinct_customers_by_month(_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month cohort buying again k months later."""
    return customers.cohort_retention(_lines(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers with two or more purchases, per source."""
    return customers.repeat_purchase_rate(_lines(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, purchases and active days of every customer."""
    return customers.customer_lifetime_value(_lines(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer within its source."""
    return customers.rfm_segments(_lines(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of baskets with each line count, per source."""
    return customers.basket_size_distribution(_lines(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average basket value and lines per basket, per source and year."""
    return customers.average_order_value(_lines(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per source."""
    return customers.approx_order_value_quantiles(_lines(spark, folder))


def support_rep_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue handled by each music support rep."""
    raw = _raw(spark, folder)
    return customers.support_rep_customer_load(
        raw["chinook_raw_customer"], raw["chinook_raw_employee"],
        raw["chinook_raw_invoice"], raw["chinook_raw_invoice_line"],
    )


def _customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    updates = history.conformed_updates(
        clean.clean_raw_table(_table(spark, folder, "music_customer_update")),
        clean.clean_raw_table(_table(spark, folder, "goods_customer_updates")),
    )
    return history.customer_versions(star.conformed_customers(_raw(spark, folder)), updates)


def scd2_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer's details, with the time it was valid."""
    return _customer_versions(spark, folder)


def sales_by_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Sales credited to the customer's details as they stood at the time of sale."""
    return history.sales_by_customer_version(_lines(spark, folder), _customer_versions(spark, folder))


# ----------------------------------------------------------- operations


def shipping_delay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship country."""
    return operations.shipping_delay_by_country(_raw(spark, folder)["nw_raw_orders"])


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders shipped after their required date, or not shipped."""
    return operations.late_shipments(_table(spark, folder, "goods_orders"))


def freight_by_ship_country(spark: SparkSession, folder: str) -> DataFrame:
    """Freight per ship country and shipper."""
    return operations.freight_by_ship_country(_raw(spark, folder)["nw_raw_orders"])


def product_pairs_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that share at least two orders."""
    return operations.product_pairs_bought_together(_table(spark, folder, "goods_order_details"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products in at least 1% of order-detail rows, with their counts."""
    return operations.approx_top_products(_table(spark, folder, "goods_order_details"))


# ---------------------------------------------------------- hierarchies


def employee_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Top of every employee's management chain, its depth and whether it broke."""
    def walk(code: str, name: str, key: str) -> DataFrame:
        tops = hierarchy.chain_tops(_table(spark, folder, name), key, "ReportsTo")
        return tops.select(
            namespace_key_expr(code, F.col(key)).alias("employee_id"),
            namespace_key_expr(code, F.col("top")).alias("top_id"),
            "depth", "broken",
        )

    stores = ((star.MUSIC, "music_employee", "EmployeeId"), (star.GOODS, "goods_employees", "EmployeeID"))
    return clean.union_sources(run_concurrently([lambda s=s: walk(*s) for s in stores]))


def sales_rollup_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Goods revenue of each employee and of everyone reporting to it."""
    raw = _raw(spark, folder)
    employees = _table(spark, folder, "goods_employees")
    pairs = star.order_detail_pairs(raw)
    values = pairs.select(
        F.col("employeeid").alias("EmployeeID"), line_amount_expr("quantity", "unitprice").alias("amount")
    )
    rolled = hierarchy.rollup_to_ancestors(employees, "EmployeeID", "ReportsTo", values, "amount")
    return rolled.select(
        F.col("EmployeeID").cast("bigint").alias("employee_id"),
        F.col("own").cast("decimal(38,4)").alias("own_revenue"),
        F.col("team").cast("decimal(38,4)").alias("team_revenue"),
        "team_size",
    )


# ------------------------------------------------------ multi-table jobs


def _run_sql_folder(spark: SparkSession, folder: str, *sql_folder: str) -> store.Run:
    """Run SQL files that come with the library over the cleaned sales tables."""
    import os

    from starloom.plans import transforms

    raw = _raw(spark, folder)
    names = ["chinook_raw_invoice", "chinook_raw_invoice_line", "nw_raw_orders", "nw_raw_order_details"]
    sql_dir = "file://" + os.path.join(os.path.dirname(transforms.__file__), *sql_folder)
    return transforms.run_sql_transforms(spark, sql_dir, {n: raw[n] for n in names}, work_root(spark, sql_folder[-1]))


def run_sql_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table that the library's sample transforms create."""
    return _run_sql_folder(spark, folder, "transforms").report()


def build_baskets_from_sql_files(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and amount of every invoice and order, built by SQL files of several statements each."""
    return _run_sql_folder(spark, folder, "transforms", "baskets").read("basket")


def publish_fact_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact partitioned by year and month of its date key."""
    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw)
    fact = star.fact_sales(raw, dims).withColumns({
        "year": F.floor(F.col("datekey") / 10000).cast("int"),
        "month": (F.floor(F.col("datekey") / 100) % 100).cast("int"),
    })
    run = store.Run(spark, work_root(spark, "fact_partitioned"))
    run.write("factsales", fact, partition_by=["year", "month"])
    keys.check_primary_key(run.read("factsales"), ["factsalekey"], "factsales")
    run.publish()
    return run.read("factsales")


# ------------------------------------------------------------ streaming


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_root(spark, "streams", name, new_run_id())
    return base + "/sink", base + "/checkpoint"


def stream_invoice_lines_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Music fact rows from invoice lines read as a stream."""
    from starloom.streaming.facts import load_invoice_lines_to_fact
    from starloom.streaming.sources import stream_table

    raw = _raw(spark, folder)
    dims = _stored_dimensions(spark, raw)
    schema = _table(spark, folder, "music_invoice_line").schema
    lines = stream_table(spark, folder, "music_invoice_line.parquet*", schema)
    sink, checkpoint = _stream_paths(spark, "invoice_fact")
    load_invoice_lines_to_fact(lines, raw, dims, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily music revenue maintained from invoices read as a stream."""
    from starloom.streaming.revenue import current_daily_revenue, maintain_daily_revenue
    from starloom.streaming.sources import stream_table

    schema = _table(spark, folder, "music_invoice").schema
    invoices = stream_table(spark, folder, "music_invoice.parquet*", schema)
    sink, checkpoint = _stream_paths(spark, "daily_revenue")
    maintain_daily_revenue(invoices, _table(spark, folder, "music_invoice_line"), sink, checkpoint)
    return current_daily_revenue(spark, sink)


def stream_dedupe_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order details read as a stream with exact repeats dropped."""
    from starloom.streaming.dedupe import dedupe_stream
    from starloom.streaming.sources import stream_table

    schema = _table(spark, folder, "goods_order_details").schema
    rows = stream_table(spark, folder, "goods_order_details.parquet*", schema)
    sink, checkpoint = _stream_paths(spark, "dedupe")
    dedupe_stream(rows, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's latest details, kept current from both stores' update streams."""
    from starloom.streaming.customers import current_customers, maintain_customers
    from starloom.streaming.sources import stream_table

    def updates(name: str) -> DataFrame:
        return clean.clean_raw_table(stream_table(spark, folder, name + ".parquet*", _table(spark, folder, name).schema))

    sink, checkpoint = _stream_paths(spark, "customers")
    maintain_customers(
        history.conformed_updates(updates("music_customer_update"), updates("goods_customer_updates")), sink, checkpoint
    )
    return current_customers(spark, sink, star.conformed_customers(_raw(spark, folder)))


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits and their purchases, kept current from a stream of events."""
    from starloom.streaming.sessions import current_sessions, maintain_sessions
    from starloom.streaming.sources import stream_table

    events = stream_table(spark, folder, "events.parquet*", spark.read.parquet(f"{folder}/events.parquet").schema)
    sink, checkpoint = _stream_paths(spark, "sessions")
    maintain_sessions(events, sink, checkpoint)
    return current_sessions(spark, sink)


# ------------------------------------------------------ models and matching


def forecast_monthly_revenue(spark: SparkSession, folder: str, last_month: str | None = None) -> DataFrame:
    """Revenue per source in the three months after ``last_month``, from all months up to it.

    By default that is the last month with a usual number of sales.
    """
    from starloom.plans import forecast

    monthly = stage(_monthly(spark, folder), "monthly-revenue")
    return forecast.forecast_monthly_revenue(monthly, last_month or forecast.last_full_month(monthly) or "1970-01")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered by spending, frequency and recency (k-means)."""
    from starloom.plans.segments import customer_segments as segments

    rows, _ = segments(_lines(spark, folder))
    return rows


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products per customer, related to what it bought and not yet bought."""
    from starloom.plans.recommend import recommend_products as recommend

    return recommend(_lines(spark, folder))


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    from starloom.plans.matching import accounts

    music, goods, web = (
        clean.normalize_columns(_table(spark, folder, name))
        for name in ("music_customer", "goods_customers", "goods_web_customers")
    )
    place = F.concat("address", F.lit(" "), "city")
    person, no_email = F.concat_ws(" ", "firstname", "lastname"), F.lit(None).cast("string")
    return clean.union_sources([
        accounts(star.MUSIC, music, namespace_key_expr(star.MUSIC, "customerid"), person, "company", F.col("email"), place),
        accounts(star.GOODS, goods, namespace_key_expr(star.GOODS, "customerid"), F.col("contactname"), "companyname", no_email, place),
        accounts(star.WEB, web, namespace_key_expr(star.WEB, "webcustomerid"), F.col("contactname"), "companyname", F.col("email"), place),
    ])


def match_customers_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of the two stores and the web shop that belong to the same person or company."""
    from starloom.plans.matching import match_accounts

    return match_accounts(_accounts(spark, folder))


def unify_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One master id for all accounts of the same person or company."""
    from starloom.plans.matching import unify_accounts

    return unify_accounts(_accounts(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Each real customer once, with what it spent in both stores and the web shop."""
    prices = _table(spark, folder, "goods_products").groupBy("ProductID").agg(F.max("UnitPrice").alias("price"))
    web = _table(spark, folder, "goods_web_purchases").join(prices, "ProductID", "left").select(
        F.lit("web").alias("source"),
        namespace_key_expr(star.WEB, "WebCustomerID").alias("customer_id"),
        line_amount_expr("Quantity", "price").alias("totalamount"),
        parse_timestamp("PurchasedAt").alias("sale_ts"),
    )
    source = F.when(F.col("sourcesystemkey") == star.MUSIC, "music").otherwise("goods").alias("source")
    stores = _lines(spark, folder).select(source, "customer_id", "totalamount", "sale_ts")
    return customers.customer_360(stores.unionByName(web), unify_customers(spark, folder))


def customer_month_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue of every customer in every month since its first purchase."""
    return customers.month_snapshots(_lines(spark, folder))


def product_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that web shop customers buy one after another."""
    from starloom.plans.sequences import product_sequences as sequences

    bought = _table(spark, folder, "goods_web_purchases").select(
        F.col("WebCustomerID").alias("customer_id"),
        F.col("ProductID").alias("product_id"),
        parse_timestamp("PurchasedAt").alias("bought_at"),
    )
    return sequences(bought)


# -------------------------------------------------- calendar and sources


def _sale_date_bounds(spark: SparkSession, folder: str):
    lines = _lines(spark, folder).where(F.col("sale_ts").isNotNull())
    return lines.agg(F.to_date(F.min("sale_ts")).alias("lo"), F.to_date(F.max("sale_ts")).alias("hi")).first()


def date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last parsed sale date, both included."""
    from starloom.functions.dates import date_series as series

    bounds = _sale_date_bounds(spark, folder)
    if bounds["lo"] is None:
        return spark.createDataFrame([], "datum date")
    return series(spark, bounds["lo"], bounds["hi"])


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension spanning every parsed sale date."""
    bounds = _sale_date_bounds(spark, folder)
    if bounds["lo"] is None:
        return star.dim_date(spark, "2000-01-02", "2000-01-01")
    return star.dim_date(spark, bounds["lo"], bounds["hi"])


def dim_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """Source systems that have sales lines, with their names."""
    raw = _raw(spark, folder)
    one_each = [music_sales_lines(raw).limit(1), goods_sales_lines(raw).limit(1)]
    present = clean.union_sources(one_each).select("sourcesystemkey")
    return star.dim_source_system(spark).join(present, "sourcesystemkey", "left_semi")


def ingest_database(spark: SparkSession, folder: str) -> DataFrame:
    """Discover and land every table of both store databases (see ingest_raw_layer)."""
    return ingest_raw_layer(spark, folder)


def ingest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land a named list of tables per store under a chosen prefix (see ingest_selected_tables)."""
    return ingest_selected_tables(spark, folder)


def revenue_rollup_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue with source, year and quarter subtotals and a grand total."""
    return reports.revenue_rollup_by_period(_lines(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines, orphans, line-header pairs and fact rows per source."""
    raw = _raw(spark, folder)
    fact = _match_only_fact_rows(spark, folder)
    return quality.fact_reconciliation([
        (star.MUSIC, raw["chinook_raw_invoice_line"], raw["chinook_raw_invoice"], "invoiceid"),
        (star.GOODS, raw["nw_raw_order_details"], raw["nw_raw_orders"], "orderid"),
    ], fact)


def near_miss_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order customer codes that miss the goods customers only by case or blanks."""
    return quality.near_miss_ids(
        _table(spark, folder, "goods_orders"), "CustomerID", _table(spark, folder, "goods_customers"), "CustomerID"
    ).withColumnRenamed("raw_id", "order_customer_id").withColumnRenamed("references", "orders")
