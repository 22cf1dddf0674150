"""The sales star: five dimensions around a line-level fact table.

Both store databases are merged into shared dimensions.  Natural ids are
prefixed with the source code (``CHN_`` for the music store, ``NWD_`` for
the goods store) so they cannot collide, and every dimension row gets a
dense surrogate key.  Fact rows are one per sales line with a header; their
keys are looked up against the dimensions written in the same run.

Build order (``build_star_schema``): calendar, source systems, customers,
employees and products are written first and read back, then the fact is
built against the stored dimensions, every primary key is checked, and all
six tables are published together.  A failed or stopped run leaves the
previous star current.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts, date_series
from starloom.functions.keys import line_amount, namespace_key
from starloom.operators.clean import conform, enforce_schema, union_sources
from starloom.operators.joins import enrich_lookup, join_lines_to_headers, lookup_surrogate_key
from starloom.operators.keys import assign_surrogate_keys, check_primary_key
from starloom.session import run_concurrently
from starloom.sources import store

MUSIC, GOODS = "CHN", "NWD"

#: Source systems: (code, name, description).
SOURCE_SYSTEMS = [
    ("CHN", "Chinook", "Digital Music Store"),
    ("NWD", "Northwind", "Physical Goods Store"),
]

#: A third source: the goods store's web shop, loaded if its tables are among the raw ones.
WEB = "WEB"
WEB_SYSTEM = (WEB, "Web shop", "Web Shop of the Physical Goods Store")
WEB_CUSTOMERS, WEB_PURCHASES = "web_raw_customers", "web_raw_purchases"

DEFAULT_CALENDAR = ("2000-01-01", "2030-12-31")

STAR_TABLES = ["dimdate", "dimsource_system", "dimcustomer", "dimemployee", "dimproduct", "factsales"]

# Declared column types of the star tables, in column order.  Stores hold addresses
# of thousands of characters, so an address may have any length.
DIMCUSTOMER_SCHEMA = (
    "customerkey bigint, customer_id varchar(100), company varchar(255), address string, "
    "city varchar(100), state varchar(100), postalcode varchar(50), country varchar(100), "
    "phone varchar(100), email varchar(255), fax varchar(100)"
)
#: The customer columns of a warehouse that limits addresses as well.
DIMCUSTOMER_LIMITS = DIMCUSTOMER_SCHEMA.replace("address string", "address varchar(255)")
DIMEMPLOYEE_SCHEMA = (
    "employeekey bigint, employee_id varchar(100), firstname varchar(255), lastname varchar(255), "
    "title varchar(255), hiredate timestamp_ntz, country varchar(100)"
)
DIMPRODUCT_SCHEMA = (
    "productkey bigint, product_id varchar(100), productname varchar(255), genrekey int, "
    "genrename varchar(255), categorykey int, categoryname varchar(255), composer varchar(255)"
)
FACT_COLUMNS_SCHEMA = (
    "datekey int, customerkey bigint, employeekey bigint, productkey bigint, "
    "sourcesystemkey varchar(50), salesquantity int, unitprice decimal(18,4), totalamount decimal(29,4)"
)
FACTSALES_SCHEMA = "factsalekey bigint, " + FACT_COLUMNS_SCHEMA


# ---------------------------------------------------------------- calendar


def dim_date(spark: SparkSession, start: str | _dt.date = DEFAULT_CALENDAR[0], end: str | _dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end``: key, date and its parts."""
    days = date_series(spark, start, end)
    parts = date_parts(F.col("datum"))
    return days.select(date_key(F.col("datum")).alias("datekey"), *[v.alias(k) for k, v in parts.items()])


def dim_source_system(spark: SparkSession, systems: Sequence[tuple[str, str, str]] = SOURCE_SYSTEMS) -> DataFrame:
    """One row per source system: code, name and description."""
    return spark.createDataFrame(
        systems, "sourcesystemkey string, source_system_name string, description string"
    )


# -------------------------------------------------------------- dimensions

CUSTOMER_COLS = ["company", "address", "city", "state", "postalcode", "country", "phone", "email", "fax"]


def music_customers(chn: DataFrame, extra: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Music customers on the shared customer columns, and ``extra`` ones."""
    return conform(
        chn,
        [("customer_id", namespace_key(MUSIC, "customerid"), "string")]
        + [(c, c, "string") for c in CUSTOMER_COLS]
        + list(extra),
    )


def goods_customers(nwd: DataFrame, extra: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Goods customers on the shared customer columns, and ``extra`` ones: company
    name as company, region as state, no email."""
    return conform(
        nwd,
        [
            ("customer_id", namespace_key(GOODS, "customerid"), "string"),
            ("company", "companyname", "string"),
            ("address", "address", "string"),
            ("city", "city", "string"),
            ("state", "region", "string"),
            ("postalcode", "postalcode", "string"),
            ("country", "country", "string"),
            ("phone", "phone", "string"),
            ("email", None, "string"),
            ("fax", "fax", "string"),
            *extra,
        ],
    )


def web_customers(web: DataFrame) -> DataFrame:
    """Web shop accounts on the shared customer columns: no state and no fax."""
    absent = {"company": "companyname", "state": None, "fax": None}
    return conform(
        web,
        [("customer_id", namespace_key(WEB, "webcustomerid"), "string")]
        + [(c, absent.get(c, c), "string") for c in CUSTOMER_COLS],
    )


def conformed_customers(raw: Mapping[str, DataFrame]) -> DataFrame:
    """All sources' customers on the shared customer columns (no key yet)."""
    frames = [music_customers(raw["chinook_raw_customer"]), goods_customers(raw["nw_raw_customers"])]
    if WEB_CUSTOMERS in raw:
        frames.append(web_customers(raw[WEB_CUSTOMERS]))
    return union_sources(frames)


def dim_customer(raw: Mapping[str, DataFrame], check_lengths: bool = True) -> DataFrame:
    """Customer dimension: both stores stacked under one surrogate key.

    Text longer than its declared length fails the job; ``check_lengths``
    is switched off only for work copies used to look up keys, whose keys
    are the same.
    """
    keyed = assign_surrogate_keys(conformed_customers(raw), "customerkey", ["customer_id"], stage_input=False)
    return enforce_schema(keyed, DIMCUSTOMER_SCHEMA, check_lengths=check_lengths)


def conformed_employees(raw: Mapping[str, DataFrame], with_source: bool = False) -> DataFrame:
    """Both stores' employees on the shared employee columns (no key yet)."""
    frames = []
    for code, name in ((MUSIC, "chinook_raw_employee"), (GOODS, "nw_raw_employees")):
        df = raw[name]
        frames.append(
            conform(
                df,
                [
                    ("employee_id", namespace_key(code, "employeeid"), "string"),
                    ("firstname", "firstname", "string"),
                    ("lastname", "lastname", "string"),
                    ("title", "title", "string"),
                    ("hiredate", "hiredate", "timestamp_ntz"),
                    ("country", "country", "string"),
                ]
                + ([("source_code", F.lit(code), "string")] if with_source else []),
            )
        )
    return union_sources(frames)


def dim_employee(raw: Mapping[str, DataFrame], check_lengths: bool = True) -> DataFrame:
    """Employee dimension: both stores stacked under one surrogate key."""
    keyed = assign_surrogate_keys(conformed_employees(raw), "employeekey", ["employee_id"], stage_input=False)
    return enforce_schema(keyed, DIMEMPLOYEE_SCHEMA, check_lengths=check_lengths)


def tracks_with_genre(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Music tracks with their genre name; unknown genres keep a NULL name."""
    return enrich_lookup(raw["chinook_raw_track"], raw["chinook_raw_genre"], "genreid", [("name", "genrename")])


def conformed_products(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Tracks and goods products on the shared product columns (no key yet)."""
    tracks = tracks_with_genre(raw)
    products = enrich_lookup(
        raw["nw_raw_products"], raw["nw_raw_categories"], "categoryid", [("categoryname", "categoryname")]
    )
    music = conform(
        tracks,
        [
            ("product_id", namespace_key(MUSIC, "trackid"), "string"),
            ("productname", "name", "string"),
            ("genrekey", "genreid", "bigint"),
            ("genrename", "genrename", "string"),
            ("categorykey", None, "bigint"),
            ("categoryname", None, "string"),
            ("composer", "composer", "string"),
        ],
    )
    goods = conform(
        products,
        [
            ("product_id", namespace_key(GOODS, "productid"), "string"),
            ("productname", "productname", "string"),
            ("genrekey", None, "bigint"),
            ("genrename", None, "string"),
            ("categorykey", "categoryid", "bigint"),
            ("categoryname", "categoryname", "string"),
            ("composer", None, "string"),
        ],
    )
    return union_sources([music, goods])


def dim_product(raw: Mapping[str, DataFrame], check_lengths: bool = True) -> DataFrame:
    """Product dimension: tracks (genre, composer) and goods (category)."""
    keyed = assign_surrogate_keys(conformed_products(raw), "productkey", ["product_id"], stage_input=False)
    return enforce_schema(keyed, DIMPRODUCT_SCHEMA, check_lengths=check_lengths)


# ------------------------------------------------------------------- facts


def invoice_line_pairs(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Music invoice lines paired with their invoice (inner join)."""
    return join_lines_to_headers(
        raw["chinook_raw_invoice_line"], raw["chinook_raw_invoice"], "invoiceid",
        ["customerid", "invoicedate"],
    )


def order_detail_pairs(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Goods order details paired with their order (inner join)."""
    return join_lines_to_headers(
        raw["nw_raw_order_details"], raw["nw_raw_orders"], "orderid",
        ["customerid", "employeeid", "orderdate"],
    )


def invoices_with_rep(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Invoices with the support rep of their customer, found in the raw customer table."""
    invoices = raw["chinook_raw_invoice"]
    reps = raw["chinook_raw_customer"].select(F.col("customerid").alias("_served"), "supportrepid")
    return invoices.join(reps, invoices["customerid"] == reps["_served"], "left").drop("_served")


def _header_columns(code: str, date: str, customer: str, employee: str) -> list[Column]:
    """A header's date and the natural ids of what it refers to."""
    return [
        date_key(F.col(date)).alias("datekey"),
        namespace_key(code, customer).alias("customer_id"),
        namespace_key(code, employee).alias("employee_id"),
    ]


def _line_columns(code: str, product: str) -> list[Column]:
    """A line's product, by natural id, and its measures."""
    return [
        namespace_key(code, product).alias("product_id"),
        F.col("quantity").cast("int").alias("salesquantity"),
        F.col("unitprice").cast("decimal(18,4)").alias("unitprice"),
    ]


def _of_source(code: str, header: str) -> list[Column]:
    return [F.lit(code).alias("sourcesystemkey"), F.col(header).cast("bigint").alias("header_id")]


def music_to_load(raw: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Music lines and invoices with the natural ids of what they refer to.  The
    employee is the support rep of the invoice's customer."""
    source = _of_source(MUSIC, "invoiceid")
    return (
        raw["chinook_raw_invoice_line"].select(*source, *_line_columns(MUSIC, "trackid")),
        invoices_with_rep(raw).select(*source, *_header_columns(MUSIC, "invoicedate", "customerid", "supportrepid")),
    )


def goods_to_load(raw: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Goods lines and orders with the natural ids of what they refer to."""
    source = _of_source(GOODS, "orderid")
    return (
        raw["nw_raw_order_details"].select(*source, *_line_columns(GOODS, "productid")),
        raw["nw_raw_orders"].select(*source, *_header_columns(GOODS, "orderdate", "customerid", "employeeid")),
    )


def web_purchases_to_load(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Web shop purchases of goods products, at the product's list price."""
    prices = raw["nw_raw_products"].groupBy(F.col("productid").alias("_priced")).agg(F.max("unitprice").alias("unitprice"))
    bought = raw[WEB_PURCHASES].withColumn("employeeid", F.lit(None).cast("bigint"))
    priced = bought.join(prices, bought["productid"] == prices["_priced"], "left")
    return priced.select(
        *_of_source(WEB, "purchaseid"),
        *_header_columns(WEB, "purchasedat", "webcustomerid", "employeeid"),
        *_line_columns(GOODS, "productid"),
    )


def _header_keys(headers: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Swap the natural ids of customer and employee for surrogate keys."""
    for dim, natural_id, key in (("dimcustomer", "customer_id", "customerkey"), ("dimemployee", "employee_id", "employeekey")):
        headers = lookup_surrogate_key(headers, dims[dim], F.col(natural_id), natural_id, key).drop(natural_id)
    return headers


def resolve_keys(
    sources: Sequence[tuple[DataFrame, DataFrame]],
    dims: Mapping[str, DataFrame],
    keep_header: bool = False,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Fact rows (without the fact key) for ``(lines, headers)`` with natural ids.

    Customers and employees are looked up for each header, before the far more
    numerous lines join it, so lines are only shuffled to their header and to their
    product.  Ids carry their source's prefix, so all sources share one lookup for
    each dimension.  ``paired`` lines bring their header's columns themselves.
    ``keep_header`` adds the invoice or order id as ``header_id``.
    """
    lines, headers = (union_sources(frames) for frames in zip(*sources))
    sold = join_lines_to_headers(lines, _header_keys(headers, dims), ["sourcesystemkey", "header_id"])
    if paired is not None:
        sold = union_sources([sold, _header_keys(paired, dims)])
    return lookup_surrogate_key(sold, dims["dimproduct"], F.col("product_id"), "product_id", "productkey").select(
        *(["header_id"] if keep_header else []),
        "datekey",
        F.col("customerkey").cast("bigint"),
        F.col("employeekey").cast("bigint"),
        F.col("productkey").cast("bigint"),
        "sourcesystemkey",
        "salesquantity",
        "unitprice",
        line_amount("salesquantity", "unitprice").alias("totalamount"),
    )


def fact_sales_invoices(raw: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], keep_header: bool = False) -> DataFrame:
    """Music fact rows: one per invoice line with an invoice."""
    return resolve_keys([music_to_load(raw)], dims, keep_header)


def fact_sales_orders(raw: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], keep_header: bool = False) -> DataFrame:
    """Goods fact rows: one per order detail with an order."""
    return resolve_keys([goods_to_load(raw)], dims, keep_header)


FACT_ORDER = ["sourcesystemkey", "datekey", "customerkey", "employeekey", "productkey",
              "salesquantity", "unitprice", "totalamount"]


def fact_rows(raw: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """All sources' fact rows without the fact key.

    Reports that count or sum fact rows start here: numbering the rows
    needs a sort of the whole fact, which they do not need.
    """
    web = web_purchases_to_load(raw) if WEB_PURCHASES in raw else None
    return resolve_keys([music_to_load(raw), goods_to_load(raw)], dims, paired=web)


def fact_sales(raw: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """All sources' fact rows under one key sequence, ordered by source."""
    keyed = assign_surrogate_keys(fact_rows(raw, dims), "factsalekey", FACT_ORDER)
    return enforce_schema(keyed, FACTSALES_SCHEMA)


# ------------------------------------------------------------------- build


def _check_keys(run: store.Run) -> None:
    """Every star table's first column must be a non-NULL unique key.

    Tables stored in key order are proven in one scan; others are checked
    with a grouped count (see :func:`starloom.operators.keys.check_primary_key`).
    """
    problems = []
    for name in STAR_TABLES:
        df = run.read(name)
        try:
            check_primary_key(df, [df.columns[0]], name)
        except ValueError as exc:
            problems.append(str(exc))
    if problems:
        raise store.PublishError("; ".join(problems))


def build_star_schema(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    root: str,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
    stop_after: str | None = None,
) -> store.Run:
    """Rebuild all six star tables as one run under ``root`` and publish it.

    Dimensions are written first and read back, so the fact resolves its
    keys against exactly the stored dimension rows.  Every table's first
    column must be non-NULL and unique and every text value must fit its
    declared length; otherwise nothing is published.  ``stop_after`` names a
    table after which the build stops without publishing (used to rehearse
    recovery from an interrupted run).
    """
    run = store.Run(spark, root)
    systems = SOURCE_SYSTEMS + [WEB_SYSTEM] * (WEB_PURCHASES in raw)

    def write(name: str, df: DataFrame) -> None:
        run.write(name, df)
        if stop_after == name:
            raise store.PublishError(f"build stopped after {name}")

    builders = [
        ("dimdate", lambda: dim_date(spark, *calendar)),
        ("dimsource_system", lambda: dim_source_system(spark, systems)),
        ("dimcustomer", lambda: dim_customer(raw)),
        ("dimemployee", lambda: dim_employee(raw)),
        ("dimproduct", lambda: dim_product(raw)),
    ]
    if stop_after is None:
        run_concurrently([lambda n=n, b=b: run.write(n, b()) for n, b in builders])
    else:
        for name, build in builders:
            write(name, build())
    dims = {n: run.read(n) for n in ("dimcustomer", "dimemployee", "dimproduct")}
    write("factsales", fact_sales(raw, dims))
    _check_keys(run)
    run.publish()
    return run


def star_report(run: store.Run) -> DataFrame:
    """Rows written per star table in a run."""
    return run.report(STAR_TABLES)


def source_summary(run: store.Run) -> DataFrame:
    """Per source system of a built star: customers, fact rows, missing keys and revenue."""
    source_of = F.substring_index("customer_id", "_", 1).alias("sourcesystemkey")
    customers = run.read("dimcustomer").groupBy(source_of).agg(F.count(F.lit(1)).alias("customers"))
    missing = ["datekey", "customerkey", "productkey"]
    facts = run.read("factsales").groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(key).isNull()).alias(f"null_{key}") for key in missing],
        F.sum("totalamount").cast("decimal(38,4)").alias("revenue"),
    )
    counts = ["customers", "fact_rows", *[f"null_{key}" for key in missing]]
    per_source = run.read("dimsource_system").select("sourcesystemkey").join(customers, "sourcesystemkey", "left")
    return per_source.join(facts, "sourcesystemkey", "left").select(
        "sourcesystemkey", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "revenue"
    )
