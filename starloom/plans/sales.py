"""Sales lines: every line paired with its header, before any key lookup.

Reports that only need dates, sources, natural ids and amounts start here
rather than from the fact table: the pairs carry the same quantities and
amounts as the fact rows, plus the header id and the natural ids, and need
no dimension joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.keys import line_amount, namespace_key
from starloom.operators.clean import union_sources
from starloom.operators.joins import join_lines_to_headers
from starloom.plans.star import GOODS, MUSIC, invoice_line_pairs, invoices_with_rep, order_detail_pairs


def _measures() -> list:
    return [
        F.col("quantity").cast("int").alias("salesquantity"),
        F.col("unitprice").cast("decimal(18,4)").alias("unitprice"),
        line_amount("quantity", "unitprice").alias("totalamount"),
    ]


def music_sales_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Music invoice lines paired with their invoice, on the sales-line columns."""
    pairs = invoice_line_pairs(raw)
    return pairs.select(
        F.lit(MUSIC).alias("sourcesystemkey"),
        F.col("invoiceid").alias("header_id"),
        namespace_key(MUSIC, F.col("customerid")).alias("customer_id"),
        namespace_key(MUSIC, F.col("trackid")).alias("product_id"),
        F.col("invoicedate").alias("sale_ts"),
        date_key(F.col("invoicedate")).alias("datekey"),
        *_measures(),
    )


def goods_sales_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Goods order details paired with their order, on the sales-line columns."""
    pairs = order_detail_pairs(raw)
    return pairs.select(
        F.lit(GOODS).alias("sourcesystemkey"),
        F.col("orderid").alias("header_id"),
        namespace_key(GOODS, F.col("customerid")).alias("customer_id"),
        namespace_key(GOODS, F.col("productid")).alias("product_id"),
        F.col("orderdate").alias("sale_ts"),
        date_key(F.col("orderdate")).alias("datekey"),
        *_measures(),
    )


def sales_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Line-header pairs of both stores.

    Columns: sourcesystemkey, header_id, customer_id and product_id
    (source-prefixed natural ids, NULL when the raw id is NULL), sale_ts
    (parsed header date), datekey, salesquantity, unitprice, totalamount.
    Repeated lines and repeated header rows multiply, as in the fact.
    """
    return union_sources([music_sales_lines(raw), goods_sales_lines(raw)])


def sales_lines_with_employee(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Sales lines with the credited employee's prefixed id.

    Music lines credit the invoice customer's support rep (through the raw
    customer table); goods lines credit the order's employee.
    """
    music = join_lines_to_headers(
        raw["chinook_raw_invoice_line"], invoices_with_rep(raw), "invoiceid", ["supportrepid", "invoicedate"]
    ).select(
        F.lit(MUSIC).alias("sourcesystemkey"),
        namespace_key(MUSIC, F.col("supportrepid")).alias("employee_id"),
        F.col("invoicedate").alias("sale_ts"),
        line_amount("quantity", "unitprice").alias("totalamount"),
    )
    goods = order_detail_pairs(raw).select(
        F.lit(GOODS).alias("sourcesystemkey"),
        namespace_key(GOODS, F.col("employeeid")).alias("employee_id"),
        F.col("orderdate").alias("sale_ts"),
        line_amount("quantity", "unitprice").alias("totalamount"),
    )
    return union_sources([music, goods])
