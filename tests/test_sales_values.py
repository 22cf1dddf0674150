"""The product dimension, the sales fact and reports on it against rows worked out by hand.

Both stores use the same small ids for different things, so a lookup in the
wrong store or the wrong table gives another row.  All rows are made up.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom import jobs

TABLES = {
    "music_genre": [(1, "Jazz"), (2, "Folk")],
    "music_employee": {"EmployeeId": [1, 2], "LastName": ["Ames", "Boyd"]},
    "music_customer": {"CustomerId": [1, 2], "SupportRepId": [2, None], "Country": ["Chad", "Peru"]},
    "music_track": {"TrackId": [1, 2], "Name": ["Tune", "Song"], "GenreId": [2, 9], "Composer": ["Ida", None]},
    "music_invoice": {"InvoiceId": [1, 2], "CustomerId": [1, 2], "InvoiceDate": ["2020-02-03 10:00:00", "TBD"]},
    "music_invoice_line": {
        "InvoiceLineId": [1, 2, 3, 4], "InvoiceId": [1, 1, 2, 7], "TrackId": [1, 5, 2, 1],
        "UnitPrice": [0.99, 2.0, None, 1.0], "Quantity": [3, 1, 2, 1],
    },
    "goods_categories": {"CategoryID": [1], "CategoryName": ["Tools"]},
    "goods_employees": {"EmployeeID": [1, 2], "LastName": ["Cole", "Dunn"]},
    "goods_customers": {"CustomerID": ["A", "B"], "CompanyName": ["Able", "Best"], "Country": ["Oman", "Mali"]},
    "goods_products": {"ProductID": [1, 2], "ProductName": ["Saw", "Nail"], "CategoryID": [1, None]},
    "goods_orders": {"OrderID": [1, 2], "CustomerID": ["B", "X"], "EmployeeID": [1, -1], "OrderDate": ["2021-05-06", "05/06/2021"]},
    "goods_order_details": {"OrderID": [1, 1, 2, 3], "ProductID": [1, 2, 1, 1], "UnitPrice": [10.5, 0.25, 4.0, 1.0], "Quantity": [2, 100, 1, 1], "Discount": [0.1, 0.0, 0.0, 0.0]},
}

#: Source, date key, customer, employee, product, quantity, price, amount.
FACT = {
    ("CHN", 20200203, "CHN_1", "CHN_2", "CHN_1", 3, Decimal("0.9900"), Decimal("2.9700")),
    ("CHN", 20200203, "CHN_1", "CHN_2", None, 1, Decimal("2.0000"), Decimal("2.0000")),
    ("CHN", None, "CHN_2", None, "CHN_2", 2, None, None),
    ("NWD", 20210506, "NWD_B", "NWD_1", "NWD_1", 2, Decimal("10.5000"), Decimal("21.0000")),
    ("NWD", 20210506, "NWD_B", "NWD_1", "NWD_2", 100, Decimal("0.2500"), Decimal("25.0000")),
    ("NWD", None, None, None, "NWD_1", 1, Decimal("4.0000"), Decimal("4.0000")),
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """A folder of these tables with all their usual columns; those not named are NULL."""
    made = tmp_path_factory.mktemp("stores")
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        if not name.startswith(("music_", "goods_")):
            continue
        schema = pq.read_schema(os.path.join(data_dir, "sf0.001", name))
        columns = TABLES.get(name.removesuffix(".parquet"), {})
        if isinstance(columns, list):
            columns = dict(zip(schema.names, zip(*columns)))
        rows = len(next(iter(columns.values()), []))
        values = [pa.array(columns.get(field.name, [None] * rows), field.type) for field in schema]
        pq.write_table(pa.table(values, schema=pa.schema([pa.field(f.name, f.type) for f in schema])), made / name)
    return str(made)


def test_products_of_both_stores(spark, folder):
    assert {tuple(row) for row in jobs.dim_product(spark, folder).collect()} == {
        (1, "CHN_1", "Tune", 2, "Folk", None, None, "Ida"),
        (2, "CHN_2", "Song", 9, None, None, None, None),
        (3, "NWD_1", "Saw", None, None, 1, "Tools", None),
        (4, "NWD_2", "Nail", None, None, None, None, None),
    }


def test_order_lines_find_their_product(spark, folder):
    found = {tuple(row) for row in jobs.lookup_surrogate_key(spark, folder).collect()}
    assert found == {(1, 1, 2, 3, "NWD_1"), (1, 2, 100, 4, "NWD_2"), (2, 1, 1, 3, "NWD_1"), (3, 1, 1, 3, "NWD_1")}


@pytest.mark.parametrize("job", ["fact_sales", "fact_sales_invoices", "fact_sales_orders"])
def test_fact_rows(spark, folder, job):
    ids = {}
    for name in ("customer", "employee", "product"):
        rows = getattr(jobs, f"dim_{name}")(spark, folder).collect()
        ids[name] = {None: None} | {row[f"{name}key"]: row[f"{name}_id"] for row in rows}
    rows = getattr(jobs, job)(spark, folder).collect()
    found = {
        (
            row.sourcesystemkey, row.datekey, ids["customer"][row.customerkey], ids["employee"][row.employeekey],
            ids["product"][row.productkey], row.salesquantity, row.unitprice, row.totalamount,
        )
        for row in rows
    }
    source = {"fact_sales_invoices": ["CHN"], "fact_sales_orders": ["NWD"]}.get(job, ["CHN", "NWD"])
    assert found == {row for row in FACT if row[0] in source} and len(rows) == len(found)
    if job == "fact_sales":
        assert [row.factsalekey for row in sorted(rows, key=lambda row: row.factsalekey)] == [1, 2, 3, 4, 5, 6]
        assert max(row.factsalekey for row in rows if row.sourcesystemkey == "CHN") == 3


def test_reports_on_the_fact(spark, folder):
    found = lambda job: {tuple(row) for row in job(spark, folder).collect()}
    assert found(jobs.sales_by_customer_country) == {
        ("CHN", "Chad", 2, Decimal("4.9700")), ("CHN", "Peru", 1, None), ("NWD", "Mali", 2, Decimal("46.0000")), ("NWD", None, 1, Decimal("4.0000")),
    }
    # Fact rows, then those without a date, customer, employee and product.
    assert found(jobs.unmatched_fact_lookups) == {("CHN", 3, 1, 0, 1, 1), ("NWD", 3, 1, 1, 1, 0)}
    # Lines, those without a header, with one, fact rows, and those added by ids held twice.
    assert found(jobs.fact_reconciliation) == {("CHN", 4, 1, 3, 3, 0), ("NWD", 4, 1, 3, 3, 0)}
