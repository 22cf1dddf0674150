"""Physical plans stay on the JVM and never funnel data rows into one task."""

import os
import re

import pytest

from starloom import jobs
from starloom.plans import star
from starloom.plans.raw import RawLayer
from starloom.sources import store

FORBIDDEN = re.compile(r"NestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython|PythonUDF")

REPORTS = [
    "revenue_by_source_quarter", "revenue_by_month", "running_revenue_by_month", "month_over_month_growth",
    "top_products_by_revenue", "top_customers_by_revenue", "sales_by_employee_year", "revenue_by_genre",
    "revenue_by_category", "net_revenue_with_discount", "orphan_lines", "unparseable_dates",
    "invoice_total_reconciliation", "price_deviation_from_list", "customer_first_last_purchase",
    "monthly_active_customers", "customer_cohort_retention", "repeat_purchase_rate", "customer_lifetime_value",
    "basket_size_distribution", "average_order_value", "approx_order_value_quantiles", "support_rep_customer_load",
    "shipping_delay_by_country", "late_shipments", "freight_by_ship_country", "product_pairs_bought_together",
    "approx_top_products", "dedupe_raw_rows", "check_primary_key", "join_lines_to_headers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not FORBIDDEN.search(plan)
    if name.startswith("top_"):
        assert "WindowGroupLimit" in plan


def test_fact_rows_never_pass_one_partition(spark, data_dir, scratch):
    raw = RawLayer.from_store_folder(spark, os.path.join(data_dir, "sf0.001"))
    run = store.Run(spark, scratch + "/dims")
    run.write("dimcustomer", star.dim_customer(raw, check_lengths=False))
    run.write("dimemployee", star.dim_employee(raw))
    run.write("dimproduct", star.dim_product(raw))
    dims = {n: run.read(n) for n in ("dimcustomer", "dimemployee", "dimproduct")}
    rows = star.union_sources([star.fact_sales_invoices(raw, dims), star.fact_sales_orders(raw, dims)])
    plan = _plan(rows)
    assert not FORBIDDEN.search(plan)
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.revenue_by_source_quarter(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") <= 3 for s in schemas)


def test_fact_lines_are_shuffled_to_header_and_product_only(spark, data_dir, scratch):
    raw = RawLayer.from_store_folder(spark, os.path.join(data_dir, "sf0.001"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with large dimensions
    try:
        dims = jobs._stored_dimensions(spark, raw)
        plan = _plan(star.fact_sales_invoices(raw, dims)).splitlines()
    finally:
        spark.conf.set(threshold, before)
    node = re.compile(r"[A-Z]")
    at = next(i for i, line in enumerate(plan) if "FileScan" in line and "Quantity" in line)
    depth, shuffles = node.search(plan[at]).start(), 0
    for line in reversed(plan[:at]):
        found = node.search(line)
        if found and found.start() < depth:
            depth = found.start()
            shuffles += line[depth:].startswith("Exchange hashpartitioning")
    assert shuffles == 2
