import os
from collections import Counter

from starloom.streaming.dedupe import dedupe_stream
from starloom.streaming.revenue import current_daily_revenue, maintain_daily_revenue
from starloom.streaming.sources import stream_table


def _split(spark, df, folder, parts):
    for i in range(parts):
        df.where(f"pmod(hash(*), {parts}) = {i}").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_dedupe_across_batches_and_restart(spark, scratch):
    rows = [(1, 2, 1.5, 3), (1, 2, 1.5, 3), (2, None, None, 1), (2, None, None, 1), (3, 4, 2.0, 5)]
    df = spark.createDataFrame(rows * 3, "a long, b long, c double, d long")
    incoming = os.path.join(scratch, "in")
    os.makedirs(incoming)
    # Copies of the same rows arrive in different files, first one file, then the rest after a restart.
    for i in range(3):
        df.coalesce(1).write.parquet(os.path.join(scratch, f"stage{i}"))
        name = [f for f in os.listdir(os.path.join(scratch, f"stage{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"stage{i}", name), os.path.join(incoming, f"rows{i}.parquet"))
        stream = stream_table(spark, incoming, "rows*.parquet", df.schema, max_files_per_trigger=1)
        dedupe_stream(stream, scratch + "/sink", scratch + "/ckpt")
    got = Counter(tuple(r) for r in spark.read.parquet(scratch + "/sink").collect())
    assert got == Counter(set(rows))


def test_daily_revenue_folds_late_invoices(spark, scratch):
    invoices = spark.createDataFrame(
        [(1, "2021-01-01 10:00:00"), (2, "2021-01-02"), (3, "junk"), (4, "2021-01-01T23:00:00.000"), (5, "2021-01-03")],
        "InvoiceId long, InvoiceDate string",
    )
    lines = spark.createDataFrame([(1, 1.0, 2), (2, 2.5, 1), (3, 1.0, 1), (4, 0.5, 4), (4, None, 1)],
                                  "InvoiceId long, UnitPrice double, Quantity long")
    incoming = os.path.join(scratch, "inv")
    os.makedirs(incoming)
    # The late invoice 4 (for 2021-01-01) arrives in a second batch after a restart.
    batches = [invoices.where("InvoiceId <> 4"), invoices.where("InvoiceId = 4")]
    for i, b in enumerate(batches):
        b.coalesce(1).write.parquet(os.path.join(scratch, f"b{i}"))
        name = [f for f in os.listdir(os.path.join(scratch, f"b{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"b{i}", name), os.path.join(incoming, f"inv{i}.parquet"))
        stream = stream_table(spark, incoming, "inv*.parquet", invoices.schema)
        maintain_daily_revenue(stream, lines, scratch + "/sink", scratch + "/ckpt")
    got = {str(r.day): (r.invoices, float(r.revenue)) for r in current_daily_revenue(spark, scratch + "/sink").collect()}
    assert got == {"2021-01-01": (2, 4.0), "2021-01-02": (1, 2.5)}


def test_invoice_line_stream_equals_batch_fact_after_restart(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from starloom.plans import star
    from starloom.plans.raw import RawLayer
    from starloom.sources import store
    from starloom.streaming.facts import load_invoice_lines_to_fact

    folder = os.path.join(data_dir, "sf0.001")
    raw = RawLayer.from_store_folder(spark, folder)
    run = store.Run(spark, scratch + "/dims")
    for name, build in (("dimcustomer", star.dim_customer), ("dimemployee", star.dim_employee),
                        ("dimproduct", star.dim_product)):
        run.write(name, build(raw))
    dims = {n: run.read(n) for n in ("dimcustomer", "dimemployee", "dimproduct")}
    lines = spark.read.parquet(os.path.join(folder, "music_invoice_line.parquet"))
    incoming = os.path.join(scratch, "lines")
    os.makedirs(incoming)
    halves = [lines.where(F.col("InvoiceLineId") % 2 == i) for i in (0, 1)]
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(os.path.join(scratch, f"h{i}"))
        name = [f for f in os.listdir(os.path.join(scratch, f"h{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"h{i}", name), os.path.join(incoming, f"lines{i}.parquet"))
        stream = stream_table(spark, incoming, "lines*.parquet", lines.schema)
        load_invoice_lines_to_fact(stream, raw, dims, scratch + "/sink", scratch + "/ckpt")
    got = Counter(tuple(r) for r in spark.read.parquet(scratch + "/sink").collect())
    expected = Counter(tuple(r) for r in star.fact_sales_invoices(raw, dims).collect())
    assert got == expected
