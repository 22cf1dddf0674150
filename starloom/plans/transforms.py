"""Run a folder of Spark SQL files as one all-or-nothing unit.

A file holds any number of statements, separated by semicolons, such as a
``CREATE TABLE`` and the ``INSERT``s that fill it.  Files run in string order of
their names (``10_a.sql`` before ``2_b.sql``), and each statement sees the
results of all before it.  Tables are created in a database of the run's own,
which lies in a new run of a versioned table store.  The run is published only
after every statement has succeeded, so the first error leaves the previously
published tables untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import tasks_to_join
from starloom.sources import fs, store


def transform_files(spark: SparkSession, sql_dir: str) -> list[str]:
    """``.sql`` file names of a folder in string order."""
    return sorted(name for name, is_dir in fs.list_dir(spark, sql_dir) if not is_dir and name.endswith(".sql"))


def run_script(spark: SparkSession, text: str) -> None:
    """Run all statements of ``text``; the last one may lack its semicolon.

    Spark parses the whole script before it runs any of it, so a syntax error
    runs nothing.
    """
    try:
        spark.sql(f"BEGIN\n{text}\nEND")
    except ParseException:
        spark.sql(f"BEGIN\n{text}\n;\nEND")


def run_sql_transforms(spark: SparkSession, sql_dir: str, inputs: Mapping[str, DataFrame], target: str) -> store.Run:
    """Register ``inputs`` as views, run every file, publish all tables created.

    The run's database stays in the session's catalog.  While the files run it is
    the session's current database.

    Many input rows are shuffled to more tasks, which Spark may not merge while the
    files run: it goes by bytes, and ids and amounts compress so well that a merged
    task can take gigabytes to sort.
    """
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    tasks = tasks_to_join(sum(df.count() for df in inputs.values()))
    settings = {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": False} if tasks > 1 else {}
    usual = {name: spark.conf.get(name) for name in settings}
    run = store.Run(spark, target)
    database = "starloom_" + run.run_id.replace("-", "_").lower()
    before = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run.path}'")
    spark.catalog.setCurrentDatabase(database)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for file_name in transform_files(spark, sql_dir):
            run_script(spark, fs.read_text(spark, f"{sql_dir.rstrip('/')}/{file_name}"))
    finally:
        spark.catalog.setCurrentDatabase(before)
        for name, value in usual.items():
            spark.conf.set(name, value)
    for table in spark.catalog.listTables(database):
        if table.tableType == "MANAGED":
            run.row_counts[table.name] = spark.table(f"{database}.{table.name}").count()
    run.publish()
    return run
