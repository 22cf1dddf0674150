"""Versioned tables with all-or-nothing publication.

A *run* is a folder ``<root>/<run_id>/`` holding one sub-folder per table.
A run becomes visible only when its manifest file ``_PUBLISHED`` is created,
after every table is written and checked.  Readers pick the newest published
run and read every table from it, so a run stopped midway (or one whose
checks failed) is never seen and needs no cleanup; the previous published
run stays current.  Nothing is overwritten or deleted: replacing a table
means publishing a newer run.  Retention of old runs is an operational
choice left to the storage owner.

Row counts are taken during the write with ``DataFrame.observe``, so
reporting rows landed costs no second pass over the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_run_id
from starloom.sources import fs

MANIFEST = "_PUBLISHED"


class PublishError(RuntimeError):
    """A run failed a check and was not published."""


@dataclass
class Run:
    """A run being written: tables go under ``path`` until :meth:`publish`."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    row_counts: dict[str, int] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.run_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write one table of the run and return its row count."""
        obs = Observation(f"rows_{name}_{self.run_id}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        rows = int(obs.get["rows"])
        self.row_counts[name] = rows
        return rows

    def read(self, name: str) -> DataFrame:
        """Read back a table written in this run (published or not)."""
        return self.spark.read.parquet(self.table_path(name))

    def publish(self) -> None:
        """Make the run current.  The manifest is created last and never
        overwritten, so publication is a single atomic file creation."""
        payload = json.dumps({"run_id": self.run_id, "row_counts": self.row_counts})
        fs.write_text(self.spark, f"{self.path}/{MANIFEST}", payload)

    def report(self, names: Sequence[str] | None = None) -> DataFrame:
        """``(table_name, row_count)`` for the tables of this run."""
        names = list(names) if names is not None else list(self.row_counts)
        rows = [(n, int(self.row_counts[n])) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of published runs under ``root``, newest first."""
    runs = [name for name, is_dir in fs.list_dir(spark, root) if is_dir and not name.startswith(("_", "."))]
    runs.sort(reverse=True)
    return [r for r in runs if fs.exists(spark, f"{root.rstrip('/')}/{r}/{MANIFEST}")]


def current_run(spark: SparkSession, root: str) -> str | None:
    """Newest published run id, checking run folders newest first."""
    runs = sorted(
        (name for name, is_dir in fs.list_dir(spark, root) if is_dir and not name.startswith(("_", "."))),
        reverse=True,
    )
    for run_id in runs:
        if fs.exists(spark, f"{root.rstrip('/')}/{run_id}/{MANIFEST}"):
            return run_id
    return None


def manifest(spark: SparkSession, root: str, run_id: str | None = None) -> dict:
    """The manifest (run id and row counts) of a published run, newest by default."""
    run_id = run_id or current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    return json.loads(fs.read_text(spark, f"{root.rstrip('/')}/{run_id}/{MANIFEST}"))


def read_published(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Read table ``name`` from the newest published run (or ``run_id``)."""
    run_id = run_id or current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{run_id}/{name}")


def published_report(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` of the current published run."""
    counts = manifest(spark, root)["row_counts"]
    names = list(names) if names is not None else list(counts)
    return spark.createDataFrame(
        [(n, int(counts[n])) for n in names], "table_name string, row_count bigint"
    )


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame | Callable[[Run], DataFrame]],
    checks: Callable[[Run], None] | None = None,
) -> Run:
    """Write several tables as one run, check them, then publish all at once.

    Values of ``tables`` are DataFrames or callables receiving the run (so a
    later table can read back an earlier one of the same run).  ``checks``
    receives the run after all writes and raises to stop publication.
    """
    run = Run(spark, root)
    for name, source in tables.items():
        df = source(run) if callable(source) else source
        run.write(name, df)
    if checks is not None:
        checks(run)
    run.publish()
    return run


def write_replace(df: DataFrame, root: str, name: str = "data") -> DataFrame:
    """Replace a table's schema and rows; reruns are idempotent.

    The new rows become current in one step and the earlier version is no
    longer read.  No index or row-number column is added.  Returns the
    published table read back.
    """
    run = publish_tables(df.sparkSession, root, {name: df})
    return read_published(df.sparkSession, root, name, run.run_id)


def create_table_as(spark: SparkSession, root: str, query: str | DataFrame, name: str = "data") -> DataFrame:
    """Replace the table at ``root`` (if present) by a query's result.

    ``query`` is a DataFrame or Spark SQL text; the table takes exactly the
    query's schema and rows.
    """
    df = spark.sql(query) if isinstance(query, str) else query
    return write_replace(df, root, name)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows as new files; existing files are never rewritten."""
    df.write.mode("append").parquet(path)


def insert_select(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    identity: str,
    columns: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> None:
    """Append ``rows`` into named columns of a table with an identity key.

    The identity continues from the table's current maximum (0 when empty).
    ``rows`` supplies ``columns`` in order; the key is assigned in
    ``order_by`` order (default: the supplied columns).
    """
    from starloom.operators.keys import assign_surrogate_keys

    target = spark.read.parquet(path)
    current_max = target.agg(F.coalesce(F.max(identity), F.lit(0)).alias("m")).collect()[0]["m"]
    named = rows.toDF(*columns)
    keyed = assign_surrogate_keys(named, identity, order_by or list(columns), start=int(current_max) + 1)
    ordered = keyed.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    append_rows(ordered, path)


def create_empty(spark: SparkSession, path: str, ddl: str) -> None:
    """Create an empty table with a declared schema."""
    spark.createDataFrame([], ddl).write.mode("errorifexists").parquet(path)


def register_published_views(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> str:
    """Register temporary views of the newest published run's tables.

    All views point at the same run, so SQL over several of them (say, the
    fact joined to its dimensions) reads one consistent star.  Returns the
    run id.
    """
    run_id = current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    tables = list(names) if names is not None else list(manifest(spark, root, run_id)["row_counts"])
    for name in tables:
        read_published(spark, root, name, run_id).createOrReplaceTempView(name)
    return run_id


def publish_views(run: Run, names: Sequence[str]) -> None:
    """Point the catalog's views ``names`` at the tables of a published run.

    Unlike :func:`register_published_views` these outlast the session, if the
    catalog does.  A view of an earlier run is replaced in one step, so each name
    can be queried at any time.
    """
    for name in names:
        run.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{run.table_path(name)}`")


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The columns of the catalog's tables and views ``names``, with how many rows fill each."""
    frames = []
    for name in names:
        table = spark.table(name)
        columns = F.array(*[
            F.struct(
                F.lit(i).alias("position"), F.lit(column).alias("column_name"), F.lit(dtype).alias("data_type"),
                F.count(column).alias("filled_rows"),
            )
            for i, (column, dtype) in enumerate(table.dtypes, 1)
        ])
        frames.append(table.agg(columns.alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    described = frames[0]
    for frame in frames[1:]:
        described = described.unionByName(frame)
    return described
