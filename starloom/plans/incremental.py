"""Incremental loads: dimension upserts and fact appends that load each header once.

Both keep existing surrogate keys: new rows are numbered from the
current maximum upward with the distributed numbering of
:mod:`starloom.operators.keys`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys
from starloom.session import new_run_id
from starloom.sources import fs, store


def latest_version_per_id(rows: DataFrame, id_col: str, attrs: Sequence[str]) -> DataFrame:
    """One delivered version per non-NULL id: the greatest attribute tuple.

    A grouped ``max`` of a struct is deterministic and partially aggregated
    per map partition, so an id delivered many times costs one row per
    partition in the shuffle.
    """
    return (
        rows.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(F.struct(*attrs)).alias("_v"))
        .select(id_col, *[F.col(f"_v.{a}").alias(a) for a in attrs])
    )


def upsert_dimension(existing: DataFrame, delivered: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Merge delivered rows into a dimension without renumbering keys.

    Known ids keep their key (the smallest, if the dimension held the id
    more than once) and take the delivered attributes; ids not delivered keep
    their stored attributes; new ids get keys above the current maximum.
    One row per distinct non-NULL id.
    """
    attrs = [c for c in existing.columns if c not in (key_col, id_col)]
    fresh = latest_version_per_id(delivered.select(id_col, *attrs), id_col, attrs)
    old = latest_version_per_id(existing.select(id_col, *attrs), id_col, attrs)
    keys = existing.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(key_col).alias(key_col))
    current_max = existing.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()

    matched = fresh.join(keys, id_col, "inner")
    untouched = old.join(fresh.select(id_col), id_col, "left_anti").join(keys, id_col)
    new_ids = fresh.join(keys.select(id_col), id_col, "left_anti")
    numbered = assign_surrogate_keys(new_ids, key_col, [id_col], start=current_max + F.lit(1))
    cols = [key_col, id_col, *attrs]
    return matched.select(*cols).unionByName(untouched.select(*cols)).unionByName(numbered.select(*cols))


# ------------------------------------------------------------ fact appends

BATCH_LOG = "_batches"
HEADER_LOG = "_headers"


def _batch_log(spark: SparkSession, target: str) -> DataFrame | None:
    path = f"{target.rstrip('/')}/{BATCH_LOG}"
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path)


def committed_fact(spark: SparkSession, target: str) -> DataFrame:
    """Fact rows of committed batches only (leftovers of a stopped run are
    ignored).  The batch log has one row per batch; Catalyst
    broadcasts it from its stored size while it is small."""
    log = _batch_log(spark, target)
    rows = spark.read.parquet(f"{target.rstrip('/')}/rows")
    if log is None:
        return rows.limit(0)
    return rows.join(log.select("batch_id").distinct(), "batch_id", "left_semi")


def append_fact_batch(
    spark: SparkSession,
    target: str,
    build_rows: Mapping[str, callable],
    headers: Mapping[str, DataFrame],
    header_ids: Mapping[str, str],
    fact_columns: Sequence[str],
    order_by: Sequence[str],
    stop_before_commit: bool = False,
) -> str:
    """Append fact rows for the headers that no committed batch has loaded,
    whatever their ids, then commit the batch.

    ``headers[source]`` is the delivered header table and
    ``header_ids[source]`` its id column; ``build_rows[source](new_headers)``
    returns that source's fact rows (with ``header_id``) for those headers
    only.  Keys continue from the committed maximum.  Rows and the batch's
    header ids are written first and the batch-log row last, so a header that
    arrives late under a low id is still loaded.  A run stopped in between leaves rows that
    readers ignore, and the next run reloads the same headers under a new
    batch id.  Returns the batch id.
    """
    log = _batch_log(spark, target)
    batch_id = new_run_id()
    key_max, loaded = 0, None
    header_log = f"{target.rstrip('/')}/{HEADER_LOG}"
    if log is not None:
        key_max = log.agg(F.max("last_key")).first()[0]
        loaded = spark.read.parquet(header_log).join(log.select("batch_id").distinct(), "batch_id", "left_semi")
    frames, new_ids = [], []
    for source, build in build_rows.items():
        hcol = header_ids[source]
        fresh = headers[source]
        if loaded is not None:
            known = loaded.where(F.col("source") == source).select(F.col("header_id").alias("_loaded"))
            fresh = fresh.join(known, F.col(hcol).cast("string") == F.col("_loaded"), "left_anti")
        frames.append(build(fresh))
        new_ids.append(fresh.select(F.lit(batch_id).alias("batch_id"), F.lit(source).alias("source"),
                                    F.col(hcol).cast("string").alias("header_id")).dropna().distinct())
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    keyed = assign_surrogate_keys(rows, "factsalekey", [*order_by, "header_id"], start=key_max + 1)
    staged = keyed.select(*fact_columns, "header_id", F.lit(batch_id).alias("batch_id"))
    obs = Observation(f"rows_{batch_id}")
    staged.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{target.rstrip('/')}/rows")
    obs_rows = int(obs.get["rows"])
    for ids in new_ids:
        ids.write.mode("append").parquet(header_log)
    if stop_before_commit:
        raise store.PublishError(f"batch {batch_id} stopped before commit")
    spark.createDataFrame([(batch_id, key_max + obs_rows)], "batch_id string, last_key bigint") \
        .coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{BATCH_LOG}")
    return batch_id
