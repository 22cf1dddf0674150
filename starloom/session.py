"""Session helpers: where jobs keep their working files.

Jobs that must cut lineage or materialise intermediate results use the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the running session; a folder is set only when the
session has none (as in local tests).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    The fallback is a folder under ``spark.sql.warehouse.dir``.  By default that
    is a folder of one machine, so on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs beside the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    path = base.rstrip("/") + "/starloom"
    for part in parts:
        path += "/" + part.strip("/")
    return path


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across writers."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark jobs from a few driver threads; return results in order.

    Small tables (dimensions, landed source tables) leave most executor slots
    idle when written one after another; submitting them together lets the
    scheduler fill the cluster.  The first failure is raised after all tasks
    have finished, so no write is left running in the background.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        outcomes = []
        for f in futures:
            try:
                outcomes.append((f.result(), None))
            except Exception as exc:
                outcomes.append((None, exc))
    for _, exc in outcomes:
        if exc is not None:
            raise exc
    return [r for r, _ in outcomes]


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as parquet under the session's checkpoint folder and read it back.

    Cuts lineage like a checkpoint, but columnar: later passes read only the
    columns they need, and an expensive plan (joins, aggregates) is
    evaluated exactly once even when it is read several times.  Each call
    writes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = work_root(spark, "staging", f"{label}-{new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
