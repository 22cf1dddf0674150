"""Surrogate keys and key checks.

Dense keys 1..N are computed without moving every row to one partition: the
input is staged once, sorted with range partitioning, staged again with each
row's partition and position (so the sampled range bounds are used exactly
once and executor loss recomputes nothing), counted per partition, and
offset by a broadcast of the running partition offsets.  The offsets table
has one row per partition, so its size is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stage

_POSITION_MASK = (1 << 33) - 1


def _order_exprs(df: DataFrame, order_by: Sequence[Column | str] | None) -> list[Column]:
    """Stated ordering, then every remaining column, ascending NULLs first."""
    exprs: list[Column] = []
    named: set[str] = set()
    for c in order_by or ():
        if isinstance(c, str):
            exprs.append(F.col(c).asc_nulls_first())
            named.add(c)
        else:
            exprs.append(c)
    for c in df.columns:
        if c not in named:
            exprs.append(F.col(c).asc_nulls_first())
    return exprs


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str] | None = None,
    start: int | Column = 1,
    stage_input: bool = True,
) -> DataFrame:
    """Number rows ``start .. start+N-1`` in a stated order.

    ``order_by`` names the leading sort columns (strings sort ascending with
    NULLs first; pass Column expressions for other directions).  All other
    columns follow as tie-breakers, so only rows equal in every column can
    swap numbers, and they are interchangeable.  The numbering does not
    depend on the number of partitions.  ``start`` may be a literal or a
    scalar Column (for example a maximum read from an existing table).

    The range sort reads its input twice (once to sample the bounds), so an
    expensive input (joins, aggregates) is staged first and evaluated once;
    pass ``stage_input=False`` when the input is a cheap scan.  Returns
    ``name`` followed by the input columns, each partition in key order.
    """
    pid, pos, off, cnt = "_sk_pid", "_sk_pos", "_sk_off", "_sk_cnt"
    source = stage(df, "keys-input") if stage_input else df
    ordered = stage(
        source.orderBy(*_order_exprs(source, order_by))
        .withColumn(pid, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))),
        "keys-sorted",
    )
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias(cnt))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum(cnt).over(before), F.lit(0)).alias(off))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = ordered.join(F.broadcast(offsets), pid).select(
        (start_col.cast("long") + F.col(off) + F.col(pos)).alias(name), *df.columns
    )
    return keyed.sortWithinPartitions(name)


def primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: NULL or held by several rows.

    Returns the key columns and ``row_count``.  The count is a hash aggregate
    with a map-side partial step, so a hot key is pre-aggregated before the
    shuffle.  An empty result means the key holds.
    """
    any_null = None
    for c in key_cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | any_null)
    )


def check_primary_key(df: DataFrame, key_cols: Sequence[str], table: str = "table") -> None:
    """Raise ``ValueError`` if ``key_cols`` is not a non-NULL unique key.

    A single integral key of dense values is checked in one scan without a
    shuffle (:func:`keys_proven_unique`); anything else is checked with a
    grouped count.
    """
    integral = ("tinyint", "smallint", "int", "bigint")
    if len(key_cols) == 1 and dict(df.dtypes).get(key_cols[0]) in integral and keys_proven_unique(df, key_cols[0]):
        return
    bad = primary_key_violations(df, key_cols).limit(5).collect()
    if bad:
        raise ValueError(f"primary key {list(key_cols)} of {table} violated: {bad}")


#: More runs than this in one task mean that the keys are not dense.
_MAX_RUNS = 10_000


def consecutive_key_runs(df: DataFrame, key: str) -> DataFrame:
    """First and last key (``lo``, ``hi``) of each run of consecutive keys, in
    the order stored.  A NULL key, or a task with too many runs, gives a row of NULLs."""

    def runs(batches):
        import numpy as np
        import pandas as pd

        found: list[tuple[int, int]] = []
        proven = True
        for batch in batches:
            values = batch[key]
            proven = proven and not values.isna().any() and len(found) <= _MAX_RUNS
            if not proven or not len(values):
                continue
            keys = values.to_numpy()
            breaks = np.flatnonzero(np.diff(keys) != 1)
            firsts, lasts = keys[np.append(0, breaks + 1)], keys[np.append(breaks, len(keys) - 1)]
            if found and found[-1][1] + 1 == firsts[0]:
                firsts[0] = found.pop()[0]
            found += zip(firsts.tolist(), lasts.tolist())
        yield pd.DataFrame(found if proven else [(None, None)], columns=["lo", "hi"], dtype="Int64")

    return df.select(key).mapInPandas(runs, "lo long, hi long")


def keys_proven_unique(df: DataFrame, key: str) -> bool:
    """True if no two runs of consecutive keys overlap, which proves the key
    non-NULL and unique.  False means "not proven" (for example, keys stored in
    no order).  A table of dense keys has about one run per file."""
    found = consecutive_key_runs(df, key).collect()
    if any(run.lo is None for run in found):
        return False
    found.sort()
    return all(a.hi < b.lo for a, b in zip(found, found[1:]))


def grouped_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
    stage_input: bool = True,
) -> DataFrame:
    """1-based row number of each row within its group, in a stated order.

    Unlike ``row_number().over(Window.partitionBy(group))`` no group is ever
    gathered into one task: rows are numbered globally in (group, order) and
    each group's first number is subtracted.  A group holding a third of all
    rows is spread over many range partitions.  Adds ``name`` and
    ``group_size``.
    """
    numbered = assign_surrogate_keys(df, "_gp_rn", [*group_cols, *order_by], stage_input=stage_input)
    renamed = {c: f"_gp_g{i}" for i, c in enumerate(group_cols)}
    starts = numbered.groupBy(*[F.col(c).alias(renamed[c]) for c in group_cols]).agg(
        F.min("_gp_rn").alias("_gp_first"), F.count(F.lit(1)).alias("group_size")
    )
    joined = numbered.join(starts, _nullsafe_on(group_cols, renamed))
    return joined.select(
        *df.columns,
        (F.col("_gp_rn") - F.col("_gp_first") + 1).alias(name),
        F.col("group_size"),
    )


def _nullsafe_on(cols: Sequence[str], renamed: dict[str, str]) -> Column:
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(renamed[c]))
        cond = e if cond is None else (cond & e)
    return cond


def ntile_scores(position: Column, group_size: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position, as SQL ``ntile``.

    Buckets differ in size by at most one, larger buckets first.
    """
    n = group_size
    base = F.floor(n / F.lit(buckets))
    rem = n - base * F.lit(buckets)
    big = rem * (base + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1)
        .otherwise(rem + F.floor((position - big - 1) / base) + 1)
        .cast("int")
    )


def grouped_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_cols: Sequence[str],
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """SQL ``rank()`` of ``value_col`` within groups without one-group tasks.

    rank = 1 + number of rows of the group with a strictly better value.  Rows
    are numbered by (group, value, tie columns); the first position holding a
    (group, value) pair is that pair's rank.
    """
    direction = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()
    positioned = grouped_positions(df, group_cols, [direction, *tie_cols], "_gr_pos")
    keys_ = [*group_cols, value_col]
    renamed = {c: f"_gr_k{i}" for i, c in enumerate(keys_)}
    firsts = positioned.groupBy(*[F.col(c).alias(renamed[c]) for c in keys_]).agg(
        F.min("_gr_pos").alias("_gr_first")
    )
    joined = positioned.join(firsts, _nullsafe_on(keys_, renamed))
    return joined.select(*df.columns, F.col("_gr_first").cast("int").alias(name))
