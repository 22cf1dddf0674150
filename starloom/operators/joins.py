"""The join patterns of a star-schema load.

* header join: sales lines with their order or invoice (inner);
* lookup enrichment: a small code table flattened into a dimension (left);
* surrogate-key lookup: a natural id swapped for a dimension key via the
  source-prefixed id (left);
* bridge lookup: a two-hop key lookup through a raw table (left, left).

Catalyst chooses the physical join.  Dimension tables are read back from
storage before the fact uses them, so their size statistics are known:
small ones are broadcast by ``spark.sql.autoBroadcastJoinThreshold``, large
ones are sort-merge joined, and AQE splits a fact partition dominated by a
hot key (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines that a task joins to their headers at most, about; sorting them takes some 250 MB of memory.
LINES_PER_TASK = 1 << 20


def tasks_to_join(lines: int) -> int:
    """In how many tasks, a power of two, to join so many lines to their headers."""
    return 1 << (max(lines - 1, 0) // LINES_PER_TASK).bit_length()


def join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, on: str | Sequence[str], header_cols: Sequence[str] | None = None
) -> DataFrame:
    """Inner join of lines to their header; NULL ids match nothing.

    Lines without a header and headers without lines drop; repeated lines or
    header rows multiply.  Both sides grow with the data, so no broadcast is
    forced.

    Ids and amounts compress so well that a partition of usual size on disk can
    take gigabytes to sort.  So many lines are dealt out by their number, which
    parquet files state; the partitions are a power of two, so those of several
    sources often fit together.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if header_cols is not None:
        headers = headers.select(*keys, *[c for c in header_cols if c not in keys])
    tasks = 1 if lines.isStreaming else tasks_to_join(lines.count())
    if tasks > 1:
        lines, headers = lines.repartition(tasks, *keys), headers.repartition(tasks, *keys)
    return lines.join(headers, keys, "inner")


def enrich_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[tuple[str, str]],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Left-join attribute columns of a code table onto ``df``.

    ``on`` is a shared column name or ``[(df column, lookup column)]``;
    ``columns`` lists ``(lookup column, output name)``.  An unmatched row
    keeps its code with NULL attributes.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    lk = lookup.select(
        *[F.col(r).alias(f"_lk_{i}") for i, (_, r) in enumerate(pairs)],
        *[F.col(src).alias(dst) for src, dst in columns],
    )
    cond = None
    for i, (left, _) in enumerate(pairs):
        e = df[left] == lk[f"_lk_{i}"]
        cond = e if cond is None else cond & e
    joined = df.join(lk, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[lk[dst] for _, dst in columns])


def lookup_surrogate_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_id: Column,
    dim_id: str,
    dim_key: str,
    out_key: str | None = None,
    keep_dim_id: str | None = None,
) -> DataFrame:
    """Swap a natural id for a dimension's surrogate key (left join).

    ``fact_id`` is the computed, source-prefixed id (for example
    ``namespace_key("NWD", "productid")``).  A miss gives NULL; a natural id
    held by k dimension rows yields k rows.  The computed key is projected
    first so the join is a plain equi-join on a column.
    """
    probe = "_lookup_id"
    f = fact.withColumn(probe, fact_id)
    cols = [F.col(dim_id).alias("_dim_id"), F.col(dim_key).alias(out_key or dim_key)]
    if keep_dim_id:
        cols.append(F.col(dim_id).alias(keep_dim_id))
    d = dim.select(*cols)
    joined = f.join(d, f[probe] == d["_dim_id"], "left")
    return joined.drop(probe, "_dim_id")


def lookup_via_bridge(
    fact: DataFrame,
    bridge: DataFrame,
    fact_col: str,
    bridge_key: str,
    bridge_value: str,
    dim: DataFrame,
    code: str,
    dim_id: str,
    dim_key: str,
    keep_dim_id: str | None = None,
) -> DataFrame:
    """Two-hop lookup: ``fact_col`` -> bridge row -> dimension key.

    The bridge is reduced to its two columns before the join.  A miss on
    either hop keeps the fact row with NULLs.
    """
    from starloom.functions.keys import namespace_key

    b = bridge.select(F.col(bridge_key).alias("_br_key"), F.col(bridge_value).alias(bridge_value))
    hop1 = fact.join(b, fact[fact_col] == b["_br_key"], "left").drop("_br_key")
    return lookup_surrogate_key(
        hop1, dim, namespace_key(code, F.col(bridge_value)), dim_id, dim_key, keep_dim_id=keep_dim_id
    )
