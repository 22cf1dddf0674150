"""Exact duplicates by block naming.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and
numbered, which gives every block an integer name; then adjacent names are
paired and the distinct pairs are numbered in the same way, until one name is
left for each document.  Two documents have the same name if and only if their
texts are equal: names come from comparing values, not from hashing them.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage

_NAME = ["level", "name"]


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column, size: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(text, start + 1, F.lit(size)))


def _key_with(seed: int) -> Callable[[Column], Column]:
    return lambda block: F.struct(*(F.xxhash64(F.lit(2 * seed + i), block).alias(f"k{i}") for i in (0, 1)))


def _numbered(values: DataFrame, label: str, *kept: Column | str) -> DataFrame:
    """Distinct values, sorted within their partition, each with a unique integer
    ``name``.  Staged, so the numbers stay as they are; ``kept`` is all that is written."""
    ordered = values.distinct().sortWithinPartitions(*values.columns)
    return stage(ordered.select(*kept, F.monotonically_increasing_id().alias("name")), label)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16384) -> DataFrame:
    """Group rows of equal text, where runs of white space count as one space.

    Returns one row per input row: ``id``, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` (true for exactly one row of each group)
    and ``text_sha256`` of the normalised text.  NULL texts equal empty ones.
    NULL ids come after all others, so ``keep_id`` is NULL only where a whole
    group lacks ids; rows with the same id are told apart.  Other columns are
    ignored and an empty table gives no rows.
    """
    texts = docs.select(docs[id_col].alias("id"), normalized_text(docs[text_col]).alias("text"))
    blocks = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))

    # Rows find their blocks' names by a 128-bit key instead of the block itself,
    # so long texts are shuffled once.  A seed is used only if no two distinct
    # blocks of this corpus share a key, which makes the lookup exact.
    for seed in itertools.count():
        key = _key_with(seed)
        names = _numbered(blocks, "block-names", key(F.col("block")).alias("key"))
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break

    rows = stage(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("text"), block_chars), key).alias("keys"),
        ),
        "block-keys",
    )
    row = ["id", "row", "text_sha256"]
    level = rows.select(*row, F.size("keys").alias("parts"), F.posexplode("keys").alias("part", "key")).join(names, "key")
    level = stage(level.select(*row, "parts", "part", "name"), "named-blocks")
    finished = []
    for depth in itertools.count():
        finished.append(level.where("parts = 1").select(*row, F.lit(depth).alias("level"), "name"))
        unfinished = level.where("parts > 1")
        if unfinished.isEmpty():
            break
        pairs = unfinished.groupBy(
            *row, F.expr("cast((parts + 1) div 2 as int)").alias("parts"), F.expr("cast(part div 2 as int)").alias("pair")
        ).agg(
            F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = _numbered(pairs.select("left", "right"), "pair-names", "left", "right")
        level = stage(
            pairs.join(names, ["left", "right"]).select(*row, "parts", F.col("pair").alias("part"), "name"), "named-pairs"
        )

    identities = finished[0]
    for more in finished[1:]:
        identities = identities.unionByName(more)
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    groups = stage(identities.groupBy(*_NAME).agg(first, F.count(F.lit(1)).alias("group_size")), "equal-texts")
    return identities.join(groups, _NAME).select(
        "id",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )

