"""Near-duplicate documents by the similarity of their word shingles.

A sketch of a set keeps, for each of many random orders of all shingles, how
early the set's first one comes, on an exponential scale.  Two sets agree in a
register about as often as in a shingle.  Sets that agree in all registers of a
band become candidates, the number of smaller and larger registers gives the most
likely similarity, and what may be similar enough is confirmed on the full sets.

A band's value can be shared by a large share of all documents.  So bands are
sorted, and each set meets only its neighbour and the first set of that value.
That joins most groups of copies.  Sets that share a value with another group
are then searched by their rarest shingles, of which similar sets must share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import stage

#: Two sets of similarity 0.8 share none of the bands' values in 1 of 20,000 cases.
_BANDS, _BAND_REGISTERS = 24, 5
_REGISTERS = _BANDS * _BAND_REGISTERS
#: Slots in which shingles are counted to tell rare from common ones.
_SLOTS = 1 << 20
#: A register is one larger where the first shingle comes this many times as early.
_BASE = 1.1
#: Places registers on the scale, so that sets of 1 to a million shingles fit into a byte.
_RATE = 20.0

#: Combines the hashes of a shingle's words in their order.
_NEXT_WORD = np.uint64(0x9E3779B97F4A7C1B)

_dice = np.random.default_rng(7)
_FACTORS = _dice.integers(1 << 32, size=_REGISTERS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _dice.integers(1 << 32, size=_REGISTERS, dtype=np.uint32)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words is one shingle; one without words has none.
    """
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype="<u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype="<u8")
    words = min(words, len(found))
    shingles = np.ones(len(found) - words + 1, dtype="<u8")
    for i in range(words):
        shingles = shingles * _NEXT_WORD + hashes[i : i + len(shingles)]
    return np.unique(shingles)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set; that of a union has the larger register of each pair."""
    first = np.full(_REGISTERS, np.iinfo(np.uint32).max, dtype=np.uint32)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(hashes), 256):
        orders = np.multiply.outer(hashes[at : at + 256], _FACTORS)
        orders += _OFFSETS
        np.minimum(first, orders.min(axis=0), out=first)
    waited = -np.log1p(-(first.astype(float) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 + np.log(_RATE / waited) / np.log(_BASE)), 0, 255).astype(np.uint8)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, from their registers (a row each) and sizes."""
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a

    def likelihood(similarity):
        differs = lambda share: -np.log1p(-np.clip(share, 1e-12, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)
        p_larger, p_smaller = differs(share_a - share_b * similarity), differs(share_b - share_a * similarity)
        equal = np.clip(1 - p_larger - p_smaller, 1e-12, 1)
        return larger * np.log(p_larger) + smaller * np.log(p_smaller) + (a.shape[1] - larger - smaller) * np.log(equal)

    low, high = np.zeros(len(a)), np.minimum(share_a, share_b) / np.maximum(share_a, share_b)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        right = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(right, low + third, low), np.where(right, high, high - third)
    return (low + high) / 2


def near_duplicate_sets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents that share at least ``percent`` of all distinct shingles of both.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the
    smallest id in the group of linked documents, itself included) and ``kept``
    (true for one row of each group, that of the smallest id).  Other columns are
    ignored.

    NULL, empty and blank texts have no shingles and are linked with nothing.
    NULL ids come after all others, so ``component_id`` is NULL only where a whole
    group lacks ids.  Rows with the same id are told apart, so one of them is kept.
    Links are exact; that a pair is compared at all is a matter of chance, see
    ``_BANDS``.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    key = F.xxhash64("id", "text").alias("key")
    rows = stage(
        source.select("id", key, _sketched(shingle_words)("text").alias("set")).select(
            "id", "key", "set.*", F.monotonically_increasing_id().alias("row")
        ),
        "sketches",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row", "key", "registers")).alias("first")
    sets = rows.where("n_shingles > 0").groupBy("name", "n_shingles").agg(first)
    sets = stage(sets.select("name", "n_shingles", "first.registers", F.col("first").dropFields("registers").alias("first")), "sets")

    pairs = stage(_neighbours(_banded(sets)), "near-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    keys = sets.join(ends, "name", "left_semi").select("name", "first.key")
    texts = stage(source.select(key, "text").join(keys, "key").dropDuplicates(["name"]).select("name", "text"), "texts")
    groups = _linked(pairs, sets, texts, shingle_words, percent)

    named = sets.join(groups, sets["name"] == groups["node"], "left").select(
        "name", F.coalesce("component", "name").alias("component"), "first"
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    first_of = stage(named.drop("first").join(smallest, "component").select("name", "first.id", "first.row"), "near-groups")
    found = rows.alias("r").join(first_of.alias("f"), "name", "left")
    alone = F.col("f.row").isNull()
    return found.select(
        "r.id",
        "n_shingles",
        F.when(alone, F.col("r.id")).otherwise(F.col("f.id")).alias("component_id"),
        (alone | (F.col("f.row") == F.col("r.row"))).alias("kept"),
    )


def _sketched(shingle_words: int):
    """A set's size, name (a digest of all its shingles) and registers."""

    @F.pandas_udf("n_shingles long, name binary, registers binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(text, shingle_words) for text in texts]
        return pd.DataFrame(
            {
                "n_shingles": [len(found) for found in sets],
                "name": [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets],
                "registers": [sketch(found).tobytes() for found in sets],
            }
        )

    return sketched


def _banded(sets: DataFrame) -> DataFrame:
    """A row for each set and band: the band's ``value`` and that of the ``next`` band."""

    @F.pandas_udf("array<long>")
    def bands(registers: pd.Series) -> pd.Series:
        values = np.frombuffer(b"".join(registers), dtype=np.uint8).reshape(-1, _BANDS, _BAND_REGISTERS).astype(np.int64)
        values = values @ (256 ** np.arange(_BAND_REGISTERS)) + (np.arange(_BANDS) << 40)
        return pd.Series(list(values))

    following = F.get("bands", (F.col("at") + 1) % _BANDS).alias("next")
    banded = sets.select("name", bands("registers").alias("bands"))
    return banded.select("name", "bands", F.posexplode("bands").alias("at", "value")).select("value", following, "name")


def _neighbours(banded: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a < b: each set with the first one of the same value and with the one before it."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, first, before = None, None, None
        for batch in batches:
            found = set()
            for at, name in zip(batch.column("value").to_pylist(), batch.column("name").to_pylist()):
                if at != value:
                    value, first = at, name
                else:
                    found.update((min(name, other), max(name, other)) for other in (first, before))
                before = name
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.binary()) for i in (0, 1)], names=["a", "b"])

    order = ["value", "next", "name"]  # sets that agree in the next band too are neighbours
    return banded.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pairs, "a binary, b binary").distinct()


def _across_groups(banded: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, among the sets that share a band's value with another group.

    With each set's shingles sorted from the rarest to the most common, two similar
    sets share one so early on that enough others can follow it in both.  Passages
    that many documents repeat come last, so they bring no sets together.  How rare
    a shingle is, is counted in slots; any order that holds for all sets is exact.
    """
    group = F.xxhash64("group")
    mixed = banded.groupBy("value").agg(F.min(group).alias("low"), F.max(group).alias("high")).where("low < high")
    members = banded.join(mixed, "value", "left_semi").select("name", "group").distinct()

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_hashes(text, shingle_words).tobytes())

    held = stage(texts.join(members, "name").select("name", "group", shingles("text").alias("shingles")), "open-sets")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, dtype=np.int64)
        for batch in batches:
            for found in batch.column("shingles").to_pylist():
                counts[np.frombuffer(found, dtype="<u8") % _SLOTS] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "sets"])

    total = held.select("shingles").mapInArrow(slots, "slot long, sets long").groupBy("slot").agg(F.sum("sets").alias("sets")).toArrow()
    counts = np.zeros(_SLOTS, dtype=np.int64)
    counts[total.column("slot").to_numpy()] = total.column("sets").to_numpy()
    shipped = held.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("size long, rarest array<long>")
    def rarest(sets: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(one, dtype="<u8") for one in sets]
        early = [one[np.lexsort((one, shipped.value[one % _SLOTS]))][: len(one) * (100 - percent) // 100 + 1] for one in found]
        return pd.DataFrame({"size": [len(one) for one in found], "rarest": [one.view("<i8") for one in early]})

    early = held.select("name", "group", rarest("shingles").alias("set"))
    early = stage(early.select("name", "group", "set.size", F.posexplode("set.rarest").alias("at", "shingle")), "rarest-shingles")
    side = lambda rows, end: rows.select("shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("name", "group", "size", "at")))
    # The smaller set of a pair has the shingle earlier still.
    small, large = side(early.where(f"{100 + percent} * (size - at) >= {2 * percent} * size"), "a"), side(early, "b")
    meeting = small.select("shingle", "group_a").distinct().join(large.select("shingle", "group_b").distinct(), "shingle")
    pairs = meeting.where("group_a <> group_b").join(small, ["shingle", "group_a"]).join(large, ["shingle", "group_b"])
    enough = f"size_a <= size_b AND {100 + percent} * least(size_a - at_a, size_b - at_b) >= {percent} * (size_a + size_b)"
    return pairs.where(enough).select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b")).distinct()


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sizes and registers allow for this similarity, with their ``estimate``."""
    margin = 4 * (similarity * (1 - similarity) / _REGISTERS) ** 0.5

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        registers = (np.frombuffer(b"".join(side), dtype=np.uint8).reshape(-1, _REGISTERS) for side in (a, b))
        return pd.Series(estimated_similarity(*registers, size_a.to_numpy(), size_b.to_numpy()))

    side = lambda end: sets.select(
        F.col("name").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("registers").alias(f"registers_{end}")
    )
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    possible = both.where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-6)
    estimated = possible.select("a", "b", estimate("registers_a", "registers_b", "size_a", "size_b").alias("estimate"))
    return estimated.where(F.col("estimate") >= similarity - margin)


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirm candidates on full sets; return the linked sets' components.

    First each set is compared with its smallest partner, which joins most groups
    of copies.  Then the likeliest pair between any two groups is compared.  What
    shares a band's value but no group by then is searched once more.
    """

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def is_similar(a: str, b: str) -> bool:
            a, b = shingle_hashes(a, shingle_words), shingle_hashes(b, shingle_words)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pd.Series([is_similar(*pair) for pair in zip(a, b)], dtype=bool)

    side = lambda end: texts.select(F.col("name").alias(end), F.col("text").alias(f"text_{end}"))
    smallest = lambda left: left.groupBy("b").agg(F.min("a").alias("a"))
    likeliest = lambda left: left.groupBy("group_a", "group_b").agg(F.max_by(F.struct("a", "b"), "estimate").alias("pair")).select("pair.*")
    everything = lambda left: left

    compared, groups = None, None
    left = stage(_likely(pairs, sets, percent / 100), "likely-pairs")
    for choose in (smallest, likeliest, None, likeliest, everything):
        if choose is None:
            banded = _in_groups(_banded(sets), groups, "name", "group")
            left = _likely(_across_groups(banded, texts, shingle_words, percent), sets, percent / 100)
        else:
            chosen = choose(left).select("a", "b").join(side("a"), "a").join(side("b"), "b")
            done = stage(chosen.select("a", "b", similar("text_a", "text_b").alias("similar")), "compared-pairs")
            compared = done if compared is None else compared.unionByName(done)
            groups = connected_components(compared.where("similar").select("a", "b"))
        left = left.select("a", "b", "estimate").join(compared, ["a", "b"], "left_anti")
        left = _in_groups(_in_groups(left, groups, "a", "of_a"), groups, "b", "of_b").where("of_a <> of_b")
        ordered = [F.least("of_a", "of_b").alias("group_a"), F.greatest("of_a", "of_b").alias("group_b")]
        left = stage(left.select("a", "b", "estimate", *ordered), "open-pairs")
    return groups


def _in_groups(table: DataFrame, groups: DataFrame, name: str, group: str) -> DataFrame:
    """Add the ``group`` that the set ``name`` is in; one without links is its own."""
    of = groups.select(F.col("node").alias(name), F.col("component").alias("_of"))
    return table.join(of, name, "left").withColumn(group, F.coalesce("_of", name)).drop("_of")
