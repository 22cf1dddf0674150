"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits summarises a text's word shingles; texts that share
most shingles differ in few bits.  To find all fingerprints within d bits, each
is split into two halves.  If two fingerprints differ in at most d bits, one
half differs in at most d/2, so every half is looked up with all its variants
within that small ball, and each match is verified on the whole fingerprint.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import stage

_LOWER_ASCII = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if it is set in more than half of the shingles' XXH64 hashes (seed 42);
    repeated shingles count each time.  A text with fewer words is one shingle;
    one without words has fingerprint 0.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode().translate(_LOWER_ASCII).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(shingle), 42) for shingle in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct values in the column
    ``fingerprint`` that differ in 1 to ``max_bits`` bits.  A pair may repeat."""
    radius = max_bits // 2
    ball = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in itertools.combinations(range(32), n)]
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    # The two tables share one key space: bit 32 tells the halves apart.
    halves = fingerprints.select("fingerprint", F.explode(F.array(low, high + F.lit(1 << 32))).alias("half"))
    table = halves.select(F.col("fingerprint").alias("b"), "half")
    probes = halves.select(F.col("fingerprint").alias("a"), "half", F.explode(F.lit(ball)).alias("change")).select(
        "a", F.col("half").bitwiseXOR(F.col("change")).alias("half")
    )
    within = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the exploded rows for few and would gather them all in the driver to broadcast them.
    probes = probes.hint("merge")
    return probes.alias("p").join(table.alias("t"), (F.col("p.half") == F.col("t.half")) & (F.col("a") < F.col("b")) & within).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    Returns one row per input row: ``id``, ``fingerprint`` (long),
    ``component_id`` (the smallest id in the group of linked documents, itself
    included) and ``kept`` (true for one row of each group, that of the
    smallest id).  NULL and empty texts have fingerprint 0 and are linked like
    any other.  NULL ids come after all others, so ``component_id`` is NULL only
    where a whole group lacks ids.  Rows with the same id are told apart, so one
    of them is kept.  Equal fingerprints are merged before the search, so a large
    group of copies costs no more than one document.
    """
    rows = stage(
        docs.select(docs[id_col].alias("id"), fingerprint(docs[text_col], shingle_words).alias("fingerprint")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    distinct = stage(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    members = connected_components(near_links(distinct, max_bits))
    named = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = stage(named.drop("first").join(smallest, "component").select("fingerprint", "first"), "near-groups")
    return rows.join(groups, "fingerprint").select(
        "id", "fingerprint", F.col("first.id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept")
    )
