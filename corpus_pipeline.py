"""Cleaning a text corpus and packing it into training sequences.

Five stages, each working on what the one before it kept: toxic documents go,
then exact duplicates, near duplicates and documents that contain benchmark
passages; what is left is packed.  Each stage's output is written as parquet to
the session's shared folder and read back, so a later failure repeats no
earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_contamination
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.jobs import TOXIC_FROM, TOXICITY_CHAIN, sequence_pieces
from starloom.llm.simhash import near_duplicates
from starloom.llm.toxicity import fit_chain
from starloom.session import stage

_KEY = "_document_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier chain does not find toxic."""
    chain = fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), TOXICITY_CHAIN)
    scored = chain.predict(docs.select(F.struct("*").alias("document"), "text"))  # keeps columns of the same names apart
    return scored.where(F.col("p_toxic") < TOXIC_FROM).select("document.*")


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of equal texts."""
    return _one_of_each(docs, exact_duplicates)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates."""
    return _one_of_each(docs, lambda keyed, id_col: near_duplicates(keyed, id_col, shingle_words=3, max_bits=3))


def _one_of_each(docs: DataFrame, grouped: Callable[..., DataFrame]) -> DataFrame:
    # Ids may be missing or repeated, so the text is part of a row's key.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"))
    keyed = docs.withColumn(_KEY, key)
    kept = grouped(keyed, id_col=_KEY).where("kept").select(F.col("id").alias(_KEY))
    return keyed.join(kept, _KEY, "left_semi").dropDuplicates([_KEY]).drop(_KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that benchmark passages make up less than a twentieth of."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output_col=_KEY)
    return found.where(~F.col(f"{_KEY}.contaminated")).drop(_KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of up to 1024 tokens."""
    return sequence_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
