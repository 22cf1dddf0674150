"""Exact token counts of a corpus for every context limit at once.

Documents are reduced to a histogram of their encoded lengths.  Running sums
over it answer how many documents and tokens fit under a limit, what
truncation at the limit keeps, and any quantile of the lengths, all exactly
and without reading the corpus again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vocabulary import encoder, read_ranks
from starloom.session import stage

#: Lengths are summed in blocks of this width, so no task takes them all.
_BLOCK = 1024


def token_count(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> Column:
    """The number of tokens of a text column; 0 for NULL and empty texts."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks.value)
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return count(docs[text_col])


def length_histogram(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, with what a limit there means.

    Columns: ``length``; ``documents`` of exactly that length;
    ``documents_longer`` and ``tokens_longer`` (documents over that length and
    all their tokens); ``tokens`` (of all documents up to that length);
    ``tokens_truncated`` (what is left when every document is cut to
    ``length``); ``share`` of documents up to that length.

    NULL and empty texts have length 0, repeated rows count each time, other
    columns are ignored, and an empty table gives no rows.
    """
    lengths = docs.select(token_count(docs, text_col, vocabulary).alias("length"))
    histogram = stage(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "length-histogram")
    histogram = histogram.withColumn("block", F.expr(f"length div {_BLOCK}"))

    sums = [F.sum("documents").alias("documents"), F.sum(F.col("length") * F.col("documents")).alias("tokens")]
    blocks = histogram.groupBy("block").agg(*sums)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("documents").over(everything).alias("all_documents"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    counted = histogram.join(blocks, "block").select(
        "length",
        "documents",
        (F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (
            F.col("later_tokens") + F.coalesce(F.sum(F.col("length") * F.col("documents")).over(longer), F.lit(0))
        ).alias("tokens_longer"),
        "all_documents",
        "all_tokens",
    )
    return counted.select(
        "length",
        "documents",
        "documents_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens"),
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias(
            "tokens_truncated"
        ),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit."""
    kept = F.least(F.col("length"), F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0))).first()[0]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents stay within."""
    return histogram.where(F.col("share") >= share).agg(F.min("length")).first()[0]
