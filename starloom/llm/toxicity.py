"""Classifier chains for labelled categories such as toxicity.

Categories are predicted one after another.  Each category has a linear model
over the words of a text and the probabilities of the categories before it, so
later models can use what earlier ones found.  While training, those earlier
probabilities come from models that did not see the text (out-of-fold), so the
chain learns from predictions as good as those it will meet.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_run_id, stage, work_root

#: Chi-square (one degree of freedom) that one word in 16,000 reaches by chance.
_SIGNIFICANT = 16
_WORDS, _FEATURES, _FOLD, _INPUT = "_words", "_features", "_fold", "_input"


def distinct_words(text: Column, stem_chars: int = 4) -> Column:
    """A text's words in lower case, and their first letters, which inflected and compound forms share."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    stems = F.transform(words, lambda word: F.concat(F.substring(word, 1, stem_chars), F.lit("~")))
    return F.concat(words, F.array_distinct(stems))


def word_counts(rows: DataFrame, categories: Sequence[str]) -> DataFrame:
    """For each word and fold: texts with the word, and those of them in each category.

    The word NULL stands for all texts of a fold.
    """
    return stage(
        rows.select(F.explode(F.concat(F.array(F.lit(None)), _WORDS)).alias("word"), _FOLD, *categories)
        .groupBy("word", _FOLD)
        .agg(F.count(F.lit(1)).alias("texts"), *(F.sum(name).alias(name) for name in categories)),
        "word-counts",
    )


def telling_words(counts: DataFrame, categories: Sequence[str], count: int) -> list[str]:
    """For each category, up to ``count`` words that depend on it most (chi-square).

    Words that may well depend on it by chance are left out, as a model fitted on
    few texts would learn from them; the most telling word always stays.  Without
    texts there are none.
    """
    counts = counts.groupBy("word").agg(F.sum("texts").alias("texts"), *(F.sum(name).alias(name) for name in categories))
    total = counts.where("word IS NULL").first()
    chosen: dict[str, None] = {}
    for category in categories if total else []:
        expected = F.col("texts") * total[category] / total["texts"]
        score = (F.col(category) - expected) ** 2 / (expected * (1 - F.col("texts") / total["texts"]) + 1)
        top = counts.where("word IS NOT NULL").select("word", score.alias("score")).orderBy(F.desc("score"), "word").limit(count).collect()
        chosen |= dict.fromkeys(row["word"] for i, row in enumerate(top) if i == 0 or row["score"] >= _SIGNIFICANT)
    return list(chosen)


def _probability(category: str) -> str:
    return f"p_{category}"


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models by category, in the order of the chain."""

    vocabulary: CountVectorizerModel
    models: dict[str, LogisticRegressionModel]

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the column ``p_<category>`` for each category.

        All rows and columns stay; columns of the same names are replaced.  NULL
        and empty texts have no words and get the models' base rates.
        """
        before: list[str] = []
        words = docs.drop(*map(_probability, self.models)).withColumn(_WORDS, distinct_words(docs[text_col]))
        scored = self.vocabulary.transform(words).drop(_WORDS)
        for category, model in self.models.items():
            scored = _apply(model, scored, before, _probability(category))
            before.append(_probability(category))
        return scored.drop(_FEATURES)


def _with_input(docs: DataFrame, before: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=[_FEATURES, *before], outputCol=_INPUT).transform(docs)


def _apply(model: LogisticRegressionModel, docs: DataFrame, before: Sequence[str], output: str) -> DataFrame:
    scored = model.transform(_with_input(docs, before))
    return scored.withColumn(output, vector_to_array("_probability")[1]).drop("_raw", "_probability", "_label", _INPUT)


def _fit(learner: LogisticRegression, rows: DataFrame) -> LogisticRegressionModel:
    """A fitted model without its training summary, which saving leaves out.

    The summary holds the training rows' plan and the session, so it takes memory in
    the driver, and no task can use the model once the session has observed a query.
    """
    path = work_root(rows.sparkSession, "models", new_run_id())
    learner.fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 20_000,
    folds: int = 3,
    words: int = 1000,
    seed: int = 0,
) -> ToxicityChain:
    """Fit a chain over ``categories``, the 0/1 columns of ``labels``.

    The models are fitted on a random sample of about ``max_rows`` labelled rows,
    or on all if there are fewer, and use the ``words`` most telling words of
    each category.  Rows with a NULL label or id are left out.  If all rows have
    the same label, that is what the model predicts.  Raises ``ValueError`` if no
    labelled document is left.
    """
    labelled = labels.select(id_col, *(F.col(name).cast("double") for name in categories)).dropna()
    sample = labelled.sample(fraction=min(1.0, max_rows / max(1, labelled.count())), seed=seed)
    texts = docs.select(id_col, docs[text_col].alias("_text")).join(F.broadcast(sample), id_col)
    fold = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(folds)).alias(_FOLD)
    rows = stage(texts.select(distinct_words(F.col("_text")).alias(_WORDS), fold, *categories), "toxicity-texts")
    if rows.isEmpty():
        raise ValueError("no document has labels")
    counts = word_counts(rows, categories)

    def vocabulary(counts: DataFrame) -> CountVectorizerModel | None:
        chosen = telling_words(counts, categories, words)
        return CountVectorizerModel.from_vocabulary(chosen, inputCol=_WORDS, outputCol=_FEATURES, binary=True) if chosen else None

    every_word = vocabulary(counts)
    # A fold's texts are predicted from words and models that they had no part in.
    without = [vocabulary(counts.where(F.col(_FOLD) != fold)) for fold in range(folds)]

    models: dict[str, LogisticRegressionModel] = {}
    before: list[str] = []
    for category in categories:
        learner = LogisticRegression(
            featuresCol=_INPUT, labelCol=category, rawPredictionCol="_raw", probabilityCol="_probability",
            predictionCol="_label", regParam=0.0005, maxIter=25, standardization=False,
        )
        models[category] = _fit(learner, _with_input(every_word.transform(rows), before))
        if category != categories[-1]:
            output = _probability(category)
            held_out = []
            for fold, known in enumerate(without):
                part = rows.where(F.col(_FOLD) == fold)
                if known is None:  # no other texts to learn from
                    held_out.append(part.withColumn(output, F.lit(0.5)))
                    continue
                model = _fit(learner, _with_input(known.transform(rows.where(F.col(_FOLD) != fold)), before))
                held_out.append(_apply(model, known.transform(part), before, output).drop(_FEATURES))
            rows = stage(functools.reduce(DataFrame.unionByName, held_out), "toxicity-texts")
            before.append(output)
    return ToxicityChain(every_word, models)
