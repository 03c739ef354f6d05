"""Toxic documents, found by their words' subword embeddings.

A word is a bag of character sequences whose embeddings are averaged into a
linear softmax, trained on how often words stand in toxic and in other labelled
documents.  A misspelling that was never seen shares most of its sequences with
the known word.  A few insults among thousands of harmless words would vanish in
an average over the document, so a document is scored by its three most toxic
words; a logistic model turns those into a probability.

Training reads a bounded sample of the documents of each label.  Null and empty texts have
no words and get the lowest score.  Rows without an id or a label are scored but
not learned from.  Without both labels to learn from, every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.labelled_words import sampled, word_counts
from feedgate.llm.subwords import WordScores, portions, train
from feedgate.llm.tables import stored, table

DOCUMENTS_PER_LABEL = 4_000     # about so many are learned from; a third of them calibrates
WORST = 3                       # words that a document is scored by
FLOOR = -10.0                   # log-odds that stand in for words a text lacks

# A word starts and ends with a letter or digit; signs inside it stay.
TOKEN = re.compile(r"\w(?:[^\s|]*\w)?")


def words_of(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


@dataclass
class ToxicityModel:
    scores: np.ndarray | None = None         # label scores of every subword bucket
    weights: np.ndarray = field(default_factory=lambda: np.zeros(WORST + 1))


def _worst(texts: pd.Series, known: WordScores) -> np.ndarray:
    """Log-odds of the most toxic words of each text; a repeated word counts again."""
    out, row = np.full((len(texts), WORST), FLOOR), 0
    for part in portions(texts, words_of):
        known.learn(part)
        odds, find = known.scores[:, 1] - known.scores[:, 0], known.number.__getitem__
        for words in part:
            values = odds[np.fromiter(map(find, words), np.int64, len(words))]
            if len(values) > WORST:
                values = np.partition(values, -WORST)[-WORST:]
            out[row, :len(values)] = np.maximum(np.sort(values)[::-1], FLOOR)
            row += 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(len(w)), slope)
        w -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
    return w


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows with ``doc_id``, ``text``, ``label`` (0 or 1) and perhaps ``weight``,
    the number of documents that a row stands for."""
    labelled = labelled.where("text IS NOT NULL AND label IN (0, 1) AND doc_id IS NOT NULL")
    if "weight" not in labelled.columns:
        labelled = labelled.withColumn("weight", F.lit(1.0))
    calibration = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(3)) == 0
    labels, words, counts = word_counts(labelled.where(~calibration), words_of)
    if labels != ["0", "1"]:
        return ToxicityModel()
    scores = train(words, counts)

    def worst(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordScores(scores)
        for batch in batches:
            if len(batch):
                yield batch[["label", "weight"]].assign(odds=list(_worst(batch["text"], known)))

    held = (labelled.where(calibration).select("text", F.col("label").cast("double").alias("label"), "weight")
            .mapInPandas(worst, "label double, weight double, odds array<double>").toPandas())
    if held["label"].nunique() < 2:
        return ToxicityModel(scores, np.array([0.0, 1.0, *[0.0] * (WORST - 1)]))
    weight = held["weight"].to_numpy() / held["weight"].mean()
    return ToxicityModel(scores, _logistic(np.stack(held["odds"]), held["label"].to_numpy(), weight))


def chance_of_toxic(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: the probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        known = None if model.scores is None else WordScores(model.scores)
        for texts in batches:
            if known is None or not len(texts):
                yield pd.Series(np.zeros(len(texts)))
            else:
                odds = _worst(texts, known)
                yield pd.Series(1 / (1 + np.exp(-np.clip(
                    model.weights[0] + odds @ model.weights[1:], -30, 30))))

    return chance


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    return docs.select("doc_id", chance_of_toxic(docs.sparkSession, model)("text").alias("score"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of the documents with a toxicity label, large enough to learn from,
    without those held out for tests.

    Each label is sampled apart, however rare it is, and before the texts are joined: the
    ids are few enough to broadcast, so no text is shuffled.
    """
    known = labels.where("toxic IS NOT NULL").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    wanted = sampled(known, DOCUMENTS_PER_LABEL)
    return stored(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"), "labelled-documents")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = table(spark, base_dir, "documents")
    model = fit(labelled_documents(docs, table(spark, base_dir, "labels")))
    return score(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                     F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    chance = chance_of_toxic(docs.sparkSession, fit(labelled_documents(docs, labels)))
    return docs.where(chance("text") < 0.5)
