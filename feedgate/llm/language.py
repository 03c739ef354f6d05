"""Language identification with averaged hashed subword embeddings.

The subword vectors of all words of a text are averaged and go through a linear
softmax.  Training reads a bounded sample of each language's documents.  A part of it
scales the softmax, so its probabilities match how often it is right, and sets
the probability below which a prediction is rejected.

Text without a letter, null text and every text when nothing could be learned
get ``und`` with score 0.  Documents without a language label are predicted but
never learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.labelled_words import sampled, word_counts
from feedgate.llm.subwords import WordScores, portions, softmax, train
from feedgate.llm.tables import stored, table

UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 1_500  # about so many are learned from; a third of them calibrates
ACCEPTED_ACCURACY = 0.99        # of the predictions that are not rejected

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall((text or "").lower())


def has_letter(text: str | None) -> bool:
    """Signs such as a fraction count as part of a word, but are no letters."""
    return any(any(map(str.isalpha, word.group())) for word in LETTERS.finditer(text or ""))


@dataclass
class LanguageModel:
    labels: list[str]
    scores: np.ndarray          # label scores of every subword bucket
    sharpness: float = 1.0
    threshold: float = 0.0      # predictions below are rejected


def _averages(texts: pd.Series, known: WordScores) -> np.ndarray:
    rows = []
    for part in portions(texts, words_of):
        known.learn(part)
        find = known.number.__getitem__
        rows += [known.scores[np.fromiter(map(find, words), np.int64, len(words))].mean(axis=0)
                 if words else np.zeros(known.scores.shape[1]) for words in part]
    return np.stack(rows)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``label``."""
    labelled = labelled.where("text IS NOT NULL AND label IS NOT NULL")
    labelled = stored(sampled(labelled, DOCUMENTS_PER_LANGUAGE), "labelled-documents")
    calibration = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(3)) == 0
    labels, words, counts = word_counts(labelled.where(~calibration), words_of)
    if not labels:
        return LanguageModel([], np.zeros((1, 1), np.float32))
    model = LanguageModel(labels, train(words, counts))

    def averages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordScores(model.scores)
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"label": batch["label"], "logits": list(_averages(batch["text"], known))})

    held = (labelled.where(calibration).where(F.col("label").isin(labels))
            .select("text", "label").mapInPandas(averages, "label string, logits array<double>").toPandas())
    if len(held):
        logits = np.stack(held["logits"])
        truth = held["label"].map(dict(zip(labels, range(len(labels))))).to_numpy(int)
        model.sharpness = min(np.geomspace(0.25, 64, 33), key=lambda s: -np.log(
            softmax(logits * s)[np.arange(len(truth)), truth] + 1e-12).mean())
        chances = softmax(logits * model.sharpness)
        best, right = chances.max(axis=1), chances.argmax(axis=1) == truth
        order = np.argsort(-best, kind="stable")
        good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= ACCEPTED_ACCURACY)
        model.threshold = float(best[order][good[-1]]) if len(good) else 1.0
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = WordScores(model.scores)
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0})
            if model.labels and len(batch):
                chances = softmax(_averages(batch["text"], known) * model.sharpness)
                some = np.array([has_letter(text) for text in batch["text"]])
                best = np.array(model.labels, dtype=object)[chances.argmax(axis=1)]
                out["lang_pred"] = np.where(some, best, UNKNOWN)
                out["score"] = np.where(some, chances.max(axis=1), 0.0)
            out["rejected"] = (out["lang_pred"] == UNKNOWN) | (out["score"] < model.threshold)
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
               "score double, rejected boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for all documents, learned from three quarters of them."""
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label")))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
