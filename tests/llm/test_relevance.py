"""Relevance scores against the same models in plain Python."""

import os
from collections import Counter
from math import log2

import numpy as np
import pytest

from feedgate.llm import relevance
from feedgate.llm.packing import Encoder
from feedgate.llm.tables import table
from tests.llm.helpers import documents, rows


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def area_under_curve(scores, positive):
    order = np.argsort(np.argsort(scores))
    positive = np.asarray(positive, bool)
    n = positive.sum()
    return (order[positive].sum() - n * (n - 1) / 2) / (n * (~positive).sum())


def loss(text, others):
    """Bits per token of one text under a model of all others."""
    pairs, singles, starts = Counter(), Counter(), 0
    for other in others:
        pairs.update(zip(["start", *other], other))
        singles.update(other)
        starts += bool(other)
    singles["start"], bits = starts, 0
    for before, token in zip(["start", *text], text):
        chance = (singles[token] + 8 / 50257) / (sum(singles.values()) - starts + 8)
        bits -= log2((pairs[before, token] + 8 * chance) / (singles[before] + 8))
    return bits / max(1, len(text))


def test_equals_models_that_leave_the_document_out(spark, folder, monkeypatch):
    texts = ["the cat sat on the mat. " * 9, "the dog sat on the cat.", None, "", "ééé zq xv", "the cat sat", "the cat sat",
             "a" * 40, "the mat"]
    target = {0, 3, 5, 8}
    ids = [Encoder(folder).ids(text).tolist()[:-1] for text in texts]
    docs = documents(spark, texts).withColumnRenamed("lang", "target")
    marked = docs.where(docs["doc_id"].isin(*target)).select("doc_id")
    for portion, block in [(1 << 24, 1 << 20), (60, 7)]:
        monkeypatch.setattr(relevance, "PORTION_BYTES", portion)
        monkeypatch.setattr(relevance, "BLOCK_TOKENS", block)
        got = rows(relevance.relevance(docs, marked.unionByName(marked), folder))
        for i, text in enumerate(ids):
            others = [(j, ids[j]) for j in range(len(ids)) if j != i]
            want = loss(text, [o for j, o in others if j in target]), loss(text, [o for _, o in others])
            assert got[i].n_tokens == len(text)
            assert (got[i].target_loss, got[i].background_loss) == pytest.approx(want)
            assert got[i].score == pytest.approx(want[0] - want[1])


def test_rows_without_id_and_empty_tables(spark, folder):
    docs = documents(spark, ["one two", "one three"])
    nameless = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    none = docs.limit(0)
    assert relevance.relevance(nameless, docs.select("doc_id"), folder).count() == 2
    assert relevance.relevance(none, docs.select("doc_id"), folder).count() == 0
    assert len(rows(relevance.relevance(docs, none.select("doc_id"), folder))) == 2


def test_tells_quality_apart_and_learned_documents_gain_nothing(spark, sf001, folder):
    docs, labels = table(spark, sf001, "documents"), table(spark, sf001, "labels")
    learned = labels.where("quality = 1 AND doc_id % 2 = 0")
    got = relevance.relevance(docs, learned, folder).join(labels.where("quality IS NOT NULL"), "doc_id").toPandas()
    held, good = got["doc_id"] % 2 == 1, got["quality"] == 1
    assert area_under_curve(-got["score"][held], good[held]) > 0.6
    print(got.groupby([held, good])["score"].mean())
    assert abs(got["score"][held & good].mean() - got["score"][~held & good].mean()) < 0.2
