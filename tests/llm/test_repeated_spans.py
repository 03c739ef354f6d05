import random
from collections import Counter

import pytest

from feedgate.llm import repeated_spans
from feedgate.llm.tables import table
from tests.llm.helpers import documents, rows


def brute_force(docs, length):
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(d[at:at + length] for d in data.values() for at in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if seen[d[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        spans = sum(g and (at == 0 or not gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


def compare(docs, length, **options):
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], length)
    got = {k: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for k, r in rows(repeated_spans.remove_repeats(docs, length, **options)).items()}
    assert got == want
    return want


def test_small_documents(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, other = text(90), text(45)
    texts = [text(30) + shared + text(50), shared[5:70] + text(20), other + text(9) + other, None, "", text(39),
             "ab" * 60, "x" * 40, "x" * 41, text(200), shared, shared, text(10) + shared[20:61] + text(10) + other[:40],
             *[text(rng.randrange(60)) + shared[10:80] + text(30) for _ in range(30)]]
    want = compare(documents(spark, texts), 40)
    assert want[6][1] == 120 and want[9][1] == 0 and want[10][1] == len(shared.encode())
    monkeypatch.setattr(repeated_spans, "REGIONS_PER_TASK", 4)
    assert compare(documents(spark, texts), 40, batches=3) == want


def test_empty_table(spark):
    assert repeated_spans.remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0001"])
def test_corpus(spark, request, size):
    want = compare(table(spark, request.getfixturevalue(size), "documents"), repeated_spans.MIN_BYTES)
    assert any(w[1] for w in want.values())
