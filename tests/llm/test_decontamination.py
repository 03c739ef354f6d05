import re

import pytest

from feedgate.llm import decontamination
from feedgate.llm.tables import table
from tests.llm.helpers import documents, lower, rows, sha256

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(texts, items):
    windows = []
    for item_id, text in items:
        words = WORD.findall(lower(text))
        n = min(10, len(words))
        windows += [(item_id, words[i:i + n]) for i in range(len(words) - n + 1)] if n else []
    by_start = {}
    for item_id, w in windows:
        by_start.setdefault(w[0], []).append((item_id, w))
    out = {}
    for doc_id, text in texts:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for i, word in enumerate(words):
            for item_id, w in by_start.get(word, ()):
                if words[i:i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    return out


def compare(docs, items):
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()],
                       [(r.item_id, r.text) for r in items.collect()])
    got = {k: tuple(r)[1:6] for k, r in rows(decontamination.contamination(docs, items)).items()}
    assert got == want
    return want


def test_small_documents(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    same = " ".join(["ha"] * 14)
    items = spark.createDataFrame(
        [(1, item), (2, "Short item here"), (3, None), (10, same), (4, "..."), (5, item.upper()),
         (6, "a b c d e f g h i j")], "item_id long, text string")
    docs = documents(spark, [
        f"before {item}, after", "one two three four five six seven eight nine", "a short item here, a SHORT, item. here",
        None, "", "?!", " ".join(["ha"] * 9), " ".join(["ha"] * 40), f"{item} {item}",
        "x two three four five six seven eight nine ten eleven y", "a b c d e f g h i j", "ha " * 3 + item + " ha" * 11])
    want = compare(docs, items)
    assert want[0][1] == 12 and want[1][1] == 0 and want[2][1] == 6 and want[7][1] == 40
    kept = decontamination.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(12) if not want[i][4]]


def test_repeated_and_null_ids_are_dropped_by_their_text(spark):
    items = spark.createDataFrame([(1, "short item here")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a short item here"), (1, "clean"), (None, "short item here too"), (None, "fine"),
                                  (None, None)], "doc_id long, text string")
    left = decontamination.drop_contaminated(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, "fine"), (1, "clean")]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = documents(spark, ["a b"])
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert not decontamination.contamination(docs, items.limit(0)).first().contaminated


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_corpus(spark, request, size):
    folder = request.getfixturevalue(size)
    want = compare(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    assert any(w[4] for w in want.values())
