import random
import re

import numpy as np
import pytest

from feedgate.llm import near_dedup
from feedgate.llm.components import connected_components
from feedgate.llm.tables import table
from tests.llm.helpers import documents, lower, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(docs):
    """Components of all pairs, found through shared shingles."""
    sets = {i: shingle_set(t) for i, t in docs}
    holders, parent = {}, {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        shared = {}
        for s in sets[i]:
            for j in holders.get(s, ()):
                shared[j] = shared.get(j, 0) + 1
            holders.setdefault(s, []).append(i)
        for j, both in shared.items():
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def compare(docs):
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    got = {k: tuple(r)[1:] for k, r in rows(near_dedup.near_duplicates(docs)).items()}
    assert got == want
    return want


def edited_copies(count, seed=3):
    rng = random.Random(seed)
    words = [f"w{rng.randrange(500)}" for _ in range(150)]
    out = []
    for _ in range(count):
        copy = list(words)
        for at in rng.sample(range(150), rng.randrange(9)):
            copy[at] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


def test_small_documents(spark):
    docs = documents(spark, ["A b c d", "a B c\t d ", "one two", "One  two", "one", None, "", " \n", "É x", "é x",
                             *edited_copies(60)])
    want = compare(docs)
    assert want[1][1] == 0 and want[3][1] == 2 and want[5] == (0, 5, True)
    assert len({c for _, c, _ in want.values()}) < 60
    kept = near_dedup.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in want if want[i][2])
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_blocks_of_a_large_cluster_give_the_same_groups(spark):
    docs = documents(spark, edited_copies(90, seed=5))
    members = docs.selectExpr("doc_id", "text", "0L AS component")
    split = connected_components(near_dedup.similar_within(members, block_size=20))
    whole = connected_components(near_dedup.similar_within(members))
    assert sorted(split.collect()) == sorted(whole.collect())


def test_repeated_and_null_ids_are_dropped_by_their_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame(
        [(1, text), (2, text + " more"), (2, "a text of its own"), (None, text + " end"), (None, "no id but unique"),
         (3, "x " + text), (3, text + " y"), (None, "same words here"), (None, "Same words  here"), (None, "same words here"),
         (None, None), (None, ""), (4, "p " * 9 + "q r s"), (4, "p " * 8 + "q r s")], "doc_id long, text string")
    left = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, " ".join((r.text or "").lower().split())[:9]) for r in left) == [
        (0, ""), (0, ""), (0, "no id but"), (0, "same word"), (1, text[:9]), (2, "a text of"), (4, "p p p p p")]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 300)] + [(5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(101)}, **{i: 200 for i in range(200, 300)}}


def test_long_text_uses_every_word():
    text = " ".join(map(str, range(30000)))
    assert len(near_dedup.shingles(text)) == 29998
    assert not np.array_equal(near_dedup.half_keys(near_dedup.shingles(text)),
                              near_dedup.half_keys(near_dedup.shingles(text[:1000])))


@pytest.mark.parametrize("size", ["sf001"])
def test_corpus(spark, request, size):
    want = compare(table(spark, request.getfixturevalue(size), "documents"))
    assert sum(not w[2] for w in want.values()) > 20
