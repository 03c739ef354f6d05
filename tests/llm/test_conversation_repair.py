"""Repaired conversations against a search over all edits.  All turns are made up."""

import heapq
import random
import re

import pytest

from feedgate.llm.conversation_repair import repair, text_hashes
from tests.llm.helpers import sha256

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SAYS = ["Hello.", "What now?", "Nothing", "I see!", " ", "", "Go on. ", "no end\n", None]


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns, faults):
    """Cost, edits and turns of the best repair, by trying edits in order of their price."""
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, edits, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            # States 0 and 3 end alike, and the first one taken is the cheapest.
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(queue, (cost + 3, edits + "I", at, NEXT[state, role[0]], (*out, f"{role}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, out))
        if faults[at] in ("blank", "duplicate"):
            continue
        price = cost + 3 * (faults[at] == "truncated")
        for new, more, edit in [(role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")]:
            if (state, new[:1]) in NEXT:
                heapq.heappush(queue, (price + more, edits + edit, at + 1, NEXT[state, new[:1]],
                                       (*out, f"{new}:{text}")))


def check(spark, rows):
    report, repaired = repair(spark.createDataFrame(rows, TURNS))
    found = {r["conv_id"]: r for r in report.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in text_hashes(repaired).collect()}
    assert len(found) == report.count() == len({r[0] for r in rows})
    for conv_id, got in found.items():
        turns = sorted(((t, " " if r is None else r, " " if x is None else x)
                        for c, t, r, x in rows if c == conv_id),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults = faults_of(turns)
        cost, edits, lines = cheapest(turns, faults)
        numbers = {t for t, _, _ in turns if t is not None}
        pairs = zip(turns, turns[1:])
        assert (got["cost"], got["audit"]) == (cost, edits)
        assert hashes.get(conv_id, sha256("")) == sha256("\n".join(lines))
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_small_conversations(spark):
    random.seed(5)
    roles = ["system", "user", "assistant", "assistant", "user", "tool", "", None]
    check(spark, [(c or None, random.choice([None, *range(9)]), random.choice(roles), random.choice(SAYS))
                  for c in range(60) for _ in range(random.randint(1, 9))])


@pytest.fixture
def many_tasks(spark):
    names = ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ["false", "13"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_a_conversation_that_many_tasks_parse(spark, many_tasks):
    random.seed(6)
    long = [(1, t // 2 * 2, random.choice(["user", "assistant", "system"]), f"{random.randint(0, 99)}{random.choice('.x')}")
            for t in range(400)]
    check(spark, [*long, *[(2, t, "user", "Again.") for t in range(9)], (0, 1, "user", "Hi!")])
    parts = repair(spark.createDataFrame(long, TURNS))[1].select("place.part").distinct().count()
    assert parts > 3


def test_repaired_turns_and_other_columns(spark):
    rows = [(1, 0, "user", "Hi.", 9), (1, 1, "user", "Hi.", 9), (1, 2, "assistant", "Yes.", 9), (1, 3, "user", "So?", 9)]
    turns = spark.createDataFrame(rows, TURNS + ", copies long")
    report, repaired = repair(turns)
    assert report.first()["audit"] == "KDKKI"
    assert [(r["role"], r["text"], r["edit"]) for r in repaired.orderBy("place").collect()] == [
        ("user", "Hi.", "K"), ("assistant", "Yes.", "K"), ("user", "So?", "K"), ("assistant", "", "I")]


def test_no_conversations(spark):
    report, repaired = repair(spark.createDataFrame([], TURNS))
    assert report.count() == repaired.count() == text_hashes(repaired).count() == 0
