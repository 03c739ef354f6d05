"""Two-level scans against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from feedgate.operators.scans import decayed_sum, max_before


def test_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for part in range(3):
        n = rng.randrange(1, 60)
        rows += [(part, off, rng.randrange(1000)) for off in rng.sample(range(200), n)]
    rows.append((9, 0, 5))
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {(r["p"], r["o"]): r["m"] for r in max_before(df, ["p"], "o", "v", "m", block=8).collect()}
    for p, o, _ in rows:
        earlier = [v for q, o2, v in rows if q == p and o2 < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_decayed_sum_matches_the_recursion(spark):
    rng = random.Random(5)
    steps = sorted(rng.sample(range(20000), 3000))
    rows = [(s, float(rng.randrange(1, 50))) for s in steps]
    df = spark.createDataFrame(rows, "step long, w double")
    d = math.exp(-5 / 60)
    got = {r["step"]: r["s"] for r in decayed_sum(df, "step", df["w"], d, out="s").collect()}
    acc, prev = 0.0, None
    for s, w in rows:
        acc = (acc * d ** (s - prev) if prev is not None else 0.0) + w
        prev = s
        assert math.isclose(got[s], acc, rel_tol=1e-9), s


@pytest.mark.parametrize("tick,window", [(1, 60), (5, 60), (1, 900), (1, 3600)])
def test_decayed_sum_follows_the_plain_recursion(spark, tick, window):
    rng = random.Random(window)
    steps = sorted(rng.sample(range(30000), 900))
    decay, block = math.exp(-tick / window), 2048
    want, total, before = {}, 0.0, steps[0]
    for step in steps:
        total = total * decay ** (step - before) + 1.0
        before = step
        want[step] = total
    df = spark.createDataFrame([(s,) for s in steps], "step long")
    got = {r.step: r.decayed for r in decayed_sum(df, "step", F.lit(1.0), decay, block=block).collect()}
    assert all(math.isclose(got[s], want[s], rel_tol=1e-9) for s in steps)
