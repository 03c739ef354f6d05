"""Window batches: edges, empty windows, order, caps."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from feedgate.operators import batching as B

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _records(spark, rows):
    return spark.createDataFrame(rows, "log_ts timestamp, kafka_partition int, kafka_offset long, "
                                       "record_json string")


def test_half_open_edges(spark):
    recs = _records(spark, [
        (T0, 0, 0, '{"a":"1"}'),
        (T0 + dt.timedelta(milliseconds=999), 0, 1, '{"a":"2"}'),
        (T0 + dt.timedelta(seconds=1), 0, 2, '{"a":"3"}'),
    ])
    out = {r["window_start"]: r for r in B.window_batches(
        recs, "log_ts", 1, ["log_ts", "kafka_partition", "kafka_offset"]).collect()}
    assert sorted(r["n_records"] for r in out.values()) == [1, 2]
    assert out[T0]["body"] == '[{"a":"1"},{"a":"2"}]'


def test_window_start_before_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)], "ts timestamp")
    assert df.select(B.window_start("ts", 10).alias("w")).first()["w"] == \
        dt.datetime(1969, 12, 31, 23, 59, 50)


def test_order_and_duplicates(spark):
    rows = [(T0 + dt.timedelta(milliseconds=ms), p, o, '{"same":"x"}' if o % 2 else f'{{"o":{o}}}')
            for ms, p, o in [(5, 1, 9), (5, 0, 7), (1, 2, 3), (5, 0, 2)]]
    recs = _records(spark, rows)
    body = B.window_batches(recs, "log_ts", 1, ["log_ts", "kafka_partition", "kafka_offset"]).first()
    assert body["body"] == '[{"same":"x"},{"o":2},{"same":"x"},{"same":"x"}]'
    assert body["n_records"] == 4


def test_capped_chunks_concatenate_to_the_whole(spark):
    rng = random.Random(7)
    rows = [(T0 + dt.timedelta(milliseconds=rng.randrange(3000)), rng.randrange(3), i, f'{{"i":{i}}}')
            for i in range(500)]
    recs = _records(spark, rows)
    order = ["log_ts", "kafka_partition", "kafka_offset"]
    whole = {r["window_start"]: json.loads(r["body"])
             for r in B.window_batches(recs, "log_ts", 1, order).collect()}
    chunks = B.capped_batches(recs, "log_ts", 1, order, cap=7).orderBy("window_start", "chunk").collect()
    joined = {}
    for r in chunks:
        assert 1 <= r["n_records"] <= 7
        joined.setdefault(r["window_start"], []).append(r)
    for w, parts in joined.items():
        assert [p["chunk"] for p in parts] == list(range(len(parts)))
        assert all(p["n_records"] == 7 for p in parts[:-1])
        assert sum((json.loads(p["body"]) for p in parts), []) == whole[w]
    assert set(joined) == set(whole)


def test_chunks_of_a_window_that_spans_many_blocks(spark):
    rows = [(T0, p, o, f'{{"i":"{p}-{o}"}}') for p in range(2) for o in range(40)]
    order = ["log_ts", "kafka_partition", "kafka_offset"]
    copies = _records(spark, rows + rows[5:9]).repartition(3)
    got = B.capped_batches(copies, "log_ts", 1, order, cap=7, collapse_copies=True, block=6).collect()
    joined = [r["i"] for c in sorted(got, key=lambda r: r["chunk"]) for r in json.loads(c["body"])]
    assert joined == [f"{p}-{o}" for p in range(2) for o in range(40)]
    assert sorted(r["n_records"] for r in got) == [3] + [7] * 11


def test_window_counts_skip_empty_windows(spark):
    df = spark.createDataFrame([(T0, True), (T0 + dt.timedelta(seconds=25), False)],
                               "log_ts timestamp, ok boolean")
    out = B.window_counts(df, "log_ts", 10, {"n": None, "n_ok": F.col("ok")}).orderBy("window_start")
    assert [(r["window_start"], r["window_end"], r["n"], r["n_ok"]) for r in out.collect()] == [
        (T0, T0 + dt.timedelta(seconds=10), 1, 1),
        (T0 + dt.timedelta(seconds=20), T0 + dt.timedelta(seconds=30), 1, 0)]
