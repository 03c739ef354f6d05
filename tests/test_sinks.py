"""Sinks through recording transports: what arrives, headers, statuses, retries."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedgate.sinks import delivery as D
from feedgate.sinks import sources, transports
from feedgate.sinks.transports import RECORD_SCHEME
from tests.helpers import rows

URL = "http://endpoint.invalid/batches"


def _bodies(spark, n=3):
    return spark.createDataFrame(
        [(f'[{{"i":"{i}"}}]', dt.datetime(2024, 1, 1, 0, 0, i)) for i in range(n)],
        "body string, window_start timestamp")


def test_each_body_posted_once_with_key_verbatim(spark, scratch, monkeypatch):
    # made-up key for the test
    monkeypatch.setenv("FEEDGATE_TEST_KEY", "secret-test-key")
    df = _bodies(spark).repartition(2)
    D.post_bodies(df, URL, api_key_env="FEEDGATE_TEST_KEY", record=RECORD_SCHEME + scratch + "/a")
    got = D.read_requests(spark, scratch + "/a")
    assert rows(got) == rows([(URL, "secret-test-key", b["body"]) for b in df.collect()])


def test_no_key_means_no_authorization(spark, scratch):
    D.post_bodies(_bodies(spark), URL, record=RECORD_SCHEME + scratch + "/b")
    assert {r["authorization"] for r in D.read_requests(spark, scratch + "/b").collect()} == {None}


def test_only_200_is_ok_and_failures_fail_the_batch(spark, scratch):
    receipts = scratch + "/r"
    with pytest.raises(Exception, match="not accepted"):
        D.post_bodies(_bodies(spark).coalesce(1), URL, record=RECORD_SCHEME + scratch + "/c",
                      receipts=receipts, statuses="200,201,400", attempts=1)
    got = D.read_receipts(spark, receipts).groupBy("http_status").count()
    assert rows(got) == rows([(200, 1), (201, 1), (400, 1)])


def test_retry_then_success(spark, scratch):
    receipts = scratch + "/r2"
    D.post_bodies(_bodies(spark, 1), URL, record=RECORD_SCHEME + scratch + "/d",
                  receipts=receipts, statuses="503,200", attempts=3, backoff_seconds=0.01)
    got = D.read_receipts(spark, receipts).orderBy("attempt").collect()
    assert [(r["attempt"], r["http_status"]) for r in got] == [(1, 503), (2, 200)]


def test_queue_receives_utf8_bytes(spark, scratch):
    df = spark.createDataFrame([('{"a":"é"}',), ('{"a":"é"}',), ("{}",)], "record_json string")
    D.send_to_queue(df, RECORD_SCHEME + scratch + "/q", "out.queue")
    got = D.read_messages(spark, scratch + "/q")
    assert rows(got) == rows([("out.queue", '{"a":"é"}'.encode()), ("out.queue", '{"a":"é"}'.encode()),
                              ("out.queue", b"{}")])


def test_fan_out_feeds_every_sink(spark, scratch):
    df = spark.createDataFrame([(f'{{"n":{i}}}',) for i in range(20)], "record_json string") \
        .withColumn("record_json", F.col("record_json"))
    D.fan_out(df, {
        "queue": lambda d: D.send_to_queue(d, RECORD_SCHEME + scratch + "/fq", "q"),
        "console": lambda d: D.echo(d, "record_json", tee=scratch + "/fc"),
    })
    queued = rows(D.read_messages(spark, scratch + "/fq").select(F.col("body").cast("string")))
    printed = rows(D.read_lines(spark, scratch + "/fc"))
    assert queued == printed == rows(df)
    assert os.listdir(scratch + "/fc")


def test_requests_share_kept_alive_connections(monkeypatch):
    """A stand-in for the connection answers every third request by hanging up once."""
    opened, seen = [], []

    class Connection:
        def __init__(self, host, port, timeout):
            opened.append((host, port))
            self.sock, self.n = None, 0

        def request(self, method, path, body, headers):
            self.sock, self.n = object(), self.n + 1
            if self.n % 3 == 0:
                raise transports.http.client.RemoteDisconnected("idle for too long")
            seen.append((method, path, body.decode(), headers["Idempotency-Key"]))

        def getresponse(self):
            return self

        status = 200

        def read(self):
            return b"ok"

        def close(self):
            self.sock = None

    monkeypatch.setattr(transports.http.client, "HTTPConnection", Connection)
    rows = [Row(body=f"[{i}]", window_start=dt.datetime(2024, 1, 1, 0, i)) for i in range(40)]
    count = sources.delivered(
        sources._post_rows, {"url": "http://endpoint.invalid:81/a?b=c", "max_in_flight": "3"}, iter(rows))
    assert (count.sent, count.ok) == (40, 40)
    assert 1 <= len(opened) <= 3 and set(opened) == {("endpoint.invalid", 81)}
    assert sorted(seen) == sorted(("POST", "/a?b=c", f"[{i}]", f"2024-01-01T00:{i:02}:00+00:00") for i in range(40))


def test_long_lines_are_handed_on_before_they_pile_up(capsys):
    lines = [str(i) * 1_000_000 for i in range(10)] * 3
    told = sources.traced(sources._print_rows, {})(iter([pa.RecordBatch.from_pydict({"line": lines})]))
    sizes, got = [], []
    for batch in told:
        sizes.append(batch.nbytes)
        got += [json.loads(line)["line"] for line in batch["line"].to_pylist()]
    assert got == lines
    assert max(sizes) < 6_000_000


def test_few_long_bodies_wait_to_be_posted(monkeypatch):
    made, posted, most = [], [], [0]

    class Slow(transports.HttpTransport):
        def post(self, body, key=None):
            time.sleep(0.02)
            posted.append(len(body))
            return transports.Response(200, "")

    def bodies():
        for _ in range(40):
            most[0] = max(most[0], len(made) - len(posted))
            made.append(1)
            yield Row(body="x" * 1_000_000)

    monkeypatch.setattr(transports, "http_transport", lambda url, *_: Slow(url))
    assert sources.delivered(sources._post_rows, {"url": URL}, bodies()).ok == 40
    assert sum(posted) == 40_000_000
    assert most[0] <= 5
