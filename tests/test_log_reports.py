"""Reports over topic logs against plain Python."""

import datetime as dt
import os
import random
from collections import Counter
from feedgate.plans import feeds, jobs
from feedgate.plans import common as C
from feedgate.sinks import delivery as D
from feedgate.sinks.transports import RECORD_SCHEME
from feedgate.sources.logs import LOG_SCHEMA
from tests.helpers import contract, rows

T0 = dt.datetime(2024, 1, 1)
ITEM = contract("item", ["SKU"])


def _log(spark, messages):
    """(partition, offset, second, key, value) tuples as a topic log."""
    return spark.createDataFrame([("item.topic", p, o, T0 + dt.timedelta(seconds=s), 0, k, v)
                                  for p, o, s, k, v in messages], LOG_SCHEMA)


def test_receipts_of_own_posts(spark, sf0001):
    sizes = [r["n_records"] for r in feeds.related_item_batch_post(spark, sf0001).collect()]
    limit = sorted(sizes)[len(sizes) // 2]
    want = Counter(413 if n > limit else 200 for n in sizes)
    got = jobs.delivery_receipts_from_sink(spark, sf0001, max_records=limit)
    assert rows(got) == rows([(s, s == 200, n) for s, n in want.items()])


def test_repeated_repost_posts_nothing(spark, sf0001, scratch):
    batches, receipts = feeds.related_item_batch_post(spark, sf0001), C.receipts(spark, sf0001)

    def run(known, name):
        return jobs.repost(batches, known, os.path.join(scratch, name), "http://endpoint.invalid/x",
                           RECORD_SCHEME + os.path.join(scratch, f"{name}-requests"))

    posted = run(receipts, "first")
    missing = feeds.unacknowledged(batches, receipts)
    assert rows(posted, ["window_start", "n_records"]) == rows(missing, ["window_start", "n_records"])
    new = D.read_receipts(spark, os.path.join(scratch, "first"))
    assert rows(new, ["window_start", "attempt"]) == rows(posted, ["window_start", "attempt"])
    assert run(receipts.select(new.columns).unionByName(new), "second").count() == 0
