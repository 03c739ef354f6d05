"""The current state of a feed against a message-by-message run.  All messages are made up."""

import datetime as dt
import json
import random

import pytest

from feedgate.operators import validate as V
from feedgate.operators.current import outcomes, outdated
from feedgate.plans import common as C
from feedgate.plans import health, jobs
from feedgate.sinks.delivery import read_keyed_receipts, read_requests
from feedgate.sources.logs import IDENTITY, LOG_SCHEMA
from tests.helpers import contract

RELATED = contract("related", ["GroupCode", "SKU", "Rank"])
ITEM = contract("item", ["SAP#", "Name"])


def log_of(spark, records, keys=None, seed=3):
    """Records as messages in random order of time, some landed twice, and the same in order."""
    random.seed(seed)
    messages = []
    for offset, record in enumerate(records):
        time = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=random.randint(0, 300))
        key = None if keys is None or keys[offset] is None else bytearray(keys[offset].encode())
        value = record if isinstance(record, str) else json.dumps({"payload": record})
        messages.append((time, offset % 3, offset, key, bytearray(value.encode()), record))
    rows = [("t", part, offset, time, 0, key, value) for time, part, offset, key, value, _ in messages]
    return spark.createDataFrame(rows + rows[::7], LOG_SCHEMA), sorted(messages, key=lambda m: m[:3])


@pytest.mark.parametrize("cap", [1, 7, 100])
def test_full_sync_sends_every_current_record_once(spark, scratch, cap):
    random.seed(1)
    records = [{"GroupCode": random.choice(["hot"] * 6 + ["a", "Ä", "", None]),
                "SKU": random.choice([None, "é", "\U0001f600", "￮", *map(str, range(150))]),
                "Rank": random.choice(["1", "2", None, 3])} for _ in range(900)]
    log, ordered = log_of(spark, records)
    current = {}
    for *_, r in ordered:
        if r["Rank"] != 3 and r["GroupCode"] is not None and r["SKU"] is not None:
            current.setdefault(r["GroupCode"], {})[r["SKU"]] = {k: v for k, v in r.items() if v is not None}
    want = {}
    for group, items in current.items():
        skus = sorted(items)
        for at in range(0, len(skus), cap):
            some = skus[at:at + cap]
            want[group, at // cap] = (len(some), some, [items[s] for s in some])
    sent = jobs.sync_related_items(log, RELATED, "http://x.invalid/", f"{scratch}/receipts", cap,
                                   record=f"record:{scratch}/requests").collect()
    assert {(r.group_code, r.chunk): (r.n_records, r.skus, json.loads(r.body)) for r in sent} == want
    assert len(sent) == len(want)
    answers = read_keyed_receipts(spark, f"{scratch}/receipts").collect()
    assert sorted(r.request_key for r in answers) == sorted({r.request_key for r in sent})
    assert {(r.http_status, r.response_body) for r in answers} == {(200, '{"accepted": true}')}
    assert sorted(r.body for r in read_requests(spark, f"{scratch}/requests").collect()) == sorted(r.body for r in sent)


def outdated_by_hand(messages):
    """``(time, partition, offset, item, status)`` in order to one row per outdated item."""
    current, later = {}, {}
    for time, _, _, item, status in messages:
        if item is None:
            continue
        if status == "valid":
            current[item] = time
            later.pop(item, None)
        else:
            later.setdefault(item, []).append((time, status))
    return {item: (len(r), *r[-1], current.get(item)) for item, r in later.items()}


def test_outdated_items(spark):
    random.seed(2)
    items = [random.choice(["hot"] * 10 + [None, "", *map(str, range(60))]) for _ in range(600)]
    records = [random.choice([{"SAP#": i, "Name": "n"}, {"SAP#": i, "Name": 1}, "{", '{"a": 1}']) for i in items]
    log, ordered = log_of(spark, records, items)
    status = lambda r: ("malformed" if r == "{" else "missing_path") if isinstance(r, str) else \
        "invalid" if r["Name"] == 1 else "valid"
    want = outdated_by_hand([(*m[:3], items[m[2]], status(m[5])) for m in ordered])
    checked = V.check(log, ITEM, keep=[*IDENTITY, "log_ts", "msg_key"])
    got = outdated(outcomes(checked, "SAP#")).collect()
    assert {r["item"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(w[3] is None for w in want.values()) and any(w[3] for w in want.values())


def test_item_log(spark, sf001):
    checked = V.check(C.log(spark, sf001, "item_log"), C.contract(spark, sf001, "item"),
                      keep=[*IDENTITY, "log_ts", "msg_key"])
    rows = checked.selectExpr("log_ts", "kafka_partition", "kafka_offset", "status", "decode(msg_key, 'utf-8') AS name",
                              """try_variant_get(payload, '$["SAP#"]', 'string') AS sap""").distinct().collect()
    want = outdated_by_hand(sorted(
        [(*r[:3], r["sap"] if r["status"] == "valid" else r["name"], r["status"]) for r in rows], key=lambda m: m[:3]))
    got = health.outdated_items(spark, sf001).collect()
    assert {r["sap_number"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0
