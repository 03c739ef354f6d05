"""Per-message jobs and feed-health reports against plain Python over the same logs."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedgate.plans import common as C
from feedgate.plans import feeds, health, validation
from feedgate.sources.logs import IDENTITY
from tests.helpers import rows
from tests.test_brute_force_validation import DECODER, WS, py_check, py_type

EPOCH = dt.datetime(1970, 1, 1)
NOTHING = object()


def text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def node_at(raw, path):
    """The JSON node at a key path; raises ValueError for text that is not JSON."""
    if raw is None:
        raise ValueError("no text")
    node, _ = DECODER.raw_decode(text(raw).lstrip(WS))
    for key in path:
        if not isinstance(node, dict) or key not in node:
            return NOTHING
        node = node[key]
    return node


def floor_to(ts, seconds):
    return ts - (ts - EPOCH) % dt.timedelta(seconds=seconds)


def keyed(df):
    """Rows by message identity; an identity never comes twice."""
    found = df.collect()
    out = {tuple(r[k] for k in IDENTITY): r for r in found}
    assert len(out) == len(found)
    return out


@pytest.fixture(scope="module")
def related(spark, sf0001):
    return C.contract(spark, sf0001, "related_item")


@pytest.fixture(scope="module")
def messages(spark, sf0001):
    """Distinct related-item messages by identity."""
    return {tuple(r[k] for k in IDENTITY): r for r in C.log(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def valid(messages, related):
    """Declared and undeclared values of the valid messages."""
    checked = {k: py_check(r["msg_value"], related) for k, r in messages.items()}
    return {k: record for k, (status, _, record) in checked.items() if status == "valid"}


@pytest.fixture(scope="module")
def everything(spark, sf0001):
    """Stored rows of all logs, and each message once with its contract."""
    by_topic = {c.topic: c for c in C.active_contracts(spark, sf0001)}
    stored = C.all_logs(spark, sf0001).collect()
    once = {tuple(r[k] for k in IDENTITY): r for r in stored}
    return stored, [(r, by_topic[r["topic"]]) for r in once.values()]


def test_decoded_text(spark, sf0001, messages):
    got = keyed(validation.log_value_decode(spark, sf0001))
    assert got.keys() == messages.keys()
    for k, r in messages.items():
        sides = [r["msg_key"], r["msg_value"]]
        bad = any(s is not None and text(s).encode() != bytes(s) for s in sides)
        assert (got[k]["key_text"], got[k]["value_text"], got[k]["bad_bytes"]) == (*map(text, sides), bad)


def test_envelope(spark, sf0001, messages, related):
    want = {}
    for k, r in messages.items():
        try:
            want[k] = node_at(r["msg_value"], related.envelope_path)
        except ValueError:
            pass
    got = keyed(validation.envelope_extract(spark, sf0001))
    assert got.keys() == want.keys()
    for k, node in want.items():
        if node is NOTHING:
            assert tuple(got[k])[3:] == (False, None, None)
        else:
            assert (got[k]["found"], got[k]["node_type"]) == (True, py_type(node))
            assert json.loads(got[k]["node_json"]) == node


def test_typed_fields(spark, sf0001, related, valid):
    got = keyed(validation.typed_projection(spark, sf0001))
    assert {k: [r[f.name] for f in related.fields] for k, r in got.items()} == {
        k: [dict(declared).get(f.name) for f in related.fields] for k, (declared, _) in valid.items()}


def test_undeclared_values(spark, sf0001, valid):
    found = validation.extras_passthrough(spark, sf0001).collect()
    got = {(*(r[k] for k in IDENTITY), r["extra_key"]): (r["extra_type"], json.loads(r["extra_json"])) for r in found}
    assert len(got) == len(found) > 0
    assert got == {(*k, name): (py_type(v), v) for k, (_, extras) in valid.items() for name, v in extras.items()}


def test_windows_of_valid_messages(spark, sf0001, messages, valid):
    got = keyed(feeds.window_validate(spark, sf0001, "related_log", "related_item"))
    records = keyed(validation.json_serialize(spark, sf0001))
    assert {k: (r["window_start"], r["record_json"]) for k, r in got.items()} == {
        k: (floor_to(messages[k]["log_ts"], 10), records[k]["record_json"]) for k in valid}


def test_strict_mode_fails_on_a_fatal_message(spark, sf0001, messages, related, valid):
    with pytest.raises(Exception, match="fatal message"):
        validation.fail_fast_validate(spark, sf0001).collect()
    harmless = [r for r in messages.values() if py_check(r["msg_value"], related)[0] in ("valid", "invalid")]
    log = spark.createDataFrame(harmless, C.log(spark, sf0001).schema)
    assert keyed(validation.fail_fast(log, related)).keys() == valid.keys()


def test_batch_sizes(spark, sf0001, messages):
    bodies = defaultdict(list)
    for k, r in keyed(validation.json_serialize(spark, sf0001)).items():
        bodies[floor_to(messages[k]["log_ts"], 1)].append(r["record_json"])
    n = [len(b) for b in bodies.values()]
    longest = max(len(f"[{','.join(b)}]".encode()) for b in bodies.values())
    got = feeds.batch_size_profile(spark, sf0001)
    assert rows(got) == rows([(len(n), min(n), max(n), float(np.mean(n)),
                               *(float(np.percentile(n, q)) for q in (50, 95, 99)), longest)])

    answers = defaultdict(dict)
    for r in C.read_table(spark, sf0001, "post_receipts").collect():
        answers[r["window_start"]][r["request_id"]] = (r["sent_ts"], r["request_id"], r["http_status"])
    want = []
    for start, body in bodies.items():
        tries = sorted(answers[start].values(), key=lambda a: a[:2])
        if all(status != 200 for *_, status in tries):
            want.append((start, len(body), len(tries), tries[-1][2] if tries else None))
    assert rows(feeds.unacknowledged_batches(spark, sf0001)) == rows(want)


def test_reject_rates(spark, sf0001, everything):
    total, bad = Counter(), Counter()
    for r, c in everything[1]:
        minute = (r["topic"], floor_to(r["log_ts"], 60))
        total[minute] += 1
        bad[minute] += py_check(r["msg_value"], c)[0] != "valid"
    assert rows(health.reject_rate_per_minute(spark, sf0001)) == rows(
        [(*m, n, bad[m], bad[m] / n) for m, n in total.items()])


def test_violation_counts(spark, sf0001, everything):
    found, in_messages = Counter(), defaultdict(set)
    for r, c in everything[1]:
        for violation in py_check(r["msg_value"], c)[1]:
            found[c.name, *violation] += 1
            in_messages[c.name, *violation].add(tuple(r[k] for k in IDENTITY))
    assert found
    assert rows(health.violation_summary(spark, sf0001)) == rows(
        [(*v, n, len(in_messages[v])) for v, n in found.items()])


def test_payload_profiles(spark, sf0001, everything):
    undeclared, near, types = Counter(), defaultdict(lambda: [0, 0]), defaultdict(Counter)
    for r, c in everything[1]:
        try:
            node = node_at(r["msg_value"], c.envelope_path)
        except ValueError:
            continue
        if not isinstance(node, dict):
            continue
        for name in c.field_names:
            kind = py_type(node[name]) if name in node else "absent"
            types[c.name, name][kind] += 1
            types[c.name, name]["blank"] += kind == "string" and not node[name].strip()
        for key in node.keys() - set(c.field_names):
            undeclared[c.name, key] += 1
            for name in c.field_names:
                if name.strip().lower() == key.strip().lower():
                    near[c.name, key, name][0] += 1
                    near[c.name, key, name][1] += py_check(r["msg_value"], c)[0] == "valid"
    assert rows(health.undeclared_key_counts(spark, sf0001)) == rows([(*k, n) for k, n in undeclared.items()])
    assert rows(health.near_miss_field_names(spark, sf0001)) == rows([(*k, *n) for k, n in near.items()])
    kinds = ["absent", "null", "string", "number", "boolean", "array", "object", "blank"]
    assert rows(health.field_type_profile(spark, sf0001)) == rows(
        [(*k, *(n[kind] for kind in kinds)) for k, n in types.items()])


def test_copies_and_busy_keys(spark, sf0001, everything):
    stored, once = everything
    n_rows = Counter((r["topic"], r["kafka_partition"]) for r in stored)
    n_messages = Counter((r["topic"], r["kafka_partition"]) for r, _ in once)
    assert rows(health.landing_copy_report(spark, sf0001)) == rows(
        [(*p, n, n_messages[p], n - n_messages[p]) for p, n in n_rows.items()])

    per_key = defaultdict(Counter)
    for r, _ in once:
        per_key[r["topic"]][None if r["msg_key"] is None else bytes(r["msg_key"])] += 1
    want = []
    for topic, counts in per_key.items():
        busiest = sorted(counts.items(), key=lambda kn: (-kn[1], kn[0] is not None, kn[0] or b""))[:10]
        want += [(topic, i + 1, text(k), n, n / counts.total()) for i, (k, n) in enumerate(busiest)]
    assert rows(health.hot_key_report(spark, sf0001)) == rows(want)
