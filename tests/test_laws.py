"""Identities that tie the jobs together, on the small and the odd tables."""

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedgate.plans import feeds, health, jobs, validation
from feedgate.sources.logs import IDENTITY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _count(df):
    return df.count()


def test_status_counts_add_up_to_messages(spark, folder):
    per_topic = {r["topic"]: r["n"] for r in health.message_status_counts(spark, folder)
                 .groupBy("topic").agg(F.sum("n_messages").alias("n")).collect()}
    for table in ("related_log", "group_log", "item_log"):
        dedup = validation.log_dedupe(spark, folder, table)
        for r in dedup.groupBy("topic").count().collect():
            assert per_topic[r["topic"]] == r["count"]


def test_parse_failures_are_exactly_malformed(spark, folder):
    parsed = {tuple(r[c] for c in IDENTITY): r["parsed"] for r in validation.json_parse(spark, folder).collect()}
    status = {tuple(r[c] for c in IDENTITY): r["status"] for r in validation.schema_validate(spark, folder).collect()}
    assert parsed.keys() == status.keys()
    assert all((not parsed[k]) == (status[k] == "malformed") for k in parsed)


def test_batches_flatten_back_to_the_valid_records(spark, folder):
    batches = feeds.related_item_batch_post(spark, folder).collect()
    records = Counter(r["record_json"] for r in validation.json_serialize(spark, folder).collect())
    flat = Counter()
    for b in batches:
        items = json.loads(b["body"])
        assert len(items) == b["n_records"] >= 1
        flat.update(json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in items)
    assert sum(b["n_records"] for b in batches) == sum(records.values())
    assert flat == Counter(json.dumps(json.loads(r), separators=(",", ":"), ensure_ascii=False)
                           for r in records.elements())


def test_one_second_array_agg_equals_the_posted_batches(spark, folder):
    a = {r["window_start"]: (r["n_records"], r["body"]) for r in feeds.json_array_agg(spark, folder).collect()}
    b = {r["window_start"]: (r["n_records"], r["body"]) for r in feeds.related_item_batch_post(spark, folder).collect()}
    assert a == b


def test_capped_chunks_rebuild_each_window(spark, folder):
    whole = {r["window_start"]: json.loads(r["body"]) for r in feeds.related_item_batch_post(spark, folder).collect()}
    parts = {}
    for r in feeds.capped_json_batches(spark, folder, cap=3).collect():
        parts.setdefault(r["window_start"], {})[r["chunk"]] = json.loads(r["body"])
    assert set(parts) == set(whole)
    for w, chunks in parts.items():
        assert sum((chunks[i] for i in range(len(chunks))), []) == whole[w]


def test_window_counts_and_metrics_add_up(spark, folder):
    valid = _count(validation.valid_filter(spark, folder))
    windows = feeds.tumbling_window_counts(spark, folder).agg(
        F.sum("n_valid").alias("v"), F.sum("n_messages").alias("m")).first()
    assert windows["v"] == valid
    assert windows["m"] == _count(validation.log_dedupe(spark, folder, "related_log"))
    metrics = feeds.window_metrics(spark, folder).collect()
    assert all(m["n_processed"] == m["n_valid"] + m["n_invalid"] + m["n_missing_path"] + m["n_malformed"]
               for m in metrics)
    assert sum(m["n_processed"] for m in metrics) == health.record_count(spark, folder).first()["n_processed"]


def test_rejects_and_valid_make_up_all_messages(spark, folder):
    rejected = validation.reject_report(spark, folder).select(*IDENTITY).distinct().count()
    valid = _count(validation.valid_filter(spark, folder))
    assert rejected + valid == _count(validation.log_dedupe(spark, folder, "related_log"))


def test_field_profile_counts_cover_every_object_payload(spark, folder):
    for r in health.field_type_profile(spark, folder).collect():
        total = sum(r[c] for c in ("n_absent", "n_null", "n_string", "n_number", "n_boolean",
                                   "n_array", "n_object"))
        assert r["n_blank"] <= r["n_string"]
        assert total > 0
    by_contract = health.field_type_profile(spark, folder).groupBy("contract").agg(
        F.min(F.col("n_absent") + F.col("n_null") + F.col("n_string") + F.col("n_number")
              + F.col("n_boolean") + F.col("n_array") + F.col("n_object")).alias("lo"),
        F.max(F.col("n_absent") + F.col("n_null") + F.col("n_string") + F.col("n_number")
              + F.col("n_boolean") + F.col("n_array") + F.col("n_object")).alias("hi")).collect()
    assert all(r["lo"] == r["hi"] for r in by_contract)


def test_violation_summary_matches_per_message_violations(spark, folder):
    per_msg = health.violation_summary(spark, folder).agg(F.sum("n_violations")).first()[0] or 0
    total = validation.multi_topic_validate(spark, folder).agg(F.sum("n_violations")).first()[0] or 0
    assert per_msg == total


def test_validate_map_agrees_with_validate_and_serialize(spark, folder):
    vm = {tuple(r[c] for c in IDENTITY): (r["status"], r["record_json"])
          for r in validation.validate_map(spark, folder).collect()}
    sv = {tuple(r[c] for c in IDENTITY): r["status"] for r in validation.schema_validate(spark, folder).collect()}
    js = {tuple(r[c] for c in IDENTITY): r["record_json"] for r in validation.json_serialize(spark, folder).collect()}
    assert {k: v[0] for k, v in vm.items()} == sv
    assert {k: v[1] for k, v in vm.items() if v[0] == "valid"} == js


def test_deliveries_match_what_was_computed(spark, folder):
    bodies = Counter(r["body"] for r in feeds.related_item_batch_post(spark, folder).collect())
    assert Counter(r["body"] for r in jobs.http_post_requests(spark, folder).collect()) == bodies
    assert Counter(r["line"] for r in jobs.console_echo(spark, folder).collect()) == bodies
    records = Counter(r["record_json"] for r in feeds.group_feed_delivery(spark, folder).collect())
    fan = jobs.fan_out_delivery(spark, folder).collect()
    assert Counter(r["body"] for r in fan if r["sink"] == "queue") == records
    assert Counter(r["body"] for r in fan if r["sink"] == "console") == records
    queued = Counter(bytes(r["body"]).decode() for r in jobs.queue_delivery(spark, folder).collect())
    assert queued == records


def test_delivery_audit_and_retries_count_each_message_once(spark, folder):
    audit = health.delivery_audit(spark, folder).collect()
    assert sum(r["n_requests"] for r in audit) == \
        validation.C.read_table(spark, folder, "post_receipts").select("request_id").distinct().count()
    assert all(r["ok"] == (r["http_status"] == 200) for r in audit)
    retries = {r["topic"]: r for r in health.producer_retry_report(spark, folder).collect()}
    for table in ("related_log", "group_log", "item_log"):
        for r in validation.log_dedupe(spark, folder, table).groupBy("topic").count().collect():
            assert retries[r["topic"]]["n_messages"] == r["count"]
            assert retries[r["topic"]]["n_valid_retry_copies"] <= retries[r["topic"]]["n_retry_copies"]


def test_rates_and_percentiles(spark, folder):
    assert all(r["rate_1m"] >= 0 for r in health.throughput_meter(spark, folder).collect())
    ms = sorted(r["ms"] for r in validation.log_dedupe(spark, folder, "related_log")
                .select(F.unix_millis("log_ts").alias("ms")).collect())
    n = len(ms)
    got = health.arrival_percentiles_approx(spark, folder).orderBy("q").collect()
    assert [r["value_ms"] for r in got] == sorted(r["value_ms"] for r in got)
    for r in got:
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(ms) if v == r["value_ms"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_start_modes(spark, folder):
    n = _count(validation.log_dedupe(spark, folder, "related_log"))
    assert _count(health.start_offsets(spark, folder, mode="earliest")) == n
    assert _count(health.start_offsets(spark, folder, mode="latest")) == 0
    with pytest.raises(Exception, match="has no commit"):
        health.start_offsets(spark, folder, group_id="no-such-group").collect()


def test_change_impact_is_explained_by_required_keys(spark, folder):
    for r in validation.contract_change_impact(spark, folder).collect():
        assert r["status_v1"] == "valid" and r["status_v2"] == "invalid"
        assert r["missing_required"]
