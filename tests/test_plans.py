"""Scale properties of the physical plans: pruning, pushdown, shuffles."""

import re

from feedgate.plans import feeds, health, validation


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_schemas(df):
    text = df._jdf.queryExecution().simpleString()
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_counts_do_not_read_message_bodies(spark, sf001):
    schemas = _scan_schemas(health.record_count(spark, sf001))
    assert schemas and all("msg_value" not in s and "msg_key" not in s for s in schemas)


def test_topic_filter_reaches_every_scan(spark, sf001):
    text = validation.multi_topic_validate(spark, sf001)._jdf.queryExecution().simpleString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and all("topic" in p for p in pushed)


def test_batches_shuffle_once_by_window(spark, sf001):
    plan = _plan(feeds.related_item_batch_post(spark, sf001))
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 1 and "window_start" in hashed[0]


def test_lateness_scan_has_no_single_partition_window(spark, sf001):
    plan = _plan(health.lateness_profile(spark, sf001))
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_field_types_are_worked_out_once(spark, sf001):
    plan = health.field_type_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[\s:+-]*Filter ", line)]
    assert filters and not any("schemaOfVariant" in f for f in filters)
