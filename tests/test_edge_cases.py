"""Envelope and contract edge cases with literal expected results.

The messages are made up for the test.  Each case is checked against the
group contract (strings only, null rejected), the related-item contract
(strings or null) and the item contract (strings or null, keyed by SAP#).
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from feedgate.operators import validate as V
from feedgate.sources.logs import LOG_SCHEMA
from tests.helpers import STRING, contract

GROUP = contract("group", ["MaterialNumber", "GroupCode", "SAP#", "GroupTitle", "ProductTitle",
                           "CategoryCode"], STRING)
RELATED = contract("related_item", ["GroupCode", "SKU", "GroupHeading", "GroupHeadingRank",
                                    "Status"])
ITEM = contract("item", ["WebActive", "Vendor#", "Material#", "SAP#", "MFRPart#", "Description",
                         "UOM", "Rank", "Status"])

# (value, group status, related status, output when valid)
CASES = [
    ('{"payload":{"GroupCode":"007"}}', "valid", "valid", '{"GroupCode":"007"}'),
    ('{"payload":{}}', "valid", "valid", "{}"),
    ('{"payload":{"GroupCode":""}}', "valid", "valid", '{"GroupCode":""}'),
    ('{"payload":{"GroupCode":null}}', "invalid", "valid", "{}"),
    ('{"payload":{"GroupCode":7}}', "invalid", "invalid", None),
    ('{"payload":{"GroupCode":true}}', "invalid", "invalid", None),
    ('{"payload":{"GroupCode":["a"]}}', "invalid", "invalid", None),
    ('{"payload":{"SAP#":7}}', "invalid", "valid", '{"SAP#":7}'),
    ('{"payload":{"groupcode":7}}', "valid", "valid", '{"groupcode":7}'),
    ('{"payload":{"x":[1,{"y":null}],"GroupCode":"a"}}', "valid", "valid",
     '{"GroupCode":"a","x":[1,{"y":null}]}'),
    ('{"meta":1,"payload":{"GroupCode":"é\\"\\n"}}', "valid", "valid", '{"GroupCode":"é\\"\\n"}'),
    ('{"payload":{"GroupCode":1,"GroupCode":"b"}}', "valid", "valid", '{"GroupCode":"b"}'),
    ('{"payload":{"GroupCode":"a"}} junk', "valid", "valid", '{"GroupCode":"a"}'),
    ('{"payload":null}', "invalid", "invalid", None),
    ('{"payload":[{"GroupCode":"a"}]}', "invalid", "invalid", None),
    ('{"payload":"{}"}', "invalid", "invalid", None),
    ('{"other":{}}', "missing_path", "missing_path", None),
    ("[1]", "missing_path", "missing_path", None),
    ('{"payload":', "malformed", "malformed", None),
    ("{'payload':{}}", "malformed", "malformed", None),
    ("", "malformed", "malformed", None),
    ("   ", "malformed", "malformed", None),
    (None, "malformed", "malformed", None),
]


def _run(spark, c, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    checked = V.check(df, c, value="value", keep=["seq"])
    out = checked.select("seq", "status", "violations", F.when(
        F.col("status") == V.VALID, V.record_json(F.col("payload"), c)).alias("rec"))
    return {r["seq"]: r for r in out.collect()}


def _same(got, want):
    if want is None:
        return got is None
    return json.loads(got) == json.loads(want) and \
        list(json.loads(got, object_pairs_hook=list)) == list(json.loads(want, object_pairs_hook=list))


@pytest.mark.parametrize("which", ["group", "related_item"])
def test_cases(spark, which):
    c = GROUP if which == "group" else RELATED
    got = _run(spark, c, [v for v, *_ in CASES])
    for i, (value, g, r, out) in enumerate(CASES):
        status = g if which == "group" else r
        assert got[i]["status"] == status, (value, got[i]["status"])
        if status == "valid" and not (which == "group" and value == '{"payload":{"SAP#":7}}'):
            assert _same(got[i]["rec"], out), (value, got[i]["rec"])
        assert (len(got[i]["violations"]) > 0) == (status == "invalid")


def test_item_cases_keyed_by_sap(spark):
    values = [v.replace("GroupCode", "SAP#") if v else v for v, *_ in CASES]
    got = _run(spark, ITEM, values)
    for i, (value, _, r, _) in enumerate(CASES):
        want = "invalid" if value == '{"payload":{"SAP#":7}}' else r
        assert got[i]["status"] == want, (values[i], got[i]["status"])


def test_violation_paths_in_field_order(spark):
    got = _run(spark, GROUP, ['{"payload":{"CategoryCode":1,"GroupCode":null,"x":2}}',
                              '{"payload":[1]}'])
    assert [tuple(v) for v in got[0]["violations"]] == [
        ("$.GroupCode", "string", "null"), ("$.CategoryCode", "string", "number")]
    assert [tuple(v) for v in got[1]["violations"]] == [("$", "object", "array")]


def test_bad_bytes_become_replacement_characters(spark):
    # made-up message with one invalid UTF-8 byte inside a string value
    raw = b'{"payload":{"GroupCode":"a\xffb"}}'
    df = spark.createDataFrame([(1, bytearray(raw))], "seq long, msg_value binary")
    checked = V.check(df, RELATED, keep=["seq"], keep_text=True)
    r = checked.select("status", "value_text", V.record_json(F.col("payload"), RELATED)
                       .alias("rec")).first()
    assert r["status"] == "valid"
    assert r["value_text"] == '{"payload":{"GroupCode":"a�b"}}'
    assert json.loads(r["rec"]) == {"GroupCode": "a�b"}


def test_serialising_twice_changes_nothing(spark):
    got = _run(spark, RELATED, [v for v, _, r, _ in CASES if r == "valid"])
    recs = [r["rec"] for r in got.values()]
    again = _run(spark, RELATED, ['{"payload":' + x + "}" for x in recs])
    assert [again[i]["rec"] for i in range(len(recs))] == recs


def test_parse_is_not_repeated_by_status_filters(spark):
    df = spark.createDataFrame([(1, '{"payload":{}}')], "seq long, value string")
    valid = V.check(df, RELATED, value="value", keep=["seq"]).filter(F.col("status") == V.VALID)
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_required_keys_are_enforced(spark):
    c = contract("related_item", ["GroupCode", "SKU"], required=("SKU", "GroupCode"))
    got = _run(spark, c, ['{"payload":{"GroupCode":"a"}}', '{"payload":{"SKU":null,"GroupCode":"b"}}',
                          '{"payload":{}}', '{"payload":{"SKU":1}}'])
    assert got[0]["status"] == "invalid"
    assert [tuple(v) for v in got[0]["violations"]] == [("$.SKU", "required", "absent")]
    assert got[1]["status"] == "valid"
    assert [tuple(v) for v in got[2]["violations"]] == [
        ("$.SKU", "required", "absent"), ("$.GroupCode", "required", "absent")]
    assert [tuple(v) for v in got[3]["violations"]] == [
        ("$.SKU", "string|null", "number"), ("$.GroupCode", "required", "absent")]


def test_one_frame_with_several_topics(spark):
    # made-up messages of three topics in one frame, one topic without a contract
    t = dt.datetime(2026, 1, 1)
    rows = [("group.topic", 0, 0, t, 0, None, bytearray(b'{"payload":{"GroupCode":null}}')),
            ("related_item.topic", 0, 0, t, 0, None, bytearray(b'{"payload":{"GroupCode":null}}')),
            ("other.topic", 0, 0, t, 0, None, bytearray(b'{"payload":{}}')),
            (None, 0, 1, t, 0, None, bytearray(b'{"payload":{}}')),
            ("group.topic", 0, 1, t, 0, None, bytearray(b'{"payload":{"SAP#":"1"}}'))]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {(r["topic"], r["kafka_offset"]): (r["contract"], r["status"], len(r["violations"]))
           for r in V.check_by_topic(df, [GROUP, RELATED], keep=["topic", "kafka_offset"]).collect()}
    assert got == {
        ("group.topic", 0): ("group", "invalid", 1),
        ("related_item.topic", 0): ("related_item", "valid", 0),
        ("other.topic", 0): (None, "no_contract", 0),
        (None, 1): (None, "no_contract", 0),
        ("group.topic", 1): ("group", "valid", 0),
    }
