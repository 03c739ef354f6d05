"""Contract documents compiled into ordered field lists."""

import datetime as dt
import json

import pytest

from feedgate.functions.contracts import compile_contracts, load_contract

DOC = {
    "$schema": "http://json-schema.org/draft-04/schema#", "title": "Made up",
    "type": "object",
    "properties": {"Zeta": {"type": "string"}, "Alpha#": {"type": ["string", "null"], "javaName": "a"},
                   "Mid": {"type": ["null", "string"]}},
    "required": ["Mid"],
}


def _docs(spark, docs):
    rows = [(name, v, f"{name}.topic", ["payload"], state, json.dumps(doc), dt.datetime(2026, 1, 1))
            for name, v, state, doc in docs]
    return spark.createDataFrame(rows, "contract string, version int, topic string, "
                                       "envelope_path array<string>, state string, "
                                       "schema_json string, updated_ts timestamp")


def test_document_order_types_and_flags(spark):
    out = compile_contracts(_docs(spark, [("c", 1, "active", DOC)])).orderBy("position").collect()
    assert [(r["position"], r["field_name"], list(r["allowed_types"]), r["nullable"],
             r["java_name"], r["required"]) for r in out] == [
        (1, "Zeta", ["string"], False, None, False),
        (2, "Alpha#", ["string", "null"], True, "a", False),
        (3, "Mid", ["null", "string"], True, None, True)]


def test_load_active_and_versions(spark):
    draft = dict(DOC, required=["Zeta"])
    docs = _docs(spark, [("c", 1, "active", DOC), ("c", 2, "draft", draft)])
    active = load_contract(docs, "c")
    assert active.version == 1 and active.field_names == ["Zeta", "Alpha#", "Mid"]
    assert active.envelope_path == ("payload",)
    assert load_contract(docs, "c", 2).required == ("Zeta",)


@pytest.mark.parametrize("bad", [dict(DOC, additionalProperties=False),
                                 dict(DOC, properties={"X": {"type": "string", "maxLength": 3}}),
                                 dict(DOC, properties={"X": {"type": "object", "properties": {}}}),
                                 dict(DOC, properties={"X": {"type": "object", "required": ["Y"]}})])
def test_unsupported_keywords_fail_the_job(spark, bad):
    with pytest.raises(Exception, match="unsupported keywords"):
        compile_contracts(_docs(spark, [("c", 1, "active", bad)])).collect()


def test_root_must_be_an_object(spark):
    with pytest.raises(Exception, match="does not describe an object"):
        compile_contracts(_docs(spark, [("c", 1, "active", dict(DOC, type="array"))])).collect()
