"""The validator against a plain-Python reading of the same contract rules.

The Python side decodes bytes with replacement, parses with the standard
library (one JSON value, anything after it ignored, the last repeated key
winning, NaN and Infinity refused), walks the envelope path and checks the
declared field types.  It runs over the dirty topic logs and must agree
with the Spark job on every message's status, violations and record.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from feedgate.operators import validate as V
from feedgate.plans import common as C
from feedgate.sources.logs import IDENTITY

WS = " \t\n\r"


def _refuse(_):
    raise ValueError("non-finite number")


DECODER = json.JSONDecoder(parse_constant=_refuse)


def py_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def py_check(raw, contract):
    if raw is None:
        return "malformed", [], None
    text = bytes(raw).decode("utf-8", errors="replace").lstrip(WS)
    try:
        root, _ = DECODER.raw_decode(text)
    except ValueError:
        return "malformed", [], None
    node = root
    for key in contract.envelope_path:
        if not isinstance(node, dict) or key not in node:
            return "missing_path", [], None
        node = node[key]
    if not isinstance(node, dict):
        return "invalid", [("$", "object", py_type(node))], None
    violations = []
    for f in contract.fields:
        if f.name in node and py_type(node[f.name]) not in f.allowed_types:
            violations.append(("$." + f.name, f.expected, py_type(node[f.name])))
    if violations:
        return "invalid", violations, None
    declared = [(f.name, node[f.name]) for f in contract.fields
                if f.name in node and node[f.name] is not None]
    extras = {k: v for k, v in node.items() if k not in set(contract.field_names)}
    return "valid", [], (declared, extras)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", ["related_item", "group", "item"])
def test_statuses_violations_and_records_agree(spark, data_root, name):
    for folder in _folders(data_root):
        c = C.contract(spark, folder, name)
        log = C.log(spark, folder, C.LOG_OF_CONTRACT[name])
        checked = V.check(log, c, keep=[*IDENTITY, "msg_value"])
        got = checked.select(
            *IDENTITY, "msg_value", "status", "violations",
            F.when(F.col("status") == V.VALID, V.record_json(F.col("payload"), c)).alias("rec"),
        ).collect()
        assert got, folder
        for r in got:
            status, violations, record = py_check(r["msg_value"], c)
            where = (folder, r["kafka_partition"], r["kafka_offset"])
            assert r["status"] == status, where
            assert [tuple(v) for v in r["violations"]] == violations, where
            if status == "valid":
                declared, extras = record
                parsed = json.loads(r["rec"], object_pairs_hook=list)
                head = parsed[:len(declared)]
                assert [k for k, _ in head] == [k for k, _ in declared], where
                assert [v for _, v in head] == [v for _, v in declared], where
                tail = dict(parsed[len(declared):])
                assert set(tail) == set(extras), where
