"""Extract, validate and bind: the step every feed job shares.

``check`` adds three columns to a frame of messages:

* ``status`` -- ``valid``, ``invalid``, ``missing_path`` or ``malformed``:
  malformed when the value is NULL, blank or not strict JSON;
  missing_path when the envelope path does not lead to a node;
  invalid when that node is not an object or a declared field holds a
  type the contract does not allow; valid otherwise.
* ``violations`` -- ``array<struct<path, expected, found>>``, one entry per
  failure in contract field order, then one per absent ``required`` key
  (expected ``required``, found ``absent``), empty unless ``invalid``.
* ``payload`` -- the node at the envelope path as a variant (NULL when not
  found), from which records are built without parsing again.

All of it is built-in expressions evaluated inside whole-stage code
generation; no Python runs per message.  Validation is narrow: it never
shuffles, so it scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions import json as J
from feedgate.functions.contracts import Contract
from feedgate.session import configure
from feedgate.sources.logs import decode_text

VALID = "valid"
INVALID = "invalid"
MISSING_PATH = "missing_path"
MALFORMED = "malformed"
NO_CONTRACT = "no_contract"
STATUSES = (VALID, INVALID, MISSING_PATH, MALFORMED)
# Statuses that make strict mode fail the job: such messages cannot even be unwrapped.
FATAL_STATUSES = (MALFORMED, MISSING_PATH)

VIOLATION_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("found", T.StringType()),
]))


def _field_ok_sql(found: str, allowed: Sequence[str] | None, v: str) -> str:
    """SQL text: whether a present field's JSON type is allowed."""
    if allowed is None:
        return "true"
    plain = [t for t in allowed if t != "integer"]
    tests = [f"{found} IN ({', '.join(J.sql_string(t) for t in plain)})"] if plain else []
    if "integer" in allowed:
        # Draft-04 integer: a number without a fraction.
        tests.append(f"({found} = 'number' AND try_variant_get({v}, '$', 'decimal(38,0)')"
                     f" = try_variant_get({v}, '$', 'double'))")
    return "(" + " OR ".join(tests or ["false"]) + ")"


def _violations_from_types(node: str, contract: Contract, prefix: str = "_t") -> str:
    """SQL text of the violations, given the ``<prefix><i>`` type columns."""
    empty = "CAST(array() AS array<struct<path:string,expected:string,found:string>>)"
    per_field = []
    for i, f in enumerate(contract.fields):
        t = f"`{prefix}{i}`"
        ok = _field_ok_sql(t, f.allowed_types, J.field_sql(node, f.name))
        per_field.append(
            f"CASE WHEN {t} IS NOT NULL AND NOT {ok} "
            f"THEN named_struct('path', {J.sql_string('$.' + f.name)}, "
            f"'expected', {J.sql_string(f.expected)}, 'found', {t}) END")
    for key in contract.required:
        per_field.append(
            f"CASE WHEN {J.field_sql(node, key)} IS NULL "
            f"THEN named_struct('path', {J.sql_string('$.' + key)}, "
            f"'expected', 'required', 'found', 'absent') END")
    fields = f"array_compact(array({', '.join(per_field)}))" if per_field else empty
    not_object = (f"array(named_struct('path', '$', 'expected', 'object', "
                  f"'found', {J.json_type_sql(node)}))")
    return (f"CASE WHEN {node} IS NULL THEN {empty} "
            f"WHEN NOT `_obj` THEN {not_object} ELSE {fields} END")


def violations_expr(node: str, contract: Contract) -> Column:
    """All violations of the variant column ``node`` against the contract,
    in contract field order, as one expression (used where the per-field
    type columns of ``check`` are not at hand)."""
    empty = "CAST(array() AS array<struct<path:string,expected:string,found:string>>)"
    per_field = []
    for f in contract.fields:
        v = J.field_sql(f"`{node}`", f.name)
        t = J.json_type_sql(v)
        per_field.append(
            f"CASE WHEN {v} IS NOT NULL AND NOT {_field_ok_sql(t, f.allowed_types, v)} "
            f"THEN named_struct('path', {J.sql_string('$.' + f.name)}, "
            f"'expected', {J.sql_string(f.expected)}, 'found', {t}) END")
    for key in contract.required:
        per_field.append(
            f"CASE WHEN {J.field_sql(f'`{node}`', key)} IS NULL "
            f"THEN named_struct('path', {J.sql_string('$.' + key)}, "
            f"'expected', 'required', 'found', 'absent') END")
    fields = f"array_compact(array({', '.join(per_field)}))" if per_field else empty
    n = f"`{node}`"
    not_object = f"array(named_struct('path', '$', 'expected', 'object', 'found', {J.json_type_sql(n)}))"
    sql = (f"CASE WHEN {n} IS NULL THEN {empty} "
           f"WHEN try_variant_get({n}, '$', 'struct<>') IS NULL THEN {not_object} "
           f"ELSE {fields} END")
    return F.expr(sql).cast(VIOLATION_TYPE)


def missing_required(node: Column, contract: Contract) -> Column:
    """Required keys absent from an object node, in the contract's order.

    Keys compare exactly; a key present with JSON null is present.
    Non-objects give an empty list (they fail the object check instead).
    """
    if not contract.required:
        return F.array().cast("array<string>")
    absent = F.array_compact(F.array(*[F.when(J.field(node, k).isNull(), F.lit(k))
                                       for k in contract.required]))
    return F.when(J.is_object(node), absent).otherwise(F.array().cast("array<string>"))


def check(df: DataFrame, contract: Contract, path: Sequence[str] | None = None, *,
          value: str = "msg_value", keep: Sequence[str] | None = None,
          keep_text: bool = False) -> DataFrame:
    """Validate each message of ``df`` against ``contract``.

    ``value`` names the message column: binary (decoded as UTF-8 with bad
    bytes replaced) or string.  ``path`` overrides the contract's envelope
    path.  ``keep`` lists the input columns to carry (default all);
    ``keep_text`` also carries the decoded text as ``value_text``.

    The result ends in a one-row generator.  Without it Catalyst would
    inline the JSON parse into every filter pushed below (a filter on
    ``status`` would parse each message twice); a predicate on the
    generator's output cannot move below it.
    """
    return _check(df, [contract], path, value=value, keep=keep, keep_text=keep_text,
                  by_topic=False)


def check_by_topic(df: DataFrame, contracts: Sequence[Contract], *,
                   keep: Sequence[str] | None = None, keep_text: bool = False) -> DataFrame:
    """Validate a frame holding several topics, each with its topic's contract.

    One pass: each message is parsed once and checked against the contract
    whose ``topic`` it carries (the per-field work is guarded by the
    topic, so other contracts cost nothing).  Adds ``contract``; a topic
    without a contract gives contract NULL and status ``no_contract``.
    """
    return _check(df, list(contracts), None, value="msg_value", keep=keep,
                  keep_text=keep_text, by_topic=True)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _check(df: DataFrame, contracts: list[Contract], path: Sequence[str] | None, *,
           value: str, keep: Sequence[str] | None, keep_text: bool,
           by_topic: bool) -> DataFrame:
    # Every stage is one ``selectExpr`` over SQL text: the plan is the same
    # as with the Column API, but it is assembled in a few client calls
    # instead of hundreds (contracts have dozens of fields).
    configure(df.sparkSession)
    keep = list(df.columns if keep is None else keep)
    carry = ["topic"] if by_topic and "topic" not in keep else []
    cols = [_q(c) for c in keep + carry]
    src = _q(value)
    if isinstance(df.schema[value].dataType, T.BinaryType):
        src = f"make_valid_utf8(CAST({src} AS STRING))"

    def topic_is(c: Contract) -> str:
        return f"`topic` = {J.sql_string(c.topic)}"

    paths = {tuple(c.envelope_path if path is None else path) for c in contracts}
    if len(paths) == 1 or not by_topic:
        keys = list(next(iter(paths)))
        payload = f"try_variant_get(_root, {J.sql_string(J.path_string(keys))}, 'variant')" \
            if keys else "_root"
    else:
        branches = " ".join(
            f"WHEN {topic_is(c)} THEN try_variant_get(_root, "
            f"{J.sql_string(J.path_string(list(c.envelope_path)))}, 'variant')"
            if c.envelope_path else f"WHEN {topic_is(c)} THEN _root" for c in contracts)
        payload = f"CASE {branches} END"
    types = []
    for ci, c in enumerate(contracts):
        for i, f in enumerate(c.fields):
            t = J.json_type_sql(J.field_sql("payload", f.name))
            if by_topic:
                t = f"CASE WHEN {topic_is(c)} THEN {t} END"
            types.append(f"{t} AS `_t{ci}_{i}`")
    empty = "CAST(array() AS array<struct<path:string,expected:string,found:string>>)"
    if by_topic:
        branches = " ".join(f"WHEN {topic_is(c)} THEN {_violations_from_types('payload', c, f'_t{ci}_')}"
                            for ci, c in enumerate(contracts))
        violations = f"CASE {branches} ELSE {empty} END" if contracts else empty
        topics = ", ".join(J.sql_string(c.topic) for c in contracts)
        known = f"coalesce(`topic` IN ({topics}), false)" if contracts else "false"
        names = " ".join(f"WHEN {topic_is(c)} THEN {J.sql_string(c.name)}" for c in contracts)
        name = f"CASE {names} END" if contracts else "CAST(NULL AS STRING)"
    else:
        violations = _violations_from_types("payload", contracts[0], "_t0_")
        known, name = "true", None

    text = df.selectExpr(*cols, f"{src} AS value_text")
    parsed = text.selectExpr(*cols, "value_text", "try_parse_json(value_text) AS _root")
    located = parsed.selectExpr(*cols, "value_text", "_root IS NULL AS _bad",
                                f"{payload} AS payload")
    typed = located.selectExpr(*cols, "value_text", "_bad", "payload",
                               "try_variant_get(payload, '$', 'struct<>') IS NOT NULL AS _obj",
                               *types)
    checked = typed.selectExpr(*cols, "value_text", "_bad", "payload",
                               f"CAST({violations} AS array<struct<path:string,expected:string,"
                               f"found:string>>) AS violations", f"{known} AS _known")
    status = (f"CASE WHEN NOT _known THEN '{NO_CONTRACT}' WHEN _bad THEN '{MALFORMED}' "
              f"WHEN payload IS NULL THEN '{MISSING_PATH}' "
              f"WHEN size(violations) > 0 THEN '{INVALID}' ELSE '{VALID}' END")
    fields = (["'value_text', value_text"] if keep_text else []) + \
        [f"'status', {status}", "'violations', violations", "'payload', payload"]
    if name is not None:
        fields.append(f"'contract', {name}")
    return checked.selectExpr(*[_q(c) for c in keep],
                              f"inline(array(named_struct({', '.join(fields)})))")


# ---------------------------------------------------------------- records

def declared_values(payload: Column, contract: Contract) -> Column:
    """Declared fields present and not null, in contract order, as a map."""
    names = contract.field_names
    if not names:
        return F.create_map().cast("map<string,variant>")
    m = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                          F.array(*[J.field(payload, n) for n in names]))
    return F.map_filter(m, lambda k, v: v.isNotNull() & ~F.is_variant_null(v))


def extras(payload: Column, contract: Contract) -> Column:
    """Undeclared top-level keys (exact, case-sensitive comparison) and values."""
    names = contract.field_names
    m = J.as_map(payload)
    if not names:
        return m
    return F.map_filter(m, lambda k, v: ~k.isin(names))


def record_map(payload: Column, contract: Contract, keep_extras: bool = True) -> Column:
    """Record as an ordered map: declared non-null fields, then undeclared keys."""
    declared = declared_values(payload, contract)
    if not keep_extras:
        return declared
    return F.map_concat(declared, extras(payload, contract))


def record_json_sql(node: str, contract: Contract, keep_extras: bool = True) -> str:
    """SQL text of ``record_json`` for the variant column ``node``."""
    names = contract.field_names
    if names:
        keys = ", ".join(J.sql_string(n) for n in names)
        vals = ", ".join(J.field_sql(node, n) for n in names)
        declared = (f"map_filter(map_from_arrays(array({keys}), array({vals})), "
                    f"(k, v) -> v IS NOT NULL AND NOT is_variant_null(v))")
        undeclared = (f"map_filter(try_variant_get({node}, '$', 'map<string,variant>'), "
                      f"(k, v) -> NOT k IN ({keys}))")
    else:
        declared = "CAST(map() AS map<string,variant>)"
        undeclared = f"try_variant_get({node}, '$', 'map<string,variant>')"
    record = f"map_concat({declared}, {undeclared})" if keep_extras else declared
    return f"to_json({record})"


def record_json(payload: Column | str, contract: Contract, keep_extras: bool = True) -> Column:
    """Compact normalised JSON of a record.

    Declared fields present and not null come first, in contract order,
    as JSON strings of their exact values; undeclared keys follow with
    their values (Variant orders them by key).  An empty payload gives
    ``{}``.  ``payload`` names the variant column (a plain column name is
    assembled as one SQL expression).
    """
    if isinstance(payload, str):
        return F.expr(record_json_sql(_q(payload), contract, keep_extras))
    return F.to_json(record_map(payload, contract, keep_extras))


def typed_fields(payload: Column, contract: Contract) -> list[Column]:
    """Declared fields as string columns named by their wire names."""
    return [J.field(payload, f.name, "string").alias(f.name) for f in contract.fields]


def valid_records(checked: DataFrame, contract: Contract, keep: Sequence[str],
                  keep_extras: bool = True) -> DataFrame:
    """Valid messages of a checked frame with their ``record_json``."""
    return checked.filter(F.col("status") == VALID).select(
        *keep, record_json("payload", contract, keep_extras).alias("record_json"))


def reject_rows(checked: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rejected messages of a frame checked with ``keep_text``: one row per
    violation of an invalid message, and one row (path, expected and found
    NULL) per malformed or missing-path message."""
    bad = checked.filter(F.col("status") != VALID).select(
        *keep, "value_text", "status", F.explode_outer("violations").alias("_v"))
    return bad.select(*keep, "value_text", "status", F.col("_v.path").alias("path"),
                      F.col("_v.expected").alias("expected"), F.col("_v.found").alias("found"))


def fail_on_fatal(checked: DataFrame) -> DataFrame:
    """Strict mode: raise on the first malformed or missing-path message.

    The check sits in the filter predicate, which is evaluated for every
    row (a raising expression in an unused column would be pruned away).
    Invalid messages are dropped; valid ones pass.
    """
    who = F.concat_ws(" ", F.lit("topic"), F.col("topic"), F.lit("partition"),
                      F.col("kafka_partition").cast("string"), F.lit("offset"),
                      F.col("kafka_offset").cast("string"))
    cond = F.when(
        F.col("status").isin(list(FATAL_STATUSES)),
        F.raise_error(F.concat(F.lit("fatal message ("), F.col("status"), F.lit(") at "), who)),
    ).otherwise(F.col("status") == VALID)
    return checked.filter(cond)
