"""Draft-04 contract documents compiled into field lists.

A contract is stored as a row of ``schema_docs``: its name, version, topic,
envelope path, state (``active`` or ``draft``) and the JSON Schema text.
Compilation is a Spark job over that table (``compile_contracts``); the
validator then turns one compiled contract into column expressions once,
before any message is read.  Contracts are configuration, a handful of rows,
so ``load_contract`` brings the compiled rows to the driver behind a size
check.

Only the keywords the validator implements are accepted; a document using
any other keyword fails the job instead of being silently half-enforced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions import json as J

# JSON Schema keywords the validator implements.
SUPPORTED_KEYWORDS = ("$schema", "title", "description", "type", "properties",
                      "required", "javaName")

# Those a single field may use.  Rules inside a field are not checked, so a
# contract that has any is refused.
FIELD_KEYWORDS = ("title", "description", "type", "javaName")


@dataclass(frozen=True)
class Field:
    name: str
    allowed_types: tuple[str, ...] | None
    java_name: str | None = None

    @property
    def expected(self) -> str:
        return "|".join(self.allowed_types or ())


@dataclass(frozen=True)
class Contract:
    name: str
    version: int
    topic: str
    envelope_path: tuple[str, ...]
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    state: str = "active"

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _unsupported(keys: F.Column, supported: tuple[str, ...] = SUPPORTED_KEYWORDS) -> F.Column:
    allowed = F.array(*[F.lit(k) for k in supported])
    return F.filter(keys, lambda k: ~F.array_contains(allowed, k))


def _checked_docs(schema_docs: DataFrame) -> DataFrame:
    """Documents with their required list; fails on unsupported keywords."""
    docs = schema_docs.select(
        "contract", "version", "topic", "state", "envelope_path", "schema_json",
        J.parse("schema_json").alias("_doc"),
        F.json_object_keys("schema_json").alias("_keys"),
    )
    bad = F.array_join(_unsupported(F.col("_keys")), ",")
    refuse = F.when(
        F.col("_doc").isNull(),
        F.raise_error(F.concat(F.lit("contract document is not JSON: "), F.col("contract"),
                               F.lit(" v"), F.col("version").cast("string"))),
    ).when(
        F.coalesce(F.try_variant_get("_doc", "$.type", "string"), F.lit("object")) != "object",
        F.raise_error(F.concat(F.lit("contract "), F.col("contract"),
                               F.lit(" does not describe an object"))),
    ).when(
        bad != "",
        F.raise_error(F.concat(F.lit("contract "), F.col("contract"), F.lit(" v"),
                               F.col("version").cast("string"),
                               F.lit(" uses unsupported keywords: "), bad)),
    ).otherwise(F.lit(True))
    return docs.filter(refuse).select(
        "contract", "version", "topic", "state", "envelope_path", "schema_json",
        F.coalesce(F.try_variant_get("_doc", "$.required", "array<string>"),
                   F.array().cast("array<string>")).alias("required_list"),
    )


def _field_rows(schema_docs: DataFrame, outer: bool = False) -> DataFrame:
    """Documents joined with their properties, one row per property.

    ``outer`` keeps a document without properties as one row with NULL
    field columns.
    """
    docs = _checked_docs(schema_docs)
    props = F.from_json("schema_json", "struct<properties: map<string,string>>").getField("properties")
    explode = F.posexplode_outer if outer else F.posexplode
    rows = docs.select(
        "contract", "version", "topic", "state", "envelope_path", "required_list",
        explode(props).alias("pos", "field_name", "_prop_text"),
    )
    prop = J.parse("_prop_text")
    type_node = F.try_variant_get(prop, "$.type", "variant")
    allowed = F.when(
        J.json_type(type_node) == "string",
        F.array(F.try_variant_get(type_node, "$", "string")),
    ).otherwise(F.try_variant_get(type_node, "$", "array<string>"))
    bad = F.array_join(_unsupported(F.json_object_keys("_prop_text"), FIELD_KEYWORDS), ",")
    refuse = F.when(
        bad != "",
        F.raise_error(F.concat(F.lit("contract "), F.col("contract"), F.lit(" field "),
                               F.col("field_name"), F.lit(" uses unsupported keywords: "), bad)),
    ).otherwise(F.lit(True))
    return rows.filter(refuse).select(
        "contract", "version", "topic", "state", "envelope_path", "required_list",
        (F.col("pos") + 1).cast("int").alias("position"),
        "field_name",
        allowed.alias("allowed_types"),
        F.coalesce(F.array_contains(allowed, "null"), F.lit(False)).alias("nullable"),
        F.try_variant_get(prop, "$.javaName", "string").alias("java_name"),
        F.array_contains("required_list", F.col("field_name")).alias("required"),
    )


def compile_contracts(schema_docs: DataFrame) -> DataFrame:
    """One row per declared property of every contract document.

    ``position`` is the property's 1-based place in document order (read
    through ``from_json`` into a map, which keeps the order; Variant objects
    sort their keys).  ``allowed_types`` keeps the order of a type list.
    Fails on any keyword outside ``SUPPORTED_KEYWORDS``, at document or
    property level.
    """
    return _field_rows(schema_docs).select(
        "contract", "version", "state", "position", "field_name", "allowed_types",
        "nullable", "java_name", "required")


def load_contracts(schema_docs: DataFrame, contract: str | None = None,
                   version: int | None = None, state: str | None = "active") -> list[Contract]:
    """Compile contracts and bring them to the driver as ``Contract`` objects.

    With no version, the contract(s) in ``state`` are taken.  One small job
    compiles them, one row per declared field.
    """
    docs = schema_docs
    if contract is not None:
        docs = docs.filter(F.col("contract") == contract)
    if version is not None:
        docs = docs.filter(F.col("version") == version)
    elif state is not None:
        docs = docs.filter(F.col("state") == state)
    rows = _field_rows(docs, outer=True).toLocalIterator()
    by_doc: dict[tuple[str, int], list] = {}
    for r in rows:
        by_doc.setdefault((r["contract"], r["version"]), []).append(r)
    out = []
    for key in sorted(by_doc):
        doc = by_doc[key]
        h = doc[0]
        fields = sorted((r for r in doc if r["field_name"] is not None), key=lambda r: r["position"])
        out.append(Contract(
            name=h["contract"], version=h["version"], topic=h["topic"], state=h["state"],
            envelope_path=tuple(h["envelope_path"] or ()),
            fields=tuple(Field(r["field_name"],
                               tuple(r["allowed_types"]) if r["allowed_types"] is not None else None,
                               r["java_name"]) for r in fields),
            required=tuple(h["required_list"] or ()),
        ))
    return out


def load_contract(schema_docs: DataFrame, contract: str, version: int | None = None) -> Contract:
    """One contract by name: the given version, else the active one."""
    found = load_contracts(schema_docs, contract, version)
    if len(found) != 1:
        which = f"version {version}" if version is not None else "an active version"
        raise ValueError(f"contract {contract!r}: expected one document with {which}, "
                         f"found {len(found)}")
    return found[0]
