"""JSON column expressions built on Spark's Variant type.

``try_parse_json`` is a strict parser: single quotes, NaN, trailing commas
and cut-off text give NULL, while anything after one complete value is
ignored.  With ``spark.sql.variant.allowDuplicateKeys`` the last repeated
key wins.  Variant keeps JSON types apart (absent is SQL NULL, JSON null is
a variant null), which the contracts need: ``from_json`` would turn ``7``
into ``"7"`` and merge null with absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter prefixes of schema_of_variant's output and the JSON type each
# stands for; every other prefix (BIGINT, DECIMAL, DOUBLE, ...) is a number.
_TYPE_BY_PREFIX = {
    "VO": "null",
    "ST": "string",
    "BO": "boolean",
    "OB": "object",
    "AR": "array",
}

JSON_TYPES = ("object", "array", "string", "number", "boolean", "null")


def sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_type_sql(v: str) -> str:
    """SQL text of ``json_type`` for the SQL expression ``v``.

    Used where many fields are checked at once: one parsed SQL expression
    is far cheaper to build than the same tree made call by call.
    """
    pairs = ", ".join(f"'{k}', '{t}'" for k, t in _TYPE_BY_PREFIX.items())
    return (f"CASE WHEN {v} IS NULL THEN NULL ELSE coalesce(map({pairs})"
            f"[substring(schema_of_variant({v}), 1, 2)], 'number') END")


def field_sql(v: str, name: str, as_type: str = "variant") -> str:
    """SQL text of ``field``: a top-level field of the object variant ``v``."""
    return f"try_variant_get({v}, {sql_string(path_string([name]))}, '{as_type}')"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse text as one JSON value; NULL when it is not strict JSON."""
    return F.try_parse_json(_col(text))


def json_type(v: Column | str) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null.

    SQL NULL (nothing there) gives NULL.  ``schema_of_variant`` is evaluated
    once; its prefix is looked up in a literal map.
    """
    prefix = F.substring(F.schema_of_variant(_col(v)), 1, 2)
    lookup = F.create_map(*[x for kv in _TYPE_BY_PREFIX.items() for x in map(F.lit, kv)])
    return F.when(_col(v).isNotNull(), F.coalesce(lookup[prefix], F.lit("number")))


def is_object(v: Column | str) -> Column:
    """True when the variant is a JSON object.

    Casting to an empty struct succeeds only for objects and reads no
    field, so it costs nothing for large objects.
    """
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def _key_step(key: str) -> str:
    if '"' not in key:
        return f'["{key}"]'
    if "'" not in key:
        return f"['{key}']"
    raise ValueError(f"key {key!r} holds both quote characters")


def path_string(keys: Sequence[str]) -> str:
    """Variant path for literal keys, e.g. ``['payload']`` -> ``$["payload"]``."""
    return "$" + "".join(_key_step(k) for k in keys)


def at_path(v: Column | str, keys: Sequence[str]) -> Column:
    """Node reached by descending through literal, case-sensitive keys.

    SQL NULL when a step does not meet an object holding the key; a JSON
    null found there is a variant null.  No keys gives the root itself.
    """
    if not keys:
        return _col(v)
    return F.try_variant_get(_col(v), path_string(keys), "variant")


def field(v: Column | str, name: str, as_type: str | None = None) -> Column:
    """Top-level field of an object variant, optionally cast (NULL if absent)."""
    if as_type is None:
        return F.try_variant_get(_col(v), path_string([name]), "variant")
    return F.try_variant_get(_col(v), path_string([name]), as_type)


def as_map(v: Column | str) -> Column:
    """An object variant as ``map<string, variant>``; NULL for non-objects."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def compact(v: Column | str) -> Column:
    """A variant as compact JSON text."""
    return F.to_json(_col(v))
