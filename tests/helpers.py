"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from feedgate.functions.contracts import Contract, Field

STRING = ("string",)
STRING_OR_NULL = ("string", "null")


def contract(name: str, fields: list[str], types=STRING_OR_NULL, required=(),
             path=("payload",)) -> Contract:
    return Contract(name=name, version=1, topic=f"{name}.topic", envelope_path=tuple(path),
                    fields=tuple(Field(f, tuple(types)) for f in fields), required=tuple(required))


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.12g}") if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(df_or_rows, cols=None) -> Counter:
    """Multiset of normalised row tuples."""
    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = Counter()
    for r in items:
        vals = [r[c] for c in cols] if cols else list(r)
        out[tuple(norm(v) for v in vals)] += 1
    return out


def json_eq(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
