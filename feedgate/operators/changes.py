"""Records that differ from the one before them under the same key.

Producers send a record again when nothing in it has changed.  Comparing each message with
the previous one of its key tells which are news, and which fields are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions import json as J
from feedgate.functions.contracts import Contract
from feedgate.operators.scans import same_values
from feedgate.operators.validate import VALID, record_json
from feedgate.sources.logs import IDENTITY, distinct_messages

ORDER = ["log_ts", "kafka_partition", "kafka_offset"]


def changed_records(checked: DataFrame, contract: Contract, key: str, key_alias: str,
                    block_seconds: int = 60) -> DataFrame:
    """Valid records whose declared fields differ from the previous record with the same
    ``key`` field, with the names of the differing fields in contract order.

    Text is compared exactly, by a hash per field; an absent field equals a null one, and
    before a key's first message all fields count as null.  Undeclared fields are ignored.

    One key may own a large share of the messages.  Records are therefore compared inside
    blocks of ``block_seconds`` of producer time; the first of a block is compared with the
    last record of the key's block before, from a summary of one row per key and block.
    """
    names = contract.field_names
    values = [J.field(F.col("payload"), name, "string") for name in names]
    hashes = F.array(*[F.when(v.isNotNull(), F.xxhash64(v)) for v in values])
    records = distinct_messages(
        checked.filter(F.col("status") == VALID)
        .select(*IDENTITY, "log_ts", values[names.index(key)].alias(key_alias), hashes.alias("_now"),
                record_json("payload", contract).alias("record_json"))
        .filter(F.col(key_alias).isNotNull())
        .withColumn("_block", F.floor(F.unix_micros("log_ts") / F.lit(block_seconds * 1_000_000))))
    block = [key_alias, "_block"]
    inside = records.withColumn("_before", F.lag("_now").over(Window.partitionBy(*block).orderBy(*ORDER)))
    last = records.groupBy(*block).agg(F.max_by("_now", F.struct(*ORDER)).alias("_last"))
    carried = last.select(*[F.col(c).alias(f"_of_{c}") for c in block], F.lag("_last").over(
        Window.partitionBy(key_alias).orderBy("_block")).alias("_carried"))
    nothing = F.array_repeat(F.lit(None).cast("bigint"), len(names))
    before = F.coalesce("_before", "_carried", nothing)
    differs = F.zip_with(F.zip_with("_now", before, lambda a, b: ~a.eqNullSafe(b)),
                         F.array(*map(F.lit, names)), lambda new, name: F.when(new, name))
    return (inside.join(carried, same_values(block))
            .select(*IDENTITY, key_alias, F.array_compact(differs).alias("changed_fields"), "record_json")
            .filter(F.size("changed_fields") > 0))
