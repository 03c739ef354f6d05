"""The latest valid record of each key, and what follows from it.

A feed carries the history of its records.  Receivers need the state: the current record of
each key, sent in requests of limited size, and the keys whose current record is out of date
because everything sent since was rejected.

Messages are ordered by producer time, then partition, then offset.  Keys are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions import json as J
from feedgate.functions.contracts import Contract
from feedgate.operators.batching import json_array
from feedgate.operators.scans import same_values
from feedgate.operators.validate import VALID, record_json
from feedgate.sources.logs import IDENTITY, decode_text, distinct_messages

ORDER = ["log_ts", "kafka_partition", "kafka_offset"]


def latest_records(checked: DataFrame, contract: Contract, keys: dict[str, str]) -> DataFrame:
    """The latest valid record (``record_json``) of each combination of key fields.

    ``keys`` maps field names to column names; a record with a null key field has no place in
    the state.  A key's history is reduced before the shuffle, so a busy key stays small.
    """
    fields = [J.field(F.col("payload"), name, "string").alias(alias) for name, alias in keys.items()]
    valid = checked.filter(F.col("status") == VALID).select(
        *ORDER, *fields, record_json("payload", contract).alias("record_json")).dropna(subset=list(keys.values()))
    return valid.groupBy(*keys.values()).agg(F.max_by("record_json", F.struct(*ORDER)).alias("record_json"))


def in_ranges(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``latest`` dealt to tasks by ranges of ``columns``, with the range's number as ``part``.
    Write the result before using ``part``: it names the task that holds a row."""
    return latest.repartitionByRange(*columns).withColumn("part", F.spark_partition_id())


def keyed_requests(ranges: DataFrame, group: str, item: str, cap: int) -> DataFrame:
    """The records of each ``group`` in the order of ``item``, as JSON arrays of ``cap`` records.

    ``ranges`` comes from ``in_ranges`` by group and item.  Records are ranked inside a range,
    and a summary of one row per group and range tells how many stand before it, so a group
    that holds a large share of the records is never sorted in one task.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    block = [group, "part"]
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_of_{c}") for c in block], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(*block).orderBy(item)) - 1
    placed = ranges.withColumn("_rank", rank).join(before, same_values(block))
    return (placed.groupBy(group, F.floor((F.col("_before") + F.col("_rank")) / F.lit(cap)).cast("int").alias("chunk"))
            .agg(F.sort_array(F.collect_list(F.struct(item, "record_json"))).alias("_items"))
            .select(group, "chunk", F.size("_items").cast("bigint").alias("n_records"),
                    F.col(f"_items.{item}").alias("items"), json_array(F.col("_items.record_json")).alias("body")))


def outcomes(checked: DataFrame, key: str) -> DataFrame:
    """Status of each message and the ``item`` it concerns: the ``key`` field of a valid record,
    the message key of a rejected one.  Messages that name no item are left out."""
    named = F.when(F.col("status") == VALID, J.field(F.col("payload"), key, "string")).otherwise(decode_text("msg_key"))
    return distinct_messages(checked.select(*IDENTITY, "log_ts", "status", named.alias("item")).dropna(subset=["item"]))


def outdated(messages: DataFrame, spread: int = 16) -> DataFrame:
    """Items with rejected messages after their latest valid one, or without any valid one.

    ``messages`` comes from ``outcomes``; it is read twice, so write it first.  An item may own
    a large share of the rejects: they are dealt to ``spread`` tasks, each with the item's
    current time, and counted there before they meet.
    """
    order, valid = F.struct(*ORDER), F.col("status") == VALID
    current = messages.filter(valid).groupBy("item").agg(F.max(order).alias("current")).withColumn(
        "_deal", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    rejected = messages.filter(~valid).select(
        "item", order.alias("at"), "status", F.pmod("kafka_offset", F.lit(spread)).cast("int").alias("_deal"))
    later = rejected.join(current, ["item", "_deal"], "left").filter(
        F.col("current").isNull() | (F.col("at") > F.col("current")))
    return later.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_rejected"), F.max(F.struct("at", "status")).alias("last"),
        F.max("current.log_ts").alias("current_ts")).select(
        "item", "n_rejected", F.col("last.at.log_ts").alias("last_rejected_ts"),
        F.col("last.status").alias("last_status"), "current_ts")
