"""The three feed jobs and the window-based reports built on them.

* group: every valid group record, as compact JSON, record by record.
* item: messages held per 10-second window, validated when it closes, each
  valid record emitted on its own.
* related item: valid records of each 1-second window joined into one JSON
  array (the body posted to the endpoint).

The functions here compute what the jobs deliver; ``feedgate.plans.jobs``
runs them end to end with their sinks, and ``feedgate.streaming`` runs them
as checkpointed streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.contracts import Contract
from feedgate.operators import batching as B
from feedgate.operators import validate as V
from feedgate.plans import common as C
from feedgate.sources.logs import IDENTITY, distinct_messages

# Arrival order of records inside a batch.
ARRIVAL_ORDER = ["log_ts", "kafka_partition", "kafka_offset"]
RELATED_WINDOW_SECONDS = 1
ITEM_WINDOW_SECONDS = 10


# ------------------------------------------------------------ log -> rows

def group_records(log: DataFrame, contract: Contract) -> DataFrame:
    """Valid records of a group log: identity, log_ts and record_json."""
    keep = [*IDENTITY, "log_ts"]
    return distinct_messages(V.valid_records(V.check(log, contract, keep=keep), contract, keep))


def windowed_records(log: DataFrame, contract: Contract,
                     size_seconds: float = ITEM_WINDOW_SECONDS) -> DataFrame:
    """Each valid record with the tumbling window of its log_ts.

    Validation needs no grouping: a window with k valid messages gives k
    rows, so the window is only a column and nothing is held in one task.
    """
    keep = [*IDENTITY, "log_ts"]
    recs = V.valid_records(V.check(log, contract, keep=keep), contract, keep)
    return distinct_messages(recs.select(
        B.window_start("log_ts", size_seconds).alias("window_start"), *IDENTITY, "record_json"))


def related_batches(log: DataFrame, contract: Contract,
                    size_seconds: float = RELATED_WINDOW_SECONDS,
                    with_end: bool = False) -> DataFrame:
    """One JSON-array batch per window holding a valid record, in arrival
    order (log_ts, partition, offset); producer retries keep their entries.

    Landing copies are collapsed inside the window aggregate (the arrival
    key identifies a message), so the records shuffle once, by window.
    """
    keep = [*IDENTITY, "log_ts"]
    recs = V.valid_records(V.check(log, contract, keep=keep), contract, keep)
    return B.window_batches(recs, "log_ts", size_seconds, ARRIVAL_ORDER, with_end=with_end,
                            collapse_copies=True)


# ---------------------------------------------------------------- queries

def group_feed_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid group records as compact JSON (what the group queue receives)."""
    return group_records(C.log(spark, base_dir, "group_log"), C.contract(spark, base_dir, "group"))


def item_feed_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid item records per 10-second window (what the item queue receives)."""
    return windowed_records(C.log(spark, base_dir, "item_log"), C.contract(spark, base_dir, "item"))


def window_validate(spark: SparkSession, base_dir: str, table: str = "item_log",
                    contract: str = "item", size_seconds: float = ITEM_WINDOW_SECONDS) -> DataFrame:
    """Messages held per tumbling window, then validated; one row per valid one."""
    return windowed_records(C.log(spark, base_dir, table), C.contract(spark, base_dir, contract),
                            size_seconds)


def related_item_batch_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON array of valid related-item records per 1-second window:
    the bodies the related-item job posts and prints."""
    return related_batches(C.log(spark, base_dir, "related_log"),
                           C.contract(spark, base_dir, "related_item"))


def json_array_agg(spark: SparkSession, base_dir: str,
                   size_seconds: float = RELATED_WINDOW_SECONDS) -> DataFrame:
    """Valid related-item records joined per tumbling window of any size."""
    return related_batches(C.log(spark, base_dir, "related_log"),
                           C.contract(spark, base_dir, "related_item"), size_seconds, with_end=True)


def tumbling_window_counts(spark: SparkSession, base_dir: str,
                           size_seconds: float = RELATED_WINDOW_SECONDS) -> DataFrame:
    """All messages and valid records per tumbling window of related_log."""
    c = C.contract(spark, base_dir, "related_item")
    checked = V.check(C.log(spark, base_dir, "related_log"), c, keep=[*IDENTITY, "log_ts"])
    msgs = distinct_messages(checked.select(*IDENTITY, "log_ts", "status"))
    return B.window_counts(msgs, "log_ts", size_seconds, {
        "n_messages": None, "n_valid": F.col("status") == V.VALID})


def window_metrics(spark: SparkSession, base_dir: str,
                   size_seconds: float = ITEM_WINDOW_SECONDS) -> DataFrame:
    """Processed item messages per 10-second window, by validation status."""
    c = C.contract(spark, base_dir, "item")
    checked = V.check(C.log(spark, base_dir, "item_log"), c, keep=[*IDENTITY, "log_ts"])
    msgs = distinct_messages(checked.select(*IDENTITY, "log_ts", "status"))
    counts = B.window_counts(msgs, "log_ts", size_seconds, {
        "n_processed": None,
        "n_valid": F.col("status") == V.VALID,
        "n_invalid": F.col("status") == V.INVALID,
        "n_missing_path": F.col("status") == V.MISSING_PATH,
        "n_malformed": F.col("status") == V.MALFORMED})
    return counts.drop("window_end")


def capped_json_batches(spark: SparkSession, base_dir: str, cap: int = 100,
                        size_seconds: float = RELATED_WINDOW_SECONDS) -> DataFrame:
    """Per-window related-item batches split into chunks of at most ``cap``."""
    c = C.contract(spark, base_dir, "related_item")
    keep = [*IDENTITY, "log_ts"]
    log = C.log(spark, base_dir, "related_log")
    # Ranking and joining read the records twice, so they are stored instead of checked twice.
    recs = C.written(V.valid_records(V.check(log, c, keep=keep), c, keep), "valid-records")
    return B.capped_batches(recs, "log_ts", size_seconds, ARRIVAL_ORDER, cap, collapse_copies=True)


def batch_sizes(log: DataFrame, contract: Contract,
                size_seconds: float = RELATED_WINDOW_SECONDS) -> DataFrame:
    """Records and UTF-8 bytes of each window's JSON array, without building it."""
    keep = [*IDENTITY, "log_ts"]
    recs = V.valid_records(V.check(log, contract, keep=keep), contract, keep)
    lengths = distinct_messages(recs.select(
        *IDENTITY, B.window_start("log_ts", size_seconds).alias("window_start"),
        F.octet_length("record_json").alias("n_bytes")))
    # Brackets and commas take one byte more than there are records.
    return lengths.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        (F.sum("n_bytes") + F.count(F.lit(1)) + 1).alias("body_bytes"))


def _related_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_sizes(C.log(spark, base_dir, "related_log"), C.contract(spark, base_dir, "related_item"))


def batch_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the per-second batches in records and UTF-8 bytes."""
    return _related_sizes(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min("n_records").alias("min_records"),
        F.max("n_records").alias("max_records"),
        F.avg("n_records").alias("mean_records"),
        F.percentile("n_records", 0.5).alias("p50_records"),
        F.percentile("n_records", 0.95).alias("p95_records"),
        F.percentile("n_records", 0.99).alias("p99_records"),
        F.max("body_bytes").alias("max_body_bytes"))


def unacknowledged(batches: DataFrame, receipt_rows: DataFrame) -> DataFrame:
    """Batches that no receipt acknowledged with status 200.

    Receipts are reduced to one row per window first (attempts, whether
    any got 200, and the latest status), so the join is one-to-one on the
    window start.
    """
    per_window = receipt_rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("_acked"),
        F.max_by("http_status", F.struct("sent_ts", "request_id")).alias("last_status"))
    joined = batches.join(per_window, "window_start", "left")
    return joined.filter(~F.coalesce(F.col("_acked"), F.lit(False))).select(
        "window_start", "n_records",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
        "last_status")


def unacknowledged_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-second related-item batches to re-post: none got status 200."""
    return unacknowledged(_related_sizes(spark, base_dir), C.receipts(spark, base_dir))


# ------------------------------------------------------ message frames
#
# A message frame is ``seq BIGINT, arrival_ts TIMESTAMP, value STRING``:
# messages from any source that has no Kafka identity, each its own
# message even when its content repeats another's.

def accepted_records(messages: DataFrame, contract: Contract) -> DataFrame:
    """``seq`` and ``record_json`` of each message the contract accepts."""
    checked = V.check(messages, contract, value="value", keep=["seq"])
    return V.valid_records(checked, contract, ["seq"])


def accepted_windowed_records(messages: DataFrame, contract: Contract,
                              size_seconds: float = ITEM_WINDOW_SECONDS) -> DataFrame:
    """Accepted records with the tumbling window of their arrival time."""
    checked = V.check(messages, contract, value="value", keep=["seq", "arrival_ts"])
    recs = V.valid_records(checked, contract, ["seq", "arrival_ts"])
    return recs.select(B.window_start("arrival_ts", size_seconds).alias("window_start"),
                       "seq", "record_json")


def accepted_batches(messages: DataFrame, contract: Contract,
                     size_seconds: float = RELATED_WINDOW_SECONDS) -> DataFrame:
    """One JSON array of accepted records per window of arrival time,
    ordered by ``seq`` (ties by record text)."""
    checked = V.check(messages, contract, value="value", keep=["seq", "arrival_ts"])
    recs = V.valid_records(checked, contract, ["seq", "arrival_ts"])
    return B.window_batches(recs, "arrival_ts", size_seconds, ["seq"])
