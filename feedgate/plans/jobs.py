"""End-to-end feed jobs with their sinks, and the delivery queries.

``run_group_job``, ``run_item_job`` and ``run_related_item_job`` are the
three jobs as a data team schedules them over a landed log: validate once,
write rejects (with their violations) to a quarantine table, and deliver
the valid output to the queue, the HTTP endpoint and the console.  The
checked messages are persisted once and fanned out, so validation is not
repeated per output.

The delivery queries below run the same sinks through recording
transports in a fresh folder and return what the queue, the endpoint or
the console received.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.contracts import Contract
from feedgate.operators import batching as B
from feedgate.operators import metrics as M
from feedgate.operators import validate as V
from feedgate.operators.changes import changed_records
from feedgate.operators.current import in_ranges, keyed_requests, latest_records
from feedgate.plans import common as C
from feedgate.plans import feeds, health
from feedgate.sinks import delivery as D
from feedgate.sinks.transports import RECORD_SCHEME
from feedgate.sources.logs import IDENTITY, distinct_messages

GROUP_QUEUE = "catalog.groups.out"
ITEM_QUEUE = "catalog.items.out"
RELATED_ENDPOINT = "http://related-items.invalid/batches"


@dataclass
class Outputs:
    """Where a job delivers.  ``None`` switches an output off."""
    queue_url: str | None = None          # stomp://host:port or record:<folder>
    queue: str | None = None
    endpoint: str | None = None
    api_key_env: str | None = None
    record_requests: str | None = None    # record:<folder> records instead of posting
    receipts: str | None = None           # folder for one receipt per request
    console: bool = False
    console_tee: str | None = None
    quarantine: str | None = None         # Parquet folder for rejects
    metrics: str | None = None            # Parquet folder for processing metrics
    on_written: Callable[[int], None] | None = None   # told each micro-batch whose outputs are written


def reject_rows(checked: DataFrame) -> DataFrame:
    """Rejects of a checked log, landing copies once."""
    return V.reject_rows(checked, IDENTITY).distinct()


def deliver(df: DataFrame, column: str, out: Outputs) -> None:
    sinks = {}
    key = F.concat_ws("-", *IDENTITY) if set(IDENTITY) <= set(df.columns) else None
    if out.queue_url:
        sinks["queue"] = lambda d: D.send_to_queue(d, out.queue_url, out.queue, column, key=key)
    if out.endpoint:
        sinks["http"] = lambda d: D.post_bodies(d, out.endpoint, api_key_env=out.api_key_env,
                                               record=out.record_requests,
                                               receipts=out.receipts)
    if out.console:
        sinks["console"] = lambda d: D.echo(d, column, out.console_tee)
    if sinks:
        D.fan_out(df, sinks)


# What the item job measures of the messages it processed.
ITEM_METRICS = {"record_count": M.record_count, "histogram": M.latest_histogram, "meter": M.throughput}


def _store_rejects(checked: DataFrame, out: Outputs) -> None:
    """One new folder per run, so a run that is repeated adds no copies to another's."""
    reject_rows(checked).write.parquet(f"{out.quarantine.rstrip('/')}/run={uuid.uuid4().hex[:12]}")


def _checked(log: DataFrame, contract: Contract) -> DataFrame:
    return V.check(log, contract, keep=[*IDENTITY, "log_ts"], keep_text=True) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def run_group_job(log: DataFrame, contract: Contract, out: Outputs) -> DataFrame:
    """Group job: each valid record to the queue and the console."""
    checked = _checked(log, contract)
    try:
        if out.quarantine:
            _store_rejects(checked, out)
        records = C.written(distinct_messages(V.valid_records(checked, contract, [*IDENTITY, "log_ts"])),
                            "records")
        deliver(records, "record_json", out)
        return records
    finally:
        checked.unpersist()


def run_item_job(log: DataFrame, contract: Contract, out: Outputs,
                 size_seconds: float = feeds.ITEM_WINDOW_SECONDS) -> DataFrame:
    """Item job: per-window validation, processing metrics that include
    rejects, and each valid record to the queue."""
    checked = _checked(log, contract)
    try:
        if out.quarantine:
            _store_rejects(checked, out)
        if out.metrics:
            msgs = checked.select(*IDENTITY, "log_ts")
            for name, measure in ITEM_METRICS.items():
                measure(msgs).write.mode("overwrite").parquet(f"{out.metrics}/{name}")
        recs = V.valid_records(checked, contract, [*IDENTITY, "log_ts"])
        records = C.written(distinct_messages(recs.select(
            B.window_start("log_ts", size_seconds).alias("window_start"), *IDENTITY,
            "record_json")), "records")
        deliver(records, "record_json", out)
        return records
    finally:
        checked.unpersist()


def run_related_item_job(log: DataFrame, contract: Contract, out: Outputs) -> DataFrame:
    """Related-item job: one JSON array per second posted and printed."""
    checked = _checked(log, contract)
    try:
        if out.quarantine:
            _store_rejects(checked, out)
        recs = V.valid_records(checked, contract, [*IDENTITY, "log_ts"])
        batches = C.written(B.window_batches(recs, "log_ts", feeds.RELATED_WINDOW_SECONDS,
                                             feeds.ARRIVAL_ORDER, collapse_copies=True), "batches")
        deliver(batches, "body", out)
        return batches
    finally:
        checked.unpersist()


# ------------------------------------------------ whole jobs over stored logs

def group_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group job with recorded outputs; returns the records it delivered."""
    folder = C.work_dir(spark, "group-feed")
    return run_group_job(C.log(spark, base_dir, "group_log"), C.contract(spark, base_dir, "group"), Outputs(
        queue_url=f"{RECORD_SCHEME}{folder}/queue", queue=GROUP_QUEUE, console=True,
        console_tee=f"{folder}/console", quarantine=f"{folder}/rejects"))


def related_item_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The related-item job with recorded outputs; returns the batches it posted."""
    folder = C.work_dir(spark, "related-feed")
    return run_related_item_job(
        C.log(spark, base_dir, "related_log"), C.contract(spark, base_dir, "related_item"), Outputs(
            endpoint=RELATED_ENDPOINT, record_requests=f"{RECORD_SCHEME}{folder}/requests",
            receipts=f"{folder}/receipts", console=True, console_tee=f"{folder}/console",
            quarantine=f"{folder}/rejects"))


# -------------------------------------------------------- delivery queries

def queue_delivery(spark: SparkSession, base_dir: str, queue: str = GROUP_QUEUE) -> DataFrame:
    """What the group queue receives: one UTF-8 bytes message per valid record."""
    folder = C.work_dir(spark, "queue")
    records = feeds.group_feed_delivery(spark, base_dir)
    D.send_to_queue(records, RECORD_SCHEME + folder, queue)
    return D.read_messages(spark, folder)


def http_post_requests(spark: SparkSession, base_dir: str, url: str = RELATED_ENDPOINT,
                       api_key_env: str | None = None) -> DataFrame:
    """What the endpoint receives: one POST per related-item batch."""
    folder = C.work_dir(spark, "requests")
    batches = feeds.related_item_batch_post(spark, base_dir)
    D.post_bodies(batches, url, api_key_env=api_key_env, record=RECORD_SCHEME + folder,
                  receipts=f"{folder}-receipts")
    return D.read_requests(spark, folder)


def delivery_receipts_from_sink(spark: SparkSession, base_dir: str, max_records: int = 10) -> DataFrame:
    """Responses by status, from the receipts this run's own posts left.  The
    recording endpoint refuses arrays of more than ``max_records`` records."""
    folder = C.work_dir(spark, "audited-requests")
    D.post_bodies(feeds.related_item_batch_post(spark, base_dir), RELATED_ENDPOINT,
                  record=f"{RECORD_SCHEME}{folder}/requests", receipts=f"{folder}/receipts",
                  max_records=max_records, fail_on_error=False)
    return health.responses_by_status(D.read_receipts(spark, f"{folder}/receipts"))


def repost(batches: DataFrame, receipts: DataFrame, new_receipts: str, url: str,
           record: str | None = None) -> DataFrame:
    """POST every batch that no receipt acknowledges with status 200.

    Attempts are numbered on from the receipts.  The new receipts go to the
    folder ``new_receipts``; a later run that is given them too posts only
    what is still missing.  Returns one row per request.
    """
    tried = receipts.groupBy("window_start").agg(
        F.max("attempt").alias("tried"), F.bool_or(F.col("http_status") == 200).alias("accepted"))
    missing = C.written(
        batches.join(tried, "window_start", "left").filter(~F.coalesce("accepted", F.lit(False)))
        .select("window_start", (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt"),
                "n_records", "body"), "missing-batches")
    D.post_bodies(missing, url, record=record, receipts=new_receipts, fail_on_error=False)
    return missing


def repost_unaccepted_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The related-item batches that no endpoint accepted, posted again."""
    folder = C.work_dir(spark, "reposts")
    return repost(feeds.related_item_batch_post(spark, base_dir), C.receipts(spark, base_dir),
                  f"{folder}/receipts", RELATED_ENDPOINT, f"{RECORD_SCHEME}{folder}/requests")


def item_change_delivery(spark: SparkSession, base_dir: str, queue: str = ITEM_QUEUE) -> DataFrame:
    """Item records that differ from the item's previous record, sent to the item queue."""
    folder, items = C.work_dir(spark, "item-changes"), C.contract(spark, base_dir, "item")
    checked = V.check(C.log(spark, base_dir, "item_log"), items, keep=[*IDENTITY, "log_ts"])
    changed = C.written(changed_records(checked, items, "SAP#", "sap_number"), "changed-items")
    deliver(changed, "record_json", Outputs(queue_url=f"{RECORD_SCHEME}{folder}/queue", queue=queue))
    return changed


def sync_related_items(log: DataFrame, contract: Contract, url: str, receipts: str, cap: int = 100,
                       api_key_env: str | None = None, record: str | None = None) -> DataFrame:
    """Send an endpoint the current related items of every group, at most ``cap`` a request.

    Returns the requests.  Their ``request_key`` is new in each run, goes along as
    ``Idempotency-Key`` and stands in the receipts, so an answer can be traced to its group.
    """
    checked = V.check(log, contract, keep=[*IDENTITY, "log_ts"])
    latest = latest_records(checked, contract, {"GroupCode": "group_code", "SKU": "sku"})
    ranges = C.written(in_ranges(latest, ["group_code", "sku"]), "current-items")
    key = F.concat_ws("-", F.lit(uuid.uuid4().hex[:12]), F.md5("group_code"), "chunk")
    requests = C.written(keyed_requests(ranges, "group_code", "sku", cap).withColumnRenamed("items", "skus")
                         .withColumn("request_key", key), "sync-requests")
    D.post_bodies(requests, url, api_key_env=api_key_env, record=record, receipts=receipts, fail_on_error=False)
    return requests


def related_item_full_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current related items of every group, as posted to a new or recovered endpoint."""
    folder = C.work_dir(spark, "full-sync")
    return sync_related_items(
        C.log(spark, base_dir, "related_log"), C.contract(spark, base_dir, "related_item"), RELATED_ENDPOINT,
        f"{folder}/receipts", record=f"{RECORD_SCHEME}{folder}/requests").drop("request_key")


def console_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every related-item batch body printed in full, read back."""
    folder = C.work_dir(spark, "console")
    D.echo(feeds.related_item_batch_post(spark, base_dir), "body", tee=folder)
    return D.read_lines(spark, folder)


def fan_out_delivery(spark: SparkSession, base_dir: str, queue: str = GROUP_QUEUE) -> DataFrame:
    """Valid group records fed once to two sinks, queue and console."""
    folder = C.work_dir(spark, "fanout")
    records = feeds.group_feed_delivery(spark, base_dir)
    D.fan_out(records, {
        "queue": lambda d: D.send_to_queue(d, RECORD_SCHEME + f"{folder}/queue", queue),
        "console": lambda d: D.echo(d, "record_json", tee=f"{folder}/console"),
    })
    got = D.read_messages(spark, f"{folder}/queue").select(
        F.lit("queue").alias("sink"), F.col("body").cast("string").alias("body"))
    shown = D.read_lines(spark, f"{folder}/console").select(
        F.lit("console").alias("sink"), F.col("line").alias("body"))
    return got.unionByName(shown)
