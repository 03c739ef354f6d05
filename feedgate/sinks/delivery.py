"""Delivering DataFrames through the sinks, and reading recordings back.

``post_bodies``, ``send_to_queue`` and ``echo`` write a DataFrame through
the registered data sources.  ``fan_out`` feeds one computed DataFrame to
several sinks: it is persisted once (memory, spilling to disk) so the
upstream validation is not recomputed per sink; lost blocks are rebuilt
from lineage.  The ``read_*`` functions turn what a recording transport
stored into DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.plans.common import written
from feedgate.sinks import sources
from feedgate.sinks.transports import is_recording, record_folder

RECEIPT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("sent_ts", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("auth_sent", T.BooleanType()),
])


def post_bodies(df: DataFrame, url: str, *, api_key_env: str | None = None,
                api_key: str | None = None, record: str | None = None,
                receipts: str | None = None, statuses: str | None = None,
                max_in_flight: int = 8, attempts: int = 4,
                backoff_seconds: float = 0.5, max_records: int | None = None,
                fail_on_error: bool = True) -> None:
    """POST each row's ``body`` (one request per row) to ``url``.

    The key comes from ``api_key`` or, preferably, from the environment
    variable named by ``api_key_env``, read here on the driver.  Without
    ``fail_on_error`` refused requests only show in the receipts.
    """
    if api_key is None and api_key_env:
        api_key = os.environ.get(api_key_env)
    options = {"url": url, "max_in_flight": max_in_flight, "attempts": attempts,
               "backoff_seconds": backoff_seconds, "fail_on_error": str(fail_on_error).lower(),
               "auth_token": api_key, "statuses": statuses, "max_records": max_records,
               "record": "true" if record else None}
    _deliver(df, "feedgate_http", sources._post_rows, options,
             {"requests": record and record_folder(record), "receipts": receipts})


def _deliver(df: DataFrame, sink: str, deliver: Callable, options: dict[str, object],
             folders: dict[str, str | None]) -> None:
    """Deliver each row of ``df`` once, keeping what ``folders`` has a place for.

    Tasks return their receipts and recordings as rows, which Spark writes: any file system it
    knows will do, and the output of a failed attempt is not kept.
    """
    options = {k: str(v) for k, v in options.items() if v is not None}
    folders = {kind: folder for kind, folder in folders.items() if folder}
    sources.register(df.sparkSession)
    if not folders:
        df.write.format(sink).mode("append").options(**options).save()
        return
    told = written(df.mapInArrow(sources.traced(deliver, options), "kind string, line string"), "deliveries")
    for kind, folder in folders.items():
        told.filter(F.col("kind") == kind).select("line").write.mode("append").text(folder)
    refused = told.filter("kind = 'refused'").select(F.from_json("line", "status int, n long").alias("r")) \
        .groupBy("r.status").agg(F.sum("r.n").alias("n")).collect()
    if refused:
        raise RuntimeError(sources.refusal(sum(r["n"] for r in refused), options["url"], [r["status"] for r in refused]))


def send_to_queue(df: DataFrame, url: str, queue: str, column: str = "record_json",
                  login: str | None = None, passcode_env: str | None = None,
                  key: Column | None = None) -> None:
    """Send each row's ``column`` to ``queue`` as one UTF-8 bytes message.  ``key`` names the
    message, so that one that is sent again can be told from a new one."""
    keys = [] if key is None else [key.alias("key")]
    _deliver(df.select(F.col(column).alias("body"), *keys), "feedgate_queue", sources._queue_rows,
             {"url": url, "queue": queue, "login": login, "passcode_env": passcode_env},
             {"messages": record_folder(url) if is_recording(url) else None})


def echo(df: DataFrame, column: str, tee: str | None = None) -> None:
    """Print each row's ``column`` in full, one line per row, on the
    executors' standard output (nothing is collected to the driver).
    ``tee`` names a folder that also receives the lines."""
    _deliver(df.select(F.col(column).alias("line")), "feedgate_console", sources._print_rows, {}, {"lines": tee})


def fan_out(df: DataFrame, sinks: dict[str, Callable[[DataFrame], None]]) -> None:
    """Feed one computed DataFrame to every sink, computing it once."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for deliver in sinks.values():
            deliver(df)
    finally:
        df.unpersist()


def _jsonl(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(folder)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests a recording HTTP transport received: url, authorization, body."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("url", "authorization", "content_type", "body")]
                          + [T.StructField("status", T.IntegerType())])
    return _jsonl(spark, folder, schema).select("url", "authorization", "body")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a recording queue received: queue and body bytes."""
    schema = T.StructType([T.StructField("queue", T.StringType()),
                           T.StructField("body_b64", T.StringType())])
    return _jsonl(spark, folder, schema).select("queue", F.unbase64("body_b64").alias("body"))


def received(spark: SparkSession, folder: str, once: bool = True) -> DataFrame:
    """What a recording queue or endpoint received, by ``key``.  Repeated deliveries count once,
    unless ``once`` is off, which saves comparing the bodies."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("key", "body", "body_b64")])
    body = F.coalesce("body", F.unbase64("body_b64").cast("string"))
    found = _jsonl(spark, folder, schema).select("key", body.alias("body"))
    return found.distinct() if once else found


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the console sink printed (from its ``tee`` folder)."""
    return _jsonl(spark, folder, T.StructType([T.StructField("line", T.StringType())]))


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts the HTTP sink wrote, in the shape of the receipts table."""
    return _jsonl(spark, folder, RECEIPT_SCHEMA)


def read_keyed_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of rows that were posted with a ``request_key``, which tells them apart."""
    return _jsonl(spark, folder, T.StructType([T.StructField("request_key", T.StringType()), *RECEIPT_SCHEMA]))
