"""Feed-health reports across all three topic logs.

Each message is checked against the active contract of its topic;
contracts are compiled once before any log is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators import metrics as M
from feedgate.operators import profiles as P
from feedgate.operators import validate as V
from feedgate.operators.current import outcomes, outdated
from feedgate.operators.progress import batch_lag, processing_times, read_gaps, run_snapshots
from feedgate.plans import common as C
from feedgate.sources import offsets as O
from feedgate.sources.logs import IDENTITY


def _checked_all(spark: SparkSession, base_dir: str, keep=None) -> DataFrame:
    return C.checked_logs(spark, base_dir, keep or [*IDENTITY, "log_ts"])


def _per_contract(spark: SparkSession, base_dir: str, build) -> DataFrame:
    """Run ``build`` on the messages of each active contract's topic, wherever
    they are stored; the topic filter reaches every scan, so tables of other
    topics are skipped by row-group statistics."""
    frames = []
    for c in C.active_contracts(spark, base_dir):
        logs = C.all_logs(spark, base_dir).filter(F.col("topic") == c.topic)
        frames.append(build(V.check(logs, c, keep=IDENTITY), c))
    return P.union_all(frames)


def message_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per topic and validation status."""
    return P.status_counts(_checked_all(spark, base_dir, IDENTITY))


def violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations by contract, field, expected and found type."""
    return P.violation_summary(_checked_all(spark, base_dir, IDENTITY))


def reject_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rejected messages per topic and minute."""
    return P.reject_rate(_checked_all(spark, base_dir))


def field_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each declared field arrives: absent, null, blank or by JSON type."""
    return _per_contract(spark, base_dir, P.field_types)


def undeclared_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared payload keys per contract, counted in messages."""
    return _per_contract(spark, base_dir, P.undeclared_key_counts)


def near_miss_field_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared keys that differ from a declared name only by case or blanks."""
    return _per_contract(spark, base_dir, P.near_miss_names)


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far behind earlier messages each topic's timestamps run."""
    return P.lateness(C.all_logs(spark, base_dir))


def producer_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats of earlier messages of the same partition, per topic."""
    return P.producer_retries(C.all_logs(spark, base_dir), C.active_contracts(spark, base_dir))


def processing_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long messages wait until a stream processes them, per topic and minute."""
    return P.processing_delay(C.all_logs(spark, base_dir), C.read_table(spark, base_dir, "stream_batches"))


def stream_lag_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each micro-batch of the feed streams read, and how far it was behind the log's end."""
    return batch_lag(C.read_table(spark, base_dir, "stream_batches"))


def feed_read_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of the topic logs that the feed streams never read or read more than once."""
    return read_gaps(C.all_logs(spark, base_dir), C.read_table(spark, base_dir, "stream_batches"))


def outdated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose latest messages were rejected: receivers hold an older record of them, or none."""
    checked = V.check(C.log(spark, base_dir, "item_log"), C.contract(spark, base_dir, "item"),
                      keep=[*IDENTITY, "log_ts", "msg_key"])
    return outdated(C.written(outcomes(checked, "SAP#"), "item-outcomes")).withColumnRenamed("item", "sap_number")


# ----------------------------------------------------------- item metrics

def item_metrics_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter, histogram and meter of each run of the item stream, written as one table."""
    times = processing_times(C.log(spark, base_dir, "item_log"), C.read_table(spark, base_dir, "stream_batches"))
    return C.written(run_snapshots(times), "item-metrics")


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the item job processed, valid or not."""
    return M.record_count(C.log(spark, base_dir, "item_log"))


def arrival_histogram(spark: SparkSession, base_dir: str,
                      reservoir: int = M.HISTOGRAM_RESERVOIR) -> DataFrame:
    """Distribution of the latest 50,000 item arrival timestamps."""
    return M.latest_histogram(C.log(spark, base_dir, "item_log"), reservoir)


def throughput_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item messages per second, one-minute moving average on 5-second ticks."""
    return M.throughput(C.log(spark, base_dir, "item_log"))


def arrival_percentiles_approx(spark: SparkSession, base_dir: str,
                               quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                               rank_error: float = 0.001) -> DataFrame:
    """Approximate arrival-time percentiles of the related-item log."""
    return M.approx_percentiles(C.log(spark, base_dir, "related_log"), quantiles, rank_error)


# ------------------------------------------------------- HTTP receipts

def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoint responses by status; only 200 counts as success."""
    return responses_by_status(C.receipts(spark, base_dir))


def responses_by_status(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("n_requests")).select(
        "http_status", F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("ok"),
        "n_requests")


def delivery_latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoint response times per endpoint and status class."""
    r = C.receipts(spark, base_dir).withColumn("status_class", M.status_class(F.col("http_status")))
    return r.groupBy("endpoint", "status_class").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.percentile("latency_ms", 0.5).alias("p50_ms"),
        F.percentile("latency_ms", 0.95).alias("p95_ms"),
        F.percentile("latency_ms", 0.99).alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"))


# ------------------------------------------------------ topic positions

def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed position, log end and lag per group, topic and partition."""
    return O.consumer_lag(C.read_table(spark, base_dir, "offset_commits"),
                          C.all_logs(spark, base_dir))


def start_offsets(spark: SparkSession, base_dir: str, table: str = "related_log",
                  mode: str = "committed", group_id: str = "related-item-sync") -> DataFrame:
    """Messages a reader would read when starting at earliest, latest or the
    group's committed position."""
    return O.start_at(C.log(spark, base_dir, table), mode,
                      C.read_table(spark, base_dir, "offset_commits"), group_id)


def offset_range_replay(spark: SparkSession, base_dir: str, table: str = "related_log",
                        start: dt.datetime = dt.datetime(2026, 3, 2, 7, tzinfo=dt.timezone.utc),
                        end: dt.datetime = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
                        ) -> DataFrame:
    """A bounded backfill read of a time range by offsets."""
    return O.replay_range(C.log(spark, base_dir, table), start, end)


# ------------------------------------------------- reference SQL (DuckDB)
#
# What some of the jobs above return, stated in plain SQL over the same
# tables registered as views under their names.  Tests run them with
# DuckDB and compare.  Only jobs whose results do not depend on JSON
# parsing have one: DuckDB's JSON reader accepts and rejects different
# texts than the strict parser the validator uses.

RECORD_COUNT_SQL = """
SELECT topic, count(*) AS n_processed
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM item_log)
GROUP BY topic
"""

ARRIVAL_HISTOGRAM_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, log_ts FROM item_log),
latest AS (
  SELECT epoch_us(log_ts) // 1000 AS ms FROM m
  ORDER BY log_ts DESC, kafka_partition DESC, kafka_offset DESC
  LIMIT 50000)
SELECT count(*) AS n, min(ms) AS min_ms, max(ms) AS max_ms,
       avg(ms) AS mean_ms, stddev_samp(ms - (SELECT min(ms) FROM latest)) AS stddev_ms,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.75) AS p75_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.98) AS p98_ms,
       quantile_cont(ms, 0.99) AS p99_ms, quantile_cont(ms, 0.999) AS p999_ms
FROM latest
"""

THROUGHPUT_METER_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, log_ts FROM item_log),
t AS (SELECT CAST(floor(epoch_us(log_ts) / 5000000) AS BIGINT) AS tick, count(*) AS n_events
      FROM m GROUP BY 1),
w AS (SELECT tick, n_events,
             CASE WHEN tick = (SELECT min(tick) FROM t) THEN 1.0 ELSE 1 - exp(-5.0 / 60) END
             * n_events / 5.0 AS wt
      FROM t)
SELECT to_timestamp(a.tick * 5) AS tick_start, a.n_events,
       sum(b.wt * exp(-(a.tick - b.tick) * 5.0 / 60)) AS rate_1m
FROM w a JOIN w b ON b.tick <= a.tick
GROUP BY a.tick, a.n_events
"""

LATENESS_PROFILE_SQL = """
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, log_ts FROM (
    SELECT topic, kafka_partition, kafka_offset, log_ts FROM related_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset, log_ts FROM group_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset, log_ts FROM item_log)),
p AS (
  SELECT topic, epoch_us(log_ts) AS us,
         max(epoch_us(log_ts)) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m),
l AS (SELECT topic, greatest(coalesce(prev - us, 0), 0) AS late FROM p)
SELECT topic,
       CASE WHEN late = 0 THEN 'on_time' WHEN late <= 2000000 THEN '0-2s'
            WHEN late <= 10000000 THEN '2-10s' WHEN late <= 60000000 THEN '10-60s'
            WHEN late <= 3600000000 THEN '1-60min' ELSE 'over_1h' END AS bucket,
       count(*) AS n_messages, CAST(max(late) // 1000 AS BIGINT) AS max_lateness_ms
FROM l GROUP BY ALL
"""

DELIVERY_AUDIT_SQL = """
SELECT http_status, coalesce(http_status = 200, false) AS ok, count(*) AS n_requests
FROM (SELECT DISTINCT * FROM post_receipts)
GROUP BY http_status
"""

DELIVERY_LATENCY_PROFILE_SQL = """
SELECT endpoint,
       CASE WHEN http_status IS NULL THEN 'none'
            ELSE CAST(http_status // 100 AS VARCHAR) || 'xx' END AS status_class,
       count(*) AS n_requests,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT * FROM post_receipts)
GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, kafka_partition, committed_offset AS position, commit_ts AS last_commit_ts
  FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                             ORDER BY commit_ts DESC, committed_offset DESC) = 1),
ends AS (
  SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM (
    SELECT topic, kafka_partition, kafka_offset FROM related_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM group_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM item_log)
  GROUP BY ALL)
SELECT l.group_id, l.topic, l.kafka_partition, l.position, l.last_commit_ts, e.end_offset,
       e.end_offset - l.position AS lag
FROM latest l LEFT JOIN ends e USING (topic, kafka_partition)
"""

START_OFFSETS_SQL = """
WITH pos AS (
  SELECT topic, kafka_partition, committed_offset AS position
  FROM offset_commits WHERE group_id = 'related-item-sync'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition
                             ORDER BY commit_ts DESC, committed_offset DESC) = 1)
SELECT DISTINCT l.topic, l.kafka_partition, l.kafka_offset, l.log_ts
FROM related_log l JOIN pos USING (topic, kafka_partition)
WHERE l.kafka_offset >= pos.position
"""

OFFSET_RANGE_REPLAY_SQL = """
WITH b AS (
  SELECT topic, kafka_partition,
         min(kafka_offset) FILTER (WHERE log_ts >= TIMESTAMPTZ '2026-03-02 07:00:00+00') AS o_from,
         coalesce(min(kafka_offset) FILTER (WHERE log_ts >= TIMESTAMPTZ '2026-03-02 08:00:00+00'),
                  max(kafka_offset) + 1) AS o_to
  FROM related_log GROUP BY topic, kafka_partition)
SELECT DISTINCT l.topic, l.kafka_partition, l.kafka_offset, l.log_ts
FROM related_log l JOIN b USING (topic, kafka_partition)
WHERE b.o_from IS NOT NULL AND l.kafka_offset >= b.o_from AND l.kafka_offset < b.o_to
"""

FEED_READ_AUDIT_SQL = """
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM (
    SELECT topic, kafka_partition, kafka_offset FROM related_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM group_log
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM item_log)),
e AS (SELECT DISTINCT * FROM stream_batches),
r AS (
  SELECT m.topic, m.kafka_partition, m.kafka_offset, count(e.run_id) AS n_reads
  FROM m LEFT JOIN e ON e.topic = m.topic AND e.kafka_partition = m.kafka_partition
                    AND e.start_offset <= m.kafka_offset AND m.kafka_offset < e.end_offset
  GROUP BY ALL),
s AS (
  SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
          - row_number() OVER (PARTITION BY topic, kafka_partition, n_reads ORDER BY kafka_offset) AS stretch
  FROM r)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS n_messages, n_reads
FROM s WHERE n_reads <> 1
GROUP BY topic, kafka_partition, n_reads, stretch
"""


def landing_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, messages and landing copies per topic and partition of all logs."""
    return P.landing_copies(C.all_logs(spark, base_dir))


def hot_key_report(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The busiest message keys of each topic and their share of messages."""
    return P.hot_keys(C.all_logs(spark, base_dir), top)
