"""Reading positions in a topic log: start modes, time-range replays, lag.

A stored log stands in for a topic whose end has been reached when the job
starts.  Positions are per (topic, partition); those tables have one row
per Kafka partition, so joining them back to the messages is a join with a
small side that adaptive execution broadcasts when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.sources.logs import IDENTITY, distinct_messages

PARTITION = ["topic", "kafka_partition"]
START_MODES = ("earliest", "latest", "committed")


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Current committed position per (group, topic, partition).

    The position is the offset of the latest commit (ties: the larger
    offset); a commit that went backwards counts if it is the latest.
    """
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    latest = F.struct("commit_ts", "committed_offset")
    return commits.groupBy("group_id", *PARTITION).agg(
        F.max_by("committed_offset", latest).alias("position"),
        F.max("commit_ts").alias("last_commit_ts"))


def end_offsets(log: DataFrame) -> DataFrame:
    """One past the largest offset per (topic, partition) (partial aggregate
    per input partition, then a tiny shuffle)."""
    return log.groupBy(*PARTITION).agg((F.max("kafka_offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    pos = committed_positions(commits)
    lag = pos.join(end_offsets(log), PARTITION, "left")
    return lag.select("group_id", *PARTITION, "position", "last_commit_ts", "end_offset",
                      (F.col("end_offset") - F.col("position")).alias("lag"))


def start_at(log: DataFrame, mode: str, commits: DataFrame | None = None,
             group_id: str | None = None) -> DataFrame:
    """Messages a reader starting now would read, one row per message.

    ``earliest`` reads everything; ``latest`` reads nothing (nothing is
    appended after the start); any other mode means the group's committed
    position per partition, and the job fails when a partition of the log
    has no commit from the group.
    """
    msgs = distinct_messages(log.select(*IDENTITY, "log_ts"))
    if mode == "earliest":
        return msgs
    if mode == "latest":
        return msgs.filter(F.lit(False))
    if commits is None or group_id is None:
        raise ValueError("committed mode needs the commits table and a group id")
    pos = committed_positions(commits, group_id).select(*PARTITION, "position")
    joined = msgs.join(pos, PARTITION, "left")
    cond = F.when(
        F.col("position").isNull(),
        F.raise_error(F.concat(F.lit(f"group {group_id} has no commit for "), F.col("topic"),
                               F.lit(" partition "), F.col("kafka_partition").cast("string"))),
    ).otherwise(F.col("kafka_offset") >= F.col("position"))
    return joined.filter(cond).select(*IDENTITY, "log_ts")


def replay_range(log: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Messages of a time range, as a bounded backfill read by offsets.

    Per partition the range starts at the first offset whose log_ts is at
    or after ``start`` (no such offset: nothing is read) and ends before
    the first offset at or after ``end`` (none: the partition end).  Every
    message between is returned, late ones included.
    """
    t1, t2 = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    bounds = log.groupBy(*PARTITION).agg(
        F.min(F.when(F.col("log_ts") >= t1, F.col("kafka_offset"))).alias("_from"),
        F.coalesce(F.min(F.when(F.col("log_ts") >= t2, F.col("kafka_offset"))),
                   F.max("kafka_offset") + 1).alias("_to"))
    bounds = bounds.filter(F.col("_from").isNotNull())
    msgs = log.join(bounds, PARTITION).filter(
        (F.col("kafka_offset") >= F.col("_from")) & (F.col("kafka_offset") < F.col("_to")))
    return distinct_messages(msgs.select(*IDENTITY, "log_ts"))
