"""Start positions, time-range replays and lag on hand-built logs."""

import datetime as dt

import pytest

from feedgate.sources import offsets as O
from feedgate.sources.logs import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 7, 0)


def _log(spark, rows):
    return spark.createDataFrame(
        [("t", p, o, T0 + dt.timedelta(minutes=m), 0, None, None) for p, o, m in rows], LOG_SCHEMA)


def _commits(spark, rows):
    return spark.createDataFrame(
        [(g, "t", p, off, T0 + dt.timedelta(minutes=m), None) for g, p, off, m in rows],
        "group_id string, topic string, kafka_partition int, committed_offset long, "
        "commit_ts timestamp, commit_metadata string")


def test_replay_range_reads_by_offsets_including_late_rows(spark):
    log = _log(spark, [(0, 0, -5), (0, 1, 1), (0, 2, -30), (0, 3, 70), (0, 4, 80),
                       (1, 0, -10), (1, 1, -9), (1, 1, -9)])
    got = O.replay_range(log, T0, T0 + dt.timedelta(hours=1)).collect()
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in got) == [(0, 1), (0, 2)]


def test_replay_range_runs_to_the_end_without_a_later_offset(spark):
    log = _log(spark, [(0, 0, 5), (0, 1, 10)])
    got = O.replay_range(log, T0, T0 + dt.timedelta(hours=1)).collect()
    assert sorted(r["kafka_offset"] for r in got) == [0, 1]


def test_committed_positions_take_the_latest_commit(spark):
    commits = _commits(spark, [("g", 0, 5, 1), ("g", 0, 2, 3), ("g", 0, 2, 3), ("g", 1, 1, 1)])
    log = _log(spark, [(0, o, o) for o in range(6)] + [(1, o, o) for o in range(3)])
    got = O.start_at(log, "committed", commits, "g").collect()
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in got) == \
        [(0, 2), (0, 3), (0, 4), (0, 5), (1, 1), (1, 2)]
    assert O.start_at(log, "anything else", commits, "g").count() == 6
    assert O.start_at(log, "latest", commits, "g").count() == 0
    with pytest.raises(Exception, match="has no commit"):
        O.start_at(log, "committed", commits.filter("kafka_partition = 0"), "g").collect()


def test_lag_against_the_log_end(spark):
    commits = _commits(spark, [("g", 0, 4, 1), ("g", 7, 1, 1)])
    log = _log(spark, [(0, o, o) for o in range(6)])
    got = {r["kafka_partition"]: (r["position"], r["end_offset"], r["lag"])
           for r in O.consumer_lag(commits, log).collect()}
    assert got == {0: (4, 6, 2), 7: (1, None, None)}
