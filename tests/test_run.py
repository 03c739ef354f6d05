"""The command-line runner: reports by name and a job with recorded outputs."""

import os

import pytest

from feedgate import run
from feedgate.plans import feeds, health


def test_report_by_name(spark, sf0001, scratch):
    out = os.path.join(scratch, "status")
    run.main(["report", "message_status_counts", "--tables", sf0001, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in health.message_status_counts(spark, sf0001).collect())


def test_unknown_report_is_refused(sf0001, scratch):
    with pytest.raises(SystemExit):
        run.main(["report", "no_such_report", "--tables", sf0001, "--out", scratch])


def test_group_job_to_a_recorded_queue(spark, sf0001, scratch):
    q = os.path.join(scratch, "q")
    run.main(["group", "--tables", sf0001, "--queue-url", "record:" + q,
              "--quarantine", os.path.join(scratch, "bad")])
    from feedgate.sinks.delivery import read_messages

    got = sorted(bytes(r["body"]).decode() for r in read_messages(spark, q).collect())
    assert got == sorted(r["record_json"] for r in feeds.group_feed_delivery(spark, sf0001).collect())
