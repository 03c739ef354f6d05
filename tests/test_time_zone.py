"""Results do not depend on the session time zone."""

from feedgate.plans import feeds, health
from tests.helpers import rows


def test_windows_and_ticks_ignore_the_session_time_zone(spark, sf0001):
    jobs = [feeds.related_item_batch_post, feeds.window_metrics, health.throughput_meter,
            health.offset_range_replay]
    base = [rows(j(spark, sf0001)) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        shifted = [rows(j(spark, sf0001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base
