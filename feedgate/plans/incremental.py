"""Feed jobs that run again and again and take only what is new.

Each run streams the files of a stored log that no earlier run has seen, then ends.  Position,
totals and metrics are kept in the job's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans import common as C
from feedgate.plans import jobs as J
from feedgate.sinks.transports import RECORD_SCHEME
from feedgate.streaming import jobs as S
from feedgate.streaming.sources import landed_log_stream


def item_feed(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The item job with recorded outputs; returns all records delivered so far.

    Give the same ``folder`` again to go on where the last run ended, however it ended: the
    processed total and the metrics under ``<folder>/metrics`` then cover all runs.
    """
    folder = folder or C.work_dir(spark, "item-feed")
    # The pattern matches only the table, which may be a folder or a single file.
    log = landed_log_stream(spark, f"{base_dir.rstrip('/')}/item_log.parque[t]")
    query = S.start_item_stream(
        log, C.contract(spark, base_dir, "item"), f"{folder}/records", f"{folder}/checkpoint",
        J.Outputs(queue_url=f"{RECORD_SCHEME}{folder}/queue", queue=J.ITEM_QUEUE, quarantine=f"{folder}/rejects",
                  metrics=f"{folder}/metrics"))
    query.awaitTermination()
    return S.read_output(spark, f"{folder}/records").drop("batch_id")
