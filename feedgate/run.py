"""Command-line runner for the feed jobs and reports.

    spark-submit -m feedgate.run group   --tables /data/feeds --queue-url stomp://mq:61613
    spark-submit -m feedgate.run related --tables /data/feeds --endpoint https://intake/batches \\
                                         --api-key-env INTAKE_KEY --console
    spark-submit -m feedgate.run report message_status_counts --tables /data/feeds --out /data/reports/status

(or ``python -m feedgate.run ...`` with a local master).  Jobs read the
landed topic logs and contracts from ``--tables``; reports write their
result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from feedgate.plans import common as C
from feedgate.plans import feeds, health, jobs, validation
from feedgate.session import build_session

# Reports that can be run by name: the jobs taking (spark, tables folder).
REPORTS = {
    name: fn
    for module in (feeds, health, validation)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__
    and not name.startswith("_") and getattr(fn, "__code__", None) is not None
    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")
}

JOBS = {
    "group": ("group_log", "group", jobs.run_group_job, jobs.GROUP_QUEUE),
    "item": ("item_log", "item", jobs.run_item_job, jobs.ITEM_QUEUE),
    "related": ("related_log", "related_item", jobs.run_related_item_job, None),
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="feedgate.run", description=__doc__.split("\n")[0])
    p.add_argument("what", choices=sorted(JOBS) + ["report"])
    p.add_argument("report", nargs="?", help="report name, with 'report'")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    p.add_argument("--out", help="output folder for a report")
    p.add_argument("--queue-url", help="stomp://host:port or record:<folder>")
    p.add_argument("--queue", help="queue name (default per job)")
    p.add_argument("--endpoint", help="HTTP endpoint for related-item batches")
    p.add_argument("--api-key-env", help="environment variable holding the endpoint key")
    p.add_argument("--record-requests", help="record:<folder> to record instead of posting")
    p.add_argument("--receipts", help="folder for one receipt per request")
    p.add_argument("--console", action="store_true", help="also print every delivered string")
    p.add_argument("--quarantine", help="Parquet folder for rejected messages")
    p.add_argument("--metrics", help="Parquet folder for the item job's metrics")
    a = p.parse_args(argv)

    spark = build_session(f"feedgate-{a.what}")
    if a.what == "report":
        if a.report not in REPORTS or not a.out:
            p.error(f"report needs --out and one of: {', '.join(sorted(REPORTS))}")
        REPORTS[a.report](spark, a.tables).write.mode("overwrite").parquet(a.out)
        return
    table, contract, run, queue = JOBS[a.what]
    out = jobs.Outputs(queue_url=a.queue_url, queue=a.queue or queue, endpoint=a.endpoint,
                       api_key_env=a.api_key_env, record_requests=a.record_requests,
                       receipts=a.receipts, console=a.console, quarantine=a.quarantine,
                       metrics=a.metrics)
    run(C.log(spark, a.tables, table), C.contract(spark, a.tables, contract), out)


if __name__ == "__main__":
    main()
