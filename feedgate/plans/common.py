"""Table access shared by the feed jobs.

Every job takes the folder holding the feed tables (``<dir>/<table>.parquet``)
and reads what it needs from there: the three topic logs, the contract
documents, HTTP receipts and consumer commits.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedgate.functions.contracts import Contract, load_contracts
from feedgate.sources.logs import path_fingerprint, read_log, read_table

# Topic-log table of each contract's feed.
LOG_OF_CONTRACT = {
    "related_item": "related_log",
    "group": "group_log",
    "item": "item_log",
}
LOG_TABLES = ("related_log", "group_log", "item_log")


def log(spark: SparkSession, base_dir: str, name: str = "related_log") -> DataFrame:
    return read_log(spark, f"{base_dir.rstrip('/')}/{name}.parquet")


def all_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in LOG_TABLES:
        df = log(spark, base_dir, name)
        out = df if out is None else out.unionByName(df)
    return out


def checked_logs(spark: SparkSession, base_dir: str, keep: list[str],
                 keep_text: bool = False) -> DataFrame:
    """All three logs checked, each message against its topic's active contract.

    Each table is checked with the contract of its own topic: a small plan
    per table, and the topic filter reaches the Parquet scan.  Rows of any
    other topic go through the general topic-dispatching check; when a
    table holds one topic, row-group statistics skip that branch entirely.
    """
    from pyspark.sql import functions as F

    from feedgate.operators import validate as V

    contracts = active_contracts(spark, base_dir)
    by_name = {c.name: c for c in contracts}
    parts, others = [], []
    for name, table in LOG_OF_CONTRACT.items():
        df = log(spark, base_dir, table)
        c = by_name.get(name)
        if c is None:
            others.append(df)
            continue
        mine = V.check(df.filter(F.col("topic") == c.topic), c, keep=keep, keep_text=keep_text)
        parts.append(mine.withColumn("contract", F.lit(c.name)))
        others.append(df.filter((F.col("topic") != c.topic) | F.col("topic").isNull()))
    rest = others[0]
    for o in others[1:]:
        rest = rest.unionByName(o)
    parts.append(V.check_by_topic(rest, contracts, keep=keep, keep_text=keep_text))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded HTTP responses, one row per request.

    Rows logged twice are identical, so a hash ``distinct`` keeps one.
    """
    return read_table(spark, base_dir, "post_receipts").distinct()


def docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "schema_docs")


_COMPILED: dict[tuple, list[Contract]] = {}


def _compiled(spark: SparkSession, base_dir: str, name: str | None,
              version: int | None) -> list[Contract]:
    """Compiled contracts, reused within the process while the contract
    table's files are unchanged."""
    fp = path_fingerprint(f"{base_dir.rstrip('/')}/schema_docs.parquet")
    key = (fp, name, version)
    if fp is not None and key in _COMPILED:
        return _COMPILED[key]
    found = load_contracts(docs(spark, base_dir), name, version)
    if fp is not None:
        _COMPILED[key] = found
    return found


def contract(spark: SparkSession, base_dir: str, name: str,
             version: int | None = None) -> Contract:
    found = _compiled(spark, base_dir, name, version)
    if len(found) != 1:
        which = f"version {version}" if version is not None else "an active version"
        raise ValueError(f"contract {name!r}: expected one document with {which}, "
                         f"found {len(found)}")
    return found[0]


def active_contracts(spark: SparkSession, base_dir: str) -> list[Contract]:
    return _compiled(spark, base_dir, None, None)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's checkpoint root for one run.

    The root is ``spark.checkpoint.dir`` (the shared folder a cluster
    names).  Only a local-mode session without one gets its own temporary
    root, set as the context's checkpoint folder so later calls share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        root = tempfile.mkdtemp(prefix="feedgate-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder and read from there, so that what a job delivers
    is what it returns."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
