"""Per-message jobs: decoding, parsing, unwrapping, validation and records.

Each job reads a stored topic log, derives its columns narrowly, then
collapses landing copies on the message identity.  Deriving first keeps the
identity shuffle small: only the derived columns travel, not the bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import json as J
from feedgate.functions.contracts import compile_contracts
from feedgate.operators import validate as V
from feedgate.plans import common as C
from feedgate.session import configure
from feedgate.sources.logs import IDENTITY, decode_text, decoded_log, distinct_messages


def json_parse(spark: SparkSession, base_dir: str, table: str = "related_log") -> DataFrame:
    """Parse every message as JSON: whether it parses, and the root's type."""
    configure(spark)
    parsed = C.log(spark, base_dir, table).select(
        *IDENTITY, J.parse(decode_text("msg_value")).alias("_root"))
    return distinct_messages(parsed.select(
        *IDENTITY, F.col("_root").isNotNull().alias("parsed"),
        J.json_type("_root").alias("root_type")))


def log_value_decode(spark: SparkSession, base_dir: str, table: str = "related_log") -> DataFrame:
    """Key and value bytes as text, bad bytes replaced by U+FFFD and flagged."""
    return distinct_messages(decoded_log(C.log(spark, base_dir, table)))


def envelope_extract(spark: SparkSession, base_dir: str, table: str = "related_log",
                     path: Sequence[str] | None = None) -> DataFrame:
    """The node at a key path of every parsable message (default: the
    related-item contract's envelope path)."""
    configure(spark)
    keys = list(C.contract(spark, base_dir, "related_item").envelope_path if path is None else path)
    parsed = C.log(spark, base_dir, table).select(
        *IDENTITY, J.parse(decode_text("msg_value")).alias("_root"))
    located = parsed.filter(F.col("_root").isNotNull()).select(
        *IDENTITY, J.at_path("_root", keys).alias("_node"))
    return distinct_messages(located.select(
        *IDENTITY, F.col("_node").isNotNull().alias("found"),
        J.json_type("_node").alias("node_type"), J.compact("_node").alias("node_json")))


def schema_validate(spark: SparkSession, base_dir: str, table: str = "related_log",
                    contract: str = "related_item", version: int | None = 1) -> DataFrame:
    """Status and every violation of each message against one contract."""
    c = C.contract(spark, base_dir, contract, version)
    checked = V.check(C.log(spark, base_dir, table), c, keep=IDENTITY)
    return distinct_messages(checked.select(*IDENTITY, "status", "violations"))


def multi_topic_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three logs in one job, each message checked against the active
    contract of its topic; contracts are compiled once, before reading."""
    checked = C.checked_logs(spark, base_dir, IDENTITY)
    return distinct_messages(checked.select(
        *IDENTITY, "contract", "status", F.size("violations").cast("int").alias("n_violations")))


def valid_filter(spark: SparkSession, base_dir: str, table: str = "related_log",
                 contract: str = "related_item") -> DataFrame:
    """Only the valid messages, raw bytes unchanged."""
    c = C.contract(spark, base_dir, contract)
    keep = [*IDENTITY, "log_ts", "msg_value"]
    checked = V.check(C.log(spark, base_dir, table), c, keep=keep)
    return distinct_messages(checked.filter(F.col("status") == V.VALID).select(*keep))


def typed_projection(spark: SparkSession, base_dir: str, table: str = "related_log",
                     contract: str = "related_item") -> DataFrame:
    """Valid payloads bound to the declared fields as string columns."""
    c = C.contract(spark, base_dir, contract)
    checked = V.check(C.log(spark, base_dir, table), c, keep=IDENTITY)
    return distinct_messages(checked.filter(F.col("status") == V.VALID).select(
        *IDENTITY, *V.typed_fields(F.col("payload"), c)))


def extras_passthrough(spark: SparkSession, base_dir: str, table: str = "related_log",
                       contract: str = "related_item") -> DataFrame:
    """Undeclared payload keys of valid records, with type and JSON value."""
    c = C.contract(spark, base_dir, contract)
    checked = V.check(C.log(spark, base_dir, table), c, keep=IDENTITY)
    pairs = checked.filter(F.col("status") == V.VALID).select(
        *IDENTITY, F.explode(V.extras(F.col("payload"), c)).alias("extra_key", "_v"))
    out = pairs.select(*IDENTITY, "extra_key", J.json_type("_v").alias("extra_type"),
                       J.compact("_v").alias("extra_json"))
    return out.dropDuplicates([*IDENTITY, "extra_key"])


def json_serialize(spark: SparkSession, base_dir: str, table: str = "related_log",
                   contract: str = "related_item") -> DataFrame:
    """Valid records as compact normalised JSON."""
    c = C.contract(spark, base_dir, contract)
    checked = V.check(C.log(spark, base_dir, table), c, keep=IDENTITY)
    return distinct_messages(V.valid_records(checked, c, IDENTITY))


def validate_map(spark: SparkSession, base_dir: str, table: str = "related_log",
                 contract: str = "related_item", version: int | None = None,
                 path: Sequence[str] | None = None) -> DataFrame:
    """Reusable extract, validate and bind: status and, when valid, the record."""
    c = C.contract(spark, base_dir, contract, version)
    checked = V.check(C.log(spark, base_dir, table), c, path, keep=IDENTITY)
    return distinct_messages(checked.select(
        *IDENTITY, "status",
        F.when(F.col("status") == V.VALID, V.record_json("payload", c)).alias("record_json")))


def rejects(log: DataFrame, contract) -> DataFrame:
    """One row per violation of each invalid message, one per malformed or
    missing-path message (path, expected and found NULL), with the text."""
    return V.reject_rows(V.check(log, contract, keep=IDENTITY, keep_text=True), IDENTITY)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reject_report(spark: SparkSession, base_dir: str, table: str = "related_log",
                  contract: str = "related_item", quarantine: str | None = None) -> DataFrame:
    """Every rejected message with its status and violations, written to a
    quarantine table (a fresh folder under the checkpoint root by default)."""
    c = C.contract(spark, base_dir, contract)
    out = rejects(C.log(spark, base_dir, table), c).distinct()
    return write_table(out, quarantine or C.work_dir(spark, "quarantine"))


def fail_fast(log: DataFrame, contract) -> DataFrame:
    """Strict validation over a log: the job fails on any malformed or
    missing-envelope message; otherwise the valid records."""
    checked = V.check(log, contract, keep=IDENTITY)
    strict = V.fail_on_fatal(checked)
    return distinct_messages(strict.select(
        *IDENTITY, V.record_json("payload", contract).alias("record_json")))


def fail_fast_validate(spark: SparkSession, base_dir: str, table: str = "related_log",
                       contract: str = "related_item") -> DataFrame:
    """Strict mode over a stored log (fails on logs holding fatal messages)."""
    return fail_fast(C.log(spark, base_dir, table), C.contract(spark, base_dir, contract))


def log_dedupe(spark: SparkSession, base_dir: str, table: str = "related_log",
               target: str | None = None) -> DataFrame:
    """One row per Kafka message of a stored log, written to a table."""
    out = distinct_messages(C.log(spark, base_dir, table))
    return write_table(out, target or C.work_dir(spark, f"{table}-dedup"))


def contract_compile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract document as its ordered field list."""
    return compile_contracts(C.docs(spark, base_dir))


def contract_change_impact(spark: SparkSession, base_dir: str, table: str = "related_log",
                           contract: str = "related_item", old_version: int = 1,
                           new_version: int = 2) -> DataFrame:
    """Messages whose status would change if ``new_version`` replaced
    ``old_version``; the new version's ``required`` list counts (a key
    present with JSON null is present).

    One pass: the log is checked once with the new version, and the old
    version's verdict is derived from the same unwrapped payload, so there
    is no join.
    """
    old = C.contract(spark, base_dir, contract, old_version)
    new = C.contract(spark, base_dir, contract, new_version)
    if old.envelope_path != new.envelope_path:
        raise ValueError("versions with different envelope paths cannot share one pass")
    checked = V.check(C.log(spark, base_dir, table), new, keep=IDENTITY)
    unwrapped = ~F.col("status").isin(list(V.FATAL_STATUSES))
    status_v1 = (F.when(~unwrapped, F.col("status"))
                 .when(F.size(V.violations_expr("payload", old)) > 0, F.lit(V.INVALID))
                 .otherwise(F.lit(V.VALID)))
    out = checked.select(*IDENTITY, status_v1.alias("status_v1"), F.col("status").alias("status_v2"),
                         V.missing_required(F.col("payload"), new).alias("missing_required"))
    return distinct_messages(out.filter(F.col("status_v1") != F.col("status_v2")))


# Reference SQL (DuckDB) for the deduplicated log: rows sharing an
# identity are identical, so a plain DISTINCT keeps one copy of each.
LOG_DEDUPE_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, log_ts, ts_type, msg_key, msg_value
FROM related_log
"""
