"""Exact deduplication by content hash.

Texts are equal when they are identical after lower-casing A-Z.  Rows are
grouped by a 128-bit hash together with the text itself, so two texts that
share a hash still form two groups; partial aggregation reduces a large group
to one row per task before anything is shuffled.  Of equal texts the row with
the largest id stays.

A null text counts as empty.  Rows that repeat both id and text are judged
alike, and a group whose ids are all null has a null ``keep_id`` and keeps its
rows; ``drop_exact_duplicates`` leaves one row of either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import ascii_lower, one_of_each, table, without_rows

EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents),
g AS (SELECT norm, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY norm)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(norm) AS text_sha256
FROM t JOIN g USING (norm)
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id that stays for its text, the size of
    its group and whether it is kept."""
    texts = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("norm"))
    content = F.unhex(F.md5("norm")).alias("content_hash")
    groups = (texts.groupBy(content, "norm")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select("content_hash", F.sha2("norm", 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    # Only hashes travel in this join; texts without a copy find no partner.
    rows = texts.select("doc_id", content, F.sha2("norm", 256).alias("text_sha256"))
    joined = rows.join(groups, ["content_hash", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    docs = one_of_each(docs, F.lit(True))
    gone = exact_duplicates(docs).where(~F.col("kept")).withColumnRenamed("text_sha256", "text_key")
    return without_rows(docs, gone, F.sha2(ascii_lower(F.col("text")), 256))


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_duplicates(table(spark, base_dir, "documents"))
