"""Table access and text expressions shared by the text jobs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.common import work_dir

# Everything between words: ASCII characters other than letters and digits.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several later steps read to the shared work folder
    and read it from there, so a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting the rows; a larger side is left
    to a shuffled join, whose skewed partitions adaptive execution splits."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                       string.ascii_lowercase)


def without_rows(docs: DataFrame, gone: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` that ``gone`` (``doc_id``, ``text_key``) does not name.
    An id may repeat with another text, and a null id equals a null id."""
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (text_key == F.col("_gone_key")),
                     "left_anti").select(docs.columns)


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer by as many signs as it takes to clash with no column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def one_of_each(docs: DataFrame, of: Column) -> DataFrame:
    """``docs`` with one row left of those ``of`` which repeat both the id and the text."""
    text_key = F.sha2(ascii_lower(F.col("text")), 256)
    repeated = stored(docs.where(of).groupBy("doc_id", text_key.alias("text_key")).agg(F.count("*").alias("n"))
                      .where("n > 1").select(F.col("doc_id").alias("_gone_id"), "text_key"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (text_key == repeated["text_key"])
    key = unused(docs, "_text_key")
    single = docs.join(repeated, same, "left_semi").withColumn(key, text_key).dropDuplicates(["doc_id", key])
    return docs.join(repeated, same, "left_anti").unionByName(single.drop(key))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.  A plain column that a lambda
    function refers to may be inlined there and computed for every element."""
    return F.transform(F.array(value), body)[0]


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on nothing but the given values."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
