"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix.

Every stage takes a session, the documents that the stage before it kept and the
folder of the other tables, and returns a DataFrame.  ``run`` writes each result
to the shared work folder and reads it again, so a lost executor never repeats an
earlier stage.

Null texts count as empty and stay unless another row is equal.  Rows are dropped by id
and text together, so a row without an id or with a repeated one is judged by its own
text, and of rows that repeat whole one is left.  An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from feedgate.llm.tables import stored, table


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, base_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    # Five words and 80 % also find copies with a passage added or cut out.
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80, halves=14)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
