"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the characters
divided by its actual share.  Each document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the document's id and the seed.  The draw needs no
coordination between tasks and gives the same corpus on every run.  Copies are
then dealt and ordered by a hash, which shuffles the corpus globally.

Rows with a null source form a source of their own.  A source that holds no
characters keeps its rows once on average.  Rows that repeat an id draw alike; rows
without an id draw by their text.  A corpus that is mixed again gets a new ``copy_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import sized_broadcast, stored, table, uniform, unused

# Without given weights, a source's target weight is its size to this power:
# 1 keeps the corpus as it is, 0 gives every source the same share.
SMOOTHING = 0.5
# Sources up to this number are joined by broadcast (a few hundred bytes each).
MAX_BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     epochs: float = 1.0, smoothing: float = SMOOTHING) -> DataFrame:
    """One row per source: characters, target share and mean copies per document.

    ``weights`` names target shares (normalised here; a source that is not
    named gets none).  ``epochs`` scales the size of the mixed corpus.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.char_length(F.coalesce("text", F.lit("")))).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(w))).otherwise(weight)
    sized = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sized.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight")).first()
    all_chars, all_weight = total.all_chars or 0.0, total.all_weight or 0.0
    share = F.col("weight") / F.lit(all_weight) if all_weight else F.lit(0.0)
    return (sized.withColumn("share", share)
            .withColumn("rate", F.when(F.col("chars") > 0,
                                       share * F.lit(all_chars * epochs) / F.col("chars"))
                        .otherwise(F.lit(float(epochs)))))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... copies, far enough into
    the tail that no 53-bit uniform number lies beyond."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
        step = F.element_at(acc["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(acc["steps"], F.array(step)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: every column of ``docs`` and ``copy_no`` (from 1), in
    shuffled order."""
    rates = repetition_rates(docs, weights, epochs)
    steps = rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps"))
    drawn = F.when(F.col("doc_id").isNull(), uniform(F.lit(seed), F.col("text"))).otherwise(
        uniform(F.lit(seed), F.col("doc_id")))
    joined = docs.join(sized_broadcast(steps, MAX_BROADCAST_SOURCES),
                       docs["source"].eqNullSafe(F.col("_source")))
    copies = F.size(F.filter("_steps", lambda step: step < F.col("_drawn")))
    out = (joined.withColumn("_drawn", drawn).withColumn("_copies", copies).where("_copies > 0")
           .select(*[docs[c] for c in docs.columns if c != "copy_no"],
                   F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_no")))
    order = unused(out, "_order")
    return (out.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy_no")))
            .repartition(order).sortWithinPartitions(order).drop(order))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return mix_sources(table(spark, base_dir, "documents"))
