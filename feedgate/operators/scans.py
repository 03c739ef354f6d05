"""Ordered scans over skewed partitions.

A running aggregate "per Kafka partition in offset order" is a window
partitioned by the Kafka partition, which puts a whole partition into one
task.  One partition can hold a third of a topic, so these scans run in two
levels instead: rows are cut into blocks of consecutive order values, the
scan runs inside each block (bounded tasks), and a small per-block summary
carries the state from block to block.  Only the summary, one row per block,
is scanned per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block: bounds the rows one window task holds.
DEFAULT_BLOCK = 1 << 17


def same_values(columns: Sequence[str]) -> Column:
    """Join condition: every column equals its ``_of_`` namesake, nulls included."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns])


def max_before(df: DataFrame, keys: Sequence[str], order: str, value: str,
               out: str = "max_before", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with the same ``keys``
    and a smaller ``order`` (NULL when there is none).

    ``order`` must be an integer column unique within ``keys``.  One
    window pass per block gives the running maximum inside the block, from
    which the block's own maximum follows; the carry (maximum of all earlier
    blocks) is a window over the one-row-per-block summary, joined back on
    ``(keys, block)``.  Both branches need the same columns and the join
    compares nulls as equal, so no filter is pushed into one branch alone:
    Spark shuffles the rows once and reuses them.
    """
    keys = list(keys)
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    part = Window.partitionBy(*keys, "_blk")
    scanned = blocked.select(
        "*",
        F.max(value).over(part.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_inner"))
    per_block = scanned.groupBy(*keys, "_blk").agg(F.max(F.greatest("_inner", value)).alias("_bmax"))
    carry = per_block.select(
        *[F.col(k).alias(f"_of_{k}") for k in [*keys, "_blk"]],
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_blk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = scanned.join(carry, same_values([*keys, "_blk"]), "left")
    return joined.select(*df.columns, F.greatest("_carry", "_inner").alias(out))


def decayed_sum(df: DataFrame, step: str, weight: Column, decay_per_step: float,
                out: str = "decayed", block: int = 2048) -> DataFrame:
    """Add ``out`` = sum over rows with ``step' <= step`` of
    ``weight' * decay ** (step - step')``, for an integer ``step`` unique per row.

    Rows are cut into blocks of ``block`` steps.  One window per block sums its
    own rows, with weights rebased to the block start so that no power overflows
    (``decay ** -block`` stays finite).  The decayed total of all earlier blocks
    comes from a summary of one row per block, joined back on the block.  It reaches back only
    as far as a weight is more than zero in floating point, so no row gathers the whole log.
    """
    ln_d = math.log(decay_per_step)
    if not (decay_per_step < 1 and -ln_d * block < 700):
        raise ValueError("block too long for this decay")
    own = F.floor(F.col(step) / F.lit(block)).cast("bigint")
    rows = df.withColumn("_w", weight).withColumn("_blk", own)
    since_start = F.col(step) - F.col("_blk") * F.lit(block)
    scaled = F.col("_w") * F.exp(F.lit(-ln_d) * since_start)
    upto = Window.partitionBy("_blk").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_own", F.sum(scaled).over(upto) * F.exp(F.lit(ln_d) * since_start))
    # Totals as of the end of each block, carried to the start of later ones.
    totals = rows.groupBy("_blk").agg(
        F.sum(F.col("_w") * F.exp(F.lit(ln_d) * (F.lit(block) - since_start))).alias("total"))
    earlier = F.collect_list(F.struct("_blk", "total")).over(
        Window.orderBy("_blk").rangeBetween(-math.ceil(745 / (-ln_d * block)) - 1, -1))
    carry = totals.select("_blk", earlier.alias("_earlier")).select("_blk", F.aggregate(
        "_earlier", F.lit(0.0), lambda acc, b: acc + b["total"] * F.exp(
            F.lit(ln_d * block) * (F.col("_blk") - b["_blk"] - 1))).alias("_carry"))
    value = F.col("_own") + F.coalesce("_carry", F.lit(0.0)) * F.exp(F.lit(ln_d) * since_start)
    return (summed.join(carry, "_blk", "left").withColumn(out, value)
            .select(*df.columns, out))
