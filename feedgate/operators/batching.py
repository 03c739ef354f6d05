"""Tumbling windows and JSON-array batches of records.

Windows are epoch-aligned and half-open: a timestamp exactly on a boundary
belongs to the later window.  The start is computed exactly on the
microsecond count (``us - pmod(us, size)``), so it also holds for
timestamps before 1970 and is independent of the session time zone.

A batch is the records of one window joined into one JSON array string, in
arrival order.  ``collect_list`` has no order, so each record travels with
its sort key and the list is sorted inside the aggregate.  Batching shuffles
once, on the window.  A window's body is one row by definition; when a
window can grow without bound, ``capped_batches`` splits it into chunks of
at most N records, so no single group or request is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.scans import DEFAULT_BLOCK, same_values


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, size_seconds: float) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    size_us = int(round(size_seconds * 1_000_000))
    if size_us <= 0:
        raise ValueError("window size must be positive")
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(start: Column | str, size_seconds: float) -> Column:
    size_us = int(round(size_seconds * 1_000_000))
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(size_us))


def json_array(records: Column) -> Column:
    """``[r1,r2,...]`` from an array of JSON texts."""
    return F.concat(F.lit("["), F.array_join(records, ","), F.lit("]"))


def json_array_batches(records: DataFrame, group: Sequence[str], order: Sequence[str],
                       record: str = "record_json", collapse_copies: bool = False) -> DataFrame:
    """One row per group: ``n_records`` and ``body``, the group's records as
    one JSON array ordered by ``order`` (then by the record text).

    Records with equal text from different messages each appear.  With
    ``collapse_copies`` (``order`` must then identify a message), identical
    copies of a message are kept once by collecting a set, so landing
    copies need no separate shuffle; the set also drops them in the
    map-side partial aggregate.
    """
    keyed = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)],
                     F.col(record).alias("r"))
    collect = F.collect_set if collapse_copies else F.collect_list
    agg = records.groupBy(*group).agg(F.sort_array(collect(keyed)).alias("_items"))
    return agg.select(*group, F.size("_items").cast("bigint").alias("n_records"),
                      json_array(F.transform("_items", lambda x: x["r"])).alias("body"))


def window_batches(records: DataFrame, ts: str, size_seconds: float, order: Sequence[str],
                   record: str = "record_json", with_end: bool = False,
                   collapse_copies: bool = False) -> DataFrame:
    """JSON-array batches per tumbling window of ``ts``; windows without a
    record give no row (never an empty array)."""
    keyed = records.withColumn("window_start", window_start(ts, size_seconds))
    out = json_array_batches(keyed, ["window_start"], order, record, collapse_copies)
    if with_end:
        out = out.select("window_start", window_end("window_start", size_seconds).alias("window_end"),
                         "n_records", "body")
    return out


def capped_batches(records: DataFrame, ts: str, size_seconds: float, order: Sequence[str],
                   cap: int, record: str = "record_json",
                   collapse_copies: bool = False, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Window batches split into ordered chunks of at most ``cap`` records.

    The k-th record of a window (0-based, in ``order``) goes to chunk
    ``k // cap``; concatenating a window's chunks in order gives its whole
    array.  Records are ranked inside blocks: equal values of all ``order``
    columns but the last, an integer, of which a block spans ``block``
    values.  A summary of one row per block says how many records of the
    window stand before it, so a window holding a third of the log is never
    sorted in one task.  With ``collapse_copies`` (``order`` identifies a
    message) copies share a dense rank and are merged by the chunk's set.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    *leading, last = order
    keyed = records.withColumn("window_start", window_start(ts, size_seconds)) \
        .withColumn("_blk", F.floor(F.col(last) / F.lit(block)))
    blocks = ["window_start", *leading, "_blk"]
    sizes = keyed.groupBy(*blocks).agg(
        (F.count_distinct(last) if collapse_copies else F.count(F.lit(1))).alias("_n"))
    earlier = Window.partitionBy("window_start").orderBy(*leading, "_blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in blocks],
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if collapse_copies:
        rank = F.dense_rank().over(Window.partitionBy(*blocks).orderBy(last))
    else:
        rank = F.row_number().over(Window.partitionBy(*blocks).orderBy(last, record))
    chunked = keyed.withColumn("_rank", rank - 1).join(before, same_values(blocks)).withColumn(
        "chunk", F.floor((F.col("_before") + F.col("_rank")) / F.lit(cap)).cast("int"))
    return json_array_batches(chunked, ["window_start", "chunk"], order, record,
                              collapse_copies).select("window_start", "chunk", "n_records", "body")


def window_counts(df: DataFrame, ts: str, size_seconds: float,
                  counts: dict[str, Column]) -> DataFrame:
    """Per tumbling window holding at least one row: ``window_start``,
    ``window_end`` and one count per named condition (``None`` counts all)."""
    keyed = df.withColumn("window_start", window_start(ts, size_seconds))
    aggs = [(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
            for name, cond in counts.items()]
    out = keyed.groupBy("window_start").agg(*aggs)
    return out.select("window_start", window_end("window_start", size_seconds).alias("window_end"),
                      *counts.keys())
