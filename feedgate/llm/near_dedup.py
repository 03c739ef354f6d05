"""Near-duplicate documents: MinHash with tensored banding, then exact links.

Two documents are linked when their sets of word shingles overlap by at least
``percent``.  Candidates come from tables of MinHash keys.  Instead of computing
fresh hashes for every table, two small collections of half-keys are combined:
every pair of halves keys one table, so 60 hashes serve 100 tables.  Two documents
at the default threshold share a table with a probability of 0.9998; a lower
threshold needs more ``halves`` for that (14 at 80 %).

Documents with equal sets are one class and compared once.  Classes that meet in a
table, directly or through others, form a cluster; every possible link lies within
one.  A cluster is cut into blocks and every pair of blocks is compared on the
full sets, so no task holds more than two blocks however large the cluster is.  A
sketch that never understates the difference rules out most pairs first, and pairs
that are connected already are passed over, so a group of n copies gives n - 1
links and not all pairs.

A text with fewer words than a shingle is one shingle; null texts and texts
without words have none and are linked with nothing.  Rows with equal text and id
share their result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.components import connected_components
from feedgate.llm.tables import ascii_lower, one_of_each, stored, table, without_rows

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 85
HALVES = 10                  # half-keys on each side; HALVES ** 2 tables
HASHES = 3                   # MinHashes in a half-key
BLOCK = 2_000                # classes of a cluster that are held at once, twice
SKETCH_BITS = 1024


def _odd_numbers(first: int, count: int) -> np.ndarray:
    drawn = np.random.default_rng(20).integers(1, 1 << 63, first + count, np.uint64)
    return drawn[first:] * np.uint64(2) + np.uint64(1)


_BYTES = _odd_numbers(0, 256)
_BYTES[[ord(c) for c in string.ascii_uppercase]] = _BYTES[[ord(c) for c in string.ascii_lowercase]]
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lstrip(b" \t\n\v\f\r"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    letter = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1]]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    words = _mixed(np.add.reduceat(_BYTES[data] * powers[place] * letter, starts))
    width = min(width, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * _BASE + words[k:len(words) - width + 1 + k]
    return np.unique(_mixed(joined + np.uint64(width)))


@cache
def _factors(halves: int) -> np.ndarray:
    return _odd_numbers(len(_BYTES), 2 * halves * HASHES)


def half_keys(found: np.ndarray, halves: int = HALVES) -> np.ndarray:
    """``2 * halves`` keys, each of ``HASHES`` MinHashes of a set."""
    factors = _factors(halves)
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        low = np.minimum(low, (found[at:at + 4096, None] * factors).min(axis=0))
    keys = np.zeros(2 * halves, np.uint64)
    for part in low.reshape(2 * halves, HASHES).T:
        keys = _mixed(keys * _BASE + part)
    return keys.view(np.int64)


def text_key() -> Column:
    return F.xxhash64(ascii_lower(F.col("text")))


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS, halves: int = HALVES) -> DataFrame:
    """Size, 128-bit hash and half-keys of every document's shingle set."""
    @F.pandas_udf("n_shingles long, set_hash binary, halves array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, width)
            total = np.array([found.sum(), _mixed(found * _MIX).sum()], np.uint64)
            rows.append((len(found), total.tobytes(), half_keys(found, halves) if len(found) else []))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "halves"])

    return (docs.select("doc_id", text_key().alias("text_key"), sign("text").alias("signature"))
            .select("doc_id", "text_key", "signature.*"))


def clusters(classes: DataFrame, halves: int = HALVES) -> DataFrame:
    """Components of classes that share a table: ``node`` and ``component``."""
    keys = F.expr(f"""flatten(transform(sequence(0, {halves - 1}), i -> transform(
        sequence({halves}, {2 * halves - 1}), j -> xxhash64(i, j, halves[i], halves[j]))))""")
    # Dealt by key once: the sums and the join below read the same shuffle.
    keyed = classes.select("doc_id", F.explode(keys).alias("key")).repartition("key")
    shared = (keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("key", "low"))
    return connected_components(keyed.join(shared, "key").where("doc_id <> low")
                                .select(F.col("doc_id").alias("a"), F.col("low").alias("b")))


def _links(ids: list, sets: list[np.ndarray], block: np.ndarray, crossing: bool,
           percent: int) -> list[tuple]:
    """Links that connect what is similar; with ``crossing``, links inside a block
    are left to the block's own task."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, block = [sets[i] for i in order], block[order]
    sizes = np.array([len(s) for s in sets])
    sketch = np.stack([np.packbits(np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
                                   .astype(np.uint8) & 1).view(np.uint64) for s in sets])
    group, found = np.arange(len(sets)), []
    upto = np.searchsorted(sizes * percent, sizes * 100, side="right")
    for i in range(len(sets)):
        rest = np.arange(i + 1, upto[i])
        differ = np.bitwise_count(sketch[i + 1:upto[i]] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        near = differ * (100 + percent) <= (sizes[rest] + sizes[i]) * (100 - percent)
        if crossing:
            near &= block[rest] != block[i]
        for j in rest[near & (group[rest] != group[i])]:
            if group[i] != group[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    group[group == group[j]] = group[i]
                    found.append((ids[order[i]], ids[order[j]]))
    return found


def similar_within(members: DataFrame, block_size: int = BLOCK, width: int = SHINGLE_WORDS,
                   percent: int = SIMILARITY_PERCENT, placed: DataFrame | None = None) -> DataFrame:
    """Links (``a``, ``b``) between rows of one cluster (``doc_id``, ``text``,
    ``component``) whose shingle sets are similar enough.  ``placed`` has every
    ``doc_id`` and ``component`` once, where that is known without the texts."""
    if placed is None:
        placed = members.select("doc_id", "component").distinct()
    kind = members.schema["doc_id"].dataType.simpleString()
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (placed.join(sizes, "component").withColumn("block", mine)
             .select("doc_id", "component", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
             .drop("other", "component"))
    rows = (members.join(dealt, "doc_id").repartition("component", "first", "second")
            .sortWithinPartitions("component", "first", "second")
            .select("component", "first", "second", "block", "doc_id", "text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, seen = None, [], set()
        links: list[tuple] = []

        def finish() -> None:
            if len(held) > 1:
                ids, sets, block = zip(*held)
                links.extend(_links(list(ids), list(sets), np.array(block), key[1] != key[2], percent))
            held.clear()
            seen.clear()

        for batch in batches:
            for *now, block, doc_id, text in batch.itertuples(index=False, name=None):
                if now != key:
                    finish()
                    key = now
                if doc_id not in seen:      # repeated rows are one document
                    seen.add(doc_id)
                    held.append((doc_id, shingles(text, width), block))
            yield pd.DataFrame(links, columns=["a", "b"])
            links.clear()
        finish()
        yield pd.DataFrame(links, columns=["a", "b"])

    return rows.mapInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    halves: int = HALVES) -> DataFrame:
    """One row per row of ``docs``: the size of its set, the smallest id that links
    lead to, and whether it is that document."""
    return _judged(docs, width, percent, halves).drop("text_key")


def _judged(docs: DataFrame, width: int, percent: int, halves: int) -> DataFrame:
    """``near_duplicates`` with the hash of the text that each row is about."""
    # Ids may repeat or be null, so classes go by a number that is stored with the row.
    signed = stored(signatures(docs, width, halves).withColumn("row", F.monotonically_increasing_id()), "signatures")
    # The smallest id stays; a row without one only where no row has any.
    document = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    lowest = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("row").alias("node"),
                                                                  F.min(document).alias("first"))
    classes = signed.join(lowest.select("set_hash", "node"), "set_hash").where("row = node")
    cluster = stored(clusters(classes.select(F.col("row").alias("doc_id"), "halves"), halves), "clusters")
    cluster = cluster.withColumnRenamed("node", "row")
    named = cluster.join(signed.select("row", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "row")
    # Clustered documents grow with the corpus, so they are never broadcast.
    members = (docs.select("doc_id", text_key().alias("text_key"), "text")
               .join(named.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
               .select(F.col("row").alias("doc_id"), "text", "component"))
    links = similar_within(members, width=width, percent=percent,
                           placed=cluster.select(F.col("row").alias("doc_id"), "component"))
    linked = lowest.join(connected_components(links), "node")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, "component").select("set_hash", "smallest")
    stays = lowest.join(linked, "set_hash", "left").select("set_hash", F.coalesce("smallest", "first").alias("stays"))
    alone = F.col("stays").isNull()
    return (signed.drop("halves").join(stays, "set_hash", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
                    (alone | (F.col("doc_id").eqNullSafe(F.col("stays.doc_id"))
                              & (F.col("text_key") == F.col("stays.text_key")))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                         halves: int = HALVES) -> DataFrame:
    """The rows of ``docs`` with one document left of every group."""
    docs = one_of_each(docs, F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return without_rows(docs, _judged(docs, width, percent, halves).where(~F.col("kept")), text_key())


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(table(spark, base_dir, "documents"))
