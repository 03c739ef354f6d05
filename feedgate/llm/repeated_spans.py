"""Removal of byte strings that occur more than once in a corpus.

Every byte is removed that lies in a ``MIN_BYTES`` long string which also starts
somewhere else, in the same document or another.  Texts are UTF-8 bytes; a string
never crosses documents, and all strings are judged on the input.

Only chosen suffixes are indexed.  Within every string of ``MIN_BYTES`` the suffix
whose first ``GRAM`` bytes hash lowest is kept, so equal strings keep the same
suffix and about one suffix in ninety is enough.  The index is a family of
arrays of suffixes ordered by that hash.  A new batch gets its own array, which is
merge-scanned against the existing levels for suffixes seen before; two levels of
equal size are then merged into one of twice the size, so a suffix is rewritten
only as often as the corpus has doubled.

A suffix seen twice marks the strings that chose it.  Where the whole region around
it is repeated, all of them are.  Elsewhere the strings themselves are compared, by
a 64-bit hash of their bytes; a suffix with very many surroundings is dealt out by
that hash, so no task holds all of them.

Null texts count as empty, and texts shorter than ``MIN_BYTES`` lose nothing.  Rows
that repeat an id with another text are different documents; rows that repeat both
are two places where the text occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import stored, table

MIN_BYTES = 200
GRAM = 16
BATCHES = 4                  # batches that a whole corpus is indexed in
REGIONS_PER_TASK = 20_000    # surroundings of one suffix that are compared at once

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(8).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Hashes of any stretch of a text from running sums."""

    def __init__(self, data: bytes):
        codes = _BYTES[np.frombuffer(data, np.uint8)]
        steps = np.ones(len(codes) + 1, np.uint64)
        steps[1:] = _INVERSE
        self.back = np.cumprod(steps)
        steps[1:] = _BASE
        power = np.cumprod(steps)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1])])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[first]) * self.back[first])


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` values in a row."""
    step, out = 1, values
    while 2 * step <= width:
        out = best(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return best(out[:len(out) - rest], out[rest:]) if rest else out


def regions(data: bytes, length: int = MIN_BYTES) -> list[np.ndarray]:
    """Stretches of neighbouring strings that chose the same suffix: its hash, a
    hash of all their bytes, the first and last start, and whether the suffix
    occurs twice among them."""
    hasher, count = Hasher(data), len(data) - length + 1
    at = np.arange(len(data) - GRAM + 1)
    grams, width = hasher.of(at, at + GRAM), length - GRAM + 1
    lowest = _sliding(np.minimum, grams, width)
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.append(first[1:], count) - 1
    # A place is chosen if it is the lowest of some string around it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width))
    again = (grams[chosen][1:] == grams[chosen][:-1]) & (np.diff(chosen) <= width)
    twice = np.zeros(len(first), bool)
    twice[np.searchsorted(first, np.minimum(chosen[:-1][again], count - 1), side="right") - 1] = True
    return [lowest[first].view(np.int64), hasher.of(first, last + length).view(np.int64), first, last, twice]


def chosen_suffixes(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """All regions of ``docs`` (``row``, ``text``)."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["suffix", "around", "first", "last", "twice"]
        for batch in batches:
            parts, size = [], 0
            for row, text in zip(batch["row"], batch["text"]):
                data = (text or "").encode("utf-8", "replace")
                if len(data) >= length:
                    parts.append(pd.DataFrame(dict(zip(names, regions(data, length)))).assign(row=row))
                    size += len(parts[-1])
                if size > 200_000:
                    yield pd.concat(parts)
                    parts, size = [], 0
            if parts:
                yield pd.concat(parts)

    return docs.select("row", "text").mapInPandas(
        index, "suffix long, around long, first int, last int, twice boolean, row binary")


@dataclass
class SuffixIndex:
    """Levels of ordered suffixes; each holds twice as many batches as the next."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch; returns its suffixes that occur twice, in the batch or
        together with an existing level."""
        self._merge_equal_levels()
        new = stored(suffixes.groupBy("suffix").agg(F.count("*").alias("n")).sortWithinPartitions("suffix"), "suffixes")
        seen = new.where("n > 1").select("suffix")
        for _, level in self.levels:
            seen = seen.union(new.select("suffix").join(level.select("suffix"), "suffix"))
        self.levels.append((1, new))
        return seen

    def _merge_equal_levels(self) -> None:
        """Done before a batch arrives, so the last batches are not merged for nothing."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, new), (_, old) = self.levels.pop(), self.levels.pop()
            both = new.union(old).groupBy("suffix").agg(F.sum("n").alias("n")).sortWithinPartitions("suffix")
            self.levels.append((2 * size, stored(both, "suffixes")))


def _compare(regions_with_text: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings (``row``, ``first``, ``last``) among regions whose
    surroundings differ."""
    names = ["suffix", "part", "row", "first", "data", "at", "value"]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, found in zip(batch["row"], batch["text"], batch["regions"]):
                data, hasher = text.encode("utf-8", "replace"), None
                for region in found:
                    suffix, parts, first, last = (region[k] for k in ("suffix", "parts", "first", "last"))
                    if parts == 1:          # the bytes are shorter than the hashes of all strings
                        out.append((suffix, 0, row, first, data[first:last + length], None, None))
                        continue
                    hasher = hasher or Hasher(data)
                    at = np.arange(first, last + 1)
                    value = hasher.of(at, at + length)
                    part = (value % np.uint64(parts)).astype(int)
                    out += [(suffix, k, row, first, None, at[part == k], value[part == k].view(np.int64))
                            for k in np.unique(part)]
                if len(out) > 5_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

    dealt = (regions_with_text.mapInPandas(send, "suffix long, part int, row binary, first int, data binary, "
                                                 "at array<int>, value array<long>")
             .repartition("suffix", "part").sortWithinPartitions("suffix", "part"))

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, out = None, [], []

        def finish() -> None:
            if held:
                value = np.concatenate([v for *_, v in held])
                _, which, count = np.unique(value, return_inverse=True, return_counts=True)
                hit, start = count[which] > 1, 0
                for row, at, v in held:
                    mine = at[hit[start:start + len(v)]]
                    start += len(v)
                    if len(mine):
                        cut = np.flatnonzero(np.diff(mine) > 1)
                        out.extend(zip([row] * (len(cut) + 1), mine[[0, *(cut + 1)]], mine[[*cut, -1]]))
                held.clear()

        for batch in batches:
            for suffix, part, row, first, data, at, value in batch.itertuples(index=False, name=None):
                if (suffix, part) != key:
                    finish()
                    key = (suffix, part)
                if data is not None:
                    starts = np.arange(len(data) - length + 1)
                    at, value = starts + first, Hasher(data).of(starts, starts + length).view(np.int64)
                held.append((row, at, value))
            yield pd.DataFrame(out, columns=["row", "first", "last"])
            out.clear()
        finish()
        yield pd.DataFrame(out, columns=["row", "first", "last"])

    return dealt.mapInPandas(repeated, "row binary, first int, last int")


def repeated_strings(docs: DataFrame, length: int = MIN_BYTES, batches: int = BATCHES) -> DataFrame:
    """Runs of starts (``row``, ``first``, ``last``) of strings that occur twice."""
    found = stored(chosen_suffixes(docs, length), "regions")
    index, seen = SuffixIndex(), None
    for batch in range(batches):
        again = index.add(found.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == batch))
        seen = again if seen is None else seen.union(again)
    seen = seen.union(found.where("twice").select("suffix")).distinct()
    known = stored(found.join(seen, "suffix"), "repeated-regions")
    same = known.groupBy("suffix", "around").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(F.struct("row", "first", "last")).alias("one"))
    # What is left to compare: suffixes with different surroundings, one region of each.
    mixed = same.groupBy("suffix").agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.max("twice").alias("twice"))
    mixed = mixed.where("twice OR (kinds > 1 AND least = 1)").withColumn(
        "parts", F.ceil(F.col("kinds") / REGIONS_PER_TASK).cast("int"))
    open_regions = (same.drop("twice").join(mixed.select("suffix", "parts"), "suffix")
                    .groupBy("one.row").agg(F.collect_list(F.struct("suffix", "parts", "one.first", "one.last")).alias("regions")))
    # All columns of the documents, as in the last join, so that both read one shuffle.
    compared = _compare(docs.join(open_regions, "row").select(*docs.columns, "regions"), length)
    whole = known.join(same.where("n > 1").select("suffix", "around"), ["suffix", "around"]).select("row", "first", "last")
    return whole.union(compared)


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, batches: int = BATCHES) -> DataFrame:
    """One row per row of ``docs``: sizes, removed runs and the bytes that remain."""
    # A row is known by its id and a hash of its text.
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    row = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text"))))
    keyed = keyed.withColumn("row", F.coalesce(row, F.lit(b"")))
    runs = repeated_strings(keyed, length, batches).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                data, kept, upto, spans = text.encode("utf-8", "replace"), [], 0, 0
                for run in (runs if runs is not None else ()):
                    if run["first"] > upto or not spans:
                        kept.append(data[upto:run["first"]])
                        spans += 1
                    upto = max(upto, run["last"] + length)
                kept = b"".join([*kept, data[upto:]])
                out.append((doc_id, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(runs, "row", "left").select(*keyed.columns, "runs").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
