"""Packing documents into training sequences of a fixed number of tokens.

A document is its tokens and a closing separator.  One that is longer than a sequence is
cut into full pieces, of which the first takes the rest.  Pieces longer than a third of a
sequence can stand at most two in one: they are paired greedily, the longest with the
longest that still fits, which leaves the fewest sequences.  Shorter pieces, longest first,
go where they leave the smallest gap.

Pieces of equal length are interchangeable, so only the number of pieces of each length is
packed: one row for each possible length, however large the corpus.  The plan says which
numbers of a length go to which sequences, and every task places its own pieces by it.

A null or empty text is one separator.  Rows that repeat an id are packed one by one.
An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.tables import stored, table

CAPACITY = 2048
SEPARATOR = 0
BLOCK_CHARS = 1 << 17                   # text that is split into tokens at once
RANK_BITS = 44                          # pieces of one length: up to 2 ** 44

# How the vocabulary's own tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# No token reaches over a blank that follows a letter or digit.
_CUT = re.compile(r"(?<=[^\W_])[ \n]")

PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, part int, rank long"


class Encoder:
    """The byte-level vocabulary of 50,257 tokens.  ``tiktoken`` gives the ids that
    ``tokenizers`` gives, five times faster, but fails on very long runs of blanks."""

    def __init__(self, tokenizer_dir: str):
        name = os.path.join(tokenizer_dir, "byte_bpe_50k")
        with open(name + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._file = name + ".json"

    @cached_property
    def _thorough(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(self._file)

    def _block(self, block: str) -> list[int]:
        if len(block) < 2 * BLOCK_CHARS and END_OF_TEXT not in block:
            return self._fast.encode_ordinary(block)
        return self._thorough.encode(block, add_special_tokens=False).ids

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text and the separator."""
        text, at, out = text or "", 0, []
        while at < len(text):
            cut = _CUT.search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            out.append(np.array(self._block(text[at:end]), "<u4"))
            at = end
        return np.concatenate([*out, np.array([SEPARATOR], "<u4")])


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin, and its end."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Every piece of ``docs``, with its number among the pieces of its length that the
    same task made (``part``, ``rank``)."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = Encoder(tokenizer_dir), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text)
                points = cut_points(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(points, points[1:])):
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()), part,
                                 seen[end - start], *([own.astype(np.int32)] if with_ids else [])))
                    seen[end - start] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]
    kind = docs.schema["doc_id"].dataType
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(pieces, schema)
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Pack ``counts[length]`` pieces of every length.

    Rows of the plan: length, first number of that length, first sequence, pieces in each
    sequence, offset of the first of them.  A row holds up to the next one's first number.
    """
    plan, next_number, left = [], Counter(), Counter(counts)
    gaps: dict[int, list[tuple[int, int]]] = {}     # gap: runs of sequences (first, how many)
    open_gaps: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, many))

    def place(length: int, pieces: int, first: int, each: int, offset: int) -> None:
        plan.append((length, next_number[length], first, each, offset))
        next_number[length] += pieces
        left[length] -= pieces

    large = [n for n in sorted(left, reverse=True) if 3 * n > capacity]
    for length in large:
        for partner in [n for n in large if n <= min(length, capacity - length)]:
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                place(length, pairs, sequences, 1, 0)
                place(partner, pairs, sequences, 1, length)
                leave(capacity - length - partner, sequences, pairs)
                sequences += pairs
        if left[length]:
            alone = left[length]
            place(length, alone, sequences, 1, 0)
            leave(capacity - length, sequences, alone)
            sequences += alone

    for length in [n for n in sorted(left, reverse=True) if 3 * n <= capacity]:
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                new = -(-left[length] // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = open_gaps[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = gap // length
            full = min(many, left[length] // each)
            if full:
                place(length, full * each, first, each, capacity - gap)
                leave(gap - each * length, first, full)
            if full < many and 0 < left[length] < each:
                rest = left[length]
                place(length, rest, first + full, each, capacity - gap)
                leave(gap - rest * length, first + full, 1)
                full += 1
            leave(gap, first + full, many - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: where it begins in its document, its length and checksum, its
    sequence and its offset there; with ``with_ids`` also its token ids."""
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, with_ids), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row for each possible length.
    of_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(of_length, capacity)
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            row = plan[np.searchsorted(keys, (length << RANK_BITS) + number, side="right") - 1]
            nth = number - row[:, 1]
            yield batch.drop(columns="number").assign(
                sequence_id=row[:, 2] + nth // row[:, 3], offset=row[:, 4] + nth % row[:, 3] * length)

    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("rank"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return numbered.select(*columns, "number").mapInPandas(place, f"{fields}, sequence_id long, offset long")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed ``with_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    return packed(table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
