"""Packed sequences: whole documents, no gaps, few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedgate.llm import packing
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@cache
def tokenizer(folder):
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def expected_ids(folder, text):
    return [*tokenizer(folder).encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_the_tokenizers(folder, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_CHARS", 40)
    encoder = packing.Encoder(folder)
    for text in [None, "", "a b's c", "x" * 300 + " y" * 90 + "\n\n  \t" * 30 + "é ½ 12 34　ab\x1c\x85 q" * 9,
                 " " * 500 + "end", "before <|endoftext|> after" * 5, "日本語" * 60 + " 中文" * 60, "\U0001f600 ퟿"]:
        assert encoder.ids(text).tolist() == expected_ids(folder, text)


def test_every_document_whole_and_sequences_without_gaps(spark, folder):
    random.seed(3)
    texts = [" ".join(random.choices(["one", "two", "three", "seven"], k=random.choice([0, 1, 5, 20, 31, 32, 63, 64, 200])))
             for _ in range(300)] + [None, "", "same text", "same text"]
    docs = documents(spark, texts).withColumnRenamed("lang", "length").repartition(5)
    docs = docs.unionByName(docs.where("doc_id < 3"))
    pieces = packing.packed(docs, folder, capacity=32, with_ids=True)
    rows = pieces.collect()
    assert len(rows) == pieces.count()
    ids, sequences = defaultdict(Counter), defaultdict(list)
    for r in rows:
        ids[r["doc_id"]][(r["piece"], r["start"], tuple(r["ids"]))] += 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for doc_id, text in enumerate(texts):
        whole = expected_ids(folder, text)
        first = (len(whole) - 1) % 32 + 1
        starts = [0, *range(first, len(whole), 32)]
        want = {(i, s, tuple(whole[s:e])) for i, (s, e) in enumerate(zip(starts, [*starts[1:], len(whole)]))}
        assert ids[doc_id] == Counter(dict.fromkeys(want, 2 if doc_id < 3 else 1))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 32
    filled = {r["sequence_id"]: len(r["ids"]) for r in packing.sequences(pieces).collect()}
    assert filled == {s: sum(n for _, n in parts) for s, parts in sequences.items()}


def sequences_of(counts, capacity):
    plan = packing.plan_sequences(counts, capacity)
    last = {}
    used = Counter()
    for length, first, sequence, each, _ in plan[np.lexsort((plan[:, 1], plan[:, 0]))][::-1].tolist():
        for n in range(last.get(length, counts[length]) - first):
            used[sequence + n // each] += length
        last[length] = first
    assert all(total <= capacity for total in used.values())
    assert sum(used.values()) == sum(n * many for n, many in counts.items())
    return len(used)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way."""
    best = len(lengths)

    def fill(left, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not left:
            best = len(bins)
            return
        for i in {b: i for i, b in enumerate(bins)}.values():
            if bins[i] + left[0] <= capacity:
                fill(left[1:], [*bins[:i], bins[i] + left[0], *bins[i + 1:]])
        fill(left[1:], [*bins, left[0]])
    fill(sorted(lengths, reverse=True), [])
    return best


def test_large_pieces_take_the_fewest_sequences():
    random.seed(4)
    for _ in range(60):
        lengths = [random.randint(11, 30) for _ in range(random.randint(1, 9))]
        assert sequences_of(Counter(lengths), 30) == fewest(lengths, 30)


def test_few_sequences_for_mixed_lengths():
    random.seed(5)
    for _ in range(60):
        lengths = [random.randint(1, 30) for _ in range(random.randint(1, 9))]
        assert sequences_of(Counter(lengths), 30) <= 11 / 9 * fewest(lengths, 30) + 1
    lengths = Counter(min(2048, int(random.expovariate(1 / 400)) + 1) for _ in range(40000))
    assert sequences_of(lengths, 2048) <= 1.002 * sum(n * many for n, many in lengths.items()) / 2048 + 1


def test_no_documents(spark, folder):
    assert packing.packed(documents(spark, []), folder).count() == 0
