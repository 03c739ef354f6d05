"""Language-model scoring by cross-entropy difference.

Two models of tokens and pairs of tokens, one of a target corpus and one of the whole corpus,
share the vocabulary of a public tokenizer.  A document's loss is what a token costs in bits
on average.  Its score is the target model's loss minus the background model's: the lower,
the more the document reads like the target.

A document never helps to predict itself: its own counts are taken out of both models before
it is scored.  Target documents are thus scored like any other.

Counts cover every document and are kept in a table that grows with the corpus; no task and
not the driver ever holds all of it.  Documents are dealt into portions.  A portion lists its
different pairs once and gets back how often each occurs in all portions.  Texts move once, as
token ids, together with the list of target ids.  A pair that is rare backs off to its second
token, a rare token to an even chance, in both models alike.

Null and empty texts have no tokens: their losses and score are 0.  Without target documents
the target model gives every token the same loss.  Rows that repeat an id are scored one by
one; an id labelled twice counts as target if any label says so.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.packing import Encoder
from feedgate.llm.tables import table

BACKOFF = 8.0                # weight of the next shorter sequence, in occurrences
VOCABULARY = 50_257
PORTION_BYTES = 1 << 24      # text that is scored with one list of counts
BLOCK_TOKENS = 1 << 20       # tokens that are sorted at once
# Stand for a text's start before its first token, and for any token.
START, ANY = 65_534, 65_535
TOTAL = ANY << 16 | ANY


def merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its numbers."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, n, len(found)).astype(np.int64)


def pairs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of tokens and number of times, for each different pair of each text.
    A pair is ``token before << 16 | token``."""
    tokens = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
    ends = np.cumsum(np.array([len(text) // 2 for text in texts], np.int64))
    before = np.concatenate([[START], tokens[:-1]])[:len(tokens)]
    starts = np.concatenate([[0], ends])[:-1]
    before[starts[starts < ends]] = START
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(tokens), BLOCK_TOKENS):
        block = slice(at, at + BLOCK_TOKENS)
        text = np.searchsorted(ends, np.arange(at, min(at + BLOCK_TOKENS, len(tokens))), side="right")
        found.append(np.unique(text << 32 | before[block] << 16 | tokens[block], return_counts=True))
    keys, n = merged(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]))
    return keys >> 32, keys & 0xFFFFFFFF, n


def blocks(texts: list[bytes]) -> Iterator[slice]:
    """Texts that are worked on together: about ``BLOCK_TOKENS`` tokens, or one longer text."""
    first, size = 0, 0
    for number, text in enumerate(texts, 1):
        size += len(text) // 2
        if size >= BLOCK_TOKENS or number == len(texts):
            yield slice(first, number)
            first, size = number, 0


def count_pairs(texts: list[bytes], target: np.ndarray) -> pd.DataFrame:
    """Every ``gram`` of some texts (pairs, single tokens, all tokens and starts), with its
    number in the target and in all."""
    pairs, every, mine = (np.zeros(0, np.int64) for _ in range(3))
    for block in blocks(texts):
        text, pair, n = pairs_of(texts[block])
        both = np.concatenate([pairs, pair])
        mine = merged(both, np.concatenate([mine, n * target[block][text]]))[1]
        pairs, every = merged(both, np.concatenate([every, n]))
    first = pairs >> 16 == START
    grams = np.concatenate([pairs, ANY << 16 | pairs & 0xFFFF, np.full(len(pairs), TOTAL),
                            np.full(first.sum(), ANY << 16 | START)])
    gram, every_gram = merged(grams, np.concatenate([every, every, every, every[first]]))
    return pd.DataFrame({"gram": gram, "every": every_gram,
                         "target": merged(grams, np.concatenate([mine, mine, mine, mine[first]]))[1]})


def losses(texts: list[bytes], target: np.ndarray, counts: pd.DataFrame) -> np.ndarray:
    """Target loss and background loss (sums, in bits) of each text, its own tokens left out.
    A gram that ``counts`` lacks occurs only here."""
    counts = counts.sort_values("gram")
    grams, seen = counts["gram"].to_numpy(), counts[["target", "every"]].to_numpy(np.int64)
    return np.hstack([np.zeros((2, 0)), *[_losses(texts[block], target[block], grams, seen) for block in blocks(texts)]])


def _losses(texts: list[bytes], target: np.ndarray, grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
    text, pair, n = pairs_of(texts)
    out = np.zeros((2, len(texts)))
    if not len(text):
        return out

    def elsewhere(gram: np.ndarray, own: np.ndarray, of: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        left = seen[at] - own[:, None] * np.column_stack([target[of], np.ones(len(of), bool)])
        return np.where((grams[at] == gram)[:, None], left, 0)

    # Own number of each single token of a text; every text starts once.
    texts_with = np.unique(text)
    keys, own = merged(np.concatenate([text << 16 | pair & 0xFFFF, texts_with << 16 | START]),
                       np.concatenate([n, np.ones(len(texts_with), np.int64)]))
    single = elsewhere(ANY << 16 | keys & 0xFFFF, own, keys >> 16)
    length = np.bincount(text, n, len(texts)).astype(np.int64)
    total = elsewhere(np.full(len(texts), TOTAL), length, np.arange(len(texts)))[text]
    token = single[np.searchsorted(keys, text << 16 | pair & 0xFFFF)]
    before = single[np.searchsorted(keys, text << 16 | pair >> 16)]
    chance = (token + BACKOFF / VOCABULARY) / (total + BACKOFF)
    chance = (elsewhere(pair, n, text) + BACKOFF * chance) / (before + BACKOFF)
    for k in (0, 1):
        out[k] = np.bincount(text, -np.log2(chance[:, k]) * n, len(texts))
    return out


def relevance(docs: DataFrame, target_ids: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Score ``docs`` by their likeness to those whose id is in ``target_ids``."""
    kind = docs.schema["doc_id"].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def portion(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(size // PORTION_BYTES + 1)).alias("portion")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            yield batch.assign(text=[encoder.ids(text)[:-1].astype("<u2").tobytes() for text in batch["text"]])

    key = F.col("doc_id").cast("string").alias("doc_id")
    # Counting and scoring read the same shuffle.  No label names a row without an id.
    dealt = (docs.select(portion(F.coalesce(key, "text")), key, "text")
             .mapInPandas(encode, "portion long, doc_id string, text binary").repartition("portion"))
    marked = (target_ids.where("doc_id IS NOT NULL").select(key).distinct()
              .select(portion(F.col("doc_id")), "doc_id",
                      *[F.lit(0).cast("long").alias(c) for c in ("gram", "target", "every")]))

    def read(rows: pd.DataFrame, others: pd.DataFrame) -> tuple[list[bytes], np.ndarray]:
        return list(rows["text"]), rows["doc_id"].isin(others["doc_id"].dropna()).to_numpy(bool)

    def count(key: tuple, rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        return count_pairs(*read(rows, marks)).assign(portion=key[0])

    listed = dealt.groupBy("portion").cogroup(marked.groupBy("portion")).applyInPandas(
        count, "portion long, gram long, target long, every long")
    # A gram has at most one row for each portion, so a window over it stays small.
    same = Window.partitionBy("gram")
    known = listed.select("portion", F.lit(None).cast("string").alias("doc_id"), "gram",
                          F.sum("target").over(same).alias("target"), F.sum("every").over(same).alias("every"))

    def score(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        texts, target = read(rows, others)
        n = np.array([len(text) // 2 for text in texts], np.int64)
        mine, background = losses(texts, target, others[others["doc_id"].isna()]) / np.maximum(n, 1)
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_tokens": n, "target_loss": mine,
                             "background_loss": background, "score": mine - background})

    elsewhere = known.where((F.col("every") > 1) | (F.col("gram") == TOTAL))
    return (dealt.groupBy("portion").cogroup(elsewhere.unionByName(marked).groupBy("portion"))
            .applyInPandas(score, "doc_id string, n_tokens long, target_loss double, background_loss double, score double")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def document_relevance(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likeness of all documents to those labelled as good quality."""
    good = table(spark, base_dir, "labels").where("quality = 1")
    return relevance(table(spark, base_dir, "documents"), good, tokenizer_dir or os.environ["TOKENIZER_DIR"])
