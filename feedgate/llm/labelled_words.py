"""Words of labelled documents, as training rows for the subword classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import sized_broadcast


MAX_BROADCAST_LABELS = 20_000


def sampled(labelled: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each ``label``, chosen by a hash of the id; all of a label that
    has fewer.  ``weight`` is the number of rows that a row stands for."""
    share = labelled.groupBy("label").agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return (labelled.join(sized_broadcast(share, MAX_BROADCAST_LABELS), "label").where(chance < F.col("share"))
            .withColumn("weight", 1 / F.col("share")).drop("share"))


def word_counts(labelled: DataFrame, words_of: Callable[[str], list[str]]
                ) -> tuple[list[str], list[str], np.ndarray]:
    """Labels, words and ``counts[word, label]`` of rows with ``text`` and ``label``.

    A word counts once for each different word before it, so a passage that is
    copied into many documents counts once.
    """
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text, label in zip(batch["text"], batch["label"]):
                words = words_of(text)
                seen.update(zip(["", *words], words, [label] * len(words)))
            yield pd.DataFrame(list(seen), columns=["before", "word", "label"], dtype=object)

    seen = (labelled.select("text", F.col("label").cast("string").alias("label"))
            .where("text IS NOT NULL AND label IS NOT NULL")
            .mapInPandas(pairs, "before string, word string, label string").distinct())
    # As Arrow columns, since a Python object for every word and label takes many times the memory.
    rows = seen.groupBy("word", "label").agg(F.count("*").alias("count")).toArrow()
    labels, words = (pc.unique(rows[name]) for name in ("label", "word"))
    labels, words = labels.take(pc.sort_indices(labels)), words.take(pc.sort_indices(words))
    counts = np.zeros((len(words), len(labels)))
    counts[pc.index_in(rows["word"], words).to_numpy(), pc.index_in(rows["label"], labels).to_numpy()] = \
        rows["count"].to_numpy()
    return labels.to_pylist(), words.to_pylist(), counts
