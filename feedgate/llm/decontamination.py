"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ``WINDOW`` consecutive words of a
benchmark item.  Hashing every window of the corpus would shuffle the corpus,
so each text keeps only the smallest hash of its ``GRAM``-word sequences within
every window (the rightmost one on a tie).  Equal windows keep the same
sequence, so every shared window is sure to meet in the join.  A hit is then
extended word by word on both sides; it counts when the shared run is as long
as a window.

An item shorter than a window is a window of its own length; for those lengths
every word sequence is compared.  Null texts and null item texts have no
words, and an item without words is never found.  Items with a null id mark
words as hit but are not listed.  Rows that repeat an id with another text are
judged apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import NON_WORD, ascii_lower, sized_broadcast, stored, table, without_rows

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM          # furthest a window reaches beyond its kept sequence
# Kept sequences of benchmark items take about 200 bytes each; up to this many
# are broadcast, more go through a shuffled join.
MAX_BROADCAST_MARKS = 250_000

MARKS = "array<struct<hash:bigint,at:int,len:int,lead:int,words:array<bigint>>>"


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(ascii_lower(text), NON_WORD), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with a value that is computed once, as ``tables.let``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _marks(words: str, short_lengths: list[int]) -> str:
    """SQL for the sequences by which texts are compared, given word hashes.

    The low three bits of a masked hash hold the distance from the window's
    end, so ``least`` finds the rightmost smallest sequence and its place.
    Neighbouring windows mostly keep the same sequence; it is listed once.
    """
    gram = ", ".join(f"{words}[i + {j}]" for j in range(GRAM))
    least = ", ".join(f"grams[s + {j}] | {SPAN - j}L" for j in range(SPAN + 1))
    places = f"""array_distinct(transform(sequence(0, size(grams) - {SPAN + 1}),
        s -> s + {SPAN} - cast(least({least}) & 7 AS int)))"""
    kept = f"""transform({places}, p -> struct(
        grams[p] AS hash, p AS at, 0 AS len, least(p, {SPAN}) AS lead,
        slice({words}, greatest(p - {SPAN}, 0) + 1, least(p, {SPAN}) + {GRAM + SPAN}) AS words))"""
    grams = f"transform(sequence(0, size({words}) - {GRAM}), i -> xxhash64({gram}) & ~7L)"
    parts = [f"CASE WHEN size({words}) >= {WINDOW} THEN {_let('grams', grams, kept)} ELSE array() END"]
    for n in short_lengths:
        whole = ", ".join(f"{words}[i + {j}]" for j in range(n))
        parts.append(f"""CASE WHEN size({words}) >= {n} THEN transform(sequence(0, size({words}) - {n}),
            i -> struct(xxhash64({n}, {whole}) AS hash, i AS at, {n} AS len, 0 AS lead,
                        cast(array() AS array<bigint>) AS words)) ELSE array() END""")
    return f"concat({', '.join(f'cast({p} AS {MARKS})' for p in parts)})"


def item_marks(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """The benchmark's marks, and the lengths of items shorter than a window."""
    worded = stored(items.select(F.col("item_id").cast("string").alias("item_id"),
                                 word_hashes(F.col("text")).alias("words"))
                    .where(F.size("words") > 0), "benchmark-words")
    short = F.size("words") < WINDOW
    lengths = sorted(r[0] for r in worded.where(short).select(F.size("words")).distinct().collect())
    # A short item is compared as a whole, a longer one never by its short sequences.
    own = F.expr(_marks("words", []))
    for n in lengths:
        own = F.when(F.size("words") == n, F.expr(_marks("words", [n]))).otherwise(own)
    return (worded.select("item_id", F.explode(own).alias("m"))
            .select("item_id", F.col("m.hash").alias("hash"), F.col("m.len").alias("len"),
                    F.col("m.lead").alias("item_lead"), F.col("m.words").alias("item_words"))
            .distinct(), lengths)


def _shared(step: str, most: str) -> str:
    """SQL for how many words agree going outwards, until the first that differs."""
    return (f"CASE WHEN {most} <= 0 THEN 0 ELSE coalesce(nullif(array_position("
            f"transform(sequence(1, {most}), j -> {step}), false), 0) - 1, {most}) END")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, how many of them repeat a benchmark
    window, and the items found."""
    return _judged(docs, items).drop("text_key")


def _judged(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the hash of the text that each row is about."""
    found, lengths = item_marks(items)
    # The first entry of every document only carries its number of words, so that
    # one pass gives both the hits and the documents without any.
    head = f"cast(array(struct(cast(NULL AS bigint), size(words), -1, 0, NULL)) AS {MARKS})"
    listed = _let("words", "hashes", f"concat({head}, {_marks('words', lengths)})")
    exploded = (docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                            word_hashes(F.col("text")).alias("hashes"))
                .select("doc_id", "text_key", F.explode(F.expr(listed)).alias("m"))
                .select("doc_id", "text_key", "m.*"))
    hits = (exploded.join(sized_broadcast(stored(found, "benchmark-marks"), MAX_BROADCAST_MARKS),
                          ["hash", "len"], "left")
            .where("len = -1 OR item_words IS NOT NULL"))
    left = _shared("words[lead - j] = item_words[item_lead - j]", "least(lead, item_lead)")
    right = _shared(f"words[lead + {GRAM - 1} + j] = item_words[item_lead + {GRAM - 1} + j]",
                    f"least(size(words) - lead, size(item_words) - item_lead) - {GRAM}")
    same = " AND ".join(f"words[lead + {j}] = item_words[item_lead + {j}]" for j in range(GRAM))
    runs = (hits.selectExpr("doc_id", "text_key", "item_id", "at", "len",
                            f"CASE WHEN len = 0 AND {same} THEN {left} END AS before",
                            f"CASE WHEN len = 0 AND {same} THEN {right} END AS after")
            .where(f"len <> 0 OR before + after + {GRAM} >= {WINDOW}")
            .selectExpr("doc_id", "text_key", "item_id", "IF(len = -1, at, NULL) AS n_words",
                        f"""CASE WHEN len = 0 THEN struct(at - before AS first, at + {GRAM} + after AS last)
                                 WHEN len > 0 THEN struct(cast(at AS bigint) AS first, cast(at + len AS bigint) AS last) END AS run"""))
    per_doc = runs.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count("n_words").alias("copies"),
        F.array_sort(F.collect_set("run")).alias("runs"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = """aggregate(runs, struct(0L AS n, 0L AS upto),
        (acc, r) -> struct(acc.n + greatest(r.last - greatest(r.first, acc.upto), 0L) AS n,
                           greatest(acc.upto, r.last) AS upto), acc -> acc.n)"""
    return (per_doc.selectExpr("doc_id", "text_key", "n_words", f"{covered} AS n_hit",
                               "cast(size(items) AS long) AS n_items",
                               "sha2(array_join(items, ','), 256) AS items_sha256", "items",
                               "explode(array_repeat(0, cast(copies AS int))) AS copy")
            .selectExpr("doc_id", "text_key", "n_words", "n_hit", "n_items", "items_sha256",
                        "n_hit > 0 AS contaminated", "items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark window."""
    return without_rows(docs, _judged(docs, items).where("contaminated"), F.xxhash64("text"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
