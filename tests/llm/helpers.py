"""Small documents and plain-Python versions of the shared text rules."""

import hashlib

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWERED = str.maketrans(UPPER, UPPER.lower())
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return (text or "").translate(LOWERED)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts, first=0, lang="en"):
    return spark.createDataFrame(
        [(first + i, t, lang, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
