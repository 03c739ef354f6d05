"""A linear classifier over averaged subword embeddings, in numpy.

A word is a bag of its character sequences, each hashed to one of a fixed number
of embedding vectors.  The average of the vectors goes through a linear softmax.
Embeddings and softmax are trained together by stochastic gradient descent, so a
word never seen in training is judged by the sequences it shares with known
ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

BUCKETS = 1 << 17
DIMENSION = 8
GRAMS = (2, 3, 4, 5)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of every subword, sorted by word.  Each word is
    marked at both ends and also counts as a whole."""
    codes = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "replace"), np.uint32)
    codes = codes.astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
    whole = np.add.reduceat(codes * (place * _MIX + np.uint64(0x2545F4914F6CDD1D)) ** np.uint64(3), starts)
    found, owners = [whole ^ np.uint64(77)], [np.arange(len(words))]
    rolling = codes
    for n in range(2, max(GRAMS) + 1):
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in GRAMS and len(rolling):
            inside = owner[:len(rolling)] == owner[n - 1:]
            found.append(rolling[inside] + np.uint64(n))
            owners.append(owner[:len(rolling)][inside])
    hashes, owner = np.concatenate(found) * _MIX, np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (hashes >> np.uint64(47)).astype(np.int64)[order] % BUCKETS, owner[order]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(words: list[str], counts: np.ndarray, epochs: int = 6, batch: int = 2048,
          rate: float = 0.3, seed: int = 0) -> np.ndarray:
    """Fit ``counts[word, label]`` and return the label scores of every bucket.

    The softmax is linear, so embeddings and weights fold into one small table
    once training is over.  Labels weigh the same whatever their frequency.
    """
    rng = np.random.default_rng(seed)
    labels = counts.shape[1]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSION))
    weights = rng.normal(0, 0.5, (DIMENSION, labels))
    seen_v, seen_w = np.full((BUCKETS, 1), 1e-6), np.full((DIMENSION, labels), 1e-6)
    target = counts / np.maximum(counts.sum(axis=0), 1e-9)
    target *= len(words) / max(target.sum(), 1e-9)
    target = np.minimum(target, 50.0)      # a very frequent word is not worth more than 50
    # Subwords of some words at a time, since finding them takes far more memory than they do.
    ids, sizes_of = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(words), 20_000):
        some = words[at:at + 20_000]
        found, owner = subwords(some)
        ids.append(found.astype(np.int32))
        sizes_of.append(np.bincount(owner, minlength=len(some)))
    ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes_of))
    blocks = np.array_split(rng.permutation(len(words)), max(1, len(words) // batch)) if words else []
    for _ in range(epochs):
        for block in blocks:
            sizes = ends[block + 1] - ends[block]
            of = np.repeat(np.arange(len(block)), sizes)
            firsts = np.cumsum(sizes) - sizes
            mine = ids[np.repeat(ends[block] - firsts, sizes) + np.arange(sizes.sum())]
            mean = np.add.reduceat(vectors[mine], firsts) / sizes[:, None]
            want = target[block]
            error = softmax(mean @ weights) * want.sum(axis=1, keepdims=True) - want
            slope_w = mean.T @ error / len(block)
            back = (error @ weights.T / sizes[:, None])[of]
            slope_v = np.stack([np.bincount(mine, back[:, d], BUCKETS) for d in range(DIMENSION)], 1)
            seen_v += (slope_v ** 2).mean(axis=1, keepdims=True)
            seen_w += slope_w ** 2
            vectors -= rate * slope_v / np.sqrt(seen_v)
            weights -= 0.1 * rate * slope_w / np.sqrt(seen_w)
    return (vectors @ weights).astype(np.float32)


def portions(texts: Iterable[str | None], words_of: Callable[[str | None], list[str]],
             characters: int = 1 << 20) -> Iterator[list[list[str]]]:
    """The words of all texts, in order, a few texts at a time: split words take many
    times the memory of their text, so a whole batch is never split at once."""
    part, size = [], 0
    for text in texts:
        part.append(words_of(text))
        size += len(text or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


class WordScores:
    """Label scores of words, remembered per task up to ``keep`` words."""

    def __init__(self, table: np.ndarray, keep: int = 200_000):
        self.table, self.keep = table, keep
        self.number: dict[str, int] = {}
        self.scores = np.zeros((0, table.shape[1]), np.float32)

    def learn(self, texts: list[list[str]]) -> None:
        """Score the words of a batch that are not known yet."""
        if len(self.number) > self.keep:
            self.number, self.scores = {}, self.scores[:0]
        new = list({w for words in texts for w in words} - self.number.keys())
        parts = [self.scores]
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            ids, owner = subwords(some)
            size = np.bincount(owner, minlength=len(some))
            parts.append(np.stack([np.bincount(owner, self.table[ids, k], len(some)) / size
                                   for k in range(self.table.shape[1])], 1).astype(np.float32))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.scores = np.concatenate(parts)
