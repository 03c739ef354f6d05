"""Whitening of embeddings from an exact covariance.

Vectors become whole numbers (``floor(scale * entry)``), and the model is fitted on every
different vector once.  Variances are sums of squares of centred values: one for each
dimension and one for the sum of every two dimensions.  Since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, these sums give all covariances.  They are
whole numbers of any size, so the result does not depend on how rows are dealt, and nothing
is rounded before the covariance matrix is decomposed.

Values are centred at the whole number nearest to the mean; what that leaves is taken off
exactly at the end.  Only sums come to Spark's driver: one row per dimension.

Vectors that are null, empty or hold a null or non-finite entry are dropped.  Vectors of
different lengths belong to different spaces and are whitened apart.  A direction in which
vectors do not differ is whitened to 0 and left out of the identity check.  Rows that repeat
an id are whitened one by one.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import stored, table

SCALE = 256
COMPONENTS = 4
# Eigenvalues below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-12

WHITENED = "row_id string, component int, n long, deviation string, whitened double, explained double"


@dataclass
class Model:
    """Of the different vectors of one length: their number, the centre and what the mean
    exceeds it by (times n), and the components with their variances and shares."""
    n: int
    centre: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        from_mean = centred.astype(float) - (self.excess / self.n).astype(float)
        flat = self.variances == 0
        return from_mean @ self.components / np.sqrt(np.where(flat, 1, self.variances)) * ~flat


def as_whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``row_id`` and ``x`` of the vectors that can be used."""
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where(vector.isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id_col).cast("string").alias("row_id"),
        F.transform(vector, lambda v: F.floor(v.cast("double") * F.lit(float(scale)))).alias("x"))


def exact(values: np.ndarray) -> np.ndarray:
    """Python's whole numbers where squares and sums of a block could pass 64 bits."""
    largest = max(abs(int(values.max())), abs(int(values.min())))
    return values if 4 * largest ** 2 * values.size < 1 << 62 else values.astype(object)


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for size, rows in batch.groupby(batch["x"].map(len)):
            yield size, rows, np.stack(rows["x"].to_numpy())


def totals(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``measure(length, block of vectors)``, a matrix, for each length of vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for size, _, x in _by_length(batches):
            sums[size] = sums.get(size, 0) + measure(size, x).astype(object)
        for size, matrix in sums.items():
            yield pd.DataFrame({"size": size, "i": range(len(matrix)),
                                "line": [[repr(value) for value in line] for line in matrix.tolist()]})

    def merge(lines: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.array([read(value) for value in line], object) for line in lines["line"])
        return lines.head(1).assign(line=[[repr(value) for value in summed]])

    def read(value: str) -> int | float:
        return float(value) if "." in value or "e" in value else int(value)

    schema = "size int, i int, line array<string>"
    found = vectors.select("x").mapInPandas(add, schema).groupBy("size", "i").applyInPandas(merge, schema)
    lines: dict[int, dict[int, list]] = {}
    for row in found.collect():
        lines.setdefault(row["size"], {})[row["i"]] = [read(value) for value in row["line"]]
    return {size: np.array([of[i] for i in range(len(of))], object) for size, of in lines.items()}


def squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares: of dimension i at (i, i), of the sum of i and j at (i, j), j > i."""
    d = y.shape[1]
    out = np.zeros((d, d), object)
    for i in range(d):
        out[i, i] = int((y[:, i] ** 2).sum())
        out[i, i + 1:] = ((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0)
    return out


def covariance(n: int, excess: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Covariances from the variances of dimensions and of their sums, rounded once."""
    own = np.diag(sums)
    upper = np.triu(sums, 1)
    products = np.triu(upper - own[:, None] - own[None, :], 1) // 2
    products = products + products.T + np.diag(own)
    return ((n * products - np.outer(excess, excess)) / n ** 2).astype(float)


def fit(different: DataFrame, components: int) -> dict[int, Model]:
    """A model for each length of vectors."""
    def sums(_: int, x: np.ndarray) -> np.ndarray:
        return np.stack([exact(x).sum(axis=0), np.full(x.shape[1], len(x))])

    first = {size: (int(of[1][0]), of[0]) for size, of in totals(different, sums).items()}
    centres = {size: np.array([int(2 * s + n) // (2 * n) for s in total], object)
               for size, (n, total) in first.items()}
    spread = totals(different, lambda size, x: squares(centred(x, centres[size])))
    models = {}
    for size, (n, total) in first.items():
        excess = total - n * centres[size]
        matrix = covariance(n, excess, spread[size])
        values, vectors = np.linalg.eigh(matrix)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        values = np.where(values > NO_VARIANCE * max(values[0], 0), values, 0.0)
        trace = np.trace(matrix)
        models[size] = Model(n, centres[size], excess, vectors, values, values / trace if trace else values)
    return models


def centred(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    wide = max(abs(int(x.max())), abs(int(x.min())), *map(abs, centre.tolist())) >= 1 << 62
    return exact(x.astype(object) - centre if wide else x - centre.astype(np.int64))


def products(y: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``y @ by`` in whole numbers of any size."""
    if y.dtype != object and int(np.abs(y).max()) * max(map(abs, by)) * len(by) < 1 << 62:
        return (y @ by.astype(np.int64)).astype(object)
    return y.astype(object).dot(by)


def identity_errors(different: DataFrame, models: dict[int, Model]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity at most."""
    def moments(size: int, x: np.ndarray) -> np.ndarray:
        w = models[size].whiten(centred(x, models[size].centre))
        return np.vstack([w.T @ w, w.sum(axis=0)])

    errors = {}
    for size, found in totals(different, moments).items():
        found, model = found.astype(float) / models[size].n, models[size]
        off = found[:-1] - np.outer(found[-1], found[-1]) - np.diag((model.variances > 0).astype(float))
        errors[size] = float(np.abs(off).max())
    return errors


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable vector and component: the number of different vectors ``n``, the
    vector's ``deviation`` (sum of ``(n * x - sum of x) ** 2``; null beyond 38 digits), its
    ``whitened`` value, the component's ``explained`` share and the ``identity_error``."""
    rows = stored(as_whole_numbers(vectors, id_col, vector_col, scale), "whole-vectors")
    different = stored(rows.select("x").distinct(), "different-vectors")
    models = fit(different, components)
    errors = identity_errors(different, models)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, batch, x in _by_length(batches):
            model = models[size]
            y = centred(x, model.centre)
            k = len(model.variances)
            # (n * y - excess) ** 2, summed over dimensions in whole numbers.
            deviation = (model.n ** 2 * (y ** 2).sum(axis=1).astype(object)
                         - 2 * model.n * products(y, model.excess) + (model.excess ** 2).sum())
            yield pd.DataFrame({
                "row_id": np.repeat(batch["row_id"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(x)),
                "n": model.n, "deviation": np.repeat([str(v) for v in deviation], k),
                "whitened": model.whiten(y).ravel(), "explained": np.tile(model.explained, len(x)),
                "identity_error": errors[size]})

    return rows.mapInPandas(apply, WHITENED + ", identity_error double").select(
        F.col("row_id").cast(vectors.schema[id_col].dataType).alias(id_col), "component", "n",
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened", "explained", "identity_error")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return whiten(table(spark, base_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
