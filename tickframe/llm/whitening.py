"""Whitening: embeddings as uncorrelated components of equal spread.

The covariance of all distinct vectors is summed up by Spark. Its
eigenvectors are first computed in single precision, then refined by the
iteration of Ogita and Aishima, which needs only matrix products, in the
highest precision the machine has. Where eigenvalues lie too close together
for single precision to tell their vectors apart, a small eigenproblem over
just these vectors does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import materialise
from tickframe.llm.vectors import fixed_point, is_finite

#: Larger entries, after scaling, count as this, so that the sums of a batch of rows fit 64 bits.
LARGEST = 2**40


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, of a symmetric matrix."""
    size = float(np.abs(matrix).max(initial=0.0)) or 1.0
    a = matrix.astype(np.longdouble) / size
    unit = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    values = np.zeros(len(a), np.longdouble)
    for _ in range(rounds):
        skew = unit - x.T @ x
        image = x.T @ a @ x
        # Rounding that differs between the halves would, over a narrow gap, tilt the vectors towards each other.
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        x, values, skew, image = x[:, order], values[order], skew[np.ix_(order, order)], image[np.ix_(order, order)]
        # Closer eigenvalues than this can't be told apart yet.
        blur = 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        change = np.where(apart, (image + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ change
        if np.abs(change).max(initial=0) < 8 * np.finfo(np.longdouble).eps:
            break
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(np.abs(np.diff(values)) > blur) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                # Without their common part, the values of the cluster differ clearly.
                inner = own.T @ (a @ own - values[cluster].mean() * own)
                x[:, cluster] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
    return (values * size).astype(float), (x / np.sqrt((x * x).sum(axis=0))).astype(float)


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with entry sums ``sums``: ``axes`` has a unit eigenvector in each column."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums).astype(float) / self.n @ self.axes / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``n`` times each row from the sums; None beyond 64 bits."""
        reach = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if reach * reach * x.shape[1] >= 2**63:
            x = x.astype(object)
        return [int(d) if d < 2**63 else None for d in ((self.n * x - self.sums.astype(x.dtype)) ** 2).sum(axis=1)]


def _by_length(rows: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, positions, vectors)`` for each length of vector."""
    lengths = rows.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, np.stack(rows.to_numpy()[at])


def _sums(fit: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum of each entry, by length of vector."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, at, x in _by_length(batch["x"]):
                yield pd.DataFrame({"length": length, "place": range(length), "n": len(at), "total": x.sum(axis=0)})

    rows = fit.mapInPandas(add, "length int, place int, n long, total long").groupBy("length", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("length", "place").collect()
    lengths = sorted({r["length"] for r in rows})
    return {length: (next(r["n"] for r in rows if r["length"] == length), np.array([int(r["total"]) for r in rows if r["length"] == length]))
            for length in lengths}


def _covariances(fit: DataFrame, centred: dict[int, object]) -> dict[int, np.ndarray]:
    """Mean product of every two columns that ``centred`` makes of the vectors of a length.

    A task adds up its own vectors; each line of the matrix is then summed in a place of its own.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in _by_length(batch["x"]):
                if length in centred:
                    y = centred[length](x)
                    products[length] = products.get(length, 0) + y.T @ y
        for length, p in products.items():
            yield pd.DataFrame({"task": TaskContext.get().partitionId(), "length": length, "line": range(len(p)), "products": list(p)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.stack(group.sort_values("task")["products"].to_numpy()).sum(axis=0)
        return pd.DataFrame({"length": group["length"].iloc[:1], "line": group["line"].iloc[:1], "products": [total]})

    parts = fit.mapInPandas(multiply, "task int, length int, line int, products array<double>")
    rows = parts.groupBy("length", "line").applyInPandas(add, "length int, line int, products array<double>").orderBy("length", "line").collect()
    return {length: np.array([r["products"] for r in rows if r["length"] == length]) for length in centred}


def fit_whitening(vectors: DataFrame, components: int, column: str = "x") -> dict[int, Whitening]:
    """A whitening for each length of vector in ``column`` (whole numbers), from its distinct vectors.

    Directions in which the vectors do not vary are left out. Only sums and
    one matrix for each length of vector reach Spark's driver.
    """
    fit = materialise(vectors.select(F.col(column).alias("x")).distinct(), "distinct-vectors")
    found = {}
    sums = {length: s for length, s in _sums(fit).items() if length}
    around_mean = {length: lambda x, n=n, s=s: (n * x - s).astype(float) / n for length, (n, s) in sums.items()}
    for length, products in _covariances(fit, around_mean).items():
        n, total = sums[length]
        values, axes = refined_eigenvectors(products / n)
        kept = np.flatnonzero(values > length * 1e-14 * max(values[0], 0))[:components]
        found[length] = Whitening(n, total, axes[:, kept], values[kept], values[kept] / np.trace(products / n))
    checked = _covariances(fit, {length: w.project for length, w in found.items() if len(w.values)})
    for length, products in checked.items():
        found[length].identity_error = float(np.abs(products / found[length].n - np.eye(len(products))).max())
    return found


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The leading whitened components of every embedding, one row each.

    Columns: the id, ``component`` (from 1), ``n`` (vectors fitted on),
    ``deviation`` (squared distance from the mean, times n squared, in units
    of 1/``scale``; null beyond 64 bits), ``whitened``, ``explained`` (share
    of all variance) and ``identity_error`` (how far the covariance of the
    components is from the identity). Entries are rounded down to units of
    1/``scale``. Repeated vectors count once in the fit, and every row gets its
    components. Vectors that are null or hold null or non-finite entries are
    dropped. Vectors of different lengths are whitened apart. There are fewer
    components where the vectors vary in fewer directions, so none if all are equal.
    """
    rows = embeddings.where(is_finite(F.col(vector_column))).select(F.col(id_column).alias("id"), fixed_point(F.col(vector_column), scale, LARGEST).alias("x"))
    models = fit_whitening(rows, components)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, at, x in _by_length(batch["x"]):
                model = models.get(length)
                if model is None:
                    continue
                whitened, ids, deviations = model.project(x), batch["id"].iloc[at], pd.array(model.deviations(x), "Int64")
                for k in range(whitened.shape[1]):
                    yield pd.DataFrame({"id": ids, "component": k + 1, "n": model.n, "deviation": deviations, "whitened": whitened[:, k],
                                        "explained": model.explained[k], "identity_error": model.identity_error})

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInPandas(apply, schema).withColumnRenamed("id", id_column)
