"""Whiten vectors: turn them to uncorrelated components of equal variance.

Equal vectors are grouped first. The covariance is taken over the distinct ones, weighted by how
often each occurs or by one; each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

#: A component with less than this share of the largest variance has none to speak of.
NO_VARIANCE = 1e-12


def is_whole(vector: str) -> Column:
    """Whether a vector is there, with entries that are neither null nor infinite nor NaN."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def rows_of(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix; they must have one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class Moments:
    """Number (or weight) of vectors, their sum in each dimension, and their covariance (divisor ``n``)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean; for whole numbers the subtraction is exact."""
        return _centred(vectors, self.n, self.sums)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * vectors - sums) / n


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """Moments of the vectors in ``column``, each counted ``weight`` times; None without rows.

    Vectors are centred before they are multiplied, so a large common offset costs no digits.
    Each task sends one sum for each dimension, or for each pair of them.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                weight, x = batch.column("weight").to_numpy(), rows_of(batch.column(column))
                n, sums = n + int(weight.sum()), (0 if sums is None else sums) + weight @ x
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums])], ["n", "sums"])

    rows = vectors.select("weight", column)
    parts = materialize(rows.mapInArrow(add, f"n long, sums array<{kind}>"))
    sums = [r[1] for r in parts.select(F.posexplode("sums").alias("i", "x")).groupBy("i").agg(F.sum("x")).orderBy("i").collect()]
    if not sums:
        return None
    n, sums = parts.agg(F.sum("n")).first()[0], np.array(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                x = _centred(rows_of(batch.column(column)), n, sums)
                products += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], ["at", "x"])

    cells = rows.mapInArrow(multiply, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return Moments(n, sums, np.array([c.x for c in cells]).reshape(len(sums), len(sums)) / n)


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the moments, the components by falling variance, and how well they whiten.

    ``identity_error`` is the largest absolute entry of the whitened vectors' covariance minus
    the identity, over components that have variance.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        trace = np.trace(self.moments.covariance)
        return self.variances / trace if trace > 0 else np.zeros(len(self.variances))


def whiten(vectors: DataFrame, key: str, column: str, n_components: int | None = None, weigh_copies: bool = False) -> tuple[DataFrame, Whitening | None]:
    """Whiten the vectors in ``column`` by the covariance of the distinct ones among them.

    Returns a table of ``key``, ``column`` and ``whitened`` (an array of up to ``n_components``
    values, by falling variance of the component), and the fit. ``weigh_copies`` counts a
    vector as often as it occurs; otherwise once. Rows whose vector is null or has null or
    non-finite entries are left out. Components without variance are zero for every row.
    Without rows the table is empty and the fit is None.
    """
    rows = materialize(vectors.where(is_whole(column)).select(key, column))
    distinct = materialize(rows.groupBy(column).agg((F.count(F.lit(1)) if weigh_copies else F.first(F.lit(1).cast("long"))).alias("weight")))
    found = moments(distinct, column)
    if found is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    variances, components = np.linalg.eigh(found.covariance)
    variances, components = np.maximum(variances[::-1], 0)[:n_components], components[:, ::-1][:, :n_components]
    varies = variances > NO_VARIANCE * max(variances[0], np.finfo(float).tiny)
    scaled = components * np.where(varies, 1 / np.sqrt(np.where(varies, variances, 1)), 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whitened = pa.array(list(found.centred(rows_of(batch.column(column))) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [column, "weight", "whitened"])

    kind = distinct.schema[column].dataType.simpleString()
    once = materialize(distinct.mapInArrow(project, f"`{column}` {kind}, weight long, whitened array<double>"))
    error = np.abs(moments(once, "whitened").covariance - np.eye(len(variances)))[np.ix_(varies, varies)].max(initial=0)
    return rows.join(once.drop("weight"), column).select(key, column, "whitened"), Whitening(found, variances, components, float(error))
