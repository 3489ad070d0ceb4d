"""Whitening of embeddings: project on the main directions and scale each to unit variance.

Sums and products over all distinct vectors are exact whole numbers that Spark
adds up.  The directions start from a quick single-precision solution and are
refined by matrix products in extended precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import materialize, read_table
from spark_marts.llm.integer_vectors import exact_products, int_matrix, integer_vectors

#: Directions that are returned.
COMPONENTS = 4
#: Rows whose products are added before they are handed on.
BLOCK_ROWS = 4096
#: Refinements at most; each squares the error, so a few are enough.
REFINEMENTS = 12
#: Directions with less than this share of the whole variance count as having none.
NO_VARIANCE = 1e-12
_LONG = 2 ** 63


@dataclass(frozen=True)
class Whitening:
    """Count, sums and main directions of a list of distinct vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors, a column per direction."""
        centred = vectors - (self.sums // self.count) - (self.sums % self.count) / self.count
        return centred @ self.directions / np.sqrt(self.values)


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and -vectors of a symmetric matrix to its own precision, from approximate vectors.

    Each step corrects all vectors by matrix products alone.  Where eigenvalues
    lie too close for that, the matrix is first solved on the space that their
    vectors span.
    """
    x = vectors.astype(matrix.dtype)
    unit = np.eye(len(matrix), dtype=matrix.dtype)
    precision = np.finfo(matrix.dtype).eps * len(matrix)
    for _ in range(REFINEMENTS):
        x, values, close = _solve_clusters(matrix, x)
        loss = unit - x.T @ x
        inner = x.T @ matrix @ x
        inner, loss = (inner + inner.T) / 2, (loss + loss.T) / 2  # or small gaps blow up what rounding left
        gaps = values[None] - values[:, None]
        correction = np.where(close, loss / 2, (inner + values * loss) / np.where(close, 1, gaps))
        x = x + x @ correction
        if np.abs(correction).max() < precision:
            break
    for _ in range(2):
        x = x + x @ (unit - x.T @ x) / 2
    values = np.diag(x.T @ matrix @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _solve_clusters(matrix: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn vectors of nearly equal eigenvalues within their span; also tell which pairs stay too close."""
    inner = x.T @ matrix @ x
    loss = np.eye(len(x), dtype=x.dtype) - x.T @ x
    values = np.diag(inner) / (1 - np.diag(loss))
    order = np.argsort(-values, kind="stable")
    x, values, inner = x[:, order], values[order], inner[np.ix_(order, order)]
    rest = inner - np.diag(np.diag(inner))
    noise = np.finfo(x.dtype).eps * len(x) * np.abs(values).max()
    limit = 2 * (np.linalg.norm(rest.astype(float)) + np.abs(values).max() * np.linalg.norm(loss.astype(float))) + noise
    cuts = np.flatnonzero(values[:-1] - values[1:] > limit) + 1
    group = np.zeros(len(values), int)
    for number, members in enumerate(np.split(np.arange(len(values)), cuts)):
        group[members] = number
        if len(members) < 2:
            continue
        # Without its mean eigenvalue the small matrix keeps the digits that tell its values apart.
        span = x[:, members]
        middle = values[members].mean()
        small = span.T @ (matrix @ span) - middle * (span.T @ span)
        size = np.abs(small).max()
        if size > noise:
            x[:, members] = span @ np.linalg.eigh(((small + small.T) / (2 * size)).astype(float))[1]
    values = np.diag(x.T @ matrix @ x) / np.diag(x.T @ x)
    close = (group[:, None] == group[None]) & (np.abs(values[None] - values[:, None]) <= limit * 1e-3 + noise)
    np.fill_diagonal(close, True)
    return x, values, close


def _products(batches: Iterable[pa.RecordBatch], middle: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of centred components over each block of rows, for each pair of dimensions."""
    upper = np.triu_indices(len(middle))
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            centred = int_matrix(batch.slice(start, BLOCK_ROWS)["vector"]) - middle
            yield pa.RecordBatch.from_arrays(
                [pa.array((upper[0] * len(middle) + upper[1]).astype(np.int32)),
                 pa.array(exact_products(centred.T, centred)[upper])], names=["pair", "total"])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the main directions of integer vectors, all given once; none for an empty table.

    Only one sum per dimension and one per pair of dimensions reach the driver.
    """
    sums = (distinct.select(F.posexplode("vector").alias("d", "x")).groupBy("d")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("d").collect())
    if not sums:
        return None
    count, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    middle = np.array([round(t / count) for t in totals], np.int64)
    pairs = (distinct.mapInArrow(lambda batches: _products(batches, middle), "pair int, total long")
             .groupBy("pair").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    size = len(totals)
    matrix = np.zeros((size, size), np.longdouble)
    for row in pairs:
        i, j = divmod(row["pair"], size)
        # Exact until this division: the centre was rounded, so its remainder goes off again.
        left, right = totals[i] - count * int(middle[i]), totals[j] - count * int(middle[j])
        matrix[i, j] = matrix[j, i] = _quotient(count * int(row["total"]) - left * right, count * count)
    trace = np.trace(matrix)
    start = np.linalg.eigh((matrix / (trace or 1)).astype(np.float32))[1]
    values, vectors = refine_eigenvectors(matrix, start)
    used = np.flatnonzero(values > NO_VARIANCE * trace)[:components]
    return Whitening(count, np.array(totals, object).astype(np.int64), values[used].astype(float),
                     vectors[:, used].astype(float), float(trace))


def _quotient(top: int, bottom: int) -> np.longdouble:
    """Quotient of whole numbers of any size in extended precision."""
    whole, rest = divmod(top, bottom)
    return np.longdouble(whole) + np.longdouble(str(Decimal(rest) / Decimal(bottom)))


def _coordinate_sums(batches: Iterable[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    """Sums of whitened coordinates and of their products over each block."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            points = fitted.project(int_matrix(batch.slice(start, BLOCK_ROWS)["vector"]))
            table = np.concatenate([points.sum(0)[None], points.T @ points])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(table.size, dtype=np.int32)), pa.array(table.ravel())],
                                             names=["cell", "total"])


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    cells = (distinct.mapInArrow(lambda batches: _coordinate_sums(batches, fitted), "cell int, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect())
    table = np.array([r["total"] for r in cells]).reshape(-1, len(fitted.values)) / fitted.count
    return float(np.abs(table[1:] - np.outer(table[0], table[0]) - np.eye(len(fitted.values))).max())


def _whitened(batches: Iterable[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    width = len(fitted.values)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = int_matrix(part["vector"])
            apart = fitted.count * vectors - fitted.sums
            size = ((fitted.count * vectors.astype(float) - fitted.sums) ** 2).sum(1)
            deviation = pa.array((apart * apart).sum(1), mask=size > 0.999 * _LONG)
            rows = np.repeat(np.arange(len(vectors)), width)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(vectors))),
                 deviation.take(pa.array(rows)), pa.array(fitted.project(vectors).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])


def whiten(rows: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Whiten vectors by the distinct ones among them.

    Returns a row per usable row and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact squared distance
    from the mean, times n squared; null where no long holds it), whitened,
    explained (share of the whole variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity at most).

    ``integer_vectors`` says how components are rounded and which rows take no
    part.  Rows that share a vec_id each have their own result.  Directions
    without variance are left out, so vectors that are all equal give no rows.
    """
    vectors = materialize(integer_vectors(rows, column=column), "vectors")
    distinct = materialize(vectors.select("vector").distinct(), "distinct_vectors")
    fitted = fit_whitening(distinct, components)
    if fitted is None or not len(fitted.values):
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                     "whitened double, explained double, identity_error double")
    share = F.element_at(F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]), F.col("component"))
    return (vectors.mapInArrow(lambda batches: _whitened(batches, fitted),
                               "vec_id long, component int, deviation long, whitened double")
            .select("vec_id", "component", F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(identity_error(distinct, fitted)).alias("identity_error")))


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
