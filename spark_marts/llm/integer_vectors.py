"""Vectors as whole numbers, so that sums and products of them are exact and the same in every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of a component between 0 and 1.
SCALE = 256
#: Components of this size or more would not leave room for exact products.
LARGEST = 2 ** 22


def integer_vectors(rows: DataFrame, *others: str, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, vector, then ``others``) with each component c as floor(scale * c).

    Left out are null vectors, those with a null, non-finite or oversized
    component (from 2**22 on after scaling), and those of another length than
    most.  Rows without vec_id stay.
    """
    usable = F.forall("raw", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / scale))
    whole = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), *others,
                         F.col(column).cast("array<double>").alias("raw"))
             .where("raw IS NOT NULL AND size(raw) > 0").where(usable)
             .select("vec_id", F.transform("raw", lambda c: F.floor(c * F.lit(float(scale)))).alias("vector"), *others))
    common = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (common["n"] if common else 0))


def int_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Column of equally long vectors as an integer matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(whole), -1)


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Matrix product of integer matrices: by floating point where that is exact, else by integers."""
    if not rows.size or not others.size:
        return rows @ others
    if float(np.abs(rows).max()) * float(np.abs(others).max()) * rows.shape[1] < 2 ** 53:
        return (rows.astype(float) @ others.astype(float)).astype(np.int64)
    return rows @ others
