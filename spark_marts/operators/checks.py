"""Data-quality assertions.  Each returns the violating rows; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def not_null(df: DataFrame, cols: Sequence[str] | str) -> DataFrame:
    """Rows where any of ``cols`` is null."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.where(any_null(cols))


def null_counts(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(label, column, null_rows) for every column, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column, null_rows)").select(
        F.lit(label).alias("feed"), "column", "null_rows")


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` held by two or more rows, with their row count ``n``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
              .where(F.col("count") > 1).withColumnRenamed("count", "n"))


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``values`` (exact match), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(col).count().withColumnRenamed("count", "n"))


def negative_condition(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) < 0)
    return cond


def non_negative(df: DataFrame, cols: Sequence[str] = ("spend", "impressions", "clicks")
                 ) -> DataFrame:
    """Rows where any of ``cols`` is negative; a null alone does not offend."""
    return df.where(F.coalesce(negative_condition(cols), F.lit(False)))


def not_exceeding(df: DataFrame, col: str, limit: str) -> DataFrame:
    """Rows where ``col > limit``; rows with a null in either never offend."""
    return df.where(F.col(col) > F.col(limit))


def duplicate_grain(df: DataFrame, keys: Sequence[str], fill: dict[str, str] | None = None
                    ) -> DataFrame:
    """Grains held by more than one row, with ``record_count``.

    ``fill`` replaces nulls of some key columns by a sentinel before grouping;
    other null keys form their own group.
    """
    fill = fill or {}
    cols = [F.coalesce(F.col(k), F.lit(fill[k])).alias(k) if k in fill else F.col(k)
            for k in keys]
    return (df.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count"))
              .where(F.col("record_count") > 1))
