"""Grouping, ranking and set operators shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def summarize(df: DataFrame, by: Sequence[str],
              sums: Sequence[str] = ("spend", "impressions", "clicks"),
              prefix: str = "total_", extra: Sequence[Column] = ()) -> DataFrame:
    """Sum additive metrics by ``by``; sums skip nulls and an all-null sum is null."""
    aggs = [F.sum(c).alias(prefix + c) for c in sums]
    return df.groupBy(*by).agg(*aggs, *extra)


def spread(df: DataFrame, keys: Sequence[str], rows_per_task: int = 500_000) -> DataFrame:
    """Deal rows out by ``keys`` to so many tasks that each gets about ``rows_per_task`` at most.

    Meant for several groupings in a row by these keys and others: all of them
    hold rows of the same task in memory at once.
    """
    return df.repartition(max(8, 1 + df.count() // rows_per_task), *keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a single take-ordered step."""
    return df.orderBy(*order).limit(k)


def share_of_total(value: str, by: Sequence[str], digits: int = 2) -> Column:
    """``round(100 * value / sum(value) over by)``; null when the total is 0 or null.

    Use after an aggregation: the window then runs over one row per group.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*by))
    ratio = F.when(total != 0, F.col(value).cast("double") * F.lit(100.0) / total.cast("double"))
    scale = float(10 ** digits)
    return F.round(ratio * F.lit(scale), 0) / F.lit(scale)


def pivot_metrics(df: DataFrame, index: Sequence[str], column: str,
                  values: Mapping[str, str], metrics: Mapping[str, str]) -> DataFrame:
    """Spread metrics of a long table into one column per (value, metric).

    ``values`` maps each pivot value to the prefix of its output columns and
    ``metrics`` maps each metric column to the suffix; the pivot values are
    listed explicitly so no extra pass is needed to discover them.
    """
    cells = []
    for value, prefix in values.items():
        for metric, suffix in metrics.items():
            cells.append(F.max(F.when(F.col(column) == F.lit(value), F.col(metric)))
                         .alias(f"{prefix}{suffix}"))
    return df.groupBy(*index).agg(*cells)


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union of conformed relations, matched by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_labelled(label_col: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Bag union of result sets, each tagged with its label in ``label_col``."""
    tagged = [df.select(F.lit(label).alias(label_col), *df.columns) for label, df in parts.items()]
    return union_feeds(*tagged)


def conform(df: DataFrame, schema: T.StructType, constants: Mapping[str, object] | None = None
            ) -> DataFrame:
    """Project ``df`` onto ``schema``: existing columns cast, constants as literals,
    and every other field a typed null."""
    constants = dict(constants or {})
    cols = []
    for field in schema.fields:
        if field.name in constants:
            cols.append(F.lit(constants[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
