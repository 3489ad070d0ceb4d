"""Pick-one-row-per-key operators.

They are written as grouped aggregates (``min_by`` / ``max_by`` over a struct)
rather than as ranking windows.  An aggregate has a partial phase before the
shuffle, so a key that owns a large share of the rows is reduced on the map
side instead of landing whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _pick(df: DataFrame, keys: Sequence[str], values: Sequence[str], ordering: Column,
          largest: bool) -> DataFrame:
    values = [c for c in values if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    agg = F.max_by(payload, ordering) if largest else F.min_by(payload, ordering)
    return (df.groupBy(*keys).agg(agg.alias("_picked"))
              .select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in values]))


def _tiebreak(cols: Sequence[str], keys: Sequence[str]) -> list[Column]:
    """The picked values themselves, as a last ordering key: ties between different
    rows are then broken the same way on every run and every task retry."""
    return [F.col(c) for c in cols if c not in keys]


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: str,
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    Null orders sort last, so a key whose orders are all null still gets the
    values of one of its rows.  Ties between different rows go to the smallest
    values, the same on every run.  Null keys form one group, as in ``GROUP BY``.
    """
    keys = _names(keys)
    o = F.col(order)
    cols = list(dict.fromkeys([*values, order]))
    return _pick(df, keys, cols, F.struct(o.isNull(), o, *_tiebreak(cols, keys)), largest=False)


def last_per_key(df: DataFrame, keys: Sequence[str] | str, order: str,
                 values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order``, nulls last."""
    keys = _names(keys)
    o = F.col(order)
    cols = list(dict.fromkeys([*values, order]))
    return _pick(df, keys, cols, F.struct(o.isNotNull(), o, *_tiebreak(cols, keys)),
                 largest=True)


def first_and_last_per_key(df: DataFrame, keys: Sequence[str] | str, order: str,
                           values: Sequence[str], first_prefix: str = "first_",
                           last_prefix: str = "last_") -> DataFrame:
    """Both picks of :func:`first_per_key` and :func:`last_per_key` in one aggregation.

    One shuffle instead of two.  Output columns are the keys, then
    ``first_prefix + c`` and ``last_prefix + c`` for every value and the order.
    """
    keys = _names(keys)
    o = F.col(order)
    cols = [c for c in dict.fromkeys([*values, order]) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    tie = _tiebreak(cols, keys)
    first = F.min_by(payload, F.struct(o.isNull(), o, *tie)).alias("_first")
    last = F.max_by(payload, F.struct(o.isNotNull(), o, *tie)).alias("_last")
    return df.groupBy(*keys).agg(first, last).select(
        *keys, *[F.col(f"_first.{c}").alias(first_prefix + c) for c in cols],
        *[F.col(f"_last.{c}").alias(last_prefix + c) for c in cols])


def dedup_by_priority(df: DataFrame, keys: Sequence[str], priority: Sequence[Column],
                      values: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``priority`` (ascending).

    ``priority`` is a list of expressions compared left to right; build nulls-
    last behaviour into them (for example ``col.isNull()`` before ``col``).
    """
    cols = [c for c in values if c not in keys]
    return _pick(df, list(keys), cols, F.struct(*priority), largest=False)


def rows_at_min(df: DataFrame, keys: Sequence[str] | str, order: str) -> DataFrame:
    """Every row whose ``order`` equals its key's smallest non-null ``order``.

    Ties and exact repeats are all kept.  Rows with a null key or order are never
    returned.  The minimum is a partial aggregate joined back on (key, order), so
    no key is ever gathered into one task.
    """
    keys = _names(keys)
    valid = df.where(F.col(order).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    minima = valid.groupBy(*keys).agg(F.min(order).alias(order))
    return valid.join(minima, [*keys, order], "left_semi")
