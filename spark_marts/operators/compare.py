"""Row-level comparison of two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(a: DataFrame, b: DataFrame, key: str, cols: Sequence[str],
                a_name: str = "a", b_name: str = "b") -> DataFrame:
    """Per key: row counts on both sides and whether ``cols`` agree, null-safe.

    Each side is reduced to one row per key first (its count and the smallest
    row's values), then the two are full-outer joined on the key.  Null keys are left
    out.  ``same_<col>`` is true only when both sides have the key and agree.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        payload = F.struct(*[F.col(c) for c in cols])
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias(f"{name}_rows"),
                       F.min(payload).alias(f"_{name}")))

    left, right = side(a, a_name), side(b, b_name)
    joined = left.join(right, key, "full_outer")
    both = F.col(f"{a_name}_rows").isNotNull() & F.col(f"{b_name}_rows").isNotNull()
    out = [F.col(key),
           F.coalesce(F.col(f"{a_name}_rows"), F.lit(0)).alias(f"{a_name}_rows"),
           F.coalesce(F.col(f"{b_name}_rows"), F.lit(0)).alias(f"{b_name}_rows")]
    for c in cols:
        same = F.col(f"_{a_name}.{c}").eqNullSafe(F.col(f"_{b_name}.{c}"))
        out.append((both & same).alias(f"same_{c}"))
    return joined.select(*out)
