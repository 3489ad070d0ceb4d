"""Pairs of rows whose periods overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 32


def overlapping_pairs(left: DataFrame, right: DataFrame, by: Sequence[str], bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Every pair of a left and a right row with equal ``by`` whose periods share a day.

    Both sides have the dates ``first_day`` and ``last_day``, both included.
    Returns ``by``, the structs ``a`` and ``b`` with the other columns of each
    side, and the shared ``first_day`` and ``last_day``.  Null keys never match.

    Rows meet in the time buckets that their periods touch, so a key with a long
    history is spread over many tasks.  A pair that meets in several is taken
    from the bucket in which its shared period begins.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        number = [F.floor(F.unix_date(c) / bucket_days) for c in ("first_day", "last_day")]
        return df.where("first_day <= last_day").select(
            *by, F.struct(*[c for c in df.columns if c not in by]).alias(name), F.explode(F.sequence(*number)).alias("bucket"))

    shared = (placed(left, "a").join(placed(right, "b"), [*by, "bucket"])
              .withColumn("first_day", F.greatest("a.first_day", "b.first_day"))
              .withColumn("last_day", F.least("a.last_day", "b.last_day")))
    begins = F.floor(F.unix_date("first_day") / bucket_days) == F.col("bucket")
    return shared.where("first_day <= last_day").where(begins).drop("bucket")
