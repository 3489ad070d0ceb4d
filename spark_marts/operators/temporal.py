"""Time-based joins: an as-of join with tolerance and a band (range) join.

Both partition by the join key plus a time bucket, so one very active key is
spread over many tasks instead of one.  Neither compares every left row with
every right row of a key.

* :func:`asof_join` unions both sides and carries the latest right row forward
  over a window ordered by time.  Right rows that lie within ``tolerance_ms`` of
  the next bucket are copied into it, so a match across a bucket edge is found
  and the result is exact.
* :func:`band_pairs` returns every pair within a gap range, by an equi-join on
  (key, bucket) with the exact gap as a residual predicate.  It is meant for
  consumers that need the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def _ms(ts: str) -> Column:
    return F.unix_millis(F.col(ts))


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
              right_time: str, right_cols: Sequence[str], tolerance_ms: int,
              *, strict: bool = True, direction: str = "backward",
              precision: str = "micros", how: str = "inner",
              bucket_ms: int = DEFAULT_BUCKET_MS, prefix: str = "r_") -> DataFrame:
    """Match each left row with the nearest right row of the same key in time.

    ``direction='backward'`` takes the latest right row at or before the left
    row; ``'forward'`` the earliest at or after it.  ``strict`` excludes equal
    times.  ``precision='micros'`` compares exact instants for strictness,
    ``'millis'`` compares times floored to milliseconds.  In both, the gap is the
    difference of millisecond-floored times and must be at most
    ``tolerance_ms``.  Rows with a null key or time never match.

    The result has every left column, the requested right columns named
    ``prefix + name``, and ``gap_ms``.  ``how='inner'`` keeps only matched left
    rows; ``how='left'`` keeps all of them with nulls where there is no match.
    """
    if bucket_ms <= tolerance_ms:
        raise ValueError("bucket_ms must exceed tolerance_ms")
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    sign = 1 if direction == "backward" else -1
    by = list(by)
    left_cols = left.columns

    def usable(df: DataFrame, time_col: str) -> Column:
        cond = F.col(time_col).isNotNull()
        for k in by:
            cond = cond & F.col(k).isNotNull()
        return cond

    def order_key(time_col: str) -> Column:
        raw = F.unix_micros(F.col(time_col)) if precision == "micros" else _ms(time_col)
        return raw * F.lit(sign)

    def bucket(m: Column) -> Column:
        return F.floor(m / F.lit(bucket_ms))

    # Under names of their own on both sides, the keys keep a partitioning that the
    # inputs already have, such as buckets, through the union.
    keys = {c: f"_by_{i}" for i, c in enumerate(by)}

    # Left side: its own row, no carried payload.
    lm = _ms(left_time) * F.lit(sign)
    lrows = (left.where(usable(left, left_time))
             .select(*[F.col(c).alias(k) for c, k in keys.items()],
                     F.struct(*[F.col(c) for c in left_cols if c not in keys]).alias("_l"),
                     F.lit(None).cast(
                         _payload_type(right, right_cols, right_time)).alias("_r"),
                     order_key(left_time).alias("_k"),
                     lm.alias("_m"),
                     bucket(lm).alias("_b"),
                     F.lit(0 if strict else 1).alias("_side")))

    # Right side: each row in its own bucket, and again in the next bucket when
    # it is close enough to that bucket's start to match a row there.
    rm = _ms(right_time) * F.lit(sign)
    rbase = right.where(usable(right, right_time)).select(
        *[F.col(c).alias(k) for c, k in keys.items()],
        F.struct(*[F.col(c) for c in dict.fromkeys([*right_cols, right_time])]).alias("_r"),
        order_key(right_time).alias("_k"),
        rm.alias("_m"))
    carry = F.when((bucket(F.col("_m")) + 1) * F.lit(bucket_ms) - F.col("_m") <= F.lit(tolerance_ms),
                   F.array(bucket(F.col("_m")), bucket(F.col("_m")) + 1)
                   ).otherwise(F.array(bucket(F.col("_m"))))
    rrows = (rbase.select("*", F.explode(carry).alias("_b"))
             .select(*keys.values(), F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
                     "_r", "_k", "_m", "_b", F.lit(1 if strict else 0).alias("_side")))

    # The payload is the last ordering key, so right rows tied in time are
    # always carried in the same order and reruns pick the same match.
    w = (Window.partitionBy(*keys.values(), "_b").orderBy("_k", "_side", "_r")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last("_r", ignorenulls=True).over(w)
    scanned = (lrows.unionByName(rrows)
               .withColumn("_match", carried)
               .where(F.col("_l").isNotNull()))
    matched_m = _ms_from_struct("_match", right_time) * F.lit(sign)
    gap = F.col("_m") - matched_m
    within = F.col("_match").isNotNull() & (gap <= F.lit(tolerance_ms))
    if strict and precision == "millis":
        within = within & (gap > 0)
    scanned = scanned.withColumn("_within", within)
    out = scanned.select(
        *[F.col(keys.get(c, f"_l.{c}")).alias(c) for c in left_cols],
        *[F.when(F.col("_within"), F.col(f"_match.{c}")).alias(prefix + c) for c in right_cols],
        F.when(F.col("_within"), gap).alias("gap_ms"),
        F.col("_within"))
    if how == "inner":
        return out.where("_within").drop("_within")
    if how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    unmatched = left.where(~usable(left, left_time))
    rest = unmatched.select(*[F.col(c) for c in left_cols],
                            *[F.lit(None).cast(right.schema[c].dataType).alias(prefix + c)
                              for c in right_cols],
                            F.lit(None).cast("long").alias("gap_ms"))
    return out.drop("_within").unionByName(rest)


def _payload_type(right: DataFrame, right_cols: Sequence[str], right_time: str):
    cols = list(dict.fromkeys([*right_cols, right_time]))
    return right.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema["s"].dataType


def _ms_from_struct(struct_col: str, field: str) -> Column:
    return F.unix_millis(F.col(f"{struct_col}.{field}"))


def band_flags(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
               right_time: str, max_gap_ms: int, left_cols: Sequence[str] = (),
               right_cols: Sequence[str] = (), bucket_ms: int = DEFAULT_BUCKET_MS
               ) -> DataFrame:
    """Flag rows of both sides that take part in at least one pair, without pairs.

    A pair is a left and a right row of the same key with
    ``0 < left_ms - right_ms <= max_gap_ms`` (times floored to milliseconds).
    One window pass over (key, bucket) partitions carries the latest right time
    forward to each left row and the earliest left time back to each right row.
    Rows within ``max_gap_ms`` of a bucket edge are copied into the neighbouring
    bucket only as carriers and are never returned themselves.

    Returns the usable rows of both sides: ``by``, ``side`` ('left' or 'right'),
    ``paired``, and the requested columns of each side (null on the other side).
    """
    if bucket_ms <= max_gap_ms:
        raise ValueError("bucket_ms must exceed max_gap_ms")
    by = list(by)
    lcols = list(dict.fromkeys([*left_cols]))
    rcols = list(dict.fromkeys([*right_cols]))

    def usable(df: DataFrame, t: str) -> DataFrame:
        out = df.where(F.col(t).isNotNull())
        for k in by:
            out = out.where(F.col(k).isNotNull())
        return out

    def shaped(df: DataFrame, t: str, side: int, own: list[str], other: list[str],
               other_df: DataFrame) -> DataFrame:
        m = _ms(t)
        b = F.floor(m / F.lit(bucket_ms))
        if side == 0:
            # Left rows near a bucket's start also serve the previous bucket.
            extra = F.when(m - b * F.lit(bucket_ms) < F.lit(max_gap_ms), b - 1)
        else:
            # Right rows near a bucket's end also serve the next bucket.
            extra = F.when((b + 1) * F.lit(bucket_ms) - m <= F.lit(max_gap_ms), b + 1)
        homes = F.filter(F.array(F.struct(b.alias("b"), F.lit(False).alias("copy")),
                                 F.struct(extra.alias("b"), F.lit(True).alias("copy"))),
                         lambda h: h["b"].isNotNull())
        return (usable(df, t)
                .select(*by, *[F.col(c).alias(f"_o_{c}") for c in own],
                        *[F.lit(None).cast(other_df.schema[c].dataType).alias(f"_x_{c}")
                          for c in other],
                        m.alias("_m"), F.lit(side).alias("_side"),
                        F.explode(homes).alias("_home"))
                .select(*by, *[F.col(f"_o_{c}").alias(("l_" if side == 0 else "r_") + c)
                               for c in own],
                        *[F.col(f"_x_{c}").alias(("r_" if side == 0 else "l_") + c)
                          for c in other],
                        "_m", "_side", F.col("_home.b").alias("_b"),
                        F.col("_home.copy").alias("_copy")))

    rows = shaped(left, left_time, 0, lcols, rcols, right).unionByName(
        shaped(right, right_time, 1, rcols, lcols, left))
    order = Window.partitionBy(*by, "_b").orderBy("_m", "_side")
    back = F.last(F.when(F.col("_side") == 1, F.col("_m")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # From the latest row back, so that this frame too grows by one row at a time.
    backwards = Window.partitionBy(*by, "_b").orderBy(F.desc("_m"), F.desc("_side"))
    ahead = F.last(F.when(F.col("_side") == 0, F.col("_m")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    paired = F.when(F.col("_side") == 0, F.col("_m") - back <= F.lit(max_gap_ms)).otherwise(
        ahead - F.col("_m") <= F.lit(max_gap_ms))
    return (rows.withColumn("paired", F.coalesce(paired, F.lit(False)))
            .where(~F.col("_copy"))
            .select(*by, F.when(F.col("_side") == 0, "left").otherwise("right").alias("side"),
                    "paired", *[f"l_{c}" for c in lcols], *[f"r_{c}" for c in rcols]))


def band_pairs(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
               right_time: str, max_gap_ms: int, min_gap_ms: int = 0,
               left_cols: Sequence[str] = (), right_cols: Sequence[str] = (),
               bucket_ms: int | None = None) -> DataFrame:
    """Every (left, right) pair of a key with ``min_gap_ms < gap <= max_gap_ms``.

    The gap is left time minus right time, each floored to milliseconds.  Each
    left row is sent to the few buckets its range overlaps and each right row
    sits in exactly one bucket, so no pair is produced twice.  Rows with a null
    key or time never pair.  Columns: ``by``, ``l_*``, ``r_*`` and ``gap_ms``.
    """
    if max_gap_ms <= min_gap_ms:
        raise ValueError("max_gap_ms must exceed min_gap_ms")
    width = bucket_ms or max(max_gap_ms, 1)
    by = list(by)
    lsel = [F.col(c).alias(f"l_{c}") for c in dict.fromkeys([*left_cols, left_time])]
    rsel = [F.col(c).alias(f"r_{c}") for c in dict.fromkeys([*right_cols, right_time])]

    def not_null(df: DataFrame, t: str) -> DataFrame:
        out = df.where(F.col(t).isNotNull())
        for k in by:
            out = out.where(F.col(k).isNotNull())
        return out

    lm = _ms(left_time)
    lo = F.floor((lm - F.lit(max_gap_ms)) / F.lit(width))
    hi = F.floor((lm - F.lit(min_gap_ms) - F.lit(1)) / F.lit(width))
    lrows = (not_null(left, left_time)
             .select(*by, *lsel, lm.alias("_lm"),
                     F.explode(F.sequence(lo, hi)).alias("_b")))
    rm = _ms(right_time)
    rrows = (not_null(right, right_time)
             .select(*by, *rsel, rm.alias("_rm"), F.floor(rm / F.lit(width)).alias("_b")))
    gap = F.col("_lm") - F.col("_rm")
    return (lrows.join(rrows, [*by, "_b"], "inner")
            .where((gap > F.lit(min_gap_ms)) & (gap <= F.lit(max_gap_ms)))
            .withColumn("gap_ms", gap)
            .drop("_b", "_lm", "_rm"))
