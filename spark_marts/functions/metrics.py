"""Cost and click-through metrics as Column expressions.

Two conventions exist.  Row-level mart metrics are 0 when the denominator is
null or not positive.  Report metrics ("blended") are ratios of sums that are
null when the denominator is 0 or null and are rounded to two decimals.  All
ratios are computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dbl(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def ratio_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` in double, or 0.0 when ``den`` is null or not positive."""
    return F.when(_col(den) > 0, _dbl(num) / _dbl(den)).otherwise(F.lit(0.0))


def cpm(spend: ColumnOrName = "spend", impressions: ColumnOrName = "impressions",
        per: int = 1) -> Column:
    """Cost per impression, or per ``per`` impressions (1000 for the usual CPM)."""
    base = F.when(_col(impressions) > 0, _dbl(spend) / _dbl(impressions))
    scaled = base * F.lit(float(per)) if per != 1 else base
    return F.when(_col(impressions) > 0, scaled).otherwise(F.lit(0.0))


def cpc(spend: ColumnOrName = "spend", clicks: ColumnOrName = "clicks") -> Column:
    """Cost per click, or 0.0 without positive clicks."""
    return ratio_or_zero(spend, clicks)


def ctr(clicks: ColumnOrName = "clicks", impressions: ColumnOrName = "impressions") -> Column:
    """Click-through rate in percent: clicks / impressions, then times 100."""
    return F.when(_col(impressions) > 0,
                  _dbl(clicks) / _dbl(impressions) * F.lit(100.0)).otherwise(F.lit(0.0))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` in double, null when ``den`` is 0 or null."""
    return F.when(_col(den) != 0, _dbl(num) / _dbl(den))


def round_half_away(x: ColumnOrName, digits: int = 2) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    The value is scaled before rounding so that a double such as 1.005, whose
    binary value is just below the half, rounds the way a scaled integer
    rounding does rather than by its shortest decimal spelling.
    """
    scale = float(10 ** digits)
    return F.round(_dbl(x) * F.lit(scale), 0) / F.lit(scale)


def blended_cpc(spend: ColumnOrName = "spend", clicks: ColumnOrName = "clicks",
                digits: int | None = 2) -> Column:
    """round(sum(spend) / sum(clicks), 2); null when the click sum is 0 or null."""
    value = safe_ratio(F.sum(_col(spend)), F.sum(_col(clicks)))
    return value if digits is None else round_half_away(value, digits)


def blended_ctr(clicks: ColumnOrName = "clicks", impressions: ColumnOrName = "impressions",
                digits: int | None = 2) -> Column:
    """round(100 * sum(clicks) / sum(impressions), 2); null on a 0 or null sum."""
    value = safe_ratio(F.sum(_col(clicks)) * F.lit(100.0), F.sum(_col(impressions)))
    return value if digits is None else round_half_away(value, digits)


def period_kpis(spend: str = "spend", impressions: str = "impressions",
                clicks: str = "clicks", cpm_per: int = 1) -> list[Column]:
    """cpm, cpc and ctr recomputed from already-summed columns (mart convention)."""
    return [cpm(spend, impressions, cpm_per).alias("cpm"),
            cpc(spend, clicks).alias("cpc"),
            ctr(clicks, impressions).alias("ctr")]
