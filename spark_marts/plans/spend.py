"""Ad spend looked at in three ways: subtotals at every level, unusual days, and estimates per place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.functions import timefn

LEVELS = {"total": [], "network": ["ad_network"], "country": ["ad_network", "country_code"],
          "place": ["ad_network", "country_code", "state_name", "state_type"]}
SUMS = ("spend", "impressions", "clicks")
BASELINE_DAYS, LEAST_DAYS, SPREADS = 28, 7, 8


def spend_subtotals(mart: DataFrame) -> DataFrame:
    """Sums of the mart at four levels, for each month and for the whole time.

    ``level`` is 'total', 'network', 'country' or 'place'.  Columns that a level
    doesn't use are null; so are missing values, which are groups of their own.
    The whole time has no month_start.  Ratios come from the sums.

    The mart is summed by month and place first, so the levels are made of the
    few sums instead of all rows.
    """
    places = LEVELS["place"]
    base = (mart.withColumn("month_start", timefn.month_start("date")).groupBy("month_start", *places)
            .agg(*[F.sum(c).alias(c) for c in SUMS]))
    sets = [[*month, *columns] for columns in LEVELS.values() for month in (["month_start"], [])]
    used = {c: F.grouping(c).alias(f"no_{c}") for c in ("ad_network", "country_code", "state_name")}
    sums = base.groupingSets([[F.col(c) for c in s] for s in sets], "month_start", *places).agg(
        *[F.sum(c).alias(c) for c in SUMS], *used.values())
    level = (F.when(F.col("no_ad_network") == 1, "total").when(F.col("no_country_code") == 1, "network")
             .when(F.col("no_state_name") == 1, "country").otherwise("place"))
    spend, clicks, impressions = F.col("spend").cast("double"), F.col("clicks"), F.col("impressions")
    return sums.select(
        level.alias("level"), "month_start", *places, F.col("spend").cast("decimal(28,2)").alias("spend"),
        "impressions", "clicks", F.when(clicks > 0, spend / clicks).otherwise(0.0).alias("cpc"),
        F.when(impressions > 0, 100.0 * clicks / impressions).otherwise(0.0).alias("ctr"))


def _double_median(values: Column) -> Column:
    """Twice the median of an array of whole numbers, which is whole itself."""
    ordered, size = F.sort_array(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def spend_anomalies(country_report: DataFrame, network2_report: DataFrame, baseline_days: int = BASELINE_DAYS,
                    least_days: int = LEAST_DAYS, spreads: int = SPREADS) -> DataFrame:
    """Days on which a campaign's spend is far from the median of the days before.

    The baseline are the campaign's reported days among the ``baseline_days``
    calendar days before.  A day is returned if there are ``least_days`` of them
    and its spend is more than ``spreads`` times their median deviation away.
    Repeated report rows count, since a double delivery is unusual too.  All
    comparisons are between whole numbers of cents.
    """
    daily = [df.where(f"spend IS NOT NULL AND date IS NOT NULL")
             .groupBy(F.lit(network).alias("ad_network"), F.col(key).alias("campaign_id"), "date")
             .agg(F.sum("spend").alias("spend"))
             for network, key, df in (("ad_network_1", "campaign_id", country_report), ("ad_network_2", "id", network2_report))]
    before = (Window.partitionBy("ad_network", "campaign_id").orderBy(F.unix_date("date"))
              .rangeBetween(-baseline_days, -1))
    cents = (F.col("spend") * 100).cast("long")
    rows = (daily[0].unionByName(daily[1]).withColumn("cents", cents)
            .withColumn("baseline", F.collect_list("cents").over(before)).where(F.size("baseline") >= least_days)
            .withColumn("median2", _double_median(F.col("baseline")))
            .withColumn("spread4", _double_median(F.transform("baseline", lambda v: F.abs(2 * v - F.col("median2"))))))
    return rows.where(2 * F.abs(2 * F.col("cents") - F.col("median2")) > spreads * F.col("spread4")).select(
        "ad_network", "campaign_id", "date", F.col("spend").cast("decimal(28,2)").alias("spend"),
        (F.col("median2") / 200).alias("median"), (F.col("spread4") / 400).alias("spread"),
        F.size("baseline").cast("int").alias("baseline_days"))


def state_spend_estimate(country_report: DataFrame, detailed_report: DataFrame) -> DataFrame:
    """Split each country total of a campaign's day over the country's places.

    Places share a total in proportion to their reported spend of that day; where
    none is positive, to that of the campaign and country over all days, and then
    to that of the country.  ``basis`` says which ('day', 'campaign', 'country');
    'none' is a total without places, and 'reported' is place spend without a
    country total, kept as it is.
    """
    group = ["date", "campaign_id", "country_id"]
    totals = country_report.where("spend IS NOT NULL").groupBy(*group).agg(F.sum("spend").alias("total"))
    places = (detailed_report.where("spend IS NOT NULL").groupBy(*group, "state_id")
              .agg(F.sum("spend").alias("reported")))
    rest, found = totals, []
    for basis, keys in (("day", group), ("campaign", group[1:]), ("country", group[2:])):
        parts = (places.groupBy(*keys, "state_id").agg(F.sum("reported").alias("part")).where("part > 0"))
        wholes = parts.groupBy(*keys).agg(F.sum("part").alias("whole"))
        share = F.col("total").cast("double") * F.col("part").cast("double") / F.col("whole").cast("double")
        found.append(rest.join(wholes, keys).join(parts, keys)
                     .select(*group, "state_id", share.alias("spend"), F.lit(basis).alias("basis")))
        rest = rest.join(wholes, keys, "left_anti")
    found.append(rest.select(*group, F.lit(None).cast("long").alias("state_id"),
                             F.col("total").cast("double").alias("spend"), F.lit("none").alias("basis")))
    found.append(places.join(totals, group, "left_anti")
                 .select(*group, "state_id", F.col("reported").cast("double").alias("spend"), F.lit("reported").alias("basis")))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
