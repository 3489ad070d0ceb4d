"""Analyst reports over the marketing mart.

Every report takes the mart ``DataFrame`` and returns a small result.  Totals
are sums that skip nulls; ``cpc``, ``ctr`` and ``blended_*`` are ratios of sums
rounded half away from zero to two decimals and null on a zero or null
denominator.  Top-k reports break ties on their group keys so that reruns
return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_marts.functions import metrics, timefn
from spark_marts.operators import aggregates


def _spend_desc():
    return F.col("total_spend").desc_nulls_last()


def network_overview(mart: DataFrame) -> DataFrame:
    """Per network: distinct campaigns and countries, totals, blended cpc and ctr."""
    return (mart.groupBy("ad_network").agg(
                F.count_distinct("campaign_id").alias("num_campaigns"),
                F.count_distinct("country_code").alias("num_countries"),
                F.sum("spend").alias("total_spend"),
                F.sum("impressions").alias("total_impressions"),
                F.sum("clicks").alias("total_clicks"),
                metrics.blended_cpc().alias("blended_cpc"),
                metrics.blended_ctr().alias("blended_ctr"))
            .orderBy(_spend_desc(), F.col("ad_network").asc_nulls_last()))


def network_overview_approx(mart: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``network_overview`` with distinct counts from mergeable HLL sketches.

    Sketches aggregate map-side and never shuffle the distinct values, which
    matters when a mart has billions of rows.  At ``lg_config_k=14`` the
    relative standard error is under 1%, and small cardinalities are counted
    exactly because the sketch keeps individual hashes until it fills.  String
    values get a constant prefix because the sketch ignores empty strings, and
    '' is a country code of its own here.
    """
    code = F.concat(F.lit("code:"), F.col("country_code"))
    return (mart.groupBy("ad_network").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("campaign_id", lg_config_k))
                 .alias("num_campaigns"),
                F.hll_sketch_estimate(F.hll_sketch_agg(code, lg_config_k))
                 .alias("num_countries"),
                F.sum("spend").alias("total_spend"),
                F.sum("impressions").alias("total_impressions"),
                F.sum("clicks").alias("total_clicks"),
                metrics.blended_cpc().alias("blended_cpc"),
                metrics.blended_ctr().alias("blended_ctr"))
            .orderBy(_spend_desc(), F.col("ad_network").asc_nulls_last()))


def top_countries(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most spend across both networks."""
    agg = mart.groupBy("country_code").agg(
        F.max("country_name").alias("country_name"),
        F.count_distinct("campaign_id").alias("num_campaigns"),
        F.sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        metrics.blended_cpc().alias("cpc"),
        metrics.blended_ctr().alias("ctr"))
    return aggregates.top_k(agg, [_spend_desc(), F.col("country_code").asc_nulls_last()], k)


def top_states(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k named sub-country places of network 1 with the most spend."""
    states = mart.where((F.col("geo_granularity") == "state") & F.col("state_name").isNotNull())
    agg = states.groupBy("country_code", "state_name", "state_type").agg(
        F.count_distinct("campaign_id").alias("num_campaigns"),
        F.sum("spend").alias("total_spend"),
        F.sum("clicks").alias("total_clicks"),
        metrics.blended_ctr().alias("ctr"))
    order = [_spend_desc(), F.col("country_code").asc_nulls_last(),
             F.col("state_name").asc_nulls_last(), F.col("state_type").asc_nulls_last()]
    return aggregates.top_k(agg, order, k)


def geo_coverage(mart: DataFrame) -> DataFrame:
    """Rows and spend per network at country versus state granularity."""
    agg = mart.groupBy("ad_network", "geo_granularity").agg(
        F.count(F.lit(1)).alias("num_records"), F.sum("spend").alias("total_spend"))
    return (agg.select("ad_network", "geo_granularity", "num_records", "total_spend",
                       aggregates.share_of_total("num_records", ["ad_network"]).alias("pct_records"),
                       aggregates.share_of_total("total_spend", ["ad_network"]).alias("pct_spend"))
            .orderBy(F.col("ad_network").asc_nulls_last(),
                     F.col("geo_granularity").asc_nulls_last()))


def campaign_leaders(mart: DataFrame, k: int = 5, min_spend: float = 100,
                     min_clicks: int = 50) -> DataFrame:
    """Top campaigns by spend, and by ctr among those with enough clicks.

    Both lists only consider campaigns with ``total_spend > min_spend``; the ctr
    list also needs ``total_clicks > min_clicks``.  A campaign may be in both.
    """
    keys = ["campaign_id", "campaign_name", "ad_network"]
    agg = (mart.groupBy(*keys).agg(F.sum("spend").alias("total_spend"),
                                   F.sum("clicks").alias("total_clicks"),
                                   metrics.blended_ctr().alias("ctr"))
           .where(F.col("total_spend") > F.lit(min_spend)))
    tie = [F.col(c).asc_nulls_last() for c in keys]
    by_spend = aggregates.top_k(agg, [_spend_desc(), *tie], k)
    by_ctr = aggregates.top_k(agg.where(F.col("total_clicks") > F.lit(min_clicks)),
                              [F.col("ctr").desc_nulls_last(), *tie], k)
    cols = ["campaign_id", "campaign_name", "ad_network", "total_spend", "total_clicks", "ctr"]
    return aggregates.union_labelled("category", {"Top by Spend": by_spend.select(*cols),
                                                  "Top by CTR": by_ctr.select(*cols)})


def daily_trend(mart: DataFrame, k: int = 30) -> DataFrame:
    """Daily totals and ctr per network; the newest k (date, network) rows."""
    agg = mart.groupBy("date", "ad_network").agg(
        F.sum("spend").alias("daily_spend"),
        F.sum("impressions").alias("daily_impressions"),
        F.sum("clicks").alias("daily_clicks"),
        metrics.blended_ctr().alias("daily_ctr"))
    return aggregates.top_k(agg, [F.col("date").desc_nulls_last(),
                                  F.col("ad_network").asc_nulls_last()], k)


COMPLETENESS_METRICS = (
    "Total Records",
    "Records with State Detail",
    "Records with Missing Country Name",
    "Records with Zero Spend",
    "Records with Zero Impressions",
)


def completeness_profile(mart: DataFrame) -> DataFrame:
    """Five counts from one scan: rows, with state, no country name, zero spend or impressions."""
    counts = mart.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(F.col("state_name").isNotNull()).alias("c1"),
        F.count_if(F.col("country_name").isNull()).alias("c2"),
        F.count_if(F.col("spend") == 0).alias("c3"),
        F.count_if(F.col("impressions") == 0).alias("c4"))
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(COMPLETENESS_METRICS))
    return counts.selectExpr(f"stack(5, {pairs}) as (metric, value)").select(
        "metric", F.col("value").cast("long"))


def cross_network_geo(mart: DataFrame) -> DataFrame:
    """Side-by-side spend and ctr of both networks in countries where both spend."""
    per = mart.groupBy("country_code", "ad_network").agg(
        F.sum("spend").alias("total_spend"), metrics.blended_ctr().alias("ctr"))
    wide = aggregates.pivot_metrics(
        per, ["country_code"], "ad_network",
        {"ad_network_1": "network_1_", "ad_network_2": "network_2_"},
        {"total_spend": "spend", "ctr": "ctr"})
    both = wide.where(F.col("network_1_spend").isNotNull() & F.col("network_2_spend").isNotNull())
    return (both.select("country_code", "network_1_spend", "network_2_spend",
                        "network_1_ctr", "network_2_ctr")
            .orderBy((F.col("network_1_spend") + F.col("network_2_spend")).desc_nulls_last(),
                     F.col("country_code").asc_nulls_last()))


def network_average_ctr(mart: DataFrame) -> DataFrame:
    """Per network: totals and the unweighted mean of row-level ctr."""
    return mart.groupBy("ad_network").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.avg("ctr").alias("avg_ctr"))


def top_countries_clicked(mart: DataFrame, k: int = 10) -> DataFrame:
    """Countries by spend over rows with clicks, with unrounded blended cpc."""
    agg = mart.where(F.col("clicks") > 0).groupBy("country_code", "country_name").agg(
        F.sum("spend").alias("total_spend"), F.sum("clicks").alias("total_clicks"))
    agg = agg.withColumn("blended_cpc", metrics.safe_ratio("total_spend", "total_clicks"))
    return aggregates.top_k(agg, [_spend_desc(), F.col("country_code").asc_nulls_last(),
                                  F.col("country_name").asc_nulls_last()], k)


def state_average_ctr(mart: DataFrame) -> DataFrame:
    """For every named place: total spend and the unweighted mean row ctr."""
    return (mart.where(F.col("state_name").isNotNull())
            .groupBy("country_code", "state_name", "geo_granularity")
            .agg(F.sum("spend").alias("total_spend"), F.avg("ctr").alias("avg_ctr"))
            .orderBy(_spend_desc(), F.col("country_code").asc_nulls_last(),
                     F.col("state_name").asc_nulls_last()))


def period_summary(mart: DataFrame, period: str = "week") -> DataFrame:
    """Totals per (period start, network, country) with KPIs recomputed from the sums."""
    if period == "week":
        start, name = timefn.week_start("date"), "week_start"
    elif period == "month":
        start, name = timefn.month_start("date"), "month_start"
    else:
        raise ValueError("period must be 'week' or 'month'")
    agg = (mart.withColumn(name, start)
           .groupBy(name, "ad_network", "country_code")
           .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                F.sum("clicks").alias("clicks")))
    return agg.select(name, "ad_network", "country_code", "spend", "impressions", "clicks",
                      *metrics.period_kpis())
