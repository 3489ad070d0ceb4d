"""Campaigns that carried the same name at the same time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.operators.intervals import overlapping_pairs


def name_periods(campaign_updates: DataFrame, network2_report: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods in which campaigns carried names: name, ad_network, campaign_id, first_day, last_day.

    A network 1 campaign carries a name until the day before its next update, or
    until ``as_of``; a network 2 campaign from the first to the last report with
    that name.  Periods of one campaign and name never overlap.
    """
    updates = campaign_updates.where(F.col("update_date") <= F.lit(as_of)).select("campaign_id", "update_date", "name").distinct()
    dates = updates.select("campaign_id", "update_date").distinct().withColumn(
        "next", F.lead("update_date").over(Window.partitionBy("campaign_id").orderBy("update_date")))
    first = (updates.where("name IS NOT NULL").join(dates, ["campaign_id", "update_date"])
             .select("name", F.lit("ad_network_1").alias("ad_network"), "campaign_id",
                     F.col("update_date").alias("first_day"), F.coalesce(F.date_sub("next", 1), F.lit(as_of)).alias("last_day")))
    second = (network2_report.where("campaign_name IS NOT NULL AND id IS NOT NULL").groupBy("campaign_name", "id")
              .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
              .select(F.col("campaign_name").alias("name"), F.lit("ad_network_2").alias("ad_network"),
                      F.col("id").alias("campaign_id"), "first_day", "last_day"))
    return first.unionByName(second)


def name_clashes(campaign_updates: DataFrame, network2_report: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per name and pair of campaigns that both carried it on at least one day.

    Each pair appears once, ordered by network and id, with the number of shared
    days and the first and last of them.
    """
    periods = name_periods(campaign_updates, network2_report, as_of)
    pairs = overlapping_pairs(periods, periods, ["name"]).where(
        F.struct("a.ad_network", "a.campaign_id") < F.struct("b.ad_network", "b.campaign_id"))
    return (pairs.groupBy("name", F.col("a.ad_network").alias("ad_network_a"), F.col("a.campaign_id").alias("campaign_id_a"),
                          F.col("b.ad_network").alias("ad_network_b"), F.col("b.campaign_id").alias("campaign_id_b"))
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                 F.sum(F.datediff("last_day", "first_day") + 1).alias("days")))
