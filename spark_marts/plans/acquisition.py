"""What it costs to win users: ad spend against signups, per month and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_marts.functions import timefn
from spark_marts.plans import marketing


def _code(country: str) -> Column:
    """Country code in upper case; null for an empty one."""
    return F.nullif(F.upper(country), F.lit(""))


def ad_costs(ads: DataFrame, geo_dictionary: DataFrame) -> DataFrame:
    """(month_start, country, spend, clicks) of each ad row, each fact counted once.

    Network 1 reports some facts twice, by country and by state.  State rows
    count only where the country report lacks their date, campaign and country.
    """
    fact = ["date", "campaign_id", "country_id"]
    by_country = ads.where("report = 'country_report'")
    by_state = ads.where("report = 'detailed_report'").join(by_country.select(*fact).distinct(), fact, "left_anti")
    codes = geo_dictionary.groupBy(F.col("id").alias("country_id")).agg(F.min(_code("country_code")).alias("country"))
    network1 = by_country.unionByName(by_state.select(*ads.columns)).join(codes, "country_id", "left")
    network2 = ads.where(F.col("ad_network") == marketing.NETWORK_2).withColumn("country", _code("country_code"))
    columns = [timefn.month_start("date").alias("month_start"), "country", F.col("usd_spend").alias("spend"), "clicks"]
    return network1.select(*columns).unionByName(network2.select(*columns))


def signups(logins: DataFrame, plays: DataFrame) -> DataFrame:
    """(month_start, country, player) of each user's earliest login.

    Of logins tied on that time the smallest country counts.  A player has any play.
    """
    first = F.min(F.struct("login_at", F.col("country").isNull().alias("unknown"), "country"))
    users = (logins.where("user_id IS NOT NULL AND login_at IS NOT NULL")
             .select("user_id", "login_at", _code("country").alias("country"))
             .groupBy("user_id").agg(first.alias("first")))
    players = plays.select("user_id", F.lit(1).alias("player")).distinct()
    return users.join(players, "user_id", "left").select(
        timefn.month_start(timefn.utc_date("first.login_at")).alias("month_start"), "first.country",
        F.coalesce("player", F.lit(0)).alias("player"))


def cost_by_country(ads: DataFrame, geo_dictionary: DataFrame, logins: DataFrame, plays: DataFrame) -> DataFrame:
    """Ad spend in dollars, clicks, signups, players and cost per signup, per month and country."""
    none = F.lit(0).cast("long")
    costs = ad_costs(ads, geo_dictionary).withColumns({"signups": none, "players": none})
    users = signups(logins, plays).select(
        "month_start", "country", F.lit(None).cast("decimal(18,2)").alias("spend"), none.alias("clicks"),
        F.lit(1).cast("long").alias("signups"), F.col("player").cast("long").alias("players"))
    spend = F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)")
    return (costs.unionByName(users).groupBy("month_start", "country")
            .agg(spend.alias("spend"), F.coalesce(F.sum("clicks"), none).alias("clicks"),
                 F.sum("signups").alias("signups"), F.sum("players").alias("players"))
            .withColumn("cost_per_signup", F.when(F.col("signups") > 0, F.col("spend").cast("double") / F.col("signups"))))
