"""Currency normalisation of report spend with dated exchange rates.

Rates arrive as (currency, rate_date, rate) rows, typically only on banking
days.  Each fact takes the latest rate on or before its date.  Instead of a
range join, the rates are filled forward over a daily calendar per currency
(currencies x days rows, small and bounded by the calendar) and joined to the
facts on (currency, date), an equi-join that Spark can broadcast when the
calendar's measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.plans import marketing
from spark_marts.sources import schemas


def daily_rates(rates: DataFrame, until: DataFrame) -> DataFrame:
    """(currency, date, rate): the rate in force on every day up to ``until``'s max date.

    ``until`` is any frame with a ``date`` column; days before a currency's first
    rate are absent, so facts dated earlier get no rate.
    """
    last_day = until.agg(F.max("date").alias("_last"))
    spans = (rates.groupBy("currency").agg(F.min("rate_date").alias("_first"))
             .join(last_day, how="inner"))
    days = spans.select("currency", F.explode(F.sequence("_first", "_last")).alias("date"))
    # One rate a day: of several quotes the highest, unless the caller chose before.
    known = rates.groupBy("currency", F.col("rate_date").alias("date")).agg(F.max("rate").alias("rate"))
    w = (Window.partitionBy("currency").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.join(known, ["currency", "date"], "left")
            .withColumn("rate", F.last("rate", ignorenulls=True).over(w)))


def normalize_currency(facts: DataFrame, rates: DataFrame, amount: str = "spend",
                       currency: str = "currency") -> DataFrame:
    """Multiply ``amount`` by the rate in force on each fact's date; drop the currency.

    The converted amount keeps the spend type (rounded half up to cents); a fact
    without a rate gets a null amount rather than an unconverted one.
    """
    cal = daily_rates(rates, facts).withColumnRenamed("currency", currency)
    converted = (F.col(amount) * F.col("rate")).cast(schemas.SPEND)
    joined = facts.join(cal, [currency, "date"], "left")
    return joined.select(*[converted.alias(c) if c == amount else F.col(c)
                           for c in facts.columns if c != currency])


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """(currency, rate_date, rate): of a day's quotes the last published one that has a rate."""
    return (quotes.where("usd_rate IS NOT NULL").groupBy("currency", "rate_date")
            .agg(F.max_by("usd_rate", "published_at").alias("rate")))


def ad_spend_in_usd(feeds: dict[str, DataFrame], billing: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every row of the three ad reports with its spend in US dollars.

    Network 1 reports dollars.  Network 2 bills each campaign in the currency
    that ``billing`` (id, currency) names, converted at the last quote on or
    before the day.  ``usd_spend`` is null where currency or quote is unknown.
    """
    network1 = [feeds[name].select(
        F.lit(marketing.NETWORK_1).alias("ad_network"), F.lit(name).alias("report"), "date", "campaign_id",
        "country_id", F.lit(None).cast("string").alias("country_code"), F.lit("USD").alias("currency"),
        "spend", F.col("spend").alias("usd_spend"), "impressions", "clicks")
        for name in ("country_report", "detailed_report")]
    billed = billing.groupBy(F.col("id").alias("campaign_id")).agg(F.max("currency").alias("currency"))
    network2 = (marketing.network2_with_geo(feeds["network2_report"]).join(billed, "campaign_id", "left")
                .select("ad_network", F.lit("network2_report").alias("report"), "date", "campaign_id",
                        F.lit(None).cast("long").alias("country_id"), "country_code", "currency",
                        "spend", F.col("spend").alias("usd_spend"), "impressions", "clicks",
                        F.col("currency").alias("billed_in")))
    dollar = network2.agg(F.min("date").alias("rate_date")).where("rate_date IS NOT NULL").select(
        F.lit("USD").alias("currency"), "rate_date", F.lit(1).cast("decimal(18,6)").alias("rate"))
    converted = normalize_currency(network2, latest_quotes(quotes).unionByName(dollar), "usd_spend", "billed_in")
    return network1[0].unionByName(network1[1]).unionByName(converted)
