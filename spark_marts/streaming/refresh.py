"""Streaming refreshes of play attribution, the activity dimension and the mart.

All three are exact whatever the split into micro-batches, and no row is ever
dropped for arriving late: each micro-batch only decides which keys to
rebuild, and the rebuild reads every row seen so far.

* Attribution rebuilds the (user, play date) pairs a batch touches.  A play can
  only match challenges of the two seconds before it, so a new challenge
  touches its own date and the date two seconds later.
* The activity dimension rebuilds every user a batch mentions.
* The mart rebuilds every date a batch touches: dates of new report rows, dates
  of network 1 rows of campaigns with new name history, and dates of network 1
  rows that reference newly arrived places.

Saved rows are partitioned by the key a rebuild selects on (play date, user
hash bucket or report date).  The touched key set of one micro-batch is bounded
by the calendar or the bucket count, so it is collected and used as a partition
filter, and a rebuild opens only the folders it needs instead of all history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_marts.functions import timefn
from spark_marts.plans import activity, incremental
from spark_marts.sources import schemas, sinks
from spark_marts.streaming import common

ATTRIBUTION = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("song_event_id", T.LongType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("song_played_at", T.TimestampType()),
    T.StructField("challenge_event_id", T.LongType()),
    T.StructField("challenge_name", T.StringType()),
    T.StructField("challenge_happened_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

PLAY_TABLES = ["song_played", "challenge_opened"]
ACTIVITY_TABLES = ["login_events", "song_played", "challenge_opened"]
MART_TABLES = list(schemas.FEEDS)


# --- attribution -------------------------------------------------------------

def _touched_play_days(parts: dict[str, DataFrame], tolerance_ms: int) -> DataFrame:
    plays = parts["song_played"].select(
        "user_id", timefn.utc_date("event_happened_at").alias("event_date"))
    t = F.col("event_happened_at")
    reach = F.array_distinct(F.array(
        timefn.utc_date(t), timefn.utc_date(t + F.expr(f"INTERVAL {tolerance_ms} MILLISECONDS"))))
    challenges = parts["challenge_opened"].select("user_id", F.explode(reach).alias("event_date"))
    return (plays.unionByName(challenges)
            .where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).distinct())


def attribute_touched(plays: DataFrame, challenges: DataFrame, touched: DataFrame,
                      tolerance_ms: int = activity.TOLERANCE_MS) -> DataFrame:
    """Closest challenge of every play in the touched (user, play date) pairs."""
    my_plays = (plays.withColumn("event_date", timefn.utc_date("event_happened_at"))
                .join(touched, ["user_id", "event_date"], "left_semi").drop("event_date"))
    t = F.col("event_happened_at")
    reach = F.array_distinct(F.array(
        timefn.utc_date(t), timefn.utc_date(t + F.expr(f"INTERVAL {tolerance_ms} MILLISECONDS"))))
    my_challenges = (challenges.withColumn("event_date", F.explode(reach))
                     .join(touched, ["user_id", "event_date"], "left_semi")
                     .drop("event_date").dropDuplicates())
    found = activity.closest_challenge_per_play(my_plays, my_challenges, tolerance_ms)
    return found.withColumn("event_date", timefn.utc_date("song_played_at"))


def attribution_batch(spark: SparkSession, raw: str, result: str,
                      tolerance_ms: int = activity.TOLERANCE_MS):
    """The ``foreachBatch`` function of the attribution stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = common.split_batch(batch, PLAY_TABLES)
        by_day = {t: timefn.utc_date("event_happened_at") for t in PLAY_TABLES}
        common.save_batch(parts, raw, batch_id, by_day)
        saved_batch = {t: spark.read.schema(schemas.ALL_TABLES[t])
                       .parquet(f"{raw}/{t}/batch_id={batch_id}") for t in PLAY_TABLES}
        touched = _touched_play_days(saved_batch, tolerance_ms).checkpoint(eager=True)
        days = common.small_key_list(touched, "event_date")
        reach = sorted(set(days) | {d - dt.timedelta(days=1) for d in days})
        fresh = attribute_touched(
            common.read_saved(spark, raw, "song_played", "date", days),
            common.read_saved(spark, raw, "challenge_opened", "date", reach),
            touched, tolerance_ms)
        stored = common.read_if_exists(spark, result, ATTRIBUTION)
        if stored is None:
            merged = fresh.select(*ATTRIBUTION.fieldNames())
        else:
            kept = (stored.where(F.col("event_date").isin(days) if days else F.lit(False))
                    .join(touched, ["user_id", "event_date"], "left_anti"))
            merged = kept.unionByName(fresh.select(*ATTRIBUTION.fieldNames()))
        sinks.replace_partitions(merged.checkpoint(eager=True).hint("rebalance", "event_date"),
                                 result, ["event_date"], sort_by=["user_id", "song_event_id"])

    return process


def attributed_plays_stream(spark: SparkSession, source: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Attribute plays from the two logs read as streams; return the result table."""
    streams = {t: common.stream_table(spark, source, t, max_files_per_trigger)
               for t in PLAY_TABLES}
    common.run_available(common.tagged_union(streams),
                         attribution_batch(spark, f"{work}/raw", f"{work}/attribution"),
                         f"{work}/checkpoint")
    out = common.read_if_exists(spark, f"{work}/attribution", ATTRIBUTION)
    if out is None:
        out = spark.createDataFrame([], ATTRIBUTION)
    return out.drop("event_date")


# --- activity dimension ------------------------------------------------------

def _user_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets))


def activity_batch(spark: SparkSession, raw: str, table: str,
                   buckets: int = incremental.DEFAULT_USER_BUCKETS):
    """The ``foreachBatch`` function of the activity stream.

    Saved rows are partitioned by a hash bucket of ``user_id``, so a rebuild
    reads only the buckets of the users the batch mentions.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = common.split_batch(batch, ACTIVITY_TABLES)
        common.save_batch(parts, raw, batch_id, {t: _user_bucket(buckets) for t in parts})
        saved_batch = {t: spark.read.schema(schemas.ALL_TABLES[t])
                       .parquet(f"{raw}/{t}/batch_id={batch_id}") for t in ACTIVITY_TABLES}
        ids = [df.select("user_id") for df in saved_batch.values()]
        mentioned = ids[0].unionByName(ids[1]).unionByName(ids[2])
        keep = common.small_key_list(mentioned.select(_user_bucket(buckets).alias("b")), "b")
        users = incremental.batch_users(saved_batch).checkpoint(eager=True)
        seen = {t: common.read_saved(spark, raw, t, "long", keep) for t in ACTIVITY_TABLES}
        updates = incremental.rebuild_users(
            seen, users, include_null_user=incremental.batch_has_null_user_logins(saved_batch))
        if common.read_if_exists(spark, table, incremental.stored_schema(schemas.ACTIVITY)) is None:
            # No table yet, but a first batch that was stopped may have left its layout.
            incremental.write_keyed_table(updates, table, mode="overwrite")
        else:
            incremental.upsert_table(spark, table, updates, schemas.ACTIVITY)

    return process


def activity_stream_refresh(spark: SparkSession, source: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the activity dimension current from the three logs read as streams."""
    streams = {t: common.stream_table(spark, source, t, max_files_per_trigger)
               for t in ACTIVITY_TABLES}
    common.run_available(common.tagged_union(streams),
                         activity_batch(spark, f"{work}/raw", f"{work}/dim"),
                         f"{work}/checkpoint")
    return incremental.read_keyed_table(spark, f"{work}/dim", schemas.ACTIVITY)


# --- mart --------------------------------------------------------------------

def mart_touched_dates(seen: dict[str, DataFrame], batch: dict[str, DataFrame]) -> DataFrame:
    """Dates whose mart rows a batch of feed rows can change."""
    dates = [batch[n].select("date") for n in incremental.REPORTS]
    renamed = batch["campaign_updates"].select("campaign_id").distinct()
    places = batch["geo_dictionary"].select(F.col("id").alias("_place")).distinct()
    for n in ("country_report", "detailed_report"):
        if n not in seen:
            continue
        facts = seen[n]
        dates.append(facts.join(renamed, "campaign_id", "left_semi").select("date"))
        dates.append(facts.join(places, F.col("country_id") == F.col("_place"), "left_semi")
                     .select("date"))
        if "state_id" in facts.columns:
            dates.append(facts.join(places, F.col("state_id") == F.col("_place"), "left_semi")
                         .select("date"))
    out = dates[0]
    for d in dates[1:]:
        out = out.unionByName(d)
    return out.where(F.col("date").isNotNull()).distinct()


def mart_batch(spark: SparkSession, raw: str, table: str):
    """The ``foreachBatch`` function of the mart stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = common.split_batch(batch, MART_TABLES)
        common.save_batch(parts, raw, batch_id,
                          {t: F.col("date") for t in incremental.REPORTS})
        saved_batch = {t: spark.read.schema(schemas.ALL_TABLES[t])
                       .parquet(f"{raw}/{t}/batch_id={batch_id}") for t in MART_TABLES}
        lookups_changed = not (saved_batch["campaign_updates"].isEmpty()
                               and saved_batch["geo_dictionary"].isEmpty())
        if lookups_changed:
            everything = {t: common.read_saved(spark, raw, t, "date") for t in incremental.REPORTS}
            dates = mart_touched_dates(everything, saved_batch)
        else:
            dates = mart_touched_dates({}, saved_batch)
        days = common.small_key_list(dates.checkpoint(eager=True), "date")
        seen = {t: common.read_saved(spark, raw, t, "date", days) for t in incremental.REPORTS}
        for t in ("campaign_updates", "geo_dictionary"):
            seen[t] = common.read_saved(spark, raw, t)
        rebuilt = incremental.rebuild_dates(seen, spark.createDataFrame(
            [(d,) for d in days], "date date"))
        sinks.replace_partitions(rebuilt.hint("rebalance", "date"), table, ["date"])

    return process


def mart_stream_refresh(spark: SparkSession, source: str, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the mart current from the five feeds read as streams; return the table."""
    streams = {t: common.stream_table(spark, source, t, max_files_per_trigger)
               for t in MART_TABLES}
    common.run_available(common.tagged_union(streams), mart_batch(spark, f"{work}/raw",
                                                                  f"{work}/mart"),
                         f"{work}/checkpoint")
    out = common.read_if_exists(spark, f"{work}/mart", schemas.MART)
    return out if out is not None else spark.createDataFrame([], schemas.MART)
