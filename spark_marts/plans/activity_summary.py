"""A summary table on top of the activity dimension, refreshed group by group.

A group is a country and a signup date.  Its key is a string that holds both, so
that null countries can be joined and upserted like others.  A group that loses
its last user keeps a row with no users, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_marts.functions import timefn
from spark_marts.plans import incremental
from spark_marts.sources import schemas

KEY = "group_key"
COUNTS = ["users", "players", "challenge_players", "challenge_times"]
SUMMARY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    *(T.StructField(c, T.LongType()) for c in COUNTS),
    T.StructField("last_played_at", T.TimestampType()),
])
STORED = T.StructType([T.StructField(KEY, T.StringType()), *SUMMARY.fields])


def _grouped(dim: DataFrame) -> DataFrame:
    """The dimension's users with their group and its key."""
    users = dim.where("user_id IS NOT NULL").withColumn("signup_date", timefn.utc_date("first_login"))
    return users.withColumn(KEY, F.to_json(F.struct("country", "signup_date")))


def _summarized(users: DataFrame) -> DataFrame:
    return users.groupBy(KEY, "country", "signup_date").agg(
        F.count("*").alias("users"), F.count("first_played_at").alias("players"),
        F.count("first_song_played_after_challenge_at").alias("challenge_players"),
        F.coalesce(F.sum("challenge_times"), F.lit(0)).cast("long").alias("challenge_times"),
        F.max("last_played_at").alias("last_played_at"))


def write_summary(dim: DataFrame, path: str) -> str:
    """Write the summary of the whole dimension as a table."""
    return incremental.write_keyed_table(_summarized(_grouped(dim)), path, key=KEY)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary, without groups that have no users left."""
    return (incremental.read_keyed_table(spark, path, STORED).where("users > 0")
            .select(*SUMMARY.fieldNames()))


def refresh(spark: SparkSession, dim_path: str, summary_path: str, events: dict[str, DataFrame],
            batch: dict[str, DataFrame]) -> None:
    """Bring the stored dimension and its summary up to date with an arrived batch.

    ``events`` holds all rows, those of the batch included.  Only the groups that
    a changed user belonged to or belongs to now are counted again.  The
    dimension is written last: after a stop in between, a rerun still finds the
    groups that users have left.
    """
    users = incremental.batch_users(batch).checkpoint(eager=True)
    updates = incremental.rebuild_users(
        events, users, include_null_user=incremental.batch_has_null_user_logins(batch)).checkpoint(eager=True)
    stored = incremental.read_keyed_table(spark, dim_path, schemas.ACTIVITY)
    groups = [KEY, "country", "signup_date"]
    touched = (_grouped(stored.join(users, "user_id", "left_semi")).select(*groups)
               .unionByName(_grouped(updates).select(*groups)).distinct().checkpoint(eager=True))
    current = _grouped(stored.join(users, "user_id", "left_anti").select(*stored.columns).unionByName(updates))
    counted = _summarized(current.join(touched.select(KEY), KEY, "left_semi")).drop("country", "signup_date")
    rows = touched.join(counted, KEY, "left").select(
        *groups, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS), "last_played_at")
    incremental.upsert_table(spark, summary_path, rows, STORED, key=KEY)
    incremental.upsert_table(spark, dim_path, updates, schemas.ACTIVITY)
