"""Active users over any range of days, from one small stored summary per day.

A day's summary is a sketch of its users: it has a fixed greatest size, and the
sketches of several days merge into that of the whole period.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.functions import timefn
from spark_marts.sources import sinks

#: Sketches keep up to 2**14 users exactly; beyond it, counts are off by about 1 %.
LOG_SIZE = 14
SCHEMA = "users binary, day date"
PERIODS = (1, 7, 28)


def daily_summaries(logs: Iterable[DataFrame]) -> DataFrame:
    """One row per UTC day with events: (day, users), where ``users`` is a sketch of the active ones.

    Repeated and reordered rows don't change a sketch.  Rows without a user or
    time don't count.
    """
    parts = [df.where("user_id IS NOT NULL AND event_happened_at IS NOT NULL")
             .select(timefn.utc_date("event_happened_at").alias("day"), "user_id") for df in logs]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("day").agg(F.theta_sketch_agg("user_id", LOG_SIZE).alias("users"))


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries as a new table with a folder per day."""
    sinks.write_table(summaries.select("users", "day").repartition("day"), path, partition_by=["day"])


def add_events(spark: SparkSession, path: str, logs: Iterable[DataFrame]) -> None:
    """Merge newly arrived events into the stored summaries; only their own days are rewritten.

    Adding the same events again changes no count.
    """
    new = daily_summaries(logs).checkpoint()
    stored = read_summaries(spark, path).join(new.select("day"), "day", "left_semi")
    merged = (stored.select("day", "users").unionByName(new).groupBy("day")
              .agg(F.theta_union_agg("users", LOG_SIZE).alias("users")).checkpoint())
    sinks.replace_partitions(merged.select("users", "day").repartition("day"), path, ["day"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def active_between(summaries: DataFrame, first_day, last_day) -> int:
    """Users active on at least one day from ``first_day`` to ``last_day``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return days.agg(F.theta_sketch_estimate(F.theta_union_agg("users", LOG_SIZE)).alias("n")).first()["n"] or 0


def rolling_active_users(summaries: DataFrame) -> DataFrame:
    """Per day with events, the users active on it and in the 7 and 28 days that end with it.

    Each day's sketch goes to every day whose periods reach back to it.
    """
    days = summaries.select(F.col("day").alias("of"), "users")
    ends = days.select("users", "of", F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS) - 1))).alias("back"))
    reached = ends.withColumn("day", F.date_add("of", F.col("back"))).join(summaries.select("day"), "day", "left_semi")
    counts = [F.theta_sketch_estimate(F.theta_union_agg(F.when(F.col("back") < n, F.col("users")), LOG_SIZE))
              .alias(f"active_{n}d") for n in PERIODS]
    return reached.groupBy("day").agg(*counts)
