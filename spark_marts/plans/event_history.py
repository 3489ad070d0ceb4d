"""One stored history of all logins, plays and opened challenges, free of repeated deliveries.

The table has a folder per kind of event, block and user bucket.  A block holds
a range of event ids, or of days for logins, so an event never leaves its block,
and a batch touches only the latest ones however long the history grows.  The
bucket follows from the user, so that a few users are read from a few folders,
whose files are sorted by user.

A later delivery can name another user, mostly one that was missing before.  The
event then moves to that user's bucket, and a copy marked as not current stays
in the folder it leaves.  A run that stops halfway therefore loses nothing, and
running it again completes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.functions import timefn
from spark_marts.operators import ranking
from spark_marts.session import new_work_dir
from spark_marts.sources import sinks

VALUES = ["user_id", "event_at", "name", "instrument", "country"]
COLUMNS = ["kind", "event_id", *VALUES, "received_at", "deliveries"]
PARTITIONS = ["kind", "block", "user_bucket"]
SCHEMA = ("event_id long, user_id long, event_at timestamp, name string, instrument string, country string, "
          "received_at timestamp, deliveries long, current boolean, kind string, block long, user_bucket long")

#: What one folder covers: event ids or days of a block, and one of this many groups of users.
IDS_PER_BLOCK, LOGIN_DAYS_PER_BLOCK, USER_BUCKETS = 50_000_000, 90, 32

#: Logins have no id of their own: user, country and time identify them.
KEY = ["kind", "event_id", "login_user", "login_country", "login_at"]


def _with_key(df: DataFrame) -> DataFrame:
    login = F.col("kind") == "login"
    return df.withColumns({"login_user": F.when(login, F.col("user_id")), "login_country": F.when(login, F.col("country")),
                           "login_at": F.when(login, F.col("event_at"))})


def _same_event(left: str, right: str) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in KEY])


def _bucket(user: Column) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(USER_BUCKETS))


def _with_folder(df: DataFrame) -> DataFrame:
    days = F.floor(F.unix_date(timefn.utc_date("event_at")) / LOGIN_DAYS_PER_BLOCK)
    block = F.when(F.col("kind") == "login", days).otherwise(F.floor(F.col("event_id") / IDS_PER_BLOCK))
    return df.withColumns({"block": F.coalesce(block, F.lit(-1)).cast("long"), "user_bucket": _bucket(F.col("user_id"))})


def deliveries(events: dict[str, DataFrame]) -> DataFrame:
    """The rows of the three logs in one shape."""
    none = F.lit(None).cast("string")
    logins = events["login_events"].select(
        F.lit("login").alias("kind"), F.lit(None).cast("long").alias("event_id"), "user_id",
        F.col("login_at").alias("event_at"), none.alias("name"), none.alias("instrument"), "country", "received_at")
    plays = events["song_played"].select(
        F.lit("play").alias("kind"), "event_id", "user_id", F.col("event_happened_at").alias("event_at"),
        F.col("song_name").alias("name"), none.alias("instrument"), none.alias("country"), "received_at")
    challenges = events["challenge_opened"].select(
        F.lit("challenge").alias("kind"), "event_id", "user_id", F.col("event_happened_at").alias("event_at"),
        F.col("challenge_name").alias("name"), "instrument", none.alias("country"), "received_at")
    return logins.unionByName(plays).unionByName(challenges)


def _one_per_event(rows: DataFrame) -> DataFrame:
    """Put deliveries, and events stored with the number ``counted`` of theirs, together as one row per event.

    Each column takes its latest value that isn't null.  Rows are dealt out by event
    before they are grouped: the distinct count and the values then share that one shuffle.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", c)))[c].alias(c) for c in VALUES]
    arrivals = F.count_distinct(F.when(F.col("counted") == 0, F.col("received_at")))
    return rows.repartition(*KEY).groupBy(*KEY).agg(*latest, F.max("received_at").alias("last_received"),
                                                      (F.sum("counted") + arrivals).alias("deliveries")
                                                      ).withColumnRenamed("last_received", "received_at")


def _write_shape(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS[1:], "current", *PARTITIONS)


def start_history(events: dict[str, DataFrame], path: str) -> None:
    """Store the events of the given logs as the new history table ``path``."""
    found = _one_per_event(_with_key(deliveries(events)).withColumn("counted", F.lit(0)))
    rows = _write_shape(_with_folder(found).withColumn("current", F.lit(True)))
    sinks.write_table(rows.hint("rebalance", *PARTITIONS), path, partition_by=PARTITIONS,
                      sort_by=[*PARTITIONS, "user_id", "event_at"])


def _in_folders(folders: list) -> Column:
    """Rows of the given (kind, block, user bucket) folders, as a filter that skips all others."""
    buckets: dict[tuple, list] = {}
    for kind, block, bucket in folders:
        buckets.setdefault((kind, block), []).append(bucket)
    return reduce(Column.__or__, [(F.col("kind") == kind) & (F.col("block") == block) & F.col("user_bucket").isin(found)
                                  for (kind, block), found in buckets.items()], F.lit(False))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new shared folder.

    A checkpoint won't do: joined with filtered partitions of the history, it
    makes Spark 4.1 tasks fail with "unread block data".
    """
    return sinks.read_table(df.sparkSession, sinks.write_table(df, new_work_dir(df.sparkSession, name)), df.schema)


def add_batch(spark: SparkSession, path: str, batch: dict[str, DataFrame]) -> None:
    """Add newly received rows of the logs to the stored history; adding them again changes nothing.

    Batches come in the order in which their rows were received.  A delivery of a
    stored event counts if it was received after those already stored.  Only
    folders that hold or get an event of the batch are written anew.
    """
    stored = _with_key(spark.read.schema(SCHEMA).parquet(path))
    new = _written(_with_folder(_with_key(deliveries(batch))), "event_batch")
    # One batch touches few blocks, and each has at most USER_BUCKETS folders.
    blocks = [(r.kind, r.block, b) for r in new.select("kind", "block").distinct().collect() for b in range(USER_BUCKETS)]
    before = _written(stored.where(_in_folders(blocks)).alias("s")
                      .join(new.select(*KEY).distinct().alias("n"), _same_event("s", "n"), "left_semi"), "events_before")
    last = ranking.last_per_key(before, KEY, "received_at", [*VALUES, "deliveries"])
    counted = _same_event("n", "l") & (F.col("n.received_at") <= F.col("l.received_at"))
    fresh = new.alias("n").join(last.alias("l"), counted, "left_anti").withColumn("counted", F.lit(0).cast("long"))
    columns = [*KEY, *VALUES, "received_at", "counted"]
    merged = _written(_with_folder(_one_per_event(
        fresh.select(*columns).unionByName(last.withColumnRenamed("deliveries", "counted").select(*columns)))), "events_merged")
    left = (merged.drop("user_bucket").alias("m")
            .join(before.select(*KEY, "user_bucket").alias("b"), _same_event("m", "b"))
            .select("m.*", "b.user_bucket").where(F.col("user_bucket") != _bucket(F.col("user_id"))))
    changed = merged.withColumn("current", F.lit(True)).unionByName(left.withColumn("current", F.lit(False)))
    folders = [tuple(r) for r in changed.select(*PARTITIONS).distinct().collect()]
    kept = (stored.where(_in_folders(folders)).alias("s")
            .join(merged.select(*KEY).alias("m"), _same_event("s", "m"), "left_anti"))
    rows = _write_shape(kept).unionByName(_write_shape(changed)).checkpoint()
    sinks.replace_partitions(rows.hint("rebalance", *PARTITIONS), path, PARTITIONS,
                             sort_by=[*PARTITIONS, "user_id", "event_at"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per event, with the number of its deliveries and the time of the latest."""
    return spark.read.schema(SCHEMA).parquet(path).where("current").select(*COLUMNS)


def read_users(spark: SparkSession, path: str, user_ids: Sequence[int]) -> DataFrame:
    """The events of a few users, read from their buckets alone."""
    mine = [(_bucket(F.lit(u).cast("long")) == F.col("user_bucket")) & (F.col("user_id") == u) for u in user_ids]
    return (spark.read.schema(SCHEMA).parquet(path)
            .where(F.col("current") & reduce(Column.__or__, mine, F.lit(False))).select(*COLUMNS))
