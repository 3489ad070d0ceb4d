"""Event-log operations: arrival lateness, feed freshness and the storage layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_marts.functions import timefn
from spark_marts.sources import schemas, sinks

LATE_AFTER_SECONDS = 3600


def late_event_profile(events: dict[str, DataFrame],
                       late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (event log, UTC event date): rows, rows arriving late, and the largest delay.

    All logs are unioned first so the profile is a single aggregation.
    """
    parts = []
    for name, df in events.items():
        t = schemas.EVENT_TIME[name]
        parts.append(df.where(F.col(t).isNotNull()).select(
            F.lit(name).alias("table_name"), timefn.utc_date(t).alias("event_date"),
            timefn.delay_seconds("received_at", t).alias("_delay_s"),
            (F.unix_micros("received_at") - F.unix_micros(t)).alias("_delay_us")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay_us") > F.lit(late_after_s * timefn.MICROS_PER_SECOND))
         .alias("late_rows"),
        F.max("_delay_s").alias("max_delay_s"))


def daily_activity(events: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day: distinct users who played, who opened a challenge, and who signed up.

    A signup is a user's first login (its smallest login time).  The three logs
    are put in one (day, kind, user) relation, reduced to distinct triples with
    map-side partial aggregation, and counted per day in one more aggregate, so
    a very active user costs one row per day and kind.
    """
    logins = events["login_events"].where(F.col("user_id").isNotNull())
    signups = (logins.groupBy("user_id").agg(F.min("login_at").alias("t"))
               .where(F.col("t").isNotNull())
               .select(timefn.utc_date("t").alias("day"), F.lit("signup").alias("kind"),
                       "user_id"))
    parts = [signups]
    for name, kind in (("song_played", "player"), ("challenge_opened", "challenger")):
        df = events[name]
        parts.append(df.where(F.col("user_id").isNotNull() &
                              F.col("event_happened_at").isNotNull())
                     .select(timefn.utc_date("event_happened_at").alias("day"),
                             F.lit(kind).alias("kind"), "user_id"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    distinct = rows.distinct()
    return distinct.groupBy("day").agg(
        F.count_if(F.col("kind") == "player").alias("players"),
        F.count_if(F.col("kind") == "challenger").alias("challengers"),
        F.count_if(F.col("kind") == "signup").alias("signups"))


#: Which column carries the date of each feed, and whether it is a timestamp.
FRESHNESS_COLUMNS = {
    "country_report": ("date", False),
    "detailed_report": ("date", False),
    "network2_report": ("date", False),
    "login_events": ("login_at", True),
    "song_played": ("event_happened_at", True),
    "challenge_opened": ("event_happened_at", True),
}


def feed_freshness(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date,
                   max_lag_days: int = 2) -> DataFrame:
    """Per feed: latest date, days behind ``as_of``, and whether that is within the limit."""
    parts = []
    for name, (col, is_ts) in FRESHNESS_COLUMNS.items():
        latest = F.max(timefn.utc_date(col) if is_ts else F.col(col))
        parts.append(tables[name].agg(latest.alias("latest")).select(
            F.lit(name).alias("feed"), "latest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lag = F.datediff(F.lit(as_of), F.col("latest"))
    return out.select("feed", "latest", lag.cast("int").alias("lag_days"),
                      F.coalesce(lag <= F.lit(max_lag_days), F.lit(False)).alias("fresh"))


def with_event_date(df: DataFrame, table: str) -> DataFrame:
    """Add ``event_date``, the UTC date of the log's event time."""
    return df.withColumn("event_date", timefn.utc_date(schemas.EVENT_TIME[table]))


def write_event_layout(events: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each log as a new table partitioned by event date, clustered by user and event time.

    Rows are rebalanced on ``event_date`` so a day folder gets few files, while
    adaptive execution splits an oversized day across tasks instead of sending
    it to one.  Within a file rows are sorted by user and time, so min/max
    statistics let readers skip row groups for a user, and date filters prune
    whole folders.
    """
    paths = {}
    for name, df in events.items():
        t = schemas.EVENT_TIME[name]
        laid = (with_event_date(df, name)
                .hint("rebalance", "event_date")
                .sortWithinPartitions("event_date", "user_id", t))
        path = f"{out_dir.rstrip('/')}/{name}"
        laid.write.partitionBy("event_date").parquet(path)
        paths[name] = path
    return paths


def check_event_layout(spark: SparkSession, events: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Read all rows of each written log back and raise if they aren't the rows of its input.

    Rows are compared as a bag, by their number and the sum of their hashes.
    """
    for name, path in paths.items():
        back = read_event_layout(spark, path, name)
        values = [*back.columns, *(F.col(c).isNull() for c in back.columns)]
        digest = [F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))]
        if back.agg(*digest).first() != with_event_date(events[name], name).agg(*digest).first():
            raise ValueError(f"{path} doesn't hold the rows of {name}")


def read_event_layout(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a log written by :func:`write_event_layout`, with its declared types."""
    schema = T.StructType([*schemas.EVENT_LOGS[table].fields, T.StructField("event_date", T.DateType())])
    return sinks.read_table(spark, path, schema)


#: Rows that one bucket of all logs holds, about, and the fewest and most buckets.  One task sorts
#: a bucket several times over for the work per user, and all these sorts take memory at once.
BUCKET_ROWS, MIN_BUCKETS, MAX_BUCKETS = 500_000, 8, 50_000


def write_user_buckets(events: dict[str, DataFrame], out_dir: str, prefix: str,
                       bucket_rows: int = BUCKET_ROWS) -> None:
    """Store the logs as catalog tables bucketed by user, so that work per user never shuffles them.

    All logs share one number of buckets, and a bucket is sorted by user and
    time.  Users with more rows than an average bucket would hold up the task
    that reads theirs; they go to tables of their own that aren't bucketed.
    Table names are ``<prefix>_<log>`` and ``<prefix>_<log>_heavy``, and their
    files lie in the new folder ``out_dir``.
    """
    users = None
    for df in events.values():
        users = df.select("user_id") if users is None else users.unionByName(df.select("user_id"))
    counts = users.groupBy("user_id").count().checkpoint()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, -(-total // bucket_rows)))
    # At most as many users as buckets.
    heavy = counts.where(F.col("count") > max(1, total // buckets)).select(F.col("user_id").alias("heavy_id"))
    for name, df in events.items():
        is_heavy = F.col("user_id").eqNullSafe(F.col("heavy_id"))
        (df.join(heavy, is_heavy, "left_anti").repartition(buckets, "user_id")
           .write.format("parquet").option("path", f"{out_dir}/{name}")
           .bucketBy(buckets, "user_id").sortBy("user_id", schemas.EVENT_TIME[name]).saveAsTable(f"{prefix}_{name}"))
        (df.join(heavy, is_heavy, "left_semi")
           .write.format("parquet").option("path", f"{out_dir}/{name}_heavy").saveAsTable(f"{prefix}_{name}_heavy"))


def read_user_buckets(spark: SparkSession, prefix: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The logs stored by :func:`write_user_buckets`: those in buckets and those of heavy users.

    No user is in both, so results per user of the two parts can be put together.
    """
    return tuple({name: spark.table(f"{prefix}_{name}{part}").select(*schemas.EVENT_LOGS[name].fieldNames())
                  for name in schemas.EVENT_LOGS} for part in ("", "_heavy"))
