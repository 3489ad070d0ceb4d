"""Incremental refresh of the activity dimension and the marketing mart.

Activity: changed users are found either from global high-water marks of the
stored dimension (the sketch: cheap, but it misses login-only users and late
events) or from the keys of the newly arrived batch (exact).  Changed users are
rebuilt from their full history, because first events and distinct counts do
not add up across batches, and upserted on ``user_id``.

The stored dimension is partitioned by a hash bucket of ``user_id``.  An upsert
rewrites only the buckets holding changed users: their merged rows are
checkpointed (which cuts the lineage to the files about to be replaced) and
written with dynamic partition overwrite.

Mart: a date is touched when a new report row carries it, or when a campaign
with a new name-history row has a row on it.  Touched dates are rebuilt from
all feed rows of those dates and replace their date partitions; every other
date keeps the files it had.  Rebuilding a whole date is needed because a late
state row can replace the country row chosen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_marts.plans import activity, marketing
from spark_marts.sources import schemas, sinks

USER_BUCKET = "user_bucket"
#: Buckets of the rows that a stream saves.
DEFAULT_USER_BUCKETS = 16
#: Rows of one bucket of a keyed table, about, and the fewest buckets.
ROWS_PER_BUCKET, MIN_BUCKETS = 200_000, 8


# --- activity ----------------------------------------------------------------

def high_water_marks(stored: DataFrame):
    """(P, C): latest ``last_played_at`` and latest attributed play of the stored table.

    Both are scalar subqueries evaluated once inside the consuming plan.
    """
    p = stored.select(F.max("last_played_at")).scalar()
    c = stored.select(F.max("first_song_played_after_challenge_at")).scalar()
    return p, c


def changed_users_by_marks(stored: DataFrame, plays: DataFrame, challenges: DataFrame
                           ) -> DataFrame:
    """Users with a play after P or a challenge after C; a null mark selects nobody."""
    p, c = high_water_marks(stored)
    late_plays = plays.where(F.col("event_happened_at") > p).select("user_id")
    late_challenges = challenges.where(F.col("event_happened_at") > c).select("user_id")
    return (late_plays.unionByName(late_challenges).where(F.col("user_id").isNotNull())
            .distinct())


def batch_users(batch: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null user ids appearing in any table of an arrived batch."""
    ids = [df.select("user_id") for df in batch.values()]
    out = ids[0]
    for df in ids[1:]:
        out = out.unionByName(df)
    return out.where(F.col("user_id").isNotNull()).distinct()


def rebuild_users(events: dict[str, DataFrame], users: DataFrame,
                  include_null_user: bool = False) -> DataFrame:
    """Activity rows of ``users`` recomputed from their full history.

    With ``include_null_user`` the row of the null ``user_id`` group (logins
    without a user) is rebuilt too; it never carries play or challenge parts.
    """
    rows = activity.user_activity(events["login_events"], events["song_played"],
                                  events["challenge_opened"], users=users)
    if not include_null_user:
        return rows
    none = F.lit(False)
    null_row = activity.user_activity(
        events["login_events"].where(F.col("user_id").isNull()),
        events["song_played"].where(none), events["challenge_opened"].where(none))
    return rows.unionByName(null_row)


def batch_has_null_user_logins(batch: dict[str, DataFrame]) -> bool:
    """Whether an arrived batch holds logins without a user id (one tiny action)."""
    return not batch["login_events"].where(F.col("user_id").isNull()).isEmpty()


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(USER_BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))


def stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(USER_BUCKET, T.LongType())])


def _layout_path(path: str) -> str:
    return f"{path.rstrip('/')}_layout"


def write_keyed_table(df: DataFrame, path: str, key: str = "user_id",
                      buckets: int | None = None, mode: str = "error") -> str:
    """Write a new table keyed by ``key``, partitioned by a hash bucket of the key.

    The number of buckets follows from the number of rows unless it is given.
    It is stored beside the table, so that later upserts find each key's bucket.
    """
    if buckets is None:
        df = df.checkpoint(eager=True)
        buckets = max(MIN_BUCKETS, 1 + df.count() // ROWS_PER_BUCKET)
    sinks.write_table(df.sparkSession.range(1).select(F.lit(buckets).alias("buckets")), _layout_path(path), mode=mode)
    return sinks.write_table(_bucketed(df, key, buckets).hint("rebalance", USER_BUCKET), path,
                             partition_by=[USER_BUCKET], sort_by=[key], mode=mode)


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return sinks.read_table(spark, path, stored_schema(schema)).drop(USER_BUCKET)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType,
                 key: str = "user_id") -> None:
    """Upsert ``updates`` into the keyed table at ``path``, rewriting touched buckets only.

    Replaying the same updates leaves the table as it was.
    """
    stored = sinks.read_table(spark, path, stored_schema(schema))
    sinks.require_same_schema(stored.drop(USER_BUCKET), updates)
    buckets = sinks.read_table(spark, _layout_path(path)).first()["buckets"]
    upd = _bucketed(updates, key, buckets).checkpoint(eager=True)
    # At most ``buckets`` ids: filtering on the partition column skips every
    # folder the updates do not touch.
    touched = [r[0] for r in upd.select(USER_BUCKET).distinct().collect()]
    keys = upd.select(F.col(key).alias("_upd_key"))
    kept = (stored.where(F.col(USER_BUCKET).isin(touched) if touched else F.lit(False))
            .join(keys, F.col(key).eqNullSafe(F.col("_upd_key")), "left_anti"))
    merged = kept.unionByName(upd).checkpoint(eager=True)
    sinks.replace_partitions(merged.hint("rebalance", USER_BUCKET), path, [USER_BUCKET],
                             sort_by=[key])


def split_by_arrival(events: dict[str, DataFrame], cutoff) -> tuple[dict, dict]:
    """(rows received before ``cutoff``, rows received at or after it) per log."""
    before = {n: df.where(F.col("received_at") < F.lit(cutoff)) for n, df in events.items()}
    after = {n: df.where(F.col("received_at") >= F.lit(cutoff)) for n, df in events.items()}
    return before, after


def build_activity(events: dict[str, DataFrame]) -> DataFrame:
    return activity.user_activity(events["login_events"], events["song_played"],
                                  events["challenge_opened"])


# --- mart --------------------------------------------------------------------

REPORTS = ("country_report", "detailed_report", "network2_report")


def split_feeds_by_date(feeds: dict[str, DataFrame], cutoff) -> tuple[dict, dict]:
    """(stored part, new part) of the feeds: reports by date, history by update date.

    History rows with a null update date belong to the stored part.  The geo
    dictionary is shared by both.
    """
    old, new = {}, {}
    for name in REPORTS:
        old[name] = feeds[name].where(F.col("date") < F.lit(cutoff))
        new[name] = feeds[name].where(~(F.col("date") < F.lit(cutoff)))
    hist = feeds["campaign_updates"]
    before = F.col("update_date").isNull() | (F.col("update_date") < F.lit(cutoff))
    old["campaign_updates"] = hist.where(before)
    new["campaign_updates"] = hist.where(~before)
    old["geo_dictionary"] = new["geo_dictionary"] = feeds["geo_dictionary"]
    return old, new


def touched_dates(all_feeds: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Dates carried by new report rows, plus every date holding a network 1 row of a
    campaign with a new history row."""
    dates = [new[n].select("date") for n in REPORTS]
    renamed = new["campaign_updates"].select("campaign_id").distinct()
    for n in ("country_report", "detailed_report"):
        dates.append(all_feeds[n].join(renamed, "campaign_id", "left_semi").select("date"))
    out = dates[0]
    for d in dates[1:]:
        out = out.unionByName(d)
    return out.where(F.col("date").isNotNull()).distinct()


def rebuild_dates(all_feeds: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """The mart rows of the given dates, rebuilt from all feed rows of those dates.

    The dates, at most one a calendar day, are collected, so that the scans of
    the reports skip the files and row groups of other days.
    """
    days = [r["date"] for r in dates.distinct().collect()]
    limited = dict(all_feeds)
    for n in REPORTS:
        limited[n] = all_feeds[n].where(F.col("date").isin(days) if days else F.lit(False))
    return marketing.build_mart(limited)


def write_mart(mart: DataFrame, path: str) -> str:
    """Write the mart as a new table partitioned by date."""
    return sinks.write_table(mart.hint("rebalance", "date"), path, partition_by=["date"])


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, schemas.MART)


def dates_with_changed_places(feeds: dict[str, DataFrame], new_dictionary: DataFrame) -> DataFrame:
    """Dates of network 1 rows whose country or place differs between two dictionary deliveries.

    A place differs when the rows with its id are not the same, repeats counted,
    so the order of a delivery doesn't matter.
    """
    old = feeds["geo_dictionary"]
    new = new_dictionary.select(*old.columns)
    changed = (old.exceptAll(new).select("id").unionByName(new.exceptAll(old).select("id"))
               .distinct().checkpoint(eager=True))
    dates = [feeds[table].join(changed, F.col(place) == F.col("id"), "left_semi").select("date")
             for table, place in (("country_report", "country_id"), ("detailed_report", "country_id"),
                                  ("detailed_report", "state_id"))]
    return dates[0].unionByName(dates[1]).unionByName(dates[2]).where("date IS NOT NULL").distinct()


def refresh_mart_places(spark: SparkSession, path: str, feeds: dict[str, DataFrame],
                        new_dictionary: DataFrame) -> DataFrame:
    """Replace the dates of the stored mart that a new dictionary delivery changes; return the table."""
    dates = dates_with_changed_places(feeds, new_dictionary)
    rebuilt = rebuild_dates({**feeds, "geo_dictionary": new_dictionary}, dates)
    sinks.replace_partitions(rebuilt.hint("rebalance", "date"), path, ["date"])
    return read_mart(spark, path)


def refresh_mart(spark: SparkSession, path: str, all_feeds: dict[str, DataFrame],
                 new: dict[str, DataFrame]) -> DataFrame:
    """Replace the touched date partitions of the stored mart; return the table."""
    dates = touched_dates(all_feeds, new).checkpoint(eager=True)
    rebuilt = rebuild_dates(all_feeds, dates)
    sinks.replace_partitions(rebuilt.hint("rebalance", "date"), path, ["date"])
    return read_mart(spark, path)
