"""Practice sessions: runs of plays and opened challenges without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.operators import aggregates

PAUSE_MINUTES = 30
#: Microseconds of a week, into which each user's events are cut.
WEEK_US = 7 * 86_400_000_000


def practice_sessions(plays: DataFrame, challenges: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per session: user_id, session_start, session_end, plays, challenges, songs.

    A session goes on while the user's next event comes less than
    ``pause_minutes`` after the one before, over midnight and without a greatest
    length.  Plays and challenges are counted by event id and songs by name, so
    repeated deliveries change nothing.  Rows without a user or time are left out.

    Events are sorted and counted week by week, so a very active user doesn't fill
    one task.  Only the edges of a user's weeks are then compared, to continue
    sessions that were cut there, and only events of such sessions are dealt out
    again to be counted over several weeks.
    """
    pause = F.lit(pause_minutes * 60_000_000)
    rows = (plays.select("user_id", "event_happened_at", F.lit("play").alias("kind"), "event_id", "song_name")
            .unionByName(challenges.select("user_id", "event_happened_at", F.lit("challenge").alias("kind"), "event_id",
                                           F.lit(None).cast("string").alias("song_name")))
            .where("user_id IS NOT NULL AND event_happened_at IS NOT NULL")
            .withColumn("at", F.unix_micros("event_happened_at")).drop("event_happened_at")
            .withColumn("week", F.floor(F.col("at") / WEEK_US)))
    rows = aggregates.spread(rows, ["user_id", "week"])
    in_week = Window.partitionBy("user_id", "week").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_week) >= pause, F.lit(True))
    # A part of a session is named by the time of its first event.
    parts = rows.withColumn("starts", starts).withColumn("part", F.max(F.when(F.col("starts"), F.col("at"))).over(in_week))

    weeks = parts.groupBy("user_id", "week").agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"),
                                                 F.max("at").alias("last_at"))
    of_user = Window.partitionBy("user_id").orderBy("week")
    cut = F.coalesce(F.col("first_part") - F.lag("last_at").over(of_user) < pause, F.lit(False))
    weeks = weeks.withColumn("cut", cut)
    # The last part of a week starts a session unless it is the one that came over from the week before.
    begun = F.when(~(F.col("cut") & (F.col("first_part") == F.col("last_part"))), F.col("last_part"))
    earlier = F.last(begun, ignorenulls=True).over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    edges = (weeks.withColumns({"session": earlier, "goes_on": F.coalesce(F.lead("cut").over(of_user), F.lit(False))})
             .where("cut OR goes_on")
             .select("user_id", "week", "session", F.when(F.col("cut"), F.col("first_part")).alias("continued"),
                     F.when(F.col("goes_on"), F.col("last_part")).alias("unfinished")))

    event = F.struct("kind", F.col("event_id").alias("id"), F.lit(None).cast("string").alias("song"))
    song = F.struct(F.lit("song").alias("kind"), F.lit(None).cast("long").alias("id"), F.col("song_name").alias("song"))
    item = ["kind", "id", "song"]
    # With the week among the keys, the events stay in the tasks that sorted them.
    items = (parts.join(edges, ["user_id", "week"], "left")
             .select("user_id", "week", "at",
                     F.when(F.col("part") == F.col("continued"), F.col("session")).otherwise(F.col("part")).alias("session"),
                     F.coalesce(F.col("part").isin(F.col("continued"), F.col("unfinished")), F.lit(False)).alias("several_weeks"),
                     F.inline(F.when(F.col("song_name").isNull(), F.array(event)).otherwise(F.array(event, song))))
             .groupBy("user_id", "week", "session", "several_weeks", *item)
             .agg(F.min("at").alias("start"), F.max("at").alias("end")))
    span = [F.min("start").alias("start"), F.max("end").alias("end")]
    counts = {"plays": "kind = 'play' AND id IS NOT NULL", "challenges": "kind = 'challenge' AND id IS NOT NULL",
              "songs": "kind = 'song'"}
    # One row per session of a single week, and still one per item and week of the others.
    by_week = (items.groupBy("user_id", "week", "session", *(F.when(F.col("several_weeks"), F.col(c)).alias(f"of_{c}") for c in item))
               .agg(*span, *(F.count_if(F.expr(test)).alias(c) for c, test in counts.items())))
    return (by_week.groupBy("user_id", "session", *(f"of_{c}" for c in item)).agg(*span, *(F.max(c).alias(c) for c in counts))
            .groupBy("user_id", "session").agg(*span, *(F.sum(c).alias(c) for c in counts))
            .select("user_id", F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"), *counts))
