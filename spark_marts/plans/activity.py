"""The per-user activity dimension and its attribution parts.

Each user gets their first login (the spine), first and last song, count of
guitar challenges, and the first song played within two seconds after opening
a challenge.  Two variants exist:

* ``rewrite`` (default): one row per user; attribution takes each play's latest
  earlier challenge (by exact instant, millisecond gap at most 2,000) and then
  the user's earliest attributed play.
* ``original``: tied first logins each give a row, and attribution takes three
  independent minima (song, challenge name, play time) over every
  (play, challenge) pair with a millisecond gap in (0, 2000].

Every part is keyed by ``user_id``.  First/last picks and counts are partial
aggregates, so a user that owns a large share of the events is reduced before
the shuffle.  Attribution runs over (user, time bucket) partitions and never
materialises pairs, except in :func:`challenge_play_pairs`, whose output is
the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_marts.operators import aggregates, compare, ranking, temporal
from spark_marts.sources import schemas

TOLERANCE_MS = 2000
ACTIVITY_COLUMNS = schemas.ACTIVITY.fieldNames()
ATTRIBUTION_COLUMNS = ["first_challenge_song", "first_challenge",
                       "first_song_played_after_challenge_at"]


def signup_spine(logins: DataFrame) -> DataFrame:
    """One row per user_id: country and time of the earliest login (nulls last).

    Of logins tied on that time the smallest country counts, null only if all lack one.
    """
    first = F.min(F.struct(F.col("login_at").isNull().alias("no_time"), "login_at",
                           F.col("country").isNull().alias("no_country"), "country"))
    return logins.groupBy("user_id").agg(first.alias("first")).select(
        "user_id", "first.country", F.col("first.login_at").alias("first_login"))


def first_login_ties(logins: DataFrame) -> DataFrame:
    """Every login row at its user's earliest login time, ties and repeats kept."""
    return ranking.rows_at_min(logins, "user_id", "login_at").select(
        "user_id", "country", "login_at")


def first_song(plays: DataFrame) -> DataFrame:
    """Each user's earliest play: (user_id, song_name, first_played_at)."""
    return ranking.first_per_key(plays, "user_id", "event_happened_at", ["song_name"]).select(
        "user_id", "song_name", F.col("event_happened_at").alias("first_played_at"))


def last_song(plays: DataFrame) -> DataFrame:
    """Each user's latest play by event time: (user_id, song_name, last_played_at)."""
    return ranking.last_per_key(plays, "user_id", "event_happened_at", ["song_name"]).select(
        "user_id", "song_name", F.col("event_happened_at").alias("last_played_at"))


def challenge_counts(challenges: DataFrame, instrument: str = "guitar") -> DataFrame:
    """Distinct challenge events per user for one instrument, matched exactly."""
    return (challenges.where(F.col("instrument") == F.lit(instrument))
            .groupBy("user_id").agg(F.count_distinct("event_id").alias("challenge_times")))


def collapse_deliveries(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event: repeated deliveries merged, each field's non-null value kept.

    Deliveries of an event share their payload, but a delivery can lack a field;
    taking the non-null value of every field restores the event.  The aggregate
    combines copies map-side before its shuffle.
    """
    cols = [c for c in events.columns if c not in (key, "received_at")]
    return events.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def closest_challenge_per_play(plays: DataFrame, challenges: DataFrame,
                               tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Each play's latest strictly earlier challenge of the same user within tolerance.

    Each delivery is matched on its own values, so one without a user or time
    takes no part.  Of a play's matched deliveries, the one with the latest
    challenge counts.  Only the few matches are grouped, not the logs.
    """
    matched = temporal.asof_join(
        plays.select("user_id", "event_id", "song_name", "event_happened_at"),
        challenges.select("user_id", "event_id", "challenge_name", "event_happened_at"),
        ["user_id"], "event_happened_at", "event_happened_at",
        ["event_id", "challenge_name", "event_happened_at"], tolerance_ms, strict=True,
        precision="micros", how="inner", prefix="c_")
    best = F.max(F.struct(F.col("c_event_happened_at").alias("challenge_happened_at"),
                          F.col("c_event_id").alias("challenge_event_id"),
                          F.col("c_challenge_name").alias("challenge_name"),
                          F.col("event_happened_at").alias("song_played_at"), "song_name"))
    return (matched.groupBy("user_id", F.col("event_id").alias("song_event_id"))
            .agg(best.alias("best"))
            .select("user_id", "song_event_id", "best.song_name", "best.song_played_at",
                    "best.challenge_event_id", "best.challenge_name", "best.challenge_happened_at"))


def first_attributed_play(plays: DataFrame, challenges: DataFrame,
                          tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Each user's earliest attributed play, with the challenge it came from."""
    per_play = closest_challenge_per_play(plays, challenges, tolerance_ms)
    return ranking.first_per_key(per_play, "user_id", "song_played_at",
                                 ["song_name", "challenge_name"]).select(
        "user_id", F.col("song_name").alias("first_challenge_song"),
        F.col("challenge_name").alias("first_challenge"),
        F.col("song_played_at").alias("first_song_played_after_challenge_at"))


def challenge_play_pairs(plays: DataFrame, challenges: DataFrame,
                         tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Every (play, earlier challenge) pair of a user with a millisecond gap in (0, tol]."""
    pairs = temporal.band_pairs(plays, challenges, ["user_id"], "event_happened_at",
                                "event_happened_at", max_gap_ms=tolerance_ms, min_gap_ms=0,
                                left_cols=["event_id", "song_name"],
                                right_cols=["event_id", "challenge_name"])
    return pairs.select("user_id", F.col("l_event_id").alias("song_event_id"),
                        F.col("r_event_id").alias("challenge_event_id"),
                        F.col("l_song_name").alias("song_name"),
                        F.col("r_challenge_name").alias("challenge_name"), "gap_ms")


def attributed_minima(plays: DataFrame, challenges: DataFrame,
                      tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per user, independent minima over all qualifying (play, challenge) pairs.

    The minimum song and play time over pairs equal the minima over plays that
    take part in at least one pair, and the minimum challenge name the minimum
    over challenges that do.  One window pass flags both sides (no pair is
    built), and one aggregate takes the three minima.
    """
    flags = temporal.band_flags(plays, challenges, ["user_id"], "event_happened_at",
                                "event_happened_at", tolerance_ms,
                                left_cols=["song_name", "event_happened_at"],
                                right_cols=["challenge_name"])
    play = (F.col("side") == "left") & F.col("paired")
    challenge = (F.col("side") == "right") & F.col("paired")
    return (flags.groupBy("user_id").agg(
                F.min(F.when(play, F.col("l_song_name"))).alias("first_challenge_song"),
                F.min(F.when(challenge, F.col("r_challenge_name"))).alias("first_challenge"),
                F.min(F.when(play, F.col("l_event_happened_at")))
                 .alias("first_song_played_after_challenge_at"))
            .where(F.col("first_song_played_after_challenge_at").isNotNull())
            .select("user_id", *ATTRIBUTION_COLUMNS))


def plays_flagged_from_challenge(plays: DataFrame, challenges: DataFrame,
                                 tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """One row per play event id, flagged true when a challenge explains it."""
    flagged = temporal.asof_join(
        collapse_deliveries(plays.select("user_id", "event_id", "song_name",
                                         "event_happened_at")),
        challenges.select("user_id", "event_id", "event_happened_at"),
        ["user_id"], "event_happened_at", "event_happened_at", ["event_id"], tolerance_ms,
        strict=True, precision="micros", how="left", prefix="c_")
    return flagged.select("event_id", "user_id", "song_name", "event_happened_at",
                          F.col("c_event_id").isNotNull().alias("from_challenge"))


def user_challenge_flags(plays: DataFrame, challenges: DataFrame,
                         tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per user: distinct plays, how many started from a challenge, and whether any did."""
    flagged = plays_flagged_from_challenge(plays, challenges, tolerance_ms)
    return (flagged.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if("from_challenge").alias("plays_from_challenge"))
            .withColumn("any_from_challenge", F.col("plays_from_challenge") > 0))


def song_bounds(plays: DataFrame) -> DataFrame:
    """Each user's first and last song with their times, from one pass over the plays."""
    both = ranking.first_and_last_per_key(plays, "user_id", "event_happened_at",
                                          ["song_name"])
    return both.select("user_id", F.col("first_song_name"),
                       F.col("first_event_happened_at").alias("first_played_at"),
                       F.col("last_event_happened_at").alias("last_played_at"),
                       F.col("last_song_name").alias("last_played_song_name"))


def _song_parts(plays: DataFrame, challenges: DataFrame) -> list[DataFrame]:
    return [song_bounds(plays), challenge_counts(challenges)]


def user_activity(logins: DataFrame, plays: DataFrame, challenges: DataFrame,
                  variant: str = "rewrite", tolerance_ms: int = TOLERANCE_MS,
                  users: DataFrame | None = None) -> DataFrame:
    """The activity dimension, one of two variants (see the module docstring).

    Parts are left-joined onto the login spine, so users who never logged in
    are absent and missing parts are null (``challenge_times`` included).

    ``users`` (distinct ``user_id``) limits the result to these users.  Each part is
    limited, not the logs: Spark moves the filter down to the logs if the users
    are few enough to broadcast.  Many users are looked up after the events have
    been reduced, so that no task sorts all events of its users.
    """
    if variant == "rewrite":
        spine = signup_spine(logins)
        attribution = first_attributed_play(plays, challenges, tolerance_ms)
    elif variant == "original":
        spine = first_login_ties(logins).withColumnRenamed("login_at", "first_login")
        attribution = attributed_minima(plays, challenges, tolerance_ms)
    else:
        raise ValueError("variant must be 'rewrite' or 'original'")
    parts = [spine, *_song_parts(plays, challenges), attribution]
    if users is not None:
        parts = [part.join(users, "user_id", "left_semi") for part in parts]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "user_id", "left")
    return out.select(*ACTIVITY_COLUMNS)


def signup_cohorts(dim: DataFrame) -> DataFrame:
    """Weekly signup cohorts of the activity dimension and how far each got.

    ``cohort_week`` is the Monday on or before the UTC date of the first login.
    Per cohort: users, users who played a song, who played one right after a
    challenge, and who opened a guitar challenge, with each as a percentage of
    the cohort (rounded half away from zero).  Rows without a user id are left
    out; users whose login times are all null form a null cohort.
    """
    from spark_marts.functions import metrics, timefn

    users = dim.where(F.col("user_id").isNotNull()).withColumn(
        "cohort_week", timefn.week_start(timefn.utc_date("first_login")))
    agg = users.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("first_played_at").alias("players"),
        F.count("first_song_played_after_challenge_at").alias("from_challenge"),
        F.count("challenge_times").alias("guitar_users"))
    pct = {c: metrics.round_half_away(F.col(c) * F.lit(100.0) / F.col("users"))
           for c in ("players", "from_challenge", "guitar_users")}
    return agg.select("cohort_week", "users", "players", "from_challenge", "guitar_users",
                      pct["players"].alias("pct_players"),
                      pct["from_challenge"].alias("pct_from_challenge"),
                      pct["guitar_users"].alias("pct_guitar_users"))


def user_retention(logins: DataFrame, plays: DataFrame) -> DataFrame:
    """Weekly retention of signup cohorts.

    A user signs up at their earliest login; weeks start on Monday, in UTC.  Each
    cohort has a row for every week from its own (week 0) to that of the latest
    play in the log, also for weeks in which nobody played.
    """
    from spark_marts.functions import timefn

    def week(time):
        return timefn.week_start(timefn.utc_date(time))

    users = (logins.where("user_id IS NOT NULL AND login_at IS NOT NULL").groupBy("user_id")
             .agg(F.min("login_at").alias("first_login"))
             .select("user_id", week("first_login").alias("cohort_week")))
    played = (plays.where("user_id IS NOT NULL AND event_happened_at IS NOT NULL")
              .select("user_id", week("event_happened_at").alias("week")).distinct())
    active = (users.join(played, "user_id").where("week >= cohort_week")
              .groupBy("cohort_week", "week").agg(F.count("*").alias("active_users")))
    last = plays.select(F.max("event_happened_at").alias("t")).select(week("t")).scalar()
    weeks = (users.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
             .withColumn("last", last).where("cohort_week <= last")
             .withColumn("week", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)"))))
    counted = weeks.join(active, ["cohort_week", "week"], "left").withColumn(
        "active_users", F.coalesce("active_users", F.lit(0)).cast("long"))
    return counted.select(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        "cohort_users", "active_users",
        (F.lit(100.0) * F.col("active_users") / F.col("cohort_users")).alias("retention_pct"))


def challenge_conversion(challenges: DataFrame, plays: DataFrame,
                         tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per challenge name, how many distinct opens a play of the same user followed in time.

    A play counts for each open it follows.  Null is a name of its own.
    """
    flagged = temporal.asof_join(
        challenges.select("user_id", "event_id", "challenge_name", "event_happened_at"),
        plays.select("user_id", "event_happened_at"), ["user_id"], "event_happened_at",
        "event_happened_at", ["event_happened_at"], tolerance_ms, strict=True,
        direction="forward", precision="micros", how="left", prefix="p_")
    led = F.when(F.col("p_event_happened_at").isNotNull(), F.col("event_id"))
    counts = flagged.groupBy("challenge_name").agg(
        F.count_distinct("event_id").alias("opens"), F.count_distinct("user_id").alias("users"),
        F.count_distinct(led).alias("played_opens"))
    return counts.withColumn("conversion_pct", F.lit(100.0) * F.col("played_opens") / F.col("opens"))


def song_performance(plays: DataFrame, challenges: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per song, its plays, players and the plays that came right after a challenge.

    Titles that differ only in case or outer spaces are one song; null and ''
    are songs of their own.  An event whose deliveries differ in song counts for
    each of them.
    """
    led = (closest_challenge_per_play(plays, challenges, tolerance_ms)
           .select(F.col("song_event_id").alias("led_id")).distinct())
    rows = plays.select(F.lower(F.trim("song_name")).alias("song"), "event_id", "user_id")
    # Each distinct count has its own grouping: several in one would shuffle each play once for each count.
    played = (aggregates.spread(rows.select("song", "event_id"), ["event_id"]).join(led, F.col("event_id") == F.col("led_id"), "left")
              .groupBy("song", "event_id").agg(F.max("led_id").alias("led_id"))
              .groupBy("song").agg(F.count("event_id").alias("plays"), F.count("led_id").alias("challenge_plays")))
    players = rows.select("song", "user_id").distinct().groupBy("song").agg(F.count("user_id").alias("players"))
    return (played.alias("e").join(players.alias("p"), F.col("e.song").eqNullSafe(F.col("p.song")))
            .select("e.song", "plays", "players", "challenge_plays",
                    (F.lit(100.0) * F.col("challenge_plays") / F.col("plays")).alias("challenge_pct")))


def variant_diff(rewrite: DataFrame, original: DataFrame) -> DataFrame:
    """Per user: row counts of both variants and whether login and attribution agree."""
    diff = compare.diff_tables(rewrite, original, "user_id",
                               ["first_login", *ATTRIBUTION_COLUMNS],
                               a_name="rewrite", b_name="original")
    same_attr = F.lit(True)
    for c in ATTRIBUTION_COLUMNS:
        same_attr = same_attr & F.col(f"same_{c}")
    return diff.select("user_id", F.col("rewrite_rows").cast("long"),
                       F.col("original_rows").cast("long"),
                       F.col("same_first_login").alias("same_first_login"),
                       same_attr.alias("same_attribution"))
