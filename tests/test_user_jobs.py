"""Sessions, active users, funnels, songs and bucketed logs on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from spark_marts.plans import active_users, activity, events, funnel, sessions
from spark_marts.session import new_work_dir
from spark_marts.sources import feeds, schemas

START = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)  # a Monday


def at(**after):
    return START + dt.timedelta(**after)


def log(spark, name, rows):
    """Rows as dicts; columns that a test doesn't need are null."""
    schema = schemas.EVENT_LOGS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def plays(spark, *rows):
    return log(spark, "song_played", [dict(zip(("user_id", "event_id", "event_happened_at", "song_name"), r)) for r in rows])


def challenges(spark, *rows):
    return log(spark, "challenge_opened", [dict(zip(("user_id", "event_id", "event_happened_at", "challenge_name"), r))
                                           for r in rows])


def test_sessions_end_with_a_pause(spark):
    half = dt.timedelta(minutes=30)
    tick = dt.timedelta(microseconds=1)
    times = [START, START + half - tick, START + 2 * half - tick, START + 3 * half]
    rows = [(1, i, t, "song") for i, t in enumerate(times)] + [(1, 0, START, "song"), (2, 9, START, None), (1, 8, None, "x"),
                                                              (None, 7, START, "x")]
    found = sessions.practice_sessions(plays(spark, *rows), challenges(spark, (1, 50, START + tick, "c")))
    got = sorted((r.user_id, r.plays, r.challenges, r.songs, (r.session_end - r.session_start)) for r in found.collect())
    zero = dt.timedelta(0)
    # Just below 30 minutes goes on; exactly 30 minutes and more start anew.
    assert got == [(1, 1, 0, 1, zero), (1, 1, 0, 1, zero), (1, 2, 1, 1, half - tick), (2, 1, 0, 0, zero)]


def test_sessions_go_on_over_weeks(spark):
    rows = [(1, i, START + dt.timedelta(minutes=20 * i), f"s{i % 3}") for i in range(3 * 7 * 72)]
    rows += [(1, 9000 + i, START + dt.timedelta(days=30 + 7 * i), None) for i in range(3)]
    got = sorted((r.session_start, r.plays) for r in
                 sessions.practice_sessions(plays(spark, *rows), challenges(spark)).collect())
    assert [n for _, n in got] == [1512, 1, 1, 1]


def test_repeats_in_a_session_of_two_weeks_count_once(spark):
    sunday = at(days=6, hours=11, minutes=50)
    # Weeks are cut on Thursdays at midnight, as the epoch began on one.
    wednesday = at(days=2, hours=11, minutes=50)
    rows = [(1, 1, wednesday, "a"), (1, 1, wednesday + dt.timedelta(minutes=15), "a"), (1, 2, wednesday, "b"), (2, 3, sunday, "a")]
    found = sessions.practice_sessions(plays(spark, *rows), challenges(spark, (1, 1, wednesday + dt.timedelta(minutes=20), "c")))
    assert sorted((r.user_id, r.plays, r.challenges, r.songs) for r in found.collect()) == [(1, 2, 1, 2), (2, 1, 0, 1)]
    # No event is repeated for each of the counts.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_active_users_of_any_period(spark):
    rows = [(u, u, at(days=d), "s") for u, d in [(1, 0), (1, 0), (2, 0), (2, 6), (3, 7), (1, 28), (None, 1)]]
    path = f"{new_work_dir(spark, 'days')}/days"
    active_users.write_summaries(active_users.daily_summaries([plays(spark, *rows[:4]), challenges(spark)]), path)
    for _ in range(2):  # the second time changes nothing
        active_users.add_events(spark, path, [plays(spark, *rows[3:])])
    stored = active_users.read_summaries(spark, path)
    got = {(r.day - START.date()).days: (r.active_1d, r.active_7d, r.active_28d)
           for r in active_users.rolling_active_users(stored).collect()}
    assert got == {0: (2, 2, 2), 6: (1, 2, 2), 7: (1, 2, 3), 28: (1, 1, 3)}
    assert active_users.active_between(stored, at(days=1).date(), at(days=7).date()) == 2
    assert active_users.active_between(stored, at(days=1).date(), at(days=5).date()) == 0


def test_active_users_are_close_for_many(spark):
    many = spark.range(200_000).selectExpr("id AS user_id", "timestamp'2024-03-04 12:00:00' + make_interval(0,0,0,int(id % 2)) "
                                           "AS event_happened_at")
    summaries = active_users.daily_summaries([many]).checkpoint()
    counts = {r.day.day: r for r in active_users.rolling_active_users(summaries).collect()}
    assert counts[5].active_1d == pytest.approx(100_000, rel=0.05)
    assert counts[5].active_7d == pytest.approx(200_000, rel=0.05)
    assert max(len(r.users) for r in summaries.collect()) < 300_000


def test_funnel_steps_need_those_before(spark):
    logins = log(spark, "login_events", [{"user_id": u, "login_at": START} for u in (1, 1, 2, 3, 4, 5)])
    opened = challenges(spark, (1, 1, START, "c"), (2, 2, at(hours=168), "c"), (3, 3, at(hours=168, microseconds=1), "c"),
                        (4, 4, at(hours=-1), "c"), (5, 5, at(hours=2), "c"))
    played = plays(spark, (1, 1, START, "tied"), (1, 2, at(hours=4), "s"), (1, 2, at(hours=4), "s"), (1, 3, at(hours=11), "s"),
                   (1, 4, at(hours=12), "next day"), (5, 5, at(hours=1), "before"), (4, 6, at(hours=3), "s"))
    got = [(r.step, r.users, r.pct_of_signups, r.median_hours) for r in
           funnel.onboarding_funnel(logins, played, opened).orderBy("step_no").collect()]
    assert got == [("signup", 5, 100, 0), ("challenge", 3, 60, 2), ("play", 1, 20, 4), ("return", 1, 20, 12)]


def test_median_of_even_odd_and_tied_groups(spark):
    rows = [("a", v) for v in (1, 5, 2, 100)] + [("b", v) for v in (7, 7, 7)] + [("c", v) for v in range(1001)] + [("d", None)]
    got = funnel.grouped_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", 10)
    assert {r.k: r["median"] for r in got.collect()} == {"a": 3.5, "b": 7, "c": 500}


def test_song_titles_that_differ_in_case_are_one(spark):
    rows = [(1, 1, at(seconds=1), "Song"), (1, 1, at(seconds=1), "Song"), (2, 2, START, " SONG "), (None, 3, None, "song"),
            (1, 4, START, None), (1, 5, START, "")]
    got = activity.song_performance(plays(spark, *rows), challenges(spark, (1, 9, START, "c")))
    assert {r.song: (r.plays, r.players, r.challenge_plays) for r in got.collect()} == {
        "song": (3, 2, 1), None: (1, 1, 0), "": (1, 1, 0)}
    # No play is repeated for each of the counts.
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()


def test_logs_in_buckets_are_not_shuffled(spark, sf001):
    prefix = "logs_" + uuid.uuid4().hex[:8]
    logs = feeds.load_events(spark, sf001)
    total = sum(df.count() for df in logs.values())
    events.write_user_buckets(logs, new_work_dir(spark, "buckets"), prefix)
    most, heavy = events.read_user_buckets(spark, prefix)
    assert sum(df.count() for df in [*most.values(), *heavy.values()]) == total
    busiest = logs["song_played"].groupBy("user_id").count().orderBy("count", ascending=False).first()[0]
    assert {r[0] for r in heavy["song_played"].select("user_id").distinct().collect()} <= {busiest}
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = activity.user_activity(most["login_events"], most["song_played"], most["challenge_opened"])
        assert "Exchange" not in dim._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)


def test_buckets_of_logs_stay_small(spark):
    prefix = "logs_" + uuid.uuid4().hex[:8]
    logins = spark.range(4_600_000).selectExpr("id AS user_id", "timestamp'2024-03-04 12:00:00' AS login_at")
    events.write_user_buckets({"login_events": logins}, new_work_dir(spark, "buckets"), prefix)
    rows = spark.sql(f"DESCRIBE EXTENDED {prefix}_login_events").where("col_name = 'Num Buckets'").first()
    assert int(rows.data_type) == 10
