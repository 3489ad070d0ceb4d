"""The stored event history: corrections, moves between users, replays, stops and pruned reads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spark_marts import jobs
from spark_marts.plans import event_history, incremental
from spark_marts.sources import feeds, schemas, sinks

NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)


def at(hours):
    return NOON + dt.timedelta(hours=hours)


def logs(spark, logins=(), plays=(), challenges=()):
    rows = {"login_events": logins, "song_played": plays, "challenge_opened": challenges}
    return {name: spark.createDataFrame(list(r), schemas.EVENT_LOGS[name]) for name, r in rows.items()}


def bag(df):
    return sorted(map(repr, df.collect()))


def history(spark, path):
    return {(r.kind, r.event_id): (r.user_id, r.name, r.deliveries, r.received_at.timestamp())
            for r in event_history.read_history(spark, path).collect()}


@pytest.fixture
def first(spark, tmp_path):
    """A history of two plays, one without a user, a challenge and a login delivered twice."""
    path = str(tmp_path / "history")
    event_history.start_history(logs(
        spark, logins=[(5, "FR", at(0), at(1)), (5, "FR", at(0), at(1)), (5, "FR", at(0), at(2)), (None, None, None, at(1))],
        plays=[(None, 1, "Song", at(0), at(1)), (5, 2, "Old", at(0), at(1))],
        challenges=[(6, 1, "Riff", "guitar", at(0), at(1))]), path)
    return path


def test_later_deliveries_correct_an_event_and_move_it_to_its_user(spark, first):
    batch = logs(spark, logins=[(5, "FR", at(0), at(9))],
                 plays=[(7, 1, None, at(0), at(5)), (7, 1, None, at(0), at(5)), (5, 2, "New", None, at(6)), (8, 3, "x", at(4), at(5))])
    for _ in range(2):  # a replay changes nothing
        event_history.add_batch(spark, first, batch)
        assert history(spark, first) == {
            ("play", 1): (7, "Song", 2, at(5).timestamp()), ("play", 2): (5, "New", 2, at(6).timestamp()),
            ("play", 3): (8, "x", 1, at(5).timestamp()), ("challenge", 1): (6, "Riff", 1, at(1).timestamp()),
            ("login", None): history(spark, first)["login", None]}
        logins = event_history.read_history(spark, first).where("kind = 'login'").collect()
        assert sorted((r.user_id or 0, r.deliveries) for r in logins) == [(0, 1), (5, 3)]
    assert [r.event_id for r in event_history.read_users(spark, first, [7]).collect()] == [1]


@pytest.mark.parametrize("done", ["old folder", "new folder"])
def test_a_run_that_stopped_between_two_folders_is_completed(spark, first, tmp_path, done):
    batch = logs(spark, plays=[(7, 1, None, at(0), at(5))])
    whole = str(tmp_path / "whole")
    spark.read.parquet(first).write.partitionBy(*event_history.PARTITIONS).parquet(whole)
    event_history.add_batch(spark, whole, batch)
    # The stopped run replaced only one of the two folders that the event touches.
    event = spark.read.schema(event_history.SCHEMA).parquet(whole).where("kind = 'play' AND event_id = 1")
    bucket = event.where("current" if done == "new folder" else "NOT current").first().user_bucket
    part = (spark.read.schema(event_history.SCHEMA).parquet(whole)
            .where(f"kind = 'play' AND user_bucket = {bucket}").checkpoint())
    sinks.replace_partitions(part, first, event_history.PARTITIONS)
    event_history.add_batch(spark, first, batch)
    assert bag(event_history.read_history(spark, first)) == bag(event_history.read_history(spark, whole))


def test_folders_of_other_users_stay_as_written(spark, first):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(first) for f in names if f.endswith(".parquet")}

    before = files()
    event_history.add_batch(spark, first, logs(spark, plays=[(5, 4, "x", at(4), at(5))]))
    gone = before - files()
    assert len(gone) == 1 and "kind=play" in gone.pop()
    event_history.add_batch(spark, first, logs(spark))
    assert len(files()) == len(before)


def test_a_few_users_are_read_from_their_buckets(spark, first):
    plan = event_history.read_users(spark, first, [5])._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "user_bucket" in filters and "xxhash64" not in filters


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    return bag(jobs.event_history_refresh(spark, sf001))


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 2, 1), dt.datetime(2030, 1, 1)])
def test_the_history_is_the_same_for_every_cutoff(spark, sf001, refreshed, cutoff):
    assert bag(jobs.event_history_refresh(spark, sf001, cutoff.replace(tzinfo=dt.timezone.utc))) == refreshed


def test_many_batches_equal_one(spark, sf001, refreshed, tmp_path):
    events, path = feeds.load_events(spark, sf001), str(tmp_path / "batches")
    rest, start = incremental.split_by_arrival(events, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    event_history.start_history(rest, path)
    for month in (3, 5, 12):
        batch, start = incremental.split_by_arrival(start, dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc))
        event_history.add_batch(spark, path, batch)
    assert bag(event_history.read_history(spark, path)) == refreshed


def test_events_are_grouped_in_one_shuffle(spark, sf001):
    rows = event_history._with_key(event_history.deliveries(feeds.load_events(spark, sf001))).selectExpr("*", "0 AS counted")
    plan = event_history._one_per_event(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
