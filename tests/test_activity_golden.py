"""Hand-worked activity rows for both variants, and the attribution boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_marts.plans import activity
from spark_marts.sources import schemas

UTC = dt.timezone.utc


def t(h, m, s=0, ms=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000 + us, tzinfo=UTC)


def naive(h, m, s=0):
    return t(h, m, s).replace(tzinfo=None)


RECEIVED = t(23, 0)


@pytest.fixture(scope="module")
def logs(spark):
    logins = [(1, "FI", t(9, 0), RECEIVED), (1, "SE", t(9, 30), RECEIVED),
              (2, "DE", t(9, 0), RECEIVED), (2, "FR", t(9, 0), RECEIVED),
              (3, "US", t(9, 0), RECEIVED)]
    plays = [(1, 10, "zebra", t(10, 0, 2), RECEIVED), (1, 11, "apple", t(10, 5, 1), RECEIVED),
             (2, 20, "mango", t(10, 0, 0), RECEIVED), (2, 21, "pear", t(10, 10, 2, 1), RECEIVED),
             (4, 40, "kiwi", t(10, 0, 0), RECEIVED)]
    challenges = [(1, 50, "a_far", "guitar", t(10, 0, 0), RECEIVED),
                  (1, 51, "z_near", "piano", t(10, 0, 1, 500), RECEIVED),
                  (1, 52, "m_late", "guitar", t(10, 5, 0), RECEIVED),
                  (2, 60, "same_time", "piano", t(10, 0, 0), RECEIVED),
                  (2, 61, "too_old", "piano", t(10, 10, 0), RECEIVED)]
    return (spark.createDataFrame(logins, schemas.LOGIN_EVENTS),
            spark.createDataFrame(plays, schemas.SONG_PLAYED),
            spark.createDataFrame(challenges, schemas.CHALLENGE_OPENED))


COLS = ["user_id", "country", "first_song_name", "last_played_song_name", "challenge_times",
        "first_challenge_song", "first_challenge", "first_song_played_after_challenge_at"]


def _rows(df):
    return sorted((tuple(r[c] for c in COLS) for r in df.collect()),
                  key=lambda r: tuple(str(v) for v in r))


def test_rewrite_variant(logs):
    got = {r[0]: r for r in _rows(activity.user_activity(*logs))}
    assert set(got) == {1, 2, 3}
    assert got[1] == (1, "FI", "zebra", "apple", 2, "zebra", "z_near", naive(10, 0, 2))
    assert got[2][0] == 2 and got[2][1] in ("DE", "FR")
    assert got[2][2:] == ("mango", "pear", None, None, None, None)
    assert got[3] == (3, "US", None, None, None, None, None, None)


def test_original_variant(logs):
    got = _rows(activity.user_activity(*logs, variant="original"))
    assert got == sorted([
        (1, "FI", "zebra", "apple", 2, "apple", "a_far", naive(10, 0, 2)),
        (2, "DE", "mango", "pear", None, None, None, None),
        (2, "FR", "mango", "pear", None, None, None, None),
        (3, "US", None, None, None, None, None, None),
    ], key=lambda r: tuple(str(v) for v in r))


def test_boundaries(spark):
    base = t(12, 0, 10)
    # Made-up plays 0 ms, 2000 ms, 2001 ms and 0.5 ms after a challenge.
    plays = [(9, 1, "exact_2000", base, RECEIVED), (9, 2, "over_2001", t(12, 1, 2, 1), RECEIVED),
             (9, 3, "same_instant", t(12, 2, 0), RECEIVED),
             (9, 4, "half_ms_later", t(12, 3, 0, 0, 500), RECEIVED)]
    challenges = [(9, 100, "c1", "piano", t(12, 0, 8), RECEIVED),
                  (9, 101, "c2", "piano", t(12, 1, 0), RECEIVED),
                  (9, 102, "c3", "piano", t(12, 2, 0), RECEIVED),
                  (9, 103, "c4", "piano", t(12, 3, 0, 0, 0), RECEIVED)]
    p = spark.createDataFrame(plays, schemas.SONG_PLAYED)
    c = spark.createDataFrame(challenges, schemas.CHALLENGE_OPENED)
    closest = {r["song_event_id"]: r["challenge_event_id"]
               for r in activity.closest_challenge_per_play(p, c).collect()}
    # Strictly earlier by the instant, gap of at most 2000 ms: the sub-millisecond
    # gap counts, equal instants do not.
    assert closest == {1: 100, 4: 103}
    pairs = {(r["song_event_id"], r["gap_ms"])
             for r in activity.challenge_play_pairs(p, c).collect()}
    # Millisecond gap in (0, 2000]: the sub-millisecond gap is 0 and does not pair.
    assert pairs == {(1, 2000)}


def test_bucket_edges_match_across_boundary(spark):
    # A made-up play 1.5 s after a challenge that sits just before a minute edge.
    plays = [(5, 1, "after_edge", dt.datetime(2024, 1, 1, 0, 1, 0, 700000, tzinfo=UTC),
              RECEIVED)]
    challenges = [(5, 9, "before_edge", "piano",
                   dt.datetime(2024, 1, 1, 0, 0, 59, 200000, tzinfo=UTC), RECEIVED)]
    p = spark.createDataFrame(plays, schemas.SONG_PLAYED)
    c = spark.createDataFrame(challenges, schemas.CHALLENGE_OPENED)
    assert [r["challenge_event_id"]
            for r in activity.closest_challenge_per_play(p, c).collect()] == [9]
    assert activity.attributed_minima(p, c).count() == 1
