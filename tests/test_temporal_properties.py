"""As-of and band joins against a brute-force search on random data.

Buckets are made narrow (just above the tolerance) so that many matches cross a
bucket edge, and the data includes null keys, null times, equal instants and
sub-millisecond gaps.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spark_marts.operators import temporal

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
TOL = 2000


def _rows(seed: int, n: int, id0: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        user = rnd.choice([1, 2, 3, None])
        micros = rnd.choice([rnd.randrange(0, 40_000_000), rnd.randrange(0, 40) * 1_000_000,
                             rnd.randrange(0, 40) * 1_000_000 + rnd.randrange(0, 1000)])
        ts = None if rnd.random() < 0.05 else BASE + dt.timedelta(microseconds=micros)
        out.append((user, id0 + i, ts))
    return out


def _ms(ts):
    us = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return us // 1000


def _brute_latest(left, right, strict_on: str, direction: str):
    """For each usable left row: the set of best right times (ties), or None."""
    out = {}
    for lu, lid, lt in left:
        if lu is None or lt is None:
            continue
        cands = []
        for ru, rid, rt in right:
            if ru != lu or rt is None:
                continue
            if direction == "backward":
                gap = _ms(lt) - _ms(rt)
                earlier = rt < lt if strict_on == "micros" else _ms(rt) < _ms(lt)
            else:
                gap = _ms(rt) - _ms(lt)
                earlier = rt > lt if strict_on == "micros" else _ms(rt) > _ms(lt)
            if earlier and gap <= TOL:
                cands.append(rt)
        if cands:
            best = max(cands) if direction == "backward" else min(cands)
            out[lid] = best
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("precision", ["micros", "millis"])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_equals_brute_force(spark, seed, precision, direction):
    left = _rows(seed, 120, 0)
    right = _rows(seed + 100, 120, 10_000)
    schema = "user_id bigint, event_id bigint, t timestamp"
    ldf = spark.createDataFrame(left, schema)
    rdf = spark.createDataFrame(right, schema)
    got = temporal.asof_join(ldf, rdf, ["user_id"], "t", "t", ["event_id", "t"], TOL,
                             strict=True, direction=direction, precision=precision,
                             how="inner", bucket_ms=TOL + 500)
    found = {r["event_id"]: r["r_t"].replace(tzinfo=dt.timezone.utc) for r in got.collect()}
    expected = _brute_latest(left, right, precision, direction)
    if precision == "millis":
        # Rows within one millisecond are tied in this mode; compare milliseconds.
        found = {k: _ms(v) for k, v in found.items()}
        expected = {k: _ms(v) for k, v in expected.items()}
    assert found == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_left_asof_keeps_every_left_row(spark, seed):
    left = _rows(seed, 80, 0)
    right = _rows(seed + 7, 80, 10_000)
    schema = "user_id bigint, event_id bigint, t timestamp"
    got = temporal.asof_join(spark.createDataFrame(left, schema),
                             spark.createDataFrame(right, schema), ["user_id"], "t", "t",
                             ["event_id"], TOL, how="left", bucket_ms=TOL + 1)
    assert sorted(r["event_id"] for r in got.collect()) == sorted(r[1] for r in left)


@pytest.mark.parametrize("seed", [6, 7])
def test_band_pairs_equal_brute_force(spark, seed):
    left = _rows(seed, 100, 0)
    right = _rows(seed + 11, 100, 10_000)
    schema = "user_id bigint, event_id bigint, t timestamp"
    got = temporal.band_pairs(spark.createDataFrame(left, schema),
                              spark.createDataFrame(right, schema), ["user_id"], "t", "t",
                              max_gap_ms=TOL, min_gap_ms=0, left_cols=["event_id"],
                              right_cols=["event_id"])
    pairs = sorted((r["l_event_id"], r["r_event_id"], r["gap_ms"]) for r in got.collect())
    expected = sorted((lid, rid, _ms(lt) - _ms(rt))
                      for lu, lid, lt in left for ru, rid, rt in right
                      if lu is not None and lu == ru and lt is not None and rt is not None
                      and 0 < _ms(lt) - _ms(rt) <= TOL)
    assert pairs == expected


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_band_flags_equal_brute_force(spark, seed):
    left = _rows(seed, 120, 0)
    right = _rows(seed + 13, 120, 10_000)
    schema = "user_id bigint, event_id bigint, t timestamp"
    got = temporal.band_flags(spark.createDataFrame(left, schema),
                              spark.createDataFrame(right, schema), ["user_id"], "t", "t",
                              TOL, left_cols=["event_id"], right_cols=["event_id"],
                              bucket_ms=TOL + 300)
    rows = got.collect()
    flagged_left = {r["l_event_id"] for r in rows if r["side"] == "left" and r["paired"]}
    flagged_right = {r["r_event_id"] for r in rows if r["side"] == "right" and r["paired"]}
    pairs = [(lid, rid) for lu, lid, lt in left for ru, rid, rt in right
             if lu is not None and lu == ru and lt is not None and rt is not None
             and 0 < _ms(lt) - _ms(rt) <= TOL]
    assert flagged_left == {p[0] for p in pairs}
    assert flagged_right == {p[1] for p in pairs}
    usable = sum(1 for u, _, t in left + right if u is not None and t is not None)
    assert len(rows) == usable
