"""Properties without expected-result SQL: brute force, refresh equals rebuild, conservation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spark_marts import jobs
from spark_marts.plans import activity, events, marketing
from spark_marts.sources import feeds as feed_io
from tests.compare import assert_same_bag, duck_rows
from tests.conftest import data_root

STABLE = ["user_id", "first_login", "first_played_at", "last_played_at", "challenge_times",
          "first_song_played_after_challenge_at"]


BRUTE_CLOSEST = """
WITH p AS (SELECT event_id, max(user_id) AS user_id, max(event_happened_at) AS t
           FROM song_played GROUP BY event_id),
m AS (
    SELECT p.user_id, p.event_id, max(c.event_happened_at) AS ct
    FROM p JOIN challenge_opened c ON c.user_id = p.user_id AND c.event_happened_at < p.t
     AND epoch_us(p.t) // 1000 - epoch_us(c.event_happened_at) // 1000 <= 2000
    GROUP BY ALL)
SELECT user_id, event_id, ct FROM m
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_asof_matches_brute_force(spark, which):
    folder = os.path.join(data_root(), which)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    got = jobs.closest_challenge_per_play(spark, folder).select(
        "user_id", "song_event_id", "challenge_happened_at")
    _, expected = duck_rows(BRUTE_CLOSEST, folder)
    assert_same_bag(got.collect(), expected, "closest")


def _stable(df):
    return df.select(*STABLE)


def test_batch_key_refresh_equals_rebuild(spark, sf01):
    refreshed = jobs.activity_upsert_by_batch_keys(spark, sf01)
    full = jobs.user_activity_dim(spark, sf01)
    assert_same_bag(_stable(refreshed).collect(), [tuple(r) for r in _stable(full).collect()],
                    "batch keys")


def test_stream_refresh_equals_rebuild(spark, sf01):
    streamed = jobs.activity_stream_refresh(spark, sf01)
    full = jobs.user_activity_dim(spark, sf01)
    assert_same_bag(_stable(streamed).collect(), [tuple(r) for r in _stable(full).collect()],
                    "activity stream")


def test_mart_refresh_equals_rebuild(spark, sf01):
    refreshed = jobs.mart_incremental_refresh(spark, sf01)
    full = jobs.marketing_mart_build(spark, sf01)
    assert_same_bag(refreshed.collect(), [tuple(r) for r in full.collect()], "mart refresh")


def test_mart_refresh_replay_changes_nothing(spark, sf01, tmp_path):
    from spark_marts.plans import incremental

    f = feed_io.load_feeds(spark, sf01)
    old, new = incremental.split_feeds_by_date(f, jobs.MART_CUTOFF)
    path = str(tmp_path / "mart")
    incremental.write_mart(marketing.build_mart(old), path)
    once = [tuple(r) for r in incremental.refresh_mart(spark, path, f, new).collect()]
    twice = incremental.refresh_mart(spark, path, f, new).collect()
    assert_same_bag(twice, once, "replay")
    empty = {k: v.where(F.lit(False)) for k, v in new.items()}
    assert_same_bag(incremental.refresh_mart(spark, path, f, empty).collect(), once, "no rows")


def _split_into_files(spark, src, dst, tables, pieces=3):
    """Copy tables into several files each, split by arrival order, to force batches."""
    for t in tables:
        df = feed_io.load_table(spark, src, t)
        order = "received_at" if "received_at" in df.columns else df.columns[0]
        ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
        for i in range(1, pieces + 1):
            part = ranked.where(F.col("_piece") == i).drop("_piece")
            out = os.path.join(os.path.dirname(dst), "parts", f"{t}_{i}")
            part.coalesce(1).write.mode("overwrite").parquet(out)
            produced = [n for n in os.listdir(out) if n.endswith(".parquet")]
            os.rename(os.path.join(out, produced[0]), os.path.join(dst, f"{t}-{i:03d}.parquet"))


def test_streams_are_split_invariant(spark, sf001, tmp_path):
    from spark_marts.plans import incremental
    from spark_marts.streaming import refresh

    src = str(tmp_path / "landing")
    os.makedirs(src)
    tables = ["login_events", "song_played", "challenge_opened", "geo_dictionary",
              "campaign_updates", "country_report", "detailed_report", "network2_report"]
    _split_into_files(spark, sf001, src, tables)

    plays = refresh.attributed_plays_stream(spark, src, str(tmp_path / "a"), 1)
    expected = jobs.closest_challenge_per_play(spark, sf001)
    cols = ["user_id", "song_event_id", "song_played_at", "challenge_happened_at"]
    assert_same_bag(plays.select(*cols).collect(),
                    [tuple(r) for r in expected.select(*cols).collect()], "attribution stream")

    dim = refresh.activity_stream_refresh(spark, src, str(tmp_path / "b"), 1)
    full = incremental.build_activity(feed_io.load_events(spark, sf001))
    assert_same_bag(_stable(dim).collect(), [tuple(r) for r in _stable(full).collect()],
                    "activity stream")

    mart = refresh.mart_stream_refresh(spark, src, str(tmp_path / "c"), 1)
    built = marketing.build_mart(feed_io.load_feeds(spark, sf001))
    assert_same_bag(mart.collect(), [tuple(r) for r in built.collect()], "mart stream")


def test_residual_conserves_country_totals(spark, sf01):
    f = feed_io.load_feeds(spark, sf01)
    facts = marketing.with_residuals(marketing.network1_facts(f["country_report"],
                                                              f["detailed_report"]))
    key = marketing.GROUP_KEY
    got = facts.groupBy(*key).agg(F.sum("spend").alias("s"))
    country = f["country_report"].groupBy(*key).agg(F.sum("spend").alias("c"))
    bad = got.join(country, key).where(~F.col("s").eqNullSafe(F.col("c")))
    assert bad.count() == 0


def test_all_states_law(spark, sf01):
    f = feed_io.load_feeds(spark, sf01)
    facts = marketing.keep_all_states(marketing.network1_facts(f["country_report"],
                                                               f["detailed_report"]))
    key = marketing.GROUP_KEY
    states = f["detailed_report"].groupBy(*key).agg(F.sum("spend").alias("s"))
    got = facts.groupBy(*key).agg(F.sum("spend").alias("g"))
    bad = got.join(states, key).where(~F.col("g").eqNullSafe(F.col("s")))
    assert bad.count() == 0


def test_variant_diff_law(spark, sf01):
    diff = jobs.activity_variant_diff(spark, sf01)
    ties = jobs.first_login_ties(spark, sf01).groupBy("user_id").count().where("count > 1")
    multi = diff.where("original_rows > 1").select("user_id")
    assert multi.join(ties, "user_id", "left_anti").count() == 0
    assert diff.where("rewrite_rows > 1").count() == 0


def test_quarantine_split_is_the_mart(spark, sf01):
    split = jobs.mart_quarantine_split(spark, sf01)
    mart = jobs.marketing_mart_build(spark, sf01)
    assert_same_bag(split.drop("failed_checks").collect(), [tuple(r) for r in mart.collect()],
                    "quarantine")
    checked = split.where(F.size("failed_checks") > 0)
    assert checked.where(F.array_contains("failed_checks", "non_negative")).count() == \
        jobs.negative_metrics(spark, sf01).count()


def test_event_layout_round_trip(spark, sf01, capsys):
    back = jobs.event_layout_write(spark, sf01)
    raw = feed_io.load_table(spark, sf01, "song_played")
    cols = raw.columns
    assert_same_bag(back.select(*cols).collect(), [tuple(r) for r in raw.collect()], "layout")
    for name in ("login_events", "challenge_opened"):
        raw = feed_io.load_table(spark, sf01, name)
        assert_same_bag(spark.table(f"{name}_by_date").select(*raw.columns).collect(),
                        [tuple(r) for r in raw.collect()], name)
    capsys.readouterr()
    back.where(F.col("event_date") == "2024-03-01").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan


@pytest.mark.parametrize("name", ["login_events", "challenge_opened"])
def test_event_layout_notices_lost_rows(spark, sf001, monkeypatch, name):
    write = events.write_event_layout
    monkeypatch.setattr(events, "write_event_layout",
                        lambda logs, out: write({**logs, name: logs[name].limit(5)}, out))
    with pytest.raises(ValueError, match=name):
        jobs.event_layout_write(spark, sf001)


def test_approx_overview_is_close(spark, sf01):
    exact = {r["ad_network"]: r for r in jobs.network_overview(spark, sf01).collect()}
    approx = {r["ad_network"]: r for r in jobs.network_overview_approx(spark, sf01).collect()}
    for k, e in exact.items():
        for c in ("num_campaigns", "num_countries"):
            if e[c] < 100:
                assert approx[k][c] == e[c]
            else:
                assert abs(approx[k][c] - e[c]) <= 0.05 * e[c]


def test_attribution_flags_agree(spark, sf01):
    flags = jobs.user_challenge_flags(spark, sf01)
    plays = jobs.plays_flagged_from_challenge(spark, sf01)
    assert plays.groupBy("event_id").count().where("count > 1").count() == 0
    total = flags.agg(F.sum("plays_from_challenge")).first()[0]
    assert total == plays.where("from_challenge AND user_id IS NOT NULL").count()
    per_play = activity.closest_challenge_per_play(
        feed_io.load_table(spark, sf01, "song_played"),
        feed_io.load_table(spark, sf01, "challenge_opened"))
    assert per_play.count() == plays.where("from_challenge").count()


def test_streams_resume_after_a_stop_and_ignore_replays(spark, sf001, tmp_path):
    from spark_marts.streaming import common, refresh

    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    tables = ["geo_dictionary", "campaign_updates", "country_report", "detailed_report",
              "network2_report"]
    _split_into_files(spark, sf001, staged, tables, pieces=2)
    for name in sorted(os.listdir(staged)):
        if name.endswith("-001.parquet"):
            os.rename(os.path.join(staged, name), os.path.join(landing, name))
    work = str(tmp_path / "work")
    refresh.mart_stream_refresh(spark, landing, work)
    # Later files arrive; the restarted stream picks up only what it has not seen.
    for name in sorted(os.listdir(staged)):
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    resumed = refresh.mart_stream_refresh(spark, landing, work)
    built = marketing.build_mart(feed_io.load_feeds(spark, sf001))
    expected = [tuple(r) for r in built.collect()]
    assert_same_bag(resumed.collect(), expected, "resumed mart stream")

    # Replaying batch 0 (the first files, as after a crash before its commit)
    # leaves the table as it was.
    streams = {t: spark.read.schema(refresh.schemas.ALL_TABLES[t])
               .parquet(os.path.join(landing, f"{t}-001.parquet")) for t in refresh.MART_TABLES}
    batch = common.tagged_union(streams)
    process = refresh.mart_batch(spark, f"{work}/raw", f"{work}/mart")
    process(batch, 0)
    process(batch, 0)
    again = common.read_if_exists(spark, f"{work}/mart", refresh.schemas.MART)
    assert_same_bag(again.collect(), expected, "replayed mart batch")


def test_mark_refresh_rebuilds_changed_users_and_keeps_the_rest(spark, sf01):
    from spark_marts.plans import incremental

    e = feed_io.load_events(spark, sf01)
    before, _ = incremental.split_by_arrival(e, jobs.ACTIVITY_CUTOFF)
    stored = incremental.build_activity(before).checkpoint(eager=True)
    changed = incremental.changed_users_by_marks(stored, e["song_played"],
                                                 e["challenge_opened"]).checkpoint(eager=True)
    refreshed = jobs.activity_incremental_refresh(spark, sf01)
    full = incremental.build_activity(e)
    mine = refreshed.join(changed, "user_id", "left_semi")
    assert_same_bag(mine.collect(), [tuple(r) for r in full.join(changed, "user_id",
                                                                 "left_semi").collect()],
                    "changed users")
    others = refreshed.join(changed, "user_id", "left_anti")
    assert_same_bag(others.collect(), [tuple(r) for r in stored.join(changed, "user_id",
                                                                     "left_anti").collect()],
                    "untouched users")
