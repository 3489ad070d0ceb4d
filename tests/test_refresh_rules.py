"""Refreshes equal rebuilds on rows that lack values, and read every layout of a table."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from spark_marts import jobs
from spark_marts.operators import temporal
from spark_marts.plans import activity, activity_summary, currency, incremental, marketing, reports
from spark_marts.sources import feeds, schemas, sinks
from spark_marts.streaming import common, refresh

T = dt.datetime(2024, 5, 1, 12, 0, 0)


def at(ms: int) -> dt.datetime:
    return T + dt.timedelta(milliseconds=ms)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def logs(spark):
    """Made-up deliveries: copies of one play that lack the user, the time or the song."""
    plays = [(7, 1, "x", None, at(9)), (None, 1, "x", at(1000), at(9)),
             (8, 2, None, at(1000), at(9)), (None, 2, "y", at(1000), at(9)), (9, 3, "z", at(500), at(9))]
    opens = [(u, 10 + u, "c", "guitar", at(0), at(9)) for u in (7, 8, 9)]
    logins = [(u, "DE", at(-5000), at(9)) for u in (7, 8, 9)]
    return {"login_events": spark.createDataFrame(logins, schemas.ALL_TABLES["login_events"]),
            "song_played": spark.createDataFrame(plays, schemas.ALL_TABLES["song_played"]),
            "challenge_opened": spark.createDataFrame(opens, schemas.ALL_TABLES["challenge_opened"])}


def test_each_delivery_is_matched_on_its_own_values(spark, logs):
    found = activity.closest_challenge_per_play(logs["song_played"], logs["challenge_opened"])
    assert [r[:3] for r in bag(found)] == [(8, 2, None), (9, 3, "z")]
    users = spark.createDataFrame([(7,), (8,), (9,)], "user_id long")
    assert bag(incremental.rebuild_users(logs, users)) == bag(incremental.build_activity(logs))


def test_a_rebuild_spreads_the_events_of_a_user(spark, logs):
    users = incremental.batch_users(logs).checkpoint()
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = incremental.rebuild_users(logs, users)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)
    # Plays and challenges are matched in tasks of a user and minute, not of a user.
    assert re.search(r"Exchange hashpartitioning\(_by_0#\d+L, _b#\d+L", plan)


def test_streams_read_tables_of_several_files_and_no_neighbours(spark, logs, tmp_path):
    for name, df in logs.items():
        df.repartition(3).write.parquet(f"{tmp_path}/in/{name}.parquet")
        df.write.parquet(f"{tmp_path}/in/{name}_old.parquet")
    source = f"{tmp_path}/in"
    got = refresh.attributed_plays_stream(spark, source, f"{tmp_path}/a")
    assert bag(got) == bag(activity.closest_challenge_per_play(logs["song_played"], logs["challenge_opened"]))
    assert bag(refresh.activity_stream_refresh(spark, source, f"{tmp_path}/b")) == bag(
        incremental.build_activity(logs))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        common.stream_table(spark, source, "country_report")


def test_changed_users_have_activity_after_the_marks(spark):
    stored = spark.createDataFrame([(1, at(0), at(100)), (2, at(1000), at(50))],
                                   "user_id long, last_played_at timestamp, "
                                   "first_song_played_after_challenge_at timestamp")
    rows = "user_id long, event_happened_at timestamp"
    plays = spark.createDataFrame([(1, at(999)), (2, at(1000)), (3, at(1001)), (None, at(2000)), (4, None)], rows)
    opens = spark.createDataFrame([(5, at(99)), (6, at(100)), (7, at(101)), (3, at(200))], rows)
    assert bag(incremental.changed_users_by_marks(stored, plays, opens)) == [(3,), (7,)]
    assert bag(incremental.changed_users_by_marks(stored.limit(0), plays, opens)) == []


def test_a_state_row_without_id_beats_the_country_row(spark):
    rows = [(dt.date(2024, 5, 1), 1, 2, None, Decimal("9.00"), 9, 9, "state"),
            (dt.date(2024, 5, 1), 1, 2, None, Decimal("1.00"), 1, 1, "country")]
    facts = spark.createDataFrame(rows, "date date, campaign_id long, country_id long, state_id long, "
                                        "spend decimal(18,2), impressions long, clicks long, "
                                        "report_granularity string")
    assert [r["report_granularity"] for r in marketing.priority_dedup(facts).collect()] == ["state"]


def test_a_repeated_quote_does_not_repeat_facts(spark):
    day = dt.date(2024, 5, 2)
    rates = spark.createDataFrame([("EUR", day, Decimal("1.1")), ("EUR", day, Decimal("1.2"))],
                                  "currency string, rate_date date, rate decimal(12,6)")
    facts = spark.createDataFrame([(day, "EUR", Decimal("10.00"))], "date date, currency string, spend decimal(18,2)")
    assert bag(currency.normalize_currency(facts, rates)) == [(day, Decimal("12.00"))]


def test_flags_are_right_when_many_rows_share_a_bucket(spark):
    left = spark.range(20_000).selectExpr("1L AS u", "timestamp_millis(id * 2) AS t")
    right = spark.range(20_000).selectExpr("1L AS u", "timestamp_millis(id * 2 + 10001) AS t")
    flags = temporal.band_flags(left, right, ["u"], "t", "t", 2000)
    counts = {tuple(r)[:2]: r["count"] for r in flags.groupBy("side", "paired").count().collect()}
    # Left rows from 10,002 ms to 39,998 ms follow a right row; right rows up to 39,997 ms precede a left one.
    assert counts == {("left", True): 14_999, ("left", False): 5001, ("right", True): 14_999, ("right", False): 5001}


def test_an_upsert_leaves_other_buckets_as_written(spark, logs, tmp_path):
    path = str(tmp_path / "dim")
    dim = incremental.build_activity(logs)
    incremental.write_keyed_table(dim, path, buckets=64)
    before = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "dim").glob("*/*.parquet")}
    incremental.upsert_table(spark, path, dim.where("user_id = 7"), schemas.ACTIVITY)
    after = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "dim").glob("*/*.parquet")}
    assert len(before) == 3 and len(before.items() & after.items()) == 2
    assert bag(incremental.read_keyed_table(spark, path, schemas.ACTIVITY)) == bag(dim)


def test_a_summary_follows_users_to_other_groups(spark, logs, tmp_path):
    dim, summary = str(tmp_path / "dim"), str(tmp_path / "summary")
    stored = incremental.build_activity(logs)
    incremental.write_keyed_table(stored, dim)
    activity_summary.write_summary(stored, summary)
    # Made-up late logins: all users of the stored group but one signed up earlier, elsewhere or nowhere known.
    late = spark.createDataFrame([(7, "FR", at(-10**9), at(10**6)), (8, None, at(-10**9), at(10**6)),
                                  (None, "DE", at(0), at(10**6)), (10, "DE", None, at(10**6))],
                                 schemas.ALL_TABLES["login_events"])
    batch = {name: df.limit(0) for name, df in logs.items()} | {"login_events": late}
    events = {**logs, "login_events": logs["login_events"].unionByName(late)}
    day, before = T.date(), (T - dt.timedelta(seconds=10**6)).date()
    for _ in range(2):  # a replay changes nothing
        activity_summary.refresh(spark, dim, summary, events, batch)
        got = {(r.country, r.signup_date, r.users, r.challenge_players)
               for r in activity_summary.read_summary(spark, summary).collect()}
        assert got == {("FR", before, 1, 0), (None, before, 1, 1), ("DE", day, 1, 1), ("DE", None, 1, 0)}
    moved = spark.createDataFrame([(9, "FR", at(-10**9), at(10**7))], schemas.ALL_TABLES["login_events"])
    events["login_events"] = events["login_events"].unionByName(moved)
    activity_summary.refresh(spark, dim, summary, events, {**batch, "login_events": moved})
    assert {r[:3] for r in bag(activity_summary.read_summary(spark, summary))} == {
        ("FR", before, 2), (None, before, 1), ("DE", None, 1)}


def test_a_second_build_takes_the_name_and_leaves_all_files(spark, sf001, tmp_path):
    (tmp_path / "mart").mkdir()
    (tmp_path / "mart" / "notes.txt").write_text("not the library's")
    spark.sql("CREATE OR REPLACE VIEW mart_by_name AS SELECT 1 AS earlier")
    first = jobs.stored_mart_reports(spark, sf001, str(tmp_path), "mart_by_name").collect()
    files = {f for f in tmp_path.rglob("*") if f.is_file()}
    again = jobs.stored_mart_reports(spark, sf001, str(tmp_path), "mart_by_name").collect()
    assert first == again and len(first) == 8
    assert files < {f for f in tmp_path.rglob("*") if f.is_file()}
    named, built = spark.table("mart_by_name"), jobs._mart(spark, sf001)
    assert named.dtypes == built.dtypes and bag(named) == bag(built)
    assert bag(reports.top_countries(named)) == bag(jobs.top_countries(spark, sf001))


def test_named_reports_show_the_latest_run_only(spark, sf001, tmp_path):
    jobs.stored_mart_reports(spark, sf001, str(tmp_path / "first"), "reports_by_name")
    before = {r.report: bag(spark.table(f"reports_by_name_{r.report}"))
              for r in jobs.stored_mart_reports(spark, sf001, str(tmp_path / "again"), "reports_by_name").collect()}
    assert len(before) == 8 and before["top_countries"] == bag(jobs.top_countries(spark, sf001))
    feeds = tmp_path / "feeds"
    for name in schemas.FEEDS:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name == "network2_report" else rows).write.parquet(f"{feeds}/{name}.parquet")
    counts = {r.report: r.rows for r in
              jobs.stored_mart_reports(spark, str(feeds), str(tmp_path / "other"), "reports_by_name").collect()}
    assert {r.ad_network for r in spark.table("reports_by_name_network_overview").collect()} == {
        r.ad_network for r in spark.table("reports_by_name").select("ad_network").distinct().collect()}
    assert counts["network_overview"] == 1 and counts["cross_network_geo"] == 0
    assert all(spark.table(f"reports_by_name_{name}").count() == n for name, n in counts.items())


def test_a_new_table_never_replaces_files(spark, tmp_path):
    path = sinks.write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        sinks.write_table(spark.range(5), path)
    assert sinks.read_table(spark, path).count() == 3


def test_a_new_dictionary_refreshes_only_the_dates_it_changes(spark, sf001):
    f = feeds.load_feeds(spark, sf001)
    new = spark.read.parquet(feeds.table_path(sf001, "geo_dictionary_new"))
    rebuilt = marketing.build_mart({**f, "geo_dictionary": new})
    assert bag(jobs.mart_incremental_geo_change(spark, sf001)) == bag(rebuilt)
    reordered = f["geo_dictionary"].orderBy("name")
    assert incremental.dates_with_changed_places(f, reordered).isEmpty()
