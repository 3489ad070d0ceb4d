"""Planted faults for every kind of check, feed readers, and plan shape."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spark_marts import jobs
from spark_marts.plans import marketing, quality
from spark_marts.sources import feeds as feed_io
from spark_marts.sources import schemas, sinks

D = dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def dirty(spark):
    """Made-up feeds with one planted fault of each kind."""
    geo = [(1, "US", "United States", "Country"), (1, "US", "U.S.", "Country"),
           (2, None, "Nowhere", "Country"), (3, "CA", "Canada", "Planet"),
           (4, "CA", "Ontario", None), (None, "XX", "No id", "State")]
    hist = [(10, D, "alpha"), (None, D, "orphan")]
    country = [(D, 10, 1, Decimal("-1.00"), 10, 1), (D, 10, 2, Decimal("5.00"), 1, 9),
               (None, 11, 1, Decimal("1.00"), 1, 1), (D, 12, 99, None, 5, 1)]
    detailed = [(D, 10, 1, 77, Decimal("2.00"), 4, 1), (D, 13, 1, None, Decimal("1.00"), 2, 1)]
    n2 = [(5, None, D, Decimal("3.00"), 30, 3), (6, "brand_x", D, Decimal("1.00"), -5, 0)]
    return {
        "geo_dictionary": spark.createDataFrame(geo, schemas.GEO_DICTIONARY),
        "campaign_updates": spark.createDataFrame(hist, schemas.CAMPAIGN_UPDATES),
        "country_report": spark.createDataFrame(country, schemas.COUNTRY_REPORT),
        "detailed_report": spark.createDataFrame(detailed, schemas.DETAILED_REPORT),
        "network2_report": spark.createDataFrame(n2, schemas.NETWORK2_REPORT),
    }


def test_every_check_kind_catches_its_fault(dirty):
    mart = marketing.build_mart(dirty)
    report = {r["check"]: r["violations"] for r in quality.quality_report(dirty, mart).collect()}
    assert len(report) == 38 and set(report) == set(quality.check_names())
    assert report["campaign_updates:campaign_id:not_null"] == 1
    assert report["geo_dictionary:id:not_null"] == 1
    assert report["geo_dictionary:country_code:not_null"] == 1
    assert report["geo_dictionary:id:unique"] == 1
    assert report["geo_dictionary:location_type:accepted"] == 1
    assert report["country_report:date:not_null"] == 1
    assert report["country_report:spend:not_null"] == 1
    assert report["detailed_report:state_id:not_null"] == 1
    assert report["network2_report:campaign_name:not_null"] == 1
    # The negative country row is replaced by its group's state row, so only
    # network 2's negative impressions reach the mart.
    assert report["mart:*:non_negative"] == 1
    assert report["mart:*:clicks_le_impressions"] >= 1
    assert report["mart:*:network1_geo"] >= 1
    assert report["mart:*:network2_country"] == 1
    assert report["mart:*:grain"] >= 1
    assert report["mart:ad_network:accepted"] == 0
    for check in quality.check_names():
        rows = quality.offending_rows(check, dirty, mart).count()
        assert (rows > 0) == (report[check] > 0), check


def test_check_queries(dirty):
    mart = marketing.build_mart(dirty)
    assert quality.geo_id_duplicates(dirty["geo_dictionary"]).collect()[0]["n"] == 2
    assert [r[0] for r in quality.geo_type_violations(dirty["geo_dictionary"]).collect()] == \
        ["Planet"]
    unknown = marketing.unknown_geo_ids(dirty["country_report"], dirty["detailed_report"],
                                        dirty["geo_dictionary"])
    assert sorted(((r["feed"], r["role"], r["location_id"]) for r in unknown.collect()),
                  key=str) == sorted([("country_report", "country", 99),
                                      ("detailed_report", "state", None),
                                      ("detailed_report", "state", 77)], key=str)
    split = quality.quarantine_split(mart)
    assert split.count() == mart.count()
    assert split.where(F.size("failed_checks") == 0).count() + \
        split.where(F.size("failed_checks") > 0).count() == mart.count()


def test_csv_reader_round_trip_and_failfast(spark, tmp_path, sf001):
    geo = feed_io.load_table(spark, sf001, "geo_dictionary")
    out = str(tmp_path / "geo_csv")
    sinks.write_csv(geo, out)
    back = feed_io.read_feed(spark, out, "geo_dictionary", fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, geo.collect()), key=str)
    bad = tmp_path / "bad.csv"
    # Made-up malformed row: a word where a number belongs.
    bad.write_text("date,campaign_id,country_id,spend,impressions,clicks\n"
                   "2024-01-01,1,2,3.00,many,1\n")
    with pytest.raises(Exception):
        feed_io.read_feed(spark, str(bad), "country_report", fmt="csv").collect()
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("campaign_id,date,country_id,spend,impressions,clicks\n"
                       "1,2024-01-01,2,3.00,4,1\n")
    with pytest.raises(Exception):
        feed_io.read_feed(spark, str(swapped), "country_report", fmt="csv").collect()


def test_csv_keeps_every_text_and_refuses_malformed_files(spark, tmp_path, sf001):
    # Made-up names with everything that CSV treats specially.
    names = [None, "", " padded ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "\\N", "two\nlines",
             "cr\rhere", "crlf\r\n", "\n", "\r", "#x", "\t", "null", "é日本"]
    geo = spark.createDataFrame([(i, n, n, None) for i, n in enumerate(names)],
                                feed_io.schemas.GEO_DICTIONARY)
    csv = tmp_path / "csv"
    for name, feed in {**feed_io.load_feeds(spark, sf001), "geo_dictionary": geo}.items():
        sinks.write_csv(feed, f"{csv}/{name}.csv")
    back = feed_io.load_feeds(spark, feed_io.import_csv(spark, str(csv), str(tmp_path / "in")))
    assert sorted(map(tuple, back["geo_dictionary"].collect())) == sorted(map(tuple, geo.collect()))
    plain = feed_io.load_table(spark, sf001, "network2_report")
    assert back["network2_report"].exceptAll(plain).isEmpty() and plain.exceptAll(back["network2_report"]).isEmpty()
    for i, text in enumerate(["campaign_id,update_date,name\n1,2024-01-01\n", "campaign_id,update_date,name\n1,2024-01-01,a,b\n",
                              "campaign_id,update_date,name\n1,2024-01,a\n", "campaign_id,day,name\n1,2024-01-01,a\n",
                              "campaign_id,update_date,name\nx1,2024-01-01,a\n"]):
        folder = tmp_path / f"bad{i}"
        folder.mkdir()
        for name in feed_io.schemas.FEEDS:
            if name != "campaign_updates":
                (folder / f"{name}.csv").symlink_to(csv / f"{name}.csv")
        (folder / "campaign_updates.csv").write_text(text)
        with pytest.raises(Exception, match="MALFORMED|malformed|header"):
            feed_io.import_csv(spark, str(folder), str(tmp_path / f"refused{i}"))


def test_schema_change_is_refused(spark):
    a = spark.createDataFrame([(1, "x")], "user_id bigint, v string")
    b = spark.createDataFrame([(1, 2)], "user_id bigint, v bigint")
    with pytest.raises(ValueError):
        sinks.require_same_schema(a, b)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY_JOBS = ["network1_unified", "network_overview", "top_countries", "campaign_leaders",
             "closest_challenge_per_play", "attributed_minima_original",
             "plays_flagged_from_challenge", "challenge_play_pairs_2s", "user_signup_spine",
             "network1_residual", "marketing_mart_corrected", "reconcile_grains"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_stay_in_the_jvm_without_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_prune_columns(spark, sf001):
    plan = _plan(jobs.guitar_challenge_counts(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,event_id:bigint,instrument:string>" in plan
    assert "PushedFilters: [IsNotNull(instrument), EqualTo(instrument,guitar)]" in plan


def test_geo_lookups_are_broadcast(spark, sf001):
    plan = _plan(jobs.network1_unified(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2


def test_upsert_table_refuses_a_changed_shape_and_replays_cleanly(spark, tmp_path, sf001):
    from spark_marts.plans import incremental

    dim = incremental.build_activity(feed_io.load_events(spark, sf001))
    path = str(tmp_path / "dim")
    incremental.write_keyed_table(dim, path)
    updates = dim.limit(5).checkpoint(eager=True)
    incremental.upsert_table(spark, path, updates, schemas.ACTIVITY)
    once = sorted(map(tuple, incremental.read_keyed_table(spark, path, schemas.ACTIVITY)
                      .collect()), key=str)
    incremental.upsert_table(spark, path, updates, schemas.ACTIVITY)
    twice = sorted(map(tuple, incremental.read_keyed_table(spark, path, schemas.ACTIVITY)
                       .collect()), key=str)
    assert once == twice and len(once) == dim.count()
    with pytest.raises(ValueError):
        incremental.upsert_table(spark, path, updates.withColumn("extra", F.lit(1)),
                                 schemas.ACTIVITY)
