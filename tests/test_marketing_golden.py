"""Hand-worked marketing rows: the mart, its modes, checks and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spark_marts.plans import marketing, quality, reports
from spark_marts.sources import schemas

D = dt.date(2023, 1, 2)


@pytest.fixture(scope="module")
def feeds(spark):
    geo = [(1, "US", "United States", "Country"), (2, "CA", "Canada", "Country"),
           (11, "US", "California", "State"), (12, "US", "Texas", "State")]
    hist = [(100, dt.date(2023, 1, 1), "alpha"), (200, dt.date(2023, 1, 1), "beta"),
            (200, dt.date(2023, 1, 3), "beta_v2")]
    country = [(D, 100, 1, Decimal("100.00"), 1000, 50), (D, 100, 2, Decimal("20.00"), 0, 0),
               (D, 200, 2, Decimal("10.00"), 200, 4)]
    detailed = [(D, 100, 1, 11, Decimal("60.00"), 600, 30),
                (D, 100, 1, 12, Decimal("30.00"), 300, 10)]
    n2 = [(100, "ad_network_2_iOS_US_All_Match", D, Decimal("8.00"), 400, 16),
          (7, "brand", D, Decimal("5.00"), 10, 20)]
    return {
        "geo_dictionary": spark.createDataFrame(geo, schemas.GEO_DICTIONARY),
        "campaign_updates": spark.createDataFrame(hist, schemas.CAMPAIGN_UPDATES),
        "country_report": spark.createDataFrame(country, schemas.COUNTRY_REPORT),
        "detailed_report": spark.createDataFrame(detailed, schemas.DETAILED_REPORT),
        "network2_report": spark.createDataFrame(n2, schemas.NETWORK2_REPORT),
    }


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_default_mart(feeds):
    mart = marketing.build_mart(feeds)
    got = _rows(mart, ["ad_network", "campaign_id", "campaign_name", "country_code",
                       "state_name", "spend", "impressions", "clicks", "cpm", "cpc", "ctr"])
    expected = sorted([
        ("ad_network_1", 100, "alpha", "US", "California", Decimal("60.00"), 600, 30, 0.1, 2.0, 5.0),
        ("ad_network_1", 100, "alpha", "CA", None, Decimal("20.00"), 0, 0, 0.0, 0.0, 0.0),
        ("ad_network_1", 200, "beta", "CA", None, Decimal("10.00"), 200, 4, 0.05, 2.5, 2.0),
        ("ad_network_1", 200, "beta_v2", "CA", None, Decimal("10.00"), 200, 4, 0.05, 2.5, 2.0),
        ("ad_network_2", 100, "ad_network_2_iOS_US_All_Match", "US", None, Decimal("8.00"), 400,
         16, 0.02, 0.5, 4.0),
        ("ad_network_2", 7, "brand", "", None, Decimal("5.00"), 10, 20, 0.5, 0.25, 200.0),
    ], key=lambda r: tuple("" if v is None else str(v) for v in r))
    got = sorted(got, key=lambda r: tuple("" if v is None else str(v) for v in r))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:8] == e[:8]
        assert g[8:] == pytest.approx(e[8:])


def _network1_spend(mart):
    from pyspark.sql import functions as F

    return mart.where(F.col("ad_network") == "ad_network_1").agg(F.sum("spend")).first()[0]


def test_network1_totals_by_mode(feeds):
    assert _network1_spend(marketing.build_mart(feeds)) == Decimal("100.00")
    asof_states = marketing.build_mart(feeds, geo_mode="all_states", campaign_mode="asof")
    assert _network1_spend(asof_states) == Decimal("120.00")
    residual = marketing.build_mart(feeds, geo_mode="residual", campaign_mode="asof")
    assert _network1_spend(residual) == Decimal("130.00")
    us_residual = residual.where(
        "ad_network = 'ad_network_1' AND state_name IS NULL AND country_code = 'US'")
    res_rows = _rows(us_residual, ["spend", "impressions", "clicks"])
    assert res_rows == [(Decimal("10.00"), 100, 10)]
    names = _rows(asof_states.where("campaign_id = 200"), ["campaign_name"])
    assert names == [("beta",)]


def test_latest_campaign_names(feeds):
    latest = marketing.build_mart(feeds, campaign_mode="latest")
    names = _rows(latest.where("ad_network = 'ad_network_1' AND campaign_id = 200"),
                  ["campaign_name"])
    assert names == [("beta_v2",)]
    assert _network1_spend(latest) == Decimal("90.00")


def test_corrected_mart(feeds):
    mart = marketing.build_corrected_mart(feeds)
    brand = mart.where("campaign_id = 7").first()
    assert brand["country_code"] is None
    us = mart.where("state_name = 'California'").first()
    assert us["cpm"] == pytest.approx(100.0)


def test_quality_checks(feeds):
    mart = marketing.build_mart(feeds)
    assert _rows(quality.clicks_over_impressions(mart), ["campaign_id"]) == [(7,)]
    grain = quality.mart_duplicate_grain(mart).collect()
    assert [(r["campaign_id"], r["record_count"]) for r in grain] == [(200, 2)]
    assert quality.negative_metrics(mart).count() == 0
    assert quality.network1_geo_integrity(mart).count() == 0
    assert quality.network2_country_missing(mart).count() == 0
    assert _rows(quality.network2_country_missing(mart, blank_is_missing=True),
                 ["campaign_id"]) == [(7,)]


def test_completeness_and_cross_network(feeds):
    mart = marketing.build_mart(feeds)
    prof = {r["metric"]: r["value"] for r in reports.completeness_profile(mart).collect()}
    assert [prof[m] for m in reports.COMPLETENESS_METRICS] == [6, 1, 2, 0, 1]
    cross = reports.cross_network_geo(mart).collect()
    assert len(cross) == 1 and cross[0]["country_code"] == "US"
    assert cross[0]["network_1_spend"] == Decimal("60.00")
    assert cross[0]["network_2_spend"] == Decimal("8.00")
    assert (cross[0]["network_1_ctr"], cross[0]["network_2_ctr"]) == (5.0, 4.0)


def test_country_from_name_cases(spark):
    from spark_marts.functions import text

    # Made-up campaign names covering the extraction edge cases.
    names = [("Grow_iOS_CA_All_Exact_CPT",), ("grow_iOS_ca_All",), ("Grow_iOS_All_CA",),
             ("Grow_TV_US_CA_x",), ("Grow_NA_All_",), ("Grow-iOS-CA-All",), (None,)]
    df = spark.createDataFrame(names, "name string")
    got = [r[0] for r in df.select(text.country_from_name("name")).collect()]
    assert got == ["CA", "", "", "TV", "NA", "", None]


def test_rounding_is_scaled_half_away(spark):
    from spark_marts.functions import metrics

    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(metrics.round_half_away("x")).collect()]
    # 1.005 * 100 is just below 100.5 in binary, while 2.675 * 100 is exactly 267.5.
    assert got == [1.0, 2.68, 0.13, -0.13]
