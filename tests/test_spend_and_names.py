"""Subtotals, unusual spend, estimates per place, name clashes and dictionary history on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_marts.operators.intervals import overlapping_pairs
from spark_marts.plans import campaign_names, geo_history, marketing, spend
from spark_marts.session import new_work_dir
from spark_marts.sources import feeds, schemas
from spark_marts.streaming import common

DAY = dt.date(2024, 3, 1)


def table(spark, name, rows):
    """Rows as dicts; columns that a test doesn't need are null."""
    schema = schemas.ALL_TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def report(spark, name, columns, rows):
    return table(spark, name, [dict(zip(columns, r)) for r in rows]).withColumn("spend", F.col("spend").cast("decimal(18,2)"))


def test_subtotals_add_up_level_by_level(spark, sf001):
    mart = marketing.build_mart(feeds.load_feeds(spark, sf001)).checkpoint()
    rows = spend.spend_subtotals(mart).collect()
    whole = mart.agg(F.sum("spend"), F.sum("clicks")).first()
    for level, keys in spend.LEVELS.items():
        for monthly in (True, False):
            own = [r for r in rows if r.level == level and (r.month_start is not None) == monthly]
            assert sum(r.spend or 0 for r in own) == whole[0] and sum(r.clicks or 0 for r in own) == whole[1]
        direct = mart.groupBy(*keys).agg(F.sum("spend").alias("s")).collect()
        assert (sorted(str((*[r[k] for k in keys], r.s)) for r in direct)
                == sorted(str((*[r[k] for k in keys], r.spend)) for r in own))


def test_a_jump_in_spend_is_found(spark):
    from decimal import Decimal

    days = [DAY + dt.timedelta(days=2 * i) for i in range(20)]  # every second day is missing
    rows = [(d, 7, Decimal(100 + i % 3)) for i, d in enumerate(days)]
    rows[15] = (days[15], 7, Decimal(150))
    rows += [(days[3], 8, Decimal(1)), (days[4], 8, Decimal(900))]
    country = table(spark, "country_report", [dict(zip(("date", "campaign_id", "spend"), r)) for r in rows])
    found = spend.spend_anomalies(country, table(spark, "network2_report", [])).collect()
    # 28 days before it hold 14 reports, whose median is 101 and spread 1 (half: 0.5 to 1).
    assert [(r.campaign_id, r.date, r.baseline_days, r["median"]) for r in found] == [(7, days[15], 14, 101.0)]
    edge = [dict(zip(("date", "id", "spend"), (DAY + dt.timedelta(days=i), 1, Decimal(s)))) for i, s in
            enumerate([10, 12, 10, 12, 10, 12, 10, 12, 19])]
    # Median 11 and spread 1: a distance of 8 isn't more than 8 times the spread.
    found = spend.spend_anomalies(table(spark, "country_report", []), table(spark, "network2_report", edge))
    assert found.where(F.col("date") == edge[-1]["date"]).count() == 0


def test_country_totals_are_split_over_places(spark):
    from decimal import Decimal

    country = table(spark, "country_report", [dict(zip(("date", "campaign_id", "country_id", "spend"), r)) for r in [
        (DAY, 1, 10, Decimal(90)), (DAY, 2, 10, Decimal(8)), (DAY + dt.timedelta(1), 1, 10, Decimal(10)), (DAY, 1, 20, Decimal(5)),
        (DAY, 3, 10, None)]])
    detailed = table(spark, "detailed_report", [dict(zip(("date", "campaign_id", "country_id", "state_id", "spend"), r)) for r in [
        (DAY, 1, 10, 100, Decimal(20)), (DAY, 1, 10, 101, Decimal(10)), (DAY, 1, 10, 102, Decimal(-5)), (DAY, 3, 10, 100, Decimal(-7))]])
    got = {(r.date.day, r.campaign_id, r.country_id, r.state_id): (round(r.spend, 6), r.basis)
           for r in spend.state_spend_estimate(country, detailed).collect()}
    assert got == {(1, 1, 10, 100): (60, "day"), (1, 1, 10, 101): (30, "day"),
                   (2, 1, 10, 100): (round(20 / 3, 6), "campaign"), (2, 1, 10, 101): (round(10 / 3, 6), "campaign"),
                   (1, 2, 10, 100): (round(8 * 13 / 23, 6), "country"), (1, 2, 10, 101): (round(80 / 23, 6), "country"),
                   (1, 1, 20, None): (5, "none"), (1, 3, 10, 100): (-7, "reported")}


def test_overlaps_equal_a_full_comparison(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.choice("xy"), i, DAY + dt.timedelta(days=(a := rng.randrange(300))), DAY + dt.timedelta(days=a + rng.randrange(-1, 90)))
            for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i int, first_day date, last_day date")
    got = sorted((r.a.i, r.b.i, r.first_day, r.last_day) for r in overlapping_pairs(df, df, ["k"]).collect())
    assert got == sorted((a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a in rows for b in rows
                         if a[0] == b[0] and a[2] <= a[3] and b[2] <= b[3] and max(a[2], b[2]) <= min(a[3], b[3]))


def test_campaigns_with_the_same_name(spark):
    updates = table(spark, "campaign_updates", [dict(zip(("campaign_id", "update_date", "name"), r)) for r in [
        (1, DAY, "n"), (1, DAY + dt.timedelta(10), None), (2, DAY + dt.timedelta(9), "n"), (3, DAY + dt.timedelta(10), "n"),
        (1, DAY + dt.timedelta(20), "n")]])
    second = table(spark, "network2_report", [{"id": 1, "campaign_name": "n", "date": DAY + dt.timedelta(d)} for d in (0, 5)])
    got = sorted((r.ad_network_a[-1], r.campaign_id_a, r.ad_network_b[-1], r.campaign_id_b, r.days)
                 for r in campaign_names.name_clashes(updates, second, DAY + dt.timedelta(21)).collect())
    assert got == [("1", 1, "1", 2, 3), ("1", 1, "1", 3, 2), ("1", 1, "2", 1, 6), ("1", 2, "1", 3, 12)]


def test_places_as_of_each_delivery(spark):
    def delivery(*names):
        return table(spark, "geo_dictionary", [{"id": i, "name": n} for i, n in names])

    path = f"{new_work_dir(spark, 'places')}/history"
    all_of_them = [delivery((1, "a"), (2, "b"), (2, "b"), (3, None)), delivery((1, "a"), (2, "B"), (3, None)),
                   delivery((1, "a"), (2, "b")), delivery((1, "a"), (2, "b"), (4, "d"))]
    geo_history.start_history(all_of_them[0], path)
    for number, rows in enumerate(all_of_them[1:], 2):
        for _ in range(2):  # the second time changes nothing
            geo_history.add_delivery(spark, path, rows, number)
    history = geo_history.read_history(spark, path)
    assert history.where("id = 2").count() == 3
    for number, rows in enumerate(all_of_them, 1):
        assert sorted(geo_history.places_at(history, number).collect(), key=str) == sorted(
            rows.select(*geo_history.VERSION).distinct().collect(), key=str)
    with pytest.raises(ValueError):
        geo_history.add_delivery(spark, path, delivery(), 5)


def test_only_a_missing_table_counts_as_not_written(spark):
    path = f"{new_work_dir(spark, 'stored')}/dim"
    assert common.read_if_exists(spark, path, schemas.ACTIVITY) is None
    spark.range(1).write.json(path)
    with pytest.raises(Exception, match="Parquet"):
        common.read_if_exists(spark, path, schemas.ACTIVITY).collect()
    with pytest.raises(Exception, match="nosuchscheme"):
        common.read_if_exists(spark, "nosuchscheme://x/y", schemas.ACTIVITY)
