"""Freshness flags at the lag boundary, on tables the test builds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spark_marts.plans import events
from spark_marts.sources import schemas

UTC = dt.timezone.utc


def test_lag_boundary_and_empty_feed(spark):
    as_of = dt.date(2024, 7, 1)

    def day(n):
        return as_of - dt.timedelta(days=n)

    def at(n):
        return dt.datetime.combine(day(n), dt.time(23, 59), tzinfo=UTC)

    tables = {
        "country_report": spark.createDataFrame([(day(2), 1, 1, Decimal("1.00"), 1, 1)],
                                                schemas.COUNTRY_REPORT),
        "detailed_report": spark.createDataFrame([(day(3), 1, 1, 2, Decimal("1.00"), 1, 1)],
                                                 schemas.DETAILED_REPORT),
        "network2_report": spark.createDataFrame([], schemas.NETWORK2_REPORT),
        "login_events": spark.createDataFrame([(1, "FI", at(0), at(0))], schemas.LOGIN_EVENTS),
        "song_played": spark.createDataFrame([(1, 1, "s", None, at(1))], schemas.SONG_PLAYED),
        "challenge_opened": spark.createDataFrame([(1, 1, "c", "guitar", at(5), at(5))],
                                                  schemas.CHALLENGE_OPENED),
    }
    got = {r["feed"]: (r["latest"], r["lag_days"], r["fresh"])
           for r in events.feed_freshness(spark, tables, as_of, max_lag_days=2).collect()}
    assert got == {
        "country_report": (day(2), 2, True),
        "detailed_report": (day(3), 3, False),
        "network2_report": (None, None, False),
        "login_events": (day(0), 0, True),
        "song_played": (None, None, False),
        "challenge_opened": (day(5), 5, False),
    }
