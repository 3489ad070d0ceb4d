"""Results do not depend on the session time zone: event dates are UTC dates."""

from __future__ import annotations

import pytest

from spark_marts import jobs

NAMES = ["late_event_profile", "daily_activity", "signup_cohorts", "weekly_summary",
         "user_activity_dim", "feed_freshness"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_any_session_zone(spark, sf001, name):
    def rows():
        return sorted(tuple(str(v) for v in r) for r in getattr(jobs, name)(spark, sf001).collect())

    base = rows()
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows() == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
