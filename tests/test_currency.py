"""Currency conversion takes the latest rate on or before each fact's date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spark_marts.plans import currency


def test_rates_fill_forward_and_missing_rates_give_null(spark):
    # Made-up rates on Thursday and Friday only, and facts over a weekend.
    rates = spark.createDataFrame(
        [("EUR", dt.date(2024, 3, 7), Decimal("1.100000")),
         ("EUR", dt.date(2024, 3, 8), Decimal("1.200000")),
         ("USD", dt.date(2024, 3, 1), Decimal("1.000000"))],
        "currency string, rate_date date, rate decimal(12,6)")
    facts = spark.createDataFrame(
        [(dt.date(2024, 3, 6), "EUR", 1, Decimal("10.00")),
         (dt.date(2024, 3, 7), "EUR", 2, Decimal("10.00")),
         (dt.date(2024, 3, 10), "EUR", 3, Decimal("10.00")),
         (dt.date(2024, 3, 10), "USD", 4, Decimal("3.33")),
         (dt.date(2024, 3, 10), "GBP", 5, Decimal("1.00"))],
        "date date, currency string, campaign_id bigint, spend decimal(18,2)")
    got = {r["campaign_id"]: r["spend"]
           for r in currency.normalize_currency(facts, rates).collect()}
    assert got == {1: None, 2: Decimal("11.00"), 3: Decimal("12.00"), 4: Decimal("3.33"),
                   5: None}
