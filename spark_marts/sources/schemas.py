"""Declared schemas of the raw feeds, event logs and built tables.

Fields stay nullable so that data-quality checks have something to find;
nullability and uniqueness are asserted after the build, not on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

SPEND = T.DecimalType(18, 2)

GEO_DICTIONARY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location_type", T.StringType()),
])

CAMPAIGN_UPDATES = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("update_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

COUNTRY_REPORT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("spend", SPEND),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

DETAILED_REPORT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("state_id", T.LongType()),
    T.StructField("spend", SPEND),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

NETWORK2_REPORT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("spend", SPEND),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("login_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SONG_PLAYED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("event_happened_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CHALLENGE_OPENED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("challenge_name", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("event_happened_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

NETWORK2_CURRENCIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("currency", T.StringType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("usd_rate", T.DecimalType(18, 6)),
    T.StructField("published_at", T.TimestampType()),
])

#: The five ad-network feeds, by table name.
FEEDS = {
    "geo_dictionary": GEO_DICTIONARY,
    "campaign_updates": CAMPAIGN_UPDATES,
    "country_report": COUNTRY_REPORT,
    "detailed_report": DETAILED_REPORT,
    "network2_report": NETWORK2_REPORT,
}

#: The three client event logs, by table name.
EVENT_LOGS = {
    "login_events": LOGIN_EVENTS,
    "song_played": SONG_PLAYED,
    "challenge_opened": CHALLENGE_OPENED,
}

#: Event time column of each log.
EVENT_TIME = {
    "login_events": "login_at",
    "song_played": "event_happened_at",
    "challenge_opened": "event_happened_at",
}

#: What converts spend to US dollars, by table name.
CURRENCY_TABLES = {
    "network2_currencies": NETWORK2_CURRENCIES,
    "exchange_rates": EXCHANGE_RATES,
}

ALL_TABLES = {**FEEDS, **EVENT_LOGS, **CURRENCY_TABLES}

MART = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ad_network", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state_type", T.StringType()),
    T.StructField("geo_granularity", T.StringType()),
    T.StructField("spend", SPEND),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("cpm", T.DoubleType()),
    T.StructField("cpc", T.DoubleType()),
    T.StructField("ctr", T.DoubleType()),
])

ACTIVITY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_login", T.TimestampType()),
    T.StructField("first_song_name", T.StringType()),
    T.StructField("first_played_at", T.TimestampType()),
    T.StructField("last_played_at", T.TimestampType()),
    T.StructField("last_played_song_name", T.StringType()),
    T.StructField("challenge_times", T.LongType()),
    T.StructField("first_challenge_song", T.StringType()),
    T.StructField("first_challenge", T.StringType()),
    T.StructField("first_song_played_after_challenge_at", T.TimestampType()),
])
