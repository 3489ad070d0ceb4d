"""Runnable jobs: each reads the tables of a folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``<table>.parquet``).  Jobs that materialise tables write
them under a fresh folder of the session's checkpoint directory and return
what they read back, so a result always reflects what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.plans import (acquisition, active_users, activity, activity_summary, campaign_names, currency,
                               event_history, events, funnel, geo_history, incremental, marketing, quality, reports, sessions, spend)
from spark_marts.session import new_work_dir
from spark_marts.sources import feeds as feed_io
from spark_marts.sources import schemas, sinks

ACTIVITY_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
MART_CUTOFF = dt.date(2024, 6, 1)
FRESHNESS_AS_OF = dt.date(2024, 7, 1)
NAMES_AS_OF = dt.date(2024, 6, 30)


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return feed_io.load_feeds(spark, data_dir)


def _events(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return feed_io.load_events(spark, data_dir)


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.build_mart(_feeds(spark, data_dir))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feed_io.load_table(spark, data_dir, name)


# --- marketing mart ----------------------------------------------------------

def marketing_mart_build(spark: SparkSession, data_dir: str, target: str | None = None,
                         table: str | None = None) -> DataFrame:
    """Build the mart end to end and return it as written.

    Each run writes the tables ``mart`` and ``quality_report`` to a new folder in
    ``target``, by default the checkpoint directory.  ``table`` is the catalog
    name of the mart: from the end of the run it stands for the new mart instead
    of an earlier one, whose files stay until their owner removes them.

    Reads the five feeds with declared types, publishes the staged and
    intermediate relations as views, writes the mart, runs the 38 quality checks
    on the written table and stores their report beside it.  A failing check does
    not stop the build.
    """
    f = _feeds(spark, data_dir)
    feed_io.publish_view(marketing.stage_campaign_updates(f["campaign_updates"]),
                         "stg_campaign_updates")
    feed_io.publish_view(marketing.stage_geo_dictionary(f["geo_dictionary"]),
                         "stg_geo_dictionary")
    feed_io.publish_view(marketing.stage_country_report(f["country_report"]),
                         "stg_country_report")
    feed_io.publish_view(marketing.stage_detailed_report(f["detailed_report"]),
                         "stg_detailed_report")
    feed_io.publish_view(marketing.stage_network2_report(f["network2_report"]),
                         "stg_network2_report")
    n1 = feed_io.publish_view(
        marketing.unify_network1(f["country_report"], f["detailed_report"],
                                 f["geo_dictionary"], f["campaign_updates"]),
        "int_network1_unified")
    n2 = feed_io.publish_view(marketing.network2_with_geo(f["network2_report"]),
                              "int_network2_with_geo")
    work = new_work_dir(spark, "marketing_mart", target)
    incremental.write_mart(marketing.marketing_performance(n1, n2), f"{work}/mart")
    mart = incremental.read_mart(spark, f"{work}/mart")
    sinks.write_table(quality.quality_report(f, mart), f"{work}/quality_report")
    if table:
        sinks.name_table(spark, f"{work}/mart", table, schemas.MART)
    return feed_io.publish_view(mart, "marketing_mart")


def marketing_mart_from_csv(spark: SparkSession, csv_dir: str, target: str | None = None,
                            table: str | None = None) -> DataFrame:
    """Build the mart from the five feeds delivered as ``<csv_dir>/<table>.csv``.

    ``target`` and ``table`` are those of :func:`marketing_mart_build`; the
    imported feeds get a new folder in ``target`` too.
    """
    imported = feed_io.import_csv(spark, csv_dir, new_work_dir(spark, "csv_feeds", target))
    return marketing_mart_build(spark, imported, target, table)


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad report row with its spend converted to US dollars at the day's rate."""
    return currency.ad_spend_in_usd(_feeds(spark, data_dir), _table(spark, data_dir, "network2_currencies"),
                                    _table(spark, data_dir, "exchange_rates"))


def acquisition_cost_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad spend against signups and players, per month and country, with the cost per signup."""
    return acquisition.cost_by_country(
        normalize_currency(spark, data_dir), _table(spark, data_dir, "geo_dictionary"),
        _table(spark, data_dir, "login_events"), _table(spark, data_dir, "song_played"))


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, impressions and clicks from single places up to the grand total, per month and overall."""
    return spend.spend_subtotals(_mart(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a campaign's spend is far from its usual level."""
    return spend.spend_anomalies(_table(spark, data_dir, "country_report"), _table(spark, data_dir, "network2_report"))


def state_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1's country totals split over states, cities and districts."""
    return spend.state_spend_estimate(_table(spark, data_dir, "country_report"), _table(spark, data_dir, "detailed_report"))


def campaign_name_clashes(spark: SparkSession, data_dir: str, as_of: dt.date = NAMES_AS_OF) -> DataFrame:
    """Pairs of campaigns that carried the same name on the same days."""
    return campaign_names.name_clashes(_table(spark, data_dir, "campaign_updates"),
                                       _table(spark, data_dir, "network2_report"), as_of)


def geo_dictionary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the places in the geo dictionary, with the deliveries in which they were valid."""
    path = f"{new_work_dir(spark, 'geo_history')}/history"
    first = _table(spark, data_dir, "geo_dictionary")
    geo_history.start_history(first, path)
    second = spark.read.schema(first.schema).parquet(feed_io.table_path(data_dir, "geo_dictionary_new"))
    geo_history.add_delivery(spark, path, second, 2)
    return geo_history.read_history(spark, path)


def stored_mart_reports(spark: SparkSession, data_dir: str, target: str | None = None,
                        table: str | None = None) -> DataFrame:
    """Build the mart once as a table and answer the analyst reports from it.

    Each report is written as a table of its own, to a new folder in ``target``.
    ``target`` and ``table`` are those of :func:`marketing_mart_build`.  With a
    ``table`` name, each report gets the name ``<table>_<report>``, which then
    stands for the new report instead of an earlier run's.  Returns the number
    of rows of each report.
    """
    mart = marketing_mart_build(spark, data_dir, target, table)
    work = new_work_dir(spark, "stored_reports", target)
    answers = {"network_overview": reports.network_overview, "top_countries": reports.top_countries,
               "top_states": reports.top_states, "geo_coverage": reports.geo_coverage,
               "campaign_leaders": reports.campaign_leaders, "daily_trend": reports.daily_trend,
               "completeness_profile": reports.completeness_profile,
               "cross_network_geo": reports.cross_network_geo}
    written = {name: sinks.read_table(spark, sinks.write_table(report(mart), f"{work}/{name}"))
               for name, report in answers.items()}
    if table:
        for name, report in written.items():
            sinks.name_table(spark, f"{work}/{name}", f"{table}_{name}", report.schema)
    return spark.createDataFrame([(name, report.count()) for name, report in written.items()], "report string, rows long")


def network1_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 at one row per (date, campaign, country), state detail preferred,
    with campaign and place names."""
    f = _feeds(spark, data_dir)
    return marketing.unify_network1(f["country_report"], f["detailed_report"],
                                    f["geo_dictionary"], f["campaign_updates"])


def network2_with_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 2 in the shared shape, its country code taken from the campaign name."""
    return marketing.network2_with_geo(_table(spark, data_dir, "network2_report"))


def network1_priority_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1's two report grains reduced to one row per (date, campaign, country)."""
    f = _feeds(spark, data_dir)
    return marketing.priority_dedup(
        marketing.network1_facts(f["country_report"], f["detailed_report"]))


def network1_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 with every state row, and country rows only where no state row exists."""
    f = _feeds(spark, data_dir)
    return marketing.unify_network1(f["country_report"], f["detailed_report"],
                                    f["geo_dictionary"], f["campaign_updates"],
                                    geo_mode="all_states")


def network1_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 with every state row plus country-minus-states rows, so totals
    match the country report."""
    f = _feeds(spark, data_dir)
    return marketing.unify_network1(f["country_report"], f["detailed_report"],
                                    f["geo_dictionary"], f["campaign_updates"],
                                    geo_mode="residual")


def marketing_mart_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with all states plus residuals, date-correct names, null missing
    codes and cpm per thousand."""
    return marketing.build_corrected_mart(_feeds(spark, data_dir))


def campaign_name_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network 1 campaign's current name, from its newest history row."""
    return marketing.latest_campaign_names(_table(spark, data_dir, "campaign_updates"))


def campaign_name_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated network 1 facts with the campaign name in force on each fact's date."""
    f = _feeds(spark, data_dir)
    facts = marketing.priority_dedup(
        marketing.network1_facts(f["country_report"], f["detailed_report"]))
    return marketing.attach_campaign_asof(facts, f["campaign_updates"]).select(
        "date", "campaign_id", "country_id", "state_id", "campaign_name", "name_valid_from")


def campaign_name_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 spend under each campaign name while it was in force."""
    f = _feeds(spark, data_dir)
    return marketing.campaign_name_spend(f["country_report"], f["detailed_report"],
                                         f["campaign_updates"])


def reconcile_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """State sums against country totals per (date, campaign, country), with differences."""
    f = _feeds(spark, data_dir)
    return marketing.reconcile_grains(f["country_report"], f["detailed_report"])


def fill_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with missing country names filled from the dictionary's Country rows."""
    f = _feeds(spark, data_dir)
    return marketing.fill_country_names(marketing.build_mart(f), f["geo_dictionary"])


def campaign_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix, platform, country, audience, match and bid type parsed from network 2 names."""
    return marketing.campaign_attributes(_table(spark, data_dir, "network2_report"))


def unknown_geo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 report rows whose country or state id is not in the geo dictionary."""
    f = _feeds(spark, data_dir)
    return marketing.unknown_geo_ids(f["country_report"], f["detailed_report"],
                                     f["geo_dictionary"])


# --- reports -----------------------------------------------------------------

def network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both networks compared on campaigns, countries, totals and blended cpc and ctr."""
    return reports.network_overview(_mart(spark, data_dir))


def network_overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network comparison with sketch-based distinct counts for very large marts."""
    return reports.network_overview_approx(_mart(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most spend across both networks."""
    return reports.top_countries(_mart(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty named network 1 places with the most spend."""
    return reports.top_states(_mart(spark, data_dir))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and spend per network at country versus state granularity, with shares."""
    return reports.geo_coverage(_mart(spark, data_dir))


def campaign_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five campaigns by spend and five by ctr among campaigns with meaningful spend."""
    return reports.campaign_leaders(_mart(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals and ctr per network for the newest thirty (date, network) rows."""
    return reports.daily_trend(_mart(spark, data_dir))


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, rows with state detail, missing country names, zero spend and
    zero impressions."""
    return reports.completeness_profile(_mart(spark, data_dir))


def cross_network_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and ctr of both networks side by side in countries where both spend."""
    return reports.cross_network_geo(_mart(spark, data_dir))


def network_average_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network: totals and the unweighted mean of row-level ctr."""
    return reports.network_average_ctr(_mart(spark, data_dir))


def top_countries_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries by spend over rows with clicks, with unrounded blended cpc; top ten."""
    return reports.top_countries_clicked(_mart(spark, data_dir))


def state_average_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named place with its total spend and mean row ctr."""
    return reports.state_average_ctr(_mart(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart totals per (week, network, country) with KPIs recomputed from the sums."""
    return reports.period_summary(_mart(spark, data_dir), "week")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart totals per (month, network, country) with KPIs recomputed from the sums."""
    return reports.period_summary(_mart(spark, data_dir), "month")


# --- data quality ------------------------------------------------------------

def marketing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 38 checks; the mart is materialised once (a reliable checkpoint) and every
    mart check reads that copy instead of rebuilding it."""
    f = _feeds(spark, data_dir)
    return quality.quality_report(f, marketing.build_mart(f).checkpoint(eager=True))


def feed_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every feed column declared not null."""
    return quality.feed_not_null_violations(_feeds(spark, data_dir))


def mart_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that break a not-null rule."""
    return quality.mart_not_null_violations(_mart(spark, data_dir))


def geo_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids held by more than one dictionary row."""
    return quality.geo_id_duplicates(_table(spark, data_dir, "geo_dictionary"))


def geo_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location types outside the accepted list."""
    return quality.geo_type_violations(_table(spark, data_dir, "geo_dictionary"))


def mart_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart network and granularity values outside their accepted lists."""
    return quality.mart_accepted_values(_mart(spark, data_dir))


def negative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with negative spend, impressions or clicks."""
    return quality.negative_metrics(_mart(spark, data_dir))


def clicks_over_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows reporting more clicks than impressions."""
    return quality.clicks_over_impressions(_mart(spark, data_dir))


def network1_geo_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 1 mart rows lacking a country code or name."""
    return quality.network1_geo_integrity(_mart(spark, data_dir))


def network2_country_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 2 mart rows whose country code is null."""
    return quality.network2_country_missing(_mart(spark, data_dir))


def network2_country_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 2 mart rows with a null or empty country code."""
    return quality.network2_country_missing(_mart(spark, data_dir), blank_is_missing=True)


def mart_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart grains (date, network, campaign, country, state) held by several rows."""
    return quality.mart_duplicate_grain(_mart(spark, data_dir))


def mart_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean mart rows and quarantined rows to two tables; return both read back."""
    split = quality.quarantine_split(_mart(spark, data_dir))
    work = new_work_dir(spark, "quarantine")
    staged = split.checkpoint(eager=True)
    clean = staged.where(F.size("failed_checks") == 0).drop("failed_checks")
    incremental.write_mart(clean, f"{work}/mart")
    sinks.write_table(staged.where(F.size("failed_checks") > 0), f"{work}/quarantine")
    back_clean = incremental.read_mart(spark, f"{work}/mart").withColumn(
        "failed_checks", F.array().cast("array<string>"))
    back_bad = spark.read.parquet(f"{work}/quarantine").select(*split.columns)
    return back_clean.unionByName(back_bad)


# --- activity ----------------------------------------------------------------

def _write_activity(spark: SparkSession, dim: DataFrame, name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    incremental.write_keyed_table(dim, f"{work}/dim")
    return incremental.read_keyed_table(spark, f"{work}/dim", schemas.ACTIVITY)


def user_activity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity dimension (one row per user), written as a table keyed by user_id."""
    e = _events(spark, data_dir)
    return _write_activity(spark, incremental.build_activity(e), "activity")


def user_activity_dim_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original variant (tied first logins, independent minima), written as a table."""
    e = _events(spark, data_dir)
    dim = activity.user_activity(e["login_events"], e["song_played"], e["challenge_opened"],
                                 variant="original")
    work = new_work_dir(spark, "activity_original")
    sinks.write_table(dim, f"{work}/dim")
    return sinks.read_table(spark, f"{work}/dim", schemas.ACTIVITY)


def user_signup_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the country and time of the first login."""
    return activity.signup_spine(_table(spark, data_dir, "login_events"))


def first_login_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login row at its user's earliest login time, ties kept."""
    return activity.first_login_ties(_table(spark, data_dir, "login_events"))


def first_song_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first song played, with its time."""
    return activity.first_song(_table(spark, data_dir, "song_played"))


def last_song_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest song played, by event time."""
    return activity.last_song(_table(spark, data_dir, "song_played"))


def guitar_challenge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct guitar challenge-opened events per user."""
    return activity.challenge_counts(_table(spark, data_dir, "challenge_opened"))


def closest_challenge_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each play, the latest challenge of the same user in the two seconds before it."""
    e = _events(spark, data_dir)
    return activity.closest_challenge_per_play(e["song_played"], e["challenge_opened"])


def challenge_play_pairs_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (play, earlier challenge) pair of a user with a gap in (0, 2000] ms."""
    e = _events(spark, data_dir)
    return activity.challenge_play_pairs(e["song_played"], e["challenge_opened"])


def first_attributed_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earliest play that followed a challenge within two seconds."""
    e = _events(spark, data_dir)
    return activity.first_attributed_play(e["song_played"], e["challenge_opened"])


def attributed_minima_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, independent minima of song, challenge name and play time over qualifying pairs."""
    e = _events(spark, data_dir)
    return activity.attributed_minima(e["song_played"], e["challenge_opened"])


def plays_flagged_from_challenge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play flagged as started from a challenge or not."""
    e = _events(spark, data_dir)
    return activity.plays_flagged_from_challenge(e["song_played"], e["challenge_opened"])


def user_challenge_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: plays, plays started from a challenge, and whether any was."""
    e = _events(spark, data_dir)
    return activity.user_challenge_flags(e["song_played"], e["challenge_opened"])


def activity_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the two activity variants disagree, user by user."""
    e = _events(spark, data_dir)
    rewrite = incremental.build_activity(e)
    original = activity.user_activity(e["login_events"], e["song_played"],
                                      e["challenge_opened"], variant="original")
    return activity.variant_diff(rewrite, original)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly signup cohorts with the share that played, played from a challenge,
    and opened guitar challenges."""
    return activity.signup_cohorts(incremental.build_activity(_events(spark, data_dir)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who signed up in a week, how many played in each week after."""
    return activity.user_retention(_table(spark, data_dir, "login_events"),
                                   _table(spark, data_dir, "song_played"))


def challenge_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per challenge: opens, users, and opens that led to a song play within two seconds."""
    return activity.challenge_conversion(_table(spark, data_dir, "challenge_opened"),
                                         _table(spark, data_dir, "song_played"))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven checks of the stored activity dimension and its logs."""
    return quality.activity_quality_report(user_activity_dim(spark, data_dir), _events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct players, challenge openers and signups."""
    return events.daily_activity(_events(spark, data_dir))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and event date: rows, rows arriving over an hour late, and the largest delay."""
    return events.late_event_profile(_events(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str,
                   as_of: dt.date = FRESHNESS_AS_OF, max_lag_days: int = 2) -> DataFrame:
    """How many days each report feed and event log lags behind ``as_of``."""
    tables = {**_feeds(spark, data_dir), **_events(spark, data_dir)}
    return events.feed_freshness(spark, tables, as_of, max_lag_days)


def event_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three logs partitioned by event date; return plays read back.

    Each written table is read back, compared with its log and published as
    ``<table>_by_date``.
    """
    work = new_work_dir(spark, "event_layout")
    logs = _events(spark, data_dir)
    paths = events.write_event_layout(logs, work)
    events.check_event_layout(spark, logs, paths)
    back = {name: feed_io.publish_view(events.read_event_layout(spark, path, name), f"{name}_by_date")
            for name, path in paths.items()}
    return back["song_played"]


def user_activity_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity dimension from event logs that are stored in buckets by user, without shuffling them.

    The stored logs serve any other work per user as well; see
    :func:`events.read_user_buckets`.
    """
    work = new_work_dir(spark, "user_buckets")
    prefix = "logs_" + work.rsplit("-", 1)[-1]
    events.write_user_buckets(_events(spark, data_dir), work, prefix)
    most, heavy = events.read_user_buckets(spark, prefix)
    return incremental.build_activity(most).unionByName(incremental.build_activity(heavy))


def event_history_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = ACTIVITY_CUTOFF) -> DataFrame:
    """One history of all users' events without repeated deliveries, stored as of ``cutoff`` and then brought up to date."""
    path = f"{new_work_dir(spark, 'event_history')}/events"
    before, after = incremental.split_by_arrival(_events(spark, data_dir), cutoff)
    event_history.start_history(before, path)
    event_history.add_batch(spark, path, after)
    return event_history.read_history(spark, path)


def practice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's plays and challenges grouped into sessions that end with a pause of 30 minutes."""
    e = _events(spark, data_dir)
    return sessions.practice_sessions(e["song_played"], e["challenge_opened"])


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each day and in the 7 and 28 days up to it, from stored daily summaries."""
    e = _events(spark, data_dir)
    path = f"{new_work_dir(spark, 'active_users')}/days"
    active_users.write_summaries(active_users.daily_summaries([e["song_played"], e["challenge_opened"]]), path)
    return active_users.rolling_active_users(active_users.read_summaries(spark, path))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup week, how many new users open a challenge, play after it and come back another day."""
    e = _events(spark, data_dir)
    return funnel.onboarding_funnel(e["login_events"], e["song_played"], e["challenge_opened"])


def song_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: plays, players, and how many plays came from challenges."""
    e = _events(spark, data_dir)
    return activity.song_performance(e["song_played"], e["challenge_opened"])


# --- incremental refresh -----------------------------------------------------

def _stored_activity(spark: SparkSession, e: dict[str, DataFrame], cutoff, name: str) -> str:
    before, _ = incremental.split_by_arrival(e, cutoff)
    path = f"{new_work_dir(spark, name)}/dim"
    incremental.write_keyed_table(incremental.build_activity(before), path)
    return path


def changed_users(spark: SparkSession, data_dir: str, cutoff=ACTIVITY_CUTOFF) -> DataFrame:
    """Users with activity after the stored dimension's high-water marks."""
    e = _events(spark, data_dir)
    path = _stored_activity(spark, e, cutoff, "changed_users")
    stored = incremental.read_keyed_table(spark, path, schemas.ACTIVITY)
    return incremental.changed_users_by_marks(stored, e["song_played"], e["challenge_opened"])


def activity_incremental_refresh(spark: SparkSession, data_dir: str,
                                 cutoff=ACTIVITY_CUTOFF) -> DataFrame:
    """Refresh by high-water marks: rebuild users with newer plays or challenges."""
    e = _events(spark, data_dir)
    path = _stored_activity(spark, e, cutoff, "activity_marks")
    stored = incremental.read_keyed_table(spark, path, schemas.ACTIVITY)
    users = incremental.changed_users_by_marks(stored, e["song_played"], e["challenge_opened"])
    updates = incremental.rebuild_users(e, users.checkpoint(eager=True))
    incremental.upsert_table(spark, path, updates, schemas.ACTIVITY)
    return incremental.read_keyed_table(spark, path, schemas.ACTIVITY)


def activity_upsert_by_batch_keys(spark: SparkSession, data_dir: str,
                                  cutoff=ACTIVITY_CUTOFF) -> DataFrame:
    """Exact refresh: rebuild every user seen in the rows that arrived after ``cutoff``."""
    e = _events(spark, data_dir)
    path = _stored_activity(spark, e, cutoff, "activity_batch")
    _, batch = incremental.split_by_arrival(e, cutoff)
    users = incremental.batch_users(batch).checkpoint(eager=True)
    updates = incremental.rebuild_users(
        e, users, include_null_user=incremental.batch_has_null_user_logins(batch))
    incremental.upsert_table(spark, path, updates, schemas.ACTIVITY)
    return incremental.read_keyed_table(spark, path, schemas.ACTIVITY)


def activity_summary_refresh(spark: SparkSession, data_dir: str, cutoff=ACTIVITY_CUTOFF) -> DataFrame:
    """Store the dimension and its summary as of ``cutoff``, then refresh the groups of changed users."""
    e = _events(spark, data_dir)
    dim = _stored_activity(spark, e, cutoff, "activity_summary")
    summary = f"{new_work_dir(spark, 'activity_summary')}/summary"
    activity_summary.write_summary(incremental.read_keyed_table(spark, dim, schemas.ACTIVITY), summary)
    activity_summary.refresh(spark, dim, summary, e, incremental.split_by_arrival(e, cutoff)[1])
    return activity_summary.read_summary(spark, summary)


def mart_incremental_refresh(spark: SparkSession, data_dir: str,
                             cutoff: dt.date = MART_CUTOFF) -> DataFrame:
    """Store the mart as of ``cutoff``, then rebuild only the dates new rows touch."""
    f = _feeds(spark, data_dir)
    old, new = incremental.split_feeds_by_date(f, cutoff)
    path = f"{new_work_dir(spark, 'mart_refresh')}/mart"
    incremental.write_mart(marketing.build_mart(old), path)
    return incremental.refresh_mart(spark, path, f, new)


def mart_incremental_geo_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart, then rebuild only the dates that the next dictionary delivery changes."""
    f = _feeds(spark, data_dir)
    path = f"{new_work_dir(spark, 'mart_places')}/mart"
    incremental.write_mart(marketing.build_mart(f), path)
    new = spark.read.schema(f["geo_dictionary"].schema).parquet(
        feed_io.table_path(data_dir, "geo_dictionary_new"))
    return incremental.refresh_mart_places(spark, path, f, new)


# --- streaming refresh -------------------------------------------------------

def attributed_plays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute plays from the two logs read as streams; returns the written result."""
    from spark_marts.streaming import refresh

    return refresh.attributed_plays_stream(spark, data_dir, new_work_dir(spark, "attr_stream"))


def activity_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity dimension kept current from the three logs read as streams."""
    from spark_marts.streaming import refresh

    return refresh.activity_stream_refresh(spark, data_dir,
                                           new_work_dir(spark, "activity_stream"))


def mart_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart kept current from the five feeds read as streams."""
    from spark_marts.streaming import refresh

    return refresh.mart_stream_refresh(spark, data_dir, new_work_dir(spark, "mart_stream"))
