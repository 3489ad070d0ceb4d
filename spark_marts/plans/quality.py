"""The 38 declared data-quality checks of the feeds and the mart.

Each check is named ``<target>:<column>:<kind>`` and can return its offending
rows.  The report counts all violations with one aggregate per table (plus one
grouped pass each for uniqueness, accepted values and the grain), instead of
one scan per check.  A failing check never stops the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_marts.operators import checks

#: Feed columns the staging layer declares not null, in declaration order.
FEED_NOT_NULL = {
    "campaign_updates": ["campaign_id"],
    "geo_dictionary": ["id", "country_code"],
    "country_report": ["date", "campaign_id", "country_id", "spend", "impressions", "clicks"],
    "detailed_report": ["date", "campaign_id", "country_id", "state_id", "spend",
                        "impressions", "clicks"],
    "network2_report": ["id", "campaign_name", "date", "spend", "impressions", "clicks"],
}

#: Mart columns declared not null.
MART_NOT_NULL = ["date", "ad_network", "campaign_id", "country_code", "spend", "impressions",
                 "clicks"]

#: Accepted values: geo dictionary location types, mart networks and granularities.
LOCATION_TYPES = ["Country", "State", "City", "District", "Postal Code", "Union Territory",
                  "Province", "Region"]
AD_NETWORKS = ["ad_network_1", "ad_network_2"]
GEO_GRANULARITIES = ["country", "state"]

#: The mart grain; a null state name counts as this sentinel.
GRAIN = ["date", "ad_network", "campaign_id", "country_code", "state_name"]
NO_STATE = "NO_STATE"

METRICS = ["spend", "impressions", "clicks"]


# --- row-level mart checks ---------------------------------------------------

def row_checks() -> dict[str, Column]:
    """Row-level mart checks as boolean conditions (a null result does not fail)."""
    n1 = F.col("ad_network") == "ad_network_1"
    n2 = F.col("ad_network") == "ad_network_2"
    return {
        "not_null": checks.any_null(MART_NOT_NULL),
        "non_negative": checks.negative_condition(METRICS),
        "clicks_le_impressions": F.col("clicks") > F.col("impressions"),
        "network1_geo": n1 & (F.col("country_code").isNull() | F.col("country_name").isNull()),
        "network2_country": n2 & F.col("country_code").isNull(),
    }


def failed_checks(names: list[str] | None = None) -> Column:
    """Sorted list of the row-level checks a mart row fails; empty when clean."""
    conds = row_checks()
    names = names or sorted(conds)
    flags = [F.when(F.coalesce(conds[n], F.lit(False)), F.lit(n)) for n in names]
    return F.array_sort(F.array_compact(F.array(*flags)))


def quarantine_split(mart: DataFrame) -> DataFrame:
    """Every mart row once, with ``failed_checks`` (empty for clean rows)."""
    return mart.withColumn("failed_checks", failed_checks())


def negative_metrics(mart: DataFrame) -> DataFrame:
    return checks.non_negative(mart, METRICS).select(
        "date", "ad_network", "campaign_id", *METRICS)


def clicks_over_impressions(mart: DataFrame) -> DataFrame:
    return checks.not_exceeding(mart, "clicks", "impressions").select(
        "date", "ad_network", "campaign_id", "impressions", "clicks")


def network1_geo_integrity(mart: DataFrame) -> DataFrame:
    return mart.where(row_checks()["network1_geo"]).select(
        "date", "ad_network", "campaign_id", "country_code", "country_name")


def network2_country_missing(mart: DataFrame, blank_is_missing: bool = False) -> DataFrame:
    """Network 2 rows without a country code; optionally '' counts as missing too."""
    code = F.col("country_code")
    missing = code.isNull() | (code == "") if blank_is_missing else code.isNull()
    return mart.where((F.col("ad_network") == "ad_network_2") & missing).select(
        "date", "ad_network", "campaign_id", "campaign_name", "country_code")


def mart_duplicate_grain(mart: DataFrame) -> DataFrame:
    return checks.duplicate_grain(mart, GRAIN, {"state_name": NO_STATE})


def mart_not_null_violations(mart: DataFrame) -> DataFrame:
    return checks.not_null(mart, MART_NOT_NULL)


def mart_accepted_values(mart: DataFrame) -> DataFrame:
    """(column, value, n) for mart values outside their accepted lists."""
    parts = []
    for col, values in (("ad_network", AD_NETWORKS), ("geo_granularity", GEO_GRANULARITIES)):
        bad = checks.accepted_values(mart, col, values)
        parts.append(bad.select(F.lit(col).alias("column"), F.col(col).alias("value"), "n"))
    return parts[0].unionByName(parts[1])


# --- feed checks -------------------------------------------------------------

def feed_not_null_violations(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, column, null_rows) for every declared not-null feed column."""
    parts = [checks.null_counts(feeds[t], cols, t) for t, cols in FEED_NOT_NULL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geo_id_duplicates(geo_dictionary: DataFrame) -> DataFrame:
    return checks.unique(geo_dictionary, "id").select("id", "n")


def geo_type_violations(geo_dictionary: DataFrame) -> DataFrame:
    return checks.accepted_values(geo_dictionary, "location_type", LOCATION_TYPES).select(
        "location_type", "n")


# --- the report --------------------------------------------------------------

def check_names() -> list[str]:
    """All 38 check names, feeds first, then the mart."""
    names = [f"{t}:{c}:not_null" for t, cols in FEED_NOT_NULL.items() for c in cols]
    names += ["geo_dictionary:id:unique", "geo_dictionary:location_type:accepted"]
    names += [f"mart:{c}:not_null" for c in MART_NOT_NULL]
    names += ["mart:ad_network:accepted", "mart:geo_granularity:accepted"]
    names += [f"mart:*:{k}" for k in ("non_negative", "clicks_le_impressions", "network1_geo",
                                      "network2_country", "grain")]
    return names


def offending_rows(check: str, feeds: dict[str, DataFrame], mart: DataFrame) -> DataFrame:
    """The rows (or grouped values) that make one named check fail."""
    target, column, kind = check.split(":")
    df = mart if target == "mart" else feeds[target]
    if kind == "not_null":
        return checks.not_null(df, column)
    if kind == "unique":
        return checks.unique(df, column)
    if kind == "accepted":
        allowed = {"location_type": LOCATION_TYPES, "ad_network": AD_NETWORKS,
                   "geo_granularity": GEO_GRANULARITIES}[column]
        return checks.accepted_values(df, column, allowed)
    if kind == "grain":
        return mart_duplicate_grain(mart)
    return mart.where(F.coalesce(row_checks()[kind], F.lit(False)))


def _long(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame with columns c0..cn into (check, violations) rows."""
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (check, violations)")


def quality_report(feeds: dict[str, DataFrame], mart: DataFrame) -> DataFrame:
    """(check, violations, status) for all 38 checks.

    Violations count null rows for not_null, values held twice or more for
    unique, distinct values outside the list for accepted, offending rows for
    the row checks and duplicate groups for the grain.  Pass ``mart`` read from
    its written table so the mart is computed once, not once per check.
    """
    parts = []
    for t, cols in FEED_NOT_NULL.items():
        counts = feeds[t].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                                for i, c in enumerate(cols)])
        parts.append(_long(counts, [f"{t}:{c}:not_null" for c in cols]))
    geo = feeds["geo_dictionary"]
    parts.append(geo_id_duplicates(geo).agg(F.count(F.lit(1)).alias("c0")).transform(
        lambda d: _long(d, ["geo_dictionary:id:unique"])))
    parts.append(geo_type_violations(geo).agg(F.count(F.lit(1)).alias("c0")).transform(
        lambda d: _long(d, ["geo_dictionary:location_type:accepted"])))

    conds = row_checks()
    kinds = ["non_negative", "clicks_le_impressions", "network1_geo", "network2_country"]
    mart_aggs = [F.count_if(F.col(c).isNull()) for c in MART_NOT_NULL]
    mart_aggs += [F.count_distinct(F.when(~F.col(c).isin(v), F.col(c)))
                  for c, v in (("ad_network", AD_NETWORKS),
                               ("geo_granularity", GEO_GRANULARITIES))]
    mart_aggs += [F.count_if(F.coalesce(conds[k], F.lit(False))) for k in kinds]
    mart_names = ([f"mart:{c}:not_null" for c in MART_NOT_NULL]
                  + ["mart:ad_network:accepted", "mart:geo_granularity:accepted"]
                  + [f"mart:*:{k}" for k in kinds])
    counts = mart.agg(*[a.alias(f"c{i}") for i, a in enumerate(mart_aggs)])
    parts.append(_long(counts, mart_names))
    parts.append(mart_duplicate_grain(mart).agg(F.count(F.lit(1)).alias("c0")).transform(
        lambda d: _long(d, ["mart:*:grain"])))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("violations").cast("long"),
                      F.when(F.col("violations") == 0, "pass").otherwise("fail").alias("status"))


def activity_violations(dim: DataFrame, events: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Offending rows of each check on the activity dimension and its logs, by check.

    Comparisons with null are no violation.
    """
    attributed = "first_song_played_after_challenge_at"
    rules = {
        "user_id_null": "user_id IS NULL",
        "first_login_null": "first_login IS NULL",
        "play_before_login": "first_played_at < first_login",
        "plays_out_of_order": "first_played_at > last_played_at",
        "challenge_play_out_of_range": f"{attributed} < first_played_at OR {attributed} > last_played_at",
    }
    found = {name: dim.where(rule) for name, rule in rules.items()}
    known = dim.where("user_id IS NOT NULL")
    found["user_id_repeated"] = known.groupBy("user_id").agg(F.count("*").alias("rows")).where("rows > 1")
    for name, table, time in (("login", "login_events", "login_at"), ("play", "song_played", "event_happened_at"),
                              ("challenge", "challenge_opened", "event_happened_at")):
        found[f"{name}_incomplete"] = events[table].where(f"user_id IS NULL OR {time} IS NULL")
    logins = events["login_events"].select("user_id").distinct()
    for name, table in (("player", "song_played"), ("challenger", "challenge_opened")):
        users = events[table].select("user_id").where("user_id IS NOT NULL").distinct()
        found[f"{name}_without_login"] = users.join(logins, "user_id", "left_anti")
    return found


def activity_quality_report(dim: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """(check, violations, status) of each check in ``activity_violations``; pass ``dim`` as stored."""
    counts = [rows.agg(F.count("*").alias("violations")).select(F.lit(name).alias("check"), "violations")
              for name, rows in activity_violations(dim, events).items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))
