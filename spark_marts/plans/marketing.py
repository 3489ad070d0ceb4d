"""The cross-network marketing mart and its building blocks.

Flow::

    detailed ─ stage ─┐
    country  ─ stage ─┴─ union ─ geo choice ─ campaign names ─ place names ─┐
    network2 ─ stage ─ country from name ──────────────────────────────────┴─ mart

The geo choice has three modes:

* ``one_row`` keeps one row per (date, campaign, country): a state row if there
  is one (the lowest ``state_id``), else the country row.  Other states of the
  group are dropped, so totals can fall short of the country report.
* ``all_states`` keeps every state row, and country rows only for groups
  without states.
* ``residual`` is ``all_states`` plus one country-level row per group carrying
  country minus states, so network 1 totals match the country report.

Campaign names are attached in one of three modes: ``all`` joins every history
row (a campaign renamed n times repeats its metrics n times), ``latest`` uses
each campaign's newest name, and ``asof`` the name in force on the row's date.

Lookups are plain joins.  Spark broadcasts a side only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (statically from file sizes,
or at run time under adaptive execution) and uses a sort-merge join otherwise,
so nothing is broadcast on an unchecked assumption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.functions import metrics, text
from spark_marts.operators import ranking
from spark_marts.sources import schemas

NETWORK_1 = "ad_network_1"
NETWORK_2 = "ad_network_2"
GROUP_KEY = ["date", "campaign_id", "country_id"]
METRICS = ["spend", "impressions", "clicks"]
FACT_COLUMNS = ["date", "campaign_id", "country_id", "state_id", *METRICS, "report_granularity"]

UNIFIED_COLUMNS = ["date", "campaign_id", "campaign_name", "country_id", "country_code",
                   "country_name", "state_id", "state_name", "state_type", "geo_granularity",
                   *METRICS, "ad_network"]
MART_COLUMNS = schemas.MART.fieldNames()


# --- staging -----------------------------------------------------------------

def stage_campaign_updates(raw: DataFrame) -> DataFrame:
    """Campaign name history: one row per rename."""
    return raw.select(F.col("campaign_id").cast("long"), F.col("update_date").cast("date"),
                      F.col("name").alias("campaign_name"))


def stage_geo_dictionary(raw: DataFrame) -> DataFrame:
    """Countries and sub-country places in one flat lookup."""
    return raw.select(F.col("id").cast("long").alias("location_id"), "country_code",
                      F.col("name").alias("location_name"), "location_type")


def _stage_report(raw: DataFrame, granularity: str) -> DataFrame:
    state = (F.col("state_id").cast("long") if "state_id" in raw.columns
             else F.lit(None).cast("long"))
    return raw.select(F.col("date").cast("date"), F.col("campaign_id").cast("long"),
                      F.col("country_id").cast("long"), state.alias("state_id"),
                      F.col("spend").cast(schemas.SPEND), F.col("impressions").cast("long"),
                      F.col("clicks").cast("long"),
                      F.lit(granularity).alias("report_granularity"))


def stage_country_report(raw: DataFrame) -> DataFrame:
    """Country totals, with a null ``state_id`` and granularity 'country'."""
    return _stage_report(raw, "country")


def stage_detailed_report(raw: DataFrame) -> DataFrame:
    """State (place) totals, granularity 'state'."""
    return _stage_report(raw, "state")


def stage_network2_report(raw: DataFrame) -> DataFrame:
    """Network 2 daily campaign totals; its ``id`` is the campaign id."""
    return raw.select(F.col("id").cast("long").alias("campaign_id"), "campaign_name",
                      F.col("date").cast("date"), F.col("spend").cast(schemas.SPEND),
                      F.col("impressions").cast("long"), F.col("clicks").cast("long"))


def network1_facts(country_report: DataFrame, detailed_report: DataFrame) -> DataFrame:
    """Both network 1 grains in one relation (bag union)."""
    return (stage_detailed_report(detailed_report)
            .unionByName(stage_country_report(country_report)))


# --- geo choice --------------------------------------------------------------

def priority_dedup(facts: DataFrame) -> DataFrame:
    """One row per (date, campaign, country): state rows first, by state id, nulls last.

    Rows tied on the state id (repeats, or re-sent rows with other metrics) are
    ordered by spend, impressions and clicks, nulls last, so reruns keep the
    same row.
    """
    order = [F.col("report_granularity") != "state"]
    for c in ["state_id", *METRICS]:
        order += [F.col(c).isNull(), F.col(c)]
    return ranking.dedup_by_priority(facts, GROUP_KEY, order, FACT_COLUMNS
                                     ).select(*FACT_COLUMNS)


def keep_all_states(facts: DataFrame) -> DataFrame:
    """Every state row; country rows only where their group has no state row."""
    is_state = F.col("report_granularity") == "state"
    has_state = F.max(is_state.cast("int")).over(Window.partitionBy(*GROUP_KEY)) == 1
    return (facts.withColumn("_keep", is_state | ~has_state).where("_keep")
            .select(*FACT_COLUMNS))


def with_residuals(facts: DataFrame) -> DataFrame:
    """All states plus a residual country row where country and state sums differ.

    Computed in one pass over a window per group: each row is kept or dropped,
    and one row of each qualifying group also emits the residual.
    """
    w = Window.partitionBy(*GROUP_KEY)
    is_state = F.col("report_granularity") == "state"
    has_state = F.max(is_state.cast("int")).over(w) == 1
    has_country = F.max((~is_state).cast("int")).over(w) == 1
    first = F.row_number().over(w.orderBy(F.col("state_id").asc_nulls_last())) == 1
    country_sum = {m: F.sum(F.when(~is_state, F.col(m))).over(w) for m in METRICS}
    state_sum = {m: F.sum(F.when(is_state, F.col(m))).over(w) for m in METRICS}
    differs = F.lit(False)
    for m in METRICS:
        differs = differs | ~country_sum[m].eqNullSafe(state_sum[m])
    staged = facts.select(
        *FACT_COLUMNS,
        (is_state | ~has_state).alias("_keep"),
        (first & has_state & has_country & differs).alias("_emit"),
        *[(country_sum[m] - state_sum[m]).alias(f"_res_{m}") for m in METRICS])
    own = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    residual = F.struct(
        F.col("date"), F.col("campaign_id"), F.col("country_id"),
        F.lit(None).cast("long").alias("state_id"),
        F.col("_res_spend").cast(schemas.SPEND).alias("spend"),
        F.col("_res_impressions").cast("long").alias("impressions"),
        F.col("_res_clicks").cast("long").alias("clicks"),
        F.lit("country").alias("report_granularity"))
    rows = F.filter(F.array(F.when(F.col("_keep"), own), F.when(F.col("_emit"), residual)),
                    lambda r: r.isNotNull())
    return staged.select(F.inline(rows)).select(*FACT_COLUMNS)


def choose_geo(facts: DataFrame, geo_mode: str) -> DataFrame:
    if geo_mode == "one_row":
        return priority_dedup(facts)
    if geo_mode == "all_states":
        return keep_all_states(facts)
    if geo_mode == "residual":
        return with_residuals(facts)
    raise ValueError(f"unknown geo_mode: {geo_mode}")


# --- campaign names ----------------------------------------------------------

def latest_campaign_names(campaign_updates: DataFrame) -> DataFrame:
    """Each campaign's newest name: (campaign_id, update_date, campaign_name).

    Rows with a null date are ignored; of several names on the latest date one
    is taken.
    """
    hist = stage_campaign_updates(campaign_updates).where(F.col("update_date").isNotNull())
    return ranking.last_per_key(hist, "campaign_id", "update_date", ["campaign_name"]
                                ).select("campaign_id", "update_date", "campaign_name")


def campaign_name_intervals(campaign_updates: DataFrame) -> DataFrame:
    """Validity intervals of campaign names: [valid_from, valid_to) per campaign.

    One name per (campaign, date) is kept, the smallest when a date has several;
    ``valid_to`` is the next rename date
    (null for the current name).  The window runs over a campaign's history,
    which is a handful of rows.
    """
    hist = stage_campaign_updates(campaign_updates).where(F.col("update_date").isNotNull())
    per_day = hist.groupBy("campaign_id", "update_date").agg(
        F.min("campaign_name").alias("campaign_name"))
    nxt = F.lead("update_date").over(Window.partitionBy("campaign_id").orderBy("update_date"))
    return per_day.select("campaign_id", "campaign_name",
                          F.col("update_date").alias("valid_from"), nxt.alias("valid_to"))


def attach_campaign_asof(facts: DataFrame, campaign_updates: DataFrame) -> DataFrame:
    """Add ``campaign_name`` and ``name_valid_from``: the name in force on ``date``.

    Intervals are disjoint, so the range join yields exactly one row per fact;
    facts dated before a campaign's first rename get nulls.
    """
    iv = campaign_name_intervals(campaign_updates).withColumnRenamed("campaign_id", "_cid")
    cond = ((F.col("campaign_id") == F.col("_cid"))
            & (F.col("date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to"))))
    return (facts.join(iv, cond, "left")
            .withColumnRenamed("valid_from", "name_valid_from")
            .drop("_cid", "valid_to"))


def attach_campaign(facts: DataFrame, campaign_updates: DataFrame, mode: str = "all"
                    ) -> DataFrame:
    """Add ``campaign_name`` to network 1 facts in the given mode."""
    if mode == "all":
        names = stage_campaign_updates(campaign_updates).select("campaign_id", "campaign_name")
        return facts.join(names, "campaign_id", "left")
    if mode == "latest":
        names = latest_campaign_names(campaign_updates).select("campaign_id", "campaign_name")
        return facts.join(names, "campaign_id", "left")
    if mode == "asof":
        return attach_campaign_asof(facts, campaign_updates).drop("name_valid_from")
    raise ValueError(f"unknown campaign mode: {mode}")


# --- place names -------------------------------------------------------------

def attach_geo(facts: DataFrame, geo_dictionary: DataFrame) -> DataFrame:
    """Look the dictionary up twice: as country (code, name) and as state (name, type).

    Every matching dictionary row yields a row, and no match gives nulls.
    ``geo_granularity`` is 'state' whenever ``state_id`` is set, even for an
    unknown id or a city.
    """
    geo = stage_geo_dictionary(geo_dictionary)
    countries = geo.select(F.col("location_id").alias("country_id"), "country_code",
                           F.col("location_name").alias("country_name"))
    states = geo.select(F.col("location_id").alias("state_id"),
                        F.col("location_name").alias("state_name"),
                        F.col("location_type").alias("state_type"))
    out = facts.join(countries, "country_id", "left").join(states, "state_id", "left")
    granularity = F.when(F.col("state_id").isNotNull(), "state").otherwise("country")
    return out.withColumn("geo_granularity", granularity)


# --- the two networks and the mart -------------------------------------------

def unify_network1(country_report: DataFrame, detailed_report: DataFrame,
                   geo_dictionary: DataFrame, campaign_updates: DataFrame,
                   geo_mode: str = "one_row", campaign_mode: str = "all") -> DataFrame:
    """Network 1 at the finest geography, with campaign and place names."""
    facts = choose_geo(network1_facts(country_report, detailed_report), geo_mode)
    named = attach_campaign(facts, campaign_updates, campaign_mode)
    placed = attach_geo(named, geo_dictionary)
    return placed.withColumn("ad_network", F.lit(NETWORK_1)).select(*UNIFIED_COLUMNS)


def network2_with_geo(network2_report: DataFrame, no_match: str | None = "") -> DataFrame:
    """Network 2 in the shared shape; the country is the name's first ``_XX_`` code."""
    staged = stage_network2_report(network2_report)
    return staged.select(
        "date", "campaign_id", "campaign_name",
        text.country_from_name("campaign_name", no_match).alias("country_code"),
        F.lit(None).cast("string").alias("state_name"),
        F.lit(None).cast("string").alias("state_type"),
        F.lit("country").alias("geo_granularity"),
        *METRICS, F.lit(NETWORK_2).alias("ad_network"))


def with_kpis(df: DataFrame, cpm_per: int = 1) -> DataFrame:
    """Row-level cpm, cpc and ctr; each 0 when its denominator is not positive."""
    return df.select(*[c for c in df.columns if c not in ("cpm", "cpc", "ctr")],
                     metrics.cpm("spend", "impressions", cpm_per).alias("cpm"),
                     metrics.cpc("spend", "clicks").alias("cpc"),
                     metrics.ctr("clicks", "impressions").alias("ctr"))


def marketing_performance(network1: DataFrame, network2: DataFrame, cpm_per: int = 1
                          ) -> DataFrame:
    """Union both networks in the mart's columns and add the three KPIs.

    Network 2 has no country names, so its ``country_name`` is null.
    """
    n1 = network1.select("date", "ad_network", "campaign_id", "campaign_name", "country_code",
                         "country_name", "state_name", "state_type", "geo_granularity",
                         *METRICS)
    n2 = network2.select("date", "ad_network", "campaign_id", "campaign_name", "country_code",
                         F.lit(None).cast("string").alias("country_name"), "state_name",
                         "state_type", "geo_granularity", *METRICS)
    return with_kpis(n1.unionByName(n2), cpm_per).select(*MART_COLUMNS)


def build_mart(feeds: dict[str, DataFrame], geo_mode: str = "one_row",
               campaign_mode: str = "all", network2_no_match: str | None = "",
               cpm_per: int = 1) -> DataFrame:
    """The mart from the five feeds; defaults reproduce the established mart."""
    n1 = unify_network1(feeds["country_report"], feeds["detailed_report"],
                        feeds["geo_dictionary"], feeds["campaign_updates"],
                        geo_mode=geo_mode, campaign_mode=campaign_mode)
    n2 = network2_with_geo(feeds["network2_report"], network2_no_match)
    return marketing_performance(n1, n2, cpm_per)


def build_corrected_mart(feeds: dict[str, DataFrame]) -> DataFrame:
    """The mart as documented: residual geo, as-of names, null missing codes, CPM per 1000."""
    return build_mart(feeds, geo_mode="residual", campaign_mode="asof",
                      network2_no_match=None, cpm_per=1000)


# --- corrections and lookups -------------------------------------------------

def campaign_name_spend(country_report: DataFrame, detailed_report: DataFrame,
                        campaign_updates: DataFrame) -> DataFrame:
    """Network 1 spend under each campaign name while that name was in force.

    Facts are deduplicated as in the mart, get the name valid on their date, and
    are summed per (campaign, name, valid_from).  Facts dated before a
    campaign's first history row form a group with a null name.
    """
    facts = priority_dedup(network1_facts(country_report, detailed_report))
    named = attach_campaign_asof(facts, campaign_updates)
    return named.groupBy("campaign_id", "campaign_name", "name_valid_from").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"))


def reconcile_grains(country_report: DataFrame, detailed_report: DataFrame) -> DataFrame:
    """Country totals against summed states per (date, campaign, country)."""
    facts = network1_facts(country_report, detailed_report)
    is_state = F.col("report_granularity") == "state"

    def side_sum(m: str, cond: Column) -> Column:
        return F.sum(F.when(cond, F.col(m)))

    agg = facts.groupBy(*GROUP_KEY).agg(
        F.count_distinct("state_id").alias("n_states"),
        *[side_sum(m, ~is_state).alias(f"country_{m}") for m in METRICS],
        *[side_sum(m, is_state).alias(f"state_{m}") for m in METRICS])
    cols = [*GROUP_KEY, "n_states"]
    for m in METRICS:
        cols += [f"country_{m}", f"state_{m}",
                 (F.col(f"country_{m}") - F.col(f"state_{m}")).alias(f"{m}_diff")]
    return agg.select(*cols)


def fill_country_names(mart: DataFrame, geo_dictionary: DataFrame) -> DataFrame:
    """Fill null country names from the dictionary's Country rows by exact code.

    Rows that already have a name are untouched.  A null-name row yields one row
    per matching dictionary row, or stays once with a null name.
    """
    countries = (stage_geo_dictionary(geo_dictionary)
                 .where(F.col("location_type") == "Country")
                 .select(F.col("country_code").alias("_code"),
                         F.col("location_name").alias("_name")))
    cond = F.col("country_name").isNull() & (F.col("country_code") == F.col("_code"))
    joined = mart.join(countries, cond, "left")
    return joined.select(*[F.coalesce(F.col("country_name"), F.col("_name")).alias(c)
                           if c == "country_name" else F.col(c) for c in mart.columns])


def campaign_attributes(network2_report: DataFrame) -> DataFrame:
    """Platform, country, audience, match and bid type parsed from network 2 names."""
    names = (network2_report.select("campaign_name").where(F.col("campaign_name").isNotNull())
             .distinct())
    parts = text.split_campaign_name("campaign_name")
    conforms = (F.size(parts) == 6) & text.is_upper_code(parts.getItem(2))
    return names.select(
        "campaign_name", conforms.alias("conforms"),
        *[F.when(conforms, parts.getItem(i)).alias(name)
          for i, name in enumerate(text.NAME_PARTS)])


def unknown_geo_ids(country_report: DataFrame, detailed_report: DataFrame,
                    geo_dictionary: DataFrame) -> DataFrame:
    """Report rows whose country or state id is missing from the dictionary.

    Both reports are put in one long (feed, role, id) relation and anti-joined
    with the dictionary ids once.
    """
    country = country_report.select(
        F.lit("country_report").alias("feed"), F.lit("country").alias("role"),
        F.col("country_id").alias("location_id"), "date", "campaign_id")
    detailed = detailed_report.select(
        F.lit("detailed_report").alias("feed"),
        F.inline(F.array(
            F.struct(F.lit("country").alias("role"), F.col("country_id").alias("location_id")),
            F.struct(F.lit("state").alias("role"), F.col("state_id").alias("location_id")))),
        "date", "campaign_id")
    ids = geo_dictionary.select(F.col("id").alias("location_id")).where(
        F.col("location_id").isNotNull()).distinct()
    return (country.unionByName(detailed).join(ids, "location_id", "left_anti")
            .select("feed", "role", "location_id", "date", "campaign_id"))
