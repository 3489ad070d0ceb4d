"""How far new users get: sign up, open a challenge, play after it, come back another day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_marts.functions import timefn

STEPS = ("signup", "challenge", "play", "return")
LIMIT_HOURS = 168
HOUR_US = 3_600_000_000


def grouped_median(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of a whole-number column per group: (keys, median).

    Values are counted in steps of ``width``; only the one or two steps that hold
    the middle values are then sorted, so no group is gathered in one task.
    """
    step = F.floor(F.col(value) / width)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, step.alias("step")).agg(F.count("*").alias("n"))
    up_to = Window.partitionBy(*keys).orderBy("step")
    total = F.sum("n").over(Window.partitionBy(*keys))
    middle = (counts.withColumns({"before": F.sum("n").over(up_to) - F.col("n"), "total": total})
              .withColumns({"low": F.floor((F.col("total") - 1) / 2), "high": F.floor(F.col("total") / 2)})
              .where("before <= high AND before + n > low"))
    place = F.row_number().over(Window.partitionBy(*keys, "step").orderBy(value)) - 1 + F.col("before")
    ranked = rows.withColumn("step", step).join(middle, [*keys, "step"]).withColumn("place", place)
    return ranked.where("place IN (low, high)").groupBy(*keys).agg(F.avg(value).alias("median"))


def onboarding_funnel(logins: DataFrame, plays: DataFrame, challenges: DataFrame,
                      limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Per signup week and step, the users who reach it, their share and their median time to it.

    A user signs up at their earliest login.  The steps are the first challenge
    from then on, the first play after that challenge, and the first play on a
    later UTC day; each needs those before it and must come within
    ``limit_hours`` of the signup.  Weeks start on Monday, in UTC.
    """
    def first_after(events: DataFrame, users: DataFrame, name: str, condition: F.Column) -> DataFrame:
        """The user's first event that meets the condition, as column ``name``; users without one drop out."""
        times = events.select("user_id", F.col("event_happened_at").alias("at"))
        within = F.unix_micros("at") - F.unix_micros("signup") <= limit_hours * HOUR_US
        found = users.join(times, "user_id").where(condition & within).groupBy("user_id").agg(F.min("at").alias(name))
        return users.join(found, "user_id")

    signup = (logins.where("user_id IS NOT NULL AND login_at IS NOT NULL").groupBy("user_id")
              .agg(F.min("login_at").alias("signup")).checkpoint())
    challenge = first_after(challenges, signup, "challenge", F.col("at") >= F.col("signup"))
    play = first_after(plays, challenge, "play", F.col("at") > F.col("challenge")).checkpoint()
    back = first_after(plays, play, "return", timefn.utc_date("at") > timefn.utc_date("play"))
    week = timefn.week_start(timefn.utc_date("signup")).alias("cohort_week")
    reached = None
    for number, (name, users) in enumerate(zip(STEPS, (signup, challenge, play, back)), 1):
        part = users.select(week, F.lit(number).alias("step_no"), (F.unix_micros(name) - F.unix_micros("signup")).alias("after"))
        reached = part if reached is None else reached.unionByName(part)
    reached = reached.checkpoint()
    counts = reached.groupBy("cohort_week", "step_no").agg(F.count("*").alias("users"))
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step")) for i, s in enumerate(STEPS, 1)]))
    cohorts = (counts.where("step_no = 1").select("cohort_week", F.col("users").alias("signups"), steps.alias("s"))
               .select("cohort_week", "signups", "s.*"))
    medians = grouped_median(reached, ["cohort_week", "step_no"], "after", 60_000_000)
    users = F.coalesce("users", F.lit(0)).cast("long")
    return (cohorts.join(counts, ["cohort_week", "step_no"], "left").join(medians, ["cohort_week", "step_no"], "left")
            .select("cohort_week", "step_no", "step", users.alias("users"), (100.0 * users / F.col("signups")).alias("pct_of_signups"),
                    (F.col("median") / HOUR_US).alias("median_hours")))
