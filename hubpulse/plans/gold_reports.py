"""The business reports, answered from the stored gold tables alone.

The daily fact has one row per repository and day, and the dimensions know
each repository's current name and each actor's first day.  So no report reads
an event's payload, name or time again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from hubpulse.functions.event_fields import week_start
from hubpulse.operators.period_change import change_over_previous_period
from hubpulse.plans import insights


def current_names(repos: DataFrame) -> DataFrame:
    """repo_id and repo_name of the current versions of the repository history."""
    return repos.where("is_current").select("repo_id", "repo_name")


def weekly_star_momentum(daily: DataFrame, repos: DataFrame, top: int = insights.TOP_K) -> DataFrame:
    """Repository-weeks by their gain in stars over the repository's previous active week."""
    weeks = daily.groupBy("repo_id", week_start(F.col("event_date")).alias("week_start")).agg(F.sum("stars").alias("stars_wk"))
    weeks = change_over_previous_period(weeks, "repo_id", "week_start", "stars_wk", "stars_prev_wk", "star_delta")
    return (
        weeks.where("stars_wk > 0").join(current_names(repos), "repo_id")
        .orderBy(F.desc("star_delta"), "repo_id", "week_start").limit(top)
        .select("repo_id", "repo_name", "week_start", "stars_wk", "stars_prev_wk", "star_delta")
    )


def rising_stars(daily: DataFrame, repos: DataFrame, min_total: int = 20, window_days: int = 7,
                 top: int = insights.TOP_K) -> DataFrame:
    """Repositories by stars on the last ``window_days`` + 1 days, with their share of all their stars."""
    recent = F.col("event_date") >= F.date_sub(daily.select(F.max("event_date")).scalar(), window_days)
    totals = daily.groupBy("repo_id").agg(F.sum(F.when(recent, F.col("stars"))).alias("stars_7d"), F.sum("stars").alias("stars_total"))
    return (
        totals.where(F.col("stars_7d").isNotNull() & (F.col("stars_total") >= min_total)).join(current_names(repos), "repo_id")
        .orderBy(F.desc("stars_7d"), "repo_id").limit(top)
        .select("repo_id", "repo_name", "stars_7d", "stars_total",
                F.round(F.col("stars_7d") / F.col("stars_total"), 3).alias("growth_rate"))
    )


def dashboard(gold: Callable[[str], DataFrame], pivot_month: dt.date) -> DataFrame:
    """All five reports as rows (report, position, label, value).

    ``gold`` returns a stored gold table by name.  Each report is a top list or
    has a row per day and language, so numbering it in one task is cheap.
    """
    daily, repos = gold("fact_repo_daily_metrics"), gold("dim_repo")

    def rows(name: str, report: DataFrame, order: list[Column | str], label: list[Column | str], value: Column) -> DataFrame:
        return report.select(
            F.lit(name).alias("report"), F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)).alias("position"),
            F.concat_ws("/", *label).alias("label"), value.cast("double").alias("value"))

    reports = [
        rows("weekly_star_momentum", weekly_star_momentum(daily, repos),
             [F.desc("star_delta"), "repo_id", "week_start"], ["repo_name"], F.col("star_delta")),
        rows("language_share_report", insights.language_share_report(gold("fact_language_trends")),
             ["event_date", F.desc("events"), "language"], ["event_date", "language"], F.col("pct_of_day")),
        rows("new_vs_returning_contributors",
             insights.new_vs_returning_contributors(gold("fact_events"), gold("dim_actor"), pivot_month),
             [F.desc(F.col("new_contributors") + F.col("returning_contributors")), "repo_id"], [F.col("repo_id").cast("string")],
             F.col("new_contributors") + F.col("returning_contributors")),
        rows("activity_by_weekday_hour", insights.activity_by_weekday_hour(gold("fact_events"), gold("dim_date")),
             [F.desc("events"), "day_name", "event_hour", F.asc_nulls_first("event_type")],
             ["day_name", F.col("event_hour").cast("string"), F.coalesce("event_type", F.lit(""))], F.col("events")),
        rows("rising_stars", rising_stars(daily, repos), [F.desc("stars_7d"), "repo_id"], ["repo_name"], F.col("stars_7d")),
    ]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
