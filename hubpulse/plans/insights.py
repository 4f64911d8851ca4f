"""Business reports on the gold model.

Pivot month, calendar range and top-k size are parameters.  Every top-k carries tie-breakers so the output
is a total order and repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from hubpulse.functions.event_fields import month_start, payload_fields, week_start
from hubpulse.operators.keyed import latest_value
from hubpulse.operators.concentration import smallest_majority
from hubpulse.operators.period_change import change_over_previous_period
from hubpulse.operators.sketches import distinct_sketch, merge_sketches, sketch_estimate
from hubpulse.plans import model

TOP_K = 20


def weekly_momentum(events: DataFrame, event_type: str, measure: str, top: int = TOP_K) -> DataFrame:
    """Repository-weeks ranked by the gain of one event type's count over the
    repository's previous week that has any event.

    One scan of events: each (repository, Monday week) group carries its count
    and the name on its latest row; a window over the repository's weeks (a
    handful of rows even for the busiest repository) then gives the previous
    week's count and the repository's current name, so no join is needed.

    Output columns: repo_id, repo_name, week_start, <measure>_wk,
    <measure>_prev_wk, <measure>_delta.
    """
    wk, prev, delta = f"{measure}_wk", f"{measure}_prev_wk", f"{measure}_delta"
    weeks = (
        events.where(F.col("repo_id").isNotNull())
        .withColumn("week_start", week_start(F.col("event_date")))
        .groupBy("repo_id", "week_start")
        .agg(F.sum(F.when(F.col("event_type") == event_type, 1).otherwise(0)).cast("long").alias(wk),
             *model.latest_name_columns())
    )
    weeks = change_over_previous_period(weeks, "repo_id", "week_start", wk, prev, delta)
    return (
        model.with_current_name(weeks)
        .where((F.col(wk) > 0) & F.col("repo_name").isNotNull())
        .orderBy(F.col(delta).desc(), "repo_id", "week_start")
        .limit(top)
        .select("repo_id", "repo_name", "week_start", wk, prev, delta)
    )


def weekly_star_momentum(events: DataFrame, top: int = TOP_K) -> DataFrame:
    out = weekly_momentum(events, model.STAR, "star", top)
    return out.select("repo_id", "repo_name", "week_start",
                      F.col("star_wk").alias("stars_wk"), F.col("star_prev_wk").alias("stars_prev_wk"),
                      "star_delta")


def weekly_fork_momentum(events: DataFrame, top: int = TOP_K) -> DataFrame:
    out = weekly_momentum(events, model.FORK, "fork", top)
    return out.select("repo_id", "repo_name", "week_start",
                      F.col("fork_wk").alias("forks_wk"), F.col("fork_prev_wk").alias("forks_prev_wk"),
                      "fork_delta")


def language_share_report(trends: DataFrame) -> DataFrame:
    """Daily language shares as percentages to two places (halves away from zero)."""
    return (
        trends.select("event_date", "language", "active_repos", "events",
                      F.round(F.col("share_of_events") * 100, 2).alias("pct_of_day"))
        .orderBy("event_date", F.col("events").desc(), "language")
    )


def new_vs_returning_contributors(events: DataFrame, actors: DataFrame,
                                  pivot_month: dt.date | str, top: int = TOP_K) -> DataFrame:
    """Top repositories by human contributors first seen in the pivot month
    (new) or before it (returning)."""
    pivot = F.lit(pivot_month if isinstance(pivot_month, dt.date)
                  else dt.date.fromisoformat(pivot_month)).cast("date")
    first_month = month_start(F.col("first_seen_date"))
    humans = actors.where(F.col("is_bot") == F.lit(False)).select(
        "actor_id",
        (first_month == month_start(pivot)).alias("is_new"),
        (first_month < month_start(pivot)).alias("is_returning"),
    )
    pairs = events.where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull()) \
        .select("repo_id", "actor_id").distinct()
    return (
        pairs.join(humans, "actor_id")
        .groupBy("repo_id")
        .agg(F.sum(F.col("is_new").cast("long")).alias("new_contributors"),
             F.sum(F.col("is_returning").cast("long")).alias("returning_contributors"))
        .orderBy((F.col("new_contributors") + F.col("returning_contributors")).desc(), "repo_id")
        .limit(top)
    )


def activity_by_weekday_hour(facts: DataFrame, calendar: DataFrame, top: int = TOP_K) -> DataFrame:
    """Busiest (weekday, hour, event type) cells; days outside the calendar drop out.

    Facts are first counted per (day, hour, type), so the join with the
    calendar sees at most 24 x types rows per day; the calendar is bounded by
    its date range and is broadcast.
    """
    cells = facts.groupBy("date_key", "event_hour", "event_type").agg(F.count("*").alias("n"))
    return (
        cells.join(F.broadcast(calendar.select("date_key", "day_name")), "date_key")
        .groupBy("day_name", "event_hour", "event_type")
        .agg(F.sum("n").cast("long").alias("events"))
        .orderBy(F.col("events").desc(), "day_name", "event_hour", F.col("event_type").asc_nulls_first())
        .limit(top)
    )


def rising_stars(events: DataFrame, min_total: int = 20, window_days: int = 7,
                 top: int = TOP_K) -> DataFrame:
    """Top repositories by stars since the last day minus ``window_days``
    (that is, window_days + 1 days), with their share of all their stars.

    The last day is an uncorrelated scalar subquery over one column.  Each
    repository's totals and current name then come from one aggregation: a
    repository with no event in the window gets a NULL recent count (the sum
    of nothing) and drops out, one with events but no stars there gets 0.
    """
    with_repo = events.where(F.col("repo_id").isNotNull())
    last = with_repo.select(F.max("event_date")).scalar()
    recent = F.col("event_date") >= F.date_sub(last, window_days)
    star = F.when(F.col("event_type") == model.STAR, 1).otherwise(0)
    per_repo = (
        with_repo.groupBy("repo_id")
        .agg(F.sum(F.when(recent, star)).cast("long").alias("stars_7d"),
             F.sum(star).cast("long").alias("stars_total"),
             latest_value(F.col("repo_name"), model.latest_order()).alias("repo_name"))
        .where(F.col("stars_7d").isNotNull() & (F.col("stars_total") >= min_total)
               & F.col("repo_name").isNotNull())
    )
    return (
        per_repo.select("repo_id", "repo_name", "stars_7d", "stars_total",
                        F.round(F.col("stars_7d") / F.col("stars_total"), 3).alias("growth_rate"))
        .orderBy(F.col("stars_7d").desc(), "repo_id")
        .limit(top)
    )


def contributor_retention(events: DataFrame, actors: DataFrame) -> DataFrame:
    """Monthly cohorts of human actors and how many are active in each later month."""
    humans = actors.where(F.col("is_bot") == F.lit(False)).select(
        "actor_id", month_start(F.col("first_seen_date")).alias("cohort_month"))
    sizes = humans.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = events.where(F.col("actor_id").isNotNull()).select(
        "actor_id", month_start(F.col("event_date")).alias("active_month")).distinct()
    return (
        active.join(humans, "actor_id")
        .groupBy("cohort_month", "active_month").agg(F.count("*").alias("actors"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "active_month", "actors", "cohort_size",
                (F.col("actors") / F.col("cohort_size")).alias("retention"))
    )


def bus_factor(events: DataFrame, actors: DataFrame) -> DataFrame:
    """Per repository, the fewest human actors whose pushes make up at least
    half of its human pushes, with the top actor's share."""
    pushes = (
        events.where((F.col("event_type") == model.PUSH) & F.col("actor_id").isNotNull()
                     & F.col("repo_id").isNotNull())
        .groupBy("repo_id", "actor_id").agg(F.count("*").alias("pushes"))
    )
    humans = actors.where(F.col("is_bot") == F.lit(False)).select("actor_id")
    human_pushes = pushes.join(humans, "actor_id")
    return smallest_majority(human_pushes, "repo_id", "pushes").select(
        "repo_id", F.col("total").alias("human_pushes"), F.col("members").alias("contributors"),
        F.col("k").alias("bus_factor"), F.col("top_share").cast("double").alias("top_share"))


def topic_trends(events: DataFrame) -> DataFrame:
    """Daily events and active repositories per current repository topic.

    Events are reduced to one row per repository-day carrying that day's
    latest topic list; a window over the repository's days picks its current
    list, which then labels every day.  One scan, no join with events.
    """
    topics = F.when(F.col("event_type") == model.PULL_REQUEST, payload_fields(F.col("payload"))["topics"])
    order = F.when(F.col("topics").isNotNull(), model.latest_order())
    per_day = (
        events.where(F.col("repo_id").isNotNull())
        .select("repo_id", "event_date", "created_at", "event_id", topics.alias("topics"))
        .groupBy("repo_id", "event_date")
        .agg(F.count("*").alias("events"), latest_value(F.col("topics"), order).alias("_topics"),
             F.max(order).alias("_topics_at"))
    )
    repo = Window.partitionBy("repo_id")
    current = F.max_by("_topics", "_topics_at").over(repo)
    return (
        per_day.withColumn("topics", F.array_distinct(F.filter(current, lambda x: x.isNotNull())))
        .select("event_date", "repo_id", "events", F.explode("topics").alias("topic"))
        .groupBy("event_date", "topic")
        .agg(F.count("*").alias("active_repos"), F.sum("events").cast("long").alias("events"))
    )


def event_type_mix_by_week(events: DataFrame) -> DataFrame:
    """Count and share of each event type (NULL included) in each Monday week."""
    wk = Window.partitionBy("week_start")
    return (
        events.withColumn("week_start", week_start(F.col("event_date")))
        .groupBy("week_start", "event_type").agg(F.count("*").alias("events"))
        .withColumn("share", F.col("events") / F.sum("events").over(wk))
    )


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Per repository and day: HLL sketches of its actors (all, and humans).

    Sketches are mergeable: stored per repository-day they roll up to any
    coarser grain (week, month, all repositories) without touching events
    again.
    """
    human = F.when(F.col("is_bot") == F.lit(False), F.col("actor_id"))
    return (
        events.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id", "event_date")
        .agg(distinct_sketch(F.col("actor_id")).alias("s_all"), distinct_sketch(human).alias("s_human"))
    )


def approx_weekly_unique_actors(sketches: DataFrame) -> DataFrame:
    """Estimated distinct actors per repository and Monday week, from the
    union of its daily sketches."""
    return (
        sketches.withColumn("week_start", week_start(F.col("event_date")))
        .groupBy("repo_id", "week_start")
        .agg(merge_sketches(F.col("s_all")).alias("s_all"), merge_sketches(F.col("s_human")).alias("s_human"))
        .select("repo_id", "week_start",
                sketch_estimate(F.col("s_all")).alias("unique_actors_est"),
                sketch_estimate(F.col("s_human")).alias("unique_human_actors_est"))
    )


def approx_daily_unique_actors(events: DataFrame) -> DataFrame:
    """Estimated distinct actors (all, and humans) per repository and day."""
    return (
        daily_actor_sketches(events)
        .select("repo_id", "event_date",
                sketch_estimate(F.col("s_all")).alias("unique_actors_est"),
                sketch_estimate(F.col("s_human")).alias("unique_human_actors_est"))
    )


def approx_daily_active_actors(events: DataFrame) -> DataFrame:
    """Estimated distinct active actors per day: all, bots and humans."""
    flag = F.col("is_bot")
    return (
        events.groupBy("event_date")
        .agg(distinct_sketch(F.col("actor_id")).alias("s_all"),
             distinct_sketch(F.when(flag == F.lit(True), F.col("actor_id"))).alias("s_bot"),
             distinct_sketch(F.when(flag == F.lit(False), F.col("actor_id"))).alias("s_human"))
        .select("event_date",
                sketch_estimate(F.col("s_all")).alias("actors_est"),
                sketch_estimate(F.col("s_bot")).alias("bots_est"),
                sketch_estimate(F.col("s_human")).alias("humans_est"))
    )

