"""Silver to gold: dimensions and facts of the activity star schema.

Every builder is a lazy DataFrame over silver events.  Aggregations are
written so partial (map-side) aggregation applies: a repository or actor
holding a third of all rows costs one pre-aggregated row per task, not a
skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hubpulse.functions.event_fields import date_key, pr_language
from hubpulse.operators.keyed import latest_value
from hubpulse.schemas import FACT_REPO_DAILY_COLUMNS

# Event types that the daily measures count.
STAR, FORK, PUSH, RELEASE = "WatchEvent", "ForkEvent", "PushEvent", "ReleaseEvent"
PULL_REQUEST, ISSUE = "PullRequestEvent", "IssuesEvent"


def latest_order() -> F.Column:
    """Order of "latest": greatest event time, ties broken by greatest event id."""
    return F.struct(F.col("created_at"), F.col("event_id"))


def actor_state(events: DataFrame) -> DataFrame:
    """Mergeable per-actor state: the latest row's login and bot flag with
    that row's order (``latest``), and the first and last event day.

    States of disjoint or overlapping event sets combine with
    :func:`merge_actor_states`; re-adding rows already included changes
    nothing, so a refresh may pass a superset of the new rows.
    """
    order = latest_order()
    return (
        events.where(F.col("actor_id").isNotNull())
        .groupBy("actor_id")
        .agg(
            latest_value(F.struct(order.alias("at"), F.col("actor_login"), F.col("is_bot")), order)
            .alias("latest"),
            F.min("event_date").alias("first_seen_date"),
            F.max("event_date").alias("last_seen_date"),
        )
    )


def merge_actor_states(*states: DataFrame) -> DataFrame:
    """One state from several: latest by order, least first day, greatest last day."""
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    return (
        union.groupBy("actor_id")
        .agg(latest_value(F.col("latest"), F.col("latest.at")).alias("latest"),
             F.min("first_seen_date").alias("first_seen_date"),
             F.max("last_seen_date").alias("last_seen_date"))
    )


def dim_actor_from_state(state: DataFrame) -> DataFrame:
    return state.select("actor_id", "latest.actor_login", "latest.is_bot", "first_seen_date",
                        "last_seen_date")


def dim_actor(events: DataFrame) -> DataFrame:
    """One row per actor: login and bot flag of the latest row (even a NULL
    login), and the first and last event day."""
    return dim_actor_from_state(actor_state(events))


def dim_event_type(events: DataFrame) -> DataFrame:
    """Distinct non-NULL event types, compared exactly."""
    return events.where(F.col("event_type").isNotNull()).select("event_type").distinct()


def owner_of(name: F.Column) -> F.Column:
    """Text before the first '/' of a repository name, or the whole name."""
    return F.split_part(name, F.lit("/"), F.lit(1))


def with_language(events: DataFrame) -> DataFrame:
    """Events of known repositories with their ``language`` instead of the payload.

    Aggregations that keep a latest value sort their input, so the payload
    has to go before them.
    """
    return events.where(F.col("repo_id").isNotNull()).select(
        "repo_id", "repo_name", "event_id", "event_date", "created_at",
        pr_language(F.col("event_type"), F.col("payload")).alias("language"))


def repo_state(events: DataFrame) -> DataFrame:
    """Mergeable per-repository state: the latest row's name with its order,
    first and last event time, and the latest known pull-request language
    with its order.

    One aggregation, one shuffle.  The payload is parsed only on
    pull-request rows; a row without a language gets a NULL order so it
    never wins.  Combine states with :func:`merge_repo_states`.
    """
    order, lang = latest_order(), F.col("language")
    lang_order = F.when(lang.isNotNull(), order)
    return (
        with_language(events)
        .groupBy("repo_id")
        .agg(
            latest_value(F.struct(order.alias("at"), F.col("repo_name").alias("name")), order).alias("named"),
            F.max("created_at").alias("observed_at"),
            F.min("created_at").alias("first_seen_ts"),
            latest_value(F.struct(lang_order.alias("at"), lang.alias("language")), lang_order).alias("lang"),
        )
    )


def merge_repo_states(*states: DataFrame) -> DataFrame:
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    return (
        union.groupBy("repo_id")
        .agg(latest_value(F.col("named"), F.col("named.at")).alias("named"),
             F.max("observed_at").alias("observed_at"),
             F.min("first_seen_ts").alias("first_seen_ts"),
             latest_value(F.col("lang"), F.col("lang.at")).alias("lang"))
    )


def repo_snapshot_from_state(state: DataFrame) -> DataFrame:
    """repo_id, repo_name, owner, observed_at, first_seen_ts, language."""
    name = F.col("named.name")
    return state.select(
        "repo_id", name.alias("repo_name"),
        F.when(name.isNotNull(), owner_of(name)).alias("owner"),
        "observed_at", "first_seen_ts", F.col("lang.language").alias("language"),
    )


def repo_latest_state(events: DataFrame) -> DataFrame:
    """One row per repository: latest name and owner, latest and first event
    time, and the latest known base-repository language of its pull requests."""
    return repo_snapshot_from_state(repo_state(events))


def latest_name_columns() -> list[F.Column]:
    """Aggregates that carry a group's latest repository name and its order,
    so a later window over the repository can pick the current name."""
    return [latest_value(F.col("repo_name"), latest_order()).alias("_name"),
            F.max(latest_order()).alias("_name_at")]


def with_current_name(grouped: DataFrame) -> DataFrame:
    """Add ``repo_name``, the repository's current name, to rows grouped by
    repository and period that carry :func:`latest_name_columns`."""
    repo = Window.partitionBy("repo_id")
    return grouped.withColumn("repo_name", F.max_by("_name", "_name_at").over(repo))


def fact_events(events: DataFrame) -> DataFrame:
    """Narrow event fact with an integer date key; every silver row."""
    return events.select(
        "event_id", date_key(F.col("event_date")).alias("date_key"), "event_type",
        "actor_id", "repo_id", "event_hour", "action", "event_date",
    )


def _count_where(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def fact_repo_daily_metrics(events: DataFrame) -> DataFrame:
    """Eleven measures per repository and day with any event.

    Two-level aggregation instead of two COUNT(DISTINCT)s: first per
    (repository, day, actor), then per (repository, day).  Both levels
    combine map-side, so a hot repository or a very active bot collapses to
    one row per task before any shuffle, and no Expand doubles the input.
    """
    t, a = F.col("event_type"), F.col("action")
    per_actor = (
        events.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id", "event_date", "actor_id")
        .agg(
            F.count("*").alias("events_total"),
            _count_where(t == STAR).alias("stars"),
            _count_where(t == FORK).alias("forks"),
            _count_where(t == PUSH).alias("pushes"),
            F.sum(F.when(t == PUSH, F.col("push_size"))).cast("long").alias("commits_pushed"),
            _count_where((t == PULL_REQUEST) & (a == "opened")).alias("prs_opened"),
            _count_where((t == PULL_REQUEST) & (a == "merged")).alias("prs_merged"),
            _count_where((t == ISSUE) & (a == "opened")).alias("issues_opened"),
            _count_where(t == RELEASE).alias("releases"),
            F.max(F.col("is_bot") == F.lit(False)).alias("has_human_row"),
        )
    )
    summed = ["events_total", "stars", "forks", "pushes", "prs_opened", "prs_merged",
              "issues_opened", "releases"]
    return (
        per_actor.groupBy("repo_id", "event_date")
        .agg(
            *[F.sum(c).cast("long").alias(c) for c in summed],
            F.coalesce(F.sum("commits_pushed"), F.lit(0)).cast("long").alias("commits_pushed"),
            F.count("actor_id").alias("unique_actors"),
            _count_where(F.col("actor_id").isNotNull() & F.col("has_human_row")).alias("unique_human_actors"),
        )
        .withColumn("date_key", date_key(F.col("event_date")))
        .select(*FACT_REPO_DAILY_COLUMNS)
    )


def fact_language_trends(events: DataFrame) -> DataFrame:
    """Active repositories, events and share of the day per language.

    A repository's current language (and name) labels all its events.  One
    scan: events are reduced to one row per repository-day carrying that
    day's event count, latest name and latest known language; a window over
    the repository's days (one row per active day, however hot the
    repository) picks the current ones.  Repositories without a language or
    a current name drop out of numerator and denominator alike.
    """
    lang = F.col("language")
    lang_order = F.when(lang.isNotNull(), latest_order())
    per_day = (
        with_language(events)
        .groupBy("repo_id", "event_date")
        .agg(F.count("*").alias("events"), *latest_name_columns(),
             latest_value(lang, lang_order).alias("_lang"), F.max(lang_order).alias("_lang_at"))
    )
    repo = Window.partitionBy("repo_id")
    labeled = (
        with_current_name(per_day)
        .withColumn("language", F.max_by("_lang", "_lang_at").over(repo))
        .where(F.col("language").isNotNull() & F.col("repo_name").isNotNull())
    )
    return _with_day_share(
        labeled.groupBy("event_date", "language")
        .agg(F.count("*").alias("active_repos"), F.sum("events").cast("long").alias("events")))


def _with_day_share(per_lang: DataFrame) -> DataFrame:
    day = Window.partitionBy("event_date")
    return per_lang.select(
        "event_date", date_key(F.col("event_date")).alias("date_key"), "language",
        "active_repos", "events",
        (F.col("events") / F.sum("events").over(day)).cast("double").alias("share_of_events"),
    )


def language_trends_from_daily(daily: DataFrame, repos: DataFrame) -> DataFrame:
    """Language trends from the daily repository fact and current repository
    labels (``repo_id, repo_name, language``), without reading events.

    The daily fact has one row per repository-day with its event count, so a
    change of a repository's language relabels its whole history by
    re-reading that small table, not the events.
    """
    labels = (repos.where(F.col("language").isNotNull() & F.col("repo_name").isNotNull())
              .select("repo_id", "language"))
    return _with_day_share(
        daily.join(labels, "repo_id")
        .groupBy("event_date", "language")
        .agg(F.count("*").alias("active_repos"), F.sum("events_total").cast("long").alias("events")))
