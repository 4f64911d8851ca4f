"""Audits and reconciliations of each layer.

Each returns a small DataFrame; none collects to the driver.  Counts use
``count_if``-style sums wrapped so an empty input gives 0, never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hubpulse.functions.event_fields import pr_language


def _SUM0(c) -> F.Column:
    """Sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def rows_per_file(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("_ingest_file").agg(F.count("*").alias("c")).orderBy("_ingest_file")


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("dq_reason").agg(F.count("*").alias("c"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (one scan each, unioned)."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_copies(rejects: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch and reason, whether the quarantine holds each reject as often as it was delivered.

    Both sides are counted on their own, so lost, doubled and foreign rows
    all give ``one_copy`` false.
    """
    row = ["_batch_id", "dq_reason", "raw", "_ingest_file"]
    both = rejects.select(*row, F.lit(0).alias("is_stored")).unionByName(stored.select(*row, F.lit(1).alias("is_stored")))
    per_row = both.groupBy(*row).agg(F.sum("is_stored").alias("stored"), F.sum(1 - F.col("is_stored")).alias("rejected"))
    return per_row.groupBy("_batch_id", "dq_reason").agg(
        F.sum("stored").alias("stored_rows"), F.sum("rejected").alias("rejected_rows"),
        F.bool_and(F.col("stored") == F.col("rejected")).alias("one_copy"))


def missing_events(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze records whose id reached no silver row (NULL ids never match),
    with how many copies share (id, created_at, file)."""
    ids = silver.select(F.col("event_id").alias("id"))
    return (
        bronze.join(ids, "id", "left_anti")
        .groupBy("id", "created_at", "_ingest_file").agg(F.count("*").alias("copies"))
    )


def missing_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows with an id that reached no silver row, counted as rows."""
    ids = silver.select(F.col("event_id").alias("id"))
    return (bronze.where(F.col("id").isNotNull()).join(ids, "id", "left_anti")
            .agg(F.count("*").alias("still_missing")))


def actor_bots(actors: DataFrame) -> DataFrame:
    return actors.agg(F.count("*").alias("actors"), _SUM0(F.col("is_bot").cast("int")).alias("bots"))


def event_types(types: DataFrame) -> DataFrame:
    """Event types in binary (code point) order."""
    return types.orderBy(F.col("event_type").cast("binary"))


def date_lookup(calendar: DataFrame, day) -> DataFrame:
    """The calendar row of one day."""
    return calendar.where(F.col("date") == F.lit(day)).select("date_key", "date", "day_name", "is_weekend")


def scd2_versions(versions: DataFrame) -> DataFrame:
    return versions.agg(F.count("*").alias("total"),
                        _SUM0(F.col("is_current").cast("int")).alias("current_rows"))


def repo_language(versions: DataFrame) -> DataFrame:
    return versions.agg(F.count("language").alias("versions_with_language"))


def pr_language_coverage(events: DataFrame) -> DataFrame:
    prs = events.where(F.col("event_type") == "PullRequestEvent")
    return prs.agg(F.count("*").alias("pr_events"),
                   F.count(pr_language(F.col("event_type"), F.col("payload"))).alias("with_lang"))


def payload_sample(events: DataFrame, n: int = 2, chars: int = 600) -> DataFrame:
    """The opening characters of the first pull-request payloads by event id."""
    return (
        events.where(F.col("event_type") == "PullRequestEvent")
        .orderBy(F.col("event_id").cast("binary"))
        .limit(n)
        .select("event_id", F.substring("payload", 1, chars).alias("payload_head"))
    )


def busiest_repo_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return (daily.orderBy(F.col("events_total").desc(), "repo_id", "event_date").limit(n)
            .select("repo_id", "event_date", "events_total", "stars", "forks", "pushes",
                    "prs_opened", "unique_human_actors"))


def metric_totals(daily: DataFrame) -> DataFrame:
    cols = ["stars", "forks", "pushes", "prs_opened", "prs_merged", "issues_opened", "releases"]
    return daily.agg(_SUM0("events_total").alias("events"), *[_SUM0(c).alias(c) for c in cols])


def starred_repo_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return (daily.where(F.col("stars") > 0)
            .orderBy(F.col("stars").desc(), "repo_id", "event_date").limit(n)
            .select("repo_id", "event_date", "stars", "forks", "prs_opened", "events_total"))


def action_mix(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_type").isin("IssuesEvent", "PullRequestEvent"))
        .groupBy("event_type", "action").agg(F.count("*").alias("c"))
        .orderBy("event_type", F.col("c").desc(), F.col("action").asc_nulls_first())
    )


def layer_reconciliation(tagged: DataFrame, stored: DataFrame, inserted: DataFrame) -> DataFrame:
    """Whether every bronze row is quarantined, inserted or dropped for a reason.

    Each part is counted on its own.  A valid row may be dropped because its
    id is stored already, or because it is a later copy within the batch; a
    merge that loses or repeats rows therefore leaves the sum unbalanced.
    """
    def counts(rows: DataFrame, **found: F.Column) -> DataFrame:
        names = ("bronze_rows", "quarantined_rows", "inserted_rows", "dropped_rows")
        return rows.agg(*(_SUM0(found.get(n, F.lit(0))).cast("long").alias(n) for n in names))

    known = stored.select("event_id", F.lit(1).alias("is_stored")).distinct()
    copies = tagged.where(F.col("dq_reason").isNull()).groupBy("event_id").agg(F.count("*").alias("copies"))
    parts = (
        counts(tagged, bronze_rows=F.lit(1), quarantined_rows=F.col("dq_reason").isNotNull().cast("int"))
        .unionByName(counts(inserted, inserted_rows=F.lit(1)))
        .unionByName(counts(copies.join(known, "event_id", "left"),
                            dropped_rows=F.col("copies") - F.when(F.col("is_stored").isNull(), 1).otherwise(0)))
    )
    total = parts.agg(*(F.sum(c).alias(c) for c in parts.columns))
    return total.withColumn("balanced", F.expr("bronze_rows = quarantined_rows + inserted_rows + dropped_rows"))


def repo_history_check(versions: DataFrame) -> DataFrame:
    """Per repository: versions, current versions, and whether the versions
    abut (each ends where the next begins; only the last is open and current)."""
    w = Window.partitionBy("repo_id").orderBy("effective_from", "effective_to")
    nxt = F.lead("effective_from").over(w)
    ok = (F.when(nxt.isNull(), F.col("effective_to").isNull() & F.col("is_current"))
          .otherwise(F.col("effective_to").eqNullSafe(nxt) & ~F.col("is_current")))
    return (
        versions.withColumn("_ok", ok)
        .groupBy("repo_id")
        .agg(F.count("*").alias("versions"), _SUM0(F.col("is_current").cast("int")).alias("current_versions"),
             F.coalesce(F.min(F.col("_ok").cast("int")) == 1, F.lit(False)).alias("abutting"))
    )


def language_share_totals(trends: DataFrame) -> DataFrame:
    return trends.groupBy("event_date").agg(F.count("*").alias("languages"),
                                           F.sum("events").cast("long").alias("events"),
                                           F.sum("share_of_events").alias("share_sum"))


def fact_completeness(silver: DataFrame, events: DataFrame, daily: DataFrame, languages: DataFrame) -> DataFrame:
    """Events per day in silver and in each stored fact; complete when the event and daily facts have them all.

    Each table is reduced to a row per day before they meet.
    """
    out = silver.groupBy("event_date").agg(F.count("*").alias("silver_events"))
    for name, fact, count in (("fact_events", events, F.count("*")), ("metric_events", daily, F.sum("events_total")),
                              ("language_events", languages, F.sum("events"))):
        out = out.join(fact.groupBy("event_date").agg(count.alias(name)), "event_date", "left")
    counted = out.fillna(0, ["fact_events", "metric_events", "language_events"])
    equal = (F.col("fact_events") == F.col("silver_events")) & (F.col("metric_events") == F.col("silver_events"))
    return counted.withColumn("complete", equal)
