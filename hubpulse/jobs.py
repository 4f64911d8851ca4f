"""Runnable jobs: each reads a lakehouse folder and returns one result.

Every job has the signature ``(spark, folder)``: ``folder`` holds one
Parquet dataset per stored table (``raw_events``, ``refined_events``,
``landed_files``, ``repo_versions``, ``repo_snapshots``,
``repo_daily_prior``, ``archive_lines``).  Reports and audits are lazy: they
return a DataFrame and run nothing until the caller acts on it.  Jobs that
build a table write it to a fresh work folder and return it from there.

The run parameters below describe the nightly build of July 2026 that the
stored tables come from; callers of the underlying plan functions pass their
own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubpulse.functions.event_fields import bot_flag, payload_fields
from hubpulse.operators.calendar import calendar, calendar_spanning
from hubpulse.operators.keyed import insert_unseen
from hubpulse.plans import audits, community, insights, model, refine, history
from hubpulse import backfill, evolving_bronze, pipeline
from hubpulse.session import checkpoint_root, new_work_dir, use_utc
from hubpulse.schemas import FACT_EVENTS, LINE_QUARANTINE, QUARANTINE, SILVER_COLUMNS
from hubpulse.sinks import bucketed
from hubpulse.sinks.tables import create_table, read_stored, replace_table, write_partitioned
from hubpulse.sources import archive
from hubpulse.sources.tables import read_table

# The refine's clock: records stamped more than a day after it are rejected.
AS_OF = "2026-07-13T00:00:00Z"
# Calendar dimension range.
CALENDAR_START, CALENDAR_END = dt.date(2026, 5, 1), dt.date(2026, 12, 31)
# Month that splits new from returning contributors.
PIVOT_MONTH = dt.date(2026, 6, 1)
# Fact range rebuilt by a range overwrite, and the silver range scan.
RANGE_START, RANGE_END = dt.date(2026, 6, 22), dt.date(2026, 6, 28)
# Day looked up by the calendar audit.
LOOKUP_DAY = dt.date(2026, 6, 6)
# Buckets of the bucketed silver table; at scale, about its size over 1 GB.
SILVER_BUCKETS = 16
# Archive hours covered by the landing folder.
HOURS_FROM, HOURS_TO = "2026-07-01T00:00:00Z", "2026-07-12T23:00:00Z"


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "refined_events")


def _event_days(spark: SparkSession, folder: str) -> tuple[dt.date, dt.date]:
    """First and last event day of the stored silver."""
    first, last = _silver(spark, folder).agg(F.min("event_date"), F.max("event_date")).first()
    return first or CALENDAR_START, last or CALENDAR_START


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records."""
    use_utc(spark)
    return read_table(spark, folder, "raw_events")


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return refine.complete_deliveries(_raw(spark, folder))


def _new_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after merging every complete bronze delivery as one batch."""
    return refine.refined_silver(_bronze(spark, folder), _silver(spark, folder), AS_OF)


# --- refine (bronze to silver) ---------------------------------------------

def silver_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record projected to the 17 typed silver columns (repeats kept)."""
    return refine.flatten(_raw(spark, folder))


def bot_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct actor login with its bot flag."""
    raw = read_table(spark, folder, "raw_events")
    logins = raw.select(F.col("actor.login").alias("login")).distinct()
    return logins.select("login", bot_flag(F.col("login")).alias("is_bot"))


def payload_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Action, push size and base-repository language of every landed record."""
    raw = _raw(spark, folder)
    f = payload_fields(F.col("payload"))
    return raw.select("id", "type", f["action"].alias("action"), f["push_size"].alias("push_size"),
                      f["language"].alias("language"))


def quality_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Every flattened record with the first quality rule it fails, or NULL."""
    tagged = refine.tag_quality(refine.flatten(_raw(spark, folder)), AS_OF)
    return tagged.select("event_id", "created_at", "repo_id", "_ingest_file", "_ingest_ts", "dq_reason")


def quarantine_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected complete deliveries in quarantine form (batch 0, stamped now)."""
    tagged = refine.tag_quality(refine.flatten(_bronze(spark, folder)), AS_OF)
    return refine.quarantine_records(tagged, batch_id=0)


def dedup_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest valid delivery of each event id."""
    _, batch = refine.refine_batch(_bronze(spark, folder), AS_OF)
    return batch.select("event_id", "_ingest_file", "_ingest_ts")


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the insert-only merge adds to the stored silver."""
    return refine.inserted_rows(_bronze(spark, folder), _silver(spark, folder), AS_OF)


def silver_bucketed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Silver kept in buckets of the event id, after merging bronze day by day.

    A report beside the table tells how many bytes a merge moves with and
    without the buckets.
    """
    work = new_work_dir(spark, "bucketed-silver")
    table, stored = f"silver_{work[-12:]}", _silver(spark, folder).select(*SILVER_COLUMNS)
    bucketed.create_bucketed(stored, table, f"{work}/events", "event_id", SILVER_BUCKETS)
    moved = pipeline.merge_movement(spark, _bronze(spark, folder), table, stored, AS_OF)
    moved.write.parquet(f"{work}/moved_bytes")
    pipeline.merge_daily_batches(spark, _bronze(spark, folder), table, AS_OF)
    return spark.table(table)


def late_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Event dates that gained silver rows, with how many; their facts need a rebuild."""
    inserted = refine.inserted_rows(_bronze(spark, folder), _silver(spark, folder), AS_OF)
    return inserted.groupBy("event_date").agg(F.count("*").alias("new_rows"))


def silver_date_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver events of an inclusive event-date range."""
    return _silver(spark, folder).where(F.col("event_date").between(RANGE_START, RANGE_END))


def entry_star_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """From landed records alone: refine in memory, then star momentum."""
    _, batch = refine.refine_batch(_bronze(spark, folder), AS_OF)
    return insights.weekly_star_momentum(batch)


# --- archive ----------------------------------------------------------------

def archive_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each expected archive hour: landed or missing, and its complete deliveries' records."""
    use_utc(spark)
    return archive.hour_coverage(
        spark, read_table(spark, folder, "landed_files"), read_table(spark, folder, "raw_events"),
        HOURS_FROM, HOURS_TO)


def archive_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest old archives day by day into an evolving bronze table; which fields arrived, when and as which type."""
    table = f"{new_work_dir(spark, 'schema-drift')}/events_raw"
    evolving_bronze.ingest_by_day(spark, read_table(spark, folder, "archive_lines"), table)
    return evolving_bronze.drift_report(spark, table)


def archive_backfill_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive line that gives no valid event, unchanged and with the reason; quarantined twice, kept once."""
    table = f"{new_work_dir(spark, 'line-quarantine')}/lines_quarantine"
    judged = backfill.judged_lines(read_table(spark, folder, "archive_lines"), AS_OF)
    for _ in ("first run", "replay"):
        backfill.quarantine_lines(spark, judged, table)
    return read_stored(spark, table, LINE_QUARANTINE)


# --- gold model ---------------------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar spanning the stored events' days."""
    return calendar_spanning(_silver(spark, folder), "event_date")


def _stored_gold(rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a gold table in a fresh lakehouse folder, and read it back."""
    spark = rows.sparkSession
    path = pipeline.LakeLayout(new_work_dir(spark, name)).gold(name)
    replace_table(spark, rows, path, rows.schema, partition_by)
    return read_stored(spark, path, rows.schema)


def dim_actor(spark: SparkSession, folder: str) -> DataFrame:
    """One row per actor: latest login and bot flag, first and last day seen."""
    return _stored_gold(model.dim_actor(_silver(spark, folder)), "dim_actor")


def dim_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event types."""
    return _stored_gold(model.dim_event_type(_silver(spark, folder)), "dim_event_type")


def repo_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per repository: latest name, owner, known language, first and last seen."""
    return model.repo_latest_state(_silver(spark, folder))


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow event fact with an integer date key, stored by day."""
    return _stored_gold(model.fact_events(_silver(spark, folder)), "fact_events", ["event_date"])


def fact_repo_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven activity measures per repository and day, stored by day."""
    return _stored_gold(model.fact_repo_daily_metrics(_silver(spark, folder)), "fact_repo_daily_metrics", ["event_date"])


def fact_language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Active repositories, events and share of the day per current language, stored by day."""
    return _stored_gold(model.fact_language_trends(_silver(spark, folder)), "fact_language_trends", ["event_date"])


def dim_repo_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored repository history after applying snapshot runs 1 to 3 in order."""
    use_utc(spark)
    return history.apply_runs(read_table(spark, folder, "repo_versions"),
                              read_table(spark, folder, "repo_snapshots"))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold tables from the stored silver into a fresh lakehouse
    folder and return their row counts."""
    silver = _silver(spark, folder)
    layout = pipeline.LakeLayout(new_work_dir(spark, "gold-build"))
    return pipeline.build_gold(spark, silver, layout, CALENDAR_START, CALENDAR_END,
                               dt.date(2026, 5, 1), dt.date(2026, 7, 13))


def gold_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store and cluster the gold tables, then answer the dashboard's five reports from them alone."""
    layout = pipeline.LakeLayout(new_work_dir(spark, "gold-reports"))
    pipeline.build_gold(spark, _silver(spark, folder), layout, CALENDAR_START, CALENDAR_END, *_event_days(spark, folder))
    pipeline.cluster_facts(spark, layout.gold("fact_events"), FACT_EVENTS)
    pipeline.cluster_facts(spark, layout.gold("fact_repo_daily_metrics"))
    return pipeline.refresh_reports(spark, layout, PIVOT_MONTH)


# --- reports ------------------------------------------------------------------

def weekly_star_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Top repository-weeks by gain in stars over the previous active week."""
    return insights.weekly_star_momentum(_silver(spark, folder))


def weekly_fork_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Top repository-weeks by gain in forks over the previous active week."""
    return insights.weekly_fork_momentum(_silver(spark, folder))


def language_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily language shares as percentages, by day then events."""
    return insights.language_share_report(model.fact_language_trends(_silver(spark, folder)))


def new_vs_returning_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Top repositories by human contributors new in, or returning before, the pivot month."""
    ev = _silver(spark, folder)
    return insights.new_vs_returning_contributors(ev, model.dim_actor(ev), PIVOT_MONTH)


def activity_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest (weekday, hour, event type) cells within the calendar."""
    ev = _silver(spark, folder)
    return insights.activity_by_weekday_hour(model.fact_events(ev), calendar(spark, CALENDAR_START, CALENDAR_END))


def rising_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Top repositories by stars in the last eight days, with their share of all stars."""
    return insights.rising_stars(_silver(spark, folder))


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of human contributors and how many stay active each month."""
    ev = _silver(spark, folder)
    return insights.contributor_retention(ev, model.dim_actor(ev))


def bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, the fewest humans whose pushes make up half of its human pushes."""
    ev = _silver(spark, folder)
    return insights.bus_factor(ev, model.dim_actor(ev))


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events and active repositories per current repository topic."""
    return insights.topic_trends(_silver(spark, folder))


def event_type_mix_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each event type per Monday week."""
    return insights.event_type_mix_by_week(_silver(spark, folder))


def time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Opened and closed pull requests and issues per repository, and the median hours to close."""
    return community.time_to_close(_silver(spark, folder))


def language_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How many people moved from one main programming language to another, month by month."""
    ev = _silver(spark, folder)
    return community.language_migration(ev, model.dim_actor(ev), model.repo_latest_state(ev))


def stargazer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how many people who starred it contributed code afterwards."""
    ev = _silver(spark, folder)
    return community.stargazer_conversion(ev, model.dim_actor(ev))


def repo_version_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity before and after renames: events per repository version valid at their time."""
    return community.repo_version_activity(_silver(spark, folder), read_table(spark, folder, "repo_versions"))


def approx_daily_unique_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct actors and humans per repository and day."""
    return insights.approx_daily_unique_actors(_silver(spark, folder))


def approx_weekly_unique_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct actors per repository and week, from daily sketches."""
    return insights.approx_weekly_unique_actors(insights.daily_actor_sketches(_silver(spark, folder)))


def approx_daily_active_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct actors, bots and humans active per day."""
    return insights.approx_daily_active_actors(_silver(spark, folder))


# --- audits -------------------------------------------------------------------

def audit_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per complete archive file in bronze."""
    return audits.rows_per_file(_bronze(spark, folder))


def audit_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of bronze, merged silver, calendar and the three facts."""
    bronze = _bronze(spark, folder)
    stored = _silver(spark, folder)
    # The merge's rows feed four counts; checkpointing them once keeps the
    # anti join against every stored id from running four times.
    checkpoint_root(spark)
    inserted = refine.inserted_rows(bronze, stored, AS_OF).checkpoint()
    silver = stored.select(*inserted.columns).unionByName(inserted)
    return audits.table_counts({
        "bronze": bronze,
        "silver": silver,
        "dim_date": calendar(spark, CALENDAR_START, CALENDAR_END),
        "fact_events": model.fact_events(silver),
        "fact_repo_daily_metrics": model.fact_repo_daily_metrics(silver),
        "fact_language_trends": model.fact_language_trends(silver),
    })


def audit_quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected bronze rows per quality reason."""
    return audits.quarantine_reasons(quarantine_routing(spark, folder))


def _reached_silver_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present in silver after the merge: stored ids plus every id with a
    valid bronze copy (the merge inserts exactly the valid ids not stored),
    so no per-id deduplication is needed to know which ids arrived."""
    valid = refine.tag_quality(refine.flatten(_bronze(spark, folder)), AS_OF) \
        .where(F.col("dq_reason").isNull()).select("event_id")
    return _silver(spark, folder).select("event_id").unionByName(valid)


def quarantine_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each ingest day's rejects, replay every day, and check that one copy is stored."""
    day = F.unix_date(F.to_date("_ingest_ts"))
    tagged = refine.tag_quality(refine.flatten(_bronze(spark, folder)), AS_OF)
    rejects = refine.quarantine_records(tagged, batch_id=day)
    table = f"{new_work_dir(spark, 'quarantine-replay')}/events_quarantine"
    create_table(spark, table, QUARANTINE, ["_batch_id"])
    for _ in ("first run", "replay"):
        write_partitioned(rejects, table, ["_batch_id"], "overwrite", dynamic=True)
    return audits.quarantine_copies(rejects, read_stored(spark, table, QUARANTINE))


def audit_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records whose id reached no silver row, with their copy counts."""
    return audits.missing_events(_bronze(spark, folder), _reached_silver_ids(spark, folder))


def audit_missing_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many bronze rows with an id reached no silver row."""
    return audits.missing_count(_bronze(spark, folder), _reached_silver_ids(spark, folder))


def audit_actor_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Number of actors and of bots among them."""
    return audits.actor_bots(model.dim_actor(_silver(spark, folder)))


def audit_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Event types in code-point order."""
    return audits.event_types(model.dim_event_type(_silver(spark, folder)))


def audit_date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar row of one day."""
    return audits.date_lookup(dim_date(spark, folder), LOOKUP_DAY)


def audit_scd2_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All repository versions against current ones, after the snapshot runs."""
    return audits.scd2_versions(dim_repo_history(spark, folder))


def audit_repo_language(spark: SparkSession, folder: str) -> DataFrame:
    """Repository versions that carry a language, after the snapshot runs."""
    return audits.repo_language(dim_repo_history(spark, folder))


def audit_pr_language(spark: SparkSession, folder: str) -> DataFrame:
    """Pull-request events, and how many name a base-repository language."""
    return audits.pr_language_coverage(_silver(spark, folder))


def audit_payload_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Opening characters of the first two pull-request payloads by event id."""
    return audits.payload_sample(_silver(spark, folder))


def audit_busiest_repo_days(spark: SparkSession, folder: str) -> DataFrame:
    """Top repository-days by events."""
    return audits.busiest_repo_days(model.fact_repo_daily_metrics(_silver(spark, folder)))


def audit_metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of eight daily measures."""
    return audits.metric_totals(model.fact_repo_daily_metrics(_silver(spark, folder)))


def audit_starred_repo_days(spark: SparkSession, folder: str) -> DataFrame:
    """Top repository-days by stars among days with stars."""
    return audits.starred_repo_days(model.fact_repo_daily_metrics(_silver(spark, folder)))


def audit_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Issue and pull-request events per action."""
    return audits.action_mix(_silver(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows split into quarantined, inserted and dropped; they must add up."""
    bronze = _bronze(spark, folder)
    tagged, batch = refine.refine_batch(bronze, AS_OF)
    inserted = insert_unseen(batch, _silver(spark, folder), "event_id")
    return audits.layer_reconciliation(tagged, _silver(spark, folder), inserted)


def repo_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: versions, current versions, and whether versions abut."""
    return audits.repo_history_check(dim_repo_history(spark, folder))


def language_share_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: languages, events and the sum of shares (which is 1)."""
    return audits.language_share_totals(model.fact_language_trends(_silver(spark, folder)))
