"""Layer builds and the scheduled daily run.

``daily_run`` chains three dependent tasks, each retried on failure:

1. bronze ingest: new landed archive files into the bronze table;
2. silver refine: new bronze rows into silver and the quarantine;
3. gold build: dimensions from all of silver, facts for a date range.

Tasks share data only through tables, and every task is safe to re-run, so a
retry after a partial failure converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from hubpulse.operators.calendar import calendar
from hubpulse.operators.scd2 import with_unique_keys
from hubpulse.plans import audits, gold_reports, history, model, refine
from hubpulse.schemas import (
    DASHBOARD, DIM_REPO, FACT_EVENTS, FACT_LANGUAGE_TRENDS, FACT_REPO_DAILY, SILVER,
)
from hubpulse.session import checkpoint_root, use_utc
from hubpulse.sinks import bucketed
from hubpulse.sinks.tables import (
    check_not_null, finish_rewrite, partition_files, read_partitions, read_stored, replace_date_range, replace_partitions,
    replace_table, rewrite_via_staging, stored_partitions, table_exists,
)
from hubpulse.streaming.bronze import ingest_archives
from hubpulse.streaming.silver import refine_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakeLayout:
    """Table folders of one lakehouse under a root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze/events_raw")

    @property
    def silver(self) -> str:
        return self.path("silver/events")

    @property
    def quarantine(self) -> str:
        return self.path("silver/events_quarantine")

    @property
    def batch_days(self) -> str:
        return self.path("silver/_batch_days")

    def gold(self, table: str) -> str:
        return self.path(f"gold/{table}")

    def state(self, name: str) -> str:
        return self.path(f"gold/_state/{name}")

    def checkpoint(self, stream: str) -> str:
        return self.path(f"_checkpoints/{stream}")


def build_gold(spark: SparkSession, silver: DataFrame, layout: LakeLayout,
               calendar_start: dt.date, calendar_end: dt.date,
               fact_start: dt.date, fact_end: dt.date,
               snapshot: DataFrame | None = None) -> DataFrame:
    """Build the gold layer from silver in one run and return its row counts.

    Dimensions read all of silver and are replaced whole; the three facts are
    rebuilt for the inclusive fact range only (range overwrite), so a run
    over a week rewrites a week.  The per-actor and per-repository states
    behind the dimensions are stored too, so later runs can refresh
    incrementally (:func:`refresh_gold`).  ``snapshot`` (repository states)
    is merged into the repository history when given; otherwise the latest
    state of every repository in silver is.
    """
    use_utc(spark)
    run_concurrently([
        lambda: replace_table(spark, model.actor_state(silver), layout.state("actors"),
                              model.actor_state(silver).schema),
        lambda: replace_table(spark, model.repo_state(silver), layout.state("repos"),
                              model.repo_state(silver).schema),
    ])
    actors = model.dim_actor_from_state(spark.read.parquet(layout.state("actors")))
    repos = model.repo_snapshot_from_state(spark.read.parquet(layout.state("repos")))
    state = snapshot if snapshot is not None else repos
    days = calendar(spark, calendar_start, calendar_end)
    types = model.dim_event_type(silver)
    ranged = silver.where(F.col("event_date").between(fact_start, fact_end))
    # The seven tables are independent of each other, so their jobs are
    # submitted together and the scheduler overlaps them.
    run_concurrently([
        lambda: replace_table(spark, days, layout.gold("dim_date"), days.schema),
        lambda: replace_table(spark, actors, layout.gold("dim_actor"), actors.schema),
        lambda: replace_table(spark, types, layout.gold("dim_event_type"), types.schema),
        lambda: merge_repo_snapshot(spark, layout.gold("dim_repo"), state),
        lambda: replace_date_range(spark, model.fact_events(ranged), layout.gold("fact_events"),
                                   FACT_EVENTS, "event_date", fact_start, fact_end),
        lambda: replace_date_range(spark, model.fact_repo_daily_metrics(ranged),
                                   layout.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY,
                                   "event_date", fact_start, fact_end),
    ])
    # A repository's current language labels all its days, so the trends are
    # derived from the daily fact (one row per repository-day) and the
    # current labels, never from events.
    trends = model.language_trends_from_daily(
        read_stored(spark, layout.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY), repos)
    replace_table(spark, trends, layout.gold("fact_language_trends"), FACT_LANGUAGE_TRENDS, ["event_date"])
    return gold_counts(spark, layout, silver)


def refresh_gold(spark: SparkSession, silver_path: str, layout: LakeLayout, days: list[dt.date]) -> DataFrame:
    """Refresh the gold layer for the given event days.

    Only silver rows of ``days`` are read.  Their per-actor and
    per-repository states are merged into the stored states (re-adding rows
    already counted changes nothing, so ``days`` may be a superset);
    dimensions are derived from the merged states, the repository history
    takes a snapshot of the repositories seen on those days, the event and
    daily facts are rebuilt for exactly those days, and the language trends
    are re-derived from the daily fact and the current labels.
    """
    use_utc(spark)
    for path in (layout.state("actors"), layout.state("repos"), layout.gold("dim_event_type")):
        finish_rewrite(spark, path)
    if not days:
        return gold_counts(spark, layout, read_stored(spark, silver_path, SILVER))
    new = read_partitions(spark, silver_path, SILVER, "event_date", days)
    actors = model.merge_actor_states(spark.read.parquet(layout.state("actors")), model.actor_state(new))
    repos = model.merge_repo_states(spark.read.parquet(layout.state("repos")), model.repo_state(new))
    run_concurrently([
        lambda: rewrite_via_staging(spark, actors, layout.state("actors"), actors.schema),
        lambda: rewrite_via_staging(spark, repos, layout.state("repos"), repos.schema),
    ])
    current = model.repo_snapshot_from_state(spark.read.parquet(layout.state("repos")))
    seen = new.select("repo_id").distinct()
    stored_types = read_stored(spark, layout.gold("dim_event_type"), T.StructType(
        [T.StructField("event_type", T.StringType())]))
    new_types = model.dim_event_type(new).join(stored_types, "event_type", "left_anti")
    types = stored_types.unionByName(new_types)
    dim_actor = model.dim_actor_from_state(spark.read.parquet(layout.state("actors")))

    def add_event_types():
        # Types are few; the table is rewritten only when a new one appears.
        if new_types.limit(1).count():
            rewrite_via_staging(spark, types, layout.gold("dim_event_type"), types.schema)

    run_concurrently([
        lambda: replace_table(spark, dim_actor, layout.gold("dim_actor"), dim_actor.schema),
        add_event_types,
        lambda: merge_repo_snapshot(spark, layout.gold("dim_repo"), current.join(seen, "repo_id", "left_semi")),
        lambda: replace_partitions(spark, model.fact_events(new), layout.gold("fact_events"), FACT_EVENTS,
                                   "event_date", days),
        lambda: replace_partitions(spark, model.fact_repo_daily_metrics(new),
                                   layout.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY, "event_date", days),
    ])
    trends = model.language_trends_from_daily(
        read_stored(spark, layout.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY), current)
    replace_table(spark, trends, layout.gold("fact_language_trends"), FACT_LANGUAGE_TRENDS, ["event_date"])
    return gold_counts(spark, layout, read_stored(spark, silver_path, SILVER))


def gold_counts(spark: SparkSession, layout: LakeLayout, silver: DataFrame) -> DataFrame:
    """Row counts of silver and every gold table."""
    def gold(name, schema):
        return read_stored(spark, layout.gold(name), schema)

    return audits.table_counts({
        "silver": silver,
        "dim_date": spark.read.parquet(layout.gold("dim_date")),
        "dim_actor": spark.read.parquet(layout.gold("dim_actor")),
        "dim_event_type": spark.read.parquet(layout.gold("dim_event_type")),
        "dim_repo": gold("dim_repo", DIM_REPO),
        "fact_events": gold("fact_events", FACT_EVENTS),
        "fact_repo_daily_metrics": gold("fact_repo_daily_metrics", FACT_REPO_DAILY),
        "fact_language_trends": gold("fact_language_trends", FACT_LANGUAGE_TRENDS),
    })


def merge_daily_batches(spark: SparkSession, bronze: DataFrame, table: str, as_of: dt.datetime | str) -> None:
    """Merge bronze into a bucketed silver table, one batch per UTC day of ingest, oldest first."""
    use_utc(spark)
    day = F.to_date("_ingest_ts")
    for (value,) in bronze.select(day.alias("day")).distinct().orderBy("day").collect():
        _, batch = refine.refine_batch(bronze.where(day == value), as_of)
        bucketed.append_unseen(spark, batch, table, "event_id")


def merge_movement(spark: SparkSession, bronze: DataFrame, table: str, plain: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Bytes moved between workers by the same merge into a bucketed table and into a plain one."""
    _, batch = refine.refine_batch(bronze, as_of)
    stored, buckets = spark.table(table), bucketed.bucket_count(spark, table)
    return spark.createDataFrame(
        [(name, bucketed.moved_bytes(bucketed.unseen(batch, rows, "event_id", buckets)))
         for name, rows in (("bucketed", stored), ("plain", plain))], "layout string, moved_bytes long")


def refresh_reports(spark: SparkSession, layout: LakeLayout, pivot_month: dt.date) -> DataFrame:
    """Replace the dashboard's table with the five business reports over stored gold; returns it."""
    use_utc(spark)
    path = layout.path("reports/dashboard")
    rows = gold_reports.dashboard(lambda name: spark.read.parquet(layout.gold(name)), pivot_month)
    replace_table(spark, rows, path, DASHBOARD)
    return read_stored(spark, path, DASHBOARD)


def rebuild_facts(spark: SparkSession, silver_path: str, layout: LakeLayout, days: Sequence[dt.date]) -> None:
    """Replace the three facts of exactly the given days with what silver holds now.

    Only those days' partitions of silver are read, except for the
    repositories' current languages, which come from all of it.
    """
    use_utc(spark)
    new = read_partitions(spark, silver_path, SILVER, "event_date", days)
    replace_partitions(spark, model.fact_events(new), layout.gold("fact_events"), FACT_EVENTS, "event_date", days)
    daily = layout.gold("fact_repo_daily_metrics")
    replace_partitions(spark, model.fact_repo_daily_metrics(new), daily, FACT_REPO_DAILY, "event_date", days)
    labels = model.repo_latest_state(read_stored(spark, silver_path, SILVER))
    trends = model.language_trends_from_daily(read_partitions(spark, daily, FACT_REPO_DAILY, "event_date", days), labels)
    replace_partitions(spark, trends, layout.gold("fact_language_trends"), FACT_LANGUAGE_TRENDS, "event_date", days)


def fact_completeness(spark: SparkSession, silver_path: str, layout: LakeLayout) -> DataFrame:
    """Per event day of silver: whether the stored facts account for all its events."""
    return audits.fact_completeness(
        read_stored(spark, silver_path, SILVER), read_stored(spark, layout.gold("fact_events"), FACT_EVENTS),
        read_stored(spark, layout.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY),
        read_stored(spark, layout.gold("fact_language_trends"), FACT_LANGUAGE_TRENDS))


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads.

    Each thread submits its own jobs; the scheduler interleaves their tasks,
    so small jobs that would each leave most cores idle overlap.  The first
    failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def merge_repo_snapshot(spark: SparkSession, path: str, snapshot: DataFrame) -> None:
    """One merge of a repository snapshot into the stored history.

    The new history is staged, then replaces the table.  NULL names are never
    stored (a new repository without a name is skipped by the merge rules),
    and re-applying the same snapshot changes nothing.
    """
    finish_rewrite(spark, path)
    if table_exists(spark, path):
        current = read_stored(spark, path, DIM_REPO)
    else:
        current = spark.createDataFrame([], DIM_REPO)
    merged = history.apply_repo_snapshot(current, snapshot)
    checkpoint_root(spark)
    # The merge runs once; the checks and both writes of the table read its result.
    merged = merged.select(*[F.col(f.name).cast(f.dataType) for f in DIM_REPO.fields]).checkpoint()
    check_not_null(merged, ["repo_sk", "repo_id", "repo_name", "is_current"])
    merged = with_unique_keys(merged, current, "repo_sk", ["repo_id", "effective_from"])
    rewrite_via_staging(spark, merged, path, DIM_REPO)


def refresh_touched_days(spark: SparkSession, stored: DataFrame, inserted: DataFrame,
                         fact_path: str) -> None:
    """Bring stored daily repository facts up to date for the days a silver
    batch inserted rows on (late arrivals included).

    ``stored`` is silver before the batch and ``inserted`` the rows the batch
    added.  The inserted rows are checkpointed once (their anti join against
    every stored id is the costly part) and feed both the touched-day list
    and the rebuild.  Only the touched days' partitions are rebuilt: the day
    list is bounded by the calendar, so it is collected and becomes a filter
    on silver; a repository-day that no longer has rows disappears.
    """
    checkpoint_root(spark)
    inserted = inserted.checkpoint()
    touched = [r[0] for r in inserted.select("event_date").distinct().collect()]
    silver = stored.select(*inserted.columns).unionByName(inserted)
    days_silver = silver.where(F.col("event_date").isin(touched))
    replace_partitions(spark, model.fact_repo_daily_metrics(days_silver), fact_path, FACT_REPO_DAILY,
                       "event_date", touched)


def cluster_facts(spark: SparkSession, fact_path: str, schema: T.StructType = FACT_REPO_DAILY) -> list[str]:
    """Compact a fact table (daily measures, or events with ``FACT_EVENTS``) and cluster it by day and repository.

    Rows are range-partitioned on (event_date, repo_id) and sorted within
    files, so each file covers a narrow range of both and Parquet min/max
    statistics skip files for a repository or day.  The rows do not change.

    The names of the files written are kept beside the table.  Days that still
    have exactly these files are laid out well and stay as they are, so a
    nightly run rewrites only what was loaded since.  Returns the days rewritten.
    """
    finish_rewrite(spark, fact_path)
    parent, _, name = fact_path.rstrip("/").rpartition("/")
    known = f"{parent}/_clustered/{name}"
    done = {tuple(r) for r in spark.read.parquet(known).collect()} if table_exists(spark, f"{known}/_SUCCESS") else set()
    files = partition_files(spark, fact_path, "event_date")
    days = sorted({day for day, _ in files ^ done} & {day for day, _ in files})
    if days:
        facts = read_partitions(spark, fact_path, schema, "event_date", days)
        rewrite_via_staging(spark, facts, fact_path, schema, partition_by=["event_date"],
                            sort_by=["event_date", "repo_id"], range_by=["event_date", "repo_id"], whole=False)
        written = partition_files(spark, fact_path, "event_date")
        spark.createDataFrame(sorted(written), "day string, file string").coalesce(1).write.mode("overwrite").parquet(known)
    return days


def with_retries(task: Callable[[], object], name: str, retries: int = 2,
                 backoff_seconds: float = 1.0):
    """Run ``task``; on failure retry up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return task()
        except Exception:
            if attempt == retries:
                raise
            log.warning("task %s failed (attempt %d), retrying", name, attempt + 1, exc_info=True)
            time.sleep(backoff_seconds * (attempt + 1))
    return None


def daily_run(spark: SparkSession, landing_root: str, layout: LakeLayout, as_of: dt.datetime | str,
              calendar_start: dt.date, calendar_end: dt.date,
              fact_start: dt.date, fact_end: dt.date, retries: int = 2,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze ingest, then silver refine, then gold; each with retries.

    The first run builds the facts of every day in silver.  Later runs
    rebuild the requested range, and besides it the event days of the silver
    batches committed since the last gold run, tracked by a progress marker
    that is written only after the gold step succeeds.  Days outside the
    range keep their facts.  ``max_files_per_trigger`` splits a backfill into
    several batches.
    """
    use_utc(spark)
    checkpoint_root(spark)
    with_retries(lambda: ingest_archives(spark, landing_root, layout.bronze, layout.checkpoint("bronze"),
                                         max_files_per_trigger=max_files_per_trigger),
                 "bronze_ingest", retries)
    with_retries(lambda: refine_stream(spark, layout.bronze, layout.silver, layout.quarantine,
                                       layout.checkpoint("silver"), as_of, batch_days_path=layout.batch_days,
                                       max_files_per_trigger=max_files_per_trigger),
                 "silver_refine", retries)
    silver = read_stored(spark, layout.silver, SILVER)
    done = last_gold_batch(spark, layout)
    batches = (spark.read.parquet(layout.batch_days) if table_exists(spark, layout.batch_days)
               else spark.createDataFrame([], "event_date date, valid_rows long, _batch_id long"))
    newest = batches.agg(F.max("_batch_id")).first()[0]
    if done is None or not table_exists(spark, layout.state("actors")):
        stored = [dt.date.fromisoformat(d) for d in stored_partitions(spark, layout.silver, "event_date")
                  if d != "__HIVE_DEFAULT_PARTITION__"]
        first, last = min([fact_start, *stored]), max([fact_end, *stored])
        counts = with_retries(lambda: build_gold(spark, silver, layout, calendar_start, calendar_end,
                                                 first, last), "gold_build", retries)
    else:
        touched = {r[0] for r in batches.where(F.col("_batch_id") > done).select("event_date").distinct().collect()}
        asked = {fact_start + dt.timedelta(days=i) for i in range((fact_end - fact_start).days + 1)}
        days = sorted(touched | asked)
        counts = with_retries(lambda: refresh_gold(spark, layout.silver, layout, days), "gold_refresh", retries)
    counts = counts.checkpoint()
    mark_gold_batch(spark, layout, newest if newest is not None else -1)
    return counts


def last_gold_batch(spark: SparkSession, layout: LakeLayout) -> int | None:
    """The last silver batch whose days the gold layer reflects, or None."""
    path = layout.state("progress")
    if not table_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("last_batch_id")).first()
    return row[0]


def mark_gold_batch(spark: SparkSession, layout: LakeLayout, batch_id: int) -> None:
    spark.createDataFrame([(int(batch_id),)], "last_batch_id long").write.mode("overwrite") \
        .parquet(layout.state("progress"))
