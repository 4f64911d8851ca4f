"""Reports over stored gold equal the reports over events, and never read silver."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubpulse import jobs, pipeline
from hubpulse.plans import gold_reports, model
from hubpulse.schemas import FACT_EVENTS, FACT_LANGUAGE_TRENDS, FACT_REPO_DAILY, SILVER
from hubpulse.sinks.tables import append_enforced, read_stored
from tests.frames import spark_rows


def _expected(spark, folder):
    rows = {
        "weekly_star_momentum": [(r.repo_name, r.star_delta) for r in jobs.weekly_star_momentum(spark, folder).collect()],
        "language_share_report": [(f"{r.event_date}/{r.language}", r.pct_of_day)
                                  for r in jobs.language_share_report(spark, folder).collect()],
        "new_vs_returning_contributors": [(str(r.repo_id), r.new_contributors + r.returning_contributors)
                                          for r in jobs.new_vs_returning_contributors(spark, folder).collect()],
        "activity_by_weekday_hour": [(f"{r.day_name}/{r.event_hour}/{r.event_type or ''}", r.events)
                                     for r in jobs.activity_by_weekday_hour(spark, folder).collect()],
        "rising_stars": [(r.repo_name, r.stars_7d) for r in jobs.rising_stars(spark, folder).collect()],
    }
    return sorted((name, i + 1, label, float(value)) for name, found in rows.items() for i, (label, value) in enumerate(found))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_over_gold_equal_reports_over_events(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(tuple(r) for r in jobs.gold_report_refresh(spark, folder).collect())
    assert got == _expected(spark, folder)


def test_reports_read_only_gold_files(spark, data_root, scratch):
    layout = pipeline.LakeLayout(f"{scratch}/lake")
    append_enforced(spark, spark.read.parquet(f"{data_root}/sf0.001/refined_events.parquet"), layout.silver, SILVER, ["event_date"])
    pipeline.build_gold(spark, read_stored(spark, layout.silver, SILVER), layout, dt.date(2026, 5, 1), dt.date(2026, 12, 31),
                        dt.date(2026, 5, 1), dt.date(2026, 6, 30))
    report = gold_reports.dashboard(lambda name: spark.read.parquet(layout.gold(name)), dt.date(2026, 6, 1))
    files = report.inputFiles()
    assert files and all("/gold/" in f for f in files)


def test_rebuilt_days_match_silver_and_others_stay(spark, data_root, scratch):
    layout = pipeline.LakeLayout(f"{scratch}/lake")
    silver = spark.read.parquet(f"{data_root}/sf0.01/refined_events.parquet")
    append_enforced(spark, silver, layout.silver, SILVER, ["event_date"])
    june, may = [dt.date(2026, 6, d) for d in range(1, 31)], [dt.date(2026, 5, d) for d in range(15, 32)]
    pipeline.rebuild_facts(spark, layout.silver, layout, june)
    late = silver.where("event_date = '2026-06-03'").withColumn("event_id", F.concat("event_id", F.lit("-late")))
    append_enforced(spark, late, layout.silver, SILVER, ["event_date"])
    days = {r.event_date: r.complete for r in pipeline.fact_completeness(spark, layout.silver, layout).collect()}
    assert {d for d, ok in days.items() if not ok} == {d for d in days if d.month == 5} | {dt.date(2026, 6, 3)}

    seen = []
    for _ in ("first run", "again"):
        pipeline.rebuild_facts(spark, layout.silver, layout, [*may, dt.date(2026, 6, 3)])
        seen.append([spark_rows(read_stored(spark, layout.gold(name), schema)) for name, schema in (
            ("fact_events", FACT_EVENTS), ("fact_repo_daily_metrics", FACT_REPO_DAILY), ("fact_language_trends", FACT_LANGUAGE_TRENDS))])
    assert seen[0] == seen[1]
    check = pipeline.fact_completeness(spark, layout.silver, layout).collect()
    assert {r.event_date for r in check if not r.complete} == {d for d in days if d < dt.date(2026, 5, 15)}
    now = read_stored(spark, layout.silver, SILVER)
    want = model.fact_language_trends(now).where(F.col("event_date").isin(may))
    assert spark_rows(read_stored(spark, layout.gold("fact_language_trends"), FACT_LANGUAGE_TRENDS)
                      .where(F.col("event_date").isin(may))) == spark_rows(want)
