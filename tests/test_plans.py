"""Physical plans: no Python in the hot path, pruning reaches the scans."""

import datetime as dt

import pytest

from hubpulse import jobs
from hubpulse.jobs_sql import reference_sql
from hubpulse.plans import model, refine
from hubpulse.schemas import SILVER
from hubpulse.sinks.tables import append_enforced, read_stored

PURE = sorted(n for n in reference_sql() if hasattr(jobs, n))


# Jobs that store their table are tested by the plan of what they store.
MODELS = {name: getattr(model, name) for name in (
    "dim_actor", "dim_event_type", "fact_events", "fact_repo_daily_metrics", "fact_language_trends")}


def _rows(spark, name, folder):
    if name in MODELS:
        return MODELS[name](spark.read.parquet(f"{folder}/refined_events.parquet"))
    return getattr(jobs, name)(spark, folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_udfs(spark, data_root, name):
    plan = _plan(_rows(spark, name, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.weekly_star_momentum(spark, f"{data_root}/sf0.001"))
    assert "payload" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_date_range_prunes_partitions(spark, data_root, scratch):
    path = f"{scratch}/silver"
    append_enforced(spark, spark.read.parquet(f"{data_root}/sf0.001/refined_events.parquet"),
                    path, SILVER, ["event_date"], ["event_id"])
    stored = read_stored(spark, path, SILVER)
    df = stored.where(stored["event_date"].between(dt.date(2026, 6, 22), dt.date(2026, 6, 28)))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_daily_metrics_aggregate_partially(spark, data_root):
    ev = spark.read.parquet(f"{data_root}/sf0.001/refined_events.parquet")
    plan = _plan(model.fact_repo_daily_metrics(ev))
    assert "partial_" in plan and "Expand" not in plan


def test_first_arrival_limits_before_shuffle(spark, data_root):
    bronze = refine.complete_deliveries(spark.read.parquet(f"{data_root}/sf0.001/raw_events.parquet"))
    _, batch = refine.refine_batch(bronze, "2026-07-13T00:00:00Z")
    plan = _plan(batch)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", PURE)
def test_no_window_without_partition_key(spark, data_root, name):
    import re
    plan = _plan(_rows(spark, name, f"{data_root}/sf0.001"))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), (name, line)


@pytest.mark.parametrize("name", ["repo_latest_state", "fact_language_trends", "topic_trends"])
def test_payload_is_gone_before_sorting(spark, data_root, name):
    lines = _plan(_rows(spark, name, f"{data_root}/sf0.001")).splitlines()
    for line, below in zip(lines, lines[1:]):
        if " Sort [" in line:
            assert "payload" not in line and "FileScan" not in below and "ColumnarToRow" not in below
