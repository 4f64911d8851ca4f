"""The bucketed silver table: same rows as the plain merge, stored rows stay where they are."""

import os

import pytest

from hubpulse import jobs, pipeline
from hubpulse.plans import refine
from hubpulse.schemas import SILVER_COLUMNS
from hubpulse.session import use_utc
from hubpulse.sinks import bucketed
from tests.frames import spark_rows


@pytest.fixture()
def table(spark):
    name = f"silver_{os.urandom(6).hex()}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_plain_merge(spark, data_root, scratch, table, scale):
    use_utc(spark)
    silver = spark.read.parquet(f"{data_root}/{scale}/refined_events.parquet").select(*SILVER_COLUMNS)
    bronze = refine.complete_deliveries(spark.read.parquet(f"{data_root}/{scale}/raw_events.parquet"))
    bucketed.create_bucketed(silver, table, f"{scratch}/events", "event_id", 4)
    first = {f: os.stat(f"{scratch}/events/{f}").st_mtime_ns for f in os.listdir(f"{scratch}/events") if f.startswith("part-")}
    pipeline.merge_daily_batches(spark, bronze, table, jobs.AS_OF)
    once = spark_rows(spark.table(table))
    assert once == spark_rows(refine.refined_silver(bronze, silver, jobs.AS_OF))
    assert all(os.stat(f"{scratch}/events/{f}").st_mtime_ns == at for f, at in first.items())
    assert bucketed.bucket_count(spark, table) == 4
    pipeline.merge_daily_batches(spark, bronze, table, jobs.AS_OF)
    assert spark_rows(spark.table(table)) == once


def test_only_the_batch_moves(spark, data_root, scratch, table):
    silver = spark.read.parquet(f"{data_root}/sf0.01/refined_events.parquet").select(*SILVER_COLUMNS)
    bucketed.create_bucketed(silver, table, f"{scratch}/events", "event_id", 4)
    bronze = refine.complete_deliveries(spark.read.parquet(f"{data_root}/sf0.01/raw_events.parquet"))
    _, batch = refine.refine_batch(bronze, jobs.AS_OF)
    plan = bucketed.unseen(batch, spark.table(table), "event_id", 4)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.rindex("Sort ["):]
    assert "SortMergeJoin" in plan and "Exchange" not in stored_side and "Bucketed: true" in stored_side
    moved = {r.layout: r.moved_bytes for r in pipeline.merge_movement(spark, bronze, table, silver, jobs.AS_OF).collect()}
    assert 0 < moved["bucketed"] < moved["plain"]
