"""The incremental gold refresh equals a full rebuild."""

import datetime as dt

from hubpulse import pipeline
from hubpulse.schemas import FACT_EVENTS, FACT_REPO_DAILY, SILVER
from hubpulse.sinks.tables import append_enforced, read_stored

AS_OF = "2026-07-13T00:00:00Z"
CAL = (dt.date(2026, 5, 1), dt.date(2026, 12, 31))
FACTS = (dt.date(2026, 4, 1), dt.date(2026, 7, 31))


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_daily_run_builds_then_refreshes(spark, scratch):
    import gzip
    import json
    import os

    def land(rel, recs):
        path = os.path.join(scratch, "landing", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write("".join(json.dumps(r) + "\n" for r in recs))

    def rec(i, created, typ="WatchEvent", login="dev"):
        # Made-up archive records for the test.
        return {"id": str(i), "type": typ, "actor": {"id": 5, "login": login}, "repo": {"id": 9, "name": "o/r"},
                "payload": "{}", "created_at": created}

    lake = pipeline.LakeLayout(f"{scratch}/lake")
    args = (AS_OF, *CAL, dt.date(2026, 7, 1), dt.date(2026, 7, 12))
    land("2026-07-01/2026-07-01-0.json.gz", [rec(1, "2026-07-01T00:10:00Z"), rec(2, "2026-07-01T00:20:00Z")])
    first = {r.table_name: r.row_count for r in
             pipeline.daily_run(spark, f"{scratch}/landing", lake, *args).collect()}
    assert first["silver"] == 2 and first["fact_repo_daily_metrics"] == 1
    assert pipeline.last_gold_batch(spark, lake) == 0
    land("2026-07-02/2026-07-02-0.json.gz", [rec(3, "2026-07-02T00:10:00Z", login="dev-bot"),
                                            rec(4, "2026-07-01T23:00:00Z", typ="ForkEvent")])
    second = {r.table_name: r.row_count for r in
              pipeline.daily_run(spark, f"{scratch}/landing", lake, *args).collect()}
    assert second["silver"] == 4 and second["fact_repo_daily_metrics"] == 2
    assert pipeline.last_gold_batch(spark, lake) == 1
    daily = {r.event_date.day: (r.stars, r.forks) for r in
             read_stored(spark, lake.gold("fact_repo_daily_metrics"), FACT_REPO_DAILY).collect()}
    assert daily == {1: (2, 1), 2: (1, 0)}
    actor = spark.read.parquet(lake.gold("dim_actor")).collect()
    assert [(a.actor_login, a.is_bot, a.last_seen_date.day) for a in actor] == [("dev-bot", True, 2)]


def test_daily_run_covers_the_requested_and_all_first_days(spark, data_root, scratch):
    lake = pipeline.LakeLayout(f"{scratch}/range")
    silver = spark.read.parquet(f"{data_root}/sf0.001/refined_events.parquet")
    append_enforced(spark, silver, lake.silver, SILVER, ["event_date"], ["event_id"])
    spark.createDataFrame([], "value string").write.text(f"{scratch}/empty_landing")
    days = {r[0] for r in silver.where("repo_id is not null").select("event_date").distinct().collect()}

    def run(first, last):
        pipeline.daily_run(spark, f"{scratch}/empty_landing", lake, AS_OF, *CAL, first, last)
        return [{r[0] for r in read_stored(spark, lake.gold(name), schema).select("event_date").distinct().collect()}
                for name, schema in (("fact_events", FACT_EVENTS), ("fact_repo_daily_metrics", FACT_REPO_DAILY))]

    assert run(dt.date(2026, 6, 20), dt.date(2026, 6, 30)) == [days, days]
    assert run(dt.date(2026, 5, 1), dt.date(2026, 5, 31)) == [days, days]
