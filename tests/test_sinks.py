"""Parquet sinks: enforcement, range replacement, staged rewrites."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from hubpulse.sinks.tables import (
    SchemaMismatch, append_enforced, read_stored, replace_date_range, rewrite_via_staging,
)

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("d", T.DateType()),
                       T.StructField("v", T.StringType())])


def _d(n):
    return dt.date(2026, 6, n)


def test_append_aligns_by_name_and_drops_extras(spark, scratch):
    df = spark.createDataFrame([("x", _d(1), 1, "extra")], "v string, d date, k bigint, note string")
    append_enforced(spark, df, f"{scratch}/t", SCHEMA, ["d"], ["k"])
    append_enforced(spark, df, f"{scratch}/t", SCHEMA, ["d"], ["k"])
    got = read_stored(spark, f"{scratch}/t", SCHEMA)
    assert got.columns == ["k", "d", "v"] and got.count() == 2


@pytest.mark.parametrize("ddl,rows", [
    ("k bigint, d date", [(1, _d(1))]),                    # missing column
    ("k int, d date, v string", [(1, _d(1), "x")]),         # other type
    ("k bigint, d date, v string", [(None, _d(1), "x")]),   # NULL key
])
def test_append_rejects_before_writing(spark, scratch, ddl, rows):
    with pytest.raises(SchemaMismatch):
        append_enforced(spark, spark.createDataFrame(rows, ddl), f"{scratch}/t", SCHEMA, ["d"], ["k"])
    import os
    assert not os.path.exists(f"{scratch}/t")


def test_replace_range_removes_emptied_days(spark, scratch):
    path = f"{scratch}/fact"
    old = spark.createDataFrame([(1, _d(d), "old") for d in range(1, 8)], SCHEMA)
    append_enforced(spark, old, path, SCHEMA, ["d"])
    new = spark.createDataFrame([(1, _d(3), "new"), (2, _d(3), "new")], SCHEMA)
    replace_date_range(spark, new, path, SCHEMA, "d", _d(2), _d(4))
    got = sorted((r.k, r.d.day, r.v) for r in read_stored(spark, path, SCHEMA).collect())
    assert got == [(1, 1, "old"), (1, 3, "new"), (1, 5, "old"), (1, 6, "old"), (1, 7, "old"), (2, 3, "new")]
    # An empty input empties the whole range; other days stay.
    replace_date_range(spark, spark.createDataFrame([], SCHEMA), path, SCHEMA, "d", _d(5), _d(6))
    assert sorted(r.d.day for r in read_stored(spark, path, SCHEMA).collect()) == [1, 3, 3, 7]


def test_replace_range_raises_on_stray_rows(spark, scratch):
    path = f"{scratch}/fact"
    append_enforced(spark, spark.createDataFrame([(1, _d(1), "old")], SCHEMA), path, SCHEMA, ["d"])
    stray = spark.createDataFrame([(1, _d(9), "new")], SCHEMA)
    with pytest.raises(ValueError):
        replace_date_range(spark, stray, path, SCHEMA, "d", _d(1), _d(2))
    assert [r.v for r in read_stored(spark, path, SCHEMA).collect()] == ["old"]


def test_rewrite_via_staging_reads_itself(spark, scratch):
    path = f"{scratch}/t"
    rows = [(k, _d(1 + k % 3), str(k)) for k in range(50)]
    append_enforced(spark, spark.createDataFrame(rows, SCHEMA), path, SCHEMA, ["d"])
    rewrite_via_staging(spark, read_stored(spark, path, SCHEMA), path, SCHEMA, ["d"],
                        sort_by=["d", "k"], range_by=["d", "k"])
    got = sorted(tuple(r) for r in read_stored(spark, path, SCHEMA).collect())
    assert got == sorted((k, d, v) for k, d, v in rows)


def test_cluster_rewrite_sorts_each_file(spark, scratch):
    from pyspark.sql import functions as F
    from hubpulse.pipeline import cluster_facts
    from hubpulse.schemas import FACT_REPO_DAILY, REPO_DAILY_MEASURES
    path = f"{scratch}/facts"
    rows = [(r, _d(1 + r % 5), 20260601 + r % 5, *([1] * len(REPO_DAILY_MEASURES))) for r in range(400, 0, -1)]
    append_enforced(spark, spark.createDataFrame(rows, FACT_REPO_DAILY), path, FACT_REPO_DAILY, ["event_date"])
    cluster_facts(spark, path)
    got = read_stored(spark, path, FACT_REPO_DAILY).withColumn("f", F.input_file_name())
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(rows)
    for f in [r.f for r in got.select("f").distinct().collect()]:
        ids = [r.repo_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)


def test_sinks_are_safe_to_rerun(spark, scratch):
    from hubpulse.pipeline import cluster_facts, merge_repo_snapshot
    from hubpulse.schemas import DIM_REPO, FACT_REPO_DAILY, REPO_DAILY_MEASURES
    path = f"{scratch}/fact"
    append_enforced(spark, spark.createDataFrame([(1, _d(d), "old") for d in range(1, 6)], SCHEMA),
                    path, SCHEMA, ["d"])
    new = spark.createDataFrame([(2, _d(2), "new")], SCHEMA)

    def snapshot():
        return sorted(tuple(r) for r in read_stored(spark, path, SCHEMA).collect())

    replace_date_range(spark, new, path, SCHEMA, "d", _d(2), _d(3))
    first = snapshot()
    replace_date_range(spark, new, path, SCHEMA, "d", _d(2), _d(3))
    assert snapshot() == first == [(1, _d(1), "old"), (1, _d(4), "old"), (1, _d(5), "old"), (2, _d(2), "new")]

    facts = f"{scratch}/facts"
    rows = [(r, _d(1 + r % 3), 20260601 + r % 3, *([r] * len(REPO_DAILY_MEASURES))) for r in range(30)]
    append_enforced(spark, spark.createDataFrame(rows, FACT_REPO_DAILY), facts, FACT_REPO_DAILY, ["event_date"])
    cluster_facts(spark, facts)
    cluster_facts(spark, facts)
    assert sorted(tuple(r) for r in read_stored(spark, facts, FACT_REPO_DAILY).collect()) == sorted(rows)

    history = f"{scratch}/dim_repo"
    snap = spark.createDataFrame(
        [(7, "o/a", "o", dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 1), "Go")],
        "repo_id bigint, repo_name string, owner string, observed_at timestamp, first_seen_ts timestamp, "
        "language string")
    merge_repo_snapshot(spark, history, snap)
    once = sorted(tuple(r) for r in read_stored(spark, history, DIM_REPO).collect())
    merge_repo_snapshot(spark, history, snap)
    assert sorted(tuple(r) for r in read_stored(spark, history, DIM_REPO).collect()) == once
    assert len(once) == 1 and once[0][2] == "o/a" and once[0][-1] is True


def test_failed_switch_keeps_the_history(spark, data_root, scratch, monkeypatch):
    """The last write of a merge fails once; the retry still has every old version."""
    import pytest
    from hubpulse import pipeline
    from hubpulse.schemas import DIM_REPO
    from hubpulse.sinks import tables
    folder, path = f"{data_root}/sf0.01", f"{scratch}/history"
    old = spark.read.parquet(f"{folder}/repo_versions.parquet")
    old.write.parquet(path)
    snapshot = spark.read.parquet(f"{folder}/repo_snapshots.parquet").where("run_id = 1").drop("run_id")
    switch = tables._take_over

    def breaks(spark_, staged, target, *more):
        # What a failed overwrite leaves behind: an emptied table.
        spark.createDataFrame([], DIM_REPO).write.mode("overwrite").parquet(target)
        monkeypatch.setattr(tables, "_take_over", switch)
        raise OSError("made up for the test")

    monkeypatch.setattr(tables, "_take_over", breaks)
    with pytest.raises(OSError):
        pipeline.merge_repo_snapshot(spark, path, snapshot)
    pipeline.merge_repo_snapshot(spark, path, snapshot)
    kept = read_stored(spark, path, DIM_REPO)
    assert old.join(kept, ["repo_sk", "effective_from"], "left_anti").isEmpty()
    assert kept.count() >= old.count()


def test_interrupted_clustering_never_undoes_later_days(spark, scratch, monkeypatch):
    """Clustering fails in its last step; two days are refreshed; then it runs again."""
    from hubpulse import pipeline
    from hubpulse.schemas import FACT_REPO_DAILY, REPO_DAILY_MEASURES
    from hubpulse.sinks import tables
    path = f"{scratch}/facts"

    def facts(days, value):
        rows = [(r, _d(d), 20260600 + d, *([value] * len(REPO_DAILY_MEASURES))) for d in days for r in range(5)]
        return spark.createDataFrame(rows, FACT_REPO_DAILY)

    append_enforced(spark, facts([1, 2, 3], 1), path, FACT_REPO_DAILY, ["event_date"])
    with monkeypatch.context() as broken:
        def fails(*_):
            raise OSError("made up for the test")

        broken.setattr(tables, "_take_over", fails)
        with pytest.raises(OSError):
            pipeline.cluster_facts(spark, path)
    tables.replace_partitions(spark, facts([3, 4], 2), path, FACT_REPO_DAILY, "event_date", [_d(3), _d(4)])
    pipeline.cluster_facts(spark, path)
    got = {(r.event_date.day, r.stars) for r in read_stored(spark, path, FACT_REPO_DAILY).collect()}
    assert got == {(1, 1), (2, 1), (3, 2), (4, 2)}


def test_replacing_a_table_outlives_an_interrupted_rewrite(spark, scratch, monkeypatch):
    from hubpulse.sinks import tables
    path = f"{scratch}/state"
    rows = {v: spark.createDataFrame([(1, _d(1), v)], SCHEMA) for v in ("first", "cut off", "last")}
    tables.replace_table(spark, rows["first"], path, SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "_take_over", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            rewrite_via_staging(spark, rows["cut off"], path, SCHEMA)
    tables.replace_table(spark, rows["last"], path, SCHEMA)
    tables.finish_rewrite(spark, path)
    assert [r.v for r in read_stored(spark, path, SCHEMA).collect()] == ["last"]


def test_clustering_leaves_well_laid_days_alone(spark, scratch):
    from hubpulse import pipeline
    from hubpulse.schemas import FACT_REPO_DAILY, REPO_DAILY_MEASURES
    from hubpulse.sinks.tables import partition_files
    path = f"{scratch}/lake/facts"

    def load(days, value):
        rows = [(r, _d(d), 20260600 + d, *([value] * len(REPO_DAILY_MEASURES))) for d in days for r in range(20)]
        append_enforced(spark, spark.createDataFrame(rows, FACT_REPO_DAILY).repartition(4), path, FACT_REPO_DAILY, ["event_date"])

    load([1, 2, 3], 1)
    assert pipeline.cluster_facts(spark, path) == [str(_d(d)) for d in (1, 2, 3)]
    before = partition_files(spark, path, "event_date")
    assert pipeline.cluster_facts(spark, path) == []
    load([3, 4], 2)
    assert pipeline.cluster_facts(spark, path) == [str(_d(3)), str(_d(4))]
    after = partition_files(spark, path, "event_date")
    assert {f for f in before if f[0] < str(_d(3))} == {f for f in after if f[0] < str(_d(3))}
    got = sorted((r.event_date.day, r.stars) for r in read_stored(spark, path, FACT_REPO_DAILY).collect())
    assert got == sorted([(d, v) for days, v in (([1, 2, 3], 1), ([3, 4], 2)) for d in days for _ in range(20)])
