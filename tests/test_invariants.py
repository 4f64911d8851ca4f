"""Invariants that hold on any input."""

from pyspark.sql import functions as F

from hubpulse import jobs


def test_layer_counts_balance(spark, data_root):
    for scale in ("sf0.01", "odd"):
        r = jobs.layer_reconciliation(spark, f"{data_root}/{scale}").collect()[0]
        assert r.balanced and r.bronze_rows == r.quarantined_rows + r.inserted_rows + r.dropped_rows


def test_reconciliation_notices_a_broken_merge(spark, data_root):
    from hubpulse.operators.keyed import insert_unseen
    from hubpulse.plans import audits, refine
    folder = f"{data_root}/sf0.01"
    tagged, batch = refine.refine_batch(jobs._bronze(spark, folder), jobs.AS_OF)
    stored = jobs._silver(spark, folder)
    inserted = insert_unseen(batch, stored, "event_id")
    for merged, balanced in ((inserted, True), (inserted.limit(0), False), (inserted.unionByName(inserted), False)):
        assert audits.layer_reconciliation(tagged, stored, merged).first().balanced is balanced


def test_history_check_notices_a_broken_history(spark, data_root):
    from hubpulse.plans import audits
    stored = spark.read.parquet(f"{data_root}/sf0.01/repo_versions.parquet")
    whole = audits.repo_history_check(stored)
    assert whole.where("current_versions != 1 or not abutting").isEmpty()
    repo = stored.where("not is_current").first().repo_id
    gap = stored.withColumn("effective_to", F.when(F.col("repo_id") == repo, F.col("effective_to") + F.expr("interval 1 hour"))
                            .otherwise(F.col("effective_to")))
    assert [r.repo_id for r in audits.repo_history_check(gap).where("not abutting").collect()] == [repo]
    opened = stored.withColumn("is_current", F.col("is_current") | (F.col("repo_id") == repo))
    assert [r.repo_id for r in audits.repo_history_check(opened).where("current_versions > 1").collect()] == [repo]


def test_version_audits_count_the_history(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = jobs.dim_repo_history(spark, folder).collect()
    assert sorted(jobs.audit_scd2_versions(spark, folder).first()) == sorted(
        [len(history), sum(r.is_current for r in history)])
    assert jobs.audit_repo_language(spark, folder).first()[0] == sum(r.language is not None for r in history)


def test_event_totals_and_shares(spark, data_root):
    folder = f"{data_root}/odd"
    silver = spark.read.parquet(f"{folder}/refined_events.parquet")
    totals = jobs.audit_metric_totals(spark, folder).collect()[0]
    assert totals.events == silver.where(F.col("repo_id").isNotNull()).count()
    shares = jobs.language_share_totals(spark, folder).collect()
    assert shares and all(abs(r.share_sum - 1.0) < 1e-9 for r in shares)
    mix = jobs.event_type_mix_by_week(spark, folder).groupBy("week_start").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in mix.collect())


def test_new_silver_ids_unique(spark, data_root):
    silver = jobs._new_silver(spark, f"{data_root}/odd")
    assert silver.groupBy("event_id").count().where("count > 1").count() == 0


def test_retention_starts_at_one(spark, data_root):
    rows = jobs.contributor_retention(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        assert r.active_month >= r.cohort_month
        if r.active_month == r.cohort_month:
            assert r.retention == 1.0
