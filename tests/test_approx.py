"""Sketch-based distinct counts stay within their error bounds."""

from pyspark.sql import functions as F

from hubpulse import jobs


def test_daily_unique_actors_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    est = jobs.approx_daily_unique_actors(spark, folder)
    exact = jobs.fact_repo_daily_metrics(spark, folder).select(
        "repo_id", "event_date", "unique_actors", "unique_human_actors")
    j = exact.join(est, ["repo_id", "event_date"], "full_outer").collect()
    assert all(r.unique_actors is not None and r.unique_actors_est is not None for r in j)

    def err(e, x):
        return 0.0 if x == 0 and e == 0 else abs(e - x) / max(x, 1e-9)

    errors = [max(err(r.unique_actors_est, r.unique_actors), err(r.unique_human_actors_est,
                                                                    r.unique_human_actors)) for r in j]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_daily_active_actors_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ev = spark.read.parquet(f"{folder}/refined_events.parquet")
    exact = ev.groupBy("event_date").agg(
        F.countDistinct("actor_id").alias("a"),
        F.countDistinct(F.when(F.col("is_bot"), F.col("actor_id"))).alias("b"),
        F.countDistinct(F.when(~F.col("is_bot"), F.col("actor_id"))).alias("h"))
    j = exact.join(jobs.approx_daily_active_actors(spark, folder), "event_date").collect()
    assert len(j) == exact.count()
    for r in j:
        for e, x in ((r.actors_est, r.a), (r.bots_est, r.b), (r.humans_est, r.h)):
            assert (e == 0 if x == 0 else abs(e - x) <= 0.03 * x), (r.event_date, e, x)


def test_weekly_rollup_of_daily_sketches(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ev = spark.read.parquet(f"{folder}/refined_events.parquet").withColumn(
        "week_start", F.date_trunc("week", "event_date").cast("date"))
    exact = ev.groupBy("repo_id", "week_start").agg(
        F.countDistinct("actor_id").alias("a"),
        F.countDistinct(F.when(~F.col("is_bot"), F.col("actor_id"))).alias("h"))
    j = exact.join(jobs.approx_weekly_unique_actors(spark, folder), ["repo_id", "week_start"], "full_outer").collect()
    assert all(r.a is not None and r.unique_actors_est is not None for r in j)
    for r in j:
        for e, x in ((r.unique_actors_est, r.a), (r.unique_human_actors_est, r.h)):
            assert (e == 0 if x == 0 else abs(e - x) <= 0.05 * x), (r.repo_id, r.week_start, e, x)
