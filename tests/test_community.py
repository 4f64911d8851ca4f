"""Community reports and the quarantine audit on small made-up rows."""

import datetime as dt
import random
import re
from statistics import median

import pytest
from pyspark.sql import functions as F

from hubpulse import jobs
from hubpulse.plans import audits, community
from hubpulse.sinks.tables import SchemaMismatch


def _at(hour):
    return dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc)


def test_median_takes_the_middle_two_and_reopening_changes_nothing(spark):
    rows = [("PullRequestEvent", '{"number": 1}', "opened", 1), ("PullRequestEvent", '{"number": "1"}', "closed", 3),
            ("PullRequestEvent", '{"number": 1}', "reopened", 4), ("PullRequestEvent", '{"number": 1}', "merged", 9),
            ("PullRequestEvent", '{"number": 2}', "merged", 1), ("PullRequestEvent", '{"number": 2}', "opened", 2),
            ("PullRequestEvent", '{"number": 2}', "merged", 7), ("PullRequestEvent", '{"number": 3}', "opened", 2),
            ("PullRequestEvent", '{"number": 4', "opened", 2), ("IssuesEvent", '{"number": 5}', "opened", 2)]
    events = spark.createDataFrame([(7, t, p, a, _at(h)) for t, p, a, h in rows],
                                   "repo_id long, event_type string, payload string, action string, created_at timestamp")
    assert [tuple(r) for r in community.time_to_close(events).collect()] == [(7, "pull_request", 3, 2, 3.5)]


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_medians_equal_the_sorted_middle(spark, span):
    """Random groups with ties and gaps, whatever the ranges they are counted in."""
    draw = random.Random(span)
    groups = {g: [draw.choice([3, 3, draw.randint(0, 60), draw.randint(500, 900)]) for _ in range(draw.randint(1, 25))] for g in range(40)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v long")
    got = {r.g: (r.n, r.median) for r in community._medians(rows, ["g"], "v", span).collect()}
    assert got == {g: (len(values), median(values)) for g, values in groups.items()}


def test_people_move_between_their_main_languages(spark):
    """A tie goes to the first name, a month's gap breaks the chain, and bots don't count."""
    repos = spark.createDataFrame([(1, "o/a", "Go"), (2, "o/b", "Rust"), (3, "o/c", None), (4, None, "C")],
                                  "repo_id long, repo_name string, language string")
    months = {  # person: month and the repositories of its events
        10: {5: [1, 1, 2], 6: [2], 7: [1, 2]}, 11: {5: [1], 6: [1, 3, 3, 4, 4]}, 12: {5: [2], 7: [1]}, 13: {5: [1], 6: [2]}, None: {5: [1], 6: [2]}}
    events = spark.createDataFrame([(r, who, dt.date(2026, m, 1 + i)) for who, held in months.items() for m, rs in held.items()
                                    for i, r in enumerate(rs)], "repo_id long, actor_id long, event_date date")
    actors = spark.createDataFrame([(10, False), (11, False), (12, False), (13, True)], "actor_id long, is_bot boolean")
    got = sorted(tuple(r) for r in community.language_migration(events, actors, repos).collect())
    assert got == [(dt.date(2026, 6, 1), "Go", "Go", 1, 0.5), (dt.date(2026, 6, 1), "Go", "Rust", 1, 0.5),
                   (dt.date(2026, 7, 1), "Rust", "Go", 1, 1.0)]


def test_repeated_version_keys_are_refused(spark, data_root):
    versions = spark.read.parquet(f"{data_root}/sf0.001/repo_versions.parquet")
    events = spark.read.parquet(f"{data_root}/sf0.001/refined_events.parquet")
    with pytest.raises(SchemaMismatch):
        community.repo_version_activity(events, versions.unionAll(versions))


def test_every_event_counts_for_the_version_that_holds_at_its_time(spark):
    """Versions with gaps, overlaps, equal starts and no length at all, against a search through all of them."""
    draw = random.Random(5)
    versions = [(sk, sk % 6, f"o/{sk}", draw.randint(2, 20), draw.choice([None, draw.randint(2, 22)])) for sk in range(30)]
    events = [(draw.choice([None, *range(8)]), draw.choice(["WatchEvent", "PushEvent"]), draw.choice([None, 1, 2, 3]),
               draw.random() < 0.3, draw.randint(0, 23)) for _ in range(900)]
    groups = {}
    for repo, kind, actor, bot, hour in events:
        valid = [(start, sk, name) for sk, of, name, start, end in versions if of == repo and start <= hour and (end is None or hour < end)]
        groups.setdefault((repo, *(max(valid)[1:] if valid else (None, None))), []).append((kind, None if bot else actor, hour))
    want = {key: (len(rows), sum(k == "WatchEvent" for k, _, _ in rows), len({a for _, a, _ in rows} - {None}),
                  min(h for *_, h in rows), max(h for *_, h in rows)) for key, rows in groups.items()}
    got = community.repo_version_activity(
        spark.createDataFrame([(r, k, a, b, _at(h)) for r, k, a, b, h in events],
                              "repo_id long, event_type string, actor_id long, is_bot boolean, created_at timestamp"),
        spark.createDataFrame([(sk, r, n, _at(s), None if e is None else _at(e)) for sk, r, n, s, e in versions],
                              "repo_sk long, repo_id long, repo_name string, effective_from timestamp, effective_to timestamp"))
    rows = got.withColumns({c: F.hour(c) for c in ("first_event", "last_event")}).collect()
    assert len(rows) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in rows} == want


def test_version_activity_never_groups_by_time(spark, data_root):
    """Such groups are about as many as the events, and a task holds its groups in memory."""
    rows = jobs.repo_version_activity(spark, f"{data_root}/sf0.001")
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", rows._jdf.queryExecution().executedPlan().toString())
    assert any("human" in k for k in keys) and not any("created_at" in k for k in keys)


@pytest.mark.parametrize("stored, good", [("aab", True), ("ab", False), ("aaab", False), ("abb", False), ("aabc", False)])
def test_quarantine_audit_sees_lost_and_doubled_rows(spark, stored, good):
    def table(raws):
        return spark.createDataFrame([(1, "null_event_id", r, "f.json.gz") for r in raws],
                                     "_batch_id long, dq_reason string, raw string, _ingest_file string")

    row = audits.quarantine_copies(table("aab"), table(stored)).first()
    assert (row.stored_rows, row.rejected_rows, row.one_copy) == (len(stored), 3, good)
