"""Dimensions, facts and the report operators on hand-made events."""

import datetime as dt
from hubpulse.plans import insights, model

UTC = dt.timezone.utc
SILVER_DDL = ("event_id string, event_type string, created_at timestamp, event_date date, "
              "actor_id bigint, actor_login string, is_bot boolean, repo_id bigint, repo_name string, "
              "action string, push_size int, payload string")


def _ev(spark, rows):
    out = []
    for r in rows:
        ts = r[2]
        out.append((r[0], r[1], ts, ts.date(), *r[3:]))
    return spark.createDataFrame(out, SILVER_DDL)


def _t(day, h=0, m=0):
    return dt.datetime(2026, 6, day, h, m, tzinfo=UTC)


def test_daily_measures_match_a_count_by_hand(spark):
    """Random events, counted again in plain Python from what each measure means."""
    import random
    draw = random.Random(11)
    kinds = ["WatchEvent", "ForkEvent", "PushEvent", "PullRequestEvent", "IssuesEvent", "ReleaseEvent"]
    rows = []
    for i in range(300):
        kind, actor = draw.choice(kinds), draw.choice([None, *range(12)])
        action = draw.choice(["opened", "merged", "closed", None])
        size = draw.choice([None, 1, 5]) if kind == "PushEvent" else None
        rows.append((str(i), kind, _t(draw.randint(1, 3)), actor, f"u{actor}", actor is not None and actor % 4 == 0,
                     draw.randint(1, 2), "own/name", action, size, "{}"))

    def expected(repo, day):
        own = [r for r in rows if r[6] == repo and r[2].day == day]

        def count(kind, action=None):
            return sum(r[1] == kind and action in (None, r[8]) for r in own)

        return (len(own), count("WatchEvent"), count("ForkEvent"), count("PushEvent"),
                count("PullRequestEvent", "opened"), count("IssuesEvent", "opened"), count("ReleaseEvent"),
                len({r[3] for r in own} - {None}), len({r[3] for r in own if not r[5]} - {None}))

    got = model.fact_repo_daily_metrics(_ev(spark, rows)).collect()
    assert len(got) == 6
    for r in got:
        assert (r.events_total, r.stars, r.forks, r.pushes, r.prs_opened, r.issues_opened, r.releases,
                r.unique_actors, r.unique_human_actors) == expected(r.repo_id, r.event_date.day)


def test_repository_state_follows_renames_and_keeps_known_language(spark):
    def pull(language):
        return '{"pull_request": {"base": {"repo": {"language": %s}}}}' % language

    rows = [("70", "PullRequestEvent", _t(9, 6), 3, "kim", False, 44, "lab/alpha", "closed", None, pull('"Zig"')),
            ("71", "PullRequestEvent", _t(4, 6), 3, "kim", False, 44, "lab/first", "closed", None, pull('"C"')),
            ("72", "IssuesEvent", _t(12), 3, "kim", False, 44, "team/alpha", "opened", None, pull('"Ada"')),
            ("73", "PullRequestEvent", _t(11), 3, "kim", False, 44, "lab/beta", "opened", None, pull("null"))]
    state = model.repo_latest_state(_ev(spark, rows)).first()
    assert (state.repo_name, state.owner, state.language) == ("team/alpha", "team", "Zig")
    assert (state.first_seen_ts.day, state.observed_at.day) == (4, 12)
    # Of two events at one time, the greater id counts.
    tie = [(i, "ForkEvent", _t(5), 3, "kim", False, 45, name, None, None, "{}") for i, name in (("8", "x/new"), ("10", "x/old"))]
    assert model.repo_latest_state(_ev(spark, tie)).first().repo_name == "x/new"


def _activity(spark, *plan):
    """Events from (how many, type, date, fields that the test is about); all other fields are NULL."""
    rows = []
    for many, kind, day, fields in plan:
        day = dt.date.fromisoformat(day)
        at = dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)
        rows += [{"event_id": f"{len(rows) + i:05d}", "event_type": kind, "created_at": at, "event_date": day, **fields}
                 for i in range(many)]
    return spark.createDataFrame(rows, SILVER_DDL)


def test_actors_go_by_their_last_event(spark):
    """An account is renamed to a bot and then loses its login; events without an actor make no row."""
    life = [("2026-03-02", "mill-hand"), ("2026-03-09", "mill-bot"), ("2026-04-01", None)]
    for seen in range(1, 4):
        plan = [(2, "ForkEvent", day, {"actor_id": 70, "actor_login": login, "is_bot": login == "mill-bot"}) for day, login in life[:seen]]
        (actor,) = model.dim_actor(_activity(spark, *plan, (1, "ForkEvent", "2026-05-05", {"actor_login": "nobody"}))).collect()
        assert (actor.actor_login, actor.is_bot) == (life[seen - 1][1], seen == 2)
        assert [actor.first_seen_date.isoformat(), actor.last_seen_date.isoformat()] == [life[0][0], life[seen - 1][0]]


def test_momentum_compares_weeks_with_any_event(spark):
    """Stars by Monday: 4, a week without events, 9, a week of forks only, 2."""
    stars = {"2026-02-02": 4, "2026-02-16": 9, "2026-02-23": 0, "2026-03-02": 2}
    repo = {"repo_id": 31, "repo_name": "dam/sluice"}
    plan = [(n or 5, "WatchEvent" if n else "ForkEvent", monday, repo) for monday, n in stars.items()]
    plan.append((1, "ForkEvent", "2026-03-08", {"repo_id": 31, "repo_name": "dam/gate"}))
    found = insights.weekly_star_momentum(_activity(spark, *plan)).collect()
    assert {r.week_start.isoformat(): (r.stars_wk, r.stars_prev_wk, r.star_delta) for r in found} == {
        "2026-02-02": (4, None, 4), "2026-02-16": (9, 4, 5), "2026-03-02": (2, 0, 2)}
    assert {r.repo_name for r in found} == {"dam/gate"}


def test_rising_stars_count_the_last_day_and_seven_before(spark):
    """The same 25 stars, moved day by day towards the last event."""
    repo = {"repo_id": 31, "repo_name": "dam/sluice"}
    recent = {}
    for back in (9, 8, 7, 0):
        day = (dt.date(2026, 8, 20) - dt.timedelta(days=back)).isoformat()
        events = _activity(spark, (25, "WatchEvent", day, repo), (15, "WatchEvent", "2026-01-01", repo), (1, "ForkEvent", "2026-08-20", repo))
        (found,) = insights.rising_stars(events, min_total=40).collect()
        recent[back] = (found.stars_7d, found.stars_total, found.growth_rate)
        assert insights.rising_stars(events, min_total=41).isEmpty()
    assert recent == {9: (0, 40, 0.0), 8: (0, 40, 0.0), 7: (25, 40, 0.625), 0: (25, 40, 0.625)}


def test_facts_are_stored_by_day(spark, data_root):
    from hubpulse import jobs
    for job in (jobs.fact_events, jobs.fact_repo_daily_metrics, jobs.fact_language_trends):
        one_day = job(spark, f"{data_root}/sf0.001").where("event_date = '2026-06-03'")
        assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()
