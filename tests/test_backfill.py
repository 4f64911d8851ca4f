"""Backfill of archive lines against a plain-Python reading of the same lines."""

import datetime as dt
import json
import re

import pytest

from hubpulse import backfill
from hubpulse.schemas import LINE_QUARANTINE, SILVER
from hubpulse.sinks.tables import append_enforced, read_stored
from tests.frames import spark_rows

AS_OF = "2026-07-13T00:00:00Z"
UTC = dt.timezone.utc


def _loads(text):
    """One JSON object, else None."""
    try:
        value = json.loads(text, parse_constant=lambda _: 1 / 0)
    except (ValueError, TypeError, ZeroDivisionError):
        return None
    return value if isinstance(value, dict) else None


def _whole(value):
    return int(value) if not isinstance(value, bool) and re.fullmatch(r"-?\d+", str(value)) else None


def _instant(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text or ""):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return None


def _judge(line):
    """(reason, event id, time, actor id, login, repo id, repo name, org login, action, push size)."""
    record = _loads(line)
    if record is None:
        return ("corrupt_record",)

    def part(name):
        value = record.get(name)
        return (value if isinstance(value, dict) else _loads(value)) or {}

    payload, at = part("payload"), _instant(record.get("created_at"))
    actor, repo, org = part("actor"), part("repo"), part("org")
    identity = None if record.get("id") is None else str(record["id"])
    reason = ("null_event_id" if identity is None
              else "bad_timestamp" if at is None or not dt.datetime(2011, 2, 12, tzinfo=UTC) <= at <= dt.datetime(2026, 7, 14, tzinfo=UTC)
              else "null_repo_id" if _whole(repo.get("id")) is None else None)
    return (reason, identity, at, _whole(actor.get("id")), actor.get("login"), _whole(repo.get("id")), repo.get("name"),
            org.get("login"), payload.get("action"), _whole(payload.get("size")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_plain_reading(spark, data_root, scratch, scale):
    folder, silver, rejects = f"{data_root}/{scale}", f"{scratch}/silver", f"{scratch}/rejects"
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    stored = spark.read.parquet(f"{folder}/refined_events.parquet")
    append_enforced(spark, stored, silver, SILVER, ["event_date"], ["event_id"])
    for _ in ("first run", "replay"):
        backfill.backfill(spark, lines, silver, rejects, AS_OF)

    rows = [r for r in lines.collect() if r.line.strip(" \t\r\n")]
    judged = {r.line_id: _judge(r.line) for r in rows}
    got = {r.line_id: (r.dq_reason, r.raw, r._ingest_file) for r in read_stored(spark, rejects, LINE_QUARANTINE).collect()}
    assert got == {r.line_id: (judged[r.line_id][0], r.line, r.file_path) for r in rows if judged[r.line_id][0]}
    assert read_stored(spark, rejects, LINE_QUARANTINE).count() == len(got)

    known, want = {r.event_id for r in stored.select("event_id").collect()}, {}
    for r in sorted(rows, key=lambda r: (r.landed_ts, r.file_path, r.line_id)):
        reason, *values = judged[r.line_id]
        if reason is None and values[0] not in known:
            want.setdefault(values[0], (*values, r.file_path))
    after = read_stored(spark, silver, SILVER)
    new = after.join(stored.select("event_id"), "event_id", "left_anti").collect()
    assert len(new) == len(want)
    assert {r.event_id: (r.event_id, r.created_at.astimezone(UTC), r.actor_id, r.actor_login, r.repo_id, r.repo_name, r.org_login,
                         r.action, r.push_size, r._ingest_file) for r in new} == want
    kept = after.join(stored.select("event_id"), "event_id", "left_semi").select(*stored.columns)
    assert spark_rows(kept) == spark_rows(stored)


def test_one_event_in_every_shape_and_damaged_lines(spark):
    actor, repo, payload = {"id": 5, "login": "dev"}, {"id": "9", "name": "o/r"}, {"action": "opened", "size": 3}
    base = {"type": "PushEvent", "created_at": "2026-04-01T05:30:00+05:30"}
    shapes = [
        {"id": 7, "actor": json.dumps(actor), "repo": json.dumps(repo), "payload": payload},
        {"id": "7", "actor": actor, "repo": repo, "payload": json.dumps(payload)},
        {"id": "7", "actor": {**actor, "kind": "x"}, "repo": repo, "payload": payload, "export": {"region": "z"}},
    ]
    good = [json.dumps({**base, **s}) for s in shapes]
    bad = [good[0] + "]", good[0] + good[1], f"[{good[0]}]", good[0] + ",", good[0] + "], [" + good[1], good[1][:-9], "5", "null", '"x"',
           good[0] + " x", "\x0b" + good[0]]
    # Made-up damage: text after the object, cut lines and bare values.
    texts = ["\t" + good[0] + " \r", *good[1:], *bad, "", " \t\r\n"]
    now = dt.datetime(2026, 4, 2)
    lines = spark.createDataFrame([(i, "f", now, t) for i, t in enumerate(texts)],
                                  "line_id long, file_path string, landed_ts timestamp, line string")
    judged = backfill.judged_lines(lines, AS_OF).collect()
    assert {r.line_id for r in judged} == set(range(len(texts) - 2))
    assert {r.line_id for r in judged if r.dq_reason == "corrupt_record"} == set(range(3, len(texts) - 2))
    events = {(r.event_id, r.event_hour, r.actor_id, r.actor_login, r.repo_id, r.repo_name, r.action, r.push_size)
              for r in judged if r.dq_reason is None}
    assert events == {("7", 0, 5, "dev", 9, "o/r", "opened", 3)}
