"""Typed fields of an activity event, as JVM column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from hubpulse.functions.nested import json_object

# Earliest valid event time: the public event archive starts on this day.
ARCHIVE_EPOCH = "2011-02-12T00:00:00Z"

# ISO 8601 instant: date, 'T', time with seconds, optional fraction, then 'Z'
# or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Payload fields the model reads, parsed in one pass per record.  Each value
# is kept as text so that a number, a quoted number or an object all survive.
PAYLOAD_FIELDS = (
    "action: string, size: string, "
    "pull_request: struct<base: struct<repo: struct<language: string, topics: array<string>>>>"
)

_INT_TEXT = r"^[+-]?[0-9]+\z"


def iso_instant(text: Column) -> Column:
    """Parse strict ISO 8601 text to a timestamp; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def bot_flag(login: Column) -> Column:
    """True for automated accounts: a login ending in '[bot]' (exact case) or
    '-bot' (any case).  A NULL login is a human, never NULL."""
    return F.coalesce(
        login.endswith("[bot]") | F.lower(login).endswith("-bot"), F.lit(False)
    )


def parsed_payload(payload: Column) -> Column:
    """The payload parsed once; every field is NULL when the text is not valid JSON."""
    return json_object(payload, PAYLOAD_FIELDS)


def whole_int(text: Column) -> Column:
    """Text that is a whole number in int range as an int, else NULL."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def item_number(event_type: Column, payload: Column) -> Column:
    """The number of a pull request or issue as written in its event's payload, else NULL."""
    found = json_object(payload, "number: string, issue: struct<number: string>")
    text = F.when(event_type == "IssuesEvent", found["issue"]["number"]).otherwise(found["number"])
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def payload_fields(payload: Column) -> dict[str, Column]:
    """Action, push size, base-repository language and topics of a payload."""
    p = parsed_payload(payload)
    repo = p["pull_request"]["base"]["repo"]
    return {
        "action": p["action"],
        "push_size": whole_int(p["size"]),
        "language": repo["language"],
        "topics": repo["topics"],
    }


def pr_language(event_type: Column, payload: Column) -> Column:
    """Base-repository language of a pull-request event; NULL for other types,
    so the JSON is parsed only for pull requests."""
    return F.when(event_type == "PullRequestEvent", payload_fields(payload)["language"])


def date_key(date: Column) -> Column:
    """A date as the integer yyyyMMdd."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def week_start(date: Column) -> Column:
    """The Monday that starts the date's week."""
    return F.date_trunc("week", date).cast("date")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def instant_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(value).cast("timestamp")


def quality_reason(event_id: Column, created_at: Column, repo_id: Column,
                   as_of: dt.datetime | str) -> Column:
    """The first data-quality rule a flattened event fails, or NULL if valid.

    ``as_of`` is the clock: events more than one day after it are rejected.
    """
    latest = instant_literal(as_of) + F.expr("INTERVAL 1 DAY")
    return (
        F.when(event_id.isNull(), F.lit("null_event_id"))
        .when(created_at.isNull()
              | (created_at < instant_literal(ARCHIVE_EPOCH))
              | (created_at > latest), F.lit("bad_timestamp"))
        .when(repo_id.isNull(), F.lit("null_repo_id"))
    )
