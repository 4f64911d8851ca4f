"""Declared schemas of the lakehouse tables.

Stored tables are enforced against these; reads of stored tables use them
so a table's shape never depends on whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of one archived record as delivered.  ``id`` and ``payload`` are
# forced to text: ids are strings, never numbers, and the payload's shape
# varies by event type, so it stays JSON text until a query needs a field.
ARCHIVE_ENVELOPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("org", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
])

BRONZE = T.StructType(ARCHIVE_ENVELOPE.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("_ingest_file", T.StringType()),
    T.StructField("_ingest_ts", T.TimestampType()),
    T.StructField("_ingest_date", T.DateType()),
])

SILVER = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("org_login", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("push_size", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("_ingest_file", T.StringType()),
    T.StructField("_ingest_ts", T.TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

QUARANTINE = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("dq_reason", T.StringType()),
    T.StructField("_ingest_file", T.StringType()),
    T.StructField("_quarantined_ts", T.TimestampType()),
    T.StructField("_batch_id", T.LongType()),
])

# Archive lines that a backfill could not use, unchanged.
LINE_QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dq_reason", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("_ingest_file", T.StringType()),
])

DIM_REPO = T.StructType([
    T.StructField("repo_sk", T.LongType(), False),
    T.StructField("repo_id", T.LongType(), False),
    T.StructField("repo_name", T.StringType(), False),
    T.StructField("owner", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType(), False),
])
DIM_REPO_COLUMNS = [f.name for f in DIM_REPO.fields]

REPO_DAILY_MEASURES = [
    "events_total", "stars", "forks", "pushes", "commits_pushed", "prs_opened",
    "prs_merged", "issues_opened", "releases", "unique_actors", "unique_human_actors",
]
FACT_REPO_DAILY = T.StructType(
    [T.StructField("repo_id", T.LongType(), False),
     T.StructField("event_date", T.DateType()),
     T.StructField("date_key", T.IntegerType())]
    + [T.StructField(m, T.LongType()) for m in REPO_DAILY_MEASURES]
)
FACT_REPO_DAILY_COLUMNS = [f.name for f in FACT_REPO_DAILY.fields]

FACT_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

FACT_LANGUAGE_TRENDS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("active_repos", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("share_of_events", T.DoubleType()),
])

DASHBOARD = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
