"""Bronze to silver: flatten, check, quarantine, keep first arrivals, insert unseen.

All steps are projections or per-key selections, so a batch is refined with
exactly one shuffle (on the event id) plus the anti join against stored ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from hubpulse.functions.event_fields import (
    bot_flag, iso_instant, payload_fields, quality_reason,
)
from hubpulse.functions.nested import typed_object
from hubpulse.operators.keyed import first_per_key, insert_unseen
from hubpulse.schemas import SILVER_COLUMNS

# A complete archive delivery; partial downloads end in '.json.gz.tmp'.
ARCHIVE_SUFFIX = ".json.gz"


def complete_deliveries(raw: DataFrame) -> DataFrame:
    """Bronze rows that came from complete archive files."""
    return raw.where(F.col("_ingest_file").endswith(ARCHIVE_SUFFIX))


# The nested objects of a record and the fields that silver keeps of them.
OBJECTS = {
    "actor": {"id": "bigint", "login": "string"},
    "repo": {"id": "bigint", "name": "string"},
    "org": {"id": "bigint", "login": "string"},
}


def typed_records(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed records with one shape: scalars as text, objects as typed structs, the payload as JSON text."""
    def text(name: str) -> Column:
        if name not in bronze.columns:
            return F.lit(None).cast("string").alias(name)
        kind = bronze.schema[name].dataType
        return (F.to_json(name) if isinstance(kind, T.StructType) else F.col(name).cast("string")).alias(name)

    return bronze.select(
        *map(text, ("id", "type", "created_at", "payload")),
        *(typed_object(bronze, name, fields) for name, fields in OBJECTS.items()),
        "_ingest_file", "_ingest_ts", *keep,
    )


def flatten(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed records as typed silver rows.

    Nested objects may be structs, JSON text or missing.  The timestamp is
    strict ISO 8601, else NULL; event date and hour follow the (UTC) session
    time zone.  The payload is parsed once.  Columns to ``keep`` follow unchanged.
    """
    parsed = typed_records(bronze, keep).withColumns({
        "at": iso_instant(F.col("created_at")),
        "parsed": F.struct(*(c.alias(n) for n, c in payload_fields(F.col("payload")).items())),
    })
    values = {
        "event_id": "id", "event_type": "type", "created_at": "at",
        "event_date": F.to_date("at"), "event_hour": F.hour("at"),
        "actor_id": "actor.id", "actor_login": "actor.login", "is_bot": bot_flag(F.col("actor.login")),
        "repo_id": "repo.id", "repo_name": "repo.name", "org_id": "org.id", "org_login": "org.login",
        "action": "parsed.action", "push_size": "parsed.push_size",
    }
    return parsed.select(*(
        (F.col(v) if isinstance(v, str) else v).alias(name)
        for name, v in ((c, values.get(c, c)) for c in SILVER_COLUMNS)
    ), *keep)


def tag_quality(flat: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Add ``dq_reason``: the first quality rule each row fails, or NULL."""
    return flat.withColumn(
        "dq_reason",
        quality_reason(F.col("event_id"), F.col("created_at"), F.col("repo_id"), as_of),
    )


def quarantine_records(tagged: DataFrame, batch_id: int | Column,
                       quarantined_ts: Column | None = None) -> DataFrame:
    """Rejected rows in quarantine form.

    ``raw`` is the JSON of the flattened row (NULL fields left out,
    timestamps in the session's UTC), so an unparseable timestamp's text is
    not kept.  Rejects are not deduplicated.
    """
    ts = quarantined_ts if quarantined_ts is not None else F.current_timestamp()
    return tagged.where(F.col("dq_reason").isNotNull()).select(
        F.to_json(F.struct(*SILVER_COLUMNS)).alias("raw"),
        "dq_reason",
        "_ingest_file",
        ts.alias("_quarantined_ts"),
        (batch_id if isinstance(batch_id, Column) else F.lit(batch_id)).cast("long").alias("_batch_id"),
    )


def arrival_order() -> list[Column]:
    """Earliest delivery first: ingest time, then file name as text, then the
    remaining columns so that the pick is repeatable."""
    first = [F.col("_ingest_ts").asc_nulls_first(), F.col("_ingest_file").asc_nulls_first()]
    rest = [F.col(c).asc_nulls_first() for c in SILVER_COLUMNS
            if c not in ("event_id", "_ingest_ts", "_ingest_file")]
    return first + rest


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per event id: its earliest valid delivery."""
    return first_per_key(valid, "event_id", arrival_order())


def refine_batch(bronze: DataFrame, as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Tagged rows and the deduplicated valid batch (silver columns)."""
    tagged = tag_quality(flatten(bronze), as_of)
    valid = tagged.where(F.col("dq_reason").isNull()).select(*SILVER_COLUMNS)
    return tagged, first_arrivals(valid)


def inserted_rows(bronze: DataFrame, stored: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows an insert-only merge of this bronze batch adds to the stored silver."""
    _, batch = refine_batch(bronze, as_of)
    return insert_unseen(batch, stored, "event_id")


def refined_silver(bronze: DataFrame, stored: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Silver after merging one bronze batch: stored rows unchanged plus unseen ids."""
    return stored.select(*SILVER_COLUMNS).unionByName(inserted_rows(bronze, stored, as_of))
