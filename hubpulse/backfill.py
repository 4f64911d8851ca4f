"""Backfill of silver from the text lines of older archive files.

Every line that is not blank ends up in exactly one place: its event in
silver, or the unchanged line in the quarantine, from where it can be
repaired.  Both writes only add what is not there yet, so a backfill can be
repeated or resumed at will.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubpulse.operators.keyed import first_per_key, insert_unseen
from hubpulse.plans import refine
from hubpulse.schemas import LINE_QUARANTINE, SILVER, SILVER_COLUMNS
from hubpulse.sinks.tables import create_table, read_stored, write_partitioned
from hubpulse.sources import archive_lines


def judged_lines(lines: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each line that is not blank as a silver row, with ``line_id``, ``line`` and ``dq_reason``.

    ``dq_reason`` is 'corrupt_record' for a line that is no record, else the
    first quality rule its event fails, or NULL.
    """
    archive_lines.prepare(lines.sparkSession)
    found = archive_lines.records(lines.where(~archive_lines.is_blank(F.col("line"))))
    tagged = refine.tag_quality(refine.flatten(found, keep=["line_id", "line", "readable"]), as_of)
    return tagged.withColumn("dq_reason", F.when(F.col("readable"), F.col("dq_reason")).otherwise("corrupt_record")).drop("readable")


def valid_events(judged: DataFrame) -> DataFrame:
    """One silver row per event id: the first to land, then by file name and line."""
    valid = judged.where("dq_reason is null")
    return first_per_key(valid, "event_id", [F.col("_ingest_ts"), F.col("_ingest_file"), F.col("line_id")]).select(*SILVER_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Lines that give no valid event, with their text character for character."""
    return judged.where("dq_reason is not null").select("line_id", "dq_reason", F.col("line").alias("raw"), "_ingest_file")


def insert_events(spark: SparkSession, judged: DataFrame, silver_path: str) -> None:
    """Add the valid events that silver lacks; stored ones never change."""
    create_table(spark, silver_path, SILVER, ["event_date"])
    events = insert_unseen(valid_events(judged), read_stored(spark, silver_path, SILVER), "event_id")
    write_partitioned(events, silver_path, ["event_date"], "append")


def quarantine_lines(spark: SparkSession, judged: DataFrame, path: str) -> None:
    """Add the rejected lines that the quarantine lacks; each is kept once, by its number."""
    create_table(spark, path, LINE_QUARANTINE, ["dq_reason"])
    rejects = insert_unseen(rejected_lines(judged), read_stored(spark, path, LINE_QUARANTINE), "line_id")
    write_partitioned(rejects, path, ["dq_reason"], "append")


def backfill(spark: SparkSession, lines: DataFrame, silver_path: str, quarantine_path: str,
             as_of: dt.datetime | str) -> None:
    """Insert the events of ``lines`` that silver lacks, and quarantine the lines it could not use."""
    judged = judged_lines(lines, as_of)
    insert_events(spark, judged, silver_path)
    quarantine_lines(spark, judged, quarantine_path)
