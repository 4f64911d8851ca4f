"""A bronze table whose columns follow the archives, nested fields included.

Days of archive lines are taken in order.  For each, the fields of its records
that are new are admitted, and then the day's partition is written.  Earlier
rows read NULL in columns that came later.

A field that changes its type loses nothing: each further type gets a column
of its own beside the first, named ``<field>__<type>``.  ``id`` and
``payload`` always stay text.  The text of damaged lines is kept in
``_corrupt_record``.

The fields found per day are stored next to the table.  They fix the column
names, and they show when the format of the archives drifted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from hubpulse.sinks.tables import create_table, read_stored, write_partitioned
from hubpulse.sources import archive_lines

# Stored as text whatever they hold; what is inside them counts as data, not as fields.
TEXT_FIELDS = ("id", "payload")
TEXT_PATHS = [(name,) for name in TEXT_FIELDS]
LINEAGE = {"_corrupt_record": "string", "line_id": "long", "_ingest_file": "string", "_ingest_ts": "timestamp",
           "_ingest_date": "date"}
FIELDS = T.StructType([
    T.StructField("path", T.ArrayType(T.StringType())),
    T.StructField("kind", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("_ingest_date", T.DateType()),
])
# Column types by kind of value.  Numbers that are not whole, and arrays, keep their JSON text.
TYPES = {"string": "string", "boolean": "boolean", "whole": "long", "fraction": "string", "array": "string"}
# Records per path and kind of value.
Found = dict[tuple[tuple[str, ...], str], int]


@dataclass(frozen=True)
class Field:
    path: tuple[str, ...]
    kind: str
    column: str

    @property
    def is_text(self) -> bool:
        return self.path in TEXT_PATHS


def _fields_path(table: str) -> str:
    return f"{table.rstrip('/')}_fields"


def known_fields(spark: SparkSession, table: str) -> list[Field]:
    """All fields admitted so far; as many as the table has columns, nested ones included."""
    create_table(spark, _fields_path(table), FIELDS, ["_ingest_date"])
    rows = read_stored(spark, _fields_path(table), FIELDS).groupBy("path", "kind").agg(F.min("column").alias("column"))
    return sorted((Field(tuple(r.path), r.kind, r.column) for r in rows.collect()), key=lambda f: (f.path, f.column))


def fields_by_day(records: DataFrame) -> dict[dt.date, Found]:
    """Per ``day``, how many of its ``record`` objects have a value of each kind at each path.

    One pass per level of nesting for all days together.  Counts combine
    before they are moved, and only one row per day and field comes back.
    """
    found: dict[dt.date, Found] = {}
    level = records.select("day", F.array().cast("array<string>").alias("path"), "record")
    while True:
        entries = level.select("day", "path", F.explode(archive_lines.fields(F.col("record"))).alias("key", "record")).select(
            "day", F.concat("path", F.array("key")).alias("path"), "record", archive_lines.kind(F.col("record")).alias("kind"))
        counts = entries.where("kind is not null").groupBy("day", "path", "kind").agg(F.count("*").alias("n")).collect()
        for r in counts:
            found.setdefault(r.day, {})[tuple(r.path), r.kind] = r.n
        if not any(r.kind == "object" and tuple(r.path) not in TEXT_PATHS for r in counts):
            return found
        text = (F.size("path") == 1) & F.get("path", F.lit(0)).isin(*TEXT_FIELDS)
        level = entries.where((F.col("kind") == "object") & ~text).select("day", "path", "record")


def admit(known: list[Field], found: Found) -> list[Field]:
    """``known`` and a field for each new path or type, under a column name still free beside it."""
    fields, have = list(known), {(f.path, f.kind): f for f in known}
    # An object's columns are kept apart by the column it is stored in; engines ignore case in names.
    taken = {(f.path[:-1], f.column.lower()) for f in known} | {((), name) for name in LINEAGE}
    for path, kind in sorted(set(found) - set(have)):
        name = path[-1]
        if path not in TEXT_PATHS:
            number = 1
            while (path[:-1], name.lower()) in taken:
                name = f"{path[-1]}__{kind}" + (f"_{number}" if number > 1 else "")
                number += 1
        taken.add((path[:-1], name.lower()))
        fields.append(Field(path, kind, name))
    return fields


def _children(fields: list[Field], parent: tuple[str, ...]) -> list[Field]:
    """One field per column right below ``parent``, in a fixed order."""
    here = {f.column: f for f in fields if f.path[:-1] == parent}
    return [here[name] for name in sorted(here)]


def _object(fields: list[Field], parent: tuple[str, ...], record: Column) -> Column:
    """An object as a struct of the columns below ``parent``."""
    def columns(values: Column) -> Column:
        return F.struct(*(_value(fields, f, F.try_element_at(values, F.lit(f.path[-1]))).alias(f.column)
                          for f in _children(fields, parent)))

    # As the argument of a function the object is taken apart once, not once per column.
    return F.get(F.transform(F.array(archive_lines.fields(record)), columns), F.lit(0))


def _value(fields: list[Field], field: Field, value: Column) -> Column:
    if field.is_text:
        return value.cast("string")
    inside = field.kind == "object" and _children(fields, field.path)
    stored = _object(fields, field.path, value) if inside else value.cast(TYPES.get(field.kind, "string"))
    return F.when(archive_lines.kind(value) == field.kind, stored)


def _schema(fields: list[Field], parent: tuple[str, ...] = ()) -> T.StructType:
    out = T.StructType()
    for f in _children(fields, parent):
        inside = _schema(fields, f.path) if f.kind == "object" and not f.is_text else T.StructType()
        out.add(f.column, inside if len(inside) else "string" if f.is_text else TYPES.get(f.kind, "string"))
    return out


def ingest_by_day(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Write archive lines, blank ones left out, as one partition per UTC day of landing, oldest first.

    Running a day again replaces it and changes no column name.
    """
    archive_lines.prepare(spark)
    parsed = lines.where(~archive_lines.is_blank(F.col("line"))).withColumns(
        {"record": archive_lines.one_object(F.col("line")), "day": F.to_date("landed_ts")})
    found = fields_by_day(parsed.where("record is not null").select("day", "record"))
    days = [r.day for r in parsed.select("day").distinct().orderBy("day").collect()]
    fields, log, columns = known_fields(spark, table), [], {}
    for day in days:
        fields = columns[day] = admit(fields, found.get(day, {}))
        names = {(f.path, f.kind): f.column for f in fields}
        log += [(list(path), kind, names[path, kind], n, day) for (path, kind), n in found.get(day, {}).items()]
    # The fields go first: should a later write fail, the next run finds the same names.
    write_partitioned(spark.createDataFrame(log, FIELDS), _fields_path(table), ["_ingest_date"], "overwrite", dynamic=True)
    built = None
    for day in days:
        if built != columns[day]:
            built, known = columns[day], _object(columns[day], (), F.col("record")).alias("known")
        # A range of times, unlike the day itself, lets the scan skip other days' files.
        start = F.lit(day).cast("timestamp")
        rows = parsed.where((F.col("landed_ts") >= start) & (F.col("landed_ts") < start + F.expr("INTERVAL 1 DAY")))
        write_partitioned(rows.select("*", known).select(
            *(["known.*"] if columns[day] else []), F.when(F.col("record").isNull(), F.col("line")).alias("_corrupt_record"),
            "line_id", F.col("file_path").alias("_ingest_file"), F.col("landed_ts").alias("_ingest_ts"),
            F.col("day").alias("_ingest_date")), table, ["_ingest_date"], "overwrite", dynamic=True)


def read_evolving(spark: SparkSession, table: str) -> DataFrame:
    """The whole table with every column admitted so far."""
    schema = _schema(known_fields(spark, table))
    for name, kind in LINEAGE.items():
        schema.add(name, kind)
    return spark.read.schema(schema).parquet(table)


def drift_report(spark: SparkSession, table: str) -> DataFrame:
    """Per field and JSON type: records that have it, and the first and last day it arrived."""
    kind = F.when(F.col("kind").isin("whole", "fraction"), "number").otherwise(F.col("kind"))
    return (
        read_stored(spark, _fields_path(table), FIELDS)
        .groupBy(F.array_join("path", ".").alias("field_path"), kind.alias("json_type"))
        .agg(F.sum("records").alias("records"), F.min("_ingest_date").alias("first_day"), F.max("_ingest_date").alias("last_day"))
    )
