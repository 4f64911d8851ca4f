"""Raw text lines of archive files, read as records whatever shape their exporter gave them.

Exporters differ: nested objects come as objects or as text that holds JSON,
payloads likewise, ids as numbers or text.  Each line is parsed once into
Spark's VARIANT type, which needs no schema, and every field is then taken in
one common form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubpulse.session import use_utc

WHITE_SPACE = " \t\r\n"
_END = "end of line"


def prepare(spark: SparkSession) -> None:
    """Session settings that reading lines relies on: UTC, and the last of repeated keys counts."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) == ""


def one_object(line: Column) -> Column:
    """The line as a VARIANT if it is exactly one valid JSON object apart from white space, else NULL.

    Parsers stop after the first value.  Followed by a marker in an array, a
    line with anything before or after its object gives other elements.
    """
    items = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{_END}"]'))).cast("array<variant>")
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)).try_cast("string") == _END)
    first = F.get(items, F.lit(0))
    return F.when(whole & (kind(first) == "object"), first)


def kind(value: Column) -> Column:
    """'object', 'array', 'string', 'boolean', 'whole' or 'fraction' (numbers); NULL for a JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), r"^[A-Z]+", 0)
    return (
        F.when(name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(name))
        .when(name == "BIGINT", "whole").when(name.isNotNull() & (name != "VOID"), "fraction")
    )


def fields(record: Column) -> Column:
    """An object's fields by key."""
    return record.cast("map<string,variant>")


def records(lines: DataFrame) -> DataFrame:
    """Lines with the fields of their record as text; all NULL where the line is no record.

    Adds ``id``, ``type``, ``created_at``, ``payload``, ``actor``, ``repo`` and
    ``org`` (the last four as JSON text if they came as objects), the lineage
    columns of bronze, and ``readable``.
    """
    parsed = lines.withColumn("record", one_object(F.col("line")))

    def text(name: str) -> Column:
        return F.variant_get("record", f"$.{name}", "string").alias(name)

    def plain(name: str) -> Column:
        value = F.variant_get("record", f"$.{name}", "variant")
        return F.when(~kind(value).isin("object", "array"), value.cast("string")).alias(name)

    return parsed.select(
        "line_id", "line", F.col("record").isNotNull().alias("readable"), *map(plain, ("id", "type", "created_at")),
        *map(text, ("payload", "actor", "repo", "org")),
        F.col("file_path").alias("_ingest_file"), F.col("landed_ts").alias("_ingest_ts"))
