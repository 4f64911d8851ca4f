"""Line deduplication over overlapping windows of three lines.

Every run of three neighbouring non-blank lines is hashed.  A window found
again later in the corpus marks its lines, overlapping marks merge, and the
marked lines go.  "Later" means a greater (document, position), so the first
copy of every line in the corpus always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.words import BLANKS, bind, document_key, windows


def _window_rows(lines: Column, length: int) -> Column:
    """Array of (two hashes, line numbers) per window of ``length`` non-blank lines."""
    filled = F.filter(
        F.transform(lines, lambda line, i: F.struct(F.btrim(line, F.lit(BLANKS)).alias("line"), i.alias("at"))),
        lambda x: x["line"] != "",
    )

    def window(run: Column, i: Column) -> Column:
        parts = [F.get(run, i + k) for k in range(length)]
        texts = [p["line"] for p in parts]
        # Two orders of the same lines make 128 bits, enough for any corpus.
        return F.struct(F.xxhash64(*texts).alias("h1"), F.xxhash64(*texts[::-1], F.lit(length)).alias("h2"),
                        F.array(*(p["at"] for p in parts)).alias("at"))

    return bind(filled, lambda run: windows(run, length, lambda i: window(run, i)))


def repeated_lines(docs: DataFrame, length: int = 3) -> DataFrame:
    """Per document key, the numbers of the lines that a later copy of a window covers.

    Only documents with such lines have a row.  Windows meet as counts and
    minima that are combined before the shuffle, so a passage that a third of
    the corpus shares costs one row per task there; the join that follows can
    be split by key.
    """
    found = (
        docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"),
                    F.inline_outer(_window_rows(F.split("text", "\n"), length)))
        .withColumn("place", F.struct("doc", F.get("at", F.lit(0)).alias("first")))
    )
    firsts = (
        found.groupBy("h1", "h2").agg(F.min("place").alias("origin"), F.max("place").alias("last"))
        .where(F.col("origin") < F.col("last")).drop("last")
    )
    later = found.join(firsts, ["h1", "h2"]).where(F.col("place") > F.col("origin"))
    return later.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, length: int = 3) -> DataFrame:
    """``docs`` with later copies of repeated line windows cut out of ``text``.

    Every row and column stays.  NULL texts stay NULL; texts of fewer than
    ``length`` non-blank lines have no window and do not change; a text whose
    lines all occurred before becomes empty.  Rows equal in id and text count
    as one document and stay equal.  Needs ``doc_id`` and ``text``; further
    columns may have any name.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       document_key(docs["doc_id"], docs["text"]).alias("doc"))
    text = F.col("row.text")
    left = bind(F.split(text, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated"), lambda i: F.get(lines, i)))
    cut = rows.join(repeated_lines(docs, length), "doc", "left").select(
        "row", F.when(F.col("repeated").isNull(), text).otherwise(F.array_join(left, "\n")).alias("cut"))
    return cut.select(*(F.col("cut").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c)
                        for c in docs.columns))
