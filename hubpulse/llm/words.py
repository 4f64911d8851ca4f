"""Column expressions for words, shared by the text operators.

A word is a run of characters other than space and the control characters
9 to 13.  Lower-casing touches the letters A to Z only, so the same words
come out of Spark, Python and any other engine.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, functions as F

BLANKS = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str, instead: str = "") -> Column:
    """``text`` with each of the characters replaced."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a NULL or blank text."""
    # Splitting at one plain character needs no regular expression, which halves the time.
    spaced = without(F.coalesce(text, F.lit("")), BLANKS[1:], " ")
    return F.array_remove(F.split(spaced, " "), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def windows(items: Column, length: int, body: Callable[[Column], Column]) -> Column:
    """``body(start)`` for each window of ``length`` neighbours; none when there are fewer items."""
    return F.when(
        F.size(items) >= length, F.transform(F.sequence(F.lit(0), F.size(items) - length), body)
    )


def running_total(values: Column) -> Column:
    """For each whole number of an array, the sum up to and including it.

    Adding to an array copies it, so the sums are taken in blocks of 256;
    arrays of a million numbers still take about linear time.
    """
    def sums(block: Column, start: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(
            block, F.struct(start.alias("at"), none.alias("sums")),
            lambda done, n: F.struct((done["at"] + n).alias("at"), F.concat(done["sums"], F.array(done["at"] + n)).alias("sums")),
            lambda done: done["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(values), 8)), lambda b: F.slice(values, b * 256 + 1, 256))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b))
    return bind(sums(totals, F.lit(0)), lambda ends: F.flatten(
        F.transform(blocks, lambda block, b: sums(block, F.coalesce(F.get(ends, b - 1), F.lit(0))))))


def document_key(doc_id: Column, text: Column) -> Column:
    """Identity of a document row: its id with a hash of its text.

    Ids may be NULL or repeated; rows that share both parts are copies and
    get the same result.  Equal keys with a NULL id compare as equal.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text_hash"))
