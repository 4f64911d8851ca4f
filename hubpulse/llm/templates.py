"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a benchmark item and
a copy with other numbers or names share one template.  Windows of template
words are hashed and joined; a document that holds most windows of an item
is a leak if its placeholders are filled consistently: the same value in the
item always stands against the same value in the document.  Nearly verbatim
copies are leaks in any case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.words import bind, document_key, windows, without, words

WINDOW = 5
SHARE = 0.8
# A window says something only with this many words that are no placeholders.
PLAIN_WORDS = 2
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs hours? days? weeks? months? years? minutes? "
    "seconds? met(?:er|re)s? miles? inch(?:es)? foot feet dollars? euros? cents? percent"
).split()
# A capital makes a name only inside a sentence, where it carries meaning.
# Copies in other capitals are found by windows that keep names as words.
NAME = r"(?<=[\p{L}\p{N},;]\s)\p{Lu}\p{Ll}[\p{L}\p{M}]*"
NUMBER = r"[0-9]+(?:[.,][0-9]+)*"
UNIT = rf"(?i)(?<=[0-9]\s?)(?:[$€£%]|(?:{'|'.join(UNITS)})(?![\p{{L}}]))"
PUNCTUATION = ".,;:!?\"'()[]{}"
# Benchmarks of up to this many windows are sent to every task; larger ones are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000


def template(text: Column, values: bool = False, names: bool = True) -> Column:
    """The words of a text with placeholders for names, numbers and units.

    With ``values``, each placeholder is followed by what it stands for;
    without ``names``, names stay words.  All words keep their places.
    """
    kept = "$0" if values else ""
    given = F.coalesce(text, F.lit(""))
    named = F.regexp_replace(given, NAME, f"<name>{kept}") if names else given
    measured = F.regexp_replace(F.regexp_replace(named, UNIT, f" <unit>{kept}"), NUMBER, f"<number>{kept}")
    # Most texts hold no digit and skip the slower patterns.
    return words(F.lower(without(bind(named, lambda t: F.when(t.rlike("[0-9]"), measured).otherwise(t)), PUNCTUATION)))


def _hashes(parts: Column) -> Column:
    """One hash per window of template words; a shorter text is one window."""
    return bind(parts, lambda k: F.when(
        F.size(k) >= WINDOW, windows(k, WINDOW, lambda i: F.xxhash64(*(F.get(k, i + j) for j in range(WINDOW))))
    ).when(F.size(k) > 0, F.array(F.xxhash64(k))))


def _telling(parts: Column) -> Column:
    """Per window of ``_hashes``, whether it has enough words of its own."""
    def plain(i: Column) -> Column:
        return F.size(F.filter(F.slice(parts, i + 1, WINDOW), lambda w: ~w.startswith("<"))) >= PLAIN_WORDS

    return F.when(F.size(parts) >= WINDOW, windows(parts, WINDOW, plain)).otherwise(F.array(plain(F.lit(0))))


def _doc_windows(text: Column) -> Column:
    """Hashes of a document's windows: with placeholders for names and, where it has names, also with them as words."""
    return F.when(text.rlike(NAME), F.array(_hashes(template(text)), _hashes(template(text, names=False)))).otherwise(
        F.array(_hashes(template(text, names=False))))


def _item_windows(items: DataFrame) -> DataFrame:
    """(item, names, n_windows, item_at, h) for the telling windows of each benchmark item.

    ``names`` tells whether names are placeholders; items without names have
    one set of windows, the others two.
    """
    def listed(parts: Column) -> Column:
        each = F.arrays_zip(_hashes(parts).alias("h"), _telling(parts).alias("telling"))
        placed = F.transform(each, lambda w, i: F.struct(i.alias("item_at"), w["h"].alias("h"), w["telling"].alias("telling")))
        return F.filter(placed, lambda w: w["telling"])

    def found(rows: DataFrame, names: bool) -> DataFrame:
        each = rows.select("item", bind(template(F.col("item_text"), names=names), listed).alias("found"))
        return each.select("item", F.lit(names).alias("names"), F.size("found").alias("n_windows"), F.inline("found"))

    return found(items, False).union(found(items.where(F.col("item_text").rlike(NAME)), True)).drop("telling")


def _plain(parts: Column) -> Column:
    """Words of ``template`` with values, without the placeholders' names."""
    return F.transform(parts, lambda w: F.replace(F.replace(F.replace(
        w, F.lit("<name>")), F.lit("<number>")), F.lit("<unit>")))


def _slots(item_words: Column) -> Column:
    """(slot, own, at) per placeholder of an item: the word with and without its kind, and its place."""
    each = F.transform(F.arrays_zip(item_words.alias("slot"), _plain(item_words).alias("own")),
                       lambda w, i: F.struct(w["slot"].alias("slot"), w["own"].alias("own"), i.alias("at")))
    return F.filter(each, lambda w: w["slot"] != w["own"])


def _filled(slots: Column, doc_words: Column, places: Column, copy: Column) -> Column:
    """(slot, own, value, met) per placeholder: what stands for it in one copy of the item.

    Each value is read at the alignment whose window covers the placeholder,
    the nearest to the copy's main one if there are several.
    """
    def filled(slot: Column) -> Column:
        around = F.sequence(slot["at"] - (WINDOW - 1), slot["at"])
        covering = F.filter(places, lambda p: F.arrays_overlap(p["at"], around))
        nearest = F.array_min(F.transform(covering, lambda p: F.struct(F.abs(p["start"] - copy["start"]), p["start"].alias("start"))))
        return bind(nearest["start"], lambda start: F.struct(
            slot["slot"].alias("slot"), slot["own"].alias("own"), start.isNotNull().alias("met"),
            F.get(doc_words, slot["at"] + F.coalesce(start, copy["start"])).alias("value")))

    return F.transform(slots, filled)


def _consistent(filled: Column) -> Column:
    """Whether equal values of the item meet equal values of the document."""
    met = F.filter(filled, lambda s: s["met"])
    pairs = F.array_distinct(F.transform(met, lambda s: F.struct(s["slot"], s["value"])))
    return F.size(pairs) == F.size(F.array_distinct(F.transform(met, lambda s: s["slot"])))


def _verbatim(item_words: Column, doc_words: Column) -> Column:
    """Whether the document holds most windows of the item word for word."""
    own = F.array_distinct(_hashes(item_words))
    return F.size(F.array_intersect(own, _hashes(doc_words))) >= SHARE * F.size(own)


def _leads(places: Column, copy: Column, reach: Column) -> Column:
    """Whether an alignment is a copy's main one: none within ``reach`` holds more windows."""
    return ~F.exists(places, lambda p: (F.size(p["at"]) > F.size(copy["at"])) & (F.abs(p["start"] - copy["start"]) < reach))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc``, ``doc_id``, ``item_id``, ``share``, ``exact``.

    ``share`` is the part of the item's telling template windows that the
    document holds, at least ``SHARE``, with names as placeholders or as
    words in any case, whichever gives more; ``exact`` tells whether all
    placeholders have the item's own values.  NULL and blank texts, on either
    side, match nothing, nor do items made of placeholders alone.  Copies of
    a document row give one row; repeated item ids with different texts count
    separately.
    """
    items = (
        benchmark.select(benchmark["item_id"].alias("item_id"), benchmark["text"].alias("item_text"))
        .select(F.struct("item_id", F.xxhash64("item_text").alias("text_hash")).alias("item"), "item_text")
        .dropDuplicates(["item"])
    )
    item_windows = _item_windows(items)
    if item_windows.count() <= BROADCAST_WINDOWS:
        item_windows, items = F.broadcast(item_windows), F.broadcast(items)

    keyed = docs.select(document_key(docs["doc_id"], docs["text"]).alias("doc"), docs["text"].alias("text"))
    hashed = keyed.select("doc", F.explode_outer(_doc_windows(F.col("text"))).alias("hashes"))
    met = hashed.select("doc", F.posexplode_outer("hashes").alias("doc_at", "h")).join(item_windows, "h")
    # First by alignment, then by item: no group exceeds the windows of one item.
    start = (F.col("doc_at") - F.col("item_at")).alias("start")
    aligned = met.groupBy("doc", "item", "names", "n_windows", start).agg(F.collect_set("item_at").alias("at"))

    def share(names: bool) -> Column:
        of_kind = F.col("names") == names
        held = F.size(F.array_distinct(F.flatten(F.collect_set(F.when(of_kind, F.col("at"))))))
        return held / F.max(F.when(of_kind, F.col("n_windows")))

    found = (
        aligned.groupBy("doc", "item")
        .agg(F.greatest(share(True), share(False)).alias("share"), F.collect_list(F.struct("start", "at")).alias("places"))
        .where(F.col("share") >= SHARE)
    )
    filled = (
        keyed.join(found, "doc").dropDuplicates(["doc", "item"]).join(items, "item")
        .select("doc", "item", "share", "places", template(F.col("item_text"), values=True).alias("item_words"),
                _plain(template(F.col("text"), values=True)).alias("doc_words"))
    )
    places, item_words, doc_words = F.col("places"), F.col("item_words"), F.col("doc_words")

    def some_copy(slots: Column, holds: Callable[[Column], Column]) -> Column:
        return F.exists(places, lambda c: _leads(places, c, F.size(item_words)) & holds(_filled(slots, doc_words, places, c)))

    verdict = bind(_slots(item_words), lambda slots: F.struct(
        ((F.size(slots) == 0) | some_copy(slots, _consistent) | _verbatim(_plain(item_words), doc_words)).alias("leaks"),
        ((F.size(slots) == 0) | some_copy(slots, lambda f: F.forall(f, lambda s: s["own"].eqNullSafe(s["value"])))).alias("exact")))
    return (
        filled.select("doc", "item", "share", verdict.alias("verdict")).where("verdict.leaks")
        .select("doc", F.col("doc.id").alias("doc_id"), F.col("item.item_id").alias("item_id"), "share", "verdict.exact")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all other rows and columns stay."""
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       document_key(docs["doc_id"], docs["text"]).alias("doc"))
    return rows.join(leaks(docs, benchmark).select("doc").distinct(), "doc", "left_anti").select("row.*")
