"""Near-duplicate documents by SimHash, with pigeonring filtering of candidate pairs.

Word shingles are hashed and every bit of the fingerprint takes the majority
of their bits.  Fingerprints within a few bits of each other are linked.

Candidates come from the pigeonring principle.  Cut 64 bits into a ring of m
segments: if two fingerprints differ in at most t bits, some chain of
neighbouring segments starts where every prefix of l segments differs in at
most l * t / m bits.  With m = 3t + 1 the first three segments of that chain
must be equal, which makes them a join key; the longer prefixes then prune
pairs before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.components import connected_components
from hubpulse.llm.words import document_key
from hubpulse.session import checkpoint_root

HASH_SEED = 42
# Buckets with more fingerprints than this are linked through shared neighbours, not in pairs.
CROWDED = 32
EXACT_SEGMENTS = 3


def fingerprint(text: str | None, length: int) -> int:
    """The 64 majority bits of a text's shingle hashes, as a signed number."""
    words = (text or "").encode().lower().split()  # on bytes: A to Z, and blanks as in ``words``
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):  # bounds memory for very long texts
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, length: int = 3) -> DataFrame:
    """(doc, fingerprint) per document row; ``doc`` is its id and text hash."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = [fingerprint(t, length) for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "text_hash": frame["text_hash"], "fingerprint": marks})

    rows = docs.select(document_key(docs["doc_id"], docs["text"]).alias("doc"), docs["text"].alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc.*", "text").mapInPandas(batches, f"id {kind}, text_hash long, fingerprint long")
    return found.select(F.struct("id", "text_hash").alias("doc"), "fingerprint")


def _segments(distance: int) -> list[int]:
    """Bit masks of the ring's segments."""
    count = EXACT_SEGMENTS * distance + 1
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain(distance: int, start: int, length: int) -> int:
    """Bit mask of ``length`` neighbouring segments from ``start`` on the ring."""
    ring = _segments(distance)
    return _signed(sum(ring[(start + k) % len(ring)] for k in range(min(length, len(ring)))))


def _within_budgets(difference: Column, distance: int, start: int) -> Column:
    """Whether every prefix of the chain from ``start`` keeps to its share of ``distance`` bits."""
    count = EXACT_SEGMENTS * distance + 1
    ok = F.bit_count(difference) <= distance
    for length in range(EXACT_SEGMENTS + 1, count):
        part = F.bit_count(difference.bitwiseAND(F.lit(_chain(distance, start, length))))
        ok = (part <= length * distance // count) & ok
    return ok


def close_pairs(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``distance`` bits.

    Small buckets give their pairs.  A crowded bucket gives none: two of its
    fingerprints within an even ``distance`` have a common neighbour half way,
    so each is listed under all its neighbours, and those listed under the
    same one are linked in a row.  Such a list cannot outgrow the number of
    neighbours, however many near copies there are.
    """
    if distance < 0 or distance % 2:
        raise ValueError("the bit distance must be an even number")
    count = EXACT_SEGMENTS * distance + 1
    keys = [F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(
        _chain(distance, i, EXACT_SEGMENTS))).alias("bits")) for i in range(count)]
    keyed = marks.select(F.inline(F.array(*keys)), "fingerprint")
    sizes = keyed.groupBy("start", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["start", "bits"])

    small = shared.where(F.col("size") <= CROWDED).groupBy("start", "bits").agg(
        F.collect_list("fingerprint").alias("members"))
    pairs = (
        small.select("start", "members", F.explode("members").alias("a"))
        .select("start", "a", F.explode("members").alias("b")).where("a < b")
    )
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = F.lit(False)
    for i in range(count):
        near = near | ((F.col("start") == i) & _within_budgets(difference, distance, i))

    flips = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    crowded = shared.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    lists = (
        around.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
        .agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    )
    rows = lists.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b")
    return pairs.where(near).select("a", "b").unionByName(rows).distinct()


def near_duplicates(docs: DataFrame, length: int = 3, distance: int = 2) -> DataFrame:
    """Per document row: ``doc`` (id, text hash), ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``distance`` differing bits, the document itself included.  NULL and
    blank texts have fingerprint zero and are linked like any other; a text
    of fewer than ``length`` words is one shingle.  Rows with a NULL id take
    part and get the smallest id of their group, or NULL.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, length).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc.id").alias("first_id"))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), distance))
    grouped = (
        distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, length: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the first by id and text hash."""
    grouped = near_duplicates(docs, length, distance)
    # Groups that hold no id at all still differ by fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    kept = grouped.groupBy(*group).agg(F.min("doc").alias("doc")).select("doc")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       document_key(docs["doc_id"], docs["text"]).alias("doc"))
    return rows.join(kept, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")
