"""Prefix sums along a linked list whose elements are spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hubpulse.session import checkpoint_root

# A list that has shrunk to this many elements is walked by one task.
SHORT = 50_000


def _walk(values: Sequence[str]):
    """A task's function that follows the list's few remaining elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        table = pa.Table.from_batches(parts)
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        after = table["next"].fill_null(-1).to_numpy()
        at = np.searchsorted(ids, after, sorter=order)
        follower = np.where(after < 0, -1, order[np.minimum(at, len(ids) - 1)])
        heads = np.setdiff1d(np.arange(len(ids)), follower)
        steps = follower.tolist()
        own = np.stack([table[v].to_numpy() for v in values], 1)
        before = np.empty_like(own)
        for now in heads.tolist():
            walk = []
            while now >= 0:
                walk.append(now)
                now = steps[now]
            before[walk] = np.cumsum(own[walk], 0) - own[walk]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, before.T.copy())], ["id", *values])

    return run


def sums_before(elements: DataFrame, values: Sequence[str], short: int = SHORT) -> DataFrame:
    """(id, *values): for every element the sums of ``values`` over all elements before it.

    ``elements`` has unique whole numbers ``id`` from 0, ``next`` (the id of
    the following element, NULL at an end) and the columns ``values`` (long).

    List ranking by contraction: in each turn every element throws a coin, and
    one with heads takes over a follower with tails, along with its values.
    About a quarter of the list goes per turn, so all turns together move only
    a few times the list.  Once it is short it is walked; then the elements
    come back in reverse order, each placed right behind the one that took it
    over.  No element has more than one follower, so no join key is frequent.
    """
    checkpoint_root(elements.sparkSession)
    links, taken = elements.select("id", "next", *values).checkpoint(), []
    while links.count() > short:
        heads = F.xxhash64("id", F.lit(len(taken))) % 2 == 0
        tails = links.where(~heads).select(F.col("id").alias("gone"), F.col("next").alias("then"),
                                           *(F.col(v).alias(f"gone_{v}") for v in values))
        both = links.where(heads).join(tails, F.col("next") == F.col("gone"), "full_outer").checkpoint()
        taken.append(both.where("id is not null and gone is not null").select("gone", "id", *values))
        links = both.select(
            F.coalesce("id", "gone").alias("id"), F.when(F.col("gone").isNull(), F.col("next")).otherwise(F.col("then")).alias("next"),
            *((F.coalesce(v, F.lit(0)) + F.coalesce(f"gone_{v}", F.lit(0))).alias(v) for v in values))
    known = links.coalesce(1).mapInArrow(_walk(values), "id long, " + ", ".join(f"{v} long" for v in values)).checkpoint()
    for turn in reversed(taken):
        own = turn.withColumnsRenamed({v: f"own_{v}" for v in values})
        here = F.struct("id", *values)
        back = F.struct(F.col("gone").alias("id"), *((F.col(v) + F.col(f"own_{v}")).alias(v) for v in values))
        both = F.when(F.col("gone").isNull(), F.array(here)).otherwise(F.array(here, back))
        known = known.join(own, "id", "left").select(F.inline(both)).checkpoint()
    return known
