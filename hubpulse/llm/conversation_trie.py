"""Conversations that start alike, as a trie, measured with the Euler-tour technique.

A node is a distinct sequence of first turns.  Walking around the trie enters
and leaves every node once; these arcs form one linked list.  Prefix sums
along the list, taken by distributed list ranking, give for each node what
lies between its two arcs: the leaves of its subtree, and the bytes saved when
shared beginnings are stored once.

No step needs a conversation, or the children of a node, in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from hubpulse.llm.list_ranking import SHORT, sums_before
from hubpulse.session import checkpoint_root

# Siblings are linked within so many groups per parent, and then group by group.
SIBLING_GROUPS = 1024
# The ids that end at a node are joined in ranges of this many (a power of two).
ID_RANGE_BITS = 12
PREFIX = ["first_half", "second_half"]


def running(rows: DataFrame, group: str, order: list[str], columns: list[str],
            total: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``columns`` replaced by their running totals within each group, which may be of any size.

    Rows are cut into ordered ranges.  Each range of a group is totalled, and
    its rows continue from the ranges before it.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    starts = ranged.groupBy(group, "range").agg(*(total(c).alias(c) for c in columns)).select(
        group, "range", *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"start_{c}") for c in columns))
    inside = ranged.withColumns({c: total(c).over(within) for c in columns})
    return inside.join(starts, [group, "range"]).select(
        *(add(F.col(c), F.col(f"start_{c}")).alias(c) if c in columns else c for c in rows.columns))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Per turn: conv_id, ``place`` from 1, two hashes of role and text, and the text's bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("opening"),
        F.xxhash64(F.lit(1), role, text).alias("mark"), F.xxhash64(F.lit(2), role, text).alias("check"),
        F.octet_length(text).cast("long").alias("size"), F.lit(1).cast("long").alias("place"))
    return running(turns, "conv_id", ["turn", "role", "opening", "mark"], ["place"], F.sum, lambda a, b: a + b).select(
        "conv_id", "place", "mark", "check", "size")


def with_shared_starts(turns: DataFrame, donor: Column, borrowed: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns come from another one: (turns, lengths).

    Each conversation gets the first ``borrowed`` (at most ``most``) turns of
    ``donor``, or all if there are fewer, then its own turns after as many.
    Turns gain ``depth``, their new place, and ``last``.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    donors = sizes.select(F.col("conv_id").alias("donor"), F.col("n").alias("donor_n"))
    plans = sizes.select("conv_id", "n", donor.alias("donor"), borrowed.alias("borrowed")).join(donors, "donor", "left")
    taken = F.least("borrowed", F.coalesce("donor_n", F.lit(0)))
    plans = plans.select("conv_id", "donor", "borrowed", taken.alias("taken"),
                         (taken + F.greatest(F.col("n") - F.col("borrowed"), F.lit(0))).alias("length")).checkpoint()
    own = turns.join(plans, "conv_id").where("place > borrowed").withColumn("depth", F.expr("place - borrowed + taken"))
    given = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "donor").join(plans, "donor").where("place <= borrowed")
    columns = ["conv_id", "depth", "mark", "check", "size", (F.col("depth") == F.col("length")).alias("last")]
    return own.select(*columns).unionByName(given.withColumn("depth", F.col("place")).select(*columns)), plans


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of its ids in rising order, joined by commas; ``ends`` is (*PREFIX, conv_id)."""
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    pieces = ends.groupBy(*PREFIX, F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(F.array_join(ids, ",").alias("ids"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for frame in frames:
            done = []
            for first, second, ids in zip(frame["first_half"], frame["second_half"], frame["ids"]):
                if (first, second) == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (first, second), sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*PREFIX, "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*PREFIX, "ends_sha256"])

    return pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "range").mapInPandas(
        run, "first_half long, second_half long, ends_sha256 string")


def _linked(tree: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next sibling of every node that has one, and each parent's first child and number of children."""
    children = tree.where("parent is not null").select(
        "parent", "node", F.pmod(F.xxhash64("node"), F.lit(SIBLING_GROUPS)).alias("group"))
    groups = children.groupBy("parent", "group").agg(F.min("node").alias("child"), F.count("*").alias("n"))
    after = F.lead("child").over(Window.partitionBy("parent").orderBy("group"))
    near = F.lead("node").over(Window.partitionBy("parent", "group").orderBy("node"))
    siblings = children.withColumn("near", near).join(
        groups.select("parent", "group", after.alias("after")), ["parent", "group"]
    ).select("node", F.coalesce("near", "after").alias("sibling"))
    families = groups.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("child", "group").alias("child"), F.sum("n").alias("n_children"))
    return siblings, families


def measure(turns: DataFrame, lengths: DataFrame, short: int = SHORT) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, depth, mark, check, size, last).

    ``lengths`` (conv_id, length) lists all conversations, those without a
    turn included.  See :func:`shared_starts` for the result.
    """
    own = [F.xxhash64("mark", "depth"), F.xxhash64("check", "depth")]
    steps = turns.select("conv_id", "depth", "size", "last", *(c.alias(p) for c, p in zip(own, PREFIX)),
                         *(c.alias(f"own_{p}") for c, p in zip(own, PREFIX)))
    paths = running(steps, "conv_id", ["depth"], PREFIX, F.bit_xor, lambda a, b: a.bitwiseXOR(b)).checkpoint()
    up = [F.min(F.col(p).bitwiseXOR(F.col(f"own_{p}"))).alias(f"up_{p}") for p in PREFIX]
    nodes = paths.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
                                       F.count("*").alias("n_convs"), F.min("size").alias("size"), *up)
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0L first_half", "0L second_half", "conv_id", "0L depth", "n_convs", "0L size",
        "cast(null as long) up_first_half", "cast(null as long) up_second_half")
    nodes = nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    parents = nodes.select(*(F.col(p).alias(f"up_{p}") for p in PREFIX), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, [f"up_{p}" for p in PREFIX], "left").drop(*(f"up_{p}" for p in PREFIX)).checkpoint()

    siblings, families = _linked(tree)
    tree = tree.join(siblings, "node", "left").join(families, "node", "left").checkpoint()
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = tree.select(F.inline(F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next"),
                 F.col("child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")),
        F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))))
    sums = sums_before(arcs, ["leaves", "saved"], short)
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    between = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    ends = paths.where("last").select(*PREFIX, "conv_id").unionByName(
        lengths.where("length = 0").selectExpr("0L first_half", "0L second_half", "conv_id"))
    return tree.join(between, "node").join(_digests(ends), PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))


def shared_starts(conversations: DataFrame, donor: Column, borrowed: Column, most: int, short: int = SHORT) -> DataFrame:
    """The trie of all conversations after each took over the start of another one.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``donor`` and ``borrowed`` are expressions over ``conv_id``: whose
    first turns it gets, and how many (``most`` at most).

    One row per distinct sequence of first turns, the empty one included:
    ``conv_id`` (smallest conversation that starts with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree), ``saved_tokens`` (text bytes in its subtree that
    copies would take up) and ``ends_sha256`` (hash of the ids of the
    conversations that end here).

    A NULL role or text counts as empty.  Turns go by number, NULL first; those
    of one number by role, then by the opening of their text.  Repeated turns
    count each time.  Rows without ``conv_id`` are left out; an empty table has
    no node.
    """
    checkpoint_root(conversations.sparkSession)
    turns, lengths = with_shared_starts(numbered_turns(conversations).checkpoint(), donor, borrowed, most)
    return measure(turns, lengths, short)
