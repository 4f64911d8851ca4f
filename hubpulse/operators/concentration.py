"""Concentration of a count over the members of a group (bus factor)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def smallest_majority(member_counts: DataFrame, group: str, count: str) -> DataFrame:
    """Per group, the fewest members whose counts together reach half the total.

    ``member_counts`` has one row per (group, member) with a positive count.
    Instead of ranking every member of a group in one task, members are first
    collapsed into a histogram of (group, count, members with that count).  A
    group has at most about sqrt(2 * total) distinct counts, so the window that
    walks the histogram from the top stays small even for a group with
    millions of members.  Ties among members never change the answer.

    Output: group, total, members, k (the smallest majority) and top_share
    (the largest member's share of the total).
    """
    hist = member_counts.groupBy(group, count).agg(F.count("*").alias("_members"))
    desc = Window.partitionBy(group).orderBy(F.col(count).desc())
    whole = Window.partitionBy(group)
    walked = (
        hist.withColumn("_mass", F.col(count) * F.col("_members"))
        .withColumn("_total", F.sum("_mass").over(whole))
        .withColumn("_all_members", F.sum("_members").over(whole))
        .withColumn("_top", F.max(count).over(whole))
        .withColumn("_mass_through", F.sum("_mass").over(desc.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_members_through", F.sum("_members").over(desc.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # The level where the running mass first reaches half: members above that
    # level all count, plus just enough members of this level.
    reach = (
        walked.where(2 * F.col("_mass_through") >= F.col("_total"))
        .where(2 * (F.col("_mass_through") - F.col("_mass")) < F.col("_total"))
    )
    needed = F.col("_total") - 2 * (F.col("_mass_through") - F.col("_mass"))
    from_level = F.ceil(needed / (2 * F.col(count)))
    return reach.select(
        group,
        F.col("_total").alias("total"),
        F.col("_all_members").alias("members"),
        (F.col("_members_through") - F.col("_members") + from_level).cast("long").alias("k"),
        (F.col("_top") / F.col("_total")).alias("top_share"),
    )
