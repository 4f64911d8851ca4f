"""Per-key selection: first copy of a key, latest state of a key, unseen keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    ``row_number() = 1`` lets Spark insert a ``WindowGroupLimit`` on both
    sides of the shuffle, so only each partition's best copy per key moves.
    Callers add tie-breakers to ``order`` so the pick is repeatable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__first_per_key_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def insert_unseen(batch: DataFrame, stored: DataFrame, key: str,
                  within: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` occurs nowhere in ``stored``.

    An insert-only merge: stored rows always win and are never changed.
    Only the key column of the stored table is read.  Keys compare exactly;
    a NULL key never matches.

    ``within`` names a column (typically the stored table's date partition
    column) that every copy of a key shares.  Stored keys are then looked up
    only among stored rows whose ``within`` value occurs in the batch: the
    batch's distinct values (a list of days, bounded by the calendar) become
    a partition filter, so only those partitions are scanned.  The batch is
    evaluated once more for that list, so pass a materialised batch.  Use it
    only when the precondition holds; the default compares against all
    stored keys.
    """
    if within is None:
        keys = stored.select(key)
    else:
        values = [r[0] for r in batch.select(within).distinct().collect()]
        keys = stored.where(F.col(within).isin(values)).select(key)
    return batch.join(keys, on=key, how="left_anti")


def latest_value(value: Column, order: Column) -> Column:
    """Aggregate: ``value`` at the row with the greatest ``order``.

    Rows whose ``order`` is NULL are skipped, so making the order NULL where
    a value should not count gives "latest non-missing value".  Partial
    aggregation keeps one candidate per key and partition before the shuffle,
    which is what makes a very hot key cheap.
    """
    return F.max_by(value, order)
