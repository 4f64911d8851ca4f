"""Change of a measure over an entity's previous active period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def change_over_previous_period(periods: DataFrame, entity: str, period: str,
                                value: str, prev: str, delta: str) -> DataFrame:
    """Add ``prev`` (the entity's value in its previous period that has a row,
    NULL for its first) and ``delta`` (value minus prev, NULL counting as 0).

    Input has one row per entity and period.  The window holds one entity's
    periods only, so even the busiest entity is a handful of rows.
    """
    w = Window.partitionBy(entity).orderBy(period)
    return (
        periods.withColumn(prev, F.lag(value).over(w))
        .withColumn(delta, F.col(value) - F.coalesce(F.col(prev), F.lit(0)))
    )
