"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches).

A sketch per fine-grained cell (for example repository and day) can be
stored and later unioned into any coarser cell without rescanning events,
which is what makes distinct counts cheap on very large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error of about 0.8%.
DEFAULT_LG_K = 14


def distinct_sketch(value: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch of the distinct non-NULL values."""
    return F.hll_sketch_agg(value, lg_k)


def merge_sketches(sketch: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: the union of sketches."""
    return F.hll_union_agg(sketch, True)


def sketch_estimate(sketch: Column) -> Column:
    """Estimated distinct count of a sketch, as a double; 0 for no sketch."""
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))
