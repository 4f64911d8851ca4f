"""Vectors in columns and in numpy, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
