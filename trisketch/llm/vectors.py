"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, and none that is null or not finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x < infinite) & (x > -infinite)),
        F.lit(False),
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a double matrix; all have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1 if len(flat) else 0)


def check_lengths(vectors: DataFrame, vector: str) -> None:
    """Raise if vectors differ in length, as they then can't be compared."""
    sizes = vectors.agg(F.min(F.size(vector)).alias("low"), F.max(F.size(vector)).alias("high")).first()
    if sizes["low"] != sizes["high"]:
        raise ValueError(f"vectors have between {sizes['low']} and {sizes['high']} components")
