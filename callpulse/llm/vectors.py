"""Reading embeddings as matrices of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of this size or more count as not finite; scaled ones then fit 64-bit integers.
MOST = 2.0 ** 40


def usable(vector: Column | str = "embedding") -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < MOST, F.lit(False))), F.lit(False))


def whole_vectors(table: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the usable vectors that have ``dimensions`` components."""
    return (table.filter(usable() & (F.size("embedding") == dimensions))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))


def scaled(batch: pa.RecordBatch, dimensions: int, scale: int, shift: int = 0) -> np.ndarray:
    """The vectors of a batch as rows of integers: each component times ``scale``, rounded down, plus ``shift``."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * scale).astype(np.int64).reshape(-1, dimensions) + shift
