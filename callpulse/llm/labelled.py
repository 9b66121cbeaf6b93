"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """A document's part, from the CRC-32 of its id as text; null ids fall into part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def held_out() -> Column:
    """Whether a document's label is kept back from training."""
    return remainder(4) == 2
