"""Joins that broadcast a side only if its counted rows are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables of short rows up to this many are sent to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, elements: str | None = None) -> bool:
    """Whether a table (checkpointed, so that counting is cheap) may be broadcast.

    `elements` names an array column whose elements count as rows.
    """
    size = F.lit(1) if elements is None else F.size(elements) + 1
    return (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_ROWS


def small_side(df: DataFrame, elements: str | None = None) -> DataFrame:
    """Mark a checkpointed table for broadcasting if it is small."""
    return F.broadcast(df) if is_small(df, elements) else df
