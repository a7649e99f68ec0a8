"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is left to the planner (sort-merge join, or an
# adaptive broadcast when runtime statistics prove it small).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads no more than
    ``max_rows + 1`` rows, so the check stays cheap on a large input."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven below ``max_rows``; otherwise
    ``df`` unchanged so the join shuffles both sides."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
