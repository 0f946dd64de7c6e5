"""Joins with tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows.

    It is counted for that, so it should be checkpointed or cheap. A larger
    table is joined by a shuffle, with the same result.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
