"""Joins of large fact tables to small dimension tables.

A dimension (key-list tokens, lent units) is broadcast only after a bounded
count proves it small; otherwise the join shuffles both sides by key. The
count stops at the bound, so checking a large table costs little. Without the
check, the planner may broadcast whichever side its file-size estimate deems
small, which for a compressed table of JSON bodies can be the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows (a few tens of MB of keys).
DIMENSION_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
