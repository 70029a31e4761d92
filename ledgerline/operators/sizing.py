"""Size-checked broadcast.

A side is broadcast only after a bounded count proves it small; otherwise the
join is left to the planner (sort-merge, or a runtime broadcast when adaptive
execution measures the side as small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
