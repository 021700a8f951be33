"""Join helpers that broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, size_source: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``size_source`` (default
    ``df``), typically the raw table ``df`` was derived from.  Beyond the
    bound no hint is given and the planner (with adaptive execution) picks a
    shuffle join.
    """
    probe = size_source if size_source is not None else df
    n = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
