"""Join helpers: broadcast only behind a row-count check, otherwise let Spark shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large
    table; beyond the limit the frame is returned unmarked and the planner falls
    back to a shuffled (sort-merge) join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
