"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is shipped whole to every task (a few tens of MB for the narrow tables joined here).
BROADCAST_MAX_ROWS = 250_000


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its measured row count is at most ``max_rows``.

    The frame is persisted and counted first, so the check costs one pass
    over an already-small derived table and the join reuses the result.
    Beyond the bound it is returned unmarked and the join shuffles both
    sides by key instead.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def join_bounded(left: DataFrame, right: DataFrame, on, how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return left.join(bounded_side(right, max_rows), on, how)
