"""Joins of a large frame to a small aggregated one."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_CONFIG.max_broadcast_rows) -> DataFrame:
    """Broadcast ``small`` only when it has at most ``max_rows`` rows.

    The frame is persisted and counted first, so the check costs one pass over an
    already aggregated frame. Beyond the bound the frame is returned as is and Spark
    shuffles both sides (with adaptive skew splitting).
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_CONFIG.max_broadcast_rows) -> DataFrame:
    """``big.join(small, on, how)`` broadcasting the small side when its size allows."""
    return big.join(bounded_broadcast(small, max_rows), on, how)
