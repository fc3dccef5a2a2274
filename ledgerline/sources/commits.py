"""A commit log for resumable jobs: outputs are written to fresh folders and become
visible only once a row naming them is appended to the log. Nothing is ever deleted
or overwritten; an attempt that stopped before its commit row leaves an unused folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "kind string, key string, path string, at long"


def new_path(state: str, kind: str, key: str) -> str:
    """A folder no earlier attempt can have used."""
    return f"{state}/{kind}/{key}-{uuid.uuid4().hex[:12]}"


def record(spark: SparkSession, state: str, entries: list[tuple[str, str, str]]) -> None:
    """Append (kind, key, path) entries to the log in one file, so all of them count or none."""
    now = time.time_ns()
    rows = [(*entry, now + place) for place, entry in enumerate(entries)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/_commits")


def recorded(spark: SparkSession, state: str, *kinds: str) -> list[Row]:
    """The log's entries of these kinds, oldest first; none if nothing was committed yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{state}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(log.where(F.col("kind").isin(*kinds)).collect(), key=lambda r: (r["at"] or 0, r["path"]))


def commit(spark: SparkSession, state: str, kind: str, keys: list[str], path: str) -> None:
    """Record that ``path`` holds the finished output for ``keys``."""
    record(spark, state, [(kind, key, path) for key in keys])


def committed(spark: SparkSession, state: str, kind: str) -> dict[str, str]:
    """Finished outputs of one kind: key -> path (the first commit wins on a replay)."""
    out: dict[str, str] = {}
    for r in recorded(spark, state, kind):
        out.setdefault(r["key"], r["path"])
    return out


def read_committed(spark: SparkSession, state: str, kind: str) -> DataFrame | None:
    """All committed outputs of one kind as one frame, or None when there are none."""
    paths = sorted(set(committed(spark, state, kind).values()))
    return spark.read.parquet(*paths) if paths else None
