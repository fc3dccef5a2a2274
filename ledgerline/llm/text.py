"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_folder

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the fast path of ``lower``."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(tokens: Column, doublings: int) -> Column:
    """One 64-bit hash for every run of ``2 ** doublings`` neighbouring words.

    Each step joins the hashes of two neighbouring runs to that of one twice as long, so a
    word is hashed once and a run costs a few integer hashes whatever its length.
    """
    def step(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - width, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    for k in range(doublings):
        hashes = step(hashes, 2 ** k)
    return hashes


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the cluster's shared folder and read it back.

    Later steps then start from the files: several uses cost one computation, and a lost
    executor costs no more than its own tasks.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids (8 bytes each) sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi", max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (or, with ``left_anti``, is not).

    ``ids`` must be cheap to read, as it is counted. Few ids travel to the texts; only
    beyond the bound are texts shuffled, and then without sorting them.
    """
    ids = F.broadcast(ids) if ids.count() <= max_broadcast else ids.hint("shuffle_hash")
    return docs.join(ids.select(F.col("doc_id").alias("_doc_id")), F.col("doc_id") == F.col("_doc_id"), how)


def small_batches(batches, rows: int = 500):
    """The same Arrow batches in pieces of few rows, so a task holds few long texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sized_batches(batches, size, limit: int = 1 << 22):
    """The same Arrow batches in pieces whose rows' sizes add up to ``limit`` or less.

    ``size`` gives the sizes of a batch's rows as an Arrow array (null: 0). A single larger
    row is a piece of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(size(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
