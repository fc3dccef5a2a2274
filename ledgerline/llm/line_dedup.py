"""Corpus-wide removal of repeated lines.

A line's key is the line without surrounding white space, A-Z lower-cased. A key of at
least ``min_chars`` code points found in at least ``min_docs`` documents keeps its lines
only in the largest doc_id that holds it. What comes back per document is not the text but
its keep bitmap, run-length encoded: the runs of line numbers that stay.

Keys are range-partitioned and each partition is sorted by key, then document (largest
first) and line, so the first occurrences pass by in order. Keys holding more than
``1 / HOT_PARTS`` of all lines (so at most ``HOT_PARTS`` keys) would fill single tasks; they
are counted by partial sums and their first document is sent to all tasks instead.

Null and empty texts have one empty line. Documents without id keep all lines. Rows with one
doc_id count as one document, and each loses only lines of its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import BLANKS, ascii_lower, let, staged

HOT_PARTS = 1000


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """doc_id, text hash, line number and 128-bit key hash of every line long enough to be compared."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    at = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode_outer(lines).alias("line", "content"))
    key = ascii_lower(F.btrim("content", F.lit(BLANKS)))
    return (at.select("doc_id", "version", "line", key.alias("content")).where(F.length("content") >= min_chars)
            .select("doc_id", "version", "line", F.unhex(F.md5("content")).alias("key")))


def repeated_lines(keys: DataFrame, min_docs: int = 3, hot_parts: int = HOT_PARTS) -> DataFrame:
    """doc_id, text hash and line of every line that another document keeps."""
    total = keys.count()
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * hot_parts > total)
    hot = staged(counts.select("key"), "frequent-lines")
    hot_docs = keys.join(F.broadcast(hot), "key").groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
    first = hot_docs.groupBy("key").agg(F.max("doc_id").alias("first"), F.count("one").alias("docs"))
    from_hot = (keys.join(F.broadcast(first.where(F.col("docs") >= min_docs)), "key")
                .where(F.col("doc_id") < F.col("first")).select("doc_id", "version", "line"))

    rest = keys.join(F.broadcast(hot), "key", "left_anti")
    in_order = rest.repartitionByRange("key").sortWithinPartitions("key", F.desc("doc_id"), "line")
    of_key = Window.partitionBy("key")
    placed = (in_order.withColumn("place", F.dense_rank().over(of_key.orderBy(F.desc("doc_id"))))
              .withColumn("docs", F.max("place").over(of_key)))
    from_rest = placed.where((F.col("place") > 1) & (F.col("docs") >= min_docs)).select("doc_id", "version", "line")
    return from_hot.unionByName(from_rest)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``dropped``, the sorted numbers of the lines to drop, of each text that has any."""
    keys = staged(line_keys(docs, min_chars), "line-keys")
    return repeated_lines(keys, min_docs).groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped"))


def keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Run-length encoded keep bitmap: (start, length) of the lines between dropped ones."""
    bounds = F.concat(F.array(F.lit(-1)), F.coalesce(dropped, F.array().cast("array<int>")), F.array(n_lines))
    runs = let(bounds, lambda b: F.transform(
        F.slice(b, F.lit(2), F.size(b) - 1),
        lambda end, i: F.struct((F.get(b, i) + 1).alias("start"), (end - F.get(b, i) - 1).alias("length"))))
    return F.filter(runs, lambda run: run["length"] > 0)


def judged(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Each document as ``row``, with ``text`` reduced to its kept lines, ``n_lines`` (before) and ``keep``.

    Only line numbers are joined to the documents; lines are cut out of the text by runs.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("version")), "left")
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    runs = joined.withColumn("n_lines", F.size(lines)).withColumn("keep", keep_runs(F.col("dropped"), F.col("n_lines")))
    kept = let(lines, lambda ls: F.array_join(F.flatten(F.transform(
        F.col("keep"), lambda run: F.slice(ls, run["start"] + 1, run["length"]))), "\n"))
    return runs.select("row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"), "n_lines", "keep")


def deduplicate_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """doc_id, the reduced ``text``, ``n_lines`` (before) and ``keep``, the runs of lines that stay."""
    return judged(docs, min_chars, min_docs).select(F.col("row.doc_id").alias("doc_id"), "text", "n_lines", "keep")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents with all their columns; ``text`` is reduced and ``n_chars``, if there, counted anew."""
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return judged(docs, min_chars, min_docs).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
