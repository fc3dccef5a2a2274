"""Prepares a document corpus for training a language model, stage by stage.

Each stage is a function of ``(spark, docs, folder)``. ``run`` writes what a stage returns
as Parquet to the cluster's shared folder, and the next stage reads it. All stages but the
last return documents with the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from ledgerline.llm.text import read_corpus, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality_rules.accepted(docs, "v2")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines out of the texts that a document with a larger doc_id keeps."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark."""
    return decontamination.without_benchmark(docs, read_corpus(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs.withColumn("text", F.coalesce("text", F.lit(""))), ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
