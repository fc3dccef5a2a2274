"""Corpus jobs over a data folder, each taking ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_bpe, chat_format, decontamination, language_id, license_scan, line_dedup,
                            near_duplicates, quality_rules, token_alignment, toxicity, vector_codes, warc, weak_quality)
from ledgerline.llm.text import read_corpus, staged
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.session import run_folder


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and failed rules, with the verdict of the current policy."""
    ledger = quality_rules.rule_ledger(read_corpus(spark, folder, "documents"))
    return ledger.withColumn("base_failed", ~quality_rules.passes("base")).withColumn("kept", quality_rules.passes("v2"))


def quality_policies(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Whether each policy keeps each document, and what every rule of a policy costs.

    The texts are measured once; both results come from the stored ledger.
    """
    ledger = staged(quality_rules.rule_ledger(read_corpus(spark, folder, "documents")), "quality-ledger")
    kept = [quality_rules.passes(policy).alias(policy) for policy in quality_rules.POLICIES]
    return ledger.select("doc_id", *kept), quality_rules.ablations(ledger)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one kept of each."""
    return near_duplicates.near_duplicates(read_corpus(spark, folder, "documents"), n_words=2)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to corpus-wide line deduplication, and what stays."""
    done = line_dedup.deduplicate_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    stay = F.aggregate("keep", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return done.select("doc_id", F.col("n_lines").cast("long"), (F.col("n_lines") - stay).alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item."""
    return decontamination.contaminated(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: each page's payload and record type."""
    path = run_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.expr("nullif(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)>$', 1), '')").cast("long").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.expr("nullif(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)>$', 1), '')").cast("long").alias("refers_to"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded to byte-level BPE ids and decoded again, with digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_corpus(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = read_corpus(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    tagger = language_id.fit(language_id.training_sample(docs.where(~held_out)))
    return language_id.predict(docs, tagger).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from heuristic labellers."""
    return weak_quality.classify(read_corpus(spark, folder, "documents"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts of the conversations that are no beginning of a longer one."""
    return chat_format.transcripts(read_corpus(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that documents contain."""
    return license_scan.license_notices(read_corpus(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error and that of all embeddings of its label."""
    vectors = vector_codes.whole_vectors(read_corpus(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"), n_parts=16)
    books = vector_codes.fit(vectors, n_parts=16)
    codes = staged(vector_codes.encode(vectors, books), "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(bounded_broadcast(of_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every text."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, folder, "documents")
    vocabularies = token_alignment.Vocabularies(docs, *(os.path.join(files, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    tokens = staged(token_alignment.tokenized(docs, vocabularies), "tokens")
    counts = token_alignment.pair_counts(tokens, vocabularies)
    return token_alignment.summaries(tokens, counts, vocabularies)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw a third of them."""
    docs = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    labels = read_corpus(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
