"""Benchmark passages found in training documents, also where words were replaced.

Spaced seeds: a mask marks which of a few neighbouring words are hashed and which are
ignored, so a replaced word at an ignored place leaves the hash unchanged. The two masks
together hit every passage of 13 words of which any 2 differ; with two shorter ones they hit
every item of 8 to 12 words of which as many differ as the limit allows. Items of fewer words
must be in the document word for word, as so few words also nearly agree by chance; their mask
is the whole item. Only masks that some item needs are used. The hashes of all document
and benchmark positions are joined; each hit gives an alignment of a benchmark item with a
document, and the words of both are compared there. An alignment counts if some 13 words
in a row (or the whole item, if shorter) agree in 80 % of their places.

Words are runs of anything but ASCII white space, A-Z lower-cased. Null or empty texts and
items without words match nothing. Equal items are reported under each item_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ascii_lower, let, staged, words

MASKS = ("11101011", "110100111")
SHORT_MASKS = ("110111", "1110011")
PASSAGE = 13
AGREE_PERCENT = 80
#: Items of fewer words must agree in all of them.
LEAST_CHANGED = 8
#: Benchmark seeds (24 bytes each) sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST_SEEDS = 2_000_000


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks that find a benchmark item of so many words."""
    if n_words < LEAST_CHANGED:
        return ("1" * n_words,) if n_words else ()
    return MASKS if n_words >= PASSAGE else MASKS + SHORT_MASKS


def seeds(texts: DataFrame, key: str, masks: tuple[str, ...] = MASKS, items: bool = False) -> DataFrame:
    """``key``, word position and seed hash of every place where a mask fits.

    Of ``items``, each has the masks for its own length only, and ``whole`` says whether that
    is the whole item.

    Seeds are computed after the positions are unfolded, in compiled code that still reads
    the text's word hashes in place; no array is copied per position. (The outer form of
    unfolding keeps Spark from splitting each text a second time to skip empty ones.)
    """
    hashes = F.transform(words(ascii_lower(F.col("text"))), lambda word: F.xxhash64(word))
    size = F.size("h")

    def under(mask: str) -> Column:
        marked = [F.get("h", F.col("at") + i) for i, mark in enumerate(mask) if mark == "1"]
        fits = F.col("at") + len(mask) <= size
        if items:
            fits &= F.least(size, F.lit(PASSAGE)).isin([n for n in range(PASSAGE + 1) if mask in masks_for(n)])
        return F.when(fits, F.xxhash64(F.lit(int(mask, 2)), *marked))

    places = texts.select(key, hashes.alias("h")).select(key, "h", F.posexplode_outer("h").alias("at", "_"))
    whole = [(size < LEAST_CHANGED).alias("whole")] if items else []
    return places.select(key, "at", *whole, F.explode(F.array(*map(under, masks))).alias("seed")).where("seed is not null")


def alignments(docs: DataFrame, benchmark: DataFrame, max_broadcast: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """doc_id, item_id and the document position of the item's first word, for every hit.

    An item that must agree in all words has its first place in each document only.
    """
    sizes = benchmark.select(F.least(F.size(words(F.col("text"))), F.lit(PASSAGE)).alias("n")).distinct().collect()
    masks = tuple(sorted({mask for row in sizes for mask in masks_for(row.n)})) or MASKS
    tests = staged(seeds(benchmark, "item_id", masks, items=True).withColumnRenamed("at", "item_at"), "benchmark-seeds")
    if tests.count() <= max_broadcast:
        tests = F.broadcast(tests)
    hits = seeds(docs, "doc_id", masks).join(tests, "seed").withColumn("start", F.col("at") - F.col("item_at"))
    return hits.groupBy("doc_id", "item_id", F.when(~F.col("whole"), F.col("start")).alias("place")).agg(
        F.min("start").alias("start")).drop("place")


def longest_agreement(doc_words: Column, item_words: Column, start: Column) -> Column:
    """Most agreeing places in any ``PASSAGE`` words in a row of the aligned item."""
    agree = F.transform(item_words, lambda word, i: F.when(
        (i + start >= 0) & (F.get(doc_words, i + start) == word), F.lit(1)).otherwise(F.lit(0)))
    return let(agree, lambda a: F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a) - (PASSAGE - 1), F.lit(1))),
        lambda k: F.aggregate(F.slice(a, k, PASSAGE), F.lit(0), lambda n, x: n + x))))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``start`` is the word of the document where the item begins (negative if the document
    has only its later part), ``agreeing`` the agreeing words of the best passage. Documents
    whose doc_id is missing or repeated are told apart by their texts.
    """
    key = F.xxhash64("doc_id", "text")
    found = staged(alignments(docs.select(key.alias("doc_id"), "text"), benchmark).withColumnRenamed("doc_id", "key"), "alignments")
    items = benchmark.select("item_id", words(ascii_lower(F.col("text"))).alias("item_words"))
    hit_docs = found.select("key").distinct()
    texts = (docs.select(key.alias("key"), "doc_id", "text").join(hit_docs, "key", "left_semi")
             .select("key", "doc_id", words(ascii_lower(F.col("text"))).alias("doc_words")))
    compared = found.join(texts, "key").join(items, "item_id").select(
        "key", "doc_id", "item_id", "start", F.size("item_words").alias("n_item_words"),
        longest_agreement(F.col("doc_words"), F.col("item_words"), F.col("start")).alias("agreeing"))
    percent = F.when(F.col("n_item_words") < LEAST_CHANGED, 100).otherwise(AGREE_PERCENT)
    enough = F.col("agreeing") * 100 >= F.least(F.lit(PASSAGE), F.col("n_item_words")) * percent
    return compared.where(enough).groupBy("key", "doc_id", "item_id").agg(
        F.min("start").alias("start"), F.max("agreeing").alias("agreeing")).drop("key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with any benchmark item."""
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")  # ids may be missing or repeated
    leaks = staged(contaminated(keyed, benchmark).select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")
