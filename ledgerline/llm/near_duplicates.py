"""Groups of near-duplicate documents by min-max hashing.

Under every random permutation both the smallest and the largest shingle hash are kept, so
a signature of 160 values costs 80 permutations and estimates similarity with less variance
than 160 minima. The values fall into 32 bands of 5; two documents at the similarity limit
of 0.8 share no band with a probability of (1 - 0.8^5)^32, about 3 in a million.

Documents with equal shingle sets are one class from the start and only its smallest doc_id
is banded. A link between classes is confirmed on the full shingle sets. First each document of a
band is compared with the smallest one there, which joins nearly all of a group of copies.
Where a band still holds several components, the documents outside its largest one are
compared with the whole band, in blocks of bounded size that return links only. So no link
between different texts is lost, and no pairs are listed within a group.

A text is lower-cased (A-Z) and split at ASCII white space. A text with fewer words than a
shingle has one shingle; one without words, or null, has none and is linked with nothing.
Where a doc_id is repeated or missing, each row is judged by its own text, and the first row of a
group (by doc_id, those without one last) is kept; of rows without words, one for each doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.llm.text import staged, with_ids

BANDS, ROWS = 32, 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: A factor (odd, so a permutation of 32-bit numbers) and an offset for each permutation.
PERMUTATIONS = np.random.default_rng(7).integers(0, 2**32, (BANDS * ROWS // 2, 2), dtype=np.uint32) | np.uint32(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``n_words`` words."""
    tokens = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(n_words, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    runs = mixed(hashes[:n])
    for k in range(1, width):
        runs = mixed(runs + hashes[k:k + n])
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-max signature of a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(PERMUTATIONS), 2**32 - 1, np.uint32)
    high = np.zeros(len(PERMUTATIONS), np.uint32)
    for at in range(0, len(shingles), 2048):  # bounds the memory for very long texts
        permuted = short[at:at + 2048] * PERMUTATIONS[:, :1] + PERMUTATIONS[:, 1:]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    rows = np.concatenate([low, high]).reshape(BANDS, ROWS)
    bands = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        bands = mixed(bands + rows[:, k])
    return bands


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def sketches(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id, set size, a 128-bit digest of the shingle set and its band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, n_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(band_hashes(shingles) if len(shingles) else shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(bands)],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id and the full shingle set."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _lists([shingle_set(text, n_words) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        shingle, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a Jaccard similarity of ``percent`` or more."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"),
                         (F.size("of_a") + F.size("of_b")).alias("total"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def links_between(rows: DataFrame, percent: int) -> DataFrame:
    """Links of each block: its rows with ``asks`` against the others, by full sets.

    A row gets one link for each component it reaches, however many documents that has.
    """
    def compare(block: pa.Table) -> pa.Table:
        asks, ids, parts = (block.column(c).to_numpy() for c in ("asks", "doc_id", "component"))
        sets = block.column("shingles").combine_chunks()
        ends = np.cumsum(np.concatenate([[0], sets.value_lengths().to_numpy()]))
        places = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        answers = np.flatnonzero(~asks)
        sizes = (ends[1:] - ends[:-1])[answers]
        theirs = np.concatenate([places[ends[k]:ends[k + 1]] for k in answers]) if len(answers) else places[:0]
        starts = np.cumsum(sizes) - sizes
        found_a, found_b = [], []
        for k in np.flatnonzero(asks) if len(answers) else ():
            own = places[ends[k]:ends[k + 1]]
            marks = np.zeros(len(places), np.int64)
            marks[own] = 1
            shared = np.add.reduceat(marks[theirs], starts)
            near = answers[(shared * 100 >= (sizes + len(own) - shared) * percent) & (parts[answers] != parts[k])]
            for other in near[np.unique(parts[near], return_index=True)[1]]:
                found_a.append(ids[k])
                found_b.append(ids[other])
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return rows.groupBy("band", "ask_block", "answer_block").applyInArrow(compare, "a long, b long")


def links(classes: DataFrame, docs: DataFrame, n_words: int, percent: int, block: int = 1000) -> DataFrame:
    """Confirmed links between classes: enough of them to connect every component."""
    rows = staged(classes.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "bands")
    smallest = rows.groupBy("band").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(rows.join(smallest, "band"), "shared-bands")
    sets = staged(shingle_sets(with_ids(docs, staged(shared.select("doc_id").distinct(), "candidates")), n_words)
                  .dropDuplicates(["doc_id"]), "shingle-sets")
    sizes = F.col("n_shingles"), F.col("least.n_shingles")
    first = shared.where((F.col("doc_id") != F.col("least.doc_id"))
                         & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent))
    found = staged(confirmed(first.select(F.col("least.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(),
                             sets, percent), "links")

    labels = components(found).withColumnRenamed("id", "doc_id")
    placed = staged(shared.where("n > 2").join(labels, "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    rest = placed.join(split, "band")
    ask_blocks, answer_blocks = F.ceil((F.col("n") - F.col("main.n")) / block), F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("doc_id"), F.lit(2**31))
    asking = rest.where("component != main.component").select(
        "band", "doc_id", "component", F.lit(True).alias("asks"), F.pmod(own, ask_blocks).alias("ask_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), answer_blocks - 1)).alias("answer_block"))
    answering = rest.select(
        "band", "doc_id", "component", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), ask_blocks - 1)).alias("ask_block"),
        F.pmod(own, answer_blocks).alias("answer_block"))
    more = links_between(asking.unionByName(answering).join(sets, "doc_id"), percent)
    return staged(found.unionByName(more.distinct()), "links")


def groups(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """What ``near_duplicates`` returns, for documents that each have their own doc_id."""
    sketched = staged(sketches(docs, n_words), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    firsts = staged(usable.groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    classes = usable.join(firsts, (F.col("doc_id") == F.col("first")) & (usable["digest"] == firsts["digest"])).select(
        "doc_id", "n_shingles", "bands").dropDuplicates(["doc_id"])
    joined = components(links(classes, docs, n_words, percent)).withColumnRenamed("id", "first")
    of_class = staged(firsts.join(joined, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketched.drop("bands").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id that no other row has."""
    return docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """The rows (``row``) with their text and a number for each as doc_id, in the order of their own."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rows = ordered.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return staged(rows, "numbered").select("doc_id", F.col("row.text").alias("text"), "row")


def row_groups(rows: DataFrame, n_words: int, percent: int) -> DataFrame:
    """number, id (the row's doc_id), n_shingles and first (number of the group's first row) of numbered rows."""
    ids = rows.select(F.col("doc_id").alias("number"), F.col("row.doc_id").cast("long").alias("id"))
    found = groups(rows, n_words, percent).select(F.col("doc_id").alias("number"), "n_shingles", "component_id").join(ids, "number")
    found = staged(found, "row-groups")
    empty = found.where("n_shingles = 0 and id is not null").groupBy("id").agg(F.min("number").alias("first_empty"))
    first = F.when(F.col("n_shingles") == 0, F.coalesce("first_empty", "number")).otherwise(F.col("component_id"))
    return found.join(empty, "id", "left").select("number", "id", "n_shingles", first.alias("first"))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept, per row."""
    if has_own_ids(docs):
        return groups(docs, n_words, percent)
    found = staged(row_groups(numbered(docs.select("doc_id", "text")), n_words, percent), "row-groups")
    firsts = found.where("number = first").select("first", F.col("id").alias("component_id"))
    return found.join(firsts, "first").select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("number") == F.col("first")).alias("kept"))


def one_of_each_group(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that an earlier near duplicate stands for."""
    own_ids = has_own_ids(docs)
    rows = docs if own_ids else numbered(docs)
    dropped = (groups(rows, n_words, percent).where("not kept").select("doc_id") if own_ids else
               row_groups(rows, n_words, percent).where("number != first").select(F.col("number").alias("doc_id")))
    kept = with_ids(rows, staged(dropped, "dropped"), "left_anti")
    return kept if own_ids else kept.select("row.*")
