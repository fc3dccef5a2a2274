"""Compression of vectors to short codes by product quantisation.

A vector's components become whole numbers, ``floor(scale * x)``, and the vector is cut into
equal consecutive parts. Each part position has a codebook, which starts as that part of the
64 kept vectors with the smallest ids. Rounds of assigning every part to its nearest entry and
moving each entry to its parts' mean (rounded down; unused entries stay) fit the codebooks. A
vector's code is the entry number of each part.

The nearest entry is found by slicing and intersecting bitmasks. For each dimension the
entries' coordinates are sorted, and with every place in that order goes the mask of the
entries before it. A radius cuts a range out of each order; the difference of two masks is the
range's entries, and the masks of all dimensions are ANDed. What remains is every entry inside
the box, so if the nearest of them is no further away than the radius, it is the nearest of
all. Parts for which the first radius is too small are asked again with a larger one.

Ties go to the entry that comes first. Vectors that are null or empty, hold nulls or numbers
that are not finite, or whose length is not that of the kept vector with the smallest id are
dropped. Components stop at 2 ** 24 in size, beyond which squared distances would not be exact.
Equal ids are kept as they are, ordered by their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import small_batches, staged

ENTRIES = 64  # one bit of a mask each
LARGEST = 1 << 24


class Codebook(NamedTuple):
    """The entries of one part position with their coordinates in order."""

    entries: np.ndarray  # entry, dimension
    ordered: np.ndarray  # dimension, place
    before: np.ndarray  # dimension, place: mask of the entries before the place
    radius: int  # reaches the nearest entry of most parts

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        order = np.argsort(entries.T, axis=1, kind="stable")
        masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=1)
        before = np.concatenate([np.zeros((len(masks), 1), np.uint64), masks], axis=1)
        spread = entries.max(axis=0) - entries.min(axis=0)
        return cls(entries, np.take_along_axis(entries.T, order, axis=1), before, int(spread.max()) // 6 + 1)

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part the mask of the entries that differ by ``radius`` at most in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for of_part, ordered, before in zip(parts.T, self.ordered, self.before):
            low = np.searchsorted(ordered, of_part - radius, "left")
            high = np.searchsorted(ordered, of_part + radius, "right")
            masks &= before[high] ^ before[low]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry and the squared distance to it."""
        best, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        open_, radius = np.arange(len(parts)), np.full(len(parts), self.radius)
        while len(open_):
            rows, left = open_, self.within(parts[open_], radius)
            distance[open_] = np.iinfo(np.int64).max
            while len(rows := rows[left > 0]):
                left = left[left > 0]
                lowest = left & (~left + np.uint64(1))
                entry = np.log2(lowest.astype(np.float64)).astype(np.int64)
                far = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
                closer = far < distance[rows]
                best[rows[closer]], distance[rows[closer]] = entry[closer], far[closer]
                left = left ^ lowest
            beyond = distance[open_] > radius ** 2
            open_, radius = open_[beyond], radius[beyond]
            # An entry was found further away than the radius, so a box of that distance holds the nearest.
            found = distance[open_] < np.iinfo(np.int64).max
            radius = np.where(found, np.ceil(np.sqrt(np.where(found, distance[open_], 0))).astype(np.int64) + 1, 4 * radius)
        return best, distance


def whole_vectors(vectors: DataFrame, n_parts: int, scale: int = 256) -> DataFrame:
    """id, vector and label of the vectors that can be compressed, with whole components. Stored once."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce((F.size("vector") > 0) & (F.size("vector") % n_parts == 0) & finite, F.lit(False)))
    limit = float(LARGEST) / scale
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(limit)), F.lit(-limit)) * scale).cast("int"))
    stored = staged(kept.select(F.col("id").cast("long"), whole.alias("vector"), "label"), "whole-vectors")
    first = stored.orderBy("id", "vector").select(F.size("vector")).first()
    return stored.where(F.size("vector") == first[0]) if first else stored


def components(batch: pa.RecordBatch, n_parts: int) -> np.ndarray:
    """vector, part position, dimension."""
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, n_parts, -1)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: tasks add up their parts, the driver sees a row for each entry."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), np.int64)  # the last column counts
        ready = [Codebook.of(book) for book in books]
        for batch in small_batches(batches, 4096):
            parts = components(batch, n_parts)
            for at, book in enumerate(ready):
                entry, _ = book.nearest(parts[:, at])
                np.add.at(sums, at * n_entries + entry, np.column_stack([parts[:, at], np.ones_like(entry)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.FixedSizeListArray.from_arrays(
            pa.array(sums[used].ravel()), width + 1).cast(pa.list_(pa.int64()))], ["entry", "sums"])

    added = (vectors.select("vector").mapInArrow(run, "entry long, sums array<long>").groupBy("entry")
             .agg(*[F.sum(F.col("sums")[k]).alias(f"_{k}") for k in range(width + 1)]).collect())
    after = books.copy().reshape(-1, width)
    for entry, *sums, count in added:
        after[entry] = [total // count for total in sums]
    return after.reshape(books.shape)


def fit(vectors: DataFrame, n_parts: int, rounds: int = 2) -> np.ndarray:
    """Codebooks by part position, entry and dimension."""
    first = vectors.orderBy("id", "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return np.zeros((n_parts, 1, 1), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), n_parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """id, label, code (two hex digits for each part) and error, the sum of squared distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [Codebook.of(book) for book in books]
        for batch in small_batches(batches, 4096):
            parts = components(batch, len(books))
            entries, distances = zip(*(book.nearest(parts[:, at]) for at, book in enumerate(ready)))
            codes = np.stack(entries, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes]),
                                              pa.array(np.sum(distances, axis=0))], ["id", "label", "code", "error"])

    return vectors.mapInArrow(run, f"id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long")


def decode(codes: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """id and the vector that a code stands for, in the middle of each component's step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.array([list(bytes.fromhex(code)) for code in batch.column("code").to_pylist()]).reshape(-1, len(books))
            vectors = (books[np.arange(len(books)), entries].reshape(len(entries), -1) + 0.5) / scale
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(vectors), pa.list_(pa.float64()))], ["id", "vector"])

    return codes.select("id", "code").mapInArrow(run, "id long, vector array<double>")
