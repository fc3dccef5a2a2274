"""Alignment of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE vocabulary (a ``tokenizer.json``), B a sentencepiece model.
A reads the text behind one space and B adds that space itself, so both cover the same bytes.
Two tokens are linked where their bytes overlap, and the text is cut wherever tokens of both
end. Between cuts lie groups, the smallest runs of tokens that stand for the same bytes.

All documents of a batch are merged in lockstep: one state vector holds a pointer into A and
one into B for each lane, and a step emits a link per lane and the cuts, and moves the
pointers whose token ends first. Finished lanes drop out. A document is one lane, a long one
several, so the longest document does not set the number of steps.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte
by byte (sentencepiece may normalise). Special tokens in a text are ordinary text. Rows are
treated one by one, so missing and repeated ids do no harm.
"""

from __future__ import annotations

import gc
import hashlib
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.byte_bpe import PATTERN
from ledgerline.llm.text import sized_batches, staged

LANE = 256  # tokens of A in a lane at most
#: Pairs of ids (17 bytes each) that a task looks up at once; more take several passes.
MAX_PAIRS = 4_000_000
#: Links that a task collects before it hands on their counts.
MAX_LINKS = 1_000_000
TOKENS = "doc_id long, a array<int>, b array<int>"


def by_id(tokens: dict[int, bytes]) -> np.ndarray:
    table = np.full(max(tokens) + 1, b"", object)
    for at, token in tokens.items():
        table[at] = token
    return table


class ByteTokenizer:
    """A byte-level BPE vocabulary. Its ids are in the order of its merges."""

    #: The time of the faster library grows with the square of a match's length.
    LONG_MATCH = regex.compile(r"\S{2000}|\s{2000}")

    def __init__(self, content: bytes):
        self.content = content
        parsed = json.loads(content)
        special = {token["content"] for token in parsed["added_tokens"]}
        # Bytes that print stand for themselves, the others for the characters from 256 on.
        printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printing]
        byte_of = {chr(byte): byte for byte in printing} | {chr(256 + k): byte for k, byte in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = by_id({rank: token for token, rank in ranks.items()})

    @cached_property
    def thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self.LONG_MATCH.search(text):
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = {at: self.model.id_to_piece(at) for at in range(self.model.get_piece_size())}
        self.bytes = by_id({at: bytes([int(piece[3:5], 16)]) if self.model.is_byte(at)
                            else piece.replace("▁", " ").encode() for at, piece in pieces.items()})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int32)


@lru_cache(1)
def tokenizers(a: bytes, b: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(a), PieceTokenizer(b)


class Vocabularies:
    """The files of both tokenizers and the bytes of each token, sent to the tasks once.

    A Python worker loads the tokenizers once and drops them when it goes on to align tokens,
    which takes the lengths alone.
    """

    def __init__(self, docs: DataFrame, a_path: str, b_path: str):
        contents = []
        for path in (a_path, b_path):
            with open(path, "rb") as file:
                contents.append(file.read())
        context = docs.sparkSession.sparkContext
        self.contents = context.broadcast(tuple(contents))
        self.sizes = context.broadcast([np.array([len(token) for token in tokenizer.bytes]) for tokenizer in tokenizers(*contents)])
        tokenizers.cache_clear()

    def load(self) -> tuple[ByteTokenizer, PieceTokenizer]:
        return tokenizers(*self.contents.value)

    def lengths(self) -> list[np.ndarray]:
        tokenizers.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        return self.sizes.value


def tokenized(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """doc_id and the ids of A and B, both empty where a text has no tokens."""
    def ids(text: str | None, a: ByteTokenizer, b: PieceTokenizer) -> tuple[np.ndarray, np.ndarray]:
        none = np.empty(0, np.int32)
        if not text:
            return none, none
        content, of_a, of_b = (" " + text).encode(), a.encode(" " + text), b.encode(text)
        same = b"".join(a.bytes[of_a]) == content == b"".join(b.bytes[of_b])
        return (of_a, of_b) if same else (none, none)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies.load()
        for batch in sized_batches(batches, lambda rows: pc.binary_length(rows.column("text")), 1 << 20):
            pairs = [ids(text, a, b) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(lists, zip(*pairs))], ["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, TOKENS)


def lists(rows: tuple[np.ndarray, ...]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


class Alignment(NamedTuple):
    """A batch of documents. Tokens are numbered through the batch, the links of a document stay together."""

    a: np.ndarray  # ids
    b: np.ndarray
    a_starts: np.ndarray  # each document's first token, and the number of tokens
    b_starts: np.ndarray
    links: np.ndarray  # linked tokens, one row for A and one for B
    cuts: np.ndarray  # the last tokens of each group, one row for A and one for B


def align(batch: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Merge the tokens of all rows of a batch in lockstep."""
    (a, a_starts), (b, b_starts) = (flat(batch.column(name)) for name in "ab")
    # Both tokenizers cover the same bytes of every document, so one count of bytes serves the batch.
    a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    starts = np.unique(np.concatenate([np.arange(0, len(a), LANE), a_starts[a_starts < len(a)]]))
    stops = np.append(starts[1:], len(a))[:len(starts)]
    i, j = starts, np.searchsorted(b_ends, a_ends[starts] - a_lengths[a[starts]], "right")
    links, cuts = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    while len(i):
        here = np.stack([i, j])
        a_end, b_end = a_ends[i], b_ends[j]
        links.append(here)
        cuts.append(here[:, a_end == b_end])
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        going = i < stops
        if not going.all():
            i, j, stops = i[going], j[going], stops[going]
    return Alignment(a, b, a_starts, b_starts, np.concatenate(links, axis=1), np.sort(np.concatenate(cuts, axis=1)))


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list starts."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.cumsum([0, *lengths])


def alignments(batches: Iterator[pa.RecordBatch], vocabularies: Vocabularies) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Batches of ``tokenized`` rows, each with its alignment."""
    lengths = vocabularies.lengths()
    for batch in sized_batches(batches, lambda rows: pc.list_value_length(rows.column("a")), 1 << 17):
        yield batch, align(batch, *lengths)


def groups(tokens: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """doc_id, the ids of A and B, and how many ids of each every group of the text has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in alignments(batches, vocabularies):
            sizes = np.diff(found.cuts, axis=1, prepend=-1).astype(np.int32)
            ends = pa.array(np.searchsorted(found.cuts[0], found.a_starts).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.ListArray.from_arrays(ends, pa.array(row)) for row in sizes)],
                ["doc_id", "a", "b", "a_sizes", "b_sizes"])

    return tokens.mapInArrow(run, f"{TOKENS}, a_sizes array<int>, b_sizes array<int>")


def pair_counts(tokens: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How many links of all texts join each pair of ids: a, b, n, and whether no other A id is
    linked more often with this B id (``best``)."""
    def counted(links: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(links), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                                           pa.array(n)], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for _, found in alignments(batches, vocabularies):
            waiting.append(linked_ids(found))
            if sum(map(len, waiting)) > MAX_LINKS:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    counts = staged(tokens.mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "id-pairs")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # one row for each id of B at most
    return counts.join(F.broadcast(highest), "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def linked_ids(found: Alignment) -> np.ndarray:
    """Both ids of every link as one number."""
    i, j = found.links
    return found.a[i].astype(np.int64) << 32 | found.b[j]


def per_document(values: np.ndarray, documents: np.ndarray, n: int) -> pa.Array:
    """The sum of whole numbers for each of ``n`` documents."""
    sums = np.zeros(n, np.int64)
    np.add.at(sums, documents, values)
    return pa.array(sums)


def group_texts(found: Alignment) -> list[bytes]:
    """For each document ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in every group."""
    ids = np.concatenate([found.a, found.b])
    group = np.concatenate([np.searchsorted(cut, np.arange(len(side))) for cut, side in zip(found.cuts, (found.a, found.b))])
    of_b = np.repeat([False, True], [len(found.a), len(found.b)])
    marks = np.full(len(ids), 0)  # what follows an id: , within a group, | after its last of A, ; after its last of B
    marks[found.cuts[0]], marks[len(found.a) + found.cuts[1]] = 1, 2
    order = np.argsort(2 * group + of_b, kind="stable")
    words = written(int(ids.max(initial=0)) + 1)[marks[order], ids[order]]
    starts = found.a_starts + found.b_starts
    return [b"".join(words[start:end])[:-1] for start, end in zip(starts, starts[1:])]


@lru_cache(4)
def written(n: int) -> np.ndarray:
    """The numbers below n in decimal, followed by each of the three marks."""
    table = np.empty((3, n), object)
    for row, mark in zip(table, (b",", b"|", b";")):
        row[:] = [b"%d%s" % (number, mark) for number in range(n)]
    return table


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def summaries(tokens: DataFrame, counts: DataFrame, vocabularies: Vocabularies, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """For each row of ``tokens`` the number of ids, groups and links, the links whose pair is the
    ``best`` of its B id (n_best), the sum of all links' counts, and a digest of the groups.

    The table of counts goes to the tasks. It has a row per pair of ids in use. Beyond
    ``max_pairs`` it is dealt out by the pair, and every share takes a pass over the tokens.
    """
    shares = -(-counts.count() // max_pairs) or 1
    numbered = staged(tokens.withColumn("row", F.monotonically_increasing_id()), "numbered-tokens") if shares > 1 else tokens
    context = tokens.sparkSession.sparkContext

    def one(share: int) -> DataFrame:
        table = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(shares)) == share).toArrow()
        pairs = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
        order = np.argsort(pairs)
        shared = context.broadcast((pairs[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n, best = shared.value
            for batch, found in alignments(batches, vocabularies):
                ids, which = np.unique(linked_ids(found), return_inverse=True)
                at = np.searchsorted(pairs, ids).clip(max=max(len(pairs) - 1, 0))
                known = pairs[at] == ids if len(pairs) else np.zeros(len(ids), bool)
                number = np.searchsorted(found.a_starts, found.links[0], "right") - 1
                rows = batch.num_rows
                texts = group_texts(found)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(name) for name in keys),
                    pa.array(np.diff(found.a_starts)), pa.array(np.diff(found.b_starts)),
                    pa.array(np.diff(np.searchsorted(found.cuts[0], found.a_starts))),
                    pa.array(np.bincount(number, minlength=rows)),
                    *(per_document(np.where(known, value[at], 0)[which] if len(pairs) else np.zeros(len(which), int), number, rows)
                      for value in (best, n)),
                    pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in texts])],
                    [*keys, *(field.split()[0] for field in SUMMARY.split(", "))])

        keys = ["row", "doc_id"] if shares > 1 else ["doc_id"]
        return numbered.mapInArrow(run, ", ".join([*(f"{key} long" for key in keys), SUMMARY]))

    if shares == 1:
        return one(0)
    parts = one(0)
    for share in range(1, shares):
        parts = parts.unionByName(one(share))
    same = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return parts.groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).select(
        "doc_id", *(field.split()[0] for field in SUMMARY.split(", ")))
