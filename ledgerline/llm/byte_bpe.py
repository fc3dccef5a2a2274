"""Byte-level BPE encoding with a transducer, and streaming decoding.

The byte pair encoding of a text's beginning has one last token at every byte position, and
whether a token may follow another depends on these two alone: it may if encoding their
joined bytes gives the two back. The transducer reads bytes, writes the last token at each,
and keeps a head for every position from which some vocabulary entry could still reach beyond
the bytes read. Walking back from token to token gives the encoding.

The different matches of many texts are read side by side (:class:`SideBySide`). Long matches
are read one by one (:class:`Transducer`): after ``LOOKAHEAD`` bytes, or when the match ends,
the tokens on which the ways back from all heads agree are final and are emitted. Here states
and transitions are made the first time they are met; a state is its heads alone, so matches
with different beginnings share their states.

A text is first cut by the vocabulary's split pattern and each match is encoded by itself;
a match that is a vocabulary entry is that one token. Null texts have no tokens, and
decoding null ids gives an empty text. Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import sized_batches, small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(PATTERN).findall


def load_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


BYTES = [bytes((byte,)) for byte in range(256)]


class Transducer:
    """Reads the bytes of one match of the split pattern and emits token ids."""

    LOOKAHEAD = 1024
    MAX_TRANSITIONS = 300_000  # then the tables start anew; they fill again with what is in use

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        self.halves: dict[int, tuple[bytes, bytes] | None] = {}
        self.may_follow = lru_cache(1 << 16)(self._may_follow)
        self._restart()

    def _restart(self) -> None:
        start = ((b"", None),)  # a head: the bytes read of a next token, and the token before them
        self.numbers, self.states = {start: 0}, [start]
        self.steps: dict[int, tuple[int, int]] = {}  # by 256 * state + byte: the next state and the last token so far

    def _halves(self, token: int) -> tuple[bytes, bytes] | None:
        """The two parts whose merge made a token; none for a single byte."""
        if token not in self.halves:
            parts = merged(self.tokens[token], self.ranks, 2)
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' joined bytes is these two tokens.

        Undoes their merges from the last to the first. Before each of them the parts that
        meet in the middle must not have had an earlier merge of their own; of equal ranks
        the one further left comes first.
        """
        undone = (len(self.ranks), 0)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and (across, 1) < undone:
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (not of_right or left > right):
                undone, left = (left, 0), self.ranks[of_left[1]]
            elif of_right:
                undone, right = (right, 2), self.ranks[of_right[0]]
            else:
                return True

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        heads, ended = [], None
        for read, last in self.states[state]:
            longer = read + BYTES[byte]
            token = self.ranks.get(longer)
            if ended is None and token is not None and (last is None or self.may_follow(last, token)):
                ended = token
            if longer in self.prefixes:
                heads.append((longer, last))
        if ended is None:
            raise ValueError("the vocabulary lacks a byte")
        after = (*heads, (b"", ended))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        step = self.steps[256 * state + byte] = number, ended
        return step

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.steps) > self.MAX_TRANSITIONS:
            self._restart()
        out, last, state, steps = [], [], 0, self.steps
        for at in range(0, len(piece), self.LOOKAHEAD):
            for byte in piece[at:at + self.LOOKAHEAD]:
                state, token = steps.get(256 * state + byte) or self._step(state, byte)
                last.append(token)
            if at + self.LOOKAHEAD < len(piece):
                ways = [{end for end, _ in self._back(last, len(last) - len(read))} for read, _ in self.states[state]]
                final = max(set.intersection(*ways), default=0)
                out += [token for _, token in self._back(last, final)][::-1]
                del last[:final]
        return out + [token for _, token in self._back(last, len(last))][::-1]

    def _back(self, last: list[int], end: int) -> Iterator[tuple[int, int]]:
        """The tokens that end at ``end``, before it and so on, with the places where they end."""
        while end:
            token = last[end - 1]
            yield end, token
            end -= len(self.tokens[token])


def merged(piece: bytes, ranks: dict[bytes, int], parts_left: int = 1) -> list[bytes]:
    """The definition: join the neighbours of lowest rank (the first of equals) until none can be."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > parts_left:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if parts[at] + parts[at + 1] not in ranks:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class SideBySide:
    """Runs the transducer over many different matches at once, byte by byte.

    The rows of its tables are the nodes of the tree of all vocabulary entries, and the merges.
    All matches read their next byte together, so a byte costs a few array operations for all
    of them. Built once and sent to every task.
    """

    LONGEST = 256  # bytes; the few longer matches are read one by one

    def __init__(self, content: bytes):
        self.content = content
        ranks = parse_ranks(content)
        self.size = max(ranks.values()) + 1
        # In this order a node's place is also that of the edge to it.
        nodes = sorted({token[:k] for token in ranks for k in range(1, len(token) + 1)}, key=lambda node: (len(node), node))
        numbers = {node: i for i, node in enumerate([b"", *nodes])}
        edges = [256 * numbers[node[:-1]] + node[-1] for node in nodes]
        self.edges = np.array([*edges, 2 ** 31 - 1], np.int32)
        self.token = np.array([-1, *(ranks.get(node, -1) for node in nodes)], np.int32)
        self.goes_on = np.zeros(len(numbers), bool)
        self.goes_on[self.edges[:-1] // 256] = True
        self.length = np.zeros(self.size, np.int32)
        self.halves = np.full((2, self.size), -1, np.int32)
        joined = []
        for token, rank in ranks.items():
            self.length[rank] = len(token)
            if len(parts := merged(token, ranks, 2)) == 2:
                self.halves[:, rank] = ranks[parts[0]], ranks[parts[1]]
            joined += [(ranks[token[:k]] * self.size + ranks[token[k:]], rank) for k in range(1, len(token))
                       if token[:k] in ranks and token[k:] in ranks]
        self.made = np.where(self.halves[0] >= 0, np.arange(self.size, dtype=np.int32), np.int32(-1))
        self.pairs, self.across = np.array(sorted(joined) + [(2 ** 63 - 1, 0)], np.int64).T.copy()

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`Transducer._may_follow` for arrays of tokens."""
        may, at = np.ones(len(left), bool), np.arange(len(left))
        undone = np.full(len(left), 4 * self.size, np.int64)
        while len(at):
            pair = left.astype(np.int64) * self.size + right
            found = np.searchsorted(self.pairs, pair)
            joins = (self.pairs[found] == pair) & (4 * self.across[found] + 1 < undone)
            may[at[joins]] = False
            rest = np.flatnonzero(~joins & (np.maximum(self.made[left], self.made[right]) >= 0))
            at, left, right = at[rest], left[rest], right[rest]
            of_left = self.made[left] > self.made[right]
            undone = np.where(of_left, 4 * left, 4 * right + 2)
            left, right = np.where(of_left, self.halves[1][left], left), np.where(of_left, right, self.halves[0][right])
        return may

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """The token ids of each match. The longest must come first."""
        sizes = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8)
        first = np.cumsum(sizes) - sizes
        place = first + np.arange(len(sizes))  # of a match in ``last``, which has one more place for each
        last = np.full(len(data) + len(sizes), -1, np.int32)
        row, node, begin = (np.empty(0, np.int64) for _ in range(3))  # the heads
        for read in range(sizes.max(initial=0)):
            longer = np.searchsorted(-sizes, -read)  # so many matches have another byte
            stay = row < longer
            row = np.concatenate([row[stay], np.arange(longer)])
            node = np.concatenate([node[stay], np.zeros(longer, np.int64)])
            begin = np.concatenate([begin[stay], place[:longer] + read])
            edge = (256 * node + data[first[row] + read]).astype(np.int32)
            found = np.searchsorted(self.edges, edge)
            alive = np.flatnonzero(self.edges[found] == edge)
            row, node, begin = row[alive], found[alive] + 1, begin[alive]
            token = self.token[node]
            ends = np.flatnonzero(token >= 0)
            before, token = last[begin[ends]], token[ends]
            may = before < 0
            inner = np.flatnonzero(~may)
            may[inner] = self.may_follow(before[inner], token[inner])
            # The heads stand with the longest first, which is to be written last.
            last[(place[row[ends[may]]] + read + 1)[::-1]] = token[may][::-1]
            on = np.flatnonzero(self.goes_on[node])
            row, node, begin = row[on], node[on], begin[on]
        if np.count_nonzero(last >= 0) < len(data):
            raise ValueError("the vocabulary lacks a byte")
        final, at = np.zeros(len(last), bool), place + sizes
        while len(at := at[last[at] >= 0]):
            final[at] = True
            at = at - self.length[last[at]]
        ends = np.cumsum(final)[place + sizes]
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(last[final]))

    def encode_texts(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text. Equal matches are encoded once."""
        matches = [pa.array(PIECES(text or ""), pa.string()) for text in texts]
        words = pa.concat_arrays([pa.array([], pa.string()), *matches]).dictionary_encode()
        sizes = pc.binary_length(words.dictionary).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        n_long = np.count_nonzero(sizes > self.LONGEST)
        long = [transducer(self.content).encode(piece.encode()) for piece in words.dictionary.take(order[:n_long]).to_pylist()]
        ids = pa.concat_arrays([pa.array(long, pa.list_(pa.int32())), self.encode(words.dictionary.take(order[n_long:]))])
        where = np.empty(len(order), np.int64)
        where[order] = np.arange(len(order))
        found = ids.take(pa.array(where[words.indices.to_numpy()]))
        ends = np.cumsum([0] + [len(pieces) for pieces in matches])
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends)), found.values)


@lru_cache(2)
def transducer(content: bytes) -> Transducer:
    return Transducer(parse_ranks(content))


def encoder(content: bytes):
    """Text to ids, for single texts."""
    tables = SideBySide(content)
    return lambda text: tables.encode_texts([text]).values.to_numpy()


def stream_decode(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, as soon as it is certain.

    A character may be spread over several tokens: the incremental decoder is a state
    machine that holds back the bytes of an unfinished one. Bytes that are not UTF-8 become
    U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token in ids:
        if text := decoder.decode(tokens[token]):
            yield text
    if text := decoder.decode(b"", final=True):
        yield text


@lru_cache(2)
def vocabulary(content: bytes) -> np.ndarray:
    ranks = parse_ranks(content)
    table = np.full(max(ranks.values()) + 1, b"", object)
    table[list(ranks.values())] = list(ranks)
    return table


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``tokens``, the ids of the whole text."""
    tables = docs.sparkSession.sparkContext.broadcast(SideBySide(load_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, lambda b: pc.binary_length(b.column("text"))):
            lists = tables.value.encode_texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "tokens"])
        transducer.cache_clear()  # a worker lives on after its task, and what it learned takes much memory

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, ranks_path: str, chunk: int = 4096) -> DataFrame:
    """doc_id, tokens and the ``text`` they stand for."""
    content = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(content.value)
        for batch in small_batches(batches):
            texts = []
            for row in batch.column("tokens"):
                ids = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
                chunks = {at: b"".join(table[ids[at:at + chunk]]) for at in range(0, len(ids), chunk)}
                texts.append("".join(stream_decode(chunks, chunks)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, text string")
