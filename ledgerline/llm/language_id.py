"""Word-level language identification with a linear-chain conditional random field.

Each word is scored for each language by its affixes, its character n-grams and itself (the
lexicon); learned transitions say how likely the language changes between neighbouring
words. Forward-backward gives every word's language probabilities with the whole text taken
into account, so a text that switches languages is labelled word by word. The labels are
returned as runs of words of one language; words without letters belong to the run around them.
A document's language is the one with the largest mean of the same probabilities over its words.

A word is a run of at most 60 characters without white space. Longer runs, as in languages
written without spaces, are cut into several words, so the whole text counts.

The model is fitted on a bounded sample: the whole texts of ``DOCS_PER_LANGUAGE`` documents of
each language, from which sequences of one to three languages are put together. Prediction reads
whole texts.

A text that is null or has no letter is ``und`` with score 0 and no runs, as is every text if nothing
could be learned from. Ties go to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import sized_batches, staged, with_ids

DOCS_PER_LANGUAGE = 400
WORD_CHARS = 60
EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_/\\«»¿¡"


def cut(tokens: list[str]) -> list[str]:
    """The same words, with those of more than ``WORD_CHARS`` characters in consecutive pieces."""
    if max(map(len, tokens), default=0) <= WORD_CHARS:
        return tokens
    return [word[at:at + WORD_CHARS] for word in tokens for at in range(0, len(word), WORD_CHARS)]


def features(word: str) -> list[str]:
    """Affixes of 2 and 3 letters, every inner run of 3 letters, and the word."""
    marked = f"^{word}$"
    return [marked, marked[:3], marked[:4], marked[-3:], marked[-4:],
            *[marked[i:i + 3] for i in range(1, len(marked) - 3)]]


def plain(word: str) -> str:
    """A word as the model sees it: lower case, no punctuation around; empty without letters."""
    word = word.strip(EDGES).lower()
    return word if word.isalpha() or any(map(str.isalpha, word)) else ""


def summed(weights: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of the weight rows of each word; ``sizes`` says how many of ``rows`` it has."""
    starts = np.cumsum(sizes) - sizes
    return np.column_stack([np.add.reduceat(weights[:, k][rows], starts) for k in range(weights.shape[1])])


def forward_backward(emissions: np.ndarray, transitions: np.ndarray,
                     sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward messages and scales of sequences, with a row for every step of each.

    The first steps of all sequences come first, then all second steps, and so on, longest sequence
    first. ``sizes`` says how many sequences have each step, so a short one takes no more than its own rows.
    """
    forward, backward, scales = np.empty_like(emissions), np.ones_like(emissions), np.empty((len(emissions), 1))
    ends = np.cumsum(sizes).tolist()
    steps = list(zip([0, *ends], ends))
    before = None
    for start, end in steps:
        state = emissions[start:end] if before is None else (before[:end - start] @ transitions) * emissions[start:end]
        scale = scales[start:end] = state.sum(axis=1, keepdims=True)
        before = forward[start:end] = state / scale
    back = transitions.T
    for (at, _), (start, end) in zip(steps[-2::-1], steps[:0:-1]):
        backward[at:at + end - start] = ((emissions[start:end] * backward[start:end]) @ back) / scales[start:end]
    return forward, backward, scales


def feature_columns(marked: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ``features`` of many words between ^ and $, one place after the other: which words have one there, and theirs."""
    numbers = np.arange(len(marked))
    yield numbers, marked
    for ends in ((0, 3), (0, 4), (-3, None), (-4, None)):
        yield numbers, pc.utf8_slice_codeunits(marked, *ends)
    start = 1
    while len(numbers):
        longer = pc.greater(pc.utf8_length(marked), start + 3)
        marked, numbers = marked.filter(longer), numbers[longer.to_numpy(zero_copy_only=False)]
        yield numbers, pc.utf8_slice_codeunits(marked, start, start + 3)
        start += 1


class Tagger:
    """A fitted model: a weight row for every known feature, a last one of zeros, and the transitions."""

    def __init__(self, languages: list[str], known: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.weights, self.transitions = languages, weights, transitions
        self.known, self.rows = pa.array(list(known), pa.large_string()), np.array([*known.values(), len(weights) - 1])

    def score(self, marked: pa.Array) -> np.ndarray:
        """How likely each language is for each word between ^ and $, relative to the likeliest one."""
        numbers, found = zip(*feature_columns(marked))
        places = pc.index_in(pa.chunked_array(found), value_set=self.known).fill_null(len(self.known))
        rows = np.split(self.rows[places.to_numpy()], np.cumsum(list(map(len, numbers)))[:-1])
        sums = np.zeros((len(marked), len(self.languages)))
        for own, column in zip(numbers, rows):
            sums[own] += self.weights[column]
        return np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -50))

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and its mean probability of each text."""
        return [(language, score) for language, score, _ in self.label_words(texts)]

    def label_words(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """Language, mean probability and runs (first word, number of words, language) of each text."""
        found = [("und", 0.0, [])] * len(texts)
        split = [cut((text or "").split()) if self.languages else [] for text in texts]
        # Each different word is cleaned once, and each different clean word is scored once.
        words = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        cleaned = pa.array([f"^{plain(word)}$" for word in words.dictionary.to_numpy(zero_copy_only=False)],
                           pa.large_string()).dictionary_encode()
        rows = cleaned.indices.to_numpy()[words.indices.to_numpy()]
        has_letters = pc.not_equal(cleaned.dictionary, "^$").to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.repeat(np.arange(len(split)), lengths)
        used = np.bincount(numbers, has_letters[rows], len(split)) > 0
        kept, rows, lengths = np.flatnonzero(used), rows[used[numbers]], lengths[used]
        if not len(kept):
            return found
        # The place of every word among the first, second, ... words of all texts, longest text first.
        starts, ranks = np.cumsum(lengths) - lengths, np.empty_like(lengths)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        steps = np.arange(len(rows)) - np.repeat(starts, lengths)
        sizes = np.bincount(steps)
        places = (np.cumsum(sizes) - sizes)[steps] + np.repeat(ranks, lengths)
        emissions = np.empty((len(rows), len(self.languages)))
        emissions[places] = self.score(cleaned.dictionary)[rows]
        forward, backward, _ = forward_backward(emissions, self.transitions, sizes)
        chances = (forward * backward)[places]
        chances /= chances.sum(axis=1, keepdims=True)
        labels = chances.argmax(axis=1)
        lettered = has_letters[rows].astype(float)
        means = np.add.reduceat(chances * lettered[:, None], starts) / np.add.reduceat(lettered, starts)[:, None]
        changed = np.append(True, labels[1:] != labels[:-1])
        changed[starts] = True
        firsts = np.flatnonzero(changed)
        runs = list(zip(steps[firsts].tolist(), np.diff(firsts, append=len(rows)).tolist(), [self.languages[x] for x in labels[firsts]]))
        bounds = np.searchsorted(firsts, [*starts, len(rows)]).tolist()
        for k, best, score, start, end in zip(kept.tolist(), means.argmax(axis=1), means.max(axis=1).tolist(), bounds, bounds[1:]):
            found[k] = self.languages[best], min(1.0, score), runs[start:end]
        return found


def fit(samples: list[tuple[str, list[str]]], steps: int = 300, batch: int = 64, span: int = 20, seed: int = 5) -> Tagger:
    """Fit the field on (language, words) by stochastic gradient ascent of its likelihood."""
    known_words = lru_cache(None)(plain)
    cleaned = [(language, kept) for language, tokens in samples if (kept := [w for w in map(known_words, cut(tokens)) if w])]
    languages = sorted({language for language, _ in cleaned})
    n = len(languages)
    counts = Counter(f for _, tokens in cleaned for word in set(tokens) for f in features(word))
    known = {f: row for row, f in enumerate(f for f, seen in counts.items() if seen > 1)}
    weights, squares = np.zeros((len(known) + 1, n)), np.full((len(known) + 1, n), 1e-8)
    moves, move_squares = np.eye(n) * 2, np.full((n, n), 1e-8)
    by_language = [[tokens for language, tokens in cleaned if language == name] for name in languages]
    rows_of = lru_cache(None)(lambda word: [known[f] for f in features(word) if f in known] or [len(known)])
    rng = np.random.default_rng(seed)
    for _ in range(steps if n > 1 else 0):
        labels = np.empty((3 * span, batch), np.int64)
        rows, sizes = [], []
        sequences = []
        for column in range(batch):
            # One text, or pieces of up to three languages: this is where switches are learned.
            parts = np.repeat(rng.integers(n), 3) if rng.random() < 0.5 else rng.integers(n, size=3)
            sequence = []
            for place, language in enumerate(parts):
                tokens = by_language[language][rng.integers(len(by_language[language]))]
                at = rng.integers(max(1, len(tokens) - span + 1))
                piece = tokens[at:at + span]
                sequence += (piece * span)[:span]
                labels[place * span:(place + 1) * span, column] = language
            sequences.append(sequence)
        for word in chain.from_iterable(zip(*sequences)):
            own = rows_of(word)
            rows += own
            sizes.append(len(own))
        rows, sizes = np.array(rows), np.array(sizes)
        scores = summed(weights, rows, sizes).reshape(3 * span, batch, n)
        emissions = np.exp(np.maximum(scores - scores.max(axis=2, keepdims=True), -50))
        transitions = np.exp(moves)
        forward, backward, scales = (x.reshape(3 * span, batch, -1) for x in forward_backward(
            emissions.reshape(-1, n), transitions, np.full(3 * span, batch)))
        truth = np.eye(n)[labels]
        chances = forward * backward
        error = truth - chances / chances.sum(axis=2, keepdims=True)
        expected = np.einsum("tbi,ij,tbj->ij", forward[:-1] / scales[1:], transitions, emissions[1:] * backward[1:])
        change = np.einsum("tbi,tbj->ij", truth[:-1], truth[1:]) - expected
        spread = np.repeat(error.reshape(-1, n), sizes, axis=0)
        gradient = np.stack([np.bincount(rows, spread[:, k], len(weights)) for k in range(n)], axis=1)
        squares += gradient ** 2
        weights += 0.2 * gradient / np.sqrt(squares)
        move_squares += change ** 2
        moves += 0.2 * change / np.sqrt(move_squares)
    weights[-1] = 0
    return Tagger(languages, known, weights, np.exp(moves - moves.max()) if n else moves)


def training_sample(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> list[tuple[str, list[str]]]:
    """The words of a bounded number of documents per language.

    Texts come to the driver one partition at a time, and equal words are kept once.
    """
    mixed = F.xxhash64("doc_id")
    usable = docs.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "lang", mixed.alias("order"))
    chosen = usable
    # The first of each of 100 parts of a language come first, so no task gets a whole language.
    for part in (F.pmod("order", F.lit(100)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("lang", part).orderBy("order", "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= docs_per_language).drop("place")
    texts = with_ids(docs.select("doc_id", "lang", "text"), staged(chosen.select("doc_id"), "sample"))
    words: dict[str, str] = {}
    sample = [(row.doc_id, row.lang, [words.setdefault(word, word) for word in cut(row.text.split())])
              for row in texts.where("lang is not null and text is not null").toLocalIterator()]
    return [(language, tokens) for _, language, tokens in sorted(sample, key=lambda row: row[:2])]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())]))


def predict(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, lang_pred, score and the runs (start, length, lang) of every document, counted in words from 0."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    # Each word takes a number for every language, so more languages mean shorter batches.
    limit = (1 << 24) // max(4, len(tagger.languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, lambda batch: pc.binary_length(batch.column("text")), limit):
            found = model.value.label_words(batch.column("text").to_pylist())
            runs = [[dict(zip(("start", "length", "lang"), r)) for r in x[2]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array(runs, RUNS)],
                ["doc_id", "lang_pred", "score", "runs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, runs array<struct<start: long, length: long, lang: string>>")
