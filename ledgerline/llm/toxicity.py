"""Toxicity scores by a string kernel that still sees an insult when characters were put into it.

Two words are as similar as the three-letter subsequences they share, each weighted by
``DECAY`` for every letter it spans, so gaps cost a little and not everything. What is no
letter does not count, and words spelled out letter by letter are read as one word. The kernel
of two sentences adds up a power of the similarity over their pairs of words; words that are
not related add nothing.

A support vector machine separates sentences. It sees a sentence by its kernel values with a
few landmark words (the Nyström method). Landmarks are words that documents labelled toxic
use more than others; of relatives the next one adds little, so few are taken. Training takes
a bounded number of labelled documents: of each, the whole text, from which the sentence
closest to the landmarks carries the label. A document's score comes from its most toxic
sentence, turned into a probability by a logistic curve over the training documents.

Null, empty and very long texts are scored like any other: texts without a word similar to a
landmark get the score of an empty sentence. Labels other than 0 and 1 are not used. Without
documents of both labels, or words to tell them apart, every score is 0. Rows are scored one
by one, whatever their ids.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import sized_batches, staged, with_ids

DECAY = 0.8
SPAN = 6  # letters that a subsequence spans at most
POWER = 3
SIMILAR = 0.6  # words less similar than this count as strangers
LANDMARKS = 80
SAMPLE = 4_000  # training documents of each label
DISTINCT = 5  # standard deviations by which more toxic documents hold a landmark
KNOWN_WORDS = 300_000  # words whose weight a task remembers

SPELLED_OUT = re.compile(r"(?<!\S)\w(?:[^\w\n]{1,2}\w){3,}(?!\w)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


def readable(text: str | None) -> str:
    """The text in small letters, with words that were spelled out joined again."""
    return SPELLED_OUT.sub(lambda found: re.sub(r"\s", "-", found[0]), (text or "").lower())


class Landmarks:
    """Words to compare others with."""

    def __init__(self, words: list[str]):
        self.words = words
        letters = sorted({c for word in words for c in word if c.isalpha()})
        # 0: no letter; 1: a letter that no landmark has; then the others.
        self.number = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.int64, 0x110000)
        for k, letter in enumerate(letters):
            self.number[ord(letter)] = k + 2
        self.n = len(letters) + 2
        rows, triples, weights = self._subsequences(words)
        found, columns = np.unique(triples, return_inverse=True)
        self.column = np.full(self.n ** 3, -1, np.int32)
        self.column[found] = np.arange(len(found))
        self.weights = np.zeros((len(found), len(words)), np.float32)
        np.add.at(self.weights, (columns, rows), weights)
        self.weights /= np.maximum(np.sqrt((self.weights ** 2).sum(axis=0)), 1e-9)

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all letters, their numbers, and the word each belongs to."""
        points = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le"), np.uint32)
        word, number = np.cumsum(points == 10), self.number[points]
        kept = number > 0
        return points[kept].astype(np.int64), number[kept], word[kept]

    def _gaps(self, word: np.ndarray) -> Iterator[tuple[np.ndarray, int, int, float]]:
        """Every shape of subsequence: where it starts, the places of its other letters, its weight."""
        for width in range(2, SPAN):
            at = np.flatnonzero(word[width:] == word[:-width])
            for middle in range(1, width):
                yield at, middle, width, DECAY ** (width + 1)

    def _subsequences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, number, word = self._letters(words)
        parts = [(word[at], (number[at] * self.n + number[at + middle]) * self.n + number[at + width], np.full(len(at), weight))
                 for at, middle, width, weight in self._gaps(word)]
        return tuple(np.concatenate(part) for part in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3

    def similarities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which words are similar to a landmark, and how much to each (from ``SIMILAR`` to 1, else 0)."""
        points, number, word = self._letters(words)
        cells = np.zeros(len(words) * self.weights.shape[0], np.float32)
        least = np.zeros(len(words))  # of a word's kernel with itself
        for at, middle, width, weight in self._gaps(word):
            least += np.bincount(word[at], minlength=len(words)) * weight ** 2
            column = self.column[(number[at] * self.n + number[at + middle]) * self.n + number[at + width]]
            hit = column >= 0
            np.add.at(cells, word[at[hit]] * self.weights.shape[0] + column[hit], np.float32(weight))
        products = cells.reshape(len(words), -1) @ self.weights
        near = np.flatnonzero(products.max(axis=1, initial=0) >= SIMILAR * np.sqrt(np.maximum(least, 1e-12)))
        cosines = products[near] / self._lengths([words[k] for k in near])[:, None]
        return near, np.where(cosines >= SIMILAR, cosines, 0)

    def _lengths(self, words: list[str]) -> np.ndarray:
        """The square root of each word's kernel with itself."""
        points, _, word = self._letters(words)
        letters, letter = np.unique(points, return_inverse=True)
        parts = [(((word[at] * len(letters) + letter[at]) * len(letters) + letter[at + middle]) * len(letters) + letter[at + width],
                  np.full(len(at), weight)) for at, middle, width, weight in self._gaps(word)]
        keys, weights = map(np.concatenate, zip(*parts))
        found, which = np.unique(keys, return_inverse=True)
        squares = np.bincount(which, weights, len(found)) ** 2
        return np.sqrt(np.bincount(found // len(letters) ** 3, squares, len(words)) + 1e-12)

    def kernel(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        near, similar = self.similarities(words)
        return near, similar ** POWER


def chosen_landmarks(candidates: list[str], weights: list[float], n: int) -> Landmarks:
    """Of the candidates, those that add most to what the ones before them cover (pivoted Cholesky)."""
    near, rows = Landmarks(candidates).kernel(candidates)
    kernel = np.zeros((len(candidates), len(candidates)))
    kernel[near] = rows
    left, columns, taken = np.ones(len(candidates)), np.zeros((len(candidates), 0)), []
    for _ in range(min(n, len(candidates))):
        gain = left * np.array(weights)
        gain[taken] = 0
        best = int(gain.argmax())
        if left[best] < 0.05:
            break
        column = (kernel[:, best] - columns @ columns[best]) / math.sqrt(left[best])
        columns, left = np.column_stack([columns, column]), np.maximum(left - column ** 2, 0)
        taken.append(best)
    return Landmarks([candidates[k] for k in taken])


class Model(NamedTuple):
    """The log odds of a sentence being toxic: ``offset`` and a sum over its words' kernel values."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float


def distinctive_words(sample: DataFrame, n: int) -> list[tuple[str, float]]:
    """Words that more toxic documents hold than chance explains, with how many deviations more."""
    sizes = sample.groupBy("toxic").count().collect()
    of = {row["toxic"]: row["count"] for row in sizes}
    if len(of) < 2:
        return []
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    seen = sample.select("toxic", word.alias("word")).where(F.length("word").between(4, 40)).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.count("toxic").alias("both"))
    share = F.col("both") / sum(of.values())
    more = F.col("t") / of[1] - (F.col("both") - F.col("t")) / of[0]
    z = more / F.sqrt(share * (1 - share) * (1 / of[1] + 1 / of[0]) + 1e-9)
    return [(row["word"], row["z"]) for row in seen.select("word", z.alias("z")).where(f"z > {DISTINCT}").orderBy(F.desc("z"), "word").limit(n).collect()]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model | None:
    """Learn from the documents in ``labels`` (doc_id, toxic), at most ``sample`` of each label."""
    chosen = [labels.where(F.col("toxic") == kind).select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)]
    chosen = staged(chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic-labels")
    texts = with_ids(docs.select("doc_id", "text").where("text is not null"), chosen)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    texts = staged(texts.join(F.broadcast(chosen), "doc_id").repartition(cores), "toxic-sample")
    candidates = distinctive_words(texts, 8 * landmarks)
    if not candidates:
        return None
    marks = chosen_landmarks(*map(list, zip(*candidates)), landmarks)
    near, rows = marks.kernel(marks.words)
    among = np.zeros((len(marks.words),) * 2)
    among[near] = rows
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.01)) @ vectors.T  # the Nyström map of kernel values
    train = closest_sentences(texts, marks.words, root).toPandas()  # a row for each sampled document
    features, label = np.stack(train["values"]), 2 * train["toxic"].to_numpy() - 1
    weights, offset = separated(features, label)
    slope, shift = calibrated(features @ weights + offset, label)
    return Model(marks.words, slope * (root @ weights), slope * offset + shift)


def separated(features: np.ndarray, label: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by Newton's method: weights and offset."""
    rows = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-9])
    weights, inside = np.zeros(rows.shape[1]), np.zeros(len(rows), bool)
    for _ in range(steps):
        before, inside = inside, label * (rows @ weights) < 1
        if (before == inside).all():
            break
        held = rows[inside]
        weights = np.linalg.solve(held.T @ held / len(rows) + ridge, held.T @ label[inside] / len(rows))
    return weights[:-1], weights[-1]


def calibrated(margins: np.ndarray, label: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into chances.

    Its targets stop short of 0 and 1, so a clean separation still gives a finite slope.
    """
    rows = np.column_stack([margins, np.ones(len(margins))])
    n = {kind: (label == kind).sum() for kind in (-1, 1)}
    target = np.where(label > 0, (n[1] + 1) / (n[1] + 2), 1 / (n[-1] + 2))
    curve = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        spread = rows * (chance * (1 - chance))[:, None]
        curve += np.linalg.solve(spread.T @ rows + 1e-6 * np.eye(2), rows.T @ (target - chance))
    return float(curve[0]), float(curve[1])


def most_toxic(text: str, values: dict[str, float]) -> list[str]:
    """The words with a value in the sentence where these add up to most."""
    return max(([word for word in sentence.split() if word in values] for sentence in SENTENCE_END.split(text)),
               key=lambda words: sum(values[word] for word in words))


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[set[str]]]]:
    """Batches with their readable texts and the words of each."""
    for batch in sized_batches(batches, lambda rows: pc.binary_length(rows.column("text"))):
        texts = [readable(text) for text in batch.column("text").to_pylist()]
        yield batch, texts, [set(text.split()) for text in texts]


def closest_sentences(sample: DataFrame, landmarks: list[str], root: np.ndarray) -> DataFrame:
    """The label of each document and the features of its sentence closest to the landmarks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Landmarks(landmarks)
        for batch, texts, words in texts_of(batches):
            near, rows = kernel_of(marks, set().union(*words))
            values, row_of = dict(zip(near, rows.sum(axis=1))), dict(zip(near, rows))
            found = [sum((row_of[word] for word in most_toxic(text, values)), np.zeros(len(root))) @ root for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(found))], ["toxic", "values"])

    return sample.select("toxic", "text").mapInArrow(run, "toxic int, values array<double>")


def kernel_of(marks: Landmarks, words: set[str], at_once: int = 4096) -> tuple[list[str], np.ndarray]:
    """The words that are similar to a landmark, and their kernel values."""
    ordered, near, rows = list(words), [], [np.zeros((0, len(marks.words)))]
    for at in range(0, len(ordered), at_once):
        piece = ordered[at:at + at_once]
        places, values = marks.kernel(piece)
        near += [piece[k] for k in places]
        rows.append(values)
    return near, np.concatenate(rows)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and ``score``, the probability that the document is toxic."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks, weights, offset = shared.value
        marks, known, values = Landmarks(landmarks), set(), {}
        for batch, texts, words in texts_of(batches):
            if len(known) > KNOWN_WORDS:
                known, values = set(), {}
            new = set().union(*words) - known
            near, rows = kernel_of(marks, new)
            known |= new
            values |= zip(near, (rows @ weights).tolist())
            odds = [offset + (sum(map(values.get, most_toxic(text, values))) if not own.isdisjoint(values) else 0)
                    for text, own in zip(texts, words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
