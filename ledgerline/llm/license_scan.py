"""Licence texts and notices inside documents, by MinHash bands over overlapping windows.

A template of n word pairs is looked for in windows that start every n / 4 pairs and are long
enough that one of them holds a whole copy wherever it stands. Each of the 32 bands is a
single MinHash value: a window that has half of a template's pairs misses all of them with a
probability of about 1 in 10^4, one that has 80 % below 1 in 10^8. A window and a template that
agree in a band are then compared exactly.

A match has ``percent`` of the template's different words (one word may always differ below
100), the word pairs that so many changed words leave, and word for word what the template has
in square brackets. So other names, years and single words do no harm, but another version
does. Where a longer text includes the notice of another licence, only the longer one counts.

Words are lower-cased (A-Z) and stripped of punctuation, so null texts and texts of
punctuation match nothing. Documents with several licences have a row for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.license_texts import standard_templates
from ledgerline.llm.near_duplicates import mixed
from ledgerline.llm.text import small_batches

BANDS = 32
FACTORS = np.random.default_rng(11).integers(0, 2**32, (BANDS, 1), dtype=np.uint32) | np.uint32(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word."""
    tokens = [word for w in (text or "").encode().lower().split() if (word := w.strip(b".,;:!?\"'`()[]{}<>*#/"))]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every pair of neighbouring words."""
    return mixed(mixed(words[:-1]) + words[1:])


def lowest(hashes: np.ndarray) -> np.ndarray:
    """The value of each hash under each of the permutations; a set's MinHash is their minimum."""
    return (hashes >> np.uint64(32)).astype(np.uint32) * FACTORS


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` stand in a row somewhere in ``words``."""
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k:n + k] == word for k, word in enumerate(phrase)]).any())


class Template:
    """A text to look for, with its band values."""

    def __init__(self, name: str, text: str, percent: int):
        self.name = name
        words = word_hashes(text)
        self.words, self.pairs = np.unique(words), np.unique(pair_hashes(words))
        self.phrases = [word_hashes(phrase) for phrase in re.findall(r"\[(.*?)\]", text, re.S)]
        changed = -(-len(self.words) * (100 - percent) // 100)
        self.min_words, self.min_pairs = len(self.words) - changed, max(1, len(self.pairs) - 2 * changed)
        self.step = max(1, len(words) // 4)
        self.cells = -(-(len(words) - 1) // self.step) + 1
        self.bands = lowest(self.pairs).min(axis=1, initial=2**32 - 1)
        self.pair_set = frozenset(self.pairs.tolist())
        self.telling = frozenset(pair for phrase in self.phrases for pair in pair_hashes(phrase).tolist())

    def find(self, words: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First word, end and percentage of pairs contained, for each window with a match."""
        width = self.cells * self.step
        size = self.step * -(-max(4096, 2 * width) // self.step)
        for at in range(0, len(pairs), size):  # bounds the memory for very long texts
            part = pairs[at:at + size + width]
            cells = np.minimum.reduceat(lowest(part), np.arange(0, len(part), self.step), axis=1)
            window = cells.copy()
            for k in range(1, self.cells):
                window[:, :-k] = np.minimum(window[:, :-k], cells[:, k:])
            for start in at + self.step * np.flatnonzero((window == self.bands[:, None]).any(axis=0)):
                shared = int(np.isin(self.pairs, pairs[start:start + width]).sum())
                own = words[start:start + width + 1]
                if (shared >= self.min_pairs and np.isin(self.words, own).sum() >= self.min_words
                        and all(holds(own, phrase) for phrase in self.phrases)):
                    yield int(start), int(start) + width, shared * 100 // len(self.pairs)


class Templates:
    """All templates, and which of them are found inside which others."""

    def __init__(self, texts: dict[str, list[str]], percent: int):
        made = [(Template(name, text, percent), text) for name, own in texts.items() for text in own]
        made = [(template, text) for template, text in made if len(template.pairs)]
        self.templates = [template for template, _ in made]
        self.known = frozenset().union(*(template.pair_set for template in self.templates))
        self.inside: list[set[int]] = [set() for _ in made]
        for k, (template, text) in enumerate(made):
            self.inside[k] = {i for i, *_ in self.matches(text)
                              if self.templates[i].name != template.name and len(self.templates[i].pairs) < len(template.pairs)}

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Template, start, end and percentage of every window with a match.

        Most texts lack the pairs that a match needs, wherever they would stand; these are
        not cut into windows.
        """
        words = word_hashes(text)
        pairs = pair_hashes(words)
        seen = self.known.intersection(pairs.tolist())
        return [(k, *match) for k, template in enumerate(self.templates)
                if len(seen) >= template.min_pairs and template.telling <= seen
                and len(template.pair_set & seen) >= template.min_pairs
                for match in template.find(words, pairs)]

    def find(self, text: str | None) -> Iterator[tuple[str, int, int]]:
        """Licence, first word of the window and percentage contained, for each match that stands for itself."""
        found = self.matches(text)
        for k, start, end, percent in found:
            if not any(k in self.inside[other] and start < other_end and other_start < end
                       for other, other_start, other_end, _ in found):
                yield self.templates[k].name, start, percent


def license_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, percent: int = 90) -> DataFrame:
    """doc_id, license, word (start of the first window that has it) and percent contained.

    Each row of ``docs`` is judged by itself, also if its doc_id is missing or repeated.
    """
    known = Templates(standard_templates() if templates is None else templates, percent)

    def notices(text: str | None) -> Iterator[tuple[str, int, int]]:
        found: dict[str, list[tuple[int, int]]] = {}
        for name, word, share in known.find(text):
            found.setdefault(name, []).append((word, share))
        for name, places in found.items():
            yield name, min(word for word, _ in places), max(share for _, share in places)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for match in notices(text)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["doc_id", "license", "word", "percent"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, license string, word long, percent long")
