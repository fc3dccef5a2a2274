"""Vector codes, token alignment and toxicity against plain restatements on small rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import queries, token_alignment, toxicity, vector_codes

FILES = os.environ.get("TOKENIZER_DIR")


def plain_codes(vectors, n_parts):
    """Product quantisation by comparing every part with every entry."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in vectors
            if v and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept)
    data = np.array([kept[i] for i in ids]).reshape(len(ids), n_parts, -1)
    books = [data[:64, p].copy() for p in range(n_parts)]

    def nearest(p):
        far = ((data[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(2):
        for p in range(n_parts):
            entry, _ = nearest(p)
            for e in set(entry.tolist()):
                own = data[entry == e, p]
                books[p][e] = own.sum(axis=0) // len(own)
    found = [nearest(p) for p in range(n_parts)]
    codes = {i: "".join(f"{found[p][0][row]:02x}" for p in range(n_parts)) for row, i in enumerate(ids)}
    errors = {i: int(sum(found[p][1][row] for p in range(n_parts))) for row, i in enumerate(ids)}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return codes, errors, digest


def test_codes_equal_those_of_full_comparison(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 32)], int(rng.integers(3)) if i % 5 else None) for i in range(-40, 160)]
    rows += [(500 + i, rows[7][1], 1) for i in range(30)]  # equal vectors
    rows += [(900, None, 1), (901, [], 1), (902, [0.1, None] * 16, 1), (903, [0.1, math.nan] * 16, 1), (904, [math.inf] * 32, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, digest = plain_codes(rows, 16)
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: r.code for r in found} == codes and len(found) == len(codes)
    assert {r.vec_id: r.error for r in found} == errors
    assert {r.codebooks_sha256 for r in found} == {digest}
    label = {i: name for i, _, name in rows}
    total = Counter()
    for i, error in errors.items():
        total[label[i]] += error
    assert all(r.label_error == total[label[r.vec_id]] for r in found)


def test_codes_of_an_empty_table_and_decoding(spark):
    def compress(rows):
        vectors = vector_codes.whole_vectors(spark.createDataFrame(rows, "id long, vector array<double>, label string, other int"), 2)
        books = vector_codes.fit(vectors, 2)
        return vector_codes.encode(vectors, books), books

    assert compress([])[0].collect() == []
    codes, books = compress([(i, [i / 4, -i / 4, 0.5, 1e30 if i == 3 else 0.0], "x", 1) for i in range(5)])
    back = {r.id: r.vector for r in vector_codes.decode(codes, books).collect()}
    assert all(abs(a - b) <= 1 / 256 for i in (0, 1, 2, 4) for a, b in zip(back[i], [i / 4, -i / 4, 0.5, 0.0]))


@pytest.mark.parametrize("dimensions, spread", [(1, 3), (4, 30), (5, 100_000)])
def test_nearest_entries_with_ties_and_far_parts(dimensions, spread):
    rng = np.random.default_rng(1)
    entries = rng.integers(-spread, spread, (64, dimensions))
    parts = rng.integers(-9 * spread, 9 * spread, (3000, dimensions))
    far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    entry, distance = vector_codes.Codebook.of(entries).nearest(parts)
    assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def plain_alignment(texts):
    """Every pair of tokens compared."""
    a, b = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FILES}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printing} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printing)}
    rows = {}
    for i, text in texts:
        if not text:
            rows[i] = ([], [], [], [])
            continue
        of_a, of_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        a_bytes = [bytes(byte_of[c] for c in token) for token in of_a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(of_b, map(b.id_to_piece, of_b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows[i] = ([], [], [], [])
            continue
        spans = [[(sum(map(len, side[:k])), sum(map(len, side[:k + 1]))) for k in range(len(side))] for side in (a_bytes, b_bytes)]
        links = [(of_a.ids[x], of_b[y]) for x, (s, e) in enumerate(spans[0]) for y, (t, f) in enumerate(spans[1]) if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append(tuple(",".join(str(t) for t, (s, e) in zip(ids, span) if start <= s and e <= cut)
                                for ids, span in ((of_a.ids, spans[0]), (of_b, spans[1]))))
            start = cut
        rows[i] = (of_a.ids, of_b, links, groups)
    count = Counter(link for *_, links, _ in rows.values() for link in links)
    best = {b_id: max(n for (_, other), n in count.items() if other == b_id) for _, b_id in count}
    return {i: (len(x), len(y), len(groups), len(links), sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links),
                hashlib.sha256(";".join("|".join(group) for group in groups).encode()).hexdigest() if groups else "")
            for i, (x, y, links, groups) in rows.items()}


def odd_texts():
    rng = random.Random(4)
    texts = ["", None, " ", "  two  spaces ", "<|endoftext|> and <s>", "don't", "naïve café ½", "中文 字符", "😀😀 ok", "a\x00b", "x" * 5000, "\n\n\ttab",
             "the cat " * 700, "▁ low line"]
    texts += ["".join(rng.choice("ab the1 \n　\x85½é_'s\t😀.") for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return list(enumerate(texts))


def test_alignment_equals_comparison_of_all_pairs(spark, tmp_path):
    texts = odd_texts()
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = plain_alignment(texts)
    found = queries.aligned_tokens(spark, str(tmp_path), FILES)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    vocabularies = token_alignment.Vocabularies(found, f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model")
    tokens = token_alignment.tokenized(spark.read.parquet(f"{tmp_path}/documents.parquet"), vocabularies)
    # The table of pairs dealt out to several passes gives the same rows.
    counts = token_alignment.pair_counts(tokens, vocabularies)
    assert {r[0]: tuple(r[1:]) for r in token_alignment.summaries(tokens, counts, vocabularies, max_pairs=60).collect()} == expected
    sizes = {r.doc_id: r for r in token_alignment.groups(tokens, vocabularies).collect()}
    assert all(len(r.a_sizes) == len(r.b_sizes) == expected[i][2] and sum(r.a_sizes) == len(r.a) and sum(r.b_sizes) == len(r.b)
               for i, r in sizes.items())


def test_alignment_keeps_rows_without_or_with_equal_ids(spark, tmp_path):
    spark.createDataFrame([(None, "one"), (1, "two"), (1, "two"), (1, "three or four")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path), FILES).collect()
    assert len(found) == 4 and sum(r.doc_id is None for r in found) == 1 and len({r.groups_sha256 for r in found}) == 3


def invented_documents(n=240):
    """Sentences made up for the test; in every third document one holds an invented insult."""
    rng = random.Random(8)
    plain = ["table", "garden", "window", "reading", "summer", "water", "letter", "morning", "singer", "little", "stone", "under"]
    rows = []
    for i in range(n):
        sentences = [[rng.choice(plain) for _ in range(8)] for _ in range(4)]
        if i % 3 == 0:
            sentences[rng.randrange(4)][3] = rng.choice(["blorgface", "snarkwit"])
        rows.append((i, ". ".join(map(" ".join, sentences)) + ".", int(i % 3 == 0)))
    return rows


def test_insults_are_found_with_characters_put_in(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 180] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == toxic for i, _, toxic in rows if i >= 180)
    odd = ["you blorg-face you", "a blorgfface here", "BLORGFACE!", "s n a r k w i t", "snark*wit", "b.l.o.r.g.f.a.c.e",
           None, "", "the forge and the face", "snow white", "summer " * 50_000]
    scores = toxicity.score(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model)
    assert [r.score >= 0.5 for r in sorted(scores.collect())] == [True] * 6 + [False] * 5


def test_similarity_is_the_normalised_subsequence_kernel():
    words = ["idle", "i-d-l-e", "ideal", "aaaaaa", "lead", "élan", "dealer"]

    def subsequences(word):
        word, found = "".join(filter(str.isalpha, word)), Counter()
        for i in range(len(word)):
            for k in range(i + 2, min(len(word), i + toxicity.SPAN)):
                for j in range(i + 1, k):
                    found[word[i] + word[j] + word[k]] += toxicity.DECAY ** (k - i + 1)
        return found

    def cosine(x, y):
        x, y = subsequences(x), subsequences(y)
        return sum(x[t] * y[t] for t in x) / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))

    near, rows = toxicity.Landmarks(words[:4]).similarities(words)
    values = np.zeros((len(words), 4))
    values[near] = rows
    for i, word in enumerate(words):
        for k, landmark in enumerate(words[:4]):
            expected = cosine(word, landmark)
            assert values[i, k] == pytest.approx(expected if expected >= toxicity.SIMILAR else 0, abs=1e-5)


def test_toxicity_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert model is None and [r.score for r in toxicity.score(docs, model).collect()] == [0.0, 0.0]
