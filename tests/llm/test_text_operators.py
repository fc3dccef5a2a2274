"""The text operators against plain Python on small made-up texts."""

import collections
import itertools
import os
import re
import string
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, license_scan, line_dedup, near_duplicates, quality_rules, queries, weak_quality
from tests.llm.conftest import TEXTS

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_rule_measurements(docs):
    def measured(text):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = collections.defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    rows = quality_rules.rule_ledger(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: measured(t) for i, t in enumerate(TEXTS)}


def test_ablations_count_what_a_rule_alone_rejects(docs):
    ledger = quality_rules.rule_ledger(docs)
    bits = [r.failed_rules for r in ledger.collect()]
    for row in quality_rules.ablations(ledger).collect():
        bit, mask = quality_rules.mask_of([row.rule]), quality_rules.mask_of(quality_rules.POLICIES[row.policy])
        assert row.failed == sum(b & bit > 0 for b in bits) and row.only_reason == sum(b & mask == bit for b in bits)


def test_policies_and_ablations_come_from_one_stored_ledger(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    verdicts, costs = queries.quality_policies(spark, str(tmp_path))
    assert verdicts.inputFiles() and set(verdicts.inputFiles()) == set(costs.inputFiles())
    assert not any("documents.parquet" in path for path in verdicts.inputFiles())
    rows = verdicts.collect()
    assert len(rows) == len(TEXTS)
    ledger = quality_rules.rule_ledger(docs)
    assert sorted(costs.collect()) == sorted(quality_rules.ablations(ledger).collect())
    for policy in quality_rules.POLICIES:
        assert {r.doc_id for r in rows if r[policy]} == {r.doc_id for r in ledger.where(quality_rules.passes(policy)).collect()}


@pytest.mark.parametrize("hot_parts", [0, 3, 10**6])  # no, some and all keys take the way of frequent lines
def test_line_deduplication(docs, hot_parts):
    key = lambda line: line.strip(BLANKS).translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    lines = {i: (t or "").split("\n") for i, t in enumerate(TEXTS)}
    holders = collections.defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    want = {(i, n) for i, own in lines.items() for n, line in enumerate(own)
            if len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i < max(holders[key(line)])}
    found = line_dedup.repeated_lines(line_dedup.line_keys(docs), hot_parts=hot_parts).collect()
    assert {(r.doc_id, r.line) for r in found} == want and want
    texts = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(docs).collect()}
    assert all((texts[i] or "") == "\n".join(line for n, line in enumerate(own) if (i, n) not in want) for i, own in lines.items())


def test_lines_of_other_texts_with_the_same_id_stay(spark):
    footer = "a footer that every text repeats"
    rows = [(1, f"{footer}\nfirst", "a", 5), (1, "keep me please, I am found nowhere else\nsecond", "b", 6), (None, footer, "c", 7),
            (2, footer, "d", 8), (3, f"last\n{footer}", "e", 9), (1, f"{footer}\nfirst", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string, keep int").withColumn("n_lines", F.lit("x"))
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == docs.columns
    kept = {1: "first", 2: "", 3: f"last\n{footer}", None: footer}
    assert sorted(found.collect(), key=str) == sorted(
        [Row(doc_id=i, text=text if "please" in text else kept[i], dropped=d, keep=k, n_lines="x") for i, text, d, k in rows], key=str)


def test_near_duplicates_equal_brute_force(spark, docs):
    # A chain of made-up texts, each two words further from the first, and a repeated row.
    words = [f"w{i}" for i in range(60)]
    chain = [" ".join(words[:60 - 2 * k] + [f"x{j}" for j in range(2 * k)]) for k in range(12)]
    rows = [(100 + i, t) for i, t in enumerate(chain)] + [(100, chain[0])]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for i, t in [*enumerate(TEXTS), *rows]:
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(texts, n_words=2).collect()
    assert len(found) == len(TEXTS) + len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    # Made-up texts: repeated rows, two texts under one doc_id, and copies without doc_id.
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (4, c), (None, a), (None, "only here"), (None, "only here"), (5, ""), (5, ""), (6, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.one_of_each_group(texts)
    assert kept.columns == texts.columns
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(
        [(1, a), (2, b), (2, c), (None, "only here"), (5, ""), (6, None)])
    found = collections.Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(texts).collect())
    assert found == collections.Counter([
        (1, 1, True), (1, 1, False), (2, 2, True), (2, 2, True), (3, 2, False), (4, 2, False), (None, 1, False),
        (None, None, True), (None, None, False), (5, 5, True), (5, 5, False), (6, 6, True)])


def test_benchmark_passages_survive_replaced_words(spark):
    item = [f"b{i}" for i in range(25)]
    changed = ["zz" if i % 7 == 3 else w for i, w in enumerate(item)]
    rows = [(1, " ".join(["a"] * 50 + item)), (2, " ".join(changed + ["c"] * 9)), (3, " ".join(item[:6] + ["d"] * 40)), (4, None), (5, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.start for r in decontamination.contaminated(texts, tests).collect()}
    assert found == {(1, 7): 50, (2, 7): 0}
    assert {r.doc_id for r in decontamination.without_benchmark(texts, tests).collect()} == {3, 4, 5}


def test_two_replaced_words_in_a_passage_leave_a_seed():
    n = decontamination.PASSAGE
    for a in range(n):
        for b in range(n):
            assert any(all(mask[p - at] == "0" for p in (a, b) if at <= p < at + len(mask))
                       for mask in decontamination.MASKS for at in range(n - len(mask) + 1))


def test_short_benchmark_items_are_found_with_every_allowed_change(spark):
    # Made-up items of 1 to 13 words; each document has one with some of its words replaced.
    rows, want = [], set()
    for n in range(1, 14):
        item = [f"i{n}w{k}" for k in range(n)]
        allowed = n - -(-n * 80 // 100) if n >= 8 else 0
        for changed in itertools.chain(*(itertools.combinations(range(n), k) for k in range(allowed + 2))):
            text = ["zz" if k in changed else word for k, word in enumerate(item)]
            if len(changed) <= allowed:
                want.add((len(rows), n))
            rows.append((len(rows), " ".join(["before", *text, "after", *text])))
    items = spark.createDataFrame([(n, " ".join(f"I{n}w{k}" for k in range(n))) for n in range(14)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and {r.start for r in found} == {1}


def test_byte_bpe_equals_the_public_encoder_and_round_trips(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.parse_ranks(byte_bpe.load_ranks(RANKS))
    public = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS, chunk=3).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.tokens == public.encode_ordinary(text) and r.text == text
    transducer = byte_bpe.Transducer(ranks)
    for word in ("the" * 2000, "ab" * 1500 + "c", "éa" * 700, "a" * 1025):  # tokens are emitted before the match ends
        assert transducer.encode(word.encode()) == public.encode_ordinary(word)
    to_ids = byte_bpe.encoder(byte_bpe.load_ranks(RANKS))
    for text in ("a   b \n  c", "  x", "it's  we'll", " ", "\n\n d", "aaaaaaa" * 9):
        assert list(to_ids(text)) == public.encode_ordinary(text)


def test_byte_bpe_reads_short_matches_side_by_side(monkeypatch):
    content = byte_bpe.load_ranks(RANKS)
    transducer, tables = byte_bpe.Transducer(byte_bpe.parse_ranks(content)), byte_bpe.SideBySide(content)
    # Made-up words; the last two texts have matches too long to be read side by side.
    texts = ["onthering theonth 12345 ...!?", None, "", "éàß 中文字漢  \n\t x\x00", "onthering " * 3, "ab" * 200, "中" * 90]
    want = [[i for piece in byte_bpe.PIECES(text or "") for i in transducer.encode(piece.encode())] for text in texts]
    assert tables.encode_texts(texts).to_pylist() == want
    monkeypatch.setattr(byte_bpe.Transducer, "encode", lambda *_: pytest.fail("a short match was read by itself"))
    assert tables.encode_texts(texts[:5]).to_pylist() == want[:5]


def test_license_notices(spark):
    rows = [(1, "x " * 5000 + "Licensed under the Apache License, Version 2.0. y"), (2, "released UNDER the\nMIT license"), (3, "a license"), (4, None)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}


def test_license_texts_with_other_names_and_words(spark):
    def full(name):
        return (Path(license_scan.__file__).parent / "licenses" / f"{name}.txt").read_text()

    # The names, years and works are made up for the test.
    header = ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
              "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    texts = {
        "Licensed under the MIT License": {"MIT"},
        "Our book is distributed under the Apache License, Version 2.0": {"Apache-2.0"},
        "MIT License\n\nCopyright (c) 2031 Ann Example\n\n" + full("MIT").replace("AUTHORS", "WRITERS"): {"MIT"},
        "Copyright 2031 Foo\n" + full("BSD-3-Clause").replace("REGENTS", "COPYRIGHT HOLDERS").replace("University", "Foo"): {"BSD-3-Clause"},
        full("BSD-2-Clause"): {"BSD-2-Clause"},
        "story " * 9000 + full("GPL-3.0-only"): {"GPL-3.0-only"},
        header: {"GPL-2.0-or-later"},
        header.replace("General", "Lesser General").replace("version 2", "version 3"): {"LGPL-3.0-or-later"},
        "# SPDX-License-Identifier: ISC\nimport os": {"ISC"},
        "Licensed under CC BY-SA 4.0. " + "word " * 50 + "Licensed under the ISC License.": {"CC-BY-SA-4.0", "ISC"},
        "I read the MIT License yesterday, and the terms of the other one.": set(),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.license_notices(rows).collect()}
    assert found == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).isEmpty() and line_dedup.deduplicate_lines(none).isEmpty()
    assert quality_rules.rule_ledger(none).isEmpty() and weak_quality.classify(none).isEmpty()
    assert byte_bpe.encode(none, RANKS).isEmpty() and license_scan.license_notices(none).isEmpty()


def test_quality_scores_cover_every_text(docs):
    scores = weak_quality.classify(docs).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)


def test_leaks_without_id_go_and_clean_rows_with_the_same_id_stay(spark):
    item = " ".join(f"question{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item, 1), (7, f"before {item} after", 2), (7, "nothing of the kind " * 9, 3), (None, None, 4)],
                                 "doc_id long, text string, leak int")
    left = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.leak for r in left.collect()) == [3, 4]
