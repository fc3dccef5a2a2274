"""Archives, chat transcripts and language labels on small made-up rows."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import chat_format, language_id, warc
from ledgerline.session import run_folder


def test_archives_round_trip_at_any_range_size(spark):
    big = "<p>" + "same " * 400 + "</p>"
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None),
            (6, "http://f\r\nX: y", "é" * 700)]
    path = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    want = {f"<urn:page:{i}>": (hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for i, _, h in rows}
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert warc.read_archives(spark, path, 97).rdd.getNumPartitions() == sum(-(-size // 97) for size in sizes) > 10  # a task each
    for size in (97, 1 << 20):
        found = warc.read_archives(spark, path, size).collect()
        assert len(found) == len(rows) and {r.record_id: (r.payload_digest, r.payload_bytes) for r in found} == want
        assert {(r.record_id, r.refers_to) for r in found if r.record_type == "revisit"} == {("<urn:page:1>", "<urn:page:2>")}


def test_beginnings_of_longer_chats_are_dropped(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"),
            (4, 0, None, None), (5, 0, "user", "hi"), (5, 1, "bot", "no"), (5, 1, "bot", "no"), (None, 0, "user", "x"), (6, None, "user", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r.text for r in chat_format.transcripts(chats).collect()}
    assert whole == {2: "<|user|>\nhi\n<|bot|>\nyes\n", 4: "<|unknown|>\n\n", 5: "<|user|>\nhi\n<|bot|>\nno\n"}
    parts = sorted(map(tuple, chat_format.transcripts(chats, block=1, turns_per_part=1).select("conv_id", "part", "text").collect()))
    assert {i: "".join(t for c, _, t in parts if c == i) for i, _, _ in parts} == whole and len(parts) == 5


def test_a_chat_is_one_row_whatever_its_turn_numbers(spark):
    rows = [(1, turn, "user", f"made-up turn {turn}") for turn in (-3, 999, 1000, 5_000_000)]
    found = chat_format.transcripts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.part, r.n_turns) for r in found] == [(0, 4)]


def test_languages_of_plain_and_switched_texts(spark):
    english, german = "the house and the garden with water".split(), "das haus und der garten mit wasser".split()
    tagger = language_id.fit([("en", english * 5), ("de", german * 5)] * 2, steps=40)
    assert [x[0] for x in tagger.label([" ".join(english), "das haus und der", None, "12 --", ""])] == ["en", "de", "und", "und", "und"]
    switched, score = tagger.label([" ".join(english * 2 + german)])[0]
    assert switched == "en" and score < 0.9
    assert language_id.fit([]).label(["a text"]) == [("und", 0.0)]


def test_a_text_has_the_same_language_beside_longer_ones():
    # A made-up model: both languages are about as likely for the word, and one is left less often.
    known = {"^word$": 0}
    tagger = language_id.Tagger(["de", "en"], known, np.array([[0.2, 0.0], [0.0, 0.0]]), np.array([[0.5, 0.1], [0.1, 1.0]]))
    texts = ["word", "word word", "word 12 word"]
    alone = [tagger.label([text])[0] for text in texts]
    beside = tagger.label([*texts, "word " * 5000])[:3]
    assert alone[0][0] == "de" and [x[0] for x in beside] == [x[0] for x in alone]
    assert [x[1] for x in beside] == pytest.approx([x[1] for x in alone], abs=1e-12)


def test_texts_share_one_pass_and_each_different_word_is_scored_once(monkeypatch):
    tagger = language_id.fit([("en", ["house", "garden"]), ("de", ["haus", "garten"])] * 2, steps=40)
    passes, scored, one_pass, score = [], [], language_id.forward_backward, tagger.score
    monkeypatch.setattr(language_id, "forward_backward", lambda *args: passes.append(1) or one_pass(*args))
    monkeypatch.setattr(tagger, "score", lambda words: scored.extend(words.to_pylist()) or score(words), raising=False)
    found = tagger.label(["house, House. " * k + "(garden)" for k in range(600)] + ["haus"])
    assert [x[0] for x in found] == ["en"] * 600 + ["de"]
    assert len(passes) == 1 and sorted(scored) == ["^garden$", "^haus$", "^house$"]


def test_texts_without_spaces_count_to_their_end(spark):
    english, german = "thehouseandthegardenwithwater", "dashausundderhofmitwasser"
    tagger = language_id.fit([("en", [english * 40]), ("de", [german * 40])] * 2, steps=40)
    assert [x[0] for x in tagger.label([english * 3 + german * 30, german * 3 + english * 30])] == ["de", "en"]
    docs = spark.createDataFrame([(1, "en", "ab " + "x" * 130)], "doc_id long, lang string, text string")
    assert language_id.training_sample(docs) == [("en", ["ab", "x" * 60, "x" * 60, "x" * 10])]


def test_switched_texts_have_a_run_for_each_language(spark):
    english, german = "the house and the garden with water".split(), "das haus und der garten mit wasser".split()
    tagger = language_id.fit([("en", english * 5), ("de", german * 5)] * 2, steps=40)
    texts = [" ".join(english * 2 + german), " ".join(german), None, "12 --"]
    rows = language_id.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tagger).collect()
    assert {r.doc_id: (r.lang_pred, [tuple(run) for run in r.runs]) for r in rows} == {
        0: ("en", [(0, 14, "en"), (14, 7, "de")]), 1: ("de", [(0, 7, "de")]), 2: ("und", []), 3: ("und", [])}


def test_training_reads_whole_texts(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, "en", text), (2, None, "x"), (3, "de", None)], "doc_id long, lang string, text string")
    assert language_id.training_sample(docs) == [("en", text.split())]


def test_every_inner_run_of_letters_counts():
    assert {"abc", "bcd", "cde", "def", "^abcdef$", "^ab", "ef$"} <= set(language_id.features("abcdef"))


def test_features_of_many_words_are_those_of_each():
    words = ["", "a", "ab", "abc", "abcd", "straße", "a^b$c", "日本語の文", "𝒳𝒴𝒵𝒳𝒴", "x" * 60]
    found = [[] for _ in words]
    for numbers, column in language_id.feature_columns(pa.array([f"^{word}$" for word in words], pa.large_string())):
        for number, feature in zip(numbers, column.to_pylist(), strict=True):
            found[number].append(feature)
    assert found == [language_id.features(word) for word in words]
