"""Weak labels, and documents without ids in licence and benchmark scans, on made-up rows."""

import random

from ledgerline.llm import decontamination, license_scan, weak_quality


def test_weak_labels_separate_prose_from_junk(spark):
    rng = random.Random(3)
    stock = ["river", "garden", "window", "morning", "letter", "bridge", "answer", "summer", "market", "story", "light", "paper"]
    stock += [a + b for a in stock for b in ("s", "ly", "er", "ing", "ish", "like")]

    def prose(n):
        return " ".join(" ".join(rng.choices(stock, k=9)).capitalize() + "." for _ in range(n))

    junk = [lambda: " ".join(word + rng.choice(("***", "$$$", "&&&")) for word in prose(15).split()),
            lambda: " | ".join(prose(15).split()), lambda: " ".join(word + " " + " ".join([word] * 12) for word in rng.choices(stock, k=12)),
            lambda: " ".join(rng.choices(("BUY NOW!!!", "CLICK HERE >>>"), k=60))]
    rows = [(i, prose(rng.randint(12, 30)), True) for i in range(240)]
    rows += [(1000 + i, junk[i % 4](), False) for i in range(60)]
    found = weak_quality.classify(spark.createDataFrame(rows, "doc_id long, text string, good boolean")).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(i in kept for i, _, good in rows if good) >= 235 and sum(i in kept for i, _, good in rows if not good) <= 10


def test_scans_tell_documents_without_ids_apart(spark):
    notice = license_scan.standard_templates()["MIT"][0].replace("[", "").replace("]", "")
    passage = "which of these made up planets has the longest day and the shortest night of all the planets here"
    docs = spark.createDataFrame([(None, notice), (None, "before it " + notice), (None, passage), (7, passage), (7, "so " + passage), (8, None)],
                                 "doc_id long, text string")
    mine = [r for r in license_scan.license_notices(docs).collect() if r.license == "MIT"]
    assert [r.doc_id for r in mine] == [None, None]
    tests = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.start) for r in decontamination.contaminated(docs, tests).collect()) == [(0, 0), (7, 0), (7, 1)]
    assert decontamination.contaminated(docs.limit(0), tests).isEmpty() and decontamination.contaminated(docs, tests.limit(0)).isEmpty()
