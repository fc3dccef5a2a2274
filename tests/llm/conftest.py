import os
from pathlib import Path

import pytest

from ledgerline.session import build_session

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session")
def spark():
    # The workers import the library too.
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
    return build_session("local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})


# Texts made up for the tests: nulls, no words, ties, repeats and one very long text.
TEXTS = [None, "", " \n\t", "One two", "one TWO", "the quick brown fox jumps over the lazy dog near the old river bank today",
         "the quick brown fox jumps over the lazy dog near the old river bank tonight",
         "A shared line of the footer.\nfirst", "a shared line of the footer. \nsecond", "\tA SHARED line of the footer.\nthird\n",
         "again and again we say the same old words " * 6, "ñandú Ünïcode 日本語 😀 $$$ ###", "word " * 30_000]


@pytest.fixture(scope="session")
def docs(spark):
    # ``key``, ``line`` and ``words`` clash with names the operators use themselves.
    rows = [(i, t, "en", "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, line string, words long").cache()
