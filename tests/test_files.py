"""Daily CSV files written and read back. The transaction lines are made up for the tests."""

from datetime import date

import pytest

from ledgerline.plans import ingest
from ledgerline.schemas import RAW_SCHEMA
from ledgerline.sources import files

LINES = [
    ("TXN00000000", " BNK000001", "CUST000000001", "TRANSFER", "12.5", "2025-01-01 10:00:00", "rent, \"flat\"\n2", None,
     "transactions_2025-01-01_0000.csv"),
    ("TXN00000001", "BNK000001", "", "DEPOSIT", "", "2025-01-01", None, "2025-01-01 01:00:00",
     "transactions_2025-01-01_0000.csv"),
    ("TXN00000000", "TESTBANK", "CUST000000002", None, "7", "2024-12-30 09:00:00", None, None,
     "transactions_2025-01-02_0001.csv"),
    ("TXN00000001", "TESTBANK", "CUST000000003", "PAYMENT", "3.25", "2025-01-02 08:00:00", None, None,
     "transactions_2025-01-02_0001.csv"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("daily") / "incoming")
    files.write_daily_files(spark.createDataFrame(LINES, RAW_SCHEMA), root, "\\N")
    return root


def test_files_read_back_unchanged(spark, folder):
    back = files.read_daily_files(spark, files.daily_file_glob(folder), "\\N")
    got = sorted(tuple(r[c] for c in RAW_SCHEMA.fieldNames()) for r in back.collect())
    assert got == sorted(LINES)


def test_ingest_counts_lines_per_file(spark, folder):
    counts = {r.source_file: (r.run_date, r.row_count) for r in ingest.ingest_daily_files(spark, folder, null_value="\\N").collect()}
    assert counts == {"transactions_2025-01-01_0000.csv": (date(2025, 1, 1), 2),
                      "transactions_2025-01-02_0001.csv": (date(2025, 1, 2), 2)}
    one = ingest.ingest_daily_files(spark, folder, [date(2025, 1, 2)], null_value="\\N").collect()
    assert [r.row_count for r in one] == [2]


def test_missing_run_date_fails(spark, folder):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_daily_files(spark, folder, [date(2025, 1, 1), date(2025, 1, 3)], null_value="\\N")


def test_daily_files_are_compressed_and_read_back_whole(spark, tmp_path):
    from ledgerline.schemas import RAW_COLUMNS
    line = ("T1", " B1", "C\n1", "DEPOSIT", "1.50", "2025-01-01", "made up for this test", "", "transactions_2025-01-01_0000.csv")
    lines = spark.createDataFrame([line] * 500, ", ".join(f"{c} string" for c in (*RAW_COLUMNS, "source_file")))
    folder = files.write_daily_files(lines, str(tmp_path / "in"), "\\N")
    written = list((tmp_path / "in").glob("source_file=*/part-*"))
    assert len(written) == 1 and written[0].stat().st_size < 5_000
    back = files.read_daily_files(spark, files.daily_file_glob(folder), "\\N")
    assert [tuple(r) for r in back.select(*lines.columns).collect()] == [line] * 500
