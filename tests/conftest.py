import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ledgerline.session import build_session

TABLES = ("raw_transactions", "bank_profiles", "bank_parameters", "daily_bank_aggregates",
          "transaction_anomalies", "data_quality_log", "monthly_bank_summary")


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "6g"})
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
