import pytest
from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_amount, parse_timestamp, run_date
from ledgerline.plans import batch
from ledgerline.session import run_folder
from ledgerline.sources.tables import stored_table
from tests.conftest import data_dir


def warehouse_with(spark, raw):
    """A warehouse folder with the given raw lines, the stored fact table and its quality log."""
    folder = run_folder(spark, "test-warehouse")
    raw.write.parquet(f"{folder}/raw_transactions.parquet")
    for name in ("daily_bank_aggregates", "data_quality_log"):
        stored_table(spark, data_dir("odd"), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_missing_column_stops_the_batch(spark):
    folder = warehouse_with(spark, stored_table(spark, data_dir("odd"), "raw_transactions").drop("amount"))
    assert [r.error for r in batch.schema_check(spark, folder).collect()] == ["Missing required column: amount"]
    with pytest.raises(ValueError):
        batch.process_transactions(spark, folder)


def test_amounts_of_any_length_and_strict_dates(spark):
    # Made-up amounts and dates at the edges of what the parsers accept.
    texts = ["9" * 21, "-" + "9" * 40, "12.5", "12d"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_amount(F.col("t"))).collect()
    assert rows[0][0] > 10**19 and rows[1][0] < -10**19 and float(rows[2][0]) == 12.5 and rows[3][0] is None
    dates = spark.createDataFrame([("2025-01-05\n",), ("2025-01-05",)], "t string").select(parse_timestamp(F.col("t"))).collect()
    assert dates[0][0] is None and dates[1][0] is not None
