"""The printed reports against exact arithmetic on a few rows."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import isqrt

from ledgerline.plans import reports
from tests.conftest import data_dir

DAY = date(2025, 3, 31)


def printed(value: Decimal) -> str:
    return f"{value.quantize(Decimal('0.01'), ROUND_HALF_UP):,}"


def rows_of(cells, name):
    lines = {}
    for r in cells.where(f"report = '{name}'").collect():
        lines.setdefault(r.line, {})[r.column_name] = r.value
    return [lines[k] for k in sorted(lines)]


def test_halves_thousands_nulls_and_ties(spark, tmp_path):
    # Two days of volume: their mean and deviation fall on half cents.
    rows = [("B1", DAY, "1234567.00", "0.01", 10, 4, "95.25"), ("B1", DAY - timedelta(1), "1234566.99", "0.02", 5, None, None),
            ("B2", DAY, "2469133.99", None, 7, 0, "80.00"), ("B10", DAY, "5.00", "1.00", 1, 3, "70.05")]
    frame = spark.createDataFrame(rows, "bank_id string, d date, v string, a string, transaction_count long, unique_customers long, q string")
    frame.selectExpr("bank_id", "d AS transaction_date", "cast(v AS decimal(20,2)) AS total_volume", "transaction_count",
                     "cast(a AS decimal(12,2)) AS avg_transaction_value", "unique_customers",
                     "cast(q AS decimal(5,2)) AS data_quality_score").write.parquet(f"{tmp_path}/daily_bank_aggregates.parquet")
    cells = reports.report_pack(spark, str(tmp_path), output_dir=f"{tmp_path}/pack")
    week = rows_of(cells, "weekly_bank_ranking")
    assert [(r["volume_rank"], r["bank_id"], r["total_volume"]) for r in week] == [
        ("1", "B1", "2,469,133.99"), ("1", "B2", "2,469,133.99"), ("3", "B10", "5.00")]
    assert week[0]["avg_transaction_value"] == "0.02" and week[0]["volume_volatility"] == "0.01"  # 0.015 and 0.005
    assert week[1]["avg_transaction_value"] is None and week[1]["volume_volatility"] == "0.00"
    segments = rows_of(cells, "monthly_customer_segments")
    assert [r["bank_id"] for r in segments] == ["B1", "B10", "B2"]
    assert segments[0]["avg_value_per_customer"] == "617,283.50" and segments[2]["avg_value_per_customer"] is None
    assert segments[0]["avg_transactions_per_customer"] == "3.75" and segments[1]["data_quality_percentage"] == "70.1"
    bands = rows_of(cells, "system_volume_bands")
    assert [r["transaction_date"] for r in bands] == ["2025-03-31", "2025-03-30"] and bands[1]["seven_day_std"] == "0.00"
    text = spark.read.text(f"{tmp_path}/pack/bank_comparison.txt").collect()
    assert text[0].value.startswith("bank_id | total_active_days") and [r.value.split(" | ")[0] for r in text[1:]] == ["B1", "B2", "B10"]


def test_figures_of_the_bands_are_exact(spark):
    folder = data_dir("sf0.01")
    bands = rows_of(reports.report_pack(spark, folder), "system_volume_bands")
    volumes = [Decimal(r["daily_volume"].replace(",", "")) for r in reversed(bands)]
    for k, row in enumerate(reversed(bands)):
        window = volumes[max(0, k - 6):k + 1]
        n = len(window)
        assert row["seven_day_avg"] == printed(sum(window) / n)
        spread = int((n * sum(v * v for v in window) - sum(window) ** 2) * 10000)
        # Twice the deviation in cents, rounded down, settles which way it is rounded.
        assert row["seven_day_std"] == printed(Decimal((isqrt(4 * spread // n ** 2) + 1) // 2) / 100)
