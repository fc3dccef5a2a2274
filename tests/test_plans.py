"""Physical plans: no Python in the hot path, date filters reach the scan, and the
per-bank statistics reach the transactions through a broadcast, not a bank window."""

import contextlib
import io

import pytest

from ledgerline.plans import batch, dashboard, reports
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORT_JOBS = ["top_banks", "weekly_bank_ranking", "bank_comparison", "time_series", "bank_performance_ranking",
               "daily_volume_summary", "system_volume_bands", "trailing_baseline_anomalies", "rolling_anomalies",
               "bank_two_sigma_flag", "volume_growth", "date_hierarchy", "volume_7day_ma"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_run_without_python(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("name", ["top_banks", "bank_comparison", "time_series", "system_volume_bands"])
def test_date_range_reaches_the_scan(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.01")))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in scan


def test_month_report_prunes_columns(spark):
    text = plan_text(reports.monthly_value_per_customer(spark, data_dir("sf0.01")))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "median_transaction_value" not in read_schema and "transaction_type_breakdown" not in read_schema


def test_bank_statistics_are_broadcast(spark):
    b = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.01"), stage=False)
    text = plan_text(b.outliers)
    assert "BroadcastHashJoin" in text
    assert "Window" not in text


def test_customer_retention_reads_the_transactions_once(spark):
    text = plan_text(dashboard.customer_retention(spark, data_dir("sf0.01")))
    assert len([line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]) == 1


def test_batch_outputs_run_without_python(spark):
    b = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.01"), stage=False)
    for df in (b.clean, b.deduplicated, b.daily, b.cleaning_funnel(), dashboard.dash.customer_retention(b.deduplicated)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_join_beyond_the_broadcast_bound_still_joins(spark):
    from ledgerline.operators.joins import join_small
    big = spark.range(0, 1000).selectExpr("id % 10 AS k", "id")
    small = spark.range(0, 10).selectExpr("id AS k", "id * 2 AS v")
    broadcast = join_small(big, small, "k", "inner", max_rows=100)
    shuffled = join_small(big, small, "k", "inner", max_rows=5)
    assert "BroadcastHashJoin" in plan_text(broadcast)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert shuffled.count() == 1000


def test_deduplication_sorts_rows_once_and_after_dealing_them_out(spark):
    from ledgerline.operators import cleaning
    b = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.01"))
    text = plan_text(cleaning.deduplicate(b.clean, rows=10_000_000))
    tree = text[:text.index("\n\n")]
    assert tree.count("Sort (") == 1
    assert tree.index("Sort (") < tree.index("Exchange (")
    assert "REPARTITION_BY_NUM" in text  # more partitions than the session's eight


def test_checks_use_the_parsed_amount(spark):
    from ledgerline.config import DEFAULT_NOW
    from ledgerline.operators import cleaning
    raw = spark.createDataFrame([], "bank_id string, customer_id string, amount string, transaction_date string")
    text = plan_text(cleaning.tag_rejections(raw, DEFAULT_NOW))
    assert "isnull(_amount" in text and "isnull(_ts" in text


def test_a_batch_does_not_write_its_lines_again(spark):
    from pathlib import Path
    from ledgerline.session import shared_dir
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("staged-*"))
    batch.quality_report(spark, data_dir("sf0.001")).collect()
    assert set(folder.glob("staged-*")) == before


def test_cleaning_parses_each_field_once(spark):
    b = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.001"))
    text = b.clean._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("as decimal(38,18)") == 1
    assert text.count("as timestamp_ntz") == 1


def test_deduplication_for_some_columns_carries_only_what_decides_them(spark):
    from ledgerline.operators import cleaning
    clean = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.01")).clean
    whole = cleaning.deduplicate(clean)
    for columns in (("bank_id", "amount"), batch.TYPE_COLUMNS, ("bank_id", "amount", "source_file")):
        narrow = cleaning.deduplicate(clean, columns=columns)
        assert narrow.exceptAll(whole.select(*columns)).isEmpty() and whole.select(*columns).exceptAll(narrow).isEmpty()
        assert "No description" not in plan_text(narrow)
    assert "Sort (" not in plan_text(cleaning.deduplicate(clean, columns=("bank_id", "amount")))


def test_rows_too_many_for_a_task_stay_dealt_out(spark):
    from ledgerline.session import by_key
    rows = spark.range(10)
    assert "REPARTITION_BY_NUM" not in plan_text(by_key(rows, "id", rows=500_000))
    assert "REPARTITION_BY_NUM" in plan_text(by_key(rows, "id", rows=500_001))


def test_bank_day_measures_do_not_multiply_rows_to_count_distinct_values(spark):
    b = batch.TransactionBatch.from_warehouse(spark, data_dir("sf0.001"), columns=batch.aggregates.DAILY_INPUT)
    assert "Expand" not in b.daily._jdf.queryExecution().optimizedPlan().toString()
