"""Feed drift, rule anomalies, forecasts, customer cohorts and restated periods."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cohorts, feeds, forecast
from ledgerline.plans import cohorts as cohort_jobs
from ledgerline.plans import restatement
from ledgerline.sources.tables import Warehouse
from tests.conftest import data_dir
from tests.test_catch_up_and_history import FIRST, SECOND, STORED, raw_files, same


def test_a_silent_day_is_drift_even_for_a_steady_feed(spark):
    days = [date(2025, 1, 1) + timedelta(days=k) for k in range(13) if k != 11]
    lines = [(f"transactions_{day}_made-up.csv", None) for day in days for _ in range(3)]
    found = feeds.feed_drift(spark.createDataFrame(lines, "source_file string, reason string")).collect()
    assert [(r.run_date, r.measure, r.value, r.baseline_mean, r.baseline_std, r.z_score) for r in found] == [
        (date(2025, 1, 12), "lines", 0, 3.0, 0.0, None)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
def test_forecasts_beat_last_week_and_ignore_later_rows(spark, folder_name):
    daily = spark.read.parquet(data_dir(folder_name) + "/daily_bank_aggregates.parquet")
    as_of = date(2025, 3, 31)
    found = forecast.volume_forecast(daily, as_of).cache()
    assert found.where("forecast_volume is null or forecast_volume < 0").isEmpty()
    assert found.count() == found.select("bank_id", "transaction_date").distinct().count()
    first = as_of - timedelta(days=27)
    before = daily.where(F.col("transaction_date") < F.lit(first)).groupBy("bank_id", F.weekday("transaction_date").alias("weekday")).agg(
        F.max_by("total_volume", "transaction_date").alias("repeated"))
    tested = found.where("period = 'backtest' and actual_volume is not null").withColumn("weekday", F.weekday("transaction_date")).join(
        before, ["bank_id", "weekday"])
    own, naive, n = tested.agg(F.sum(F.abs(F.expr("forecast_volume - actual_volume"))), F.sum(F.abs(F.expr("repeated - actual_volume"))),
                               F.count("*")).first()
    assert n < 100 or own <= naive
    changed = daily.withColumn("total_volume", F.when(F.col("transaction_date") >= F.lit(first), 1).otherwise(F.col("total_volume")))
    columns = ["bank_id", "transaction_date", "forecast_volume"]
    backtests = [rows.where("period = 'backtest'").select(*columns) for rows in (found, forecast.volume_forecast(changed, as_of))]
    assert same(*backtests)


def test_cohorts_do_not_depend_on_the_order_of_files(spark, tmp_path):
    late = [(SECOND, "B1", "C1", "4", "2025-03-05"), (SECOND, "B1", "C2", "2", "2025-02-01"), (SECOND, "B2", "C1", "1", "2025-01-03")]
    early = [(FIRST, "B1", "C2", "3", "2025-01-01"), (FIRST, "B1", "C1", "4", "2025-03-05"), (FIRST, "B1", "C3", "9", "2025-01-02")]
    folder, warehouse = str(tmp_path), Warehouse(spark, str(tmp_path))
    raw_files(spark, folder, late)
    assert cohort_jobs.customer_cohorts(spark, folder, warehouse=warehouse).count() == 6
    raw_files(spark, folder, late + early)
    found = cohort_jobs.customer_cohorts(spark, folder, warehouse=warehouse)
    assert same(found, cohort_jobs.customer_cohorts(spark, folder))
    january = {r.activity_month.month: (r.cohort_customers, r.active_customers, float(r.total_volume), r.retention_rate)
               for r in found.where("bank_id = 'B1' and cohort_month = '2025-01-01'").collect()}
    assert january == {1: (2, 2, 12.0, 100.0), 2: (2, 1, 2.0, 50.0), 3: (2, 0, 0.0, 0.0)}


def test_restating_again_changes_nothing(spark):
    warehouse = Warehouse(spark, data_dir("sf0.01"))
    logged = warehouse.table("data_quality_log").count()
    first = restatement.restate_period(spark, warehouse.source_dir, warehouse=warehouse)
    assert warehouse.table("data_quality_log").count() == logged + first.where("change = 'added'").count()
    once = {name: warehouse.table(name) for name in STORED}
    again = restatement.restate_period(spark, warehouse.source_dir, warehouse=warehouse)
    assert [r.change for r in again.select("change").distinct().collect()] == ["unchanged"]
    for name, rows in once.items():
        assert same(warehouse.table(name), rows), name
    ids = warehouse.table("daily_bank_aggregates")
    assert ids.select("id").distinct().count() == ids.count()
