from pyspark.sql import functions as F

from ledgerline.plans import nightly
from ledgerline.sources.tables import Warehouse
from tests.conftest import data_dir


def test_nightly_run_is_rerunnable(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, folder)
    first = {r.step: r.rows for r in nightly.nightly_refresh(spark, folder, warehouse=wh).collect()}
    assert first["daily_load"] > 0
    assert first["dashboard:daily_transactions"] == wh.table("daily_bank_aggregates").count()
    march = wh.table("monthly_bank_summary").where("year = 2025 AND month = 3")
    assert march.count() == first["monthly_summary"]
    again = {r.step: r.rows for r in nightly.nightly_refresh(spark, folder, warehouse=wh).collect()}
    assert again["daily_load"] == 0 and again["monthly_summary"] == first["monthly_summary"]
    anomalies = wh.table("transaction_anomalies")
    assert anomalies.groupBy("transaction_date", "bank_id", "anomaly_type").count().where(
        (F.col("transaction_date") == "2025-03-31") & (F.col("count") > 1)).isEmpty()
