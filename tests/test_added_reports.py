import pytest

from ledgerline.operators import aggregates, anomalies
from ledgerline.operators import reports as R
from ledgerline.plans import batch, reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_type_volumes_match_sql(spark, folder_name):
    folder = data_dir(folder_name)
    assert_same_rows(batch.bank_day_type_volumes(spark, folder), duck_for(folder), aggregates.MEASURED_TYPE_VOLUMES_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_open_anomaly_queue_matches_sql(spark, folder_name):
    folder = data_dir(folder_name)
    assert_same_rows(reports.open_anomaly_queue(spark, folder), duck_for(folder), anomalies.OPEN_ANOMALY_QUEUE_SQL,
                     ordered=True)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_quality_log_summary_matches_sql(spark, folder_name):
    folder = data_dir(folder_name)
    assert_same_rows(reports.quality_log_summary(spark, folder), duck_for(folder), R.QUALITY_LOG_SUMMARY_SQL,
                     ordered=True)


def test_type_volumes_sum_to_total(spark):
    from pyspark.sql import functions as F
    df = batch.bank_day_type_volumes(spark, data_dir("sf0.01"))
    parts = sum((F.col(f"{t.lower()}_volume") for t in aggregates.TYPE_VOLUME_TYPES), F.lit(0))
    assert df.where(parts != F.col("total_volume")).isEmpty()
