from datetime import date

import pytest

from ledgerline.operators import measures as M
from ledgerline.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(M.MEASURE_SQL))
def test_measure_matches_sql(spark, name, folder_name):
    folder = data_dir(folder_name)
    assert_same_rows(getattr(reports, name)(spark, folder), duck_for(folder), M.MEASURE_SQL[name], rel=1e-9)


def test_measures_under_another_grouping_and_filter(spark):
    # Made-up bank-days: A is Large, B has no segment.
    rows = [("A", "2025-01-30", 100, 4), ("A", "2025-02-01", 30, 3), ("A", "2025-02-20", 120, 2), ("B", "2025-02-02", 7, 0)]
    days = spark.createDataFrame(rows, "bank_id string, day string, v int, transaction_count long").selectExpr(
        "bank_id", "cast(day as date) as transaction_date", "cast(v as decimal(20,2)) as total_volume", "transaction_count",
        "1L as unique_customers", "90.0 as data_quality_score", "year(cast(day as date)) as year",
        "month(cast(day as date)) as month", "case when bank_id = 'A' then 'Large' end as market_segment")
    total = M.measures_by(days, by=()).collect()
    assert [(int(r.total_volume), r.total_transactions, r.active_banks) for r in total] == [(257, 9, 2)]
    assert M.measures_by(days, by=(), bank_ids=["C"]).isEmpty()
    segments = {r.market_segment: r.avg_transaction_value for r in M.measures_by(days, by=("market_segment",)).collect()}
    assert segments == {"Large": 250 / 9, None: None}
    february = M.measures_by(days, by=("year", "month"), segments=["Large"], date_from=date(2025, 2, 10)).collect()
    assert [(r.month, int(r.total_volume), int(r.previous_volume), r.volume_growth, int(r.volume_change)) for r in february] == [
        (2, 120, 100, 0.2, 20)]
