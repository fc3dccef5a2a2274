import pytest

from ledgerline.operators import reports as R
from ledgerline.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

ORDERED = {"top_banks", "time_series", "daily_volume_summary"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(R.REPORT_SQL))
def test_report_matches_sql(spark, name, folder_name):
    folder = data_dir(folder_name)
    df = getattr(reports, name)(spark, folder)
    assert_same_rows(df, duck_for(folder), R.REPORT_SQL[name], rel=1e-9, ordered=name in ORDERED)
