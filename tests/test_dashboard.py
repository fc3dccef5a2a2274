import pytest

from ledgerline.operators import dashboard as D
from ledgerline.plans import dashboard
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(D.DASHBOARD_SQL))
def test_dataset_matches_sql(spark, name, folder_name):
    folder = data_dir(folder_name)
    assert_same_rows(getattr(dashboard, name)(spark, folder), duck_for(folder), D.DASHBOARD_SQL[name], rel=1e-9)
