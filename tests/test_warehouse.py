import pytest
from pyspark.sql import functions as F


def test_date_hierarchy_levels_sum_to_total(spark, small_dir):
    from ledgerline.plans import reports
    df = reports.date_hierarchy(spark, small_dir)
    totals = {r.level: r.v for r in df.groupBy("level").agg(F.sum("total_volume").alias("v")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {"total", "year", "quarter", "month", "week", "day"}
