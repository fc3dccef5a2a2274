import pytest

from ledgerline.operators import aggregates, outliers, quality
from ledgerline.plans import batch
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def processed(spark, folder):
    return batch.TransactionBatch.from_warehouse(spark, folder)


def test_outliers_match_sql(processed, folder):
    assert_same_rows(processed.outliers, duck_for(folder), outliers.AMOUNT_OUTLIERS_SQL)


def test_outlier_job_matches_sql(spark, folder):
    assert_same_rows(batch.amount_outliers(spark, folder), duck_for(folder), outliers.AMOUNT_OUTLIERS_SQL)


def test_only_lines_near_their_banks_mean_are_dropped_before_parsing(spark):
    # Made-up lines: bank A has mean 100 and deviation 10, bank B only one amount.
    stats = spark.createDataFrame([("A", 100.0, 10.0), ("B", 5.0, None)], "bank_id string, _mean double, _std double")
    lines = spark.createDataFrame([("A", "100"), ("A", "128.00"), (" A\t", "131.00 "), ("A", "69"), ("A", "x"), ("B", "5"), (None, "999")],
                                  "bank_id string, amount string")
    kept = outliers.lines_far_from_mean(lines, stats)
    assert {r.amount for r in kept.collect()} == {"131.00 ", "69", "x", "5"} and kept.columns == lines.columns


def test_quality_report_matches_sql(processed, folder):
    assert_same_rows(processed.report, duck_for(folder), quality.QUALITY_REPORT_SQL)


def test_daily_aggregates_match_sql(processed, folder):
    assert_same_rows(processed.daily, duck_for(folder), aggregates.PROCESS_TRANSACTIONS_SQL)


def test_type_breakdown_matches_sql(processed, folder):
    assert_same_rows(processed.type_breakdown(), duck_for(folder), aggregates.TYPE_BREAKDOWN_SQL)


def test_file_quality_scores_match_sql(spark, folder):
    assert_same_rows(batch.file_quality_scores(spark, folder), duck_for(folder), quality.FILE_QUALITY_SCORES_SQL)


def test_normal_and_outliers_partition_the_deduplicated_rows(processed):
    assert processed.normal.count() + processed.outliers.count() == processed.deduplicated.count()


def test_type_counts_sum_to_daily_counts(processed):
    from pyspark.sql import functions as F
    per_day = processed.type_breakdown().groupBy("bank_id", "transaction_date").agg(
        F.sum("transaction_count").alias("n"), F.sum("total_volume").alias("v"))
    joined = processed.daily.join(per_day, ["bank_id", "transaction_date"], "full")
    assert joined.where((F.col("n") != F.col("transaction_count")) | (F.col("v") != F.col("total_volume"))
                        | F.col("n").isNull() | F.col("transaction_count").isNull()).isEmpty()


def test_funnel_sums_to_batch_totals(processed):
    from pyspark.sql import functions as F
    totals = processed.cleaning_funnel().agg(*[F.sum(c).alias(c) for c in
                                              ("raw_rows", "clean_rows", "distinct_rows", "outlier_rows")]).first()
    assert totals["raw_rows"] == processed.raw.count()
    assert totals["clean_rows"] == processed.clean.count()
    assert totals["distinct_rows"] == processed.deduplicated.count()
    assert totals["outlier_rows"] == processed.outliers.count()


def test_approx_aggregates_within_bounds(processed):
    from pyspark.sql import functions as F
    approx = processed.approx_daily()
    exact = processed.daily.select("bank_id", "transaction_date", "unique_customers", "transaction_count")
    j = approx.join(exact, ["bank_id", "transaction_date"], "full").collect()
    assert all(r["approx_unique_customers"] is not None and r["unique_customers"] is not None for r in j)
    for r in j:
        n = r["unique_customers"]
        if n <= 1000:
            assert r["approx_unique_customers"] == n
        else:
            assert abs(r["approx_unique_customers"] - n) <= 0.05 * n


def test_cleaning_funnel_matches_sql(processed, folder):
    assert_same_rows(processed.cleaning_funnel(), duck_for(folder), batch.CLEANING_FUNNEL_SQL)


def test_customer_retention_matches_sql(spark, folder):
    from ledgerline.operators import dashboard as D
    from ledgerline.plans import dashboard
    assert_same_rows(dashboard.customer_retention(spark, folder), duck_for(folder), D.CUSTOMER_RETENTION_SQL)
