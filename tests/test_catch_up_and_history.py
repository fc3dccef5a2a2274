"""Catching up the warehouse, the history of bank-days, the load audit and customer profiles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import customers, revisions
from ledgerline.plans import audit, batch, catch_up
from ledgerline.plans import customers as customer_jobs
from ledgerline.plans import revisions as revision_jobs
from ledgerline.session import run_folder
from ledgerline.sources.tables import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

JOBS = {
    "warehouse_catch_up": (catch_up.warehouse_catch_up, catch_up.WAREHOUSE_CATCH_UP_SQL),
    "bank_day_revisions": (revision_jobs.bank_day_revisions, revisions.BANK_DAY_REVISIONS_SQL),
    "load_audit": (audit.load_audit, audit.LOAD_AUDIT_SQL),
    "customer_profiles": (customer_jobs.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
}
STORED = ("daily_bank_aggregates", "data_quality_log", "transaction_anomalies", "monthly_bank_summary")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, folder_name):
    job, sql = JOBS[name]
    folder = data_dir(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_catch_up_stopped_and_resumed_ends_with_the_same_tables(spark):
    folder = data_dir("odd")
    work = run_folder(spark, "stopped")
    stopped = Warehouse(spark, folder, work)
    before = {name: stopped.table(name).count() for name in STORED}
    catch_up.warehouse_catch_up(spark, folder, warehouse=stopped, stop_after_steps=1)
    assert {name: stopped.table(name).count() for name in STORED} == before
    resumed, whole = Warehouse(spark, folder, work), Warehouse(spark, folder)
    for warehouse in (resumed, whole):
        catch_up.warehouse_catch_up(spark, folder, warehouse=warehouse)
    reopened = Warehouse(spark, folder, work)
    for name in STORED:
        drop = ["id"] if name == "data_quality_log" else []
        assert same(reopened.table(name).drop(*drop), whole.table(name).drop(*drop)), name
    assert reopened.table("data_quality_log").where("id is null").isEmpty()
    files = {name: sorted(reopened.table(name).inputFiles()) for name in STORED}
    catch_up.warehouse_catch_up(spark, folder, warehouse=reopened)
    assert {name: sorted(reopened.table(name).inputFiles()) for name in STORED} == files


def raw_files(spark, folder, lines):
    """Transactions invented for the test: (file, bank, customer, amount, date)."""
    rows = [(f"TXN{i:08d}", bank, customer, "PAYMENT", amount, day, None, None, name) for i, (name, bank, customer, amount, day) in enumerate(lines)]
    columns = "transaction_id bank_id customer_id transaction_type amount transaction_date description created_at source_file"
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split())).write.mode("overwrite").parquet(f"{folder}/raw_transactions.parquet")


FIRST, SECOND = "transactions_2025-01-02_a.csv", "transactions_2025-01-05_a.csv"


def test_late_files_add_versions_and_keep_the_earlier_ones(spark, tmp_path):
    folder = str(tmp_path)
    early = [(FIRST, "B1", "C1", "10.00", "2025-01-01"), (FIRST, "B1", "C1", "10.00", "2025-01-01"), (FIRST, "B2", "C1", "5", "2025-01-01")]
    late = [(SECOND, "B1", "C1", "10.00", "2025-01-01"), (SECOND, "B1", "C1", "2.50", "2025-01-01"), (SECOND, "B1", "C2", "1", "2025-01-01")]
    raw_files(spark, folder, early)
    warehouse = Warehouse(spark, folder)
    assert revision_jobs.bank_day_revisions(spark, folder, warehouse=warehouse).count() == 2
    raw_files(spark, folder, early + late)
    found = revision_jobs.bank_day_revisions(spark, folder, warehouse=warehouse)
    figures = {(r.bank_id, r.version): (r.valid_from, r.valid_to, float(r.total_volume), r.transaction_count, r.unique_customers)
               for r in found.collect()}
    a, b = date(2025, 1, 2), date(2025, 1, 5)
    assert figures == {("B1", 1): (a, b, 10.0, 1, 1), ("B1", 2): (b, None, 13.5, 3, 2), ("B2", 1): (a, None, 5.0, 1, 1)}
    assert same(found, revision_jobs.bank_day_revisions(spark, folder))  # equal to a run over all files at once
    assert revisions.known_on(found, date(2025, 1, 4)).agg(F.sum("transaction_count")).first()[0] == 2
    raw_files(spark, folder, early + late + [("transactions_2025-01-03_b.csv", "B1", "C9", "1", "2025-01-01")])
    with pytest.raises(ValueError):
        revision_jobs.bank_day_revisions(spark, folder, warehouse=warehouse)


def test_current_versions_count_the_deduplicated_transactions(spark):
    folder = data_dir("odd")
    current = revision_jobs.bank_day_revisions(spark, folder).where("valid_to is null")
    assert current.agg(F.sum("transaction_count")).first()[0] == batch.deduplicate_transactions(spark, folder).count()


def test_ranks_of_a_bank_spread_over_many_parts(spark):
    rows = [("B1", f"C{i:05d}", (i * 7919) % 50) for i in range(3000)] + [("B2", "C1", 5)]
    activity = spark.createDataFrame(rows, "bank_id string, customer_id string, v int").select(
        "bank_id", "customer_id", F.lit(date(2025, 1, 1)).alias("first_date"), F.lit(date(2025, 1, 1)).alias("last_date"),
        F.lit(1).alias("active_days"), F.lit(1).alias("transaction_count"), F.col("v").cast("decimal(20,2)").alias("total_volume"))
    path = run_folder(spark, "ranks")
    parts = activity.repartitionByRange(7, "bank_id", F.desc("total_volume"), "customer_id").withColumn("part", F.spark_partition_id())
    parts.write.parquet(path)
    ranked = customers.ranked(spark.read.parquet(path))
    expected = {(bank, c): k + 1 for bank in ("B1", "B2")
                for k, (_, c) in enumerate(sorted((-v, c) for b, c, v in rows if b == bank))}
    assert {(r.bank_id, r.customer_id): r.value_rank for r in ranked.collect()} == expected
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(bank_id" in plan and ", part" in plan.split("row_number() windowspecdefinition(")[1].split("total_volume")[0]
