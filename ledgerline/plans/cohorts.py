"""Customer cohorts, kept current as files arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_NOW
from ledgerline.operators import cohorts
from ledgerline.operators.cleaning import DEDUP_KEY, clean_transactions
from ledgerline.session import run_folder
from ledgerline.sources import commits
from ledgerline.sources.tables import Warehouse

PAYMENTS, MONTHS, FIRSTS, FILE = "cohort_payments", "cohort_customer_months", "cohort_first_dates", "cohort-file"


def customer_cohorts(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """How many of each month's new customers stay active at a bank, and what they move.

    Known transactions, each customer's monthly volume and first date are stored tables that
    only grow. A later call with the same ``warehouse`` reads just the files that are new, in
    whatever order they arrive, and ends with what a run over all files at once returns.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    raw = wh.table("raw_transactions")
    recorded = {r["key"] for r in commits.recorded(spark, wh.work_dir, FILE)}
    files = sorted({r[0] for r in raw.select("source_file").distinct().collect()} - recorded - {None})
    if files or not wh.has(MONTHS):
        fresh = raw.where(F.col("source_file").isin(files)) if recorded else raw
        _record(wh, clean_transactions(fresh, now).select(*DEDUP_KEY).distinct(), files)
    return cohorts.customer_cohorts(wh.table(MONTHS), wh.table(FIRSTS))


def _record(wh: Warehouse, payments: DataFrame, files: list[str]) -> None:
    path = f"{run_folder(wh.spark, 'cohorts')}/payments"
    payments.write.parquet(path)
    new = wh.spark.read.parquet(path)
    known = wh.has(PAYMENTS)
    if known:
        # Only stored payments of the same days can repeat.
        first, last = new.agg(F.min("transaction_date"), F.max("transaction_date")).first()
        same_days = wh.table(PAYMENTS).where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
        new = new.join(same_days, list(DEDUP_KEY), "left_anti")
    tables = {PAYMENTS: new, MONTHS: cohorts.customer_months(new), FIRSTS: cohorts.first_dates(new)}
    wh.change(done=[(FILE, name) for name in files], **({"appended": tables} if known else {"replaced": tables}))
