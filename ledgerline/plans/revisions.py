"""The history of bank-days as late files arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_NOW
from ledgerline.functions.parsing import run_date
from ledgerline.operators import revisions
from ledgerline.operators.cleaning import clean_transactions
from ledgerline.session import run_folder
from ledgerline.sources import commits
from ledgerline.sources.tables import Warehouse

DELIVERIES, VERSIONS, FILE = "transaction_deliveries", "bank_day_versions", "revised-file"


def bank_day_revisions(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Every version of every bank-day, with the run dates between which it was valid.

    The versions are a stored table that only grows: a later call with the same ``warehouse``
    reads just the files that are new, adds versions for what they deliver, and ends the
    validity of the ones before. Run dates must therefore arrive in order; a file for a run
    date that is already recorded, or older, is an error, as it would rewrite history.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    raw = wh.table("raw_transactions")
    recorded = {r["key"]: r for r in commits.recorded(spark, wh.work_dir, FILE)}
    there = {r["source_file"]: r["day"] for r in raw.select("source_file", run_date(F.col("source_file")).alias("day"))
             .distinct().where("day is not null").collect()}
    files = sorted(there.keys() - recorded.keys())
    if recorded and files:
        last = max(day for name, day in there.items() if name in recorded)
        if late := [name for name in files if there[name] <= last]:
            raise ValueError(f"{late[0]} arrived after run date {last} was recorded")
    if files or not wh.has(VERSIONS):
        _record(wh, clean_transactions(raw.where(F.col("source_file").isin(files)), now), files)
    return revisions.with_validity(wh.table(VERSIONS))


def _record(wh: Warehouse, clean: DataFrame, files: list[str]) -> None:
    known, versions = (wh.table(name) if wh.has(name) else None for name in (DELIVERIES, VERSIONS))
    delivered = revisions.first_deliveries(clean)
    if known is not None:
        delivered = delivered.join(known, list(revisions.TRANSACTION), "left_anti")
    path = run_folder(wh.spark, "deliveries")
    delivered.write.parquet(path)
    delivered = wh.spark.read.parquet(path)
    tables = {DELIVERIES: delivered, VERSIONS: revisions.new_versions(delivered, known, versions)}
    done = [(FILE, name) for name in files]
    wh.change(done=done, **({"replaced": tables} if versions is None else {"appended": tables}))
