"""Jobs about single customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_NOW
from ledgerline.operators import customers
from ledgerline.plans.batch import deduplicate_transactions
from ledgerline.session import run_folder


def customer_profiles(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Activity, volume, rank and value tier of every customer at every bank, from measured transactions."""
    activity = customers.customer_activity(deduplicate_transactions(spark, warehouse_dir, now))
    path = run_folder(spark, "customer-order")
    customers.in_rank_order(activity).write.parquet(path)
    return customers.ranked(spark.read.parquet(path))
