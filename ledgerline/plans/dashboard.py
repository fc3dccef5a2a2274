"""Dashboard datasets from the warehouse: the shared fact is computed once and
persisted, the six datasets are derived from it and exported as CSV files."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_NOW
from ledgerline.operators import dashboard as dash
from ledgerline.plans.batch import TransactionBatch
from ledgerline.session import run_folder
from ledgerline.sources import files
from ledgerline.sources.tables import Warehouse, read_table

# Names of the key measures and dimensions described in the manifest.
MEASURES = ("Total Volume", "Total Transactions", "Total Customers", "Average Transaction Value",
            "Data Quality Score", "Active Banks", "Volume Growth %", "Monthly Trend", "Top 5 Banks",
            "Weekend Effect", "Volume 7-Day MA", "Anomaly Detection", "Anomaly Status")
DIMENSIONS = ("Date", "Bank", "Market Segment", "Day of Week", "Month", "Quarter", "Year")
DATASET_ORDER = ("daily_transactions", "anomaly_analysis", "customer_analysis", "bank_summary",
                 "monthly_trends", "weekly_patterns")


def _tables(spark: SparkSession, warehouse_dir: str):
    return (read_table(spark, warehouse_dir, "daily_bank_aggregates"),
            read_table(spark, warehouse_dir, "bank_profiles"),
            read_table(spark, warehouse_dir, "bank_parameters"))


def calendar_attributes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monday-first calendar of every date in the fact table."""
    return dash.calendar_attributes(read_table(spark, warehouse_dir, "daily_bank_aggregates"))


def type_volume_split(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Bank-day volume split across transaction types."""
    daily, profiles, _ = _tables(spark, warehouse_dir)
    return dash.type_volume_split(daily, profiles)


def market_segment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Market segment and volatility score of each bank."""
    return dash.market_segment(read_table(spark, warehouse_dir, "bank_parameters"))


def dashboard_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The dashboard's daily fact dataset."""
    return dash.dashboard_fact(*_tables(spark, warehouse_dir))


def customer_tiers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customer value tiers of each bank-day."""
    return dash.customer_tiers(read_table(spark, warehouse_dir, "daily_bank_aggregates"))


def customer_retention(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """New customers and day-over-day retention per bank.

    Repeated transactions do not change which customers were active on a day, so the clean
    rows are used as they are.
    """
    return dash.customer_retention(TransactionBatch.from_warehouse(spark, warehouse_dir, now).clean)


def customer_analysis(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The dashboard's customer dataset."""
    daily, profiles, _ = _tables(spark, warehouse_dir)
    return dash.customer_analysis(daily, profiles, customer_retention(spark, warehouse_dir, now))


def bank_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per-bank lifetime summary of the dashboard fact."""
    return dash.bank_summary(dashboard_fact(spark, warehouse_dir))


def monthly_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """System-wide monthly totals."""
    return dash.monthly_trends(read_table(spark, warehouse_dir, "daily_bank_aggregates"))


def weekly_patterns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Mean bank-day figures per weekday."""
    return dash.weekly_patterns(read_table(spark, warehouse_dir, "daily_bank_aggregates"))


def build_datasets(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """The six dashboard datasets; the fact they share is computed once and persisted."""
    return build_datasets_from(spark, Warehouse(spark, warehouse_dir), now)


def build_datasets_from(spark: SparkSession, wh: Warehouse, now: datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """The six datasets over the current tables of ``wh``."""
    daily, profiles, parameters = (wh.table("daily_bank_aggregates"), wh.table("bank_profiles"),
                                   wh.table("bank_parameters"))
    fact = dash.dashboard_fact(daily, profiles, parameters).persist(StorageLevel.MEMORY_AND_DISK)
    retention = dash.customer_retention(TransactionBatch(spark, wh.table("raw_transactions"), now).clean)
    return {
        "daily_transactions": fact,
        "anomaly_analysis": dash.anomaly_analysis(fact),
        "customer_analysis": dash.customer_analysis(daily, profiles, retention),
        "bank_summary": dash.bank_summary(fact),
        "monthly_trends": dash.monthly_trends(daily),
        "weekly_patterns": dash.weekly_patterns(daily),
    }


def manifest_rows(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """Per dataset: records, column names, column count and an estimated size."""
    parts = []
    for name in DATASET_ORDER:
        df = datasets[name]
        cols = df.columns
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("records")).select(
            F.lit(name).alias("dataset"), "records",
            F.array(*[F.lit(c) for c in cols]).alias("columns"),
            F.lit(len(cols)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    size = F.bround(F.col("records") * F.col("column_count") * 8 / 1048576.0, 2)
    return out.select("dataset", "records", "columns", "column_count", size.alias("file_size_mb"))


def write_manifest(spark: SparkSession, manifest: DataFrame, path: str, now: datetime) -> str:
    rows = [r.asDict() for r in manifest.collect()]
    document = {"generated_at": now.isoformat(), "total_records": sum(r["records"] for r in rows),
                "datasets": {r["dataset"]: {k: v for k, v in r.items() if k != "dataset"} for r in rows},
                "key_measures": list(MEASURES), "dimensions": list(DIMENSIONS)}
    return files.write_json_document(spark, document, path)


def dashboard_datasets(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                       output_dir: str | None = None) -> DataFrame:
    """Export the six datasets as CSV files and the manifest as JSON; returns the
    record count of each dataset."""
    out = output_dir or run_folder(spark, "dashboard")
    datasets = build_datasets(spark, warehouse_dir, now)
    for name, df in datasets.items():
        files.write_csv(df, f"{out}/{name}.csv", single_file=True)
    stored = {name: files.read_csv_export(spark, f"{out}/{name}.csv") for name in datasets}
    manifest = manifest_rows(spark, stored).persist()
    write_manifest(spark, manifest, f"{out}/dataset_metadata.json", now)
    return manifest.select("dataset", "records")


def dataset_manifest(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                     output_dir: str | None = None) -> DataFrame:
    """Describe the six datasets and write the manifest as JSON."""
    manifest = manifest_rows(spark, build_datasets(spark, warehouse_dir, now)).persist()
    write_manifest(spark, manifest, f"{output_dir or run_folder(spark, 'manifest')}/dataset_metadata.json", now)
    return manifest
