"""The nightly run for one date: load, detect anomalies, refresh the month, rebuild
the dashboard. All steps share one warehouse work folder, so each sees the tables
the previous step wrote."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_AS_OF, DEFAULT_NOW
from ledgerline.plans import dashboard, loads
from ledgerline.plans import warehouse as maintenance_jobs
from ledgerline.session import run_folder
from ledgerline.sources import files
from ledgerline.sources.tables import Warehouse


def nightly_refresh(spark: SparkSession, warehouse_dir: str, ds: date = DEFAULT_AS_OF,
                    now: datetime = DEFAULT_NOW, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the night's steps for ``ds``; returns one row per step with the rows it wrote."""
    wh = warehouse or Warehouse(spark, warehouse_dir)
    steps = []
    inserted = loads.daily_load_job(spark, warehouse_dir, ds, now, warehouse=wh)
    steps.append(("daily_load", inserted.count()))
    detected = maintenance_jobs.detect_and_store_anomalies(spark, warehouse_dir, ds, now, warehouse=wh)
    steps.append(("detect_anomalies", detected.count()))
    month = maintenance_jobs.monthly_summary_refresh(spark, warehouse_dir, ds.year, ds.month, warehouse=wh)
    steps.append(("monthly_summary", month.count()))
    out = run_folder(spark, "dashboard")
    stored = {}
    for name, df in dashboard.build_datasets_from(spark, wh, now).items():
        files.write_csv(df, f"{out}/{name}.csv", single_file=True)
        stored[name] = files.read_csv_export(spark, f"{out}/{name}.csv")
    manifest = dashboard.manifest_rows(spark, stored).persist()
    dashboard.write_manifest(spark, manifest, f"{out}/dataset_metadata.json", now)
    steps += [(f"dashboard:{r['dataset']}", r["records"]) for r in manifest.collect()]
    return spark.createDataFrame(steps, "step string, rows long")
