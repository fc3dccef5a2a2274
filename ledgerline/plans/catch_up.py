"""Bringing all stored tables up to date in one step."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_NOW
from ledgerline.functions.parsing import ntz_literal
from ledgerline.operators import anomalies, maintenance, monthly
from ledgerline.plans.loads import load_run_dates, stored_rows
from ledgerline.plans.warehouse import in_summary_month
from ledgerline.session import run_folder
from ledgerline.sources.tables import Warehouse, conform

BASELINE_DAYS = 30


def warehouse_catch_up(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                       warehouse: Warehouse | None = None, stop_after_steps: int | None = None) -> DataFrame:
    """Load every daily file, log the loads, detect anomalies and refresh the monthly summaries.

    The bank-days that the fact table lacks are loaded run date by run date, with progress kept
    in the warehouse's work folder. They are tested against the bank's preceding 30 days, and
    the months they fall in are summarised anew. The fact table, the quality log, the anomalies
    and the monthly summaries then change together: a run that stops earlier has changed none
    of them, and the next one goes on from the last finished step. Without new bank-days
    nothing is written. Returns the monthly summaries as stored afterwards.

    ``stop_after_steps`` stops after so many steps of run dates, leaving the tables as they are.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    loaded = load_run_dates(wh, f"{wh.work_dir}/catch-up", now, stop_after_steps=stop_after_steps)
    daily = wh.table("daily_bank_aggregates")
    if stop_after_steps is None:
        _add_bank_days(wh, daily, maintenance.insert_if_absent(daily, loaded), now)
    return wh.table("monthly_bank_summary")


def _add_bank_days(wh: Warehouse, daily: DataFrame, missing: DataFrame, now: datetime) -> None:
    spark, folder = wh.spark, run_folder(wh.spark, "catch-up")
    missing.write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    day = F.col("transaction_date")
    months = [tuple(row) for row in new.select(F.year(day), F.month(day)).distinct().collect()]
    if not months:
        return
    added = stored_rows(wh, new, now)
    after = daily.unionByName(conform(added["daily_bank_aggregates"], "daily_bank_aggregates"))

    first = new.agg(F.min(day)).first()[0]
    tested = anomalies.trailing_baseline_anomalies(after.where(day >= F.lit(first - timedelta(days=BASELINE_DAYS))), BASELINE_DAYS)
    tested = tested.join(new.select(*maintenance.DAILY_KEY), list(maintenance.DAILY_KEY), "left_semi")
    tested.withColumn("detected_at", ntz_literal(now)).write.parquet(f"{folder}/anomalies")
    stored = wh.table("transaction_anomalies")
    last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    anomalies.upsert_anomalies(stored, spark.read.parquet(f"{folder}/anomalies"), last).write.parquet(f"{folder}/all-anomalies")
    all_anomalies = spark.read.parquet(f"{folder}/all-anomalies")

    def touched(rows: DataFrame) -> DataFrame:
        return rows.where(F.date_format("transaction_date", "yyyy-MM").isin(*[f"{y:04d}-{m:02d}" for y, m in months]))

    monthly.monthly_summary(touched(after), touched(all_anomalies)).write.parquet(f"{folder}/months")
    summary = spark.read.parquet(f"{folder}/months")
    wh.change(appended=added, replaced={"transaction_anomalies": all_anomalies},
              months={("monthly_bank_summary", y, m): in_summary_month(summary, y, m) for y, m in sorted(months)})


def _catch_up_sql() -> str:
    from ledgerline.operators.anomalies import ANOMALY_SQL
    from ledgerline.operators.monthly import MONTHLY_SUMMARY_HISTORY_SQL
    from ledgerline.plans.loads import LOAD_SQL
    facts = """SELECT bank_id, transaction_date, total_volume, transaction_count, avg_transaction_value, unique_customers,
       data_quality_score FROM {}"""
    flagged = ANOMALY_SQL["trailing_baseline_anomalies"].replace("daily_bank_aggregates", "facts")
    months = MONTHLY_SUMMARY_HISTORY_SQL.replace("daily_bank_aggregates", "facts").replace("transaction_anomalies", "found")
    return f"""
WITH inserted AS ({LOAD_SQL["daily_backfill"]}),
facts AS ({facts.format("daily_bank_aggregates")} UNION ALL {facts.format("inserted")}),
flagged AS (SELECT t.* FROM ({flagged}) t JOIN inserted USING (bank_id, transaction_date)),
found AS (SELECT transaction_date, bank_id, anomaly_type FROM transaction_anomalies
          UNION ALL SELECT transaction_date, bank_id, anomaly_type FROM flagged f
          WHERE NOT EXISTS (SELECT 1 FROM transaction_anomalies a WHERE a.transaction_date = f.transaction_date
                            AND a.bank_id = f.bank_id AND a.anomaly_type = f.anomaly_type)),
gained AS (SELECT DISTINCT year(transaction_date) AS y, month(transaction_date) AS m FROM inserted)
SELECT s.* FROM monthly_bank_summary s WHERE NOT EXISTS (SELECT 1 FROM gained WHERE y = s.year AND m = s.month)
UNION ALL
SELECT h.* FROM ({months}) h JOIN gained ON y = h.year AND m = h.month"""


WAREHOUSE_CATCH_UP_SQL = _catch_up_sql()
