"""Correcting a stored period from the raw files, with everything that depends on it."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_AS_OF, DEFAULT_NOW
from ledgerline.functions.parsing import breakdown_text, ntz_literal
from ledgerline.operators import aggregates, anomalies, maintenance, monthly
from ledgerline.plans.batch import TransactionBatch
from ledgerline.plans.warehouse import in_summary_month
from ledgerline.session import run_folder
from ledgerline.sources.tables import Warehouse, conform

BASELINE_DAYS = 30


def restate_period(spark: SparkSession, warehouse_dir: str, start: date = date(2025, 3, 1), end: date = DEFAULT_AS_OF,
                   now: datetime = DEFAULT_NOW, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the stored bank-days from ``start`` to ``end`` with figures recomputed from the raw files.

    Stored rows keep their id; bank-days without new figures stay as they are. Added bank-days
    are logged, bank-days whose baseline may have changed are tested for anomalies again, and
    the months they fall in are summarised anew. All tables change together, so a run that
    fails has changed none. Returns each stored bank-day of the period, before and after.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    folder, key, day = run_folder(spark, "restatement"), list(maintenance.DAILY_KEY), F.col("transaction_date")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    stored, log = wh.table("daily_bank_aggregates"), wh.table("data_quality_log")
    batch = TransactionBatch(spark, wh.table("raw_transactions"), now, columns=aggregates.DAILY_INPUT)
    figures = batch.daily.where(day.between(F.lit(start), F.lit(end))).withColumn(
        "transaction_type_breakdown", breakdown_text(F.col("transaction_type_breakdown")))
    ids = stored.groupBy(*key).agg(F.min("id").alias("stored_id"), F.lit(True).alias("was_stored"))
    new = kept("figures", figures.drop("id").join(ids, key, "left"))
    batch.release()
    last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = new.withColumn("id", F.when(F.col("was_stored"), F.col("stored_id")).otherwise(
        F.lit(last + 1) + F.monotonically_increasing_id()))
    after = kept("daily", stored.join(new.select(*key), key, "left_anti").select(*stored.columns).unionByName(
        conform(numbered, "daily_bank_aggregates")))

    until = end + timedelta(days=BASELINE_DAYS)
    tested = anomalies.trailing_baseline_anomalies(
        after.where(day.between(F.lit(start - timedelta(days=BASELINE_DAYS)), F.lit(until))), BASELINE_DAYS)
    flagged = kept("flagged", tested.where(day >= F.lit(start)).withColumn("detected_at", ntz_literal(now)))
    found = wh.table("transaction_anomalies")
    last_found, last_logged = (table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for table in (found, log))
    all_found = kept("anomalies", anomalies.upsert_anomalies(found, flagged, last_found))

    months = [(at // 12, at % 12 + 1) for at in range(start.year * 12 + start.month - 1, until.year * 12 + until.month)]
    touched = day.between(F.lit(date(*months[0], 1)), F.last_day(F.lit(until)))
    summary = kept("months", monthly.monthly_summary(after.where(touched), all_found.where(touched)))
    entries = maintenance.quality_log_entries(new.where("was_stored is null"), now).withColumn(
        "id", F.lit(last_logged + 1) + F.monotonically_increasing_id())
    changes = kept("changes", _changes(stored, after, start, end))
    wh.change(appended={"data_quality_log": entries}, replaced={"daily_bank_aggregates": after, "transaction_anomalies": all_found},
              months={("monthly_bank_summary", *month): in_summary_month(summary, *month) for month in months})
    return changes


def _changes(before: DataFrame, after: DataFrame, start: date, end: date) -> DataFrame:
    def figures(rows: DataFrame, age: str) -> DataFrame:
        return rows.where(F.col("transaction_date").between(F.lit(start), F.lit(end))).select(
            *maintenance.DAILY_KEY, F.col("total_volume").alias(f"{age}_volume"), F.col("transaction_count").alias(f"{age}_count"))

    same = F.col("old_volume").eqNullSafe(F.col("new_volume")) & F.col("old_count").eqNullSafe(F.col("new_count"))
    change = F.when(F.col("old_count").isNull(), "added").when(same, "unchanged").otherwise("restated")
    return figures(after, "new").join(figures(before, "old"), list(maintenance.DAILY_KEY), "left").select(
        *maintenance.DAILY_KEY, "old_volume", "new_volume", "old_count", "new_count", change.alias("change"))


def _restate_sql() -> str:
    from ledgerline.operators.aggregates import PROCESS_TRANSACTIONS_SQL
    return f"""
WITH fresh AS (SELECT * FROM ({PROCESS_TRANSACTIONS_SQL}) WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
old AS (SELECT * FROM daily_bank_aggregates WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
SELECT bank_id, transaction_date, o.total_volume AS old_volume, coalesce(f.total_volume, o.total_volume) AS new_volume,
       o.transaction_count AS old_count, coalesce(f.transaction_count, o.transaction_count) AS new_count,
       CASE WHEN o.bank_id IS NULL THEN 'added' WHEN f.bank_id IS NULL OR (f.total_volume = o.total_volume
            AND f.transaction_count = o.transaction_count) THEN 'unchanged' ELSE 'restated' END AS change
FROM old o FULL JOIN fresh f USING (bank_id, transaction_date)"""


RESTATE_PERIOD_SQL = _restate_sql()
