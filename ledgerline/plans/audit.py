"""What was loaded, what is missing, and what a load would bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import light_survivors
from ledgerline.plans.loads import LOAD_SQL
from ledgerline.sources.tables import Warehouse


def load_audit(spark: SparkSession, warehouse_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every bank-day that files, fact table or quality log know, or that a bank's calendar expects.

    A bank's calendar runs from its first to its last stored date. The sources are counted by
    themselves, stacked and added up once per bank-day, so no two of them are joined.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    lines = light_survivors(wh.table("raw_transactions")).where("survives")
    in_files = lines.groupBy("bank_id", F.to_date("ts").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("file_lines"), F.min("run_date").alias("first_run_date"))
    daily = wh.table("daily_bank_aggregates")
    loaded = daily.select("bank_id", "transaction_date", F.lit(True).alias("is_loaded"))
    expected = daily.groupBy("bank_id").agg(F.min("transaction_date").alias("a"), F.max("transaction_date").alias("b")).select(
        "bank_id", F.explode(F.sequence("a", "b")).alias("transaction_date"))
    logged = wh.table("data_quality_log").where("bank_id is not null").groupBy(
        "bank_id", F.col("processing_date").alias("transaction_date")).agg(F.count(F.lit(1)).alias("log_entries"))
    known = in_files
    for source in (loaded, expected, logged):
        known = known.unionByName(source, allowMissingColumns=True)
    found = known.groupBy("bank_id", "transaction_date").agg(
        F.coalesce(F.sum("file_lines"), F.lit(0)).alias("file_lines"), F.min("first_run_date").alias("first_run_date"),
        F.coalesce(F.bool_or("is_loaded"), F.lit(False)).alias("is_loaded"),
        F.coalesce(F.sum("log_entries"), F.lit(0)).alias("log_entries"))
    status = (F.when(~F.col("is_loaded") & (F.col("file_lines") > 0), "not_loaded").when(~F.col("is_loaded"), "missing")
              .when(F.col("log_entries") == 0, "not_logged").when(F.col("log_entries") > 1, "logged_repeatedly").otherwise("complete"))
    return found.withColumn("status", status)


LOAD_AUDIT_SQL = LOAD_SQL["late_row_losses"].partition("per_run AS")[0] + """
f AS (SELECT bank_id, d AS transaction_date, count(*) AS n, min(run_date) AS first_run_date FROM surv GROUP BY ALL),
l AS (SELECT bank_id, processing_date AS transaction_date, count(*) AS n FROM data_quality_log
      WHERE bank_id IS NOT NULL GROUP BY ALL),
e AS (SELECT bank_id, CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE)
        AS transaction_date FROM daily_bank_aggregates GROUP BY bank_id),
k AS (SELECT bank_id, transaction_date FROM f UNION SELECT bank_id, transaction_date FROM l UNION SELECT * FROM e
      UNION SELECT * FROM existing),
a AS (SELECT k.*, CAST(coalesce(f.n, 0) AS BIGINT) AS file_lines, f.first_run_date, x.bank_id IS NOT NULL AS is_loaded,
             CAST(coalesce(l.n, 0) AS BIGINT) AS log_entries
      FROM k LEFT JOIN f USING (bank_id, transaction_date) LEFT JOIN l USING (bank_id, transaction_date)
      LEFT JOIN existing x ON x.bank_id = k.bank_id AND x.transaction_date = k.transaction_date)
SELECT *, CASE WHEN NOT is_loaded AND file_lines > 0 THEN 'not_loaded' WHEN NOT is_loaded THEN 'missing'
               WHEN log_entries = 0 THEN 'not_logged' WHEN log_entries > 1 THEN 'logged_repeatedly' ELSE 'complete' END AS status
FROM a"""
