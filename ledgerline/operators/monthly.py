"""Per-bank monthly summary of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.rounding import ratio_round

SUMMARY_KEY = ("bank_id", "year", "month")


def _with_month(df: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return df.withColumn("year", F.year(d).cast("int")).withColumn("month", F.month(d).cast("int"))


def monthly_summary(daily: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per bank and month with daily rows: sums, means (nulls ignored, half up
    at 2 places), extremes, population volatility (4 places), active days, mean
    quality and the month's stored anomaly rows."""
    rows = _with_month(daily)
    vol = F.col("total_volume").cast("decimal(38,2)")
    agg = rows.groupBy(*SUMMARY_KEY).agg(
        F.sum(vol).alias("_vol"), F.count("total_volume").alias("_nvol"),
        F.sum("transaction_count").alias("_tx"), F.count("transaction_count").alias("_ntx"),
        F.sum("unique_customers").alias("_cust"),
        F.sum("avg_transaction_value").alias("_atv"), F.count("avg_transaction_value").alias("_natv"),
        F.max("total_volume").alias("_max"), F.min("total_volume").alias("_min"),
        F.stddev_pop(F.col("total_volume").cast("double")).alias("_sd"),
        F.count_distinct("transaction_date").alias("_days"),
        F.sum("data_quality_score").alias("_qs"), F.count("data_quality_score").alias("_nq"))
    counts = _with_month(anomalies).groupBy(*SUMMARY_KEY).agg(F.count(F.lit(1)).alias("_anom"))
    out = agg.join(counts, list(SUMMARY_KEY), "left")
    return out.select(
        "bank_id", "year", "month",
        cal.month_name(F.make_date(F.col("year"), F.col("month"), F.lit(1))).alias("month_name"),
        F.col("_vol").cast("decimal(20,2)").alias("total_monthly_volume"),
        F.col("_tx").cast("long").alias("total_monthly_transactions"),
        ratio_round(F.col("_vol"), F.col("_nvol"), 2, "half_up", 18).alias("avg_daily_volume"),
        ratio_round(F.col("_tx"), F.col("_ntx"), 2, "half_up", 12).alias("avg_daily_transactions"),
        F.col("_cust").cast("long").alias("unique_monthly_customers"),
        ratio_round(F.col("_atv"), F.col("_natv"), 2, "half_up", 12).alias("avg_transaction_value"),
        F.col("_max").cast("decimal(18,2)").alias("max_daily_volume"),
        F.col("_min").cast("decimal(18,2)").alias("min_daily_volume"),
        F.round(F.col("_sd"), 4).cast("decimal(22,4)").alias("volume_volatility"),
        F.col("_days").cast("int").alias("active_days_in_month"),
        ratio_round(F.col("_qs"), F.col("_nq"), 2, "half_up", 5).alias("avg_data_quality_score"),
        F.coalesce(F.col("_anom"), F.lit(0)).cast("int").alias("anomaly_count"))


def _monthly_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    return f"""
WITH d AS (SELECT *, CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month
           FROM daily_bank_aggregates),
b AS (
  SELECT bank_id, year, month, sum(total_volume) AS vol, count(total_volume) AS nvol,
         sum(transaction_count) AS tx, count(transaction_count) AS ntx, sum(unique_customers) AS cust,
         sum(avg_transaction_value) AS atv, count(avg_transaction_value) AS natv,
         max(total_volume) AS mx, min(total_volume) AS mn, stddev_pop(CAST(total_volume AS DOUBLE)) AS sd,
         count(DISTINCT transaction_date) AS days, sum(data_quality_score) AS qs, count(data_quality_score) AS nq
  FROM d GROUP BY ALL),
a AS (SELECT bank_id, CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
             count(*) AS anom FROM transaction_anomalies GROUP BY ALL)
SELECT bank_id, year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
       CAST(vol AS DECIMAL(20,2)) AS total_monthly_volume, CAST(tx AS BIGINT) AS total_monthly_transactions,
       {sql_ratio("vol", "nvol", 2, "half_up", 18)} AS avg_daily_volume,
       {sql_ratio("tx", "ntx", 2, "half_up", 12)} AS avg_daily_transactions,
       CAST(cust AS BIGINT) AS unique_monthly_customers,
       {sql_ratio("atv", "natv", 2, "half_up", 12)} AS avg_transaction_value,
       CAST(mx AS DECIMAL(18,2)) AS max_daily_volume, CAST(mn AS DECIMAL(18,2)) AS min_daily_volume,
       CAST(round(sd, 4) AS DECIMAL(22,4)) AS volume_volatility, CAST(days AS INT) AS active_days_in_month,
       {sql_ratio("qs", "nq", 2, "half_up", 5)} AS avg_data_quality_score,
       CAST(coalesce(anom, 0) AS INT) AS anomaly_count
FROM b LEFT JOIN a USING (bank_id, year, month)"""


MONTHLY_SUMMARY_HISTORY_SQL = _monthly_sql()
