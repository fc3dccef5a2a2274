"""Reports over the warehouse fact table ``daily_bank_aggregates``.

Every report filters a date range first (pushed to the Parquet scan), aggregates to
one row per bank or date, and only then ranks; the unpartitioned rank windows run over
those small aggregates, never over bank-day rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.labels import quality_level
from ledgerline.functions.rounding import ratio_round


def in_days(daily: DataFrame, as_of: date, days_back: int) -> DataFrame:
    """Rows dated from as_of - days_back to as_of inclusive."""
    d = F.col("transaction_date")
    return daily.where((d >= F.lit(as_of - timedelta(days=days_back))) & (d <= F.lit(as_of)))


def in_month(daily: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one calendar month, as a half-open range the scan can prune on."""
    start = date(year, month, 1)
    end = date(year + (month == 12), month % 12 + 1, 1)
    d = F.col("transaction_date")
    return daily.where((d >= F.lit(start)) & (d < F.lit(end)))


def rank_desc(col: str) -> "F.Column":
    """1 + number of rows with a strictly larger value; nulls rank last."""
    return F.rank().over(Window.orderBy(F.col(col).desc_nulls_last())).cast("int")


def _mean(col: str) -> "F.Column":
    return F.avg(F.col(col).cast("double"))


def top_banks(daily: DataFrame, as_of: date, k: int = 5) -> DataFrame:
    """The k banks with the largest volume over the eight dates ending at as_of."""
    per_bank = in_days(daily, as_of, 7).groupBy("bank_id").agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_transaction_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        _mean("avg_transaction_value").alias("average_transaction_value"),
        F.count_distinct("transaction_date").cast("long").alias("active_days"),
        F.max("transaction_date").alias("latest_transaction_date"))
    return per_bank.orderBy(F.col("total_transaction_volume").desc(), F.col("bank_id")).limit(k)


def weekly_bank_ranking(daily: DataFrame, as_of: date, k: int = 5) -> DataFrame:
    """Banks ranked by last week's volume, ties at k kept, with activity pattern."""
    per_bank = in_days(daily, as_of, 7).groupBy("bank_id").agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        _mean("avg_transaction_value").alias("avg_transaction_value"),
        F.count_distinct("transaction_date").cast("long").alias("active_days"),
        F.stddev_pop(F.col("total_volume").cast("double")).alias("volume_volatility"))
    days = F.col("active_days")
    ranked = per_bank.withColumn("volume_rank", rank_desc("total_volume")).where(F.col("volume_rank") <= k)
    return ranked.select(
        "volume_rank", "bank_id", "total_volume", "total_transactions", "avg_transaction_value",
        "active_days",
        F.when(days == 7, "Consistent").when(days >= 5, "Regular").otherwise("Irregular").alias("activity_pattern"),
        F.coalesce(F.col("volume_volatility"), F.lit(0.0)).alias("volume_volatility"))


def monthly_value_per_customer(daily: DataFrame, year: int, month: int) -> DataFrame:
    """Per bank, the month's volume per (daily) customer, highest first."""
    per_bank = in_month(daily, year, month).groupBy("bank_id").agg(
        F.sum("total_volume").alias("_vol"),
        F.sum("unique_customers").alias("_cust"),
        _mean("avg_transaction_value").alias("avg_individual_transaction_value"),
        F.count(F.lit(1)).cast("long").alias("active_days_in_month"))
    ratio = F.when(F.col("_cust") != 0, F.col("_vol").cast("double") / F.col("_cust").cast("double"))
    out = per_bank.select(
        "bank_id", F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
        cal.month_name(F.lit(date(year, month, 1))).alias("month_name"),
        ratio.alias("avg_transaction_value_per_customer"),
        F.col("_vol").cast("decimal(30,2)").alias("total_monthly_volume"),
        F.col("_cust").cast("long").alias("total_unique_customers"),
        "avg_individual_transaction_value", "active_days_in_month")
    return out.orderBy(F.col("avg_transaction_value_per_customer").desc_nulls_last(), "bank_id")


def monthly_customer_segments(daily: DataFrame, year: int, month: int, high: float = 10000,
                              medium: float = 5000) -> DataFrame:
    """Banks of one month segmented by value per customer (SQL rounding, half up)."""
    per_bank = in_month(daily, year, month).groupBy("bank_id").agg(
        F.sum("total_volume").alias("_vol"),
        F.sum("unique_customers").alias("_cust"),
        F.sum("transaction_count").alias("_tx"),
        F.count_distinct("transaction_date").alias("_days"),
        _mean("avg_transaction_value").alias("avg_individual_transaction"),
        F.max("data_quality_score").alias("_best"))
    vpc = ratio_round(F.col("_vol"), F.col("_cust"), 2, "half_up", 20)
    return per_bank.select(
        "bank_id", F.lit(f"{year:04d}-{month:02d}").alias("year_month"),
        F.col("_vol").cast("decimal(30,2)").alias("monthly_volume"),
        F.col("_cust").cast("long").alias("total_customers"),
        F.col("_tx").cast("long").alias("total_transactions"),
        F.col("_days").cast("long").alias("active_days"),
        "avg_individual_transaction",
        vpc.alias("avg_value_per_customer"),
        ratio_round(F.col("_tx"), F.col("_cust"), 2, "half_up", 20).alias("avg_transactions_per_customer"),
        ratio_round(F.col("_vol"), F.col("_days"), 2, "half_up", 20).alias("avg_daily_volume"),
        F.round(F.col("_best"), 1).cast("decimal(4,1)").alias("data_quality_percentage"),
        F.when(vpc >= F.lit(high), "High Value").when(vpc >= F.lit(medium), "Medium Value")
        .otherwise("Standard Value").alias("customer_segment"))


def bank_comparison(daily: DataFrame, as_of: date) -> DataFrame:
    """Banks over the last 90 days with volume and customer-reach ranks."""
    per_bank = in_days(daily, as_of, 90).groupBy("bank_id").agg(
        F.count_distinct("transaction_date").cast("long").alias("total_active_days"),
        F.sum("total_volume").cast("decimal(30,2)").alias("total_lifetime_volume"),
        _mean("total_volume").alias("avg_daily_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        _mean("avg_transaction_value").alias("avg_transaction_size"),
        F.sum("unique_customers").cast("long").alias("total_customer_interactions"),
        F.sum("data_quality_score").alias("_qs"), F.count("data_quality_score").alias("_qn"))
    vol, cust = F.col("total_lifetime_volume"), F.col("total_customer_interactions")
    out = per_bank.select(
        "bank_id", "total_active_days", "total_lifetime_volume", "avg_daily_volume",
        "total_transactions", "avg_transaction_size", "total_customer_interactions",
        F.when(cust != 0, vol.cast("double") / cust.cast("double")).alias("lifetime_value_per_customer"),
        ratio_round(F.col("_qs"), F.col("_qn"), 1, "half_up", 4).alias("avg_data_quality"),
        rank_desc("total_lifetime_volume").alias("volume_rank"),
        rank_desc("total_customer_interactions").alias("customer_reach_rank"))
    return out.orderBy(F.col("total_lifetime_volume").desc(), "bank_id")


def time_series(daily: DataFrame, as_of: date) -> DataFrame:
    """Bank-days of the last 180 days with the Sunday-first calendar, newest first."""
    d = F.col("transaction_date")
    return in_days(daily, as_of, 180).select(
        "transaction_date", "bank_id", "total_volume", "transaction_count", "avg_transaction_value",
        "unique_customers", "data_quality_score",
        cal.sunday_day_of_week(d).alias("day_of_week"), cal.day_name(d).alias("day_name"),
        cal.sunday_week_number(d).alias("week_number"), F.month(d).cast("int").alias("month_number"),
        F.quarter(d).cast("int").alias("quarter_number")
    ).orderBy(d.desc(), "bank_id")


def bank_performance_ranking(daily: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    """Profiled banks active in the last 90 days, ranked by volume, quality and reach."""
    per_bank = in_days(daily, as_of, 90).groupBy("bank_id").agg(
        F.count_distinct("transaction_date").cast("long").alias("total_active_days"),
        F.sum("total_volume").cast("decimal(30,2)").alias("lifetime_total_volume"),
        _mean("total_volume").alias("avg_daily_volume"),
        F.sum("transaction_count").cast("long").alias("lifetime_transactions"),
        _mean("avg_transaction_value").alias("avg_transaction_value"),
        F.sum("unique_customers").cast("long").alias("total_customer_interactions"),
        _mean("data_quality_score").alias("avg_data_quality"),
        # Doubles of equal means can differ in the last place; an exact quotient ranks ties alike.
        (F.sum("data_quality_score").cast("decimal(26,2)") / F.count("data_quality_score").cast("decimal(11,0)"))
        .alias("exact_quality"))
    joined = per_bank.join(profiles.select("bank_id", "bank_name", "bank_type", "regulatory_tier"),
                           "bank_id", "inner")
    return joined.select(
        "bank_id", "bank_name", "bank_type", "regulatory_tier", "total_active_days",
        "lifetime_total_volume", "avg_daily_volume", "lifetime_transactions", "avg_transaction_value",
        "total_customer_interactions", "avg_data_quality",
        rank_desc("lifetime_total_volume").alias("volume_rank"),
        rank_desc("exact_quality").alias("quality_rank"),
        rank_desc("total_customer_interactions").alias("customer_reach_rank"))


def daily_volume_summary(daily: DataFrame) -> DataFrame:
    """System-wide totals per date with the spread of bank volumes, newest first."""
    per_day = daily.groupBy("transaction_date").agg(
        F.count_distinct("bank_id").cast("long").alias("active_banks"),
        F.sum("total_volume").cast("decimal(30,2)").alias("system_total_volume"),
        F.sum("transaction_count").cast("long").alias("system_total_transactions"),
        F.sum("unique_customers").cast("long").alias("system_total_customers"),
        _mean("avg_transaction_value").alias("system_avg_transaction_value"),
        _mean("data_quality_score").alias("avg_data_quality_score"),
        F.max("total_volume").cast("decimal(20,2)").alias("max_bank_volume"),
        F.min("total_volume").cast("decimal(20,2)").alias("min_bank_volume"),
        F.stddev_pop(F.col("total_volume").cast("double")).alias("volume_std_deviation"))
    return per_day.orderBy(F.col("transaction_date").desc())


def quality_log_summary(log: DataFrame) -> DataFrame:
    """Per processing date of the quality log: entries, mean score and the share (in
    percent, half even at 1 place) of each quality level among the entries."""
    levels = ("EXCELLENT", "GOOD", "ACCEPTABLE", "POOR")
    agg = log.groupBy("processing_date").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count("bank_id").cast("long").alias("bank_entries"),
        _mean("quality_score").alias("avg_quality_score"),
        *[F.count_if(F.col("quality_level") == lv).alias(f"_{lv}") for lv in levels])
    return agg.select(
        "processing_date", "entries", "bank_entries", "avg_quality_score",
        *[ratio_round(F.col(f"_{lv}") * 100, F.col("entries"), 1, "half_even", 5).cast("double")
          .alias(f"{lv.lower()}_share") for lv in levels]
    ).orderBy("processing_date")


def quality_levels(daily: DataFrame) -> DataFrame:
    """Every stored bank-day with the quality level of its score."""
    return daily.select("bank_id", "transaction_date", "data_quality_score",
                        quality_level(F.col("data_quality_score")).alias("quality_level"))


# DuckDB statements of the reports at their default parameters, for testing.
def _report_sql() -> dict[str, str]:
    from ledgerline.functions.rounding import sql_ratio
    week = "transaction_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-31'"
    quarter = "transaction_date BETWEEN DATE '2024-12-31' AND DATE '2025-03-31'"
    march = "transaction_date >= DATE '2025-03-01' AND transaction_date < DATE '2025-04-01'"
    return {
        "top_banks": f"""
SELECT bank_id, CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_transaction_volume,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       avg(CAST(avg_transaction_value AS DOUBLE)) AS average_transaction_value,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days,
       max(transaction_date) AS latest_transaction_date
FROM daily_bank_aggregates WHERE {week}
GROUP BY bank_id ORDER BY total_transaction_volume DESC, bank_id LIMIT 5""",
        "weekly_bank_ranking": f"""
WITH b AS (
  SELECT bank_id, CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_volume,
         CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
         avg(CAST(avg_transaction_value AS DOUBLE)) AS avg_transaction_value,
         CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days,
         coalesce(stddev_pop(CAST(total_volume AS DOUBLE)), 0.0) AS volume_volatility
  FROM daily_bank_aggregates WHERE {week} GROUP BY bank_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_volume DESC) AS INT) AS volume_rank FROM b)
SELECT volume_rank, bank_id, total_volume, total_transactions, avg_transaction_value, active_days,
       CASE WHEN active_days = 7 THEN 'Consistent' WHEN active_days >= 5 THEN 'Regular' ELSE 'Irregular' END
         AS activity_pattern, volume_volatility
FROM r WHERE volume_rank <= 5""",
        "monthly_value_per_customer": f"""
SELECT bank_id, 2025 AS year, 3 AS month, 'March' AS month_name,
       CASE WHEN sum(unique_customers) <> 0 THEN CAST(sum(total_volume) AS DOUBLE) / sum(unique_customers) END
         AS avg_transaction_value_per_customer,
       CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_monthly_volume,
       CAST(sum(unique_customers) AS BIGINT) AS total_unique_customers,
       avg(CAST(avg_transaction_value AS DOUBLE)) AS avg_individual_transaction_value,
       CAST(count(*) AS BIGINT) AS active_days_in_month
FROM daily_bank_aggregates WHERE {march} GROUP BY bank_id
ORDER BY avg_transaction_value_per_customer DESC NULLS LAST, bank_id""",
        "monthly_customer_segments": f"""
WITH b AS (
  SELECT bank_id, sum(total_volume) AS vol, sum(unique_customers) AS cust, sum(transaction_count) AS tx,
         count(DISTINCT transaction_date) AS days, avg(CAST(avg_transaction_value AS DOUBLE)) AS ait,
         max(data_quality_score) AS best
  FROM daily_bank_aggregates WHERE {march} GROUP BY bank_id),
v AS (SELECT *, {sql_ratio("vol", "cust", 2, "half_up", 20)} AS vpc FROM b)
SELECT bank_id, '2025-03' AS year_month, CAST(vol AS DECIMAL(30,2)) AS monthly_volume,
       CAST(cust AS BIGINT) AS total_customers, CAST(tx AS BIGINT) AS total_transactions,
       CAST(days AS BIGINT) AS active_days, ait AS avg_individual_transaction, vpc AS avg_value_per_customer,
       {sql_ratio("tx", "cust", 2, "half_up", 20)} AS avg_transactions_per_customer,
       {sql_ratio("vol", "days", 2, "half_up", 20)} AS avg_daily_volume,
       CAST(round(best, 1) AS DECIMAL(4,1)) AS data_quality_percentage,
       CASE WHEN vpc >= 10000 THEN 'High Value' WHEN vpc >= 5000 THEN 'Medium Value' ELSE 'Standard Value' END
         AS customer_segment
FROM v""",
        "bank_comparison": f"""
WITH b AS (
  SELECT bank_id, CAST(count(DISTINCT transaction_date) AS BIGINT) AS total_active_days,
         CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_lifetime_volume,
         avg(CAST(total_volume AS DOUBLE)) AS avg_daily_volume,
         CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
         avg(CAST(avg_transaction_value AS DOUBLE)) AS avg_transaction_size,
         CAST(sum(unique_customers) AS BIGINT) AS total_customer_interactions,
         sum(data_quality_score) AS qs, count(data_quality_score) AS qn
  FROM daily_bank_aggregates WHERE {quarter} GROUP BY bank_id)
SELECT bank_id, total_active_days, total_lifetime_volume, avg_daily_volume, total_transactions,
       avg_transaction_size, total_customer_interactions,
       CASE WHEN total_customer_interactions <> 0
            THEN CAST(total_lifetime_volume AS DOUBLE) / total_customer_interactions END
         AS lifetime_value_per_customer,
       {sql_ratio("qs", "qn", 1, "half_up", 4)} AS avg_data_quality,
       CAST(rank() OVER (ORDER BY total_lifetime_volume DESC) AS INT) AS volume_rank,
       CAST(rank() OVER (ORDER BY total_customer_interactions DESC NULLS LAST) AS INT) AS customer_reach_rank
FROM b ORDER BY total_lifetime_volume DESC, bank_id""",
        "time_series": """
SELECT transaction_date, bank_id, total_volume, transaction_count, avg_transaction_value, unique_customers,
       data_quality_score, CAST(dayofweek(transaction_date) + 1 AS INT) AS day_of_week,
       strftime(transaction_date, '%A') AS day_name, CAST(strftime(transaction_date, '%U') AS INT) AS week_number,
       CAST(month(transaction_date) AS INT) AS month_number, CAST(quarter(transaction_date) AS INT) AS quarter_number
FROM daily_bank_aggregates WHERE transaction_date BETWEEN DATE '2024-10-02' AND DATE '2025-03-31'
ORDER BY transaction_date DESC, bank_id""",
        "bank_performance_ranking": f"""
WITH b AS (
  SELECT bank_id, CAST(count(DISTINCT transaction_date) AS BIGINT) AS total_active_days,
         CAST(sum(total_volume) AS DECIMAL(30,2)) AS lifetime_total_volume,
         avg(CAST(total_volume AS DOUBLE)) AS avg_daily_volume,
         CAST(sum(transaction_count) AS BIGINT) AS lifetime_transactions,
         avg(CAST(avg_transaction_value AS DOUBLE)) AS avg_transaction_value,
         CAST(sum(unique_customers) AS BIGINT) AS total_customer_interactions,
         avg(CAST(data_quality_score AS DOUBLE)) AS avg_data_quality
  FROM daily_bank_aggregates WHERE {quarter} GROUP BY bank_id),
j AS (SELECT b.*, p.bank_name, p.bank_type, p.regulatory_tier FROM b JOIN bank_profiles p USING (bank_id))
SELECT bank_id, bank_name, bank_type, regulatory_tier, total_active_days, lifetime_total_volume,
       avg_daily_volume, lifetime_transactions, avg_transaction_value, total_customer_interactions,
       avg_data_quality,
       CAST(rank() OVER (ORDER BY lifetime_total_volume DESC) AS INT) AS volume_rank,
       CAST(rank() OVER (ORDER BY avg_data_quality DESC NULLS LAST) AS INT) AS quality_rank,
       CAST(rank() OVER (ORDER BY total_customer_interactions DESC NULLS LAST) AS INT) AS customer_reach_rank
FROM j""",
        "daily_volume_summary": """
SELECT transaction_date, CAST(count(DISTINCT bank_id) AS BIGINT) AS active_banks,
       CAST(sum(total_volume) AS DECIMAL(30,2)) AS system_total_volume,
       CAST(sum(transaction_count) AS BIGINT) AS system_total_transactions,
       CAST(sum(unique_customers) AS BIGINT) AS system_total_customers,
       avg(CAST(avg_transaction_value AS DOUBLE)) AS system_avg_transaction_value,
       avg(CAST(data_quality_score AS DOUBLE)) AS avg_data_quality_score,
       CAST(max(total_volume) AS DECIMAL(20,2)) AS max_bank_volume,
       CAST(min(total_volume) AS DECIMAL(20,2)) AS min_bank_volume,
       stddev_pop(CAST(total_volume AS DOUBLE)) AS volume_std_deviation
FROM daily_bank_aggregates GROUP BY transaction_date ORDER BY transaction_date DESC""",
        "quality_levels": """
SELECT bank_id, transaction_date, data_quality_score,
       CASE WHEN data_quality_score >= 95 THEN 'EXCELLENT' WHEN data_quality_score >= 85 THEN 'GOOD'
            WHEN data_quality_score >= 75 THEN 'ACCEPTABLE' ELSE 'POOR' END AS quality_level
FROM daily_bank_aggregates""",
    }


REPORT_SQL = _report_sql()


def _log_summary_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    shares = ",\n       ".join(
        f"CAST({sql_ratio(f'count(*) FILTER (WHERE quality_level = {chr(39)}{lv}{chr(39)}) * 100', 'count(*)', 1, 'half_even', 5)} AS DOUBLE) AS {lv.lower()}_share"
        for lv in ("EXCELLENT", "GOOD", "ACCEPTABLE", "POOR"))
    return f"""
SELECT processing_date, CAST(count(*) AS BIGINT) AS entries, CAST(count(bank_id) AS BIGINT) AS bank_entries,
       avg(CAST(quality_score AS DOUBLE)) AS avg_quality_score,
       {shares}
FROM data_quality_log GROUP BY processing_date ORDER BY processing_date"""


QUALITY_LOG_SUMMARY_SQL = _log_summary_sql()
