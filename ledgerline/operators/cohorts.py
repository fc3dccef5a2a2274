"""Customers grouped by the month of their first transaction at a bank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rounding import ratio_round

CUSTOMER = ("bank_id", "customer_id")


def customer_months(transactions: DataFrame) -> DataFrame:
    """What each customer moved at a bank in a month."""
    month = F.trunc("transaction_date", "month").alias("activity_month")
    return transactions.groupBy(*CUSTOMER, month).agg(F.sum("amount").cast("decimal(20,2)").alias("volume"))


def first_dates(transactions: DataFrame) -> DataFrame:
    """The day of each customer's first transaction at a bank."""
    return transactions.groupBy(*CUSTOMER).agg(F.to_date(F.min("transaction_date")).alias("first_date"))


def customer_cohorts(months: DataFrame, firsts: DataFrame) -> DataFrame:
    """Active customers and volume of every cohort in its own and each later month.

    ``months`` and ``firsts`` may hold several rows for a customer, from files that arrived at
    different times: volumes add up and the earliest date counts.
    """
    cohort = F.trunc(F.min("first_date"), "month").alias("cohort_month")
    members = firsts.groupBy(*CUSTOMER).agg(cohort)
    active = months.groupBy(*CUSTOMER, "activity_month").agg(F.sum("volume").alias("volume")).join(members, list(CUSTOMER))
    key = ["bank_id", "cohort_month", "activity_month"]
    figures = active.groupBy(*key).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("volume").alias("total_volume"))
    last = months.agg(F.max("activity_month")).first()[0]
    every_month = F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("activity_month")
    sizes = members.groupBy("bank_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    rows = sizes.select("*", every_month).join(figures, key, "left").na.fill(0, ["active_customers"])
    rate = ratio_round(F.col("active_customers") * 100, F.col("cohort_customers"), 1, "half_even", 10).cast("double")
    return rows.select(*key, "cohort_customers", "active_customers",
                       F.coalesce("total_volume", F.lit(0)).cast("decimal(20,2)").alias("total_volume"), rate.alias("retention_rate"))


def _cohorts_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    from ledgerline.operators.cleaning import DEDUPLICATED_CTE
    return f"""
WITH {DEDUPLICATED_CTE},
t AS (SELECT bank_id, customer_id, amount, CAST(date_trunc('month', transaction_date) AS DATE) AS m,
             min(CAST(date_trunc('month', transaction_date) AS DATE)) OVER (PARTITION BY bank_id, customer_id) AS c FROM deduplicated),
sizes AS (SELECT bank_id, c, count(DISTINCT customer_id) AS n FROM t GROUP BY ALL),
grid AS (SELECT bank_id, c, n, CAST(unnest(generate_series(c, (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes),
figures AS (SELECT bank_id, c, m, count(DISTINCT customer_id) AS active, sum(amount) AS volume FROM t GROUP BY ALL)
SELECT bank_id, c AS cohort_month, m AS activity_month, n AS cohort_customers, coalesce(active, 0) AS active_customers,
       CAST(coalesce(volume, 0) AS DECIMAL(20,2)) AS total_volume,
       CAST({sql_ratio("coalesce(active, 0) * 100", "n", 1)} AS DOUBLE) AS retention_rate
FROM grid LEFT JOIN figures USING (bank_id, c, m)"""


CUSTOMER_COHORTS_SQL = _cohorts_sql()
