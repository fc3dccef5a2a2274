"""Profiles of customers at their banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_small

#: Share of a bank's customers in the two upper tiers.
HIGH_SHARE, MEDIUM_SHARE = 0.15, 0.35


def customer_activity(transactions: DataFrame) -> DataFrame:
    """First and last date, active days, count and volume of each customer at each bank."""
    day = F.to_date("transaction_date")
    daily = transactions.groupBy("bank_id", "customer_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume"))
    return daily.groupBy("bank_id", "customer_id").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("long").alias("transaction_count"), F.sum("volume").cast("decimal(20,2)").alias("total_volume"))


def in_rank_order(activity: DataFrame) -> DataFrame:
    """The rows dealt out by bank and falling volume, with the number of their ``part``.

    Each part is a range of that order, so a large bank spreads over many. Store the result
    before ranking, since parts may be cut elsewhere when they are computed again.
    """
    return activity.repartitionByRange("bank_id", F.desc("total_volume"), "customer_id").withColumn("part", F.spark_partition_id())


def ranked(ordered: DataFrame) -> DataFrame:
    """``value_rank`` within the bank, largest volume first and then by customer_id, and ``value_tier``.

    Rows are numbered within their part, and the bank's customers in earlier parts are added,
    so no task sorts a whole bank.
    """
    sizes = ordered.groupBy("bank_id", "part").agg(F.count(F.lit(1)).alias("size"))
    bank = Window.partitionBy("bank_id")  # one row for each part of the bank
    before = F.sum("size").over(bank.orderBy("part")) - F.col("size")
    offsets = sizes.select("bank_id", "part", before.alias("before"), F.sum("size").over(bank).alias("customers"))
    place = F.row_number().over(Window.partitionBy("bank_id", "part").orderBy(F.desc("total_volume"), "customer_id"))
    rows = join_small(ordered.withColumn("place", place), offsets, ["bank_id", "part"])
    rank, customers = F.col("before") + F.col("place"), F.col("customers").cast("double")
    high, medium = F.floor(customers * HIGH_SHARE), F.floor(customers * MEDIUM_SHARE)
    tier = F.when(rank <= high, "high_value").when(rank <= high + medium, "medium_value").otherwise("regular")
    return rows.select("bank_id", "customer_id", "first_date", "last_date", "active_days", "transaction_count",
                       "total_volume", rank.cast("long").alias("value_rank"), tier.alias("value_tier"))


def _profiles_sql() -> str:
    from ledgerline.operators.cleaning import DEDUPLICATED_CTE
    return f"""WITH {DEDUPLICATED_CTE},
c AS (SELECT bank_id, customer_id, min(CAST(transaction_date AS DATE)) AS first_date,
             max(CAST(transaction_date AS DATE)) AS last_date,
             CAST(count(DISTINCT CAST(transaction_date AS DATE)) AS BIGINT) AS active_days,
             CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_volume
      FROM deduplicated GROUP BY bank_id, customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY total_volume DESC, customer_id) AS value_rank,
             CAST(count(*) OVER (PARTITION BY bank_id) AS DOUBLE) AS n FROM c)
SELECT bank_id, customer_id, first_date, last_date, active_days, transaction_count, total_volume, value_rank,
       CASE WHEN value_rank <= floor(n * CAST(0.15 AS DOUBLE)) THEN 'high_value'
            WHEN value_rank <= floor(n * CAST(0.15 AS DOUBLE)) + floor(n * CAST(0.35 AS DOUBLE)) THEN 'medium_value'
            ELSE 'regular' END AS value_tier
FROM r"""


CUSTOMER_PROFILES_SQL = _profiles_sql()
