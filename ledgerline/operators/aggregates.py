"""Bank-day aggregates of transactions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import ntz_literal
from ledgerline.functions.rounding import mean_round, ratio_round
from ledgerline.operators.joins import join_small

DAY_KEY = ("bank_id", "transaction_date")
# The transaction columns that :func:`full_daily_aggregates` reads.
DAILY_INPUT = ("transaction_id", "bank_id", "customer_id", "transaction_type", "amount", "transaction_date")


def with_day(rows: DataFrame) -> DataFrame:
    """Replace the transaction timestamp by its calendar date."""
    return rows.withColumn("transaction_date", F.to_date("transaction_date"))


def exact_median(rows: DataFrame, key=DAY_KEY, value: str = "amount",
                 bucket_width: Decimal = Decimal(100)) -> DataFrame:
    """Exact median per group; the mean of the two middle values for an even count.

    Values are counted per bucket of ``bucket_width`` with map-side combining. A window
    over a group's bucket counts finds the buckets holding the middle ranks; only the
    values of those buckets are counted singly and ordered by a second window. With
    amounts capped at one million, both windows see at most 10,000 rows per group and
    bucket, however many transactions a group holds.
    """
    placed_values = rows.select(*key, value, F.floor(F.col(value) / F.lit(bucket_width)).alias("_b"))
    buckets = placed_values.where(F.col(value).isNotNull()).groupBy(*key, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    run = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (buckets.withColumn("_end", F.sum("_bc").over(run))
              .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*key))))
    wanted = F.array(
        F.struct(F.lit(0).alias("which"), F.floor((F.col("_n") + 1) / 2).alias("rank")),
        F.struct(F.lit(1).alias("which"), (F.floor(F.col("_n") / 2) + 1).alias("rank")))
    targets = (ranked.select(*key, "_b", "_end", (F.col("_end") - F.col("_bc") + 1).alias("_start"),
                             F.explode(wanted).alias("_t"))
               .where((F.col("_start") <= F.col("_t.rank")) & (F.col("_t.rank") <= F.col("_end")))
               .select(*key, "_b", F.col("_t.which").alias("_which"),
                       (F.col("_t.rank") - F.col("_start") + 1).alias("_offset")))
    inside = (join_small(placed_values, targets.select(*key, "_b").distinct(), [*key, "_b"], "left_semi")
              .groupBy(*key, "_b", value).agg(F.count(F.lit(1)).alias("_c")))
    within = Window.partitionBy(*key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    placed = inside.withColumn("_vend", F.sum("_c").over(within))
    hits = placed.join(targets, [*key, "_b"]).where(
        (F.col("_vend") - F.col("_c") + 1 <= F.col("_offset")) & (F.col("_offset") <= F.col("_vend")))
    picked = hits.groupBy(*key).agg(
        F.max(F.when(F.col("_which") == 0, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_which") == 1, F.col(value))).alias("_hi"))
    return picked.select(*key, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def type_counts_map(rows: DataFrame, key=DAY_KEY, type_col: str = "transaction_type") -> DataFrame:
    """Per group, a map of transaction type to its count; null types are left out.

    Lines are counted per (group, type) first, so the list a group collects has one
    entry per distinct type, not per line.
    """
    counts = (rows.where(F.col(type_col).isNotNull())
              .groupBy(*key, type_col).agg(F.count(F.lit(1)).alias("_c")))
    return counts.groupBy(*key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(type_col), F.col("_c")))))
        .alias("transaction_type_breakdown"))


def full_daily_aggregates(normal: DataFrame, quality_score, now: datetime) -> DataFrame:
    """Bank-day measures of processed transactions (timestamps are cut to dates).

    Sums and counts are exact; means, medians, deviations and ratios are rounded half
    to even at two places. ``quality_score`` is the batch's score, stamped on each row.
    """
    rows = with_day(normal)
    base = rows.groupBy(*DAY_KEY).agg(
        F.sum("amount").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"),
        F.min("amount").alias("min_transaction_value"),
        F.max("amount").alias("max_transaction_value"))
    # Distinct values are counted by themselves: together, each row would be shuffled once
    # per counted column with the partial sums of all measures.
    out = (base
           .join(rows.groupBy(*DAY_KEY).agg(F.count_distinct("customer_id").alias("unique_customers")), list(DAY_KEY))
           .join(rows.groupBy(*DAY_KEY).agg(F.count_distinct("transaction_id").alias("unique_transaction_ids")), list(DAY_KEY))
           .join(exact_median(rows), list(DAY_KEY), "left")
           .join(type_counts_map(rows), list(DAY_KEY), "left"))
    vol, cnt, cust = F.col("total_volume"), F.col("transaction_count"), F.col("unique_customers")
    return out.select(
        "bank_id", "transaction_date",
        vol.cast("decimal(20,2)").alias("total_volume"),
        cnt.cast("long").alias("transaction_count"),
        ratio_round(vol, cnt, 2, "half_even", 12).alias("avg_transaction_value"),
        F.bround(F.coalesce(F.col("_std"), F.lit(0.0)), 2).alias("std_transaction_value"),
        F.bround(F.col("median"), 2).cast("decimal(12,2)").alias("median_transaction_value"),
        F.col("min_transaction_value").cast("decimal(12,2)"),
        F.col("max_transaction_value").cast("decimal(12,2)"),
        cust.cast("long").alias("unique_customers"),
        F.col("unique_transaction_ids").cast("long"),
        F.col("transaction_type_breakdown"),
        F.coalesce(ratio_round(cnt, cust, 2, "half_even", 10), F.lit(0).cast("decimal(10,2)"))
        .alias("avg_transactions_per_customer"),
        F.coalesce(ratio_round(vol, cust, 2, "half_even", 14), F.lit(0).cast("decimal(14,2)"))
        .alias("avg_value_per_customer"),
        F.lit(quality_score).cast("decimal(5,2)").alias("data_quality_score"),
        ntz_literal(now).alias("processed_at"))


def light_daily_aggregates(lines: DataFrame, scores: DataFrame, now: datetime) -> DataFrame:
    """Bank-day measures of the daily load per run date: volume, count, mean, sample
    std (null for one line), distinct customers and type counts, plus the run date's
    quality score.

    ``lines`` carry ``run_date``, a decimal ``amount``, the ``transaction_date``
    timestamp and ids and type as given; ``scores`` has one row per ``run_date``.
    """
    key = ["run_date", *DAY_KEY]
    rows = with_day(lines)
    base = rows.groupBy(*key).agg(
        F.sum("amount").alias("_vol"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"))
    # Customers are counted by themselves, so that their shuffle carries no other measure.
    customers = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        F.count_distinct("customer_id").alias("unique_customers"))
    out = (base.join(customers, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
           .join(type_counts_map(rows, key), key, "left")
           .join(scores.select("run_date", "data_quality_score"), "run_date", "left"))
    vol, cnt = F.col("_vol"), F.col("transaction_count")
    return out.select(
        "bank_id", "transaction_date",
        F.bround(vol, 2).cast("decimal(20,2)").alias("total_volume"),
        cnt.cast("long").alias("transaction_count"),
        mean_round(vol, cnt).alias("avg_transaction_value"),
        F.bround(F.col("_std"), 2).alias("std_transaction_value"),
        F.col("unique_customers").cast("long"),
        F.col("transaction_type_breakdown"),
        F.col("data_quality_score").cast("decimal(5,2)"),
        ntz_literal(now).alias("processed_at"),
        "run_date")


TYPE_VOLUME_TYPES = ("TRANSFER", "DEPOSIT", "WITHDRAWAL", "PAYMENT", "UNKNOWN")


def measured_type_volumes(normal: DataFrame) -> DataFrame:
    """Per bank-day, the volume of each transaction type actually processed (one
    aggregate with a conditional sum per type, so no pivot pass is needed)."""
    rows = with_day(normal)
    return rows.groupBy(*DAY_KEY).agg(
        *[F.coalesce(F.sum(F.when(F.col("transaction_type") == t, F.col("amount"))), F.lit(0))
          .cast("decimal(20,2)").alias(f"{t.lower()}_volume") for t in TYPE_VOLUME_TYPES],
        F.sum("amount").cast("decimal(20,2)").alias("total_volume"))


def _process_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    from ledgerline.operators.outliers import OUTLIERS_CTE
    from ledgerline.operators.quality import QUALITY_REPORT_CTE
    return f"""{OUTLIERS_CTE},
{QUALITY_REPORT_CTE},
days AS (SELECT *, CAST(transaction_date AS DATE) AS d FROM normal),
ranked AS (
  SELECT bank_id, d, amount, row_number() OVER (PARTITION BY bank_id, d ORDER BY amount) AS rn,
         count(*) OVER (PARTITION BY bank_id, d) AS n FROM days),
med AS (
  SELECT bank_id, d, CAST(CASE WHEN count(*) = 2 THEN CAST(sum(amount) * 0.5 AS DECIMAL(18,3))
                              ELSE CAST(sum(amount) AS DECIMAL(18,3)) END AS DECIMAL(18,3)) AS median
  FROM ranked WHERE rn IN ((n + 1) // 2, n // 2 + 1) GROUP BY bank_id, d),
types AS (
  SELECT bank_id, d, map_from_entries(list((transaction_type, c) ORDER BY transaction_type)) AS breakdown
  FROM (SELECT bank_id, d, transaction_type, count(*) AS c FROM days GROUP BY ALL) GROUP BY bank_id, d),
base AS (
  SELECT bank_id, d, sum(amount) AS vol, count(*) AS cnt, stddev_samp(CAST(amount AS DOUBLE)) AS sd,
         min(amount) AS mn, max(amount) AS mx, count(DISTINCT customer_id) AS cust,
         count(DISTINCT transaction_id) AS ids
  FROM days GROUP BY bank_id, d)
SELECT b.bank_id, b.d AS transaction_date, CAST(b.vol AS DECIMAL(20,2)) AS total_volume,
       CAST(b.cnt AS BIGINT) AS transaction_count,
       {sql_ratio("b.vol", "b.cnt", 2, "half_even", 12)} AS avg_transaction_value,
       round_even(coalesce(b.sd, 0.0), 2) AS std_transaction_value,
       CAST(round_even(m.median, 2) AS DECIMAL(12,2)) AS median_transaction_value,
       CAST(b.mn AS DECIMAL(12,2)) AS min_transaction_value, CAST(b.mx AS DECIMAL(12,2)) AS max_transaction_value,
       CAST(b.cust AS BIGINT) AS unique_customers, CAST(b.ids AS BIGINT) AS unique_transaction_ids,
       t.breakdown AS transaction_type_breakdown,
       {sql_ratio("b.cnt", "b.cust", 2, "half_even", 10)} AS avg_transactions_per_customer,
       {sql_ratio("b.vol", "b.cust", 2, "half_even", 14)} AS avg_value_per_customer,
       (SELECT quality_score FROM report) AS data_quality_score,
       TIMESTAMP '2025-07-15 00:00:00' AS processed_at
FROM base b JOIN med m USING (bank_id, d) JOIN types t USING (bank_id, d)"""


def _type_breakdown_sql() -> str:
    from ledgerline.operators.outliers import OUTLIERS_CTE
    return f"""{OUTLIERS_CTE}
SELECT bank_id, CAST(transaction_date AS DATE) AS transaction_date, transaction_type,
       CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_volume
FROM normal GROUP BY ALL"""


PROCESS_TRANSACTIONS_SQL = _process_sql()
TYPE_BREAKDOWN_SQL = _type_breakdown_sql()


def _type_volumes_sql() -> str:
    from ledgerline.operators.outliers import OUTLIERS_CTE
    cols = ",\n       ".join(
        f"CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = '{t}'), 0) AS DECIMAL(20,2)) AS {t.lower()}_volume"
        for t in TYPE_VOLUME_TYPES)
    return f"""{OUTLIERS_CTE}
SELECT bank_id, CAST(transaction_date AS DATE) AS transaction_date,
       {cols},
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_volume
FROM normal GROUP BY ALL"""


MEASURED_TYPE_VOLUMES_SQL = _type_volumes_sql()
