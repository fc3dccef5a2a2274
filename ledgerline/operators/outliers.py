"""Per-transaction amount outliers against the bank's statistics in the batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG, ProcessingConfig
from ledgerline.functions.parsing import ntz_literal, strip_space
from ledgerline.operators.joins import join_small


def with_amount_zscore(rows: DataFrame, config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``amount_zscore``: |amount - bank mean| / bank sample std, 0 without spread.

    Statistics come from a per-bank aggregate joined back, never from a window over a
    whole bank, so a bank holding much of the data does not land in one task.
    """
    return with_zscore_of(rows, bank_statistics(rows), config)


def bank_statistics(rows: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the amounts of each bank."""
    return rows.groupBy("bank_id").agg(
        F.avg(F.col("amount").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"))


def with_zscore_of(rows: DataFrame, stats: DataFrame, config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`with_amount_zscore` with statistics from :func:`bank_statistics`."""
    joined = join_small(rows, stats, "bank_id", "left", config.max_broadcast_rows)
    z = F.abs(F.col("amount").cast("double") - F.col("_mean")) / F.col("_std")
    zscore = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)).otherwise(z)
    return joined.select(*rows.columns, zscore.alias("amount_zscore"))


def lines_far_from_mean(lines: DataFrame, stats: DataFrame, config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines without those whose amount is surely within the threshold of their bank's mean.

    A quick test ahead of parsing: it leaves a margin for rounding, and lines it cannot judge stay.
    """
    bank = stats.select(F.col("bank_id").alias("_bank"), "_mean", "_std")
    within = (F.abs(F.col("amount").try_cast("double") - F.col("_mean"))
              < F.col("_std") * F.lit(config.anomaly_threshold_std) - 1)
    joined = join_small(lines.withColumn("_bank", strip_space(F.col("bank_id"))), bank, "_bank", "inner", config.max_broadcast_rows)
    return joined.where(~F.coalesce(within, F.lit(False))).select(*lines.columns)


def split_outliers(rows: DataFrame, now: datetime,
                   config: ProcessingConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(normal rows, outliers) in one pass: outliers have z above the threshold and
    carry amount_zscore, anomaly_type and detected_at."""
    return split_scored(with_amount_zscore(rows, config), now, config)


def split_scored(scored: DataFrame, now: datetime,
                 config: ProcessingConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """:func:`split_outliers` for rows that already carry ``amount_zscore``."""
    is_out = F.col("amount_zscore") > F.lit(config.anomaly_threshold_std)
    if not config.handle_outliers:
        is_out = F.lit(False)
    normal = scored.where(~is_out).drop("amount_zscore")
    outliers = (scored.where(is_out)
                .withColumn("anomaly_type", F.lit("statistical_outlier"))
                .withColumn("detected_at", ntz_literal(now)))
    return normal, outliers


# DuckDB statement of the outlier rule over the deduplicated rows, for testing.
def _outlier_sql() -> str:
    from ledgerline.operators.cleaning import DEDUPLICATED_CTE
    return f"""WITH {DEDUPLICATED_CTE},
stats AS (SELECT bank_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd
          FROM deduplicated GROUP BY bank_id),
scored AS (
  SELECT d.*, CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0
                   ELSE abs(CAST(d.amount AS DOUBLE) - s.m) / s.sd END AS amount_zscore
  FROM deduplicated d JOIN stats s USING (bank_id)),
outliers AS (
  SELECT *, 'statistical_outlier' AS anomaly_type, TIMESTAMP '2025-07-15 00:00:00' AS detected_at
  FROM scored WHERE amount_zscore > 3.0),
normal AS (SELECT * EXCLUDE (amount_zscore) FROM scored WHERE amount_zscore <= 3.0)"""


OUTLIERS_CTE = _outlier_sql()
AMOUNT_OUTLIERS_SQL = f"{OUTLIERS_CTE}\nSELECT * FROM outliers"
