"""Data quality of transaction batches and daily files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.config import DEFAULT_CONFIG, REQUIRED_COLUMNS
from ledgerline.functions.labels import quality_level
from ledgerline.functions.parsing import is_plain_decimal, parse_timestamp, run_date, with_parsed
from ledgerline.functions.rounding import ratio_round

REPORT_SCHEMA = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("valid_records", T.LongType()),
    T.StructField("null_records", T.LongType()),
    T.StructField("invalid_amounts", T.LongType()),
    T.StructField("duplicate_records", T.LongType()),
    T.StructField("quality_score", T.DecimalType(5, 2)),
    T.StructField("quality_level", T.StringType()),
    T.StructField("anomaly_count", T.LongType()),
    T.StructField("processing_timestamp", T.TimestampNTZType()),
])


def score_percent(valid, total, mode: str = "half_even"):
    """100 * valid / total rounded to 2 places; 0 for an empty batch."""
    return F.coalesce(ratio_round(valid * 100, total, 2, mode, 5), F.lit(0).cast("decimal(5,2)"))


def raw_batch_counts(raw: DataFrame) -> DataFrame:
    """One-row counts over raw lines: total, null cells of the required columns,
    null or unparseable amounts."""
    null_cells = sum((F.col(c).isNull().cast("long") for c in REQUIRED_COLUMNS), F.lit(0).cast("long"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(null_cells).alias("null_records"),
        F.count_if(~is_plain_decimal(F.col("amount"))).alias("invalid_amounts"))


def duplicate_raw_records(raw: DataFrame) -> DataFrame:
    """Raw lines beyond the first per (bank_id, customer_id, amount, transaction_date)
    text tuple, nulls equal. A two-stage aggregate, so hot tuples are combined map-side."""
    tuples = raw.groupBy("bank_id", "customer_id", "amount", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"))
    return tuples.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_records"))


def raw_batch_summary(raw: DataFrame) -> DataFrame:
    """The report's raw-line counts in one job: lines are grouped by their (bank_id,
    customer_id, amount, transaction_date) text tuple with partial aggregation, and
    the groups give the total, null cells, unparseable amounts and repeats."""
    null_cells = sum((F.col(c).isNull().cast("long") for c in REQUIRED_COLUMNS), F.lit(0).cast("long"))
    tuples = raw.groupBy("bank_id", "customer_id", "amount", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(null_cells).alias("_nulls"),
        F.count_if(~is_plain_decimal(F.col("amount"))).alias("_bad"))
    return tuples.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_records"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("invalid_amounts"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_records"))


def quality_report(spark: SparkSession, raw: DataFrame, valid_records: int, anomaly_count: int,
                   now: datetime) -> DataFrame:
    """The batch's one-row quality report. The score and level use valid / total."""
    counts = raw_batch_summary(raw).first()
    dups = counts["duplicate_records"]
    total = counts["total_records"]
    row = spark.createDataFrame(
        [(total, valid_records, counts["null_records"] or 0, counts["invalid_amounts"] or 0, dups,
          anomaly_count, now)],
        "total_records long, valid_records long, null_records long, invalid_amounts long, "
        "duplicate_records long, anomaly_count long, processing_timestamp timestamp_ntz")
    # Level from the unrounded score; a double quotient of two counts is exact enough
    # to keep every boundary (95 * total == 100 * valid) on its side.
    raw_score = F.when(F.col("total_records") > 0,
                       F.col("valid_records") * 100.0 / F.col("total_records")).otherwise(F.lit(0.0))
    return row.select(
        "total_records", "valid_records", "null_records", "invalid_amounts", "duplicate_records",
        score_percent(F.col("valid_records"), F.col("total_records")).alias("quality_score"),
        quality_level(raw_score).alias("quality_level"),
        "anomaly_count", "processing_timestamp")


def light_survivors(raw: DataFrame, max_amount=DEFAULT_CONFIG.max_transaction_amount) -> DataFrame:
    """Flag ``survives`` on each raw line: bank, customer and amount present, amount a
    plain decimal in (0, max], transaction_date valid. Ids are not stripped.

    Adds ``amount_value`` (parsed decimal), ``ts`` (parsed timestamp) and, for lines that
    carry their ``source_file``, ``run_date``.
    """
    amount, ts = F.col("amount_value"), F.col("ts")
    survives = (F.col("bank_id").isNotNull() & F.col("customer_id").isNotNull()
                & F.col("amount").isNotNull() & amount.isNotNull()
                & (amount > 0) & (amount <= F.lit(max_amount)) & ts.isNotNull())
    flagged = with_parsed(raw, "amount_value", "ts").withColumn("survives", F.coalesce(survives, F.lit(False)))
    return flagged.withColumn("run_date", run_date(F.col("source_file"))) if "source_file" in raw.columns else flagged


def surviving_line_counts(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Lines, and lines surviving light cleaning, per value of a column."""
    return light_survivors(raw).groupBy(by).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("survives")).alias("valid_rows"))


def file_quality_scores(raw: DataFrame) -> DataFrame:
    """Per daily file: lines, lines surviving light cleaning and their share in percent."""
    return score_counted_files(surviving_line_counts(raw))


def score_counted_files(counts: DataFrame) -> DataFrame:
    """:func:`file_quality_scores` from line counts of the files or of their parts."""
    per_file = counts.groupBy("source_file").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("valid_rows").alias("valid_rows"))
    return per_file.select(
        "source_file", run_date(F.col("source_file")).alias("run_date"),
        F.col("raw_rows").cast("long"), F.col("valid_rows").cast("long"),
        score_percent(F.col("valid_rows"), F.col("raw_rows")).alias("quality_score"))


def strict_date_failures(raw: DataFrame) -> DataFrame:
    """Lines whose transaction_date or created_at is present but not a valid timestamp."""
    bad_tx = F.col("transaction_date").isNotNull() & parse_timestamp(F.col("transaction_date")).isNull()
    bad_created = F.col("created_at").isNotNull() & parse_timestamp(F.col("created_at")).isNull()
    return raw.where(bad_tx | bad_created)


def _report_cte() -> str:
    from ledgerline.functions.rounding import sql_ratio
    level = ("CASE WHEN s >= 95 THEN 'EXCELLENT' WHEN s >= 85 THEN 'GOOD' WHEN s >= 75 THEN 'ACCEPTABLE' "
             "ELSE 'POOR' END")
    return f"""counts AS (
  SELECT count(*) AS total_records,
         sum((transaction_id IS NULL)::INT + (bank_id IS NULL)::INT + (customer_id IS NULL)::INT
             + (amount IS NULL)::INT + (transaction_date IS NULL)::INT) AS null_records,
         count(*) FILTER (WHERE amount IS NULL OR NOT regexp_full_match(
             regexp_replace(amount, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'),
             '-?[0-9]+(\\.[0-9]+)?')) AS invalid_amounts
  FROM raw_transactions),
dups AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT bank_id, customer_id, amount, transaction_date
                                                  FROM raw_transactions)) AS duplicate_records FROM raw_transactions),
valid AS (SELECT (SELECT count(*) FROM normal) AS valid_records, (SELECT count(*) FROM outliers) AS anomaly_count),
report AS (
  SELECT CAST(total_records AS BIGINT) AS total_records, CAST(valid_records AS BIGINT) AS valid_records,
         CAST(coalesce(null_records, 0) AS BIGINT) AS null_records,
         CAST(invalid_amounts AS BIGINT) AS invalid_amounts, CAST(duplicate_records AS BIGINT) AS duplicate_records,
         coalesce({sql_ratio("valid_records * 100", "total_records", 2, "half_even", 5)},
                  CAST(0 AS DECIMAL(5,2))) AS quality_score,
         {level.replace("s >=", "coalesce(valid_records * 100.0 / nullif(total_records, 0), 0) >=")} AS quality_level,
         CAST(anomaly_count AS BIGINT) AS anomaly_count,
         TIMESTAMP '2025-07-15 00:00:00' AS processing_timestamp
  FROM counts, dups, valid)"""


QUALITY_REPORT_CTE = _report_cte()


def _report_sql() -> str:
    from ledgerline.operators.outliers import OUTLIERS_CTE
    return f"{OUTLIERS_CTE},\n{QUALITY_REPORT_CTE}\nSELECT * FROM report"


def _file_scores_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    return f"""WITH lines AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'),
                                '-?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(amount, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')
                       AS DECIMAL(38,10)) END AS amt,
    CASE WHEN regexp_full_match(transaction_date,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN coalesce(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(transaction_date, '%Y-%m-%d')) END AS ts,
    bank_id, customer_id
  FROM raw_transactions),
files AS (
  SELECT source_file, count(*) AS raw_rows,
         count(*) FILTER (WHERE bank_id IS NOT NULL AND customer_id IS NOT NULL AND amt IS NOT NULL
                          AND amt > 0 AND amt <= 1000000 AND ts IS NOT NULL) AS valid_rows
  FROM lines GROUP BY source_file)
SELECT source_file, CAST(regexp_extract(source_file, 'transactions_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1) AS DATE)
         AS run_date,
       CAST(raw_rows AS BIGINT) AS raw_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       {sql_ratio("valid_rows * 100", "raw_rows", 2, "half_even", 5)} AS quality_score
FROM files"""


QUALITY_REPORT_SQL = _report_sql()
FILE_QUALITY_SCORES_SQL = _file_scores_sql()
