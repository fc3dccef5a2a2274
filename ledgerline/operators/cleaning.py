"""Validation, cleaning and deduplication of raw transaction lines.

Every check is a column expression, so one scan tags each raw line with the first
check it fails; clean rows and the quarantine are two filters of the same frame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.config import (DEFAULT_CONFIG, NO_DESCRIPTION, TRANSACTION_TYPES, UNKNOWN_TYPE,
                               ProcessingConfig)
from ledgerline.functions.parsing import ntz_literal, strip_space, with_parsed
from ledgerline.schemas import RAW_COLUMNS
from ledgerline.session import by_key

# Reasons a raw line is rejected, in the order the checks run.
REJECT_REASONS = ("null_field", "bad_amount", "amount_out_of_range", "bad_date", "future_date",
                  "blank_id")
NULL_CRITICAL = ("bank_id", "customer_id", "amount")
DEDUP_KEY = ("bank_id", "customer_id", "amount", "transaction_date")
CLEAN_COLUMNS = ("transaction_id", "bank_id", "customer_id", "transaction_type", "amount",
                 "transaction_date", "description", "source_file")


def schema_errors(spark: SparkSession, df: DataFrame,
                  config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per problem: each missing required column, then 'Empty dataset'."""
    errors = [f"Missing required column: {c}" for c in config.required_columns if c not in df.columns]
    if df.isEmpty():
        errors.append("Empty dataset")
    return spark.createDataFrame([(e,) for e in errors], T.StructType([T.StructField("error", T.StringType())]))


def ensure_processable(spark: SparkSession, df: DataFrame,
                       config: ProcessingConfig = DEFAULT_CONFIG) -> None:
    """Raise ValueError listing the schema problems of a batch, if any."""
    problems = [r.error for r in schema_errors(spark, df, config).collect()]
    if problems:
        raise ValueError("; ".join(problems))


def null_profile(raw: DataFrame) -> DataFrame:
    """Rows whose bank_id, customer_id or amount is a true null (one aggregate pass)."""
    return raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in NULL_CRITICAL])


def with_optional_columns(raw: DataFrame) -> DataFrame:
    """Add the optional raw columns a feed may leave out, as nulls."""
    for c in RAW_COLUMNS + ("source_file",):
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def tag_rejections(raw: DataFrame, now: datetime,
                   config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines plus their parsed values and ``reason``, the first failed check (null if clean)."""
    raw = with_optional_columns(raw)
    amount, ts = F.col("_amount"), F.col("_ts")
    bank, customer = strip_space(F.col("bank_id")), strip_space(F.col("customer_id"))
    low_ok: Column = amount > 0
    if config.min_transaction_amount is not None:
        low_ok = low_ok & (amount >= F.lit(config.min_transaction_amount))
    reason = (
        F.when(F.col("bank_id").isNull() | F.col("customer_id").isNull() | F.col("amount").isNull(),
               F.lit("null_field"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(~low_ok | (amount > F.lit(config.max_transaction_amount)), F.lit("amount_out_of_range"))
        .when(ts.isNull(), F.lit("bad_date"))
        .when(ts > ntz_literal(now), F.lit("future_date"))
        .when((bank == "") | (customer == ""), F.lit("blank_id")))
    return with_parsed(raw, "_amount", "_ts").withColumn("reason", reason)


def _clean_projection(tagged: DataFrame, config: ProcessingConfig) -> DataFrame:
    ttype = F.col("transaction_type")
    return tagged.select(
        strip_space(F.col("transaction_id")).alias("transaction_id"),
        strip_space(F.col("bank_id")).alias("bank_id"),
        strip_space(F.col("customer_id")).alias("customer_id"),
        F.when(ttype.isin(*TRANSACTION_TYPES), ttype).otherwise(F.lit(UNKNOWN_TYPE)).alias("transaction_type"),
        F.bround(F.col("_amount"), config.currency_precision).cast("decimal(15,2)").alias("amount"),
        F.col("_ts").alias("transaction_date"),
        F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION)).alias("description"),
        F.col("source_file"))


def clean_from_tagged(tagged: DataFrame, config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clean rows of lines already tagged by :func:`tag_rejections`."""
    return _clean_projection(tagged.where(F.col("reason").isNull()), config)


def rejected_from_tagged(tagged: DataFrame) -> DataFrame:
    """The rejected raw lines, unchanged, of lines already tagged."""
    return tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "source_file", "reason")


def clean_transactions(raw: DataFrame, now: datetime,
                       config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, validated transactions: ids stripped, amounts exact to the cent,
    timestamps parsed, unknown types named UNKNOWN. Exact repeats stay."""
    return clean_from_tagged(tag_rejections(raw, now, config), config)


def rejected_transactions(raw: DataFrame, now: datetime,
                          config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw line cleaning drops, unchanged, with the first check it failed."""
    return rejected_from_tagged(tag_rejections(raw, now, config))


def deduplicate(clean: DataFrame, key=DEDUP_KEY, rows: int = 0, columns=None) -> DataFrame:
    """One row per key, keeping the smallest transaction_id, then source_file.

    ``columns`` names those the caller reads (default all). Only what decides about them is
    shuffled: for columns of the key alone, just the distinct keys.

    Rows are dealt out by key first, so that they are sorted once and in parts that fit
    into memory: ``rows`` says about how many there are. The sort begins with the last
    column of the key, by default the timestamp, which tells most rows apart.
    """
    columns = list(columns or clean.columns)
    others = [c for c in clean.columns if c not in key]
    order = ["transaction_id", "source_file"] + [c for c in others if c not in ("transaction_id", "source_file")]
    while order and order[-1] not in columns:
        order.pop()
    dealt = by_key(clean.select(*key, *order), *key, rows=rows)
    if not order:
        return dealt.distinct().select(*columns)
    kept = dealt.groupBy(*reversed(key)).agg(F.min(F.struct(*order)).alias("_kept"))
    return kept.select(*[F.col(f"_kept.{c}").alias(c) if c not in key else F.col(c) for c in columns])


# DuckDB statement of the cleaning rules, for testing against an independent engine.
_TRIM = r"regexp_replace({c}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"
PARSED_CTE = f"""
parsed AS (
  SELECT *,
    {_TRIM.format(c="transaction_id")} AS _tid,
    {_TRIM.format(c="bank_id")} AS _bid,
    {_TRIM.format(c="customer_id")} AS _cid,
    CASE WHEN regexp_full_match({_TRIM.format(c="amount")}, '-?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST({_TRIM.format(c="amount")} AS DECIMAL(38,10)) END AS _amt,
    CASE WHEN regexp_full_match(transaction_date,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN coalesce(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(transaction_date, '%Y-%m-%d')) END AS _ts
  FROM raw_transactions),
tagged AS (
  SELECT *, CASE
    WHEN bank_id IS NULL OR customer_id IS NULL OR amount IS NULL THEN 'null_field'
    WHEN _amt IS NULL THEN 'bad_amount'
    WHEN _amt <= 0 OR _amt > 1000000 THEN 'amount_out_of_range'
    WHEN _ts IS NULL THEN 'bad_date'
    WHEN _ts > TIMESTAMP '2025-07-15 00:00:00' THEN 'future_date'
    WHEN _bid = '' OR _cid = '' THEN 'blank_id'
  END AS reason FROM parsed),
clean AS (
  SELECT _tid AS transaction_id, _bid AS bank_id, _cid AS customer_id,
    CASE WHEN transaction_type IN ('TRANSFER', 'DEPOSIT', 'WITHDRAWAL', 'PAYMENT')
         THEN transaction_type ELSE 'UNKNOWN' END AS transaction_type,
    CAST(round_even(_amt, 2) AS DECIMAL(15,2)) AS amount, _ts AS transaction_date,
    coalesce(description, 'No description') AS description, source_file
  FROM tagged WHERE reason IS NULL)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {PARSED_CTE}\nSELECT * FROM clean"

REJECTED_TRANSACTIONS_SQL = f"""WITH {PARSED_CTE}
SELECT transaction_id, bank_id, customer_id, transaction_type, amount, transaction_date, description,
       created_at, source_file, reason
FROM tagged WHERE reason IS NOT NULL"""

# The deduplicated rows, as a CTE other statements build on.
DEDUPLICATED_CTE = f"""{PARSED_CTE},
deduplicated AS (
  SELECT transaction_id, bank_id, customer_id, transaction_type, amount, transaction_date, description,
         source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY bank_id, customer_id, amount, transaction_date
                                 ORDER BY transaction_id, source_file) AS _rn FROM clean)
  WHERE _rn = 1)"""

DEDUPLICATE_TRANSACTIONS_SQL = f"WITH {DEDUPLICATED_CTE}\nSELECT * FROM deduplicated"

NULL_PROFILE_SQL = """SELECT count(*) FILTER (WHERE bank_id IS NULL) AS bank_id_nulls,
       count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_nulls,
       count(*) FILTER (WHERE amount IS NULL) AS amount_nulls
FROM raw_transactions"""

# On the full table a batch has every required column, so the only possible problem is no rows.
SCHEMA_CHECK_SQL = """SELECT 'Empty dataset' AS error FROM (SELECT count(*) AS n FROM raw_transactions) WHERE n = 0"""
