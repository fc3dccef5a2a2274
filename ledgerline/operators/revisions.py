"""Versions of a bank-day as late files complete it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import run_date

TRANSACTION = ("bank_id", "customer_id", "amount", "transaction_date")
BANK_DAY = ("bank_id", "day")


def first_deliveries(clean: DataFrame) -> DataFrame:
    """Each different transaction with the earliest run date that delivers it."""
    return clean.groupBy(*TRANSACTION).agg(F.min(run_date(F.col("source_file"))).alias("run_date")).where("run_date is not null")


def new_versions(delivered: DataFrame, known: DataFrame | None, versions: DataFrame | None) -> DataFrame:
    """One version for each run date that adds transactions to a bank-day, with running totals.

    ``delivered`` are transactions that ``known`` lacks; ``versions`` are those stored so far,
    and the new ones go on from the latest of each bank-day.
    """
    rows = delivered.withColumn("day", F.to_date("transaction_date"))
    added = rows.groupBy(*BANK_DAY, "run_date").agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("n"))
    customers = rows.groupBy(*BANK_DAY, "customer_id").agg(F.min("run_date").alias("run_date"))
    if known is not None:
        met = known.select("bank_id", F.to_date("transaction_date").alias("day"), "customer_id").distinct()
        customers = customers.join(met, [*BANK_DAY, "customer_id"], "left_anti")
    joined = added.join(customers.groupBy(*BANK_DAY, "run_date").agg(F.count(F.lit(1)).alias("new_customers")),
                        [*BANK_DAY, "run_date"], "left")
    start = {"version": F.lit(0), "total_volume": F.lit(0), "transaction_count": F.lit(0), "unique_customers": F.lit(0)}
    if versions is not None:
        latest = versions.groupBy("bank_id", F.col("transaction_date").alias("day")).agg(
            F.max_by(F.struct(*start), "version").alias("latest"))
        joined = joined.join(latest, list(BANK_DAY), "left")
        start = {name: F.coalesce(F.col("latest")[name], zero) for name, zero in start.items()}
    order = Window.partitionBy(*BANK_DAY).orderBy("run_date")  # a few run dates
    return joined.select(
        "bank_id", F.col("day").alias("transaction_date"),
        (start["version"] + F.row_number().over(order)).cast("int").alias("version"), F.col("run_date").alias("valid_from"),
        (start["total_volume"] + F.sum("volume").over(order)).cast("decimal(20,2)").alias("total_volume"),
        (start["transaction_count"] + F.sum("n").over(order)).cast("long").alias("transaction_count"),
        (start["unique_customers"] + F.sum(F.coalesce("new_customers", F.lit(0))).over(order)).cast("long").alias("unique_customers"))


def with_validity(versions: DataFrame) -> DataFrame:
    """``valid_to``: when the next version of the bank-day begins, null for the current one."""
    following = F.lead("valid_from").over(Window.partitionBy("bank_id", "transaction_date").orderBy("version"))
    return versions.select("bank_id", "transaction_date", "version", "valid_from", following.alias("valid_to"),
                           "total_volume", "transaction_count", "unique_customers")


def known_on(versions: DataFrame, day) -> DataFrame:
    """The figures as they were known on a day."""
    at = F.lit(day)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _revisions_sql() -> str:
    from ledgerline.operators.cleaning import CLEAN_TRANSACTIONS_SQL
    return f"""
WITH t AS (SELECT bank_id, customer_id, amount, transaction_date, CAST(transaction_date AS DATE) AS d,
                  min(CAST(regexp_extract(source_file, 'transactions_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1) AS DATE)) AS r
           FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY ALL),
v AS (SELECT DISTINCT bank_id, d, r FROM t)
SELECT v.bank_id, v.d AS transaction_date,
       CAST(row_number() OVER w AS INT) AS version, v.r AS valid_from, lead(v.r) OVER w AS valid_to,
       CAST(s.volume AS DECIMAL(20,2)) AS total_volume, s.n AS transaction_count, s.customers AS unique_customers
FROM v, LATERAL (SELECT sum(amount) AS volume, count(*) AS n, count(DISTINCT customer_id) AS customers
                 FROM t WHERE t.bank_id = v.bank_id AND t.d = v.d AND t.r <= v.r) s
WINDOW w AS (PARTITION BY v.bank_id, v.d ORDER BY v.r)"""


BANK_DAY_REVISIONS_SQL = _revisions_sql()
