"""Anomaly tests on bank-day volumes and the anomaly table.

Windows here run over bank-day aggregates (one row per bank and date), so a bank's
partition is its history of days, not its transactions. Band edges are compared on
exact sums (see ``functions.stats``); the reported z-scores are doubles.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG
from ledgerline.functions.labels import severity
from ledgerline.functions.parsing import ntz_literal
from ledgerline.functions.rounding import ratio_round
from ledgerline.functions.stats import beyond
from ledgerline.operators.joins import join_small

X = "total_volume"


def _sums(x: str = X):
    v = F.col(x).cast("decimal(38,2)")
    return F.count(F.col(x)), F.sum(v), F.sum(v * v)


def rolling_anomalies(daily: DataFrame, window: int = 7) -> DataFrame:
    """Per bank, each day against itself and up to window-1 preceding rows (rows, not
    calendar days): mean, sample deviation, z-score and status."""
    frame = (Window.partitionBy("bank_id").orderBy("transaction_date")
             .rowsBetween(-(window - 1), Window.currentRow))
    n, s, q = (agg.over(frame) for agg in _sums())
    x = F.col(X).cast("double")
    out = daily.select(
        "bank_id", "transaction_date", X,
        F.avg(x).over(frame).alias("volume_7day_avg"),
        F.stddev_samp(x).over(frame).alias("volume_7day_std"),
        n.alias("_n"), s.alias("_s"), q.alias("_q"))
    std = F.col("volume_7day_std")
    z = (F.when(std.isNull(), F.lit(0.0)).when(std == 0, F.lit(None).cast("double"))
         .otherwise(F.abs(x - F.col("volume_7day_avg")) / std))
    args = (F.col(X), F.col("_n"), F.col("_s"), F.col("_q"))
    status = (F.when(beyond(*args, 2.5, sample=True), "High Anomaly")
              .when(beyond(*args, 1.5, sample=True), "Moderate Anomaly").otherwise("Normal"))
    return out.select("bank_id", "transaction_date", X, "volume_7day_avg", "volume_7day_std",
                      z.alias("z_score"), status.alias("anomaly_status"))


def _bank_baseline(daily: DataFrame) -> DataFrame:
    n, s, q = _sums()
    return daily.groupBy("bank_id").agg(
        n.alias("_n"), s.alias("_s"), q.alias("_q"),
        F.avg(F.col(X).cast("double")).alias("_m"),
        F.stddev_pop(F.col(X).cast("double")).alias("_sd"))


def bank_two_sigma_flag(daily: DataFrame, k: float = 2.0) -> DataFrame:
    """'Anomaly' for bank-days more than k population deviations from the bank's mean."""
    joined = join_small(daily, _bank_baseline(daily), "bank_id", "left", DEFAULT_CONFIG.max_broadcast_rows)
    flag = F.when(beyond(F.col(X), F.col("_n"), F.col("_s"), F.col("_q"), k), "Anomaly").otherwise("Normal")
    return joined.select("bank_id", "transaction_date", X, flag.alias("flag"))


def bank_anomaly_status(daily: DataFrame, high: float = 2.5, moderate: float = 1.5) -> DataFrame:
    """z-score of each bank-day against the bank's all-time mean and population deviation."""
    joined = join_small(daily, _bank_baseline(daily), "bank_id", "left", DEFAULT_CONFIG.max_broadcast_rows)
    sd = F.col("_sd")
    z = F.when(F.coalesce(sd, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.abs(F.col(X).cast("double") - F.col("_m")) / sd)
    args = (F.col(X), F.col("_n"), F.col("_s"), F.col("_q"))
    status = (F.when(beyond(*args, high), "High Anomaly")
              .when(beyond(*args, moderate), "Moderate Anomaly").otherwise("Normal"))
    return joined.select("bank_id", "transaction_date", z.alias("z_score"), status.alias("anomaly_status"))


def system_volume_bands(daily: DataFrame, as_of: date, days_back: int = 30, window: int = 7) -> DataFrame:
    """System-wide daily volume of the last days against a moving band of dates."""
    d = F.col("transaction_date")
    recent = daily.where((d >= F.lit(as_of - timedelta(days=days_back))) & (d <= F.lit(as_of)))
    per_day = recent.groupBy("transaction_date").agg(
        F.sum(X).cast("decimal(30,2)").alias("daily_volume"),
        F.count_distinct("bank_id").cast("long").alias("active_banks"),
        F.avg(F.col("avg_transaction_value").cast("double")).alias("avg_transaction_value"))
    frame = Window.orderBy("transaction_date").rowsBetween(-(window - 1), Window.currentRow)
    x = F.col("daily_volume")
    xv = x.cast("decimal(38,2)")
    out = per_day.select(
        "*",
        F.avg(x.cast("double")).over(frame).alias("seven_day_avg"),
        F.stddev_pop(x.cast("double")).over(frame).alias("seven_day_std"),
        F.count(x).over(frame).alias("_n"), F.sum(xv).over(frame).alias("_s"),
        F.sum(xv * xv).over(frame).alias("_q"))
    args = (x, F.col("_n"), F.col("_s"), F.col("_q"))
    status = (F.when(beyond(*args, 2, side="above"), "High Anomaly")
              .when(beyond(*args, 2, side="below"), "Low Anomaly")
              .when(beyond(*args, 1, side="above"), "Above Normal")
              .when(beyond(*args, 1, side="below"), "Below Normal").otherwise("Normal"))
    return out.select("transaction_date", "daily_volume", "seven_day_avg", "seven_day_std",
                      "active_banks", "avg_transaction_value", status.alias("volume_status")) \
        .orderBy(F.col("transaction_date").desc())


def _baseline_flags(tested: DataFrame) -> DataFrame:
    """Rows with baseline sums _n, _s, _q -> flagged anomalies in the anomaly table's shape."""
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    x = F.col(X).cast("decimal(38,2)")
    v = n.cast("decimal(38,0)") * q - s * s
    m = s.cast("double") / n.cast("double")
    sd = F.sqrt(v.cast("double")) / n.cast("double")
    z = F.abs(x.cast("double") - m) / sd
    flagged = tested.where((v > 0) & beyond(x, n, s, q, 2.0))
    z_score = F.round(z, 4).cast("decimal(8,4)")
    m2 = ratio_round(s, n, 2, "half_up", 15)
    sd2 = F.round(sd, 2).cast("decimal(15,2)")
    return flagged.select(
        "transaction_date", "bank_id", F.lit("statistical_outlier").alias("anomaly_type"),
        severity(z_score).alias("anomaly_severity"),
        x.cast("decimal(15,2)").alias("actual_value"),
        (m2 - 2 * sd2).cast("decimal(15,2)").alias("expected_range_min"),
        (m2 + 2 * sd2).cast("decimal(15,2)").alias("expected_range_max"),
        z_score.alias("z_score"),
        F.concat(F.lit("Volume deviation of "), F.round(z_score, 2).cast("decimal(8,2)").cast("string"),
                 F.lit(" standard deviations from 30-day average")).alias("anomaly_description"))


def trailing_baseline_anomalies(daily: DataFrame, days: int = 30, min_rows: int = 10) -> DataFrame:
    """Every bank-day against the bank's rows of the preceding ``days`` calendar days."""
    frame = (Window.partitionBy("bank_id").orderBy(F.unix_date(F.col("transaction_date")))
             .rangeBetween(-days, -1))
    n, s, q = (agg.over(frame) for agg in _sums())
    tested = daily.select("bank_id", "transaction_date", X, n.alias("_n"), s.alias("_s"), q.alias("_q"))
    return _baseline_flags(tested.where(F.col("_n") >= min_rows))


def detect_anomalies_on(daily: DataFrame, analysis_date: date, now: datetime, days: int = 30,
                        min_rows: int = 10) -> DataFrame:
    """Bank-days of one date against their trailing baseline: a filter, one aggregate
    over the baseline dates and a join, so only ``days`` + 1 dates are read."""
    d = F.col("transaction_date")
    base = daily.where((d >= F.lit(analysis_date - timedelta(days=days)))
                       & (d <= F.lit(analysis_date - timedelta(days=1))))
    n, s, q = _sums()
    stats = base.groupBy("bank_id").agg(n.alias("_n"), s.alias("_s"), q.alias("_q"))
    today = daily.where(d == F.lit(analysis_date)).select("bank_id", "transaction_date", X)
    tested = today.join(stats, "bank_id", "inner").where(F.col("_n") >= min_rows)
    return _baseline_flags(tested).withColumn("detected_at", ntz_literal(now))


ANOMALY_KEY = ("transaction_date", "bank_id", "anomaly_type")


def upsert_anomalies(stored: DataFrame, detected: DataFrame, new_id_base: int) -> DataFrame:
    """Stored anomalies with ``detected`` merged on (date, bank, type).

    Matching rows get the new z-score, description and detection time and keep
    severity and investigation fields; new keys are added, not investigated, with ids
    after ``new_id_base``.
    """
    key = list(ANOMALY_KEY)
    fresh = detected.select(*key, F.col("z_score").alias("_z"), F.col("anomaly_description").alias("_desc"),
                            F.col("detected_at").alias("_at"))
    hit = F.col("_at").isNotNull()
    refreshed = {"z_score": F.col("_z"), "anomaly_description": F.col("_desc"), "detected_at": F.col("_at")}
    updated = stored.join(fresh, key, "left").select(
        *[F.when(hit, refreshed[c]).otherwise(F.col(c)).alias(c) if c in refreshed else F.col(c)
          for c in stored.columns])
    new = detected.join(stored.select(*key).distinct(), key, "left_anti")
    numbered = new.withColumn(
        "id", (F.lit(new_id_base) + F.row_number().over(Window.orderBy(*key))).cast("long"))
    inserted = numbered.select(
        *[F.col(c) if c in numbered.columns else
          (F.lit(False) if c == "is_investigated" else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
          for c in stored.columns])
    return updated.unionByName(inserted)


def collapse_anomaly_history(stored: DataFrame) -> DataFrame:
    """One record per (date, bank, type): fields of the first detection (earliest
    detected_at, then smallest id) with z-score, description and time of the last."""
    key = list(ANOMALY_KEY)
    first_fields = ["id", "anomaly_severity", "actual_value", "expected_range_min", "expected_range_max",
                    "is_investigated", "investigation_notes", "resolved_at"]
    last_fields = ["z_score", "anomaly_description", "detected_at"]
    at = F.col("detected_at")
    grouped = stored.groupBy(*key).agg(
        F.min_by(F.struct(*first_fields), F.struct(at, F.col("id"))).alias("_first"),
        F.max_by(F.struct(*last_fields), F.struct(at, F.col("id"))).alias("_last"),
        F.count(F.lit(1)).cast("long").alias("records"))
    return grouped.select(
        F.col("_first.id").alias("id"), *key,
        *[F.col(f"_first.{c}").alias(c) for c in first_fields[1:5]],
        F.col("_last.z_score").alias("z_score"), F.col("_last.anomaly_description").alias("anomaly_description"),
        F.col("_first.is_investigated").alias("is_investigated"),
        F.col("_first.investigation_notes").alias("investigation_notes"),
        F.col("_first.resolved_at").alias("resolved_at"),
        F.col("_last.detected_at").alias("detected_at"), "records")


SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def open_anomaly_queue(stored: DataFrame, profiles: DataFrame, now: datetime) -> DataFrame:
    """Anomalies still waiting for investigation: the collapsed record of each (date,
    bank, type) that is neither investigated nor resolved, with the bank's name (null
    for banks without a profile) and its age in days, most severe and oldest first."""
    collapsed = collapse_anomaly_history(stored)
    waiting = collapsed.where(~F.coalesce(F.col("is_investigated"), F.lit(False)) & F.col("resolved_at").isNull())
    named = join_small(waiting, profiles.select("bank_id", "bank_name"), "bank_id", "left")
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("anomaly_severity")),
                      F.lit(len(SEVERITY_ORDER) + 1)).cast("int")
    return named.select(
        "id", "transaction_date", "bank_id", "bank_name", "anomaly_type", "anomaly_severity",
        rank.alias("severity_rank"), "z_score", "actual_value", "records", "detected_at",
        F.datediff(F.lit(now.date()), F.col("transaction_date")).cast("int").alias("age_days")
    ).orderBy("severity_rank", F.col("age_days").desc(), "bank_id", "anomaly_type")


def recent_anomalies(stored: DataFrame, profiles: DataFrame, now: datetime, days: int = 30) -> DataFrame:
    """Anomalies detected since now - days at profiled banks, newest detection first."""
    since = ntz_literal(now - timedelta(days=days))
    recent = stored.where(F.col("detected_at") >= since)
    joined = join_small(recent, profiles.select("bank_id", "bank_name"), "bank_id", "inner")
    return joined.select(
        "id", "transaction_date", "bank_name", "bank_id", "anomaly_type", "anomaly_severity",
        "actual_value", "expected_range_min", "expected_range_max", "z_score", "anomaly_description",
        "is_investigated", "detected_at",
        F.datediff(F.lit(now.date()), F.col("transaction_date")).cast("int").alias("days_since_occurrence")
    ).orderBy(F.col("detected_at").desc(), "id")


# DuckDB statements of the anomaly tests at their default parameters, for testing.
# Band edges are compared on exact sums there as well.
def _anomaly_sql() -> dict[str, str]:
    from ledgerline.functions.rounding import sql_ratio
    dv = "CAST(total_volume AS DECIMAL(38,2))"
    baseline = f"""
  SELECT bank_id, count(*) AS n, sum({dv}) AS s, sum({dv} * {dv}) AS q,
         avg(CAST(total_volume AS DOUBLE)) AS m, stddev_pop(CAST(total_volume AS DOUBLE)) AS sd
  FROM daily_bank_aggregates GROUP BY bank_id"""
    dev = f"(b.n * {dv} - b.s)"
    spread = "(b.n * b.q - b.s * b.s)"
    flags = f"""
WITH f AS (
  SELECT d.bank_id, d.transaction_date, d.total_volume,
         avg(CAST(d.total_volume AS DOUBLE)) OVER w AS m, stddev_samp(CAST(d.total_volume AS DOUBLE)) OVER w AS sd,
         count(*) OVER w AS n, sum({dv}) OVER w AS s, sum({dv} * {dv}) OVER w AS q
  FROM daily_bank_aggregates d
  WINDOW w AS (PARTITION BY bank_id ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""
    far = "(n > 1 AND (n * q - s * s) > 0 AND (n * {dv} - s) * (n * {dv} - s) * (n - 1) > {k2} * (n * q - s * s) * n)"
    trailing = f"""
  SELECT bank_id, transaction_date, total_volume,
         count(*) OVER w AS n, sum({dv}) OVER w AS s, sum({dv} * {dv}) OVER w AS q
  FROM daily_bank_aggregates
  WINDOW w AS (PARTITION BY bank_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)"""
    z = "abs(CAST(total_volume AS DOUBLE) - CAST(s AS DOUBLE) / n) / (sqrt(CAST(n * q - s * s AS DOUBLE)) / n)"
    return {
        "rolling_anomalies": flags + f"""
SELECT bank_id, transaction_date, total_volume, m AS volume_7day_avg, sd AS volume_7day_std,
       CASE WHEN sd IS NULL THEN 0.0 WHEN sd = 0 THEN NULL ELSE abs(CAST(total_volume AS DOUBLE) - m) / sd END
         AS z_score,
       CASE WHEN {far.format(dv=dv, k2=6.25)} THEN 'High Anomaly'
            WHEN {far.format(dv=dv, k2=2.25)} THEN 'Moderate Anomaly' ELSE 'Normal' END AS anomaly_status
FROM f""",
        "bank_two_sigma_flag": f"""
WITH b AS ({baseline})
SELECT d.bank_id, d.transaction_date, d.total_volume,
       CASE WHEN {spread} > 0 AND {dev} * {dev} > 4 * {spread} THEN 'Anomaly' ELSE 'Normal' END AS flag
FROM daily_bank_aggregates d JOIN b USING (bank_id)""",
        "bank_anomaly_status": f"""
WITH b AS ({baseline})
SELECT d.bank_id, d.transaction_date,
       CASE WHEN coalesce(b.sd, 0) = 0 THEN 0.0 ELSE abs(CAST(d.total_volume AS DOUBLE) - b.m) / b.sd END AS z_score,
       CASE WHEN {spread} > 0 AND {dev} * {dev} > 6.25 * {spread} THEN 'High Anomaly'
            WHEN {spread} > 0 AND {dev} * {dev} > 2.25 * {spread} THEN 'Moderate Anomaly' ELSE 'Normal' END
         AS anomaly_status
FROM daily_bank_aggregates d JOIN b USING (bank_id)""",
        "system_volume_bands": """
WITH p AS (
  SELECT transaction_date, CAST(sum(total_volume) AS DECIMAL(30,2)) AS daily_volume,
         CAST(count(DISTINCT bank_id) AS BIGINT) AS active_banks,
         avg(CAST(avg_transaction_value AS DOUBLE)) AS avg_transaction_value
  FROM daily_bank_aggregates WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
  GROUP BY transaction_date),
w AS (
  SELECT *, avg(CAST(daily_volume AS DOUBLE)) OVER f AS seven_day_avg,
         stddev_pop(CAST(daily_volume AS DOUBLE)) OVER f AS seven_day_std,
         count(*) OVER f AS n, sum(CAST(daily_volume AS DECIMAL(38,2))) OVER f AS s,
         sum(CAST(daily_volume AS DECIMAL(38,2)) * CAST(daily_volume AS DECIMAL(38,2))) OVER f AS q
  FROM p WINDOW f AS (ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
e AS (SELECT *, n * daily_volume - s AS dd, n * q - s * s AS v FROM w)
SELECT transaction_date, daily_volume, seven_day_avg, seven_day_std, active_banks, avg_transaction_value,
       CASE WHEN v > 0 AND dd > 0 AND dd * dd > 4 * v THEN 'High Anomaly'
            WHEN v > 0 AND dd < 0 AND dd * dd > 4 * v THEN 'Low Anomaly'
            WHEN v > 0 AND dd > 0 AND dd * dd > v THEN 'Above Normal'
            WHEN v > 0 AND dd < 0 AND dd * dd > v THEN 'Below Normal' ELSE 'Normal' END AS volume_status
FROM e ORDER BY transaction_date DESC""",
        "trailing_baseline_anomalies": f"""
WITH t AS ({trailing}),
f AS (SELECT *, CAST(round({z}, 4) AS DECIMAL(8,4)) AS zs FROM t
      WHERE n >= 10 AND (n * q - s * s) > 0
        AND (n * {dv} - s) * (n * {dv} - s) > 4 * (n * q - s * s))
SELECT transaction_date, bank_id, 'statistical_outlier' AS anomaly_type,
       CASE WHEN zs > 3 THEN 'CRITICAL' WHEN zs > 2.5 THEN 'HIGH' ELSE 'MEDIUM' END AS anomaly_severity,
       CAST(total_volume AS DECIMAL(15,2)) AS actual_value,
       CAST({sql_ratio("s", "n", 2, "half_up", 15)} - 2 * CAST(round(sqrt(CAST(n * q - s * s AS DOUBLE)) / n, 2)
            AS DECIMAL(15,2)) AS DECIMAL(15,2)) AS expected_range_min,
       CAST({sql_ratio("s", "n", 2, "half_up", 15)} + 2 * CAST(round(sqrt(CAST(n * q - s * s AS DOUBLE)) / n, 2)
            AS DECIMAL(15,2)) AS DECIMAL(15,2)) AS expected_range_max,
       zs AS z_score,
       'Volume deviation of ' || CAST(CAST(round(zs, 2) AS DECIMAL(8,2)) AS VARCHAR)
         || ' standard deviations from 30-day average' AS anomaly_description
FROM f""",
        "recent_anomalies": """
SELECT a.id, a.transaction_date, p.bank_name, a.bank_id, a.anomaly_type, a.anomaly_severity, a.actual_value,
       a.expected_range_min, a.expected_range_max, a.z_score, a.anomaly_description, a.is_investigated,
       a.detected_at, CAST(DATE '2025-07-15' - a.transaction_date AS INT) AS days_since_occurrence
FROM transaction_anomalies a JOIN bank_profiles p USING (bank_id)
WHERE a.detected_at >= TIMESTAMP '2025-06-15 00:00:00'
ORDER BY a.detected_at DESC, a.id""",
        "anomaly_history_dedupe": """
SELECT arg_min(id, (detected_at, id)) AS id, transaction_date, bank_id, anomaly_type,
       arg_min(anomaly_severity, (detected_at, id)) AS anomaly_severity,
       arg_min(actual_value, (detected_at, id)) AS actual_value,
       arg_min(expected_range_min, (detected_at, id)) AS expected_range_min,
       arg_min(expected_range_max, (detected_at, id)) AS expected_range_max,
       arg_max(z_score, (detected_at, id)) AS z_score,
       arg_max(anomaly_description, (detected_at, id)) AS anomaly_description,
       arg_min(is_investigated, (detected_at, id)) AS is_investigated,
       arg_min(investigation_notes, (detected_at, id)) AS investigation_notes,
       arg_min(resolved_at, (detected_at, id)) AS resolved_at,
       arg_max(detected_at, (detected_at, id)) AS detected_at,
       CAST(count(*) AS BIGINT) AS records
FROM transaction_anomalies GROUP BY transaction_date, bank_id, anomaly_type""",
    }


ANOMALY_SQL = _anomaly_sql()

OPEN_ANOMALY_QUEUE_SQL = f"""
WITH c AS ({ANOMALY_SQL["anomaly_history_dedupe"]})
SELECT c.id, c.transaction_date, c.bank_id, p.bank_name, c.anomaly_type, c.anomaly_severity,
       CAST(coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], c.anomaly_severity), 5) AS INT)
         AS severity_rank,
       c.z_score, c.actual_value, c.records, c.detected_at,
       CAST(DATE '2025-07-15' - c.transaction_date AS INT) AS age_days
FROM c LEFT JOIN bank_profiles p USING (bank_id)
WHERE NOT coalesce(c.is_investigated, false) AND c.resolved_at IS NULL
ORDER BY severity_rank, age_days DESC, bank_id, anomaly_type"""
