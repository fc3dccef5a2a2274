"""Dashboard measures: aggregates of the fact table under a filter and a grouping.

Each measure is evaluated at a fixed grain (month, bank-month, bank, date); month
shifts are equi-joins on the first day of the previous month, not ``lag``, so a gap
month is never skipped over.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.rounding import ratio_round


def only_banks(daily: DataFrame, bank_ids: list[str] | None) -> DataFrame:
    return daily if bank_ids is None else daily.where(F.col("bank_id").isin(*bank_ids))


def monthly_measures(daily: DataFrame, bank_ids: list[str] | None = None,
                     zero_divisor: float | None = None) -> DataFrame:
    """Volume, transactions, customers, weighted mean value, mean quality and active
    banks per calendar month. A month without transactions has no mean value, or
    ``zero_divisor`` when one is given (dashboards often show 0)."""
    d = F.col("transaction_date")
    agg = only_banks(daily, bank_ids).groupBy(F.year(d).cast("int").alias("year"),
                                              F.month(d).cast("int").alias("month")).agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        F.sum("unique_customers").cast("long").alias("total_customers"),
        F.avg(F.col("data_quality_score").cast("double")).alias("avg_data_quality"),
        F.count_distinct("bank_id").cast("long").alias("active_banks"))
    tx = F.col("total_transactions")
    return agg.select("year", "month", "total_volume", "total_transactions", "total_customers",
                      F.when(tx != 0, F.col("total_volume").cast("double") / tx)
                      .otherwise(F.lit(zero_divisor).cast("double")).alias("avg_transaction_value"),
                      "avg_data_quality", "active_banks")


def bank_month_volumes(daily: DataFrame) -> DataFrame:
    """Summed volume per bank and month, keyed by the month's first day."""
    return daily.groupBy("bank_id", cal.month_start(F.col("transaction_date")).alias("_m")).agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("current_volume"))


def _with_previous(months: DataFrame) -> DataFrame:
    previous = months.select("bank_id", F.add_months("_m", 1).alias("_m"),
                             F.col("current_volume").alias("previous_volume"))
    return months.join(previous, ["bank_id", "_m"], "left")


def volume_growth(daily: DataFrame) -> DataFrame:
    """Month-over-month volume growth per bank, as a ratio and as percentage text."""
    joined = _with_previous(bank_month_volumes(daily))
    cur, prev = F.col("current_volume"), F.col("previous_volume")
    ok = prev.isNotNull() & (prev != 0)
    growth = F.when(ok, (cur - prev).cast("double") / prev.cast("double"))
    percent = ratio_round((cur - prev) * 100, prev, 1, "half_up", 38)
    text = F.when(ok, F.concat(percent.cast("string"), F.lit("%")))
    return joined.select("bank_id", F.year("_m").cast("int").alias("year"),
                         F.month("_m").cast("int").alias("month"), "current_volume", "previous_volume",
                         growth.alias("volume_growth"), text.alias("volume_growth_text"))


def monthly_change(daily: DataFrame) -> DataFrame:
    """Month-over-month change in volume per bank; a missing previous month counts as 0."""
    joined = _with_previous(bank_month_volumes(daily))
    change = (F.col("current_volume") - F.coalesce(F.col("previous_volume"), F.lit(0))).cast("decimal(30,2)")
    return joined.select("bank_id", F.year("_m").cast("int").alias("year"),
                         F.month("_m").cast("int").alias("month"), "current_volume",
                         change.alias("volume_change"))


def top5_flag(daily: DataFrame, date_from: date | None = None, date_to: date | None = None,
              k: int = 5) -> DataFrame:
    """1 for banks among the k largest by volume in the range (ties included), else 0."""
    d = F.col("transaction_date")
    rows = daily
    if date_from is not None:
        rows = rows.where(d >= F.lit(date_from))
    if date_to is not None:
        rows = rows.where(d <= F.lit(date_to))
    per_bank = rows.groupBy("bank_id").agg(F.sum("total_volume").cast("decimal(30,2)").alias("total_volume"))
    rank = F.rank().over(Window.orderBy(F.col("total_volume").desc())).cast("int")
    ranked = per_bank.withColumn("volume_rank", rank)
    return ranked.withColumn("is_top5", F.when(F.col("volume_rank") <= k, 1).otherwise(0).cast("int"))


def weekend_effect(daily: DataFrame) -> DataFrame:
    """Mean weekend bank-day volume relative to the mean weekday volume, minus one."""
    weekend = cal.is_weekend(F.col("transaction_date"))
    vol = F.col("total_volume").cast("double")
    agg = daily.groupBy("bank_id").agg(F.avg(F.when(weekend, vol)).alias("weekend_avg"),
                                       F.avg(F.when(~weekend, vol)).alias("weekday_avg"))
    wd = F.col("weekday_avg")
    effect = F.when(wd.isNotNull() & (wd != 0) & F.col("weekend_avg").isNotNull(),
                    F.col("weekend_avg") / wd - 1)
    return agg.select("bank_id", "weekend_avg", "weekday_avg", effect.alias("weekend_effect"))


def volume_7day_ma(daily: DataFrame, bank_ids: list[str] | None = None, days: int = 7) -> DataFrame:
    """Per date, the mean volume of bank-day rows dated in the ``days`` calendar days
    ending on it. Rows are first reduced to one sum and count per date."""
    per_day = only_banks(daily, bank_ids).groupBy("transaction_date").agg(
        F.sum("total_volume").alias("_s"), F.count(F.lit(1)).alias("_n"))
    frame = Window.orderBy(F.unix_date(F.col("transaction_date"))).rangeBetween(-(days - 1), 0)
    rows = F.sum("_n").over(frame)
    total = F.sum("_s").over(frame)
    return per_day.select("transaction_date", rows.cast("long").alias("rows"),
                          (total.cast("double") / rows).alias("volume_7day_ma"))


DATE_COLUMNS = {"transaction_date", "day_of_week", "day_name", "month", "month_name", "quarter", "year", "week_number",
                "is_weekend"}


def measures_by(rows: DataFrame, by: tuple[str, ...] = ("market_segment", "year", "month"),
                bank_ids: list[str] | None = None, segments: list[str] | None = None,
                date_from: date | None = None, date_to: date | None = None) -> DataFrame:
    """The dashboard's measures for each group of ``by``, over the banks, segments and dates asked for.

    ``rows`` are bank-days with their dimensions; no ``by`` column gives the whole system's
    total, and null is a group of its own. When the groups are months (``year`` and ``month``
    are the only date columns), each also has the volume of its whole preceding month, which
    may lie outside the date range, with growth and change since then.
    """
    rows = only_banks(rows, bank_ids)
    if segments is not None:
        rows = rows.where(F.col("market_segment").isin(*segments))
    d, kept = F.col("transaction_date"), rows
    if date_from is not None:
        kept = kept.where(d >= F.lit(date_from))
    if date_to is not None:
        kept = kept.where(d <= F.lit(date_to))
    volume, transactions = F.col("total_volume"), F.col("total_transactions")
    groups = kept.groupBy(*by).agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        F.sum("unique_customers").cast("long").alias("total_customers"),
        F.avg(F.col("data_quality_score").cast("double")).alias("avg_data_quality"),
        F.count_distinct("bank_id").cast("long").alias("active_banks"),
        F.count(F.lit(1)).alias("_rows")).where("_rows > 0")
    measured = groups.select(
        *by, "total_volume", "total_transactions", "total_customers",
        F.when(transactions != 0, volume.cast("double") / transactions).alias("avg_transaction_value"),
        "avg_data_quality", "active_banks")
    if DATE_COLUMNS.intersection(by) != {"year", "month"}:
        return measured
    following = F.add_months(cal.month_start(d), 1)
    own_month = {"year": F.year(following), "month": F.month(following)}
    before = rows.groupBy(*[own_month.get(c, F.col(c)).alias(f"_{c}") for c in by]).agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("previous_volume"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    previous = F.col("previous_volume")
    return measured.join(before, same, "left").select(
        *measured.columns, "previous_volume",
        F.when(previous != 0, (volume - previous).cast("double") / previous.cast("double")).alias("volume_growth"),
        (F.coalesce(volume, F.lit(0)) - F.coalesce(previous, F.lit(0))).cast("decimal(30,2)").alias("volume_change"))


LEVELS = ("total", "year", "quarter", "month", "week", "day")


def date_hierarchy(daily: DataFrame, bank_ids: list[str] | None = None, date_from: date | None = None,
                   date_to: date | None = None) -> DataFrame:
    """Totals at every level of year > quarter > month > ISO week > day, plus all time,
    optionally sliced to some banks and a date range first."""
    d = F.col("transaction_date")
    daily = only_banks(daily, bank_ids)
    if date_from is not None:
        daily = daily.where(d >= F.lit(date_from))
    if date_to is not None:
        daily = daily.where(d <= F.lit(date_to))
    rows = daily.select(F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
                        F.month(d).cast("int").alias("month"), cal.iso_week_number(d).alias("week_number"),
                        "transaction_date", "total_volume", "transaction_count", "data_quality_score")
    rolled = rows.rollup("year", "quarter", "month", "week_number", "transaction_date").agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_volume"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        F.avg(F.col("data_quality_score").cast("double")).alias("avg_data_quality"),
        F.grouping_id().alias("_gid"))
    # grouping_id sets one bit per rolled-up column, counted from the right:
    # 0 = by day, 1 = by week, 3 = by month, 7 = by quarter, 15 = by year, 31 = all time.
    level = None
    for i, name in enumerate(reversed(LEVELS)):
        cond = F.col("_gid") == (2 ** i - 1)
        level = F.when(cond, name) if level is None else level.when(cond, name)
    return rolled.select(level.alias("level"), "year", "quarter", "month", "week_number", "transaction_date",
                         "total_volume", "total_transactions", "avg_data_quality")


# DuckDB statements of the measures at their default parameters, for testing.
def _measure_sql() -> dict[str, str]:
    from ledgerline.functions.rounding import sql_ratio
    months = """
WITH m AS (SELECT bank_id, date_trunc('month', transaction_date) AS m, sum(total_volume) AS current_volume
           FROM daily_bank_aggregates GROUP BY ALL),
j AS (SELECT c.bank_id, c.m, CAST(c.current_volume AS DECIMAL(30,2)) AS current_volume,
             CAST(p.current_volume AS DECIMAL(30,2)) AS previous_volume
      FROM m c LEFT JOIN m p ON p.bank_id = c.bank_id AND p.m = c.m - INTERVAL 1 MONTH)"""
    return {
        "dashboard_measures": """
SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_volume,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       CAST(sum(unique_customers) AS BIGINT) AS total_customers,
       CASE WHEN sum(transaction_count) <> 0 THEN CAST(sum(total_volume) AS DOUBLE) / sum(transaction_count) END
         AS avg_transaction_value,
       avg(CAST(data_quality_score AS DOUBLE)) AS avg_data_quality,
       CAST(count(DISTINCT bank_id) AS BIGINT) AS active_banks
FROM daily_bank_aggregates GROUP BY ALL""",
        "volume_growth": months + f"""
SELECT bank_id, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, current_volume, previous_volume,
       CASE WHEN previous_volume <> 0 THEN CAST(current_volume - previous_volume AS DOUBLE) / previous_volume END
         AS volume_growth,
       CASE WHEN previous_volume <> 0 THEN
         CAST({sql_ratio("(current_volume - previous_volume) * 100", "previous_volume", 1, "half_up", 38)} AS VARCHAR)
         || '%' END AS volume_growth_text
FROM j""",
        "monthly_change": months + """
SELECT bank_id, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, current_volume,
       CAST(current_volume - coalesce(previous_volume, 0) AS DECIMAL(30,2)) AS volume_change
FROM j""",
        "top5_flag": """
WITH b AS (SELECT bank_id, CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_volume
           FROM daily_bank_aggregates GROUP BY bank_id)
SELECT bank_id, total_volume, CAST(rank() OVER (ORDER BY total_volume DESC) AS INT) AS volume_rank,
       CASE WHEN rank() OVER (ORDER BY total_volume DESC) <= 5 THEN 1 ELSE 0 END AS is_top5
FROM b""",
        "measures_by_group": """
WITH f AS (SELECT d.*, CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
                  date_trunc('month', transaction_date) AS m,
                  CASE WHEN size_multiplier > 1.5 THEN 'Large' WHEN size_multiplier > 1.0 THEN 'Medium'
                       WHEN size_multiplier IS NOT NULL THEN 'Small' END AS market_segment
           FROM daily_bank_aggregates d
           LEFT JOIN (SELECT bank_id, size_multiplier FROM bank_profiles FULL JOIN bank_parameters USING (bank_id)) USING (bank_id)),
g AS (SELECT market_segment, year, month, m, CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_volume,
             CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
             CAST(sum(unique_customers) AS BIGINT) AS total_customers,
             avg(CAST(data_quality_score AS DOUBLE)) AS avg_data_quality,
             CAST(count(DISTINCT bank_id) AS BIGINT) AS active_banks
      FROM f GROUP BY ALL)
SELECT g.market_segment, g.year, g.month, g.total_volume, g.total_transactions, g.total_customers,
       CASE WHEN g.total_transactions <> 0 THEN CAST(g.total_volume AS DOUBLE) / g.total_transactions END
         AS avg_transaction_value,
       g.avg_data_quality, g.active_banks, p.total_volume AS previous_volume,
       CASE WHEN p.total_volume <> 0 THEN CAST(g.total_volume - p.total_volume AS DOUBLE) / CAST(p.total_volume AS DOUBLE) END
         AS volume_growth,
       CAST(coalesce(g.total_volume, 0) - coalesce(p.total_volume, 0) AS DECIMAL(30,2)) AS volume_change
FROM g LEFT JOIN g p ON p.market_segment IS NOT DISTINCT FROM g.market_segment AND p.m = g.m - INTERVAL 1 MONTH""",
        "weekend_effect": """
WITH b AS (
  SELECT bank_id, avg(CAST(total_volume AS DOUBLE)) FILTER (WHERE isodow(transaction_date) >= 6) AS weekend_avg,
         avg(CAST(total_volume AS DOUBLE)) FILTER (WHERE isodow(transaction_date) < 6) AS weekday_avg
  FROM daily_bank_aggregates GROUP BY bank_id)
SELECT bank_id, weekend_avg, weekday_avg,
       CASE WHEN weekday_avg <> 0 AND weekend_avg IS NOT NULL THEN weekend_avg / weekday_avg - 1 END
         AS weekend_effect
FROM b""",
        "volume_7day_ma": """
SELECT d.transaction_date, CAST(count(*) AS BIGINT) AS rows, avg(CAST(x.total_volume AS DOUBLE)) AS volume_7day_ma
FROM (SELECT DISTINCT transaction_date FROM daily_bank_aggregates) d
JOIN daily_bank_aggregates x ON x.transaction_date BETWEEN d.transaction_date - 6 AND d.transaction_date
GROUP BY d.transaction_date""",
        "date_hierarchy": """
SELECT CASE grouping(year, quarter, month, week_number, transaction_date)
         WHEN 0 THEN 'day' WHEN 1 THEN 'week' WHEN 3 THEN 'month' WHEN 7 THEN 'quarter' WHEN 15 THEN 'year'
         ELSE 'total' END AS level,
       year, quarter, month, week_number, transaction_date,
       CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_volume,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       avg(CAST(data_quality_score AS DOUBLE)) AS avg_data_quality
FROM (SELECT CAST(year(transaction_date) AS INT) AS year, CAST(quarter(transaction_date) AS INT) AS quarter,
             CAST(month(transaction_date) AS INT) AS month, CAST(weekofyear(transaction_date) AS INT) AS week_number,
             transaction_date, total_volume, transaction_count, data_quality_score
      FROM daily_bank_aggregates)
GROUP BY ROLLUP (year, quarter, month, week_number, transaction_date)""",
    }


MEASURE_SQL = _measure_sql()
