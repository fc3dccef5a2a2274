"""Dashboard datasets derived from the warehouse fact table and the bank dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.rounding import ratio_round
from ledgerline.operators.anomalies import rolling_anomalies
from ledgerline.operators.joins import join_small

# Volume shares per transaction type (transfer, deposit, withdrawal, payment), in
# percent, chosen by a word in the bank's name; the first matching word wins.
TYPE_SHARES = (
    ("Digital", (25, 25, 20, 30)),
    ("Heritage", (35, 35, 20, 10)),
)
DEFAULT_TYPE_SHARES = (35, 25, 20, 20)
TYPE_VOLUME_COLUMNS = ("transfer_volume", "deposit_volume", "withdrawal_volume", "payment_volume")

# Customer value tiers: share of customers (high, medium; regular takes the rest) and
# share of volume (high, medium, regular).
TIER_CUSTOMER_SHARES = (0.15, 0.35)
TIER_VOLUME_SHARES = (Decimal("0.6"), Decimal("0.25"), Decimal("0.15"))


def calendar_attributes(daily: DataFrame) -> DataFrame:
    """Monday-first calendar with ISO weeks for each distinct date of the fact table."""
    dates = daily.select("transaction_date").distinct()
    return dates.select("transaction_date", *cal.monday_calendar(F.col("transaction_date")))


def _share(name: "F.Column", position: int) -> "F.Column":
    expr = None
    for word, shares in TYPE_SHARES:
        cond = F.coalesce(name.contains(word), F.lit(False))
        value = F.lit(Decimal(shares[position]) / 100)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(Decimal(DEFAULT_TYPE_SHARES[position]) / 100))


def type_volume_columns(volume: "F.Column", bank_name: "F.Column") -> list:
    """The four type volumes: volume * share, half-even at 2 places."""
    return [F.bround(volume * _share(bank_name, i), 2).cast("decimal(20,2)").alias(c)
            for i, c in enumerate(TYPE_VOLUME_COLUMNS)]


def type_volume_split(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each bank-day's volume split across the four types by name-based shares."""
    named = join_small(daily, profiles.select("bank_id", "bank_name"), "bank_id", "left")
    return named.select("bank_id", "transaction_date",
                        *type_volume_columns(F.col("total_volume"), F.col("bank_name")))


def market_segment_columns(multiplier: "F.Column", volatility: "F.Column") -> list:
    segment = (F.when(multiplier > 1.5, "Large").when(multiplier > 1.0, "Medium").otherwise("Small"))
    return [segment.alias("market_segment"),
            F.bround(volatility * 100, 1).cast("double").alias("volatility_score")]


def market_segment(parameters: DataFrame) -> DataFrame:
    """Each bank's market segment by size multiplier and its volatility score."""
    return parameters.select("bank_id", *market_segment_columns(F.col("size_multiplier"), F.col("volatility")))


def with_dimensions(daily: DataFrame, profiles: DataFrame, parameters: DataFrame) -> DataFrame:
    """The fact table's rows as stored, with bank name, market segment and calendar columns."""
    dims = (profiles.select("bank_id", "bank_name")
            .join(parameters.select("bank_id", "size_multiplier", "volatility"), "bank_id", "full"))
    segment, _ = market_segment_columns(F.col("size_multiplier"), F.col("volatility"))
    return join_small(daily, dims, "bank_id", "left").select(
        *[F.col(c) for c in daily.columns], "bank_name", *cal.monday_calendar(F.col("transaction_date")),
        F.when(F.col("size_multiplier").isNotNull(), segment).alias("market_segment"))


def dashboard_fact(daily: DataFrame, profiles: DataFrame, parameters: DataFrame) -> DataFrame:
    """The dashboard's daily fact: bank-day measures with name, calendar, type split
    and segment; banks without a profile or parameters keep their rows."""
    dims = (profiles.select("bank_id", "bank_name")
            .join(parameters.select("bank_id", "size_multiplier", "volatility"), "bank_id", "full"))
    rows = join_small(daily, dims, "bank_id", "left")
    d, vol = F.col("transaction_date"), F.col("total_volume")
    seg, score = market_segment_columns(F.col("size_multiplier"), F.col("volatility"))
    segment = F.when(F.col("size_multiplier").isNotNull(), seg).alias("market_segment")
    return rows.select(
        "transaction_date", "bank_id", "bank_name", vol.cast("decimal(20,2)").alias("total_volume"),
        F.col("transaction_count").cast("long"),
        F.coalesce(ratio_round(vol, F.col("transaction_count"), 2, "half_even", 12),
                   F.lit(0).cast("decimal(12,2)")).alias("avg_transaction_value"),
        F.col("unique_customers").cast("long"),
        F.coalesce(ratio_round(vol, F.col("unique_customers"), 2, "half_even", 14),
                   F.lit(0).cast("decimal(14,2)")).alias("avg_value_per_customer"),
        F.bround(F.col("data_quality_score"), 1).cast("decimal(4,1)").alias("data_quality_score"),
        *cal.monday_calendar(d),
        *type_volume_columns(vol, F.col("bank_name")),
        score, segment)


FACT_COLUMNS = ("transaction_date", "bank_id", "bank_name", "total_volume", "transaction_count",
                "avg_transaction_value", "unique_customers", "avg_value_per_customer",
                "data_quality_score", "day_of_week", "day_name", "month", "month_name", "quarter",
                "year", "week_number", "is_weekend", "transfer_volume", "deposit_volume",
                "withdrawal_volume", "payment_volume", "volatility_score", "market_segment")


def anomaly_analysis(fact: DataFrame, window: int = 7) -> DataFrame:
    """The fact's columns followed by the rolling anomaly columns of the same bank-day."""
    rolled = rolling_anomalies(fact, window).drop("total_volume")
    return fact.join(rolled, ["bank_id", "transaction_date"], "left").select(
        *FACT_COLUMNS, "volume_7day_avg", "volume_7day_std", "anomaly_status", "z_score")


def customer_tiers(daily: DataFrame) -> DataFrame:
    """Customers and volume of each bank-day split into high, medium and regular tiers."""
    c = F.col("unique_customers")
    high = F.floor(c.cast("double") * TIER_CUSTOMER_SHARES[0]).cast("long")
    medium = F.floor(c.cast("double") * TIER_CUSTOMER_SHARES[1]).cast("long")
    tiers = daily.select("bank_id", "transaction_date", "total_volume",
                         high.alias("high_value_customers"), medium.alias("medium_value_customers"),
                         (c - high - medium).cast("long").alias("regular_customers"))
    vols = [F.col("total_volume") * F.lit(s) for s in TIER_VOLUME_SHARES]
    counts = ["high_value_customers", "medium_value_customers", "regular_customers"]
    names = ["high_value", "medium_value", "regular_value"]
    avg_names = ["avg_high_value", "avg_medium_value", "avg_regular_value"]

    def tier_mean(v, n):
        return F.when(F.col(n).isNull(), F.lit(None)).when(F.col(n) == 0, F.lit(0)) \
            .otherwise(ratio_round(v, F.col(n), 2, "half_even", 20)).cast("decimal(20,2)")

    return tiers.select(
        "bank_id", "transaction_date", *counts,
        *[F.bround(v, 2).cast("decimal(20,2)").alias(f"{nm}_volume") for v, nm in zip(vols, names)],
        *[tier_mean(v, n).alias(a) for v, n, a in zip(vols, counts, avg_names)])


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Per bank and day: active customers, customers seen there for the first time and
    the percentage of the previous calendar day's customers who came back.

    Activity is reduced to distinct (bank, customer, day) first; the window then runs
    per (bank, customer) over that customer's active days only.
    """
    active = transactions.select("bank_id", "customer_id",
                                 F.to_date("transaction_date").alias("transaction_date")).distinct()
    w = Window.partitionBy("bank_id", "customer_id").orderBy("transaction_date")
    prev = F.lag("transaction_date").over(w)
    marked = active.select("bank_id", "transaction_date",
                           prev.isNull().alias("_new"),
                           F.coalesce(prev == F.date_sub(F.col("transaction_date"), 1), F.lit(False)).alias("_back"))
    per_day = marked.groupBy("bank_id", "transaction_date").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.count_if("_new").cast("long").alias("new_customers"),
        F.count_if("_back").alias("_returned"))
    # A window over a bank's days; a join of the days with themselves would read all transactions twice.
    days = Window.partitionBy("bank_id").orderBy("transaction_date")
    follows = F.lag("transaction_date").over(days) == F.date_sub(F.col("transaction_date"), 1)
    out = per_day.withColumn("_prev_active", F.when(follows, F.lag("active_customers").over(days)))
    rate = ratio_round(F.col("_returned") * 100, F.col("_prev_active"), 1, "half_even", 10).cast("double")
    return out.select("bank_id", "transaction_date", "active_customers", "new_customers",
                      rate.alias("customer_retention_rate"))


def customer_analysis(daily: DataFrame, profiles: DataFrame, retention: DataFrame) -> DataFrame:
    """Tiers of each bank-day with the bank's name, new customers and retention."""
    tiers = customer_tiers(daily)
    named = join_small(tiers, profiles.select("bank_id", "bank_name"), "bank_id", "left")
    joined = named.join(retention.select("bank_id", "transaction_date", "customer_retention_rate",
                                         "new_customers"), ["bank_id", "transaction_date"], "left")
    return joined.select(
        "transaction_date", "bank_id", "bank_name", "high_value_customers", "medium_value_customers",
        "regular_customers", "high_value_volume", "medium_value_volume", "regular_value_volume",
        "avg_high_value", "avg_medium_value", "avg_regular_value", "customer_retention_rate",
        "new_customers")


def _mean_even(col: str, out: str) -> tuple:
    """Aggregates and the exact half-even mean at 2 places of a column, nulls ignored."""
    aggs = [F.sum(col).alias(f"_{out}_s"), F.count(col).alias(f"_{out}_n")]
    mean = ratio_round(F.col(f"_{out}_s"), F.col(f"_{out}_n"), 2, "half_even", 30).cast("double").alias(out)
    return aggs, mean


def bank_summary(fact: DataFrame) -> DataFrame:
    """Per bank lifetime totals, mean and sample volatility of daily volume."""
    rows = fact.where(F.col("bank_name").isNotNull() & F.col("market_segment").isNotNull())
    vol_aggs, vol_mean = _mean_even("total_volume", "avg_daily_volume")
    q_aggs, q_mean = _mean_even("data_quality_score", "avg_data_quality")
    agg = rows.groupBy("bank_id", "bank_name", "market_segment").agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("total_lifetime_volume"),
        F.stddev_samp(F.col("total_volume").cast("double")).alias("_sd"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        F.sum("unique_customers").cast("long").alias("total_customers"),
        *vol_aggs, *q_aggs)
    return agg.select("bank_id", "bank_name", "market_segment", "total_lifetime_volume", vol_mean,
                      F.bround(F.col("_sd"), 2).alias("volume_volatility"), "total_transactions",
                      "total_customers", q_mean)


def monthly_trends(daily: DataFrame) -> DataFrame:
    """System-wide monthly totals and the number of active banks."""
    d = F.col("transaction_date")
    return daily.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
                         cal.month_name(d).alias("month_name")).agg(
        F.sum("total_volume").cast("decimal(30,2)").alias("monthly_volume"),
        F.sum("transaction_count").cast("long").alias("monthly_transactions"),
        F.sum("unique_customers").cast("long").alias("monthly_customers"),
        F.count_distinct("bank_id").cast("long").alias("active_banks"))


def weekly_patterns(daily: DataFrame) -> DataFrame:
    """Mean bank-day volume, transactions and customers per weekday (exact, half even)."""
    d = F.col("transaction_date")
    parts = [_mean_even(c, o) for c, o in (("total_volume", "avg_daily_volume"),
                                            ("transaction_count", "avg_daily_transactions"),
                                            ("unique_customers", "avg_daily_customers"))]
    agg = daily.groupBy(cal.day_name(d).alias("day_name"), cal.monday_day_of_week(d).alias("day_of_week"),
                        cal.is_weekend(d).alias("is_weekend")).agg(*[a for aggs, _ in parts for a in aggs])
    return agg.select("day_name", "day_of_week", "is_weekend", *[m for _, m in parts])


# DuckDB statements of the dashboard datasets, for testing.
def _dashboard_sql() -> dict[str, str]:
    from ledgerline.functions.rounding import sql_ratio
    calendar = """CAST(isodow({d}) AS INT) AS day_of_week, strftime({d}, '%A') AS day_name,
       CAST(month({d}) AS INT) AS month, strftime({d}, '%B') AS month_name, 'Q' || quarter({d}) AS quarter,
       CAST(year({d}) AS INT) AS year, CAST(weekofyear({d}) AS INT) AS week_number, isodow({d}) >= 6 AS is_weekend"""
    shares = """
  CASE WHEN contains(p.bank_name, 'Digital') THEN {dg} WHEN contains(p.bank_name, 'Heritage') THEN {hg}
       ELSE {df} END"""

    def split(vol: str) -> str:
        cols = []
        for i, name in enumerate(TYPE_VOLUME_COLUMNS):
            share = shares.format(dg=TYPE_SHARES[0][1][i] / 100, hg=TYPE_SHARES[1][1][i] / 100,
                                  df=DEFAULT_TYPE_SHARES[i] / 100)
            cols.append(f"CAST(round_even({vol} * CAST({share} AS DECIMAL(4,2)), 2) AS DECIMAL(20,2)) AS {name}")
        return ",\n       ".join(cols)

    segment = """CASE WHEN r.size_multiplier > 1.5 THEN 'Large' WHEN r.size_multiplier > 1.0 THEN 'Medium'
            WHEN r.size_multiplier IS NOT NULL THEN 'Small' END"""
    fact = f"""
SELECT d.transaction_date, d.bank_id, p.bank_name, d.total_volume, d.transaction_count,
       coalesce({sql_ratio("d.total_volume", "d.transaction_count", 2, "half_even", 12)},
                CAST(0 AS DECIMAL(12,2))) AS avg_transaction_value,
       d.unique_customers,
       coalesce({sql_ratio("d.total_volume", "d.unique_customers", 2, "half_even", 14)},
                CAST(0 AS DECIMAL(14,2))) AS avg_value_per_customer,
       CAST(round_even(d.data_quality_score, 1) AS DECIMAL(4,1)) AS data_quality_score,
       {calendar.format(d="d.transaction_date")},
       {split("d.total_volume")},
       round_even(r.volatility * 100, 1) AS volatility_score,
       {segment} AS market_segment
FROM daily_bank_aggregates d LEFT JOIN bank_profiles p USING (bank_id) LEFT JOIN bank_parameters r USING (bank_id)"""
    tiers = """
WITH t AS (
  SELECT bank_id, transaction_date, total_volume, unique_customers AS c,
         CAST(floor(CAST(unique_customers AS DOUBLE) * 0.15) AS BIGINT) AS h,
         CAST(floor(CAST(unique_customers AS DOUBLE) * 0.35) AS BIGINT) AS m
  FROM daily_bank_aggregates)"""
    tier_cols = ",\n       ".join(
        [f"CAST(round_even(total_volume * {share}, 2) AS DECIMAL(20,2)) AS {name}_volume"
         for share, name in zip(("0.6", "0.25", "0.15"), ("high_value", "medium_value", "regular_value"))]
        + [f"CASE WHEN {n} IS NULL THEN NULL WHEN {n} = 0 THEN CAST(0 AS DECIMAL(20,2)) "
           f"ELSE {sql_ratio(f'total_volume * {share}', n, 2, 'half_even', 20)} END AS {a}"
           for share, n, a in zip(("0.6", "0.25", "0.15"), ("h", "m", "(c - h - m)"),
                                  ("avg_high_value", "avg_medium_value", "avg_regular_value"))])
    tiers_select = f"""
SELECT bank_id, transaction_date, h AS high_value_customers, m AS medium_value_customers,
       c - h - m AS regular_customers,
       {tier_cols}
FROM t"""
    return {
        "calendar_attributes": f"""
SELECT transaction_date, {calendar.format(d="transaction_date")}
FROM (SELECT DISTINCT transaction_date FROM daily_bank_aggregates)""",
        "type_volume_split": f"""
SELECT d.bank_id, d.transaction_date, {split("d.total_volume")}
FROM daily_bank_aggregates d LEFT JOIN bank_profiles p USING (bank_id)""",
        "market_segment": """
SELECT bank_id, CASE WHEN size_multiplier > 1.5 THEN 'Large' WHEN size_multiplier > 1.0 THEN 'Medium'
                     ELSE 'Small' END AS market_segment, round_even(volatility * 100, 1) AS volatility_score
FROM bank_parameters""",
        "dashboard_fact": fact,
        "customer_tiers": tiers + tiers_select,
        "bank_summary": f"""
WITH f AS ({fact})
SELECT bank_id, bank_name, market_segment, CAST(sum(total_volume) AS DECIMAL(30,2)) AS total_lifetime_volume,
       CAST({sql_ratio("sum(total_volume)", "count(total_volume)", 2, "half_even", 30)} AS DOUBLE) AS avg_daily_volume,
       round_even(stddev_samp(CAST(total_volume AS DOUBLE)), 2) AS volume_volatility,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       CAST(sum(unique_customers) AS BIGINT) AS total_customers,
       CAST({sql_ratio("sum(data_quality_score)", "count(data_quality_score)", 2, "half_even", 30)} AS DOUBLE)
         AS avg_data_quality
FROM f WHERE bank_name IS NOT NULL AND market_segment IS NOT NULL GROUP BY ALL""",
        "monthly_trends": """
SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       strftime(transaction_date, '%B') AS month_name, CAST(sum(total_volume) AS DECIMAL(30,2)) AS monthly_volume,
       CAST(sum(transaction_count) AS BIGINT) AS monthly_transactions,
       CAST(sum(unique_customers) AS BIGINT) AS monthly_customers,
       CAST(count(DISTINCT bank_id) AS BIGINT) AS active_banks
FROM daily_bank_aggregates GROUP BY ALL""",
        "weekly_patterns": f"""
SELECT strftime(transaction_date, '%A') AS day_name, CAST(isodow(transaction_date) AS INT) AS day_of_week,
       isodow(transaction_date) >= 6 AS is_weekend,
       CAST({sql_ratio("sum(total_volume)", "count(total_volume)", 2, "half_even", 30)} AS DOUBLE) AS avg_daily_volume,
       CAST({sql_ratio("sum(transaction_count)", "count(transaction_count)", 2, "half_even", 30)} AS DOUBLE)
         AS avg_daily_transactions,
       CAST({sql_ratio("sum(unique_customers)", "count(unique_customers)", 2, "half_even", 30)} AS DOUBLE)
         AS avg_daily_customers
FROM daily_bank_aggregates GROUP BY ALL""",
    }


DASHBOARD_SQL = _dashboard_sql()


def _retention_sql() -> str:
    from ledgerline.functions.rounding import sql_ratio
    from ledgerline.operators.cleaning import DEDUPLICATED_CTE
    return f"""WITH {DEDUPLICATED_CTE},
act AS (SELECT DISTINCT bank_id, customer_id, CAST(transaction_date AS DATE) AS d FROM deduplicated),
firsts AS (SELECT bank_id, customer_id, min(d) AS d FROM act GROUP BY ALL),
per_day AS (
  SELECT a.bank_id, a.d, count(*) AS active,
         count(*) FILTER (WHERE f.d = a.d) AS new_c,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act p WHERE p.bank_id = a.bank_id
                                        AND p.customer_id = a.customer_id AND p.d = a.d - 1)) AS back
  FROM act a JOIN firsts f USING (bank_id, customer_id) GROUP BY ALL)
SELECT c.bank_id, c.d AS transaction_date, CAST(c.active AS BIGINT) AS active_customers,
       CAST(c.new_c AS BIGINT) AS new_customers,
       CAST({sql_ratio("c.back * 100", "p.active", 1, "half_even", 10)} AS DOUBLE) AS customer_retention_rate
FROM per_day c LEFT JOIN per_day p ON p.bank_id = c.bank_id AND p.d = c.d - 1"""


CUSTOMER_RETENTION_SQL = _retention_sql()
