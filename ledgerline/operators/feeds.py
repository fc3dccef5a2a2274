"""Daily line counts of transaction feeds, tested against what each feed usually sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import run_date
from ledgerline.operators.cleaning import REJECT_REASONS

# transactions_{run date}_{feed}.csv
FEED_NAME = r"transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_([^/]*)\.csv"
MEASURES = ("lines", *REJECT_REASONS)


def feed_days(tagged: DataFrame) -> DataFrame:
    """Lines, and lines rejected for each reason, of every feed and day; days without a file count 0.

    Lines are counted per file first, so file names are parsed once per file. A feed's days run
    from its first to its last file.
    """
    counts = [F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]]
    files = tagged.groupBy("source_file").agg(*counts).select(
        F.regexp_extract("source_file", FEED_NAME, 1).alias("feed"), run_date(F.col("source_file")).alias("run_date"), *MEASURES)
    sent = files.where("run_date is not null").groupBy("feed", "run_date").agg(*[F.sum(m).alias(m) for m in MEASURES])
    days = sent.groupBy("feed").agg(F.explode(F.sequence(F.min("run_date"), F.max("run_date"))).alias("run_date"))
    return days.join(sent, ["feed", "run_date"], "left").na.fill(0, list(MEASURES))


def feed_drift(tagged: DataFrame, days: int = 30, min_days: int = 10, deviations: int = 2) -> DataFrame:
    """Feed, day and measure whose count is far from the feed's mean over the ``days`` before.

    ``tagged`` are raw lines with the reason of their rejection. With n days of sum s and sum of
    squares q, a value x is too far when (n*x - s)^2 > deviations^2 * (n*q - s^2), which is exact.
    """
    long = feed_days(tagged).unpivot(["feed", "run_date"], list(MEASURES), "measure", "value")
    before = Window.partitionBy("feed", "measure").orderBy(F.unix_date("run_date")).rangeBetween(-days, -1)
    x = F.col("value").cast("decimal(19,0)")
    based = long.select("*", F.count(F.lit(1)).over(before).cast("decimal(10,0)").alias("n"),
                        F.sum(x).over(before).cast("decimal(19,0)").alias("s"), F.sum(x * x).over(before).cast("decimal(38,0)").alias("q"))
    off = F.abs(F.col("n") * x - F.col("s")).cast("decimal(19,0)")
    measured = based.where(F.col("n") >= min_days).withColumn("off", off).withColumn("spread", F.expr("n * q - s * s"))
    deviation = F.sqrt(F.col("spread").cast("double"))
    return measured.where(F.col("off") * F.col("off") > F.lit(deviations ** 2) * F.col("spread")).select(
        "feed", "run_date", "measure", "value", (F.col("s").cast("double") / F.col("n").cast("double")).alias("baseline_mean"),
        (deviation / F.col("n").cast("double")).alias("baseline_std"),
        F.when(F.col("spread") > 0, F.col("off").cast("double") / deviation).alias("z_score"))


def _feed_drift_sql() -> str:
    from ledgerline.operators.cleaning import PARSED_CTE
    name = r"'transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_([^/]*)\.csv'"
    return f"""
WITH {PARSED_CTE},
files AS (SELECT CAST(regexp_extract(source_file, {name}, 1) AS DATE) AS d, regexp_extract(source_file, {name}, 2) AS feed, reason FROM tagged),
days AS (SELECT feed, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS run_date FROM files GROUP BY feed),
measures AS (SELECT unnest({list(MEASURES)}) AS measure),
sent AS (SELECT feed, d, 'lines' AS measure, count(*) AS c FROM files GROUP BY ALL
         UNION ALL SELECT feed, d, reason, count(*) FROM files WHERE reason IS NOT NULL GROUP BY ALL),
counted AS (SELECT days.feed, run_date, m.measure, coalesce(c, 0) AS value FROM days CROSS JOIN measures m
            LEFT JOIN sent ON sent.feed = days.feed AND sent.d = run_date AND sent.measure = m.measure),
based AS (SELECT c.feed, c.run_date, c.measure, c.value, CAST(count(*) AS HUGEINT) AS n,
                 CAST(sum(b.value) AS HUGEINT) AS s, CAST(sum(b.value * b.value) AS HUGEINT) AS q
          FROM counted c JOIN counted b ON b.feed = c.feed AND b.measure = c.measure
               AND b.run_date BETWEEN c.run_date - 30 AND c.run_date - 1 GROUP BY ALL HAVING count(*) >= 10)
SELECT feed, run_date, measure, value, s / n AS baseline_mean, sqrt(n * q - s * s) / n AS baseline_std,
       CASE WHEN n * q > s * s THEN abs(n * value - s) / sqrt(n * q - s * s) END AS z_score
FROM based WHERE (n * value - s) * (n * value - s) > 4 * (n * q - s * s)"""


FEED_DRIFT_SQL = _feed_drift_sql()
