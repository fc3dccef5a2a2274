"""Report, anomaly and measure jobs over a warehouse folder (read-only)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_YEAR_MONTH
from ledgerline.operators import anomalies, dashboard, measures, printed, reports
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table


def _daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, warehouse_dir, "daily_bank_aggregates")


def top_banks(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Top five banks by volume over the week ending at as_of."""
    return reports.top_banks(_daily(spark, warehouse_dir), as_of)


def weekly_bank_ranking(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Banks ranked by last week's volume with ties at fifth place kept."""
    return reports.weekly_bank_ranking(_daily(spark, warehouse_dir), as_of)


def monthly_value_per_customer(spark: SparkSession, warehouse_dir: str, year: int = DEFAULT_YEAR_MONTH[0],
                               month: int = DEFAULT_YEAR_MONTH[1]) -> DataFrame:
    """Volume per customer of each bank for one month."""
    return reports.monthly_value_per_customer(_daily(spark, warehouse_dir), year, month)


def monthly_customer_segments(spark: SparkSession, warehouse_dir: str, year: int = DEFAULT_YEAR_MONTH[0],
                              month: int = DEFAULT_YEAR_MONTH[1], high: float = 10000,
                              medium: float = 5000) -> DataFrame:
    """Banks of one month segmented by value per customer."""
    return reports.monthly_customer_segments(_daily(spark, warehouse_dir), year, month, high, medium)


def bank_comparison(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Banks compared over the last 90 days."""
    return reports.bank_comparison(_daily(spark, warehouse_dir), as_of)


def time_series(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bank-day series of the last 180 days with a Sunday-first calendar."""
    return reports.time_series(_daily(spark, warehouse_dir), as_of)


def bank_performance_ranking(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Profiled banks ranked over the last 90 days."""
    return reports.bank_performance_ranking(_daily(spark, warehouse_dir),
                                            read_table(spark, warehouse_dir, "bank_profiles"), as_of)


def daily_volume_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """System-wide daily totals, newest first."""
    return reports.daily_volume_summary(_daily(spark, warehouse_dir))


def quality_levels(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Quality level of every stored bank-day."""
    return reports.quality_levels(_daily(spark, warehouse_dir))


def system_volume_bands(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The last 30 days' system volume against a seven-row band."""
    return anomalies.system_volume_bands(_daily(spark, warehouse_dir), as_of)


def bank_two_sigma_flag(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Bank-days beyond two population deviations of the bank's mean."""
    return anomalies.bank_two_sigma_flag(_daily(spark, warehouse_dir))


def bank_anomaly_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """z-score grade of every bank-day against the bank's history."""
    return anomalies.bank_anomaly_status(_daily(spark, warehouse_dir))


def rolling_anomalies(spark: SparkSession, warehouse_dir: str, window: int = 7) -> DataFrame:
    """Bank-days against their trailing seven-row mean."""
    return anomalies.rolling_anomalies(_daily(spark, warehouse_dir), window)


def trailing_baseline_anomalies(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The 30-day baseline test for every bank-day at once."""
    return anomalies.trailing_baseline_anomalies(_daily(spark, warehouse_dir))


def open_anomaly_queue(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Anomalies neither investigated nor resolved, most severe and oldest first."""
    return anomalies.open_anomaly_queue(read_table(spark, warehouse_dir, "transaction_anomalies"),
                                        read_table(spark, warehouse_dir, "bank_profiles"), now)


def quality_log_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Logged loads per processing date with mean score and quality-level shares."""
    return reports.quality_log_summary(read_table(spark, warehouse_dir, "data_quality_log"))


def recent_anomalies(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Anomalies detected in the last 30 days at profiled banks."""
    return anomalies.recent_anomalies(read_table(spark, warehouse_dir, "transaction_anomalies"),
                                      read_table(spark, warehouse_dir, "bank_profiles"), now)


def dashboard_measures(spark: SparkSession, warehouse_dir: str, bank_ids: list[str] | None = None) -> DataFrame:
    """Basic dashboard measures per calendar month."""
    return measures.monthly_measures(_daily(spark, warehouse_dir), bank_ids)


def measures_by_group(spark: SparkSession, warehouse_dir: str, **options) -> DataFrame:
    """Dashboard measures under any grouping and filter; ``options`` are those of ``measures.measures_by``."""
    rows = dashboard.with_dimensions(_daily(spark, warehouse_dir), read_table(spark, warehouse_dir, "bank_profiles"),
                                     read_table(spark, warehouse_dir, "bank_parameters"))
    return measures.measures_by(rows, **options)


def volume_growth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Month-over-month volume growth per bank."""
    return measures.volume_growth(_daily(spark, warehouse_dir))


def monthly_change(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Month-over-month volume change per bank."""
    return measures.monthly_change(_daily(spark, warehouse_dir))


def top5_flag(spark: SparkSession, warehouse_dir: str, date_from: date | None = None,
              date_to: date | None = None) -> DataFrame:
    """Top-five membership of each bank by volume, ties included."""
    return measures.top5_flag(_daily(spark, warehouse_dir), date_from, date_to)


def weekend_effect(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Weekend against weekday mean volume per bank."""
    return measures.weekend_effect(_daily(spark, warehouse_dir))


def volume_7day_ma(spark: SparkSession, warehouse_dir: str, bank_ids: list[str] | None = None) -> DataFrame:
    """Seven-calendar-day moving mean of bank-day volume."""
    return measures.volume_7day_ma(_daily(spark, warehouse_dir), bank_ids)


def date_hierarchy(spark: SparkSession, warehouse_dir: str, bank_ids: list[str] | None = None,
                   date_from: date | None = None, date_to: date | None = None) -> DataFrame:
    """Totals by year, quarter, month, ISO week and day."""
    return measures.date_hierarchy(_daily(spark, warehouse_dir), bank_ids, date_from, date_to)


def report_pack(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF, year: int = DEFAULT_YEAR_MONTH[0],
                month: int = DEFAULT_YEAR_MONTH[1], output_dir: str | None = None) -> DataFrame:
    """The four standing bank reports as formatted text, a row for each line and column.

    Each report is also written to its own text file under ``output_dir``, ready to print.
    """
    daily, folder = _daily(spark, warehouse_dir), output_dir or run_folder(spark, "report-pack")
    pack = {
        "weekly_bank_ranking": printed.weekly_ranking(reports.weekly_bank_ranking(daily, as_of), reports.in_days(daily, as_of, 7)),
        "monthly_customer_segments": printed.customer_segments(
            reports.monthly_customer_segments(daily, year, month), reports.in_month(daily, year, month)),
        "system_volume_bands": printed.volume_bands(anomalies.system_volume_bands(daily, as_of), reports.in_days(daily, as_of, 30)),
        "bank_comparison": printed.comparison(reports.bank_comparison(daily, as_of), reports.in_days(daily, as_of, 90)),
    }
    cells, stored = None, run_folder(spark, "report-lines")
    for name, lines in pack.items():
        lines.coalesce(1).write.parquet(f"{stored}/{name}")
        lines = spark.read.parquet(f"{stored}/{name}")
        printed.as_text(lines).write.mode("errorifexists").text(f"{folder}/{name}.txt")
        own = printed.as_cells(lines, name)
        cells = own if cells is None else cells.unionByName(own)
    return cells
