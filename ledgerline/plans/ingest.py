"""Reading the daily transaction files of chosen run dates."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import files


def ingest_daily_files(spark: SparkSession, files_dir: str, run_dates: list[date] | None = None,
                       null_value: str = "") -> DataFrame:
    """Per daily file of the requested run dates (default all): its line count.

    A requested run date without any file is an error.
    """
    try:
        lines = files.read_daily_files(spark, files.daily_file_glob(files_dir, run_dates), null_value)
    except AnalysisException as err:
        raise FileNotFoundError(f"no transaction file for some of the run dates {run_dates}") from err
    counts = files.count_file_lines(lines)
    if run_dates is not None:
        found = {r["run_date"] for r in counts.select("run_date").distinct().collect()}
        missing = sorted(set(run_dates) - found)
        if missing:
            raise FileNotFoundError(f"no transaction file for run dates {missing}")
    return counts.where(F.col("run_date").isNotNull())


# DuckDB statement of the per-file line counts over the table the files were written from.
INGEST_DAILY_FILES_SQL = """
SELECT source_file, CAST(regexp_extract(source_file, 'transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1) AS DATE) AS run_date,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_transactions GROUP BY source_file"""
