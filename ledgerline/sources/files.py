"""Daily transaction files (CSV, header, every field text) and result exports."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parsing import file_name, run_date
from ledgerline.schemas import RAW_FILE_SCHEMA
from ledgerline.session import by_key


def daily_file_glob(folder: str, run_dates: list[date] | None = None) -> list[str]:
    """Path globs of the daily files of the given run dates (all files when None)."""
    root = folder.rstrip("/")
    if run_dates is None:
        return [f"{root}/*transactions_*.csv*"]
    return [f"{root}/*transactions_{d.isoformat()}_*.csv*" for d in run_dates]


# CSV conventions of the daily files: a header naming the columns, RFC 4180 quotes,
# fields kept exactly as written (no trimming), records that may span lines.
DAILY_FILE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "enforceSchema": "false", "encoding": "UTF-8"}


def read_daily_files(spark: SparkSession, paths: list[str], null_value: str = "") -> DataFrame:
    """Transaction lines of daily CSV files with the all-text schema (no inference),
    plus ``source_file``, the daily file name taken from each line's path.

    ``null_value`` is the text a producer writes for a missing field; with a token
    such as ``\\N`` an empty field stays an empty string.
    """
    df = (spark.read.options(**DAILY_FILE_OPTIONS).option("nullValue", null_value)
          .option("mode", "PERMISSIVE").schema(RAW_FILE_SCHEMA).csv(paths))
    return df.withColumn("source_file", file_name(F.col("_metadata.file_path")))


def write_daily_files(lines: DataFrame, folder: str, null_value: str = "") -> str:
    """Write lines as daily files, one folder per source_file value holding one CSV
    file, as a producer delivers them (a daily file is one file, so one task writes it).

    Files are compressed; a file whose records may span lines is read by one task anyway.
    """
    (by_key(lines, "source_file", rows=lines.count()).write.mode("errorifexists")
     .options(**DAILY_FILE_OPTIONS).option("compression", "gzip").option("nullValue", null_value).option("quoteAll", "true").partitionBy("source_file").csv(folder))
    return folder


def count_file_lines(lines: DataFrame) -> DataFrame:
    """Per file: its run date and number of data lines, repeats included."""
    return (lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
            .select("source_file", run_date(F.col("source_file")).alias("run_date"),
                    F.col("row_count").cast("long")))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write with a header; maps and arrays are stored as JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)) else F.col(f.name)
            for f in df.schema.fields]
    out = df.select(*cols)
    if single_file:
        out = out.repartition(1)
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a file written by :func:`write_csv` (all columns as text)."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def write_json_rows(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines with ISO-8601 timestamps."""
    (df.repartition(1).write.mode("errorifexists")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
    return path


def write_json_document(spark: SparkSession, document: dict, path: str) -> str:
    """Write one JSON document (a small manifest) through Spark's writer."""
    text = json.dumps(document, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path
