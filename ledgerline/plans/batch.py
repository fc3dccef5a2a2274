"""Batch processing of raw transactions: the whole raw table is one batch.

The chain is raw -> clean -> deduplicated -> normal / outliers; the deduplicated frame
is persisted once and shared by every output of the batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_CONFIG, DEFAULT_NOW, ProcessingConfig
from ledgerline.operators import aggregates, cleaning, outliers, quality
from ledgerline.session import run_folder
from ledgerline.sources import files
from ledgerline.sources.tables import read_table, stored_table


class TransactionBatch:
    """One batch of raw transaction lines and its derived frames.

    ``columns`` names the columns of the deduplicated rows that the wanted outputs read
    (default all); the others are neither shuffled nor cached.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, now: datetime = DEFAULT_NOW,
                 config: ProcessingConfig = DEFAULT_CONFIG, stage: bool = False,
                 columns: tuple[str, ...] = cleaning.CLEAN_COLUMNS):
        self.spark, self.raw, self.now, self.config, self.stage = spark, raw, now, config, stage
        self.columns = columns

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                       config: ProcessingConfig = DEFAULT_CONFIG, stage: bool = False,
                       columns: tuple[str, ...] = cleaning.CLEAN_COLUMNS) -> "TransactionBatch":
        return cls(spark, read_table(spark, warehouse_dir, "raw_transactions"), now, config, stage, columns)

    @cached_property
    def tagged(self) -> DataFrame:
        """Raw lines with parsed values and rejection reason.

        Outputs parse the lines they need, so a batch writes no second copy of its input. A
        staged batch writes them once to Parquet in the shared folder instead, for a caller
        that goes over all lines many times.
        """
        tagged = cleaning.tag_rejections(self.raw, self.now, self.config)
        if not self.stage:
            return tagged
        path = f"{run_folder(self.spark, 'staged')}/tagged_lines.parquet"
        tagged.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_from_tagged(self.tagged, self.config)

    @cached_property
    def rejected(self) -> DataFrame:
        return cleaning.rejected_from_tagged(self.tagged)

    @cached_property
    def deduplicated(self) -> DataFrame:
        rows = self.clean.select(*self.columns)
        if self.config.remove_duplicates:
            rows = cleaning.deduplicate(self.clean, rows=self.raw.count(), columns=self.columns)
        return rows.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame]:
        return outliers.split_scored(self.scored, self.now, self.config)

    @cached_property
    def scored(self) -> DataFrame:
        return outliers.with_amount_zscore(self.deduplicated, self.config)

    @property
    def normal(self) -> DataFrame:
        return self._split[0]

    @property
    def outliers(self) -> DataFrame:
        return self._split[1]

    @cached_property
    def report(self) -> DataFrame:
        is_out = (F.col("amount_zscore") > F.lit(self.config.anomaly_threshold_std)) & F.lit(self.config.handle_outliers)
        sizes = self.scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_out).alias("out")).first()
        counts, n_out = sizes["n"], sizes["out"]
        lines = self.tagged if self.stage else self.raw
        return quality.quality_report(self.spark, lines, counts - n_out, n_out, self.now).persist()

    @cached_property
    def quality_score(self):
        return self.report.first()["quality_score"]

    @cached_property
    def daily(self) -> DataFrame:
        return aggregates.full_daily_aggregates(self.normal, self.quality_score, self.now)

    def release(self) -> None:
        """Drop the cached deduplicated rows once every output has been written."""
        if "deduplicated" in self.__dict__:
            self.deduplicated.unpersist()

    def cleaning_funnel(self) -> DataFrame:
        """Per source file: lines surviving each stage of the batch."""
        stages = self.tagged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("bank_id").isNotNull() & F.col("customer_id").isNotNull()
                       & F.col("amount").isNotNull()).alias("non_null_rows"),
            F.count_if(F.col("reason").isNull()).alias("clean_rows"))
        kept = self.deduplicated.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
        outs = self.outliers.groupBy("source_file").agg(F.count(F.lit(1)).alias("outlier_rows"))
        out = stages.join(kept, "source_file", "left").join(outs, "source_file", "left")
        distinct = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")
        outlier = F.coalesce(F.col("outlier_rows"), F.lit(0)).cast("long")
        return out.select("source_file", F.col("raw_rows").cast("long"),
                          F.col("non_null_rows").cast("long"), F.col("clean_rows").cast("long"),
                          distinct.alias("distinct_rows"), outlier.alias("outlier_rows"),
                          (distinct - outlier).alias("valid_rows"))

    def type_breakdown(self) -> DataFrame:
        """Count and volume per bank, day and type of the normal rows."""
        rows = aggregates.with_day(self.normal)
        return rows.groupBy("bank_id", "transaction_date", "transaction_type").agg(
            F.count(F.lit(1)).cast("long").alias("transaction_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_volume"))

    def approx_daily(self, median_accuracy: int = 10000, sketch_log_k: int = 14) -> DataFrame:
        """Bank-day volume and count, with a sketch median and distinct customer count.

        Both sketches merge map-side, so a huge bank-day never needs all its values in
        one place. The theta sketch is exact up to 2 ** sketch_log_k customers and
        has a relative error of about 1 % beyond.
        """
        rows = aggregates.with_day(self.normal)
        agg = rows.groupBy("bank_id", "transaction_date").agg(
            F.sum("amount").cast("decimal(20,2)").alias("total_volume"),
            F.count(F.lit(1)).cast("long").alias("transaction_count"),
            F.percentile_approx("amount", 0.5, median_accuracy).cast("decimal(12,2)")
            .alias("approx_median_value"),
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", sketch_log_k)).cast("long")
            .alias("approx_unique_customers"))
        return agg

    def save_results(self, output_dir: str) -> dict[str, str]:
        """Aggregates as CSV and Parquet, the report as JSON, outliers as CSV if any."""
        paths = {"aggregates_parquet": f"{output_dir}/daily_aggregates.parquet"}
        self.daily.write.mode("errorifexists").parquet(paths["aggregates_parquet"])
        stored = self.spark.read.parquet(paths["aggregates_parquet"])
        paths["aggregates_csv"] = files.write_csv(stored, f"{output_dir}/daily_aggregates.csv")
        paths["report_json"] = files.write_json_rows(self.report, f"{output_dir}/quality_report.json")
        if not self.outliers.isEmpty():
            paths["outliers_csv"] = files.write_csv(self.outliers, f"{output_dir}/outliers.csv")
        return paths


# What the outputs per bank-day and transaction type read.
TYPE_COLUMNS = ("bank_id", "transaction_date", "transaction_type", "amount")


def _batch(spark: SparkSession, warehouse_dir: str, now: datetime, stage: bool = False,
           config: ProcessingConfig = DEFAULT_CONFIG,
           columns: tuple[str, ...] = cleaning.CLEAN_COLUMNS) -> TransactionBatch:
    return TransactionBatch.from_warehouse(spark, warehouse_dir, now, config, stage, columns)


def schema_check(spark: SparkSession, warehouse_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Problems that stop a batch: missing required columns, no rows."""
    raw = stored_table(spark, warehouse_dir, "raw_transactions")
    if columns is not None:
        raw = raw.select(*columns)
    return cleaning.schema_errors(spark, raw)


def null_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Null bank, customer and amount fields over every raw line."""
    return cleaning.null_profile(read_table(spark, warehouse_dir, "raw_transactions"))


def clean_transactions(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                       config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, validated transactions, written as a typed Parquet table and read back."""
    batch = _batch(spark, warehouse_dir, now, config=config)
    path = f"{run_folder(spark, 'clean')}/clean_transactions.parquet"
    batch.clean.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rejected_transactions(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                          config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines cleaning drops, with the reason, written to a quarantine table."""
    batch = _batch(spark, warehouse_dir, now, config=config)
    path = f"{run_folder(spark, 'quarantine')}/rejected_transactions.parquet"
    batch.rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def deduplicate_transactions(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                             config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One clean transaction per bank, customer, amount and timestamp."""
    batch = _batch(spark, warehouse_dir, now, config=config)
    return cleaning.deduplicate(batch.clean, rows=batch.raw.count())


def amount_outliers(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                    threshold: float = DEFAULT_CONFIG.anomaly_threshold_std) -> DataFrame:
    """Deduplicated transactions more than ``threshold`` (default three) sample
    deviations from their bank's mean.

    Repeats of a line share its bank and amount, so only the distinct keys are shuffled for
    the statistics, and whole lines are parsed and shuffled only where they may be outliers.
    """
    config = DEFAULT_CONFIG.with_(anomaly_threshold_std=threshold)
    batch = _batch(spark, warehouse_dir, now, config=config)
    rows = batch.raw.count()
    stats = outliers.bank_statistics(cleaning.deduplicate(batch.clean, rows=rows, columns=("bank_id", "amount")))
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    lines = outliers.lines_far_from_mean(batch.raw, stats, config)
    clean = cleaning.clean_transactions(lines, now, config)
    _, far = outliers.split_scored(outliers.with_zscore_of(clean, stats, config), now, config)
    # At most this share of a bank's amounts can lie so far from their mean.
    return cleaning.deduplicate(far, rows=int(rows / max(threshold, 1) ** 2))


def quality_report(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                   output_dir: str | None = None,
                   config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The one-row quality report of the raw table as one batch, also written as JSON."""
    report = _batch(spark, warehouse_dir, now, config=config, columns=("bank_id", "amount")).report
    files.write_json_rows(report, f"{output_dir or run_folder(spark, 'report')}/quality_report.json")
    return report


def cleaning_funnel(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                    config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines surviving each processing stage, per source file."""
    return _batch(spark, warehouse_dir, now, config=config,
                  columns=("bank_id", "amount", "source_file")).cleaning_funnel()


def file_quality_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of each daily file's lines that survive the daily load's light cleaning."""
    return quality.file_quality_scores(read_table(spark, warehouse_dir, "raw_transactions"))


def process_transactions(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                         output_dir: str | None = None,
                         config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bank-day aggregates of the processed batch; saves aggregates, report and outliers."""
    batch = _batch(spark, warehouse_dir, now, config=config)
    cleaning.ensure_processable(spark, stored_table(spark, warehouse_dir, "raw_transactions"))
    paths = batch.save_results(output_dir or run_folder(spark, "processed"))
    batch.release()
    return spark.read.parquet(paths["aggregates_parquet"])


def type_breakdown(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                   config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count and volume per bank, day and transaction type of the processed batch."""
    return _batch(spark, warehouse_dir, now, config=config, columns=TYPE_COLUMNS).type_breakdown()


def bank_day_type_volumes(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                          config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measured volume per transaction type and bank-day of the processed batch."""
    return aggregates.measured_type_volumes(_batch(spark, warehouse_dir, now, config=config, columns=TYPE_COLUMNS).normal)


def approx_daily_aggregates(spark: SparkSession, warehouse_dir: str, now: datetime = DEFAULT_NOW,
                            config: ProcessingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bank-day aggregates with sketch-based median and distinct customers."""
    return _batch(spark, warehouse_dir, now, config=config, columns=cleaning.DEDUP_KEY).approx_daily()


def _funnel_sql() -> str:
    from ledgerline.operators.outliers import OUTLIERS_CTE
    return f"""{OUTLIERS_CTE},
st AS (SELECT source_file, count(*) AS raw_rows,
              count(*) FILTER (WHERE bank_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL)
                AS non_null_rows,
              count(*) FILTER (WHERE reason IS NULL) AS clean_rows
       FROM tagged GROUP BY source_file),
k AS (SELECT source_file, count(*) AS distinct_rows FROM deduplicated GROUP BY source_file),
o AS (SELECT source_file, count(*) AS outlier_rows FROM outliers GROUP BY source_file)
SELECT source_file, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(non_null_rows AS BIGINT) AS non_null_rows,
       CAST(clean_rows AS BIGINT) AS clean_rows, CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(outlier_rows, 0) AS BIGINT) AS outlier_rows,
       CAST(coalesce(distinct_rows, 0) - coalesce(outlier_rows, 0) AS BIGINT) AS valid_rows
FROM st LEFT JOIN k USING (source_file) LEFT JOIN o USING (source_file)"""


CLEANING_FUNNEL_SQL = _funnel_sql()
