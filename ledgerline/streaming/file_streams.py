"""Streams of daily transaction files.

Both jobs read CSV files as they arrive (all-text schema, header) and apply each
micro-batch with ``foreachBatch``. A micro-batch writes its rows to a fresh folder
and commits it under its batch id (``sources.commits``); it compares against the
committed output of earlier batches only, and when Spark replays a batch after a
restart the first commit stays the one that counts, so replays neither lose nor repeat
rows and nothing is overwritten. Progress is the stream's checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_NOW
from ledgerline.functions.parsing import file_name
from ledgerline.operators import maintenance
from ledgerline.operators.joins import join_small
from ledgerline.operators.quality import score_counted_files, surviving_line_counts
from ledgerline.plans.loads import LOAD_COLUMNS, LOADED_SCHEMA, _earliest_per_key, load_candidates, publish_loaded
from ledgerline.schemas import RAW_FILE_SCHEMA
from ledgerline.sources import commits
from ledgerline.sources.files import DAILY_FILE_OPTIONS
from ledgerline.sources.tables import Warehouse


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                null_value: str = "") -> DataFrame:
    """Lines of the daily files under ``path`` as a stream, with the path of their file (``_file``)."""
    reader = (spark.readStream.schema(RAW_FILE_SCHEMA).options(**DAILY_FILE_OPTIONS)
              .option("nullValue", null_value).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).withColumn("_file", F.col("_metadata.file_path"))


def one_copy_per_file(batch: DataFrame) -> DataFrame:
    """The rows of one copy of each daily file, with its name as ``source_file``: when a file
    name arrives under several paths in a micro-batch, only the rows of its first path are
    kept. The list of files is broadcast, so a large file is never shuffled."""
    # A copy of a daily file is its path up to the file name: the file itself, or the
    # folder of that name when the file is stored as several parts.
    copy = F.regexp_extract("_file", r"^(.*transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_[^/]*\.csv)", 1)
    files = batch.select("_file").distinct().select("_file", file_name(F.col("_file")).alias("source_file"), copy.alias("_path"))
    first = F.min("_path").over(Window.partitionBy("source_file"))
    chosen = files.withColumn("_first", first).where("_path = _first").select("_file", "source_file")
    return join_small(batch, chosen, "_file").drop("_file")


def _key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _earlier(spark: SparkSession, state: str, kind: str, batch_id: int) -> DataFrame | None:
    """Committed outputs of the micro-batches before ``batch_id``."""
    paths = sorted({p for k, p in commits.committed(spark, state, kind).items() if k < _key(batch_id)})
    return spark.read.parquet(*paths) if paths else None


def _write_batch(spark: SparkSession, rows: DataFrame, state: str, kind: str, batch_id: int) -> None:
    """Write a micro-batch's rows to a fresh folder and commit it; a replayed batch
    writes another folder and the first commit stays the one that counts."""
    path = commits.new_path(state, kind, _key(batch_id))
    rows.write.mode("errorifexists").parquet(path)
    commits.commit(spark, state, kind, [_key(batch_id)], path)


def stream_daily_aggregates(spark: SparkSession, files_path: str, warehouse_dir: str, state_dir: str,
                            now: datetime = DEFAULT_NOW, trigger_available_now: bool = True,
                            null_value: str = "", warehouse: Warehouse | None = None) -> DataFrame:
    """Maintain the fact table's bank-days from arriving files, first write winning.

    Each micro-batch turns its lines into bank-day candidates per run date, keeps the
    earliest run date per bank-day, drops bank-days already stored or loaded by an
    earlier batch and appends the rest. Run dates are expected to arrive in order and
    each with all its files at once; a trigger takes every file that has arrived, so a
    run date is never split between micro-batches.
    Returns everything loaded so far, with the run date that loaded it.
    """
    wh = warehouse or Warehouse(spark, warehouse_dir)
    stored = wh.table("daily_bank_aggregates").select(*maintenance.DAILY_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier(spark, state_dir, "loaded", batch_id)
        taken = stored if earlier is None else stored.unionByName(earlier.select(*maintenance.DAILY_KEY))
        lines = one_copy_per_file(batch)
        candidates = load_candidates(lines, now, commits.new_path(state_dir, "lines", _key(batch_id)))
        new = maintenance.insert_if_absent(taken, _earliest_per_key(candidates))
        _write_batch(spark, new.select(*LOAD_COLUMNS, F.col("run_date").alias("loaded_by")), state_dir,
                     "loaded", batch_id)
        publish_loaded(wh, state_dir, now)

    _run(file_stream(spark, files_path, None, null_value), apply, f"{state_dir}/checkpoint",
         trigger_available_now)
    loaded = commits.read_committed(spark, state_dir, "loaded")
    return spark.createDataFrame([], LOADED_SCHEMA) if loaded is None else loaded.select(*LOAD_COLUMNS, "loaded_by")


def stream_file_quality(spark: SparkSession, files_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None,
                        trigger_available_now: bool = True, null_value: str = "") -> DataFrame:
    """Score each arriving file once: a file's lines all arrive in one micro-batch, so
    its score is final then; a file name seen in an earlier batch is not scored again."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = surviving_line_counts(batch, "_file").persist()
        scored = score_counted_files(one_copy_per_file(counts))
        earlier = _earlier(spark, state_dir, "scores", batch_id)
        if earlier is not None:
            scored = scored.join(earlier.select("source_file"), "source_file", "left_anti")
        _write_batch(spark, scored, state_dir, "scores", batch_id)
        counts.unpersist()

    _run(file_stream(spark, files_path, max_files_per_trigger, null_value), apply, f"{state_dir}/checkpoint",
         trigger_available_now)
    scores = commits.read_committed(spark, state_dir, "scores")
    if scores is None:
        return spark.createDataFrame([], "source_file string, run_date date, raw_rows long, valid_rows long, "
                                         "quality_score decimal(5,2)")
    return scores


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
