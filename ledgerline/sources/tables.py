"""Warehouse tables stored as Parquet, read with their declared schemas.

A warehouse has a read-only source folder (the tables as they were delivered) and a work
folder where jobs write new versions; reads return the newest version. The work folder's
commit log names the files of every version, so a later process that opens the same work
folder goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLE_SCHEMAS
from ledgerline.session import run_folder
from ledgerline.sources import commits


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared schema of table ``name`` (missing columns null)."""
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


# Tables whose rows need per-row parsing; a scan of them is spread over all cores.
PARSED_TABLES = ("raw_transactions",)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs already scan in many splits and pass through unchanged; a few big
    files (one row group each) would otherwise leave the parsing to one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with the columns it was stored with, for checks of its schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (or a folder of that name) with its declared schema."""
    path = folder.rstrip("/") + f"/{name}.parquet" if not folder.endswith(".parquet") else folder
    df = spark.read.parquet(path)
    if name in PARSED_TABLES:
        df = spread(df)
    return conform(df, name) if name in TABLE_SCHEMAS else df


VERSION, PART, MONTH = "table-version", "table-part", "table-month"


def month_key(name: str, year: int, month: int) -> str:
    return f"{name}/{year:04d}-{month:02d}"


class Warehouse:
    """Tables of one warehouse: those of the source folder plus what jobs have written.

    A table is a list of Parquet parts. Appends add a part instead of rewriting the table; a
    new version replaces the list. In tables with the columns year and month, one month can be
    replaced and all others keep their files. ``work_dir`` reopens the work folder of an
    earlier run; without it a fresh one is made. One job at a time may write to a folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._work_dir = work_dir

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = run_folder(self.spark, "warehouse")
        return self._work_dir

    def table(self, name: str) -> DataFrame:
        version, parts, months = self._files(name)
        out = read_table(self.spark, self.source_dir, name) if version is None else self._read(name, [version])
        if parts:
            out = out.unionByName(self._read(name, parts))
        if months:
            replaced = F.format_string("%04d-%02d", "year", "month").isin(*months)
            out = out.where(~F.coalesce(replaced, F.lit(False))).unionByName(self._read(name, list(months.values())))
        return out

    def has(self, name: str) -> bool:
        """Whether a job has written a version of the table."""
        return self._files(name)[0] is not None

    def _files(self, name: str) -> tuple[str | None, list[str], dict[str, str]]:
        """The current version (none: the source folder's), the parts added since, and the months replaced since."""
        version, parts, months = None, [], {}
        for change in commits.recorded(self.spark, self._work_dir, VERSION, PART, MONTH) if self._work_dir else ():
            table, _, month = change["key"].partition("/")
            if table != name:
                continue
            if change["kind"] == VERSION:
                version, parts, months = change["path"], [], {}
            elif change["kind"] == PART:
                parts.append(change["path"])
            else:
                months[month] = change["path"]
        return version, parts, months

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        """Parts written with the same columns, in one scan."""
        rows = self.spark.read.parquet(*paths)
        return conform(rows, name) if name in TABLE_SCHEMAS else rows

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; returns its path.

        A new version never overwrites the one it was computed from.
        """
        path = commits.new_path(self.work_dir, name, "part")
        df.write.mode("errorifexists").partitionBy(*partition_by or ()).parquet(path)
        commits.record(self.spark, self.work_dir, [(VERSION, name, path)])
        return path

    def append(self, tables: dict[str, DataFrame]) -> None:
        """Add rows to tables as new parts; readers see all of the parts or none."""
        self.change(appended=tables)

    def change(self, appended: dict[str, DataFrame] | None = None, replaced: dict[str, DataFrame] | None = None,
               months: dict[tuple[str, int, int], DataFrame] | None = None, done: list[tuple[str, str]] | None = None) -> None:
        """Change several tables at once: rows to append, whole new versions, and single months.

        Everything is written first and becomes visible with one row group of the log, so a job
        that stops before has changed nothing. ``done`` adds the job's own (kind, key) marks.
        """
        entries = [(PART, name, rows) for name, rows in (appended or {}).items()]
        entries += [(VERSION, name, rows) for name, rows in (replaced or {}).items()]
        entries += [(MONTH, month_key(*key), rows) for key, rows in (months or {}).items()]
        written = []
        for kind, key, rows in entries:
            name = key.partition("/")[0]
            path = commits.new_path(self.work_dir, name, "part")
            (conform(rows, name) if name in TABLE_SCHEMAS else rows).write.mode("errorifexists").parquet(path)
            written.append((kind, key, path))
        commits.record(self.spark, self.work_dir, written + [(*mark, "") for mark in done or ()])
