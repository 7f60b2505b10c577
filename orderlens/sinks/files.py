"""File sinks: CSV exports, partitioned Parquet exports, day-partition refresh, run tables.

Every write goes through Spark's commit protocol, so files become visible
only when the job commits and a failed job leaves no partial output.  Tables
that grow by folders mark each finished folder themselves, so they do not
depend on how the cluster sets Hadoop's own success files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text unchanged: no trimming, quotes escaped by doubling.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def _storage(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its path objects."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _set_aside(spark: SparkSession, path: str) -> str | None:
    """Where earlier output of ``path`` is if its replacement stopped between two steps."""
    fs, to_path = _storage(spark, path)
    if fs.exists(to_path(path)):
        return None
    for status in fs.globStatus(to_path(f"{path}.previous-*")) or []:
        previous = status.getPath().toString()
        # A replacement that went through has no folder of new output left.
        if fs.exists(to_path(f"{path}.new-{previous.rpartition('-')[2]}")):
            return previous
    return None


def current_output(spark: SparkSession, path: str) -> str:
    """The folder with the complete output of ``path``, also after a replacement that stopped."""
    path = path.rstrip("/")
    return _set_aside(spark, path) or path


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put it in the place of ``path``.

    Earlier output stays until the new one is complete, so a write that fails
    leaves it as it was.  Replaced output is kept beside the new one as
    ``<path>.previous-<id>``; removing it is left to its owner.  If a run stops
    between setting one aside and moving the other in, :func:`current_output`
    finds the earlier output, and the next run first puts it back.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex
    fs, to_path = _storage(spark, path)
    target = to_path(path)
    stranded = _set_aside(spark, path)
    if stranded and not fs.rename(to_path(stranded), target):
        raise OSError(f"can't put earlier output back: {path}")
    staged, previous = f"{path}.new-{run}", to_path(f"{path}.previous-{run}")
    write(staged)
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, previous):
        raise OSError(f"can't set earlier output aside: {path}")
    if not fs.rename(to_path(staged), target):
        if replaced:
            fs.rename(previous, target)
        raise OSError(f"can't put new output in place: {path}")


def csv_text(df: DataFrame) -> DataFrame:
    """``df`` with decimals as plain text: CSV would write a zero in exponent form."""
    return df.select([F.col(f"`{f.name}`").cast("string").alias(f.name)
                      if isinstance(f.dataType, T.DecimalType) else F.col(f"`{f.name}`")
                      for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing earlier output of ``path``."""
    replace_output(df.sparkSession, path,
                   lambda to: csv_text(df).write.options(**CSV_OPTIONS).csv(to))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back under its declared schema (values may span lines)."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .csv(current_output(spark, path)))


def write_report(df: DataFrame, path: str, format: str = "csv",
                 partition_by: list[str] | None = None) -> None:
    """Write report rows as CSV (with header), JSON lines or Parquet, replacing ``path``.

    Optional ``partition_by`` columns become folders.  CSV keeps text unchanged
    (no trimming; quotes doubled); JSON writes one object per row.
    """
    options = {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": "false"}, "parquet": {}}
    if format not in options:
        raise ValueError(f"unsupported report format {format!r}")
    writer = (csv_text(df) if format == "csv" else df).write.format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    replace_output(df.sparkSession, path, writer.options(**options[format]).save)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write Parquet partitioned by one column, replacing all earlier content of ``path``.

    Rows are first brought together by that column, so a folder gets few files;
    adaptive execution splits a value that holds many rows over several tasks.
    """
    gathered = df.hint("rebalance", F.col(partition_by))
    replace_output(df.sparkSession, path, gathered.write.partitionBy(partition_by).parquet)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet export back with the original column order and types."""
    return (spark.read.schema(schema).parquet(current_output(spark, path))
            .select(schema.fieldNames()))


def replace_day(df: DataFrame, path: str, day_column: str, day: dt.date) -> None:
    """Replace the partition ``day_column = day`` of the table at ``path`` with ``df``'s rows.

    Other partitions are left as they are.  The write uses dynamic partition
    overwrite: new files are staged and swapped in when the job commits, so a
    run that stops early leaves the table unchanged.  A write that turns out to
    have no rows changes nothing; the partition is then emptied by a static
    overwrite of that one partition.
    """
    spark = df.sparkSession
    written = Observation(f"day_{uuid.uuid4().hex}")
    (df.observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_column).parquet(path))
    if written.get.get("rows"):
        return
    name = f"day_table_{uuid.uuid4().hex}"
    source = f"day_rows_{uuid.uuid4().hex}"
    fields = [f for f in df.schema.fields if f.name != day_column]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    day_type = df.schema[day_column].dataType.simpleString()
    spark.sql(f"CREATE TABLE {name} ({columns}, `{day_column}` {day_type}) USING parquet "
              f"PARTITIONED BY (`{day_column}`) LOCATION '{path}'")
    try:
        df.drop(day_column).createOrReplaceTempView(source)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{day_column}` = DATE'{day}') "
                  f"SELECT * FROM {source}")
    finally:
        spark.catalog.dropTempView(source)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str, replaces: list[str] | None = None) -> None:
    """Declare a folder complete; ``replaces`` names the sibling folders whose rows it took over.

    The marker is written under another name and then renamed, so it appears
    with all that it says or not at all.
    """
    fs, to_path = _storage(spark, folder)
    draft = to_path(f"{folder}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    try:
        out.write(bytearray("\n".join(replaces or []).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, to_path(f"{folder}/{COMMIT_MARKER}")):
        raise OSError(f"can't mark as complete: {folder}")


def committed_folders(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Name to full path of the complete folders that match a glob, replaced ones left out."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern}/{COMMIT_MARKER}")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders, replaced = {}, set()
    for status in fs.globStatus(markers) or []:
        folder = status.getPath().getParent()
        folders[folder.getName()] = folder.toString()
        if status.getLen():
            stream = fs.open(status.getPath())
            try:
                replaced.update(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                                .split("\n"))
            finally:
                stream.close()
    return {name: path for name, path in sorted(folders.items()) if name not in replaced}


class RunTable:
    """An append-only table where each run writes its own folder.

    A run's rows land in ``<path>/run=<id>/`` and count only once the folder
    is marked complete after Spark's job commit, so a run that stops part-way
    contributes nothing and can simply be repeated.  :meth:`compact` rewrites
    all complete runs as one, which readers then take in their place.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed(self, spark: SparkSession) -> dict[str, str]:
        return committed_folders(spark, f"{self.path}/run=*")

    def _read(self, spark: SparkSession, runs: dict[str, str]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*runs.values())

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._committed(spark))

    def append(self, df: DataFrame, replaces: list[str] | None = None) -> str:
        target = f"{self.path}/run={uuid.uuid4().hex}"
        df.select(self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        mark_committed(df.sparkSession, target, replaces)
        return target

    def compact(self, spark: SparkSession) -> None:
        """Rewrite all complete runs as one; runs added meanwhile stay beside it."""
        runs = self._committed(spark)
        if len(runs) > 1:
            self.append(self._read(spark, runs), replaces=list(runs))


class VersionedTable:
    """A table that is replaced as a whole, by a single step.

    Every version has a folder ``<path>/version=<n>-<id>``.  Readers take the
    newest one that is marked complete, so whenever a run stops they find
    either all of the earlier version or all of the new one.  Earlier versions
    stay; removing them is left to their owner.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def current(self, spark: SparkSession) -> str | None:
        """The folder of the newest complete version, None before the first."""
        versions = committed_folders(spark, f"{self.path}/version=*")
        return versions[max(versions)] if versions else None

    def read(self, spark: SparkSession) -> DataFrame:
        folder = self.current(spark)
        if folder is None:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return spark.read.parquet(folder)

    def replace(self, df: DataFrame) -> str:
        """Write ``df``, which may be computed from the current version, as the next one."""
        spark = df.sparkSession
        current = self.current(spark)
        number = int(current.rpartition("=")[2].split("-")[0]) + 1 if current else 0
        folder = f"{self.path}/version={number:09d}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        mark_committed(spark, folder)
        return folder
