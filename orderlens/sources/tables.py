"""Typed scans of the order tables.

Every table is read under its declared schema (no inference of types), so a
file whose column cannot be read as the declared type fails the job at read
time.  A declared column that is missing from the files would silently read
as NULL under a user schema; :func:`read_table` checks the footer of every
part file first and fails instead.  Extra columns in the files are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import ship_package
from orderlens.sources import schemas


class SchemaMismatch(ValueError):
    """A table's files do not carry a declared column."""


def table_path(location: str, name: str) -> str:
    """Where a table lives under a data folder: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _integral_digits(dtype: T.DataType) -> int | None:
    return {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}.get(type(dtype))


def readable_as(have: T.DataType, want: T.DataType) -> bool:
    """Whether a stored column type reads losslessly as the declared type."""
    if have == want:
        return True
    digits = _integral_digits(have)
    if isinstance(want, (T.LongType, T.IntegerType)) and digits is not None:
        return digits <= _integral_digits(want)
    if isinstance(want, T.DecimalType):
        if isinstance(have, T.DecimalType):
            return have.scale <= want.scale and \
                have.precision - have.scale <= want.precision - want.scale
        return digits is not None and digits <= want.precision - want.scale
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return readable_as(have.elementType, want.elementType)
    return False


_CHECKED: dict[tuple, bool] = {}


def _file_version(spark: SparkSession, path: str) -> tuple | None:
    """(path, modification time, length) of a table that is one file; None for a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        return None
    return (status.getPath().toString(), status.getModificationTime(), status.getLen())


def incomplete_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Part files of a Parquet folder that lack some of ``columns``: ``path, missing``.

    Tasks read only the footers.  Partition columns live in folder names, so
    files need not hold them.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    in_folders = {c.lower() for c in files.columns[4:]}
    wanted = [c for c in columns if c.lower() not in in_folders]

    def lacking(batches):
        from pyarrow import fs as pafs
        from pyarrow import parquet
        for batch in batches:
            found = []
            for file in batch["path"]:
                if file.startswith("file:"):
                    system, inner = pafs.LocalFileSystem(), "/" + file[5:].lstrip("/")
                else:
                    system, inner = pafs.FileSystem.from_uri(file)
                stored = {c.lower() for c in parquet.read_schema(inner, filesystem=system).names}
                missing = [c for c in wanted if c.lower() not in stored]
                if missing:
                    found.append((file, missing))
            yield pd.DataFrame(found, columns=["path", "missing"])

    return files.select("path").mapInPandas(lacking, "path string, missing array<string>")


def _check_columns(spark: SparkSession, path: str, name: str, schema: T.StructType) -> None:
    version = _file_version(spark, path)
    key = (version, schema.json())
    if version is not None and key in _CHECKED:
        return
    found = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        raise SchemaMismatch(f"table {name!r} at {path} lacks declared columns {missing}")
    for field in schema.fields:
        have = found[field.name.lower()]
        if not readable_as(have, field.dataType):
            raise SchemaMismatch(
                f"table {name!r}: column {field.name} is stored as {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if version is not None:
        _CHECKED[key] = True
        return
    incomplete = incomplete_files(spark, path, schema.fieldNames()).first()
    if incomplete is not None:
        raise SchemaMismatch(f"table {name!r}: {incomplete['path']} lacks declared columns "
                             f"{incomplete['missing']}")


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None, validate: bool = True) -> DataFrame:
    """Read one table under its declared schema, failing on missing columns."""
    schema = schema or schemas.ALL_TABLES[name]
    path = table_path(location, name)
    if validate:
        _check_columns(spark, path, name, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The five order tables, each under its declared schema."""

    document: DataFrame
    document_item: DataFrame
    vou_item: DataFrame
    voucher: DataFrame
    tender: DataFrame


def scan_tables(spark: SparkSession, location: str) -> Tables:
    """Read the five order tables of the job-order report."""
    return Tables(**{name: read_table(spark, location, name) for name in schemas.ORDER_TABLES})


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row per order table: its lower-case name and its row count.

    Reading goes through the declared schemas, so a missing or mistyped column
    fails the job; repeated rows are counted each time.
    """
    tables = scan_tables(spark, location)
    parts = [
        getattr(tables, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.ORDER_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# Expected-result SQL (DuckDB) for the row counts.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in schemas.ORDER_TABLES)
