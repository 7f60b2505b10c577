"""Shared steps of the corpus operators: saved tables, row addresses, Arrow stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_output_dir, ship_package

# Columns that address a row of a stored table: a hash of its file's path, and its place there.
ADDRESS = ["_stored_file", "_stored_row"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the files, so a lost executor never causes the
    steps before them to run again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_address(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of :data:`ADDRESS`, the same in every scan.

    Ids may be null or repeated, so rows are told apart by where they are
    stored.  A frame that doesn't come straight from files is saved first; one
    that already has the columns is returned as it is.
    """
    if set(ADDRESS) <= set(docs.columns):
        return docs

    def addressed(df: DataFrame) -> DataFrame:
        return df.select("*", F.xxhash64("_metadata.file_path").alias(ADDRESS[0]),
                         F.col("_metadata.row_index").alias(ADDRESS[1]))
    try:
        return addressed(docs)
    except AnalysisException:
        return addressed(saved(docs, "rows"))


def arrow_stage(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def pieces(batch: pa.RecordBatch, column: str, target_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``target_bytes`` of text (one row at least)."""
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + length > target_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)
