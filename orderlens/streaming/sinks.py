"""Idempotent micro-batch sinks for Structured Streaming jobs.

Each micro-batch (epoch) writes its rows to its own folder
``<path>/epoch=<n>-<id>/``, which counts once it is marked complete after
Spark's job commit.  If a batch is replayed after a restart, the epoch is
found committed and skipped, so every row is written exactly once.  Folders
of failed attempts carry no marker and are ignored by readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sinks.files import committed_folders, mark_committed

EPOCH = "_epoch"


def _numbered(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Complete folders ``<kind>=<n>-<id>`` under ``path`` by their number."""
    folders = committed_folders(spark, f"{path}/{kind}=*")
    return {int(name[len(kind) + 1:].split("-")[0]): folder for name, folder in folders.items()}


class EpochRuns:
    """Append-only table of micro-batch outputs keyed by epoch.

    :meth:`compact` folds everything up to the newest epoch into a committed
    base snapshot (``<path>/base=<n>-<id>/``); readers then take only the
    newest base and the epochs after it, so reads stay bounded however many
    micro-batches have run.  Replayed epochs already folded into a base are
    skipped on write.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        return _numbered(spark, self.path, "epoch")

    def _base(self, spark: SparkSession) -> tuple[int, str] | None:
        return max(_numbered(spark, self.path, "base").items(), default=None)

    def write(self, df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        base = self._base(spark)
        if (base is not None and epoch <= base[0]) or epoch in self._committed(spark):
            return
        target = f"{self.path}/epoch={epoch:09d}-{uuid.uuid4().hex}"
        df.select(self.schema.fieldNames()).write.parquet(target)
        mark_committed(spark, target)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every committed row with its ``_epoch`` (rows of a base carry the base's)."""
        base = self._base(spark)
        folders = [path for epoch, path in sorted(self._committed(spark).items())
                   if base is None or epoch > base[0]] + ([base[1]] if base else [])
        schema = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        if not folders:
            return spark.createDataFrame([], schema)
        epoch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:epoch|base)=(\d+)-", 1)
        return (spark.read.schema(self.schema).parquet(*folders)
                .select(*self.schema.fieldNames(), epoch.cast("long").alias(EPOCH)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_all(spark).drop(EPOCH)

    def next_epoch(self, spark: SparkSession) -> int:
        """The epoch number after every committed epoch and base (for batch writers)."""
        base = self._base(spark)
        return max([*self._committed(spark), base[0] if base else -1], default=-1) + 1

    def compact(self, spark: SparkSession) -> None:
        """Write the table as it reads now as a base snapshot at the newest epoch."""
        newest, base = self.next_epoch(spark) - 1, self._base(spark)
        if newest < 0 or (base is not None and base[0] >= newest):
            return
        target = f"{self.path}/base={newest:09d}-{uuid.uuid4().hex}"
        self.read(spark).write.parquet(target)
        mark_committed(spark, target)


class KeyedUpdates(EpochRuns):
    """Rows emitted by an update-mode stream; the latest epoch's row wins per key."""

    def __init__(self, path: str, schema: T.StructType, keys: list[str]):
        super().__init__(path, schema)
        self.keys = keys

    def read(self, spark: SparkSession) -> DataFrame:
        w = Window.partitionBy(*self.keys).orderBy(F.desc(EPOCH))
        return (self.read_all(spark).withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") == 1).drop("_rank", EPOCH))
