"""Runs that stop between two steps of publishing leave all earlier rows readable, once."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from orderlens.sinks import files
from orderlens.sinks.files import (RunTable, VersionedTable, current_output, mark_committed,
                                   replace_output, write_report)

NUMBERS = T.StructType([T.StructField("id", T.LongType())])


class Stopped(Exception):
    """Stands for a process that ends at this point."""


class StoppingFiles:
    """A file system that stops before the rename with the given number."""

    def __init__(self, fs, renames: int):
        self.fs, self.renames = fs, renames

    def rename(self, source, target):
        if self.renames == 0:
            raise Stopped
        self.renames -= 1
        return self.fs.rename(source, target)

    def __getattr__(self, name):
        return getattr(self.fs, name)


@pytest.fixture
def stop_before(monkeypatch):
    storage = files._storage

    def arrange(renames: int):
        def stopping(spark, path):
            fs, to_path = storage(spark, path)
            return StoppingFiles(fs, renames), to_path
        monkeypatch.setattr(files, "_storage", stopping)

    yield arrange
    monkeypatch.setattr(files, "_storage", storage)


def ids(df) -> list:
    return sorted(row["id"] for row in df.collect())


@pytest.mark.parametrize("renames", [0, 1])
def test_replacement_stopped_between_its_steps(spark, tmp_path, stop_before, monkeypatch, renames):
    path = str(tmp_path / "report")
    for rows in (2, 3):
        write_report(spark.range(rows), path, "parquet")
    stop_before(renames)
    with pytest.raises(Stopped):
        write_report(spark.range(9), path, "parquet")
    monkeypatch.undo()
    assert ids(spark.read.parquet(current_output(spark, path))) == [0, 1, 2]

    def fails(folder):
        raise ValueError("no rows")

    with pytest.raises(ValueError):
        replace_output(spark, path, fails)
    assert ids(spark.read.parquet(path)) == [0, 1, 2]
    write_report(spark.range(4), path, "parquet")
    assert ids(spark.read.parquet(path)) == [0, 1, 2, 3]


def test_compaction_stopped_at_its_marker(spark, tmp_path, stop_before, monkeypatch):
    table = RunTable(str(tmp_path / "archive"), NUMBERS)
    table.append(spark.range(0, 2))
    table.append(spark.range(2, 4))
    stop_before(0)
    with pytest.raises(Stopped):
        table.compact(spark)
    monkeypatch.undo()
    assert ids(table.read(spark)) == [0, 1, 2, 3]
    table.compact(spark)
    assert ids(table.read(spark)) == [0, 1, 2, 3]


def test_versions_switch_in_one_step(spark, tmp_path, stop_before, monkeypatch):
    table = VersionedTable(str(tmp_path / "stored"))
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    table.replace(spark.range(3))
    stop_before(0)
    with pytest.raises(Stopped):
        table.replace(spark.range(7))
    monkeypatch.undo()
    assert ids(table.read(spark)) == [0, 1, 2]
    # The next version may be computed from the one it replaces.
    table.replace(table.read(spark).union(spark.range(5, 6)))
    assert ids(table.read(spark)) == [0, 1, 2, 5]


def test_marker_says_everything_or_is_not_there(spark, tmp_path):
    folder = str(tmp_path / "run=1")
    spark.range(1).write.parquet(folder)
    assert files.committed_folders(spark, str(tmp_path / "run=*")) == {}
    mark_committed(spark, folder, ["run=0"])
    assert list(files.committed_folders(spark, str(tmp_path / "run=*"))) == ["run=1"]
