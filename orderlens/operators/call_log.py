"""A log of finished service calls, so that a task that runs again doesn't repeat them."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as storage

Answer = tuple[str, dt.datetime, int | None, bytes | None]
SCHEMA = pa.schema([("package_no", pa.string()), ("fetched_at", pa.timestamp("us")),
                    ("http_status", pa.int32()), ("body", pa.binary())])


class CallLog:
    """The answers of one partition, in small files that appear complete or not at all."""

    def __init__(self, folder: str, partition: int):
        if ":/" in folder:
            self.files, base = storage.FileSystem.from_uri(folder)
        else:
            self.files, base = storage.LocalFileSystem(), os.path.abspath(folder)
        self.folder = f"{base}/partition-{partition:05d}"
        self.files.create_dir(self.folder, recursive=True)

    def answers(self) -> Iterator[Answer]:
        for info in self.files.get_file_info(storage.FileSelector(self.folder)):
            if info.path.endswith(".arrow"):
                with self.files.open_input_file(info.path) as file:
                    table = pa.ipc.open_file(file).read_all()
                yield from zip(*(column.to_pylist() for column in table.columns))

    def add(self, answers: list[Answer]) -> None:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        batch = pa.record_batch([pa.array(column, field.type)
                                 for column, field in zip(zip(*answers), SCHEMA)], schema=SCHEMA)
        with self.files.open_output_stream(path) as out, pa.ipc.new_file(out, SCHEMA) as file:
            file.write(batch)
        self.files.move(path, f"{path}.arrow")


def call_once(requests: Iterable[tuple[str, str]], log: CallLog, every: int,
              call: Callable[[str], tuple[int | None, bytes | None]]) -> Iterator[Answer]:
    """Answer each ``(package, request)`` from the log, or by a call that is then logged.

    Answers are logged ``every`` so many calls and whenever the loop ends, by an
    error too; only a process that is killed loses the last few.
    """
    known = {answer[0]: answer for answer in log.answers()}
    fresh: list[Answer] = []
    try:
        for package, request in requests:
            if package not in known:
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                known[package] = (package, at, *call(request))
                fresh.append(known[package])
                if len(fresh) >= every:
                    log.add(fresh)
                    fresh = []
            yield known.pop(package)
    finally:
        if fresh:
            log.add(fresh)
