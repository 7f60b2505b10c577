"""Live replies: their bytes, what is read from them, and calls that aren't repeated.

All replies and package numbers are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from orderlens.functions.xml import extract_message
from orderlens.operators.call_log import CallLog, call_once
from orderlens.operators.remote import PARSE_ERROR, HttpTransport, lookup_statuses


def reply(encoding: str | None, message: bytes) -> bytes:
    declared = f'<?xml version="1.0" encoding="{encoding}"?>'.encode() if encoding else b""
    return declared + b"<r><message>" + message + b"</message></r>"


REPLIES = {
    "P-latin": (reply("ISO-8859-1", "Café".encode("latin-1")), "Café"),
    "P-japanese": (reply("shift_jis", "仕上げ".encode("shift_jis")), "仕上げ"),
    "P-utf8": (reply(None, "仕上げ".encode()), "仕上げ"),
    "P-marked": (b"\xef\xbb\xbf" + reply("utf-8", b"fine"), "fine"),
    "P-utf16": ('<?xml version="1.0" encoding="utf-16"?><r><message>é</message></r>'.encode("utf-16"), "é"),
    "P-cut": (reply("utf-8", "Café".encode()[:-1]), None),
    "P-undeclared": (reply(None, "Café".encode("latin-1")), None),
    "P-unknown": (reply("no-such-encoding", b"Ready"), None),
}


@pytest.mark.parametrize("package", REPLIES)
def test_message_or_error_of_reply_bytes(package):
    body, message = REPLIES[package]
    assert extract_message(body) == (message, message is None, message is not None)


def test_live_and_archived_bytes_give_the_same(spark, tmp_path):
    def post(uri, payload, timeout):
        return 200, next(body for package, (body, _) in REPLIES.items()
                         if f">{package}<".encode() in payload)

    keys = spark.createDataFrame([(package,) for package in REPLIES], "package_no string")
    path = str(tmp_path / "replies")
    answers = lookup_statuses(keys, HttpTransport("http://service.invalid", post=post), path)
    assert {r["package_no"]: (r["message"], r["error"]) for r in answers.collect()} == {
        package: (message, None if message else PARSE_ERROR)
        for package, (_, message) in REPLIES.items()}
    assert {r["package_no"]: bytes(r["body"]) for r in spark.read.parquet(path).collect()} == {
        package: body for package, (body, _) in REPLIES.items()}


def test_a_task_that_fails_midway_asks_nobody_twice(tmp_path):
    calls = []

    def call(request):
        calls.append(request)
        return 200, request.encode()

    def interrupted():
        for i in range(10):
            if i == 7:
                raise RuntimeError("executor lost")
            yield f"P{i}", f"request {i}"

    with pytest.raises(RuntimeError):
        list(call_once(interrupted(), CallLog(str(tmp_path), 3), 5, call))
    requests = [(f"P{i}", f"request {i}") for i in range(10)]
    answers = list(call_once(requests, CallLog(str(tmp_path), 3), 5, call))
    assert [(a[0], a[2], a[3]) for a in answers] == [(p, 200, r.encode()) for p, r in requests]
    assert sorted(calls) == sorted(r for _, r in requests)


def test_a_failed_run_can_be_resumed(spark, tmp_path):
    log = str(tmp_path / "asked")

    def post(uri, payload, timeout):
        number = payload.split(b"Reference>")[1].split(b"<")[0].decode()
        with open(f"{log}-{number}", "ab") as file:
            file.write(b"x")
        if number == "P5" and os.path.getsize(f"{log}-{number}") == 1:
            # Not an ordinary failure of a call: the whole task ends here.
            raise KeyboardInterrupt
        return 200, b"<r><message>ok</message></r>"

    keys = spark.createDataFrame([(f"P{i}",) for i in range(12)], "package_no string")
    transport = HttpTransport("http://service.invalid", post=post, partitions=1,
                              log_path=str(tmp_path / "calls"))
    with pytest.raises(Exception):
        lookup_statuses(keys, transport, str(tmp_path / "replies"))
    answers = lookup_statuses(keys, transport, str(tmp_path / "replies"))
    assert answers.where("message = 'ok'").count() == 12
    counts = {f"P{i}": os.path.getsize(f"{log}-P{i}") for i in range(12)}
    assert counts == {f"P{i}": 1 + (i == 5) for i in range(12)}
