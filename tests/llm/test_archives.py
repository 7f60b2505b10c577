"""Web archives: round trips, and recovery from deliberately damaged files."""

from __future__ import annotations

import hashlib
import io
import random
import zlib

from orderlens.llm import warc


def test_pages_come_back(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", long), (9, "u", long),
            (5, "u", long), (6, "u", None), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(pages, str(tmp_path / "out"), archive_bytes=300)
    found = warc.read_archives(archives).collect()
    digest = {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows}
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["payload_digest"], r["record_type"],
                   r["refers_to"]) for r in found) == sorted(
        (i or 0, len((html or "").encode()), digest[i], "revisit" if i in (3, 5) else "response",
         9 if i in (3, 5) else None) for i, _, html in rows)
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def read(data: bytes) -> list:
    return [("gap", item.start, item.end) if isinstance(item, warc.Gap)
            else warc.page_of(item.headers["warc-record-id"])
            for item in warc.SalvageReader(io.BytesIO(data))]


def packed(i: int) -> bytes:
    member = zlib.compressobj(6, wbits=31)
    data = warc.record_bytes(i, "u", f"page {i} ".encode() * 200, "0", None)
    return member.compress(data) + member.flush()


def test_damaged_members_are_skipped_and_reported():
    members = [packed(i) for i in range(5)]
    assert read(b"".join(members)) == [0, 1, 2, 3, 4]
    start = len(members[0])
    members[1] = members[1][:50] + b"\0\0\0\0" + members[1][54:]
    end = start + len(members[1])
    assert read(b"".join(members)) == [0, ("gap", start, end), 2, 3, 4]
    whole = b"".join(members)
    assert read(b"noise" + whole[:-3]) == [
        ("gap", 0, 5), 0, ("gap", start + 5, end + 5), 2, 3,
        ("gap", 5 + len(whole) - len(members[4]), len(whole) + 2)]


def test_damage_to_one_record_leaves_the_others_of_its_member():
    # The damage is made for the test.
    records = [warc.record_bytes(i, "u", random.Random(i).randbytes(3000), "0", None) for i in range(5)]

    def member(parts: list[bytes], level: int = 6) -> bytes:
        pack = zlib.compressobj(level, wbits=31)
        return pack.compress(b"".join(parts)) + pack.flush()

    broken = records[2].replace(b"WARC-Block-Digest: sha1:", b"WARC-Block-Digest: sha1:0")
    assert broken != records[2]
    data = member([*records[:2], broken, *records[3:]])
    assert read(data) == [0, 1, ("gap", 0, len(data)), 3, 4]
    cut = member(records)[:8000]
    assert read(cut + packed(7)) == [0, 1, ("gap", 0, len(cut)), 7]
    spoilt = bytearray(member(records))
    spoilt[-8:-4] = b"\0\0\0\0"
    assert read(bytes(spoilt)) == [0, 1, 2, 3, ("gap", 0, len(spoilt))]
    stored = member(records[:3], level=0)[:8000]
    assert read(stored + packed(7)) == [0, 1, ("gap", 0, len(stored)), 7]


def test_plain_archives_resume_at_a_version_line():
    records = [warc.record_bytes(i, "u", b"hello %d" % i, "0", None) for i in range(3)]
    broken = records[1].replace(b"hello", b"jello")
    assert read(records[0] + broken + records[2]) == [
        0, ("gap", len(records[0]), len(records[0]) + len(broken)), 2]
    assert read(b"") == []
