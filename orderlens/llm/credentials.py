"""Credentials left in texts: fixed patterns, and strings that don't compress.

Passwords, access keys and long hex strings have known forms.  Other secrets
stand next to words like ``auth`` and look random: a compressor that knows the
surrounding text and the identifiers common around such words can't shorten
them.  Their marginal compressed size tells them from names and paths.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage, saved

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Long strings are measured up to NEAR characters before and after a sensitive word.
NEAR = 100
SENSITIVE = re.compile(r"(?ai:pass|pwd|secret|token|key|auth|bearer|credential|private|signature)")
# Wrapped lines, such as those of a PEM block, are one string with their shorter last line.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=.-])(?:(?:[A-Za-z0-9+/_=.-]{48,}[\x20\t]*\r?\n[\x20\t]*)+"
                    r"(?!-)[A-Za-z0-9+/_=.-]+(?=[\x20\t]*(?:[\r\n]|\Z))|[A-Za-z0-9+/_=.-]{16,})")
# What may stand between the pieces of a string that is quoted in several.
BETWEEN_PIECES = " \t\r\n\\\"'+,"
SENSITIVE_WORDS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential",
                   "private", "signature")
SURROUNDING = 200
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{2,}"
# Bytes of the dictionary, filled with the commonest identifiers.
DICTIONARY_BYTES = 1 << 14
# Share of a random string's compressed size from which a string counts as random.
INCOMPRESSIBLE = 0.85
ALPHABETS = ("0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ",
             "+", "/", "_", "=", ".", "-")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every string that has the form of a known secret."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text)
                  if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def sensitive_strings(text: str, known: list[tuple[int, int, str]]) -> list[dict]:
    """Strings near sensitive words, outside ``known`` spans, with the text around them."""
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE_WORDS):
        return []
    words = [m.span() for m in SENSITIVE.finditer(text)]
    found, passed, last = [], 0, None
    for m in STRING.finditer(text):
        start, end = m.span()
        while passed < len(words) and words[passed][1] + NEAR <= start:
            passed += 1
        near = passed < len(words) and words[passed][0] - NEAR < end
        if near or (last is not None and not text[last:start].strip(BETWEEN_PIECES)):
            last = end
            if not any(a < end and start < b for a, b, _ in known):
                found.append({"start": start, "end": end, "string": "".join(m[0].split()),
                              "around": text[max(0, start - SURROUNDING):start]
                              + text[end:end + SURROUNDING]})
    return found


@lru_cache(1 << 12)
def random_size(length: int, alphabet: str) -> int:
    """Compressed bytes of a random string."""
    pack = zstandard.ZstdCompressor(level=19, write_content_size=False)
    data = "".join(random.Random(length).choices(alphabet, k=length)).encode()
    return len(pack.compress(data)) - len(pack.compress(b""))


def marginal_share(string: str, around: str, dictionary: bytes) -> float:
    """Compressed bytes that ``string`` adds to its surroundings, as a share of a random string's.

    The random string has the same length and the same kinds of characters.
    """
    known = zstandard.ZstdCompressionDict(dictionary + around.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False,
                                    write_dict_id=False)
    used = set(string.rstrip("="))
    alphabet = "".join(kind for kind in ALPHABETS if used.intersection(kind)) or "="
    return ((len(pack.compress(string.encode())) - len(pack.compress(b"")))
            / random_size(len(string), alphabet))


def identifier_dictionary(candidates: DataFrame) -> bytes:
    """The commonest identifiers around sensitive strings, most frequent last."""
    words = (candidates.select(F.explode(F.array_distinct(F.regexp_extract_all(
        "around", F.lit(IDENTIFIER), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("texts")).where("texts > 1")
        .orderBy(F.desc("texts"), "word").limit(DICTIONARY_BYTES // 4))
    joined = " ".join(row["word"] for row in words.collect())[:DICTIONARY_BYTES]
    return " ".join(reversed(joined.split())).encode()


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters) of every row.

    Spans are sorted by start, then by kind; the end is exclusive.  Spans of
    different kinds may overlap.  Null and empty texts have none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                         ("kind", pa.string())]))
        strings_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                           ("string", pa.string()), ("around", pa.string())]))
        for batch in batches:
            spans, strings = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = pattern_spans(text)
                spans.append([dict(zip(("start", "end", "kind"), span)) for span in known])
                strings.append(sensitive_strings(text, known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, spans_type), pa.array(strings, strings_type)],
                ["doc_id", "spans", "strings"])

    scanned = saved(arrow_stage(
        docs.select("doc_id", "text"), scan,
        f"doc_id {id_type}, spans array<struct<start: bigint, end: bigint, kind: string>>, "
        "strings array<struct<start: bigint, end: bigint, string: string, around: string>>"),
        "secret-scan")
    dictionary = docs.sparkSession.sparkContext.broadcast(
        identifier_dictionary(scanned.select(F.inline("strings"))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            rows = []
            for known, strings in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                known += [{"kind": "novel", "start": s["start"], "end": s["end"]} for s in strings
                          if marginal_share(s["string"], s["around"], dictionary.value)
                          >= INCOMPRESSIBLE]
                rows.append(sorted(known, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))],
                                             ["doc_id", "spans"])

    return arrow_stage(scanned, measure, f"doc_id {id_type}, "
                       "spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in all ``documents``: counts per known form and every span."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return find_secrets(spark.read.parquet(f"{location}/documents.parquet")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
