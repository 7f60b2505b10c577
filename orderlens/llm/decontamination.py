"""Finds benchmark passages in documents by winnowed fingerprints.

Both sides are cut into words and fingerprinted: of every window of
consecutive word groups the one with the lowest hash is kept.  Two texts that
share a passage of :data:`WINDOW` words therefore share a fingerprint inside
it.  A shared fingerprint is extended to all windows around it, and only
windows that are really equal count.  Equal windows of the benchmark are
matched as one; which items they come from is looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bit_table import bit_table, may_contain
from orderlens.llm.frames import ADDRESS, arrow_stage, pieces, saved, with_address
from orderlens.llm.words import WordHasher, mix, rolling

# Words that must agree in a row.
WINDOW = 13
# Words in a fingerprinted group; a window holds WINDOW - GROUP + 1 groups.
GROUP = 5
# A document is contaminated from this share of its words on: one in so many.
ONE_IN = 20

# Words are made of digits, letters and everything outside ASCII.
SEPARATORS = bytes(b for b in range(128)
                   if not (ord("0") <= b <= ord("9") or ord("a") <= b <= ord("z")))
BEFORE = WINDOW - GROUP
CONTEXT = BEFORE + WINDOW
PRINTS = "array<struct<print: bigint, at: int, width: int, context: binary>>"


def _lowest_groups(groups: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions of the groups that are lowest in some window (the leftmost on a tie).

    ``first`` and ``last`` bound the text that each group belongs to; windows
    stay within one text.
    """
    span = WINDOW - GROUP + 1
    count = len(groups) - span + 1
    if count <= 0:
        return np.empty(0, np.int64)
    lowest, at = groups[:count].copy(), np.zeros(count, np.int64)
    for step in range(1, span):
        lower = groups[step:step + count] < lowest
        np.copyto(lowest, groups[step:step + count], where=lower)
        at[lower] = step
    starts = np.arange(count)
    inside = starts + WINDOW <= last[:count]
    return np.unique((starts + at)[inside])


def _prints(hashes: np.ndarray, counts: np.ndarray, widths: list[int], passes
            ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fingerprints of a run of texts: their text, and (print, place, width, context) columns."""
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    first, last = (ends - counts)[owner], ends[owner]
    found = []
    for width in widths:
        if width == WINDOW:
            groups = rolling(hashes, GROUP)
            at = _lowest_groups(groups, first, last)
        else:
            # A shorter item is one window of its own and is compared as a whole.
            groups = rolling(hashes, width) + np.uint64(width)
            at = np.flatnonzero(np.arange(len(groups)) + width <= last[:len(groups)])
        prints = groups[at].view(np.int64)
        kept = passes(prints)
        found.append((at[kept], prints[kept], np.full(int(kept.sum()), width)))
    at, prints, width = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner[at], kind="stable")
    at, prints, width = at[order], prints[order], width[order]
    around = at[:, None] + np.arange(-BEFORE, WINDOW)
    inside = (around >= first[at][:, None]) & (around < last[at][:, None])
    context = np.where(inside, hashes[np.clip(around, 0, max(len(hashes) - 1, 0))], 0)
    return owner[at], [prints, (at - first[at]), width, context]


def fingerprints(texts: DataFrame, keys: list[str], widths: list[int], known=None) -> DataFrame:
    """``keys``, ``n_words`` and ``prints`` of every row of ``texts``.

    With ``known``, a bit table, fingerprints surely not in it are left out.
    """
    types = {f.name: f.dataType.simpleString() for f in texts.schema.fields}

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        table = known.value if known is not None else None
        passes = ((lambda prints: may_contain(table, prints)) if known is not None
                  else (lambda prints: np.ones(len(prints), bool)))
        for batch in batches:
            for part in pieces(batch, "text"):
                for row, counts, hashes in hasher.batches(part.column("text")):
                    owner, (prints, at, width, context) = _prints(hashes, counts, widths, passes)
                    ends = np.searchsorted(owner, np.arange(len(counts) + 1))
                    items = pa.StructArray.from_arrays([
                        pa.array(prints), pa.array(at.astype(np.int32)),
                        pa.array(width.astype(np.int32)),
                        pa.array([line.tobytes() for line in context], pa.binary())],
                        ["print", "at", "width", "context"])
                    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), items)
                    rows = part.slice(row, len(counts))
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(key) for key in keys),
                         pa.array(counts.astype(np.int64)), lists], [*keys, "n_words", "prints"])

    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    return arrow_stage(texts.select(*keys, "text"), step,
                       f"{schema}, n_words long, prints {PRINTS}")


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around each fingerprint: a hash of their words, and where they start."""
    for batch in batches:
        keys = [name for name in batch.schema.names if name not in ("at", "width", "context")]
        at, width = batch.column("at").to_numpy(), batch.column("width").to_numpy()
        context = (np.frombuffer(b"".join(batch.column("context").to_pylist()), np.uint64)
                   .reshape(-1, CONTEXT))
        full = np.lib.stride_tricks.sliding_window_view(context, WINDOW, axis=1)
        # A shorter item's fingerprint already is all of its window.
        inside = (full != 0).all(axis=2) & (width == WINDOW)[:, None]
        hashes = np.zeros(inside.shape, np.uint64)
        for word in range(WINDOW):
            hashes = mix(hashes + full[:, :, word])
        hashes[width < WINDOW] = 0
        inside[:, BEFORE] |= width < WINDOW
        row, offset = np.nonzero(inside)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name).take(pa.array(row)) for name in keys),
             pa.array((at[row] + offset - BEFORE).astype(np.int64)), pa.array(width[row]),
             pa.array(hashes[row, offset].view(np.int64))], [*keys, "start", "width", "window"])


def _windows(prints: DataFrame, keys: list[str]) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in prints.schema.fields}
    return arrow_stage(prints.select(*keys, "print", "at", "width", "context"), _extend,
                       ", ".join(f"`{key}` {types[key]}" for key in keys)
                       + ", print long, start long, width int, window long")


def _covered(windows: F.Column) -> F.Column:
    """How many words an array of ``(start, width)`` covers together."""
    def add(state, window):
        end = window["start"] + window["width"]
        new = F.greatest(end - F.greatest(state["end"], window["start"]), F.lit(0))
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["words"] + new).alias("words"))

    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.sort_array(windows), nothing, add)["words"]


def window_hits(marked: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the fingerprinted documents hold a window of the benchmark, each place once."""
    prints = marked.where(F.size("prints") > 0).select(*ADDRESS, F.inline("prints"))
    return (_windows(prints, ADDRESS).select(*ADDRESS, "start", "width", "window").distinct()
            .join(windows, ["width", "window"]).select(*ADDRESS, "start", "width", "source"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: its address, ``doc_id``, ``n_words``, and what the benchmark covers.

    ``n_hit`` counts the words inside shared windows, ``items`` lists the ids
    (as text, sorted) of the benchmark items they come from.  Null and empty
    texts have no words and hit nothing.  Benchmark rows with null ids count
    as the item with the empty id; repeated items count once.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit(""))
                             .alias("item_id"), "text")
    lengths = fingerprints(items, ["item_id"], [WINDOW]).select(
        F.least("n_words", F.lit(WINDOW)).alias("width")).where("width > 0").distinct()
    widths = sorted(row["width"] for row in lengths.collect())
    rows = with_address(docs).select(*ADDRESS, "doc_id", "text")
    if not widths:
        return (fingerprints(rows, [*ADDRESS, "doc_id"], [WINDOW]).drop("prints")
                .withColumns({"n_hit": F.lit(0).cast("long"),
                              "items": F.array().cast("array<string>")}))
    # An item is compared at its own length, or at the window's if it's longer.
    item_prints = (fingerprints(items, ["item_id"], widths)
                   .select("item_id", F.least("n_words", F.lit(WINDOW)).alias("own"), F.inline("prints"))
                   .where("own = width"))
    item_windows = saved(_windows(item_prints, ["item_id"]), "benchmark-windows")
    windows = saved(item_windows.groupBy("width", "window")
                    .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
                    .withColumn("source", F.xxhash64("items")), "benchmark-sources")
    marked = saved(fingerprints(rows, [*ADDRESS, "doc_id"], widths,
                                bit_table(item_windows, "print")), "document-prints")
    hits = saved(window_hits(marked, windows.drop("items")), "benchmark-hits")
    words = hits.groupBy(*ADDRESS).agg(
        _covered(F.collect_set(F.struct("start", "width"))).alias("n_hit"))
    # Neighbouring windows mostly come from the same items, which are looked up once.
    sources = windows.groupBy("source").agg(F.first("items").alias("items"))
    named = (hits.select(*ADDRESS, "source").distinct().join(sources, "source").groupBy(*ADDRESS)
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.drop("prints").join(words.join(named, ADDRESS), ADDRESS, "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))


def is_contaminated():
    """Whether enough of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that aren't contaminated."""
    docs = with_address(docs)
    found = contamination(docs, benchmark).where(is_contaminated()).select(*ADDRESS)
    return docs.join(found, ADDRESS, "left_anti").drop(*ADDRESS)


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of each of the ``documents`` comes from the ``benchmark`` table."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
