"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

1. Every text becomes its set of n-gram hashes.  Equal sets count once.
2. Two similar sets share one of their rarest n-grams.  Sets that do, directly
   or through others, form a family; only members of a family are compared.
3. Families too large for one task are formed anew, with n-grams ranked by exact
   counts.  What is still too large is cut into parts, and each task compares
   two of them.
4. Families and pairs of parts are searched with a signature tree (see
   ``signature_tree``), which counts each set's links.
5. Links join sets, and so documents, into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bit_table import bit_table, may_contain
from orderlens.llm.components import components
from orderlens.llm.frames import ADDRESS, arrow_stage, pieces, saved, with_address
from orderlens.llm.signature_tree import WORDS, SignatureTree, prefix_length
from orderlens.llm.words import WordHasher, rolling

SEPARATORS = b" \t\n\v\f\r"
WIDTH = 5
PERCENT = 80

# Counters that tell common from rare n-grams; they order n-grams and never decide a link.
COUNTERS = 24
COUNTER_PARTS = 64
# Sets that share one n-gram are chained in parts of about so many.
PART_SETS = 1 << 12
# N-gram hashes that one task compares at a time (8 bytes each); a set's bitmap counts as well.
PART_HASHES = 8 << 20


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Runs of rows with the sorted n-gram hashes of each text."""
    hasher = WordHasher(SEPARATORS)
    for batch in batches:
        for part in pieces(batch, "text"):
            for row, counts, hashes in hasher.batches(part.column("text")):
                grams, found = rolling(hashes, width), []
                for count, end in zip(counts.tolist(), np.cumsum(counts).tolist()):
                    if count >= width:
                        found.append(np.unique(grams[end - count:end - width + 1]))
                    else:
                        found.append(rolling(hashes[end - count:end], count) if count
                                     else hashes[:0])
                yield part.slice(row, len(counts)), found


def _digest(members: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little",
                          signed=True)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per row its set's size and digest; and, in rows of their own, counts of all n-grams."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*ADDRESS, "doc_id", "n_shingles", "digest", "part", "counts"]
        counts = np.zeros(1 << COUNTERS, np.uint32)
        types = None
        for rows, sets in _sets(batches, width):
            types = types or [rows.column(name).type for name in names[:3]]
            np.add.at(counts, np.concatenate(sets) >> np.uint64(64 - COUNTERS), np.uint32(1))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in names[:3]),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.int64()),
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        if types:
            parts = np.minimum(counts, 255).astype(np.uint8).reshape(COUNTER_PARTS, -1)
            pack = zstandard.ZstdCompressor(level=1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(COUNTER_PARTS, t) for t in types),
                 *(pa.nulls(COUNTER_PARTS, pa.int64()) for _ in range(2)),
                 pa.array(range(COUNTER_PARTS), pa.int32()),
                 pa.array([pack.compress(part) for part in parts], pa.binary())], names)

    return saved(arrow_stage(docs.select(*ADDRESS, "doc_id", "text"), step,
                             f"{ADDRESS[0]} long, {ADDRESS[1]} long, doc_id {id_type}, "
                             "n_shingles long, digest long, part int, counts binary"),
                 "shingle-digests")


def _levels(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(part), np.uint8) for part in packed])


def _median(packed: list[bytes]) -> int:
    """The median of all levels, rounded down, with one part unpacked at a time."""
    tally = sum(np.bincount(_levels([part]), minlength=256) for part in packed)
    middle = int(tally.sum()) // 2
    return int(np.searchsorted(np.cumsum(tally), [middle - 1, middle], side="right").sum()) // 2


def _commonness(described: DataFrame) -> list[bytes]:
    """Per counter, 4 times the binary logarithm of how many n-grams fell on it.

    The levels stay compressed, in parts; a task unpacks them with :func:`_levels` (16 MB).
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zstandard.decompress(counts.as_buffer()), np.uint8)
                totals[part] = totals.get(part, 0) + counts.astype(np.int64)
        levels = [zstandard.compress(np.round(4 * np.log2(1 + total)).astype(np.uint8).tobytes(), 1)
                  for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array(levels, pa.binary())], ["part", "levels"])

    parts = described.where("part IS NOT NULL").select("part", "counts").repartition("part")
    packed = [zstandard.compress(bytes((1 << COUNTERS) // COUNTER_PARTS))] * COUNTER_PARTS
    for row in arrow_stage(parts, step, "part int, levels binary").collect():
        packed[row["part"]] = bytes(row["levels"])
    return packed


def _families(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` (a set's digest) and ``root`` for the sets that share a rare n-gram with others."""
    packed = _commonness(described)
    # Other n-grams on the same counter alone don't make one common.
    crowded = max(4 * (PART_SETS.bit_length() - 1), _median(packed) + 8)
    common = docs.sparkSession.sparkContext.broadcast(packed)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _levels(common.value)
        for _, sets in _sets(batches, width):
            sets = [s for s in sets if len(s)]
            digests = [_digest(s) for s in sets]
            rarest, parts = [], []
            for digest, members in zip(digests, sets):
                level = levels[members >> np.uint64(64 - COUNTERS)]
                # Members are sorted already, which settles ties.
                first = np.argsort(level, kind="stable")[:prefix_length(len(members), percent)]
                rarest.append(members[first].view(np.int64))
                beyond = np.maximum(level[first].astype(np.int64) - crowded, 0) // 4
                parts.append(np.where(beyond > 0, 1 + digest % (1 << beyond), 0).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array(rarest, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32()))],
                ["digest", "size", "gram", "part"])

    return _chained(
        arrow_stage(docs.select("text"), step,
                    "digest long, size int, gram array<long>, part array<int>")
        .dropDuplicates(["digest"])
        .select("digest", "size", F.inline(F.arrays_zip("gram", "part"))), percent)


def _chained(keyed: DataFrame, percent: int) -> DataFrame:
    """Families of the sets (``digest``, ``size``) listed under their rarest n-grams (``gram``).

    Sets under a very common n-gram are dealt to parts (``part``) from 1 on; all others have part 0.
    """
    # Sets under one n-gram are chained by size, but not over a gap that is too wide for a link:
    # between two sizes close enough, all steps are.
    def chain(rows: DataFrame, *group: str) -> DataFrame:
        by_size = Window.partitionBy(*group).orderBy("size", "digest")
        return rows.withColumns({"before": F.lag("digest").over(by_size),
                                 "smaller": F.lag("size").over(by_size)})

    close = F.col("smaller") * 100 >= F.col("size") * percent
    steps = saved(chain(keyed.select("gram", "part", "digest", "size"), "gram", "part")
                  .where(close | (F.col("part") > 0)), "chains")
    # The first set of each size in a part stands for that size when parts are joined.
    firsts = steps.where("part > 0 AND (smaller IS NULL OR smaller < size)").select(
        "gram", "digest", "size")
    return components(steps.unionByName(chain(firsts, "gram"), allowMissingColumns=True).where(close)
                      .select(F.col("digest").alias("a"), F.col("before").alias("b")).distinct())


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The rows of ``wanted`` with the n-gram hashes (``members``) of the set ``digest``."""
    table = bit_table(wanted, "digest")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, width):
            digests = np.array([_digest(s) for s in sets], np.int64)
            kept = np.flatnonzero(may_contain(table.value, digests))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[kept]), pa.array([sets[i].tobytes() for i in kept], pa.binary())],
                ["digest", "members"])

    found = arrow_stage(docs.select("text"), step, "digest long, members binary")
    return found.dropDuplicates(["digest"]).join(wanted, "digest")


def _exact_families(docs: DataFrame, large: DataFrame, width: int, percent: int) -> DataFrame:
    """Families among the sets of ``large``, by exact counts of the sets that have an n-gram."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "members"):
                sets = [np.frombuffer(m.as_buffer(), np.int64) for m in part.column("members")]
                sizes = [len(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("digest").to_numpy(), sizes)),
                     pa.array(np.repeat(np.array(sizes, np.int32), sizes)),
                     pa.array(np.concatenate(sets))], ["digest", "size", "gram"])

    members = saved(_members(docs, large.select("digest"), width).select("digest", "members"),
                    "large-families")
    grams = arrow_stage(members, step, "digest long, size int, gram long")
    # Counts are added up before they are shuffled, and joined as a plain table, which lets Spark
    # split an n-gram that very many sets have.
    counts = saved(grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1"),
                   "gram-counts")
    counted = grams.join(counts, "gram", "left").withColumn("sets", F.coalesce("sets", F.lit(1)))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("sets", "gram"))
    rarest = counted.withColumn("rank", rank).where(
        f"rank <= size - (size * {percent}L + 99) div 100 + 1 AND sets > 1")
    part = F.expr(f"IF(sets >= {2 * PART_SETS}, 1 + pmod(digest, sets div {PART_SETS}), 0)")
    return _chained(rarest.select("digest", "size", "gram", part.cast("int").alias("part")), percent)


def _search(units: DataFrame, percent: int) -> DataFrame:
    """Links within every group of rows with equal ``root``, ``low`` and ``high``.

    Every linked set ``a`` has a row with the number of documents it links to
    (``n``) and a set ``b`` that stands for all sets connected with it.
    """
    def links(rows: list[tuple]) -> pa.RecordBatch:
        digests, sides, copies, members = zip(*rows) if rows else ((), (), (), ())
        digests, found, component = np.array(digests, np.int64), np.zeros(0, int), np.zeros(0, int)
        if rows:
            found, component = SignatureTree([np.frombuffer(m, np.uint64) for m in members], percent,
                                             copies, sides).partners()
        linked = np.flatnonzero(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(digests[linked]), pa.array(digests[component[linked]]),
             pa.array(found[linked])], ["a", "b", "n"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, []
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != unit:
                    found.append(links(rows))
                    unit, rows = row[:3], []
                rows.append(row[3:])
            yield from found
        yield links(rows)

    ordered = (units.select("root", "low", "high", "digest", "side", "copies", "members")
               .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high"))
    return arrow_stage(ordered, step, "a long, b long, n long")


def _paired(large: DataFrame, percent: int, part_hashes: int) -> DataFrame:
    """The sets of large families, once for every pair of parts that has them.

    Parts hold sets of similar sizes, and only parts whose sizes are close
    enough for a link are paired.
    """
    # A little wider than the ratio of sizes that allows a link, so links reach the next band at most.
    band = F.floor(F.log("size") / float(np.log(101 / percent)))
    large = large.withColumn("band", band)
    bands = large.groupBy("root", "band").agg(
        F.ceil(2 * F.sum(F.col("size") + WORDS) / part_hashes).alias("parts"))
    place = (F.col("band") * (1 << 32)).cast("long")
    own = large.join(bands, ["root", "band"]).withColumn(
        "own", place + F.pmod(F.xxhash64("digest"), "parts"))
    others = bands.select("root", F.col("band").alias("near"), F.explode(
        F.sequence(place, place + F.col("parts") - 1)).alias("other"))
    return own.join(others, "root").where("abs(band - near) <= 1").select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.expr("CASE WHEN own = other THEN 3 WHEN own < other THEN 1 ELSE 2 END").alias("side"),
        "digest", "copies")


def _links(docs: DataFrame, described: DataFrame, sizes: DataFrame, width: int, percent: int,
           part_hashes: int) -> DataFrame:
    """The links of all sets, as :func:`_search` gives them; a set may have several rows."""
    def too_large(families: DataFrame) -> DataFrame:
        return families.groupBy("root").agg(F.sum(F.col("size") + WORDS).alias("hashes")).where(
            F.col("hashes") > part_hashes).select("root")

    def sized(families: DataFrame) -> DataFrame:
        return saved(families.select(F.col("node").alias("digest"), "root").join(sizes, "digest"),
                     "families")

    def whole(families: DataFrame) -> DataFrame:
        return families.select("root", F.lit(0).cast("long").alias("low"),
                               F.lit(0).cast("long").alias("high"), F.lit(3).alias("side"),
                               "digest", "copies")

    families = sized(_families(docs, described, width, percent))
    roots = too_large(families)
    if roots.isEmpty():
        units = whole(families)
    else:
        again = sized(_exact_families(docs, families.join(roots, "root", "left_semi"), width,
                                      percent))
        still = too_large(again)
        units = (whole(families.join(roots, "root", "left_anti"))
                 .unionByName(whole(again.join(still, "root", "left_anti")))
                 .unionByName(_paired(again.join(still, "root", "left_semi"), percent, part_hashes)))
    return saved(_search(_members(docs, units, width), percent), "links")


def find_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                         part_hashes: int = PART_HASHES) -> DataFrame:
    """Each row's address, ``doc_id``, ``n_shingles``, ``n_links`` and ``first`` row of its component.

    Texts are cut into words at ASCII white space, with A-Z in lower case.  Two
    documents link when the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``percent`` / 100.  A text of fewer words has one
    n-gram, all of it; a null text or one without words has none and links to
    nothing.  ``n_links`` counts all other rows that a row links to, those with an
    equal set included.  The first row is the one with the smallest id (null ids last,
    repeated ids by where they are stored).
    """
    docs = with_address(docs)
    described = _describe(docs, width)
    rows = described.where("part IS NULL").drop("part", "counts")
    sizes = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.first("n_shingles").alias("size"), F.count("*").alias("copies"))
    links = _links(docs, described, sizes, width, percent, part_hashes)
    groups = components(links.select("a", "b")).withColumnRenamed("node", "digest")
    partners = links.groupBy(F.col("a").alias("digest")).agg(F.sum("n").alias("partners"))
    linked = (sizes.join(groups, "digest", "left").join(partners, "digest", "left")
              .where("copies > 1 OR partners > 0")
              .select("digest", "root", F.expr("copies - 1 + coalesce(partners, 0)").alias("n_links")))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ADDRESS)
    rows = saved(rows.join(linked, "digest", "left")
                 .withColumn("root", F.coalesce("root", "digest"))
                 .withColumn("n_links", F.coalesce("n_links", F.lit(0))), "shingle-groups")
    firsts = rows.where("n_shingles > 0").groupBy("root").agg(F.min(own).alias("lowest"))
    return rows.join(firsts, "root", "left").select(
        *ADDRESS, "doc_id", "n_shingles", "n_links",
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(own).alias("first"))


def without_near_duplicates(docs: DataFrame, width: int = WIDTH,
                            percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first of their component."""
    docs = with_address(docs)
    kept = find_near_duplicates(docs, width, percent).where(" AND ".join(
        f"{name} = first.{name}" for name in ADDRESS)).select(*ADDRESS)
    return docs.join(kept, ADDRESS, "left_semi").drop(*ADDRESS)


def document_components(spark: SparkSession, location: str) -> DataFrame:
    """Components and link counts of the ``documents`` table over four-word n-grams at similarity 0.85."""
    found = find_near_duplicates(spark.read.parquet(f"{location}/documents.parquet"), 4, 85)
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                        "n_links")
