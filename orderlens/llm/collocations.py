"""Phrases whose words occur together far more often than apart, for each language.

Texts are cut into pieces at punctuation, and every word of a piece begins a
suffix.  Suffixes go to tasks by their leading words, where a multikey
quicksort (:mod:`orderlens.llm.phrase_counts`) finds the frequent phrases.
Each input task sends equal suffixes once, with their number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bit_table import bit_table, may_contain
from orderlens.llm.frames import arrow_stage, pieces, saved
from orderlens.llm.phrase_counts import END, frequent_beginnings
from orderlens.llm.word_columns import byte_map, split_words
from orderlens.llm.words import mix

WORDS = byte_map(b" \t", breaks=b".,;:!?\n\v\f\r", lower=True)
# How the end of a piece stands among the words.
PAUSE = b"\n"
NO_LANGUAGE = "und"
SCALE = 1_000_000
PIECE_BYTES = 8 << 20
# Suffixes that one task sorts, on average.
ROUTE_SUFFIXES = 2 << 20
# Most leading words that are told apart as very common.
COMMON_WORDS = 1 << 17
# The commonest names, up to so many bytes long each, have numbers that all tasks know.
SHARED_NAMES = 1 << 16
SHARED_NAME_BYTES = 64
# Rows are ranked in so many parts first, so that no task ranks a whole language.
RANK_PARTS = 64
BLOCK = pa.schema([("route", pa.int32()), ("length", pa.int32()), ("suffixes", pa.binary()),
                   ("names", pa.list_(pa.binary()))])
PHRASE = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("count", pa.int64())])


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(names, language of each word, text of each word, words)`` of runs of texts.

    Words and languages are numbers of their places in ``names``, in 32 bits:
    a task holds several copies of them for every word of a run.
    """
    for batch in batches:
        for part in pieces(batch, "text", PIECE_BYTES):
            counts, words = split_words(part.column("text"), WORDS)
            language = part.column("lang").cast(pa.large_binary()).dictionary_encode()
            text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            names = pa.concat_arrays([words.dictionary, language.dictionary])
            languages = np.int32(len(words.dictionary)) + language.indices.to_numpy()
            yield names, languages[text], text, words.indices.to_numpy()


def _pairs(languages: np.ndarray, words: np.ndarray, names: pa.Array) -> np.ndarray:
    """One number for each language and word, which ``divmod`` by the number of names parts again."""
    return languages.astype(np.int64) * len(names) + words


def _named(names: pa.Array, numbers: np.ndarray) -> pa.Array:
    return names.take(pa.array(numbers)).cast(pa.large_string()).cast(pa.string())


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: ``lang``, ``word``, ``count``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, language, _, words in _streams(batches):
            real = words != pc.index(names, PAUSE).as_py()
            found, counts = np.unique(_pairs(language[real], words[real], names),
                                      return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [_named(names, found // len(names)), _named(names, found % len(names)),
                 pa.array(counts)], ["lang", "word", "count"])

    return (arrow_stage(texts, step, "lang string, word string, count long")
            .groupBy("lang", "word").agg(F.sum("count").alias("count")))


def _joined(suffixes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``suffixes``, sorted, with the sums of their weights."""
    order = np.lexsort(suffixes[::-1])
    suffixes, weights = suffixes[:, order], weights[order]
    begins = np.ones(len(weights), bool)
    begins[1:] = (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)
    starts = np.flatnonzero(begins)
    return suffixes[:, starts], np.add.reduceat(weights, starts) if len(starts) else weights


def _suffixes(language: np.ndarray, text: np.ndarray, words: np.ndarray,
              longest: int) -> np.ndarray:
    """One column for each word with another one behind it: its language and the words from it on.

    ``END`` stands between the words that don't follow each other.
    """
    suffixes = np.full((longest + 1, len(words)), END, np.int32)
    suffixes[0], suffixes[1] = language, words
    inside = words != END
    for ahead in range(1, min(longest, len(words))):
        inside[-ahead:] = False
        follows = words[ahead:]
        inside[:-ahead] &= (follows != END) & (text[ahead:] == text[:-ahead])
        suffixes[ahead + 1, :-ahead] = np.where(inside[:-ahead], follows, END)
    return suffixes[:, suffixes[2] != END]


def _packed(table: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their lowest bytes first, then the next."""
    planes = table.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(planes, 1)


def _unpacked(data: pa.Buffer, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(rows, -1)


def _blocks(suffixes: np.ndarray, weights: np.ndarray, length: int, leading: int,
            hashes: np.ndarray, routes: int, names: pa.Array,
            places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes for each route, which follows from their language and ``leading`` words.

    A block has numbers for names: first come the shared ones, whose ``places``
    all tasks know, then those that the block brings itself.
    """
    spread = np.zeros(len(weights), np.uint64)
    for row in suffixes[:leading + 1]:
        spread = mix(spread * np.uint64(31) + hashes[row])
    route = (spread % np.uint64(routes)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    cuts = np.searchsorted(route[order], np.arange(routes + 1))
    for number in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[number]:cuts[number + 1]]
        used, local = np.unique(suffixes[:, at], return_inverse=True)
        numbers = places[used]
        own = numbers == SHARED_NAMES
        numbers[own] += np.arange(own.sum())
        table = np.vstack([numbers[local].reshape(-1, len(at)), weights[at]])
        yield pa.RecordBatch.from_pylist(
            [{"route": int(number), "length": length, "suffixes": _packed(table),
              "names": names.take(pa.array(used[own])).to_pylist()}], BLOCK)


def shared_names(counts: DataFrame) -> list[bytes]:
    """The commonest words and languages, at most ``SHARED_NAMES``, the most frequent first."""
    names = (counts.select(F.explode(F.array("lang", "word")).alias("name"), "count")
             .where(F.octet_length("name") <= SHARED_NAME_BYTES)
             .groupBy("name").agg(F.sum("count").alias("count"))
             .orderBy(F.desc("count"), "name").limit(SHARED_NAMES))
    return [row["name"].encode() for row in names.collect()]


def count_phrases(texts: DataFrame, counts: DataFrame, common: set[tuple[str, str]], routes: int,
                  longest: int, least: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times: ``lang``, ``words``, ``count``.

    ``counts`` has the numbers of single words; a rarer word ends the suffixes
    before it.  Suffixes meet by their first two words.  Behind a ``common``
    first word (given with its language) that could be too many for one task, so
    there every length of phrase is counted by itself, and phrases meet by all
    their words.
    """
    key = F.crc32(F.col("word").cast("binary")).bitwiseXOR(F.crc32(F.col("lang").cast("binary")))
    frequent = bit_table(counts.where(F.col("count") >= least).select(key.alias("key")), "key")
    shared = texts.sparkSession.sparkContext.broadcast(
        {(lang.encode(), word.encode()) for lang, word in common})
    listed_names = texts.sparkSession.sparkContext.broadcast(shared_names(counts))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {name: number for number, name in enumerate(listed_names.value)}
        for names, language, text, words in _streams(batches):
            listed = names.to_pylist()
            # END is -1, so its place is the last one.
            places = np.array([numbers.get(name, SHARED_NAMES) for name in listed] + [END])
            hashes = np.fromiter(map(zlib.crc32, listed), np.uint64, len(listed))
            known = may_contain(frequent.value, hashes[words] ^ hashes[language])
            words = np.where(known & (words != pc.index(names, PAUSE).as_py()), words, np.int32(END))
            hashes = np.append(hashes, np.uint64(0))
            suffixes = _suffixes(language, text, words, longest)
            del language, text, words, known
            suffixes, weights = _joined(suffixes, np.ones(suffixes.shape[1], np.int32))
            first, of_first = np.unique(_pairs(suffixes[0], suffixes[1], names), return_inverse=True)
            hot = np.fromiter(((listed[i // len(names)], listed[i % len(names)]) in shared.value
                               for i in first.tolist()), bool, len(first))[of_first]
            yield from _blocks(suffixes[:, ~hot], weights[~hot], 0, 2, hashes, routes, names,
                               places)
            for length in range(2, longest + 1):
                long_enough = hot & (suffixes[length] != END)
                begun = suffixes[:, long_enough]
                begun[length + 1:] = END
                yield from _blocks(*_joined(begun, weights[long_enough]), length, length, hashes,
                                   routes, names, places)

    def sort(blocks: pa.Table) -> pa.Table:
        length = blocks.column("length")[0].as_py()
        lists = blocks.column("names").combine_chunks()
        names = lists.flatten().dictionary_encode()
        numbers = SHARED_NAMES + names.indices.to_numpy()
        tables, first = [], 0
        for data, count in zip(blocks.column("suffixes"), pc.list_value_length(lists).to_pylist()):
            table = _unpacked(data.as_buffer(), longest + 2)
            own = table[:-1] >= SHARED_NAMES
            table[:-1][own] = numbers[first + table[:-1][own] - SHARED_NAMES]
            tables.append(table)
            first += count
        table = np.concatenate(tables, axis=1)
        own_names, rows = names.dictionary.to_pylist(), []
        for depth, at, counts in frequent_beginnings(table[:-1], table[-1], least):
            if depth > 2 and length in (0, depth - 1):
                for column, count in zip(table[:depth, at].T.tolist(), counts.tolist()):
                    lang, *words = (
                        (listed_names.value[i] if i < SHARED_NAMES
                         else own_names[i - SHARED_NAMES]).decode() for i in column)
                    rows.append({"lang": lang, "words": words, "count": count})
        return pa.Table.from_pylist(rows, PHRASE)

    blocks = arrow_stage(texts, split,
                         "route int, length int, suffixes binary, names array<binary>")
    return blocks.groupBy("route", "length").applyInArrow(
        sort, "lang string, words array<string>, count long")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts of both sides (``l``, ``r``) of the cut that scores lowest."""
    def side(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"),
                             F.col("count").alias(name))

    def exact(column: str) -> Column:
        return F.col(column).cast("decimal(14,0)")

    def text(start, length) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "count", "cut", text(F.lit(1), F.col("cut")).alias("l_part"),
        text(F.col("cut") + 1, size - F.col("cut")).alias("r_part"))
    cuts = cuts.join(side("l"), ["lang", "l_part"]).join(side("r"), ["lang", "r_part"])
    squared = exact("count") * exact("count") * F.lit(SCALE).cast("decimal(7,0)")
    cuts = cuts.withColumn("top", squared).withColumn("bottom", exact("l") * exact("r"))
    return (cuts.withColumn("score", F.expr("top div bottom"))
            .groupBy("lang", "phrase", "count")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "count", "best.l", "best.r", "best.score"))


def _covered(phrases: DataFrame, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and the greatest count of a longer phrase around it (``around``)."""
    inner = [(start, length) for length in range(2, longest) for start in range(1, longest - length + 2)]
    if not inner:
        return phrases.select("lang", "phrase", F.lit(0).alias("around")).limit(0)
    parts = F.array(*[
        F.when(F.size("words") >= max(start + length - 1, length + 1),
               F.array_join(F.slice("words", start, length), " ")) for start, length in inner])
    return (phrases.select("lang", F.explode(parts).alias("phrase"), "count")
            .where("phrase IS NOT NULL")
            .groupBy("lang", "phrase").agg(F.max("count").alias("around")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000,
                 share: float = 50) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words for each language.

    ``docs`` has ``text`` and ``lang``; a null text has no words, a null language
    counts as ``und``, and repeated rows count each for itself.  ASCII capitals
    count as small letters.  A phrase must occur ``least`` times (``a``).  Its
    score is a million times a * a / (l * r), rounded down, where l and r count
    the two sides of the cut that gives the lowest score.  A phrase is dropped
    if a longer one around it occurs at least ``share`` percent as often.
    ``n`` is the number of words in the language.  An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    words = saved(count_words(texts), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    routes = -(-total // ROUTE_SUFFIXES) or 1
    # At most COMMON_WORDS words can be as frequent as that.
    common = words.where(F.col("count") > max(ROUTE_SUFFIXES // 2, total // COMMON_WORDS))
    phrases = saved(count_phrases(texts, words, {(r["lang"], r["word"]) for r in common.collect()},
                                  routes, longest, least)
                    .withColumn("phrase", F.array_join("words", " ")), "phrase-counts")
    counts = (words.where(F.col("count") >= least).withColumnRenamed("word", "phrase")
              .unionByName(phrases.select("lang", "phrase", "count")))
    kept = (_scored(phrases, counts).join(_covered(phrases, longest), ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("count"))))
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = kept.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= most)
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"),
        "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 best phrases of two or three words for each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{location}/documents.parquet"))
