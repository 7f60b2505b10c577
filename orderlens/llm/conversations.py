"""Repair of conversations: find faulty turns, and the cheapest edits to a proper order of speakers.

Turns are first looked at without their texts.  Sorted by conversation and turn
they are cut into runs, which tasks summarise, join and edit independently, so
a very long conversation is spread over many tasks.  The edits then meet the
texts, which are shuffled once.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import turn_edits
from orderlens.llm.frames import arrow_stage

# Turns that are summarised together.
RUN_TURNS = 1 << 14
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}
WHITE = r"[\x20\x09-\x0D]"
OUTPUT_ROWS = 2000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part), schema)],
            schema=schema)


def _stage(df: DataFrame, step, schema: str) -> DataFrame:
    """``step`` turns an iterator of rows (tuples) into another, partition by partition."""
    names = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32())}
    fields = pa.schema([(name, names[kind]) for name, kind in
                        (column.split() for column in schema.split(", "))])
    return arrow_stage(df, lambda batches: _batches(step(_rows(batches)), fields), schema)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns without their texts: what is wrong with each, and when its like was first seen."""
    stripped = F.regexp_replace("text", WHITE + "+$", "")
    fault = (F.when(stripped == "", turn_edits.BLANK)
             .when(~stripped.rlike(r"[.!?]\z"), turn_edits.TRUNCATED).otherwise(turn_edits.SOUND))
    bare = turns.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    repeated = (bare.groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("like"))
                .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
                .where("times > 1"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("like"))
    late = F.col("first").isNotNull() & (F.struct("turn") > F.col("first"))
    return bare.join(repeated, same, "left").select("conv_id", "turn", "role", "digest", "fault",
                                                    late.alias("late"))


def _runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted turns as runs: their kinds, numbers of turns, and the table of costs."""
    place, before = TaskContext.get().partitionId() << 32, None
    for conversation, turns in itertools.groupby(rows, key=lambda row: row[0]):
        while run := list(itertools.islice(turns, RUN_TURNS)):
            kinds = bytearray()
            for _, turn, role, digest, fault, late in run:
                here = (conversation, turn, digest)
                if fault != turn_edits.BLANK and (late or here == before):
                    fault = turn_edits.DUPLICATE
                before = here
                kinds.append(turn_edits.kind_of(fault, role))
            known = [row[1] for row in run if row[1] is not None]
            table = turn_edits.summary(kinds)
            yield (conversation, place, bytes(kinds), known[0] if known else None,
                   known[-1] if known else None, len(set(known)),
                   [n for start, ways in table.items() for end, way in ways.items()
                    for n in (start, end, *way)])
            place += 1


def _joined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Where each run begins and ends on the best way; a conversation's first run has its counts."""
    for conversation, runs in itertools.groupby(rows, key=lambda row: row[0]):
        runs, steps = list(runs), []
        for run in runs:
            step = {start: {} for start in range(4)}
            for start, end, cost, order in itertools.batched(run[6], 4):
                step[start][end] = (cost, order)
            steps.append(step)
        end, cost = turn_edits.best_end(steps)
        states = turn_edits.crossings(steps, turn_edits.BEGIN, end)
        known = [run for run in runs if run[5]]
        gaps = 0
        if known:
            shared = sum(a[4] == b[3] for a, b in zip(known, known[1:]))
            gaps = known[-1][4] - known[0][3] + 1 - sum(run[5] for run in known) + shared
        faults, illegal, last = [0] * 4, 0, None
        for run in runs:
            for kind in run[2]:
                faults[kind // 4] += 1
                initial = turn_edits.INITIALS[kind % 4]
                illegal += last is not None and last + initial not in LEGAL
                last = initial
        counts = (gaps, faults[turn_edits.BLANK], faults[turn_edits.DUPLICATE],
                  faults[turn_edits.TRUNCATED], illegal, cost)
        for i, run in enumerate(runs):
            yield (conversation, run[1], run[2], states[i], states[i + 1],
                   int(run is runs[-1]), *(counts if i == 0 else [0] * len(counts)))


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, place, kinds, start, end, last, *counts in rows:
        audit = turn_edits.edits(kinds, start, end)
        yield conversation, place, audit + last * turn_edits.CLOSING[end][1], *counts


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of the turns that a repaired conversation has."""
    state = turn_edits.BEGIN
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = turn_edits.NEXT_ROLE[state]
        state = turn_edits.AFTER[state, role[0]]
        yield edit, role, text


def _with_audits(turns: DataFrame) -> DataFrame:
    """Each conversation's edits and then its turns in order, together in one partition."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    turns = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.sha1(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "digest"]
    runs = _stage(_marked(turns).orderBy(*order), _runs,
                  "conv_id long, place long, kinds binary, first long, last long, turns long, "
                  "table array<int>")
    counts = ", ".join(f"{name} long" for name in COUNTS)
    joined = _stage(runs.repartition("conv_id").sortWithinPartitions("conv_id", "place"), _joined,
                    f"conv_id long, place long, kinds binary, start int, end int, final int, {counts}")
    audits = _stage(joined.repartition("place"), _edited,
                    f"conv_id long, place long, audit string, {counts}")
    both = audits.unionByName(turns, allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("place").asc_nulls_last(), *order[1:])
            .select("conv_id", "audit", *COUNTS, "role", "text"))


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conversation, audit, counts, turns)``; turns are read as they are needed."""
    for conversation, group in itertools.groupby(rows, key=lambda row: row[0]):
        audits, counts, first = [], None, None
        for row in group:
            if row[1] is None:
                first = row
                break
            audits.append(row[1])
            counts = counts or row[2:-2]
        turns = (row[-2:] for row in itertools.chain([first], group))
        yield conversation, "".join(audits), counts, turns


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns without a
    number come first; turns with the same number are ordered by role and a hash
    of their text.  A turn is faulty if it has only white space (a null text
    too), if its role and text were there before, or if it doesn't end with
    ``.``, ``!`` or ``?``.  The first two are always deleted; of the others a
    kept one costs 1.  Keeping costs 0, another role or an inserted empty turn
    2, deleting 3.  Repeated rows are faulty copies; rows without a ``conv_id``
    are one conversation.  Other columns are not read.
    """
    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, audit, _, found in _conversations(rows):
            for place, turn in enumerate(_repaired(audit, found)):
                yield conversation, place, *turn

    return _stage(_with_audits(turns), step,
                  "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What :func:`repair` finds and does, one row per conversation.

    ``gaps`` (numbers missing between the first and the last turn), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbouring roles that can't
    follow each other) describe the conversation as it was; ``cost`` and
    ``audit`` (the edits' initials in order) its repair; ``repaired_sha256`` is
    taken over the lines ``role:text`` that come out.  A checksum has to be
    computed in order, so here one task reads all texts of a conversation, a
    few at a time.
    """
    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, audit, counts, found in _conversations(rows):
            digest, separator = hashlib.sha256(), b""
            for _, role, text in _repaired(audit, found):
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
            yield conversation, *counts, audit, digest.hexdigest()

    return _stage(_with_audits(turns), step,
                  f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, "
                  "repaired_sha256 string")
