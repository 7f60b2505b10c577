"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderlens.llm import conversations, turn_edits


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str]:
    """Least cost and first audit for ``(role, text, fault)`` rows, by a search over roles written so far."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        # Of the roles only their order's last part matters.
        if (at, roles[-1:], len(roles) == 0) in seen:
            continue
        seen.add((at, roles[-1:], len(roles) == 0))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        ways = [(2, "I", 0, "u"), (2, "I", 0, "a")]
        if at < len(rows):
            role, _, fault = rows[at]
            ways.append((3, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways += [(extra, "K", 1, role[:1] or "?"), (2 + extra, "R", 1, "u"), (2 + extra, "R", 1, "a")]
        for price, edit, step, role in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + price, audit + edit, at + step, roles + role))
    raise AssertionError("no way found")


def expected(turns: list[tuple]) -> tuple:
    """The report of one conversation whose turns come in order."""
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        last = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen
                 else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit = cheapest(rows)
    lines, written, source = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(source)[:2]
        if edit != "D":
            role = role if edit == "K" else "assistant" if written[-1:] == "u" else "user"
            written += role[0]
            lines.append(f"{role}:{text}")
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [row[2] for row in rows]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed: int, count: int, longest: int) -> dict[int, list[tuple]]:
    chance = random.Random(seed)
    result = {}
    for conversation in range(count):
        turn, turns = 0, []
        for _ in range(chance.randrange(1, longest)):
            turn += chance.choice([1, 1, 1, 2, 4])
            role = chance.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = chance.choice(["Yes.", "No!", "cut off", " \n", "", None, f"é {turn}? ", f"x {turn}"])
            turns.append((turn, role, text))
        result[conversation] = turns
    return result


@pytest.mark.parametrize("run_turns", [1 << 14, 3, 1])
def test_equals_a_search_through_all_edits(spark, monkeypatch, run_turns):
    # Short runs spread each conversation over many of them.
    monkeypatch.setattr(conversations, "RUN_TURNS", run_turns)
    made = made_up(run_turns, 300, 14)
    rows = [(c, *turn, 1, "x") for c, turns in made.items() for turn in turns]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                        "place int, audit string").repartition(6)
    found = {row[0]: tuple(row[1:]) for row in conversations.repair_report(turns).collect()}
    assert found == {c: expected(turns) for c, turns in made.items()}


def test_search_and_divided_solution_agree_on_long_conversations():
    chance = random.Random(9)
    faults = {"": 0, "truncated": 1, "blank": 2, "duplicate": 3}
    for _ in range(60):
        rows = [(chance.choice(["user", "assistant", "system", "x"]), "", chance.choice(list(faults)[:chance.choice([1, 4])]))
                for _ in range(chance.randrange(60))]
        kinds = bytes(turn_edits.kind_of(faults[fault], role) for role, _, fault in rows)
        end, cost = turn_edits.best_end([turn_edits.TURN_STEPS[k] for k in kinds])
        audit = turn_edits.edits(kinds, turn_edits.BEGIN, end) + turn_edits.CLOSING[end][1]
        assert (cost, audit) == cheapest(rows)


def test_repaired_turns(spark):
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (2, 5, "system", "Be kind."),
            (None, None, "assistant", "Fine."), (3, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for row in conversations.repair(turns).orderBy("conv_id", "place").collect():
        found.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    assert found == {1: [("K", "user", "Hello."), ("R", "assistant", "Hello?")],
                     None: [("I", "user", ""), ("K", "assistant", "Fine.")]}
    assert conversations.repair_report(turns).count() == 4
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_very_long_conversation_and_text(spark):
    turns = spark.range(40_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
        "if(id = 5, repeat('long text ', 300000), concat('t ', id)) || '.' text")
    row = conversations.repair_report(turns).first()
    assert (row["audit"], row["cost"], row["gaps"]) == ("K" * 40_000, 0, 0)
