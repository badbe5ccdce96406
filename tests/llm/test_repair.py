"""Repaired conversations against an exhaustive search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from termsift.llm import repair


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Least cost, then least edits, over all edits of ``(role, text, fault)``, with insertions anywhere."""
    queue, seen = [(0, "", 0, "", "")], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines[1:]
        # What came before the last two roles doesn't matter for what may follow.
        if (at, roles[-2:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], f"{lines}\n{role}:"))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "-"), f"{lines}\n{role}:{text}"))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + other[0], f"{lines}\n{other}:{text}"))
    raise AssertionError


def expected(rows: list[tuple]) -> tuple:
    seen, marked, counts = set(), [], dict.fromkeys(repair.FAULTS, 0)
    for _, role, text in rows:
        fault = "truncated" if not re.search(r"[.!?][ \t-\r]*\Z", text) else None
        if not text.strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = [turn for turn, *_ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(marked)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


def conversations() -> dict[int | None, list[tuple]]:
    dice = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", "\t", "Really? ", "fine.\n"]
    made = {}
    for number in [None, *range(80)]:
        length = 60 if number == 7 else dice.randrange(9)
        turns = sorted(dice.sample(range(length + 3), length))
        roles = [dice.choice(["user", "assistant"] * 4 + ["system", "tool", "", " "]) for _ in turns]
        made[number] = [(turn if turn else None, role, dice.choice(texts) if dice.random() < 0.5 else f"text {turn}.") for turn, role in zip(turns, roles)]
    for number in (3, 7, 11):  # repeated rows
        made[number] = [row for row in made[number] for _ in range(dice.choice([1, 1, 3]))]
    return made


def test_repairs_equal_an_exhaustive_search(spark):
    made = conversations()
    rows = [(number, turn, None if role == " " else role, text, "x") for number, turns in made.items() for turn, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark string").repartition(5)
    known = spark.createDataFrame([(number,) for number in [*made, 99, 99]], "conv_id long")
    want = {number: expected(turns) for number, turns in {**made, 99: []}.items()}
    for limits in ({}, {"most_turns": 2}, {"most_chars": 20}):
        got = repair.repair_report(turns, known, **limits).collect()
        assert len(got) == len(want)
        assert {row.conv_id: tuple(row)[1:] for row in got} == want


def test_pieces_hold_the_turns_left(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, None, None)], "conv_id long, turn long, role string, text string")
    rows = repair.repaired_conversations(turns).collect()
    assert [(t.role, t.text) for row in sorted(rows, key=lambda r: (r.part, r.place)) for t in row.repaired] == [("user", "Hello."), ("assistant", "")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(turns, turns).collect() == []
