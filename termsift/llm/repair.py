"""Repair of damaged conversations with the fewest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant; no turns at all are sound too.
Turns can be kept, get another role, be deleted, or be inserted without text.
Blank and repeated turns must go. Among the cheapest repairs, the one whose
edits, written as initials (D, I, K, R), come first in alphabetical order is
taken.

What a conversation so far may end with is one of four states, so a run of
turns is summed up by what it costs to get from each state to each other one.
The repair is found by divide and conquer in linear space: costs from the
front and costs from the back meet in the middle, the best state there is
chosen, and both halves follow. The same search runs at three levels: over the
partitions that a long conversation reaches into, over the pieces of it in one
partition, and over the turns of a piece. No task holds more than one piece's
texts or one partition's list of pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.session import materialize, new_work_dir

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: What a conversation so far ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = ("su", "ua", "au")
#: The end of a conversation, as the last of its turns.
FINISH = "end"
#: More than any repair costs: no way.
NO_WAY = 1 << 60
#: Turns and characters of a piece; a turn is never cut.
PIECE_TURNS, PIECE_CHARS = 1000, 1 << 20
FAULTS = ("blank", "duplicate", "truncated")
#: Rows among the turns, in this order: a conversation exists, a text occurs for the first time, a turn.
CONVERSATION, FIRST_OF_TEXT, TURN_ROW = range(3)

# steps[state before][state after] = (cost, rank among the edits from the same state)
Steps = tuple[tuple[tuple[int, int], ...], ...]
Vector = tuple[tuple[int, int], ...]


def reply(state: int) -> int:
    """The state after an inserted turn, or one whose role is chosen to fit."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def edits(kind: str, state: int) -> dict[int, tuple[int, str]]:
    """State after a turn -> ``(cost, edits)`` of the best way there.

    ``kind`` is the role's initial, with a further mark if the turn is cut off. Two insertions in a row never
    pay, nor does one before a deleted turn: it can as well come later.
    """
    if kind == FINISH:
        return {NOTHING: (0, "")} if state in (NOTHING, ASSISTANT) else {NOTHING: (INSERT, "I")} if state == USER else {}
    initial, extra = kind[:1], CUT_OFF * (len(kind) > 1)
    ways = [(DELETE, "D", state)]
    for cost, before, at in ((extra, "", state), (extra + INSERT, "I", reply(state))):
        ways.append((cost + REROLE, before + "R", reply(at)))
        if initial in FOLLOWS[at]:
            ways.append((cost, before + "K", FOLLOWS[at][initial]))
    best: dict[int, tuple[int, str]] = {}
    for cost, letters, after in sorted(ways):
        best.setdefault(after, (cost, letters))
    return best


@lru_cache(maxsize=None)
def steps_of(kind: str) -> Steps:
    rows = []
    for state in range(4):
        ways = edits(kind, state)
        order = sorted(letters for _, letters in ways.values())
        rows.append(tuple((ways[q][0], order.index(ways[q][1])) if q in ways else (NO_WAY, 0) for q in range(4)))
    return tuple(rows)


def advanced(vector: Vector, steps: Steps) -> Vector:
    """The best way to each state after ``steps``. Equally cheap ways go by their edits, compared from the front."""
    best = [min((cost + steps[p][q][0], rank, steps[p][q][1]) for p, (cost, rank) in enumerate(vector)) for q in range(4)]
    order = sorted({way[1:] for way in best if way[0] < NO_WAY})
    return tuple((way[0], order.index(way[1:])) if way[0] < NO_WAY else (NO_WAY, 0) for way in best)


@lru_cache(maxsize=None)
def _after_turn(vector: Vector, kind: str) -> tuple[int, Vector]:
    # Costs relative to the least one: these vectors are few, however long the conversation.
    after = advanced(vector, steps_of(kind))
    least = min(cost for cost, _ in after)
    return least, tuple((cost - least if cost < NO_WAY else NO_WAY, rank) for cost, rank in after)


@lru_cache(maxsize=None)
def _before_turn(costs: tuple[int, ...], kind: str) -> tuple[int, ...]:
    before = _before(costs, steps_of(kind))
    least = min(before)
    return tuple(cost - least if cost < NO_WAY else NO_WAY for cost in before)


def _before(costs: Sequence[int], steps: Steps) -> tuple[int, ...]:
    return tuple(min(NO_WAY, min(step[0] + cost for step, cost in zip(row, costs))) for row in steps)


def from_state(state: int) -> Vector:
    return tuple((0 if q == state else NO_WAY, 0) for q in range(4))


def crossings(items: Sequence[str | Steps], start: int, end: int) -> list[int]:
    """The state before each item, and at last ``end``, on the best way through all items.

    An item is a turn's kind or the steps of a whole run of turns.
    """
    states = [start] * len(items) + [end]
    open_runs = [(0, len(items))]
    while open_runs:
        first, last = open_runs.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        front = from_state(states[first])
        for item in items[first:middle]:
            front = _after_turn(front, item)[1] if isinstance(item, str) else advanced(front, item)
        back = tuple(0 if q == states[last] else NO_WAY for q in range(4))
        for item in reversed(items[middle:last]):
            back = _before_turn(back, item) if isinstance(item, str) else _before(back, item)
        states[middle] = min(range(4), key=lambda q: (front[q][0] + back[q], front[q][1]))
        open_runs += [(first, middle), (middle, last)]
    return states


@lru_cache(maxsize=100_000)
def _short_repair(kinds: tuple[str, ...], start: int, end: int) -> list[int]:
    return crossings(kinds, start, end)


def run_steps(kinds: Sequence[str]) -> Steps:
    rows = []
    for state in range(4):
        total, vector = 0, from_state(state)
        for kind in kinds:
            least, vector = _after_turn(vector, kind)
            total += least
        rows.append(tuple((cost + total if cost < NO_WAY else NO_WAY, rank) for cost, rank in vector))
    return tuple(rows)


def joined_steps(first: Steps, second: Steps) -> Steps:
    return tuple(advanced(row, second) for row in first)


def flat(steps: Steps) -> list[int]:
    return [number for row in steps for step in row for number in step]


def unflat(numbers: Sequence[int]) -> Steps:
    pairs = list(zip(numbers[::2], numbers[1::2]))
    return tuple(tuple((int(c), int(r)) for c, r in pairs[i:i + 4]) for i in range(0, 16, 4))


TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("kind", pa.string()), ("copies", pa.int64())])
TALLY = [
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turn_numbers", pa.int64()), ("first_role", pa.string()),
    ("last_role", pa.string()), ("illegal", pa.int64()), *((fault, pa.int64()) for fault in FAULTS)]
#: ``part`` and ``place`` order the pieces. Pieces of one conversation in one partition share ``part`` and ``run``.
PIECES = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("run", pa.int64()), ("place", pa.int64()), ("whole", pa.bool_()),
    ("steps", pa.list_(pa.int64())), ("run_steps", pa.list_(pa.int64())), ("turns", pa.list_(TURN)), *TALLY])
REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), *TALLY])


def tally(turns: list[dict]) -> dict:
    """What is wrong with a piece. Equal turns come as one with its number of copies."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    initials = [t["role"][:1] for t in turns]
    return {
        "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None, "turn_numbers": len(set(numbers)),
        "first_role": initials[0] if turns else None, "last_role": initials[-1] if turns else None,
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])) + sum(t["copies"] - 1 for t in turns),
        "blank": sum(t["copies"] for t in turns if t["fault"] == "blank"),
        "duplicate": sum(t["copies"] - (t["fault"] != "duplicate") for t in turns if t["fault"] != "blank"),
        "truncated": sum(t["fault"] == "truncated" for t in turns)}


def add_tally(total: dict, more: dict) -> None:
    """Add what is wrong with the next piece of the same conversation."""
    for name in ("turn_numbers", "illegal", *FAULTS):
        total[name] += more[name]
    if None not in (total["last_role"], more["first_role"]):
        total["illegal"] += total["last_role"] + more["first_role"] not in SOUND_PAIRS
    if total["last_turn"] is not None and total["last_turn"] == more["first_turn"]:
        total["turn_numbers"] -= 1
    for first, last in (("first_role", "last_role"), ("first_turn", "last_turn")):
        if more[first] is not None:
            total[first] = more[first] if total[first] is None else total[first]
            total[last] = more[last]


def cut_turns(rows: Iterable[dict], most_turns: int, most_chars: int) -> Iterator[tuple[list[dict], bool]]:
    """The turns of one conversation in lists of limited size, each with whether it is the last."""
    turns: list[dict] = []
    chars, fresh = 0, None
    for row in rows:
        if row["mark"] == FIRST_OF_TEXT:
            fresh = (row["turn"], row["key"])
        if row["mark"] != TURN_ROW:
            continue
        if turns and (len(turns) >= most_turns or chars + len(row["text"]) > most_chars):
            yield turns, False
            turns, chars = [], 0
        fault = "truncated" if row["truncated"] else None
        if row["blank"]:
            fault = "blank"
        elif fresh != (row["turn"], row["key"]):
            fault = "duplicate"
        # Without a kind, the turn and all its copies have to go.
        kind = None if fault in ("blank", "duplicate") else (row["role"][:1] or "-") + "." * (fault == "truncated")
        turns.append({"turn": row["turn"], "role": row["role"], "text": row["text"], "copies": row["copies"], "fault": fault, "kind": kind})
        chars += len(row["text"])
    yield turns, True


def piece_cutter(most_turns: int, most_chars: int):
    """Cut one partition of sorted turns into pieces of conversations.

    Only a conversation of one piece that is neither the partition's first nor its last is known to be ``whole``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[dict] = []
        waiting = None

        def add_open(piece: dict, before: Steps | None, last: bool) -> Steps:
            steps = run_steps([t["kind"] for t in piece["turns"] if t["kind"] is not None])
            together = steps if before is None else joined_steps(before, steps)
            out.append(piece | {"whole": False, "steps": flat(steps), "run_steps": flat(together) if last else None})
            return together

        for number, (conversation, group) in enumerate(groupby(rows, itemgetter("conv_id"))):
            run, so_far = place, None
            for turns, last in cut_turns(group, most_turns, most_chars):
                if waiting is not None:
                    out.append(waiting | {"whole": True})
                    waiting = None
                piece = {"conv_id": conversation, "part": part, "run": run, "place": place, "turns": turns, **tally(turns)}
                if last and number > 0 and place == run:
                    waiting = piece
                else:
                    so_far = add_open(piece, so_far, last)
                place += 1
                if len(out) >= 200 or so_far is not None:
                    yield pa.RecordBatch.from_pylist(out, PIECES)
                    out.clear()
        if waiting is not None:
            add_open(waiting, None, True)
        if out:
            yield pa.RecordBatch.from_pylist(out, PIECES)

    return cut


def settled(runs: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each of some runs of turns that follow each other.

    ``outer_before`` and ``outer_after`` are those of all together. A missing state after means the conversation's end.
    """
    runs = runs.sort_values(["part", "place"])
    items = [unflat(steps) for steps in runs["steps"]]
    before, after = runs["outer_before"].iloc[0], runs["outer_after"].iloc[0]
    if pd.isna(after):
        states = crossings([*items, steps_of(FINISH)], int(before), NOTHING)[:-2] + [None]
    else:
        states = crossings(items, int(before), int(after))
    return pd.DataFrame({
        "part": runs["part"].to_numpy(), "run": runs["run"].to_numpy(), "place": runs["place"].to_numpy(),
        "before": states[:-1], "after": pd.array(states[1:], "Int32")})


def mended(turns: list[dict], before: int, after: int | None) -> dict:
    """Cost, edits and remaining turns of a piece between two states; without one after, up to a sound end."""
    ending = after is None
    kinds = tuple(t["kind"] for t in turns if t["kind"] is not None) + (FINISH,) * ending
    search = _short_repair if len(kinds) <= 16 else crossings
    states = search(kinds, before, NOTHING if ending else after)
    audit, repaired, cost, at = [], [], 0, 0
    for turn in [*turns, {"kind": FINISH, "copies": 1}] if ending else turns:
        spare = turn["copies"]
        if turn["kind"] is not None:
            price, letters = edits(turn["kind"], states[at])[states[at + 1]]
            role = ROLES[reply(states[at])]
            if letters[:1] == "I":
                repaired.append({"role": role, "text": ""})
                role = ROLES[reply(reply(states[at]))]
            if letters[-1:] == "K":
                repaired.append({"role": turn["role"], "text": turn["text"]})
            elif letters[-1:] == "R":
                repaired.append({"role": role, "text": turn["text"]})
            audit.append(letters)
            cost, at, spare = cost + price, at + 1, spare - 1
        audit.append("D" * spare)
        cost += DELETE * spare
    return {"cost": cost, "audit": "".join(audit), "repaired": repaired}


def mend_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 50):
            yield pa.RecordBatch.from_pylist(
                [row | mended(row["turns"], row["before"], row["after"]) for row in batch.slice(start, 50).to_pylist()], REPAIRED)


def marked_turns(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Distinct turns with their number of copies, and marks: of each known conversation, and before each text's first turn.

    Counting copies and finding first turns are aggregates that start in each task, so a turn, a text or a
    conversation may hold any share of the rows.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "key", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))))
    first = rows.groupBy("conv_id", "key").agg(F.min(F.struct(F.col("turn").isNotNull().alias("_numbered"), "turn")).alias("_first"))
    marks = first.select("conv_id", F.col("_first.turn").alias("turn"), "key", F.lit(FIRST_OF_TEXT).alias("mark"))
    if known is not None:
        ids = known.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        marks = marks.unionByName(ids.withColumn("mark", F.lit(CONVERSATION)), allowMissingColumns=True)
    full = rows.withColumns({
        "mark": F.lit(TURN_ROW), "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "truncated": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")})
    return full.unionByName(marks, allowMissingColumns=True)


def repaired_conversations(
    turns: DataFrame, known: DataFrame | None = None, most_turns: int = PIECE_TURNS, most_chars: int = PIECE_CHARS
) -> DataFrame:
    """Repair all conversations ``(conv_id, turn, role, text)``; one row per piece, ordered by ``part`` and ``place``.

    Returns ``cost``, ``audit`` (the edits' initials), ``repaired`` (the turns left, as role and text) and counts of
    what was wrong, to be added up over a conversation's pieces (``add_tally``). ``whole`` marks the only piece of one.
    Turns go by number, those without one first, and ties by a hash of role and text. A null role or text counts as
    one space. A null ``conv_id`` is a conversation too. Those listed in ``known`` come back even without turns.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "key", "mark"]
    ordered = marked_turns(turns, known).repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    path = new_work_dir(spark, "conversation-pieces")
    cut = ordered.select(*order, "role", "text", "copies", "blank", "truncated").mapInArrow(piece_cutter(most_turns, most_chars), _ddl(PIECES))
    cut.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(cut.schema).parquet(path)

    start, sound_end = F.lit(NOTHING), F.lit(None).cast("int")
    runs = stored.where("not whole").select("conv_id", "part", "run", "place", "steps", "run_steps")
    settle = "part int, run long, place long, before int, after int"
    # One row for each partition that a conversation reaches into, then one for each of its pieces there.
    reaches = runs.where("run_steps is not null").select(
        "conv_id", "part", "run", "place", F.col("run_steps").alias("steps"), start.alias("outer_before"), sound_end.alias("outer_after"))
    outer = reaches.groupBy("conv_id").applyInPandas(settled, settle).select(
        "part", "run", F.col("before").alias("outer_before"), F.col("after").alias("outer_after"))
    inner = runs.select("part", "run", "place", "steps").join(outer, ["part", "run"]).groupBy("part", "run").applyInPandas(settled, settle)
    states = materialize(inner.select("part", "place", "before", "after"), "conversation-states")

    kept = [name for name in REPAIRED.names if name not in ("cost", "audit", "repaired")]
    alone = stored.where("whole").select(*kept, "turns", start.alias("before"), sound_end.alias("after"))
    others = stored.where("not whole").join(states, ["part", "place"]).select(*kept, "turns", "before", "after")
    return alone.mapInArrow(mend_pieces, _ddl(REPAIRED)).withColumn("whole", F.lit(True)).unionByName(
        others.mapInArrow(mend_pieces, _ddl(REPAIRED)).withColumn("whole", F.lit(False)))


REPORT = pa.schema([("conv_id", pa.int64()), *TALLY, ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted pieces, whose texts pass by one at a time."""
    rows = (row for batch in batches for piece in range(len(batch)) for row in batch.slice(piece, 1).to_pylist())
    for conversation, group in groupby(rows, itemgetter("conv_id")):
        total, audit, digest, skip = None, [], hashlib.sha256(), 1
        for piece in group:
            audit.append(piece["audit"])
            # Each line comes with a line break before it, of which the first one goes.
            digest.update(piece["lines"][skip:].encode())
            skip = skip and not piece["lines"]
            if total is None:
                total = piece
            else:
                add_tally(total, piece)
                total["cost"] += piece["cost"]
        yield pa.RecordBatch.from_pylist([total | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], REPORT)


def repair_report(turns: DataFrame, known: DataFrame | None = None, **limits: int) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a checksum of what is left.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles don't follow each other. The
    checksum is that of all remaining turns as ``role:text``, joined by line breaks. See ``repaired_conversations``.
    """
    repaired = repaired_conversations(turns, known, **limits)
    line = lambda t: F.concat(t["role"], F.lit(":"), t["text"])
    report = [name for name in REPORT.names if name != "repaired_sha256"]
    whole = repaired.where("whole").select(
        *report, F.sha2(F.array_join(F.transform("repaired", line), "\n").cast("binary"), 256).alias("repaired_sha256"))
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(F.lit("\n"), line(t))), "")
    order = ["conv_id", "part", "place"]
    others = repaired.where("not whole").select(*report, "part", "place", lines.alias("lines")).repartition("conv_id").sortWithinPartitions(*order)
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turn_numbers"), F.lit(0))
    return whole.unionByName(others.mapInArrow(digest_pieces, _ddl(REPORT))).select(
        "conv_id", gaps.cast("long").alias("gaps"), *FAULTS, "illegal", "cost", "audit", "repaired_sha256")


def _ddl(schema: pa.Schema) -> str:
    names = {"int64": "long", "int32": "int", "bool": "boolean", "string": "string"}

    def kind(t: pa.DataType) -> str:
        if pa.types.is_list(t):
            return f"array<{kind(t.value_type)}>"
        if pa.types.is_struct(t):
            return "struct<" + ", ".join(f"{f.name}: {kind(f.type)}" for f in t) + ">"
        return names[str(t)]

    return ", ".join(f"{f.name} {kind(f.type)}" for f in schema)
