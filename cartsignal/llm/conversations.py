"""Repair of conversation structure.

A sound conversation has an optional system turn, then user and assistant turns in strict
alternation, the assistant last: (s?(ua)+)? in the roles' initials. Turns are aligned to
that string at every feasible length by Wagner and Fischer's edit distance, and the
cheapest alignment is the repair. An incumbent repair bounds the cost, and with it the band
of the matrix that is filled (Ukkonen). Its edits, in order, are the audit:

* K keeps a turn; this costs 5 if its text breaks off;
* R gives it the role user or assistant, for 1 more;
* D deletes it, for 2, which blank and repeated turns require;
* I inserts an empty user or assistant turn, for 5.

Long conversations are cut into segments. What a segment passes on is the best audit from
each place in the pattern to each other, so segments on different executors fit together.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SEGMENT = 24        # turns aligned at once
BATCH = 2_000       # rows that a task returns at once

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

Turn = tuple[str, bool, int]            # role's initial, whether it must go, cost of keeping it
Best = dict[int, tuple[int, str]]       # cost and audit by length of the pattern, or by place in it


def align(turns: list[Turn], pattern: str, bound: int) -> Best:
    """The cheapest edits, of equals the least audit, that turn the turns into each length of the pattern.

    Repairs that cost more than `bound` are left out. `pattern` holds the first character and the
    two that then alternate. Equal edits of the same turns cost the same, so no audit is the
    beginning of one that it ties with, and the least audit of a part stays the least of the whole.
    """
    first, odd, even = pattern
    target = lambda j: first if j == 1 else (even if j % 2 else odd)
    line: Best = {0: (0, "")}
    if first != "s":
        line |= {j: (5 * j, "I" * j) for j in range(1, bound // 5 + 1)}
    for i, (initial, must_go, keep) in enumerate(turns, start=1):
        below: Best = {}
        for j in range(max(0, i - bound // 2), i + bound // 5 + 1):
            options = []
            if j in line:
                options.append((line[j][0] + 2, line[j][1] + "D"))
            role = target(j)
            if j and not must_go and j - 1 in line and (initial == role or role != "s"):
                cost, audit = line[j - 1]
                options.append((cost + keep, audit + "K") if initial == role else (cost + keep + 1, audit + "R"))
            if j and role != "s" and j - 1 in below:
                options.append((below[j - 1][0] + 5, below[j - 1][1] + "I"))
            if options and min(options)[0] <= bound:
                below[j] = min(options)
        line = below
    return line


def _incumbent(turns: list[Turn], pattern: str) -> int:
    """The cost of a repair that ends at any wanted place: delete what must go, rename what doesn't fit."""
    cost, at = 0, 0
    for initial, must_go, keep in turns:
        if must_go or (at == 0 and pattern[0] == "s" != initial):
            cost += 2
            continue
        cost += keep + (initial != (pattern[0] if at == 0 else pattern[2 - at % 2]))
        at += 1
    return min(cost, 2 * len(turns) + 5) + 10


def passages(turns: list[Turn], place: int) -> Best:
    """The best repair of a segment that begins at a place in the pattern, by the place where it ends."""
    found = {place: (2 * len(turns), "D" * len(turns))}

    def offer(end: int, best: tuple[int, str]) -> None:
        found[end] = min(found.get(end, best), best)

    pattern = "aua" if place == USER else "uau"
    for length, best in align(turns, pattern, _incumbent(turns, pattern)).items():
        if length:
            offer(USER if (length % 2 == 0) == (place == USER) else ASSISTANT, best)
    heads = [i for i, (initial, must_go, _) in enumerate(turns) if initial == "s" and not must_go]
    if place == START and heads:
        for i in heads:
            offer(SYSTEM, (2 * len(turns) - 2 + turns[i][2], "D" * i + "K" + "D" * (len(turns) - i - 1)))
        for length, best in align(turns, "sua", _incumbent(turns, "sua")).items():
            if length > 1:
                offer(ASSISTANT if length % 2 else USER, best)
    return found


class Repair:
    """Best audits of the turns seen so far, from one place in the pattern to every place."""

    def __init__(self, place: int):
        self.settled, self.open = [], {place: (0, "")}

    def add(self, steps: dict[int, Best]) -> None:
        """Go on with a segment, given its passages from every place."""
        found: Best = {}
        for place, (cost, audit) in self.open.items():
            for end, (more, edits) in steps.get(place, {}).items():
                best = (cost + more, audit + edits)
                found[end] = min(found.get(end, best), best)
        shared = os.path.commonprefix([audit for _, audit in found.values()])
        self.settled.append(shared)
        self.open = {end: (cost, audit[len(shared):]) for end, (cost, audit) in found.items()}

    def result(self) -> Best:
        return {end: (cost, "".join([*self.settled, audit])) for end, (cost, audit) in self.open.items()}


ORDER = ["conv_id", "turn", "role", "mark"]
PARTS = """conv_id long, part int, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long,
    last_turn long, first_role string, last_role string, steps array<struct<begin int, end int, cost long, audit string>>"""


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_STEP = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PART_SCHEMA = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), *((c, pa.int64()) for c in (
    "blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn")), ("first_role", pa.string()),
    ("last_role", pa.string()), ("steps", _STEP)])

_SOUND = {"su", "ua", "au"}


def _align_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each conversation's turns of one sorted partition.

    Only the first conversation may have begun in an earlier partition, so only its
    turns are aligned from every place in the pattern.
    """
    def parts() -> Iterator[dict]:
        number = TaskContext.get().partitionId()
        for at, (conv, rows) in enumerate(groupby(_records(batches), key=lambda r: r["conv_id"])):
            told = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
            told |= {"conv_id": conv, "part": number, "first_turn": None, "last_turn": None, "first_role": None}
            repairs = {place: Repair(place) for place in (range(4) if at == 0 else [START])}
            held, role = [], None

            def settle() -> None:
                places = {place for repair in repairs.values() for place in repair.open}
                steps = {place: passages(held, place) for place in places}
                for repair in repairs.values():
                    repair.add(steps)
                held.clear()

            for r in rows:
                if r["fault"]:
                    told[r["fault"]] += 1
                if r["turn"] is not None and r["turn"] != told["last_turn"]:
                    told["turns"] += 1
                    told["last_turn"] = r["turn"]
                    told["first_turn"] = r["turn"] if told["first_turn"] is None else told["first_turn"]
                initial = r["role"][:1]
                if role is None:
                    told["first_role"] = initial
                elif role + initial not in _SOUND:
                    told["illegal"] += 1
                role = initial
                held.append((initial, r["fault"] in ("blank", "duplicate"), 5 * (r["fault"] == "truncated")))
                if len(held) == SEGMENT:
                    settle()
            settle()
            steps = [{"begin": begin, "end": end, "cost": cost, "audit": audit}
                     for begin, repair in repairs.items() for end, (cost, audit) in repair.result().items()]
            yield told | {"last_role": role, "steps": steps}

    return _batches(parts(), _PART_SCHEMA)


_AUDIT_SCHEMA = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _join_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the parts of each conversation together, in order."""
    def audits() -> Iterator[dict]:
        for conv, parts in groupby(_records(batches), key=lambda r: r["conv_id"]):
            repair, whole = Repair(START), None
            for part in parts:
                steps: dict[int, Best] = {}
                for s in part["steps"]:
                    steps.setdefault(s["begin"], {})[s["end"]] = (s["cost"], s["audit"])
                repair.add(steps)
                if whole is None:
                    whole = part
                    continue
                for c in ("blank", "duplicate", "truncated", "illegal", "turns"):
                    whole[c] += part[c]
                whole["illegal"] += whole["last_role"] + part["first_role"] not in _SOUND
                whole["turns"] -= whole["last_turn"] is not None and whole["last_turn"] == part["first_turn"]
                if whole["first_turn"] is None:
                    whole["first_turn"] = part["first_turn"]
                whole["last_turn"] = part["last_turn"] if part["last_turn"] is not None else whole["last_turn"]
                whole["last_role"] = part["last_role"]
            ends = repair.result()
            cost, audit = min(ends[place] for place in (START, ASSISTANT) if place in ends)
            missing = 0 if whole["last_turn"] is None else whole["last_turn"] - whole["first_turn"] + 1 - whole["turns"]
            yield {"conv_id": conv, "gaps": missing, "cost": cost, "audit": audit} | {
                c: whole[c] for c in ("blank", "duplicate", "truncated", "illegal")}

    return _batches(audits(), _AUDIT_SCHEMA)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with nulls as empty texts, and `mark`, which tells texts apart."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("mark"))


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend its structure.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    `turn`, nulls first; equal ones by role and text. The first fault of a turn counts: blank
    (only white space), duplicate (role and text as in an earlier turn) or truncated (the last
    character that isn't white space is none of .!?). Returns one row per conversation: conv_id;
    gaps, the turn numbers missing between the first and the last; blank, duplicate, truncated;
    illegal, the adjacent turns whose roles don't follow each other; cost and audit of the repair.

    A null role or text counts as empty, and rows without conv_id as one conversation.
    Turns travel without their texts, sorted and cut into ranges of about equal size, so a very
    long conversation is aligned by many tasks; the last step reads one row for each of its ranges.
    """
    rows = _marked(turns)
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    again = F.row_number().over(W.partitionBy("conv_id", "role", "mark").orderBy("turn")) > 1
    rows = rows.select(*ORDER, last.alias("last")).withColumn("again", again)
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    ranges = rows.select(*ORDER, fault.alias("fault")).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    parts = ranges.drop("mark").mapInArrow(_align_parts, PARTS)
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_join_parts, schema)


_TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                          ("text", pa.string())])


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, its first row, to the turns that follow."""
    def edited() -> Iterator[dict]:
        for conv, rows in groupby(_records(batches), key=lambda r: r["conv_id"]):
            audit, place = next(rows)["audit"], 0
            odd = (len(audit) - audit.count("D")) % 2       # then a system turn comes first
            for edit in audit:
                turn = {"role": None, "text": ""} if edit == "I" else next(rows)
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else ("assistant" if (place - odd) % 2 else "user")
                yield {"conv_id": conv, "place": place, "edit": edit, "role": role, "text": turn["text"]}
                place += 1

    return _batches(edited(), _TURN_SCHEMA)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the repairs of conversation_audits: conv_id, place from 0, edit, role and text.

    Each partition holds whole conversations, in order; a conversation is read turn by turn, never held.
    """
    head = audits.select("conv_id", F.lit(0).alias("kind"), "audit")
    both = head.unionByName(_marked(turns).withColumn("kind", F.lit(1)), allowMissingColumns=True)
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "mark")
    return placed.select("conv_id", "audit", "role", "text").mapInArrow(
        _edit, "conv_id long, place long, edit string, role string, text string")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[dict]:
        for conv, rows in groupby(_records(batches), key=lambda r: r["conv_id"]):
            told = hashlib.sha256()
            for r in rows:
                told.update(f"{chr(10) if r['place'] else ''}{r['role']}:{r['text']}".encode())
            yield {"conv_id": conv, "sha256": told.hexdigest()}

    return _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines: conv_id, sha256.

    `repaired` is the direct result of repaired_turns, whose partitions hold the turns in order.
    """
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
