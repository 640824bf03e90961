"""Repair of conversations: the cheapest edits after which speakers take turns.

A repaired conversation is empty, or has at most one system turn and then user and
assistant turns in pairs. Keeping a turn is free, giving it another role costs 2, deleting
it 3, inserting an empty turn 2, and a truncated turn that stays costs 1. Blank and
duplicate turns are always deleted.

Each way through the edits weighs one whole number. Its high digits are the cost; its low
digits spell the edits' initials from the left, with zeros behind the last one. So the
least number is the cheapest way, and of equally cheap ones that with the least initials.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.llm.blocks import stored

LETTERS = " DIKR"  # delete, insert, keep, rerole: a letter's digit is its place here
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
INITIALS = "suax"  # x: any other role
FAULTS = ("none", "blank", "duplicate", "truncated")
FAR = 1 << 60
BLOCK = 256
AUDIT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=4096)
def _solve(codes: bytes, ends: tuple[int, ...], last: bool) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Least cost and edits of some turns from each state, given the cost of what follows.

    A code is 4 times the place of the initial in INITIALS plus the place of the fault.
    """
    width = 3 * (3 * len(codes) + 2)
    low = (1 << width) - 1

    def then(digit: int, cost: int, weight: int) -> int:
        return ((weight >> width) + cost << width) | digit << width - 3 | (weight & low) >> 3

    def inserts(weights: list[int]) -> list[int]:
        # Two inserts lead from any state to any other, so more are never cheapest.
        more = weights
        for _ in range(2):
            more = [min(w, then(INSERT, 2, more[NEXT[q]])) for q, w in enumerate(weights)]
        return more

    weights = [cost << width for cost in ends]
    if last:
        weights = inserts(weights)
    for code in reversed(codes):
        initial, fault = INITIALS[code >> 2], FAULTS[code & 3]
        step = [then(DELETE, 3, w) for w in weights]
        if fault in ("none", "truncated"):
            extra = int(fault == "truncated")
            for q in range(4):
                step[q] = min(step[q], then(REROLE, 2 + extra, weights[NEXT[q]]))
                if (q, initial) in KEPT:
                    step[q] = min(step[q], then(KEEP, extra, weights[KEPT[q, initial]]))
        weights = inserts(step)
    digits = [oct(w & low)[2:].zfill(width // 3).rstrip("0") for w in weights]
    return tuple(w >> width for w in weights), tuple("".join(LETTERS[int(d)] for d in text) for text in digits)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of a whole conversation and the initials of its edits.

    Turns are solved in blocks from the last to the first, so numbers stay short. Two ways
    through a block that cost the same differ within it: both hold one edit for each turn and
    end with it, and equal edits lead to equal states. So no block needs a later one's edits.
    """
    total, ends, solved = 0, (0, FAR, FAR, 0), []
    for at in reversed(range(0, max(1, len(codes)), BLOCK)):
        block = codes[at:at + BLOCK]
        costs, edits = _solve(block, ends, not solved)
        total += min(costs)
        ends = tuple(c - min(costs) for c in costs)
        solved.append((block, edits))
    state, audit = EMPTY, []
    for block, edits in reversed(solved):
        audit.append(edits[state])
        turns = iter(block)
        for letter in edits[state]:
            state = follow(letter, state, "" if letter == "I" else INITIALS[next(turns) >> 2])
    return total + ends[EMPTY], "".join(audit)


def follow(letter: str, state: int, initial: str) -> int:
    """The state after an edit of a turn with this initial."""
    return state if letter == "D" else KEPT[state, initial] if letter == "K" else NEXT[state]


def _turns(rows: DataFrame) -> DataFrame:
    """The turns with a digest of what was said, by which equal turns are told and ties ordered."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("said", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))


def conversation_audits(rows: DataFrame) -> DataFrame:
    """Faults of each conversation of ``rows`` (conv_id, turn, role, text) and its cheapest repair.

    Gives conv_id, gaps (turn numbers left out), blank, duplicate and truncated turns (each
    turn counts for its first fault), illegal (neighbours other than system-user, user-assistant
    and assistant-user), cost, and audit, the initials of the edits (Keep, Rerole, Delete,
    Insert) in order. Turns come by number, those without one first; equal numbers are ordered
    by role, then by a digest. A null text is blank, a null role is none of the three; rows with
    a null conv_id are one conversation. Other columns are ignored.

    One task reads a conversation through, as its edits are one text; it holds a byte for
    each turn.
    """
    end = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    initial = F.substring("role", 1, 1)
    again = F.expr("row_number() over (partition by conv_id, said order by turn) > 1")
    fault = F.when(F.col("end") == "", 1).when(again, 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marks = _turns(rows).select("conv_id", "turn", "role", "said", F.right(end, F.lit(1)).alias("end"), kind.alias("kind")).repartition("conv_id")
    marks = marks.select("conv_id", "turn", "role", "said", (F.col("kind") * 4 + fault).cast("tinyint").alias("code"))
    marks = marks.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "said").select("conv_id", "turn", "code")
    shape = AUDIT.format(id=marks.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in shape.split(", ")]

    def audit(conv_id, codes: bytearray, turns: list[int]) -> dict[str, object]:
        cost, edits = cheapest_edits(bytes(codes))
        speakers = bytes(codes).translate(bytes(ord(INITIALS[c >> 2 & 3]) for c in range(256)))
        faults = [sum(codes.count(4 * k + fault) for k in range(4)) for fault in (1, 2, 3)]
        legal = sum(speakers.count(pair) for pair in (b"su", b"ua", b"au"))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return dict(zip(names, [conv_id, min(gaps, (1 << 63) - 1), *faults, len(codes) - 1 - legal, cost, edits]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, codes, turns, schema = None, bytearray(), [], None
        for batch in batches:
            done = []
            schema = pa.schema([("conv_id", batch.schema.field(0).type), *[(n, pa.int64()) for n in names[1:-1]], ("audit", pa.string())])
            for conv_id, turn, code in zip(*[c.to_pylist() for c in batch.columns]):
                if codes and conv_id != now:
                    done.append(audit(now, codes, turns))
                    codes, turns = bytearray(), []
                now = conv_id
                codes.append(code)
                if turn is not None:  # least, greatest, distinct
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            yield pa.RecordBatch.from_pylist(done, schema)
        if codes:
            yield pa.RecordBatch.from_pylist([audit(now, codes, turns)], schema)

    return stored(marks.mapInArrow(run, shape), "audits")


def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the conversations after the edits of their ``audits``.

    ``place`` counts from 0. Each conversation lies in one partition, its turns in order.
    """
    turns = _turns(rows).withColumn("edits", F.lit(None).cast("string"))
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit("").alias("said"), F.col("audit").alias("edits"))
    both = turns.unionByName(edits).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("edits").isNull(), F.asc_nulls_first("turn"), "role", "said").select("conv_id", "role", "text", "edits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters, at, state, place, kind = None, "", 0, EMPTY, 0, None
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, place
            while letters[at:at + 1] == "I":
                state = NEXT[state]
                out.append((now, place, ROLES[state], ""))
                at, place = at + 1, place + 1

        def block() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, pa.int64(), pa.string(), pa.string()])], ["conv_id", "place", "role", "text"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, role, text, edits in zip(*[c.to_pylist() for c in batch.columns]):
                if edits is not None:
                    insert()
                    now, letters, at, state, place = conv_id, edits, 0, EMPTY, 0
                    continue
                insert()
                letter, at = letters[at], at + 1
                state = follow(letter, state, role[:1])
                if letter != "D":
                    out.append((conv_id, place, role if letter == "K" else ROLES[state], text))
                    place += 1
            yield block()
        insert()
        if out:
            yield block()

    return both.mapInArrow(run, f"conv_id {both.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of the ``role:text`` lines of conversations.

    ``turns`` is a result of ``repaired_turns``, whose order within partitions it relies on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
