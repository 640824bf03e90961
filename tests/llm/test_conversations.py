"""Repair of conversations against trying all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

from tillpace.llm.conversations import cheapest_edits, conversation_audits, conversation_digests, repaired_turns

SPACE = " \t\n\x0b\f\r"


def plain(turns):
    """(blank, duplicate, truncated, illegal, cost, audit, lines) of sorted (role, text)."""
    faults, seen = [], set()
    for turn in turns:
        end = turn[1].rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else "")
        seen.add(turn)
    best = None
    inserts = [["", "u", "a", "ua", "au"]] * (len(turns) + 1)
    edits = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]
    for added in itertools.product(*inserts):
        for chosen in itertools.product(*edits):
            cost, audit, roles, lines = 0, "", "", []
            for k, new in enumerate(added):
                cost, audit, roles = cost + 2 * len(new), audit + "I" * len(new), roles + new
                lines += [{"u": "user:", "a": "assistant:"}[c] for c in new]
                if k < len(turns):
                    edit, (role, text) = chosen[k], turns[k]
                    audit += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit != "D" and faults[k] == "truncated")
                    if edit != "D":
                        role = {"K": role, "Ru": "user", "Ra": "assistant"}[edit]
                        roles += role[:1] or "-"
                        lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, *best


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(3)
    talks = {i: [(rng.choice(["system", "user", "assistant", "tool", "user", "assistant", ""]), rng.choice(["One.", "Two!", "Three ", "four? \n", " \t", "é.", ""])) for _ in range(rng.randrange(1, 5))]
             for i in range(60)}
    rows = [(i, k, role, text, 0) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(5)
    audits = conversation_audits(df)
    digests = {r.conv_id: r.digest for r in conversation_digests(repaired_turns(df, audits)).collect()}
    got = {r.conv_id: r for r in audits.collect()}
    assert len(got) == len(talks)
    for i, turns in talks.items():
        blank, duplicate, truncated, illegal, cost, audit, lines = plain(turns)
        r = got[i]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (0, blank, duplicate, truncated, illegal, cost, audit), turns
        assert digests.get(i) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    rng = random.Random(4)
    for _ in range(40):
        codes = bytes(rng.randrange(16) for _ in range(rng.randrange(60)))
        monkeypatch.setattr("tillpace.llm.conversations.BLOCK", 1000)
        whole = cheapest_edits(codes)
        monkeypatch.setattr("tillpace.llm.conversations.BLOCK", 7)
        assert cheapest_edits(codes) == whole


def test_missing_values_equal_turns_and_empty_table(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 7, "user", "Hi."), (1, 7, "assistant", "Yes."), (1, 9, "user", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_audits(df).collect()}
    assert got == {None: (0, 1, 0, 0, 0, 3, "D"), 1: (1, 1, 1, 0, 1, 6, "KKDD")}
    assert [(r.place, r.role, r.text) for r in repaired_turns(df, conversation_audits(df)).collect()] == [(0, "user", "Hi."), (1, "assistant", "Yes.")]
    none = conversation_audits(df.limit(0))
    assert none.count() == 0 and conversation_digests(repaired_turns(df.limit(0), none)).count() == 0
