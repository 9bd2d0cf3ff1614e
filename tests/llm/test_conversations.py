"""Conversation repair against an exhaustive search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from cartsignal.llm.conversations import conversation_audits, repaired_turns, transcript_digests

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
SPACE = " \t\n\x0b\x0c\r"


def brute(rows):
    """Faults, and the cheapest, then least audit by trying every combination of edits."""
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    for edits in product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        base = sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and f == "truncated") for e, f in zip(edits, faults))
        for places in product(range(3), repeat=len(rows) + 1):
            if sum(places) > 2:         # no cheapest repair of these short rows inserts more
                continue
            audit = "".join("I" * n + e for n, e in zip(places, [*edits, ""]))
            out, left = [], iter(rows)
            for e in audit:
                turn = next(left) if e != "I" else (None, "")
                if e != "D":
                    out.append((turn[0] if e == "K" else None, turn[1]))
            odd = len(out) % 2
            done = [(("assistant" if (i - odd) % 2 else "user") if role is None else role, text) for i, (role, text) in enumerate(out)]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in done)):
                here = (base + 5 * sum(places), audit, done)
                best = here if best is None else min(best, here)
    return faults, best


def audits(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    found = conversation_audits(turns).cache()
    repaired = {}
    for r in repaired_turns(turns, found).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired_turns(turns, found)).collect()}
    return {r["conv_id"]: r for r in found.collect()}, repaired, digests


def test_repairs_are_the_cheapest(spark):
    dice = random.Random(5)
    talks = {c: [(dice.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  dice.choice(["Yes.", "No!", "Why?", "and then", " \n", "", f"Number {dice.random()}."])) for _ in range(dice.randint(1, 4))]
             for c in range(120)}
    found, repaired, digests = audits(spark, [(c, t, *turn) for c, talk in talks.items() for t, turn in enumerate(talk)])
    for c, talk in talks.items():
        faults, (cost, audit, done) = brute(talk)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit), talk
        assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert repaired.get(c, []) == done
        if done:
            assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 7])
def test_long_conversations_are_aligned_by_many_tasks(spark, parts):
    """Repeats of a faulty piece whose repair is known, over many segments and ranges."""
    piece = [("user", "Hello {}."), ("assistant", "Hi {}."), ("assistant", ""), ("user", "More {}?"), ("user", "Yes {}.")]
    rows = [(1, 5 * k + i, role, text.format(k)) for k in range(200) for i, (role, text) in enumerate(piece)]
    rows += [(2, 0, "user", "Only one."), (2, 1, "assistant", "Right.")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found, repaired, _ = audits(spark, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[1]["audit"] == "KKDKR" * 200 and found[1]["cost"] == 600
    assert found[1]["blank"] == 200 and found[1]["illegal"] == 599 and found[1]["gaps"] == 0
    assert len(repaired[1]) == 800 and found[2]["audit"] == "KK"


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hi."), (3, None, None, None), (3, None, "user", "Well"),
            (4, 2, "user", "x" * 200_000 + "."), (4, 9, "assistant", "Fine."), (4, 9, "assistant", "Fine.")]
    found, repaired, _ = audits(spark, rows)
    assert found[None]["audit"] == "KK"
    assert (found[3]["audit"], found[3]["gaps"], found[3]["blank"], found[3]["truncated"]) == ("DD", 0, 1, 1)
    assert (found[4]["audit"], found[4]["gaps"], found[4]["duplicate"]) == ("KKD", 6, 1) and len(repaired[4][0][1]) == 200_001
    assert audits(spark, [])[0] == {}


def test_extra_columns_do_not_clash(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A.", 1, 2, 3), (1, 1, "assistant", "B.", 1, 2, 3)],
                                  SCHEMA + ", mark INT, fault INT, kind INT")
    found = conversation_audits(turns)
    assert [r["audit"] for r in found.collect()] == ["KK"] and repaired_turns(turns, found).count() == 2
