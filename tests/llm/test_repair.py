"""Conversation repair against a search through all edits of small conversations."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lumenstat.llm import repair
from lumenstat.llm.jobs import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, letters, repaired turns) of the best edits, found from the front by
    keeping the best way to each state."""
    ways = {"": (0, "", ())}

    def put(ways, state, cost, letters, turns):
        if re.fullmatch("(s?(ua)*u?)?", state + turns[-1][0][0] if turns else ""):
            new = (cost, letters, turns)
            key = "" if not turns else turns[-1][0][0]
            if key not in ways or new < ways[key]:
                ways[key] = new

    def inserted(ways):
        out = dict(ways)
        for _ in range(4):
            for key, (cost, letters, turns) in list(out.items()):
                role = "assistant" if key == "u" else "user"
                put(out, "".join(t[0][0] for t in turns), cost + 2, letters + "I", turns + ((role, ""),))
        return out

    for role, text, fault in rows:
        new = {}
        for cost, letters, turns in inserted(ways).values():
            so_far = "".join(t[0][0] for t in turns)
            gone = (cost + 3, letters + "D", turns)
            key = turns[-1][0][0] if turns else ""
            new[key] = min(new.get(key, gone), gone)
            if fault in ("blank", "duplicate"):
                continue
            cut = fault == "truncated"
            if role and role[0] in "sua":
                put(new, so_far, cost + cut, letters + "K", turns + ((role, text),))
            for other in ("user", "assistant"):
                put(new, so_far, cost + 2 + cut, letters + "R", turns + ((other, text),))
        ways = new
    return min(way for key, way in inserted(ways).items() if key in ("", "a"))


def judged(rows):
    """Faults by their definition, of (role, text) rows in order."""
    seen, out = set(), []
    for role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen
                    else "truncated" if words[-1] not in ".!?" else None))
        seen.add((role, text))
    return out


def some_conversations(count=150, most=9):
    """Made-up turns with every fault, missing numbers and odd roles."""
    pick = random.Random(3)
    out = {}
    for conv in range(count):
        turns = sorted(pick.sample(range(20), pick.randrange(1, most)))
        out[conv] = [(t, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                      pick.choice([f"Yes {t}.", f"No {t}", "ok.", " \n", "", f"Why {t}? "])) for t in turns]
    return out


@pytest.mark.parametrize("block_bits", [1, 14])
def test_report_equals_the_search_through_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    chats = some_conversations()
    rows = spark.createDataFrame([(c, *turn) for c, turns in chats.items() for turn in turns], SCHEMA)
    found = {r["conv_id"]: r for r in repaired_conversations(rows, spark.range(len(chats) + 1).toDF("conv_id")).collect()}
    for conv, turns in chats.items():
        faults = judged([turn[1:] for turn in turns])
        cost, letters, repaired = cheapest(faults)
        got = found[conv]
        assert (got["cost"], got["audit"]) == (cost, letters), (turns, got)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert got[fault] == sum(f == fault for *_, f in faults)
        initials = [role[:1] for _, role, _ in turns]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got["gaps"] == turns[-1][0] - turns[0][0] + 1 - len(turns)
    empty = found[len(chats)]
    assert (empty["cost"], empty["audit"], empty["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())


def test_repeated_rows_nulls_and_no_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 0, "assistant", "Yes."), (1, 0, "assistant", "Yes."), (None, 1, None, None),
            (2, 5, "user", "Same."), (2, 6, "assistant", "Same."), (2, 9, "user", "Same.")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("own"))
    found = {r["conversation"]: r for r in repair.repair_report(repair.repair_conversations(frame)).collect()}
    assert {c: (r["audit"], r["duplicate"], r["blank"], r["gaps"]) for c, r in found.items()} == {
        1: ("KKD", 1, 0, 0), None: ("D", 0, 1, 0), 2: ("KKD", 1, 0, 2)}
    assert repair.repair_report(repair.repair_conversations(frame.limit(0))).count() == 0


def test_repaired_turns_are_sound(spark):
    chats = some_conversations(40)
    rows = spark.createDataFrame([(c, *turn) for c, turns in chats.items() for turn in turns], SCHEMA)
    turns = repair.repaired_turns(repair.repair_conversations(rows)).orderBy("conversation", "place", "part").collect()
    for conv, own in chats.items():
        got = [(r["role"], r["text"]) for r in turns if r["conversation"] == conv]
        assert tuple(got) == cheapest(judged([turn[1:] for turn in own]))[2]


def test_long_conversation_in_many_blocks(spark, monkeypatch):
    pick = random.Random(5)
    turns = [(i, pick.choice(["user", "assistant"]), pick.choice([f"Yes {i}.", f"No {i}", "ok."])) for i in range(3000)]
    rows = spark.createDataFrame([(7, *turn) for turn in turns], SCHEMA)
    monkeypatch.setattr(repair, "BLOCK_BITS", 6)
    got = repair.repair_report(repair.repair_conversations(rows)).first()
    cost, letters, _ = cheapest(judged([turn[1:] for turn in turns]))
    assert (got["cost"], got["audit"]) == (cost, letters)
