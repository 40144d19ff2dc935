"""Repairing the order of speakers in conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn. Turns may be kept, given another role, deleted or inserted. A
dynamic program over the turns finds the cheapest edits: costs of the rest of
the conversation are worked out from the end, kept only at checkpoints a
square root of the turns apart, and worked out again from there while walking
forward. Long conversations are cut into blocks; between blocks only the costs
of four states pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from lumenstat.operators.common import join_null_safe
from lumenstat.session import checkpoint_root

# A block holds 2 to this power of turns at most.
BLOCK_BITS = 14
DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1
# What the sound part so far ends with, and the letters of these roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
MAY_FOLLOW = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NEVER = 1 << 30
# Costs after the last turn: a conversation ends empty or with an assistant.
END = (0, 2 * INSERT, INSERT, 0)
SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def _given(state: int) -> int:
    """The one role that an inserted or renamed turn can have after ``state``."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=1 << 16)
def step(code: int, after: Costs) -> tuple[int, Costs, tuple[tuple[str, int], ...]]:
    """One turn under the ``after`` costs of all that follows it.

    ``code`` is the turn's role, plus 4 if it is cut off and 8 if it must go.
    Returns the least of the costs before it, those costs less this least one,
    and for each state the edits with the ASCII-least letters (each a letter and
    the initial of the role) and the state after them.
    """
    role, cut, must_go = code & 3, CUT_OFF * (code >> 2 & 1), code >> 3

    def own(state: int) -> list[tuple[str, int, int]]:
        edits = [("D-", DELETE + after[state], state)]
        if not must_go:
            if role in MAY_FOLLOW[state]:
                edits.append((f"K{ROLES[role][0]}", cut + after[role], role))
            new = _given(state)
            edits.append((f"R{ROLES[new][0]}", RENAME + cut + after[new], new))
        return edits

    choices = [own(state) for state in range(4)]
    alone = [min(cost for _, cost, _ in edits) for edits in choices]
    costs = alone
    for _ in range(3):
        costs = [min(alone[s], INSERT + costs[_given(s)]) for s in range(4)]

    moves = []
    for state in range(4):
        made = ""
        while costs[state] < NEVER:
            new = _given(state)
            edits = [*choices[state], (f"I{ROLES[new][0]}", INSERT + costs[new], new)]
            edit, _, new = min(e for e in edits if e[1] == costs[state])
            made, state = made + edit, new
            if edit[0] != "I":
                break
        moves.append((made, state))
    least = min(costs)
    return least, tuple(min(c - least, NEVER) for c in costs), tuple(moves)


def costs_before(codes: Sequence[int], after: Costs) -> tuple[int, Costs]:
    """(least cost, costs less this one) before some turns, given those after them."""
    total = 0
    for code in reversed(codes):
        least, after, _ = step(code, after)
        total += least
    return total, after


def walk(codes: Sequence[int], after: Costs) -> list[tuple[int, list[str]]]:
    """For each state before some turns, the state after them and the edits of each
    turn. Costs are stored at every checkpoint only, and between two of them worked
    out again on the way."""
    stride = isqrt(len(codes)) + 1
    starts = range(0, len(codes), stride)
    stored = [after]
    for start in reversed(starts):
        stored.append(costs_before(codes[start:start + stride], stored[-1])[1])
    stored.reverse()
    states, edits = list(range(4)), [[] for _ in range(4)]
    for start, after in zip(starts, stored[1:]):
        moves = []
        for code in reversed(codes[start:start + stride]):
            _, after, move = step(code, after)
            moves.append(move)
        for move in reversed(moves):
            for path in range(4):
                made, states[path] = move[states[path]]
                edits[path].append(made)
    return list(zip(states, edits))


@F.pandas_udf(ArrayType(LongType()))
def _block_costs(codes: pd.Series) -> pd.Series:
    """Cost of getting through a block, from each state to each: 16 numbers."""
    def table(codes: Sequence[int]) -> list[int]:
        columns = []
        for end in range(4):
            total, costs = costs_before(codes, tuple(0 if s == end else NEVER for s in range(4)))
            columns.append([total + c if c < NEVER else NEVER for c in costs])
        return [columns[end][start] for start in range(4) for end in range(4)]
    return codes.map(lambda c: table(c.tolist()))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_after(blocks: pd.Series) -> pd.Series:
    """From the block costs of a conversation in order, the costs after each block."""
    def backward(tables: Sequence[Sequence[int]]) -> list[Costs]:
        after, out = END, []
        for table in reversed([[int(x) for x in t] for t in tables]):
            out.append(after)
            costs = [min(table[4 * s + e] + after[e] for e in range(4)) for s in range(4)]
            after = tuple(min(c - min(costs), NEVER) for c in costs)
        return out[::-1]
    return blocks.map(backward)


@F.pandas_udf(ArrayType(StringType()))
def _block_walks(codes: pd.Series, after: pd.Series) -> pd.Series:
    """For each state before a block, the state after it, a colon and the edits of
    each turn, with commas between turns."""
    return pd.Series([[f"{state}:{','.join(edits)}" for state, edits in walk(c.tolist(), tuple(a.tolist()))]
                      for c, a in zip(codes, after)])


@F.pandas_udf(ArrayType(IntegerType()))
def _states(exits: pd.Series) -> pd.Series:
    """The states before each block of a conversation, then the last one. ``exits``
    has for each block a digit for the state after it, by the state before."""
    def forward(blocks: Sequence[str]) -> list[int]:
        states = [NOTHING]
        for digits in blocks:
            states.append(int(digits[states[-1]]))
        return states
    return exits.map(forward)


def _ordered(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct rows with their number of ``copies``, their ``fault`` and their
    ``place``. Places of a conversation follow its order. They differ in steps of 1
    within a block, which is the place without its last bits."""
    lines = (rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
             .groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies"))
             .withColumn("digest", F.md5("text")))
    said = ["conversation", "role", "digest"]
    firsts = lines.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"))
    bare = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(bare == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    order = ["conversation", "turn", "role", "digest"]
    return (join_null_safe(lines, firsts, said).withColumn("fault", fault)
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("first", "digest")
            .withColumn("place", F.monotonically_increasing_id()).checkpoint())


def _by_conversation(blocks: DataFrame, value: str, listed: Column) -> DataFrame:
    """Lists of a ``value`` for all blocks of a conversation in order, as ``listed``
    returns them, dealt back to the blocks (``first``, ``item``, ``last``)."""
    whole = blocks.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("first", value))).alias("blocks"))
    whole = whole.select("blocks.first", F.col(f"blocks.{value}").alias("values")).withColumn("items", listed)
    return whole.select(F.posexplode("first").alias("at", "first"), "items").select(
        "first", F.get("items", F.col("at")).alias("item"), F.get("items", F.col("at") + 1).alias("next"))


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits that turn each conversation into a sound one.

    Turns are ordered by ``turn`` (NULL first), then by role and a digest of the
    text. Of a turn's faults the first counts: ``blank`` (white space alone),
    ``duplicate`` (role and text stood there before) or ``truncated`` (ends without
    a full stop, question or exclamation mark). A role is told by its initial.
    Keeping a turn is free, another role (user or assistant) costs 2, deleting 3
    and inserting an empty turn 2; a truncated turn that stays costs 1. Blank and
    duplicate turns go. Of equally cheap edits those with the ASCII-least letters
    are taken.

    Returns ``conversation``, ``turn``, ``role``, ``text``, ``copies`` (equal rows, of which
    all but the first are deleted), ``fault``, ``place`` (the order of turns), ``edits``
    and ``closing``. Edits are pairs of a letter (Keep, Rename, Delete, Insert) and
    the initial of the resulting role; insertions stand before the turn, or in
    ``closing`` after the last one. NULL roles and texts count as empty, and a NULL
    conversation is one of its own. Other columns are dropped.
    """
    checkpoint_root(rows.sparkSession)
    ordered = _ordered(rows, conversation, turn, role, text)
    initial = F.substring("role", 1, 1)
    code = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
            + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0))
    steps = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = (ordered.groupBy("conversation", F.shiftright("place", BLOCK_BITS)).agg(steps.alias("steps"))
              .select("conversation", F.col("steps")[0]["place"].alias("first"), F.col("steps.code").alias("codes")))
    after = _by_conversation(blocks.withColumn("costs", _block_costs("codes")), "costs", _costs_after("values"))
    walked = (blocks.join(after.select("first", F.col("item").alias("after")), "first")
              .select("conversation", "first", _block_walks("codes", "after").alias("walks")).checkpoint())
    exits = F.array_join(F.transform("walks", lambda w: F.substring(w, 1, 1)), "")
    states = _by_conversation(walked.withColumn("exits", exits), "exits", _states("values"))
    own = F.split(F.substring(F.get("walks", F.col("item")), F.lit(3), F.length(F.get("walks", F.col("item")))), ",")
    ends = walked.groupBy("conversation").agg(F.max("first").alias("first")).select("first", F.lit(True).alias("ends"))
    closing = F.when(F.col("ends") & (F.col("next") == USER), "Ia").when(F.col("ends") & (F.col("next") == SYSTEM), "IuIa")
    edits = (walked.join(states, "first").join(ends, "first", "left")
             .select("first", closing.alias("closing"), F.size(own).alias("size"), F.posexplode(own).alias("at", "edits"))
             .select((F.col("first") + F.col("at")).alias("place"), "edits",
                     F.when(F.col("at") + 1 == F.col("size"), F.col("closing")).alias("closing")))
    return ordered.join(edits, "place").select(
        "conversation", "turn", "role", "text", "copies", "fault", "place", "edits",
        F.coalesce("closing", F.lit("")).alias("closing"))


def repaired_turns(edits: DataFrame) -> DataFrame:
    """The sound conversations that the ``edits`` of :func:`repair_conversations` make:
    ``conversation``, ``place`` and ``part`` (their order), ``role`` and ``text``."""
    def turns(edits: str) -> Column:
        return F.transform(F.regexp_extract_all(edits, F.lit(".."), F.lit(0)), lambda e: F.struct(
            F.substring(e, 1, 1).alias("edit"), F.when(F.substring(e, 2, 1) == "u", "user").otherwise("assistant").alias("role")))
    made = edits.select("conversation", "place", "role", "text",
                        F.posexplode(F.concat(turns("edits"), turns("closing"))).alias("part", "made"))
    return made.where("made.edit != 'D'").select(
        "conversation", "place", "part", F.when(F.col("made.edit") == "K", F.col("role")).otherwise(F.col("made.role")).alias("role"),
        F.when(F.col("made.edit") == "I", "").otherwise(F.col("text")).alias("text"))


class _Report:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self, conversation) -> None:
        self.found = {"conversation": conversation, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.turns, self.lowest, self.turn = 0, None, None
        self.before, self.audit, self.empty, self.digest = None, [], True, hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str, copies: int, fault: str | None, edits: str, closing: str) -> None:
        if turn is not None and turn != self.turn:
            self.turns, self.turn = self.turns + 1, turn
            self.lowest = turn if self.lowest is None else self.lowest
        if fault:
            self.found[fault] += 1
        self.found["blank" if fault == "blank" else "duplicate"] += copies - 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.found["illegal"] += 1
        self.found["illegal"] += copies - 1
        self.before = role[:1]
        for edit, initial in zip(edits[::2] + closing[::2], edits[1::2] + closing[1::2]):
            self.found["cost"] += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit]
            if edit in "KR" and fault == "truncated":
                self.found["cost"] += CUT_OFF
            if edit != "D":
                name = role if edit == "K" else "user" if initial == "u" else "assistant"
                self.digest.update(f"{'' if self.empty else chr(10)}{name}:{'' if edit == 'I' else text}".encode())
                self.empty = False
        self.found["cost"] += DELETE * (copies - 1)
        self.audit += [edits[::2], "D" * (copies - 1), closing[::2]]

    def row(self) -> dict:
        gaps = self.turn - self.lowest + 1 - self.turns if self.turns else 0
        return self.found | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation about the ``edits`` of :func:`repair_conversations`:
    missing turn numbers (``gaps``), number of turns with each fault, neighbours
    whose roles can't follow each other (``illegal``), ``cost``, the letters of all edits
    (``audit``) and a digest of the repaired turns.

    A digest is made in order, so the turns of one conversation pass through one
    task, one batch at a time."""
    kind = edits.schema["conversation"].dataType.simpleString()
    names = ["turn", "role", "text", "copies", "fault", "edits", "closing"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conversation"), *[(c, pa.int64()) for c in COUNTS],
                                          ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ["conversation", *names])):
                if now is None or now.found["conversation"] != conversation:
                    done += [now.row()] if now else []
                    now = _Report(conversation)
                now.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    sorted_edits = edits.repartition("conversation").sortWithinPartitions("conversation", "place")
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return sorted_edits.select("conversation", *names).mapInArrow(
        report, f"conversation {kind}, {columns}, audit string, repaired_sha256 string")
