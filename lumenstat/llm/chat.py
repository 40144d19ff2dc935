"""Formatting chat records of many layouts into one training format.

Datasets store conversations as messages, as prompt and completion or as
instruction and output. A record's layout is told by a fingerprint, a hash of
its nested field names, which selects a declared mapping to canonical turns.
The turns become one text with markers, and the assistant's words are the
parts of it to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.scans import chunks, cut, once, running

START, MIDDLE, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that steer common chat models. Inside a text a backslash behind their
# first character disarms them; one more is added where some stand already.
CONTROL = r"(?:\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
TURNS = "array<struct<role: string, text: string>>"
# A JSON string without its quotes, and equal objects in a row within a list.
STRING = r'(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+'
REPEATS = r"(?<=[\[,]\s{0,9})(\{[^{}\[\]]*+\})(?:\s*+,\s*+\1)++"
# The longest text a JSON parser may read; a column can't hold more.
LONGEST = str(2 ** 31 - 1)


@dataclass(frozen=True)
class Layout:
    """A record layout: its field names as a schema of nothing but names, the
    schema to parse it with and SQL that turns ``r``, the parsed record, into
    canonical turns."""

    name: str
    paths: str
    schema: str
    turns: str


LAYOUTS = (
    Layout("messages", "OBJECT<messages:ARRAY<OBJECT<content,role>>>",
           "messages array<struct<role: string, content: string>>",
           "transform(r.messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout("conversations", "OBJECT<conversations:ARRAY<OBJECT<from,value>>>",
           "conversations array<struct<`from`: string, value: string>>",
           "transform(r.conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
           "ELSE m.`from` END AS role, m.value AS text))"),
    Layout("prompt", "OBJECT<completion,prompt>", "prompt string, completion string",
           "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.completion AS text))"),
    Layout("instruction", "OBJECT<input,instruction,output>", "instruction string, input string, output string",
           "array(struct('user' AS role, concat_ws('\\n\\n', r.instruction, nullif(r.input, '')) AS text), "
           "struct('assistant' AS role, r.output AS text))"),
)


def escape(text: Column) -> Column:
    """Disarm the control strings in a text, reversibly."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={CONTROL})", "$1$2")


def layout_paths(record: Column) -> Column:
    """The nested field names of a JSON record, without the types of its values.

    The parser refuses large records, so it gets a copy with empty texts and
    without repeats."""
    emptied = F.regexp_replace(record, rf'("{STRING}"\s*+:)|("){STRING}(")', "$1$2$3")
    schema = F.schema_of_variant(F.try_parse_json(F.regexp_replace(emptied, REPEATS, "$1")))
    bare = F.regexp_replace(schema, r": (?!ARRAY<|OBJECT<)[A-Z]+(?:\([0-9,]+\))?", "")
    return F.regexp_replace(bare, r"([:,]) ", "$1")


def canonical_turns(records: DataFrame, record: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Add ``layout``, the name of each record's layout, and ``turns``, its
    (role, text) turns in order. Both are NULL for a record that is no JSON or
    has no declared layout. A NULL role or text becomes empty."""
    prints = records.withColumn("_print", F.xxhash64(layout_paths(F.col(record))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in layouts:
        is_it = F.col("_print") == F.xxhash64(F.lit(known.paths))
        parsed = F.from_json(record, known.schema, {"maxStringLen": LONGEST})
        prints = prints.withColumn(f"_{known.name}", F.when(is_it, parsed))
        layout = F.when(is_it, known.name).otherwise(layout)
        turns = F.when(is_it, F.expr(known.turns.replace("r.", f"`_{known.name}`."))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                   F.coalesce(t["text"], F.lit("")).alias("text")))
    return (prints.withColumn("layout", layout).withColumn("turns", filled)
            .drop("_print", *[f"_{known.name}" for known in layouts]))


def format_chats(records: DataFrame, record: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Format chat records for training.

    ``record`` is a JSON text in one of ``layouts``. Adds ``layout``,
    ``formatted`` (each turn as start marker, role, middle marker, text and end
    marker, with control strings inside disarmed) and ``loss``, the (start, end)
    places of the assistant's texts in it, in characters from 0. For a record of
    unknown layout ``formatted`` and ``loss`` are NULL; one without turns gives
    an empty text. Columns named like the added ones are replaced.
    """
    turned = canonical_turns(records, record, layouts)
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("learn")))
    turned = turned.withColumn("_parts", parts)
    lengths = F.transform("_parts", lambda p: F.length(p["head"]) + F.length(p["text"]) + len(STOP))

    def spans(starts: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            start = F.get(starts, i) + F.length(part["head"])
            return F.when(part["learn"], F.struct(start.alias("start"), (start + F.length(part["text"])).alias("end")))
        return F.filter(F.transform("_parts", span), lambda s: s.isNotNull())

    loss = F.when(F.col("_parts").isNotNull(), once(running(lengths), spans))
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(STOP))), "")
    return turned.withColumn("formatted", text).withColumn("loss", loss).drop("_parts", "turns")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda t: t != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))
    return F.transform(turns, turn)


def learnt_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return once(chunks(formatted), lambda pieces: F.array_join(F.transform(
        loss, lambda s: unescape(cut(pieces, s["start"], s["end"]))), ""))


def summarize_chats(records: DataFrame, key: str = "conv_id", record: str = "record") -> DataFrame:
    """Format chat records and read back what was written: number and digest of
    the turns, length and digest of the text to learn from, and total length."""
    made = format_chats(records, record)
    back = made.withColumn("_turns", read_turns(F.col("formatted"))).withColumn(
        "_learnt", learnt_text(F.col("formatted"), F.col("loss")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        key, F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
