"""Merkle trees of texts against a comparison of the texts' own pieces."""

import random
import re

from pyspark.sql import functions as F

from lumenstat.llm import merkle
from lumenstat.llm.jobs import compare_versions


def _text(pick, lines):
    """Made-up prose, with lines that repeat and lines that are blank."""
    words = "river hill land sun day oak ÉTÉ río 😀 and of the".split()
    made = [" ".join(pick.choices(words, k=pick.randrange(25))) + pick.choice([".", ",", "", ";"]) for _ in range(lines)]
    return pick.choice(["\n", "\n\n", " "]).join(pick.choices(made, k=lines))


def _pairs():
    pick = random.Random(7)
    texts = [_text(pick, n) for n in [1, 2, 5, 20, 60, 150] * 6]
    pairs = [(a, a[:len(a) * 3 // 4] + b[:len(a) // 4], b) for a, b in zip(texts, texts[1:])]
    return pairs + [(None, "", None), ("", None, "a"), ("a", "a", ""), ("x" * 5000, "x" * 5001, "\n" * 5000)]


def test_pieces_cover_every_text():
    for texts in _pairs():
        for text in texts:
            assert "".join(re.findall(merkle.PIECE, text or "")) == (text or "")


def test_likeness_and_first_change(spark):
    pairs = _pairs()
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)],
                                 "doc_id long, text string, edited string, next_text string")
    for row in compare_versions(docs).collect():
        own, edited, after = (x or "" for x in pairs[row["doc_id"]])
        assert row["n_chars"] == len(own)
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (own == edited)
        for near, other in ((row["near_edited"], edited), (row["near_next"], after)):
            a, b = (set(re.findall(merkle.PIECE, x)) for x in (own, other))
            assert near == (1.0 if own == other else 2 * len(a & b) / (len(a) + len(b)))
        lines = [re.findall(r"[^\n]*\n|[^\n]+", x) for x in (own, edited)]
        changed = [i for i in range(max(map(len, lines))) if lines[0][i:i + 1] != lines[1][i:i + 1]]
        assert row["first_changed_line"] == (changed[0] + 1 if changed else None)


def test_work_grows_with_the_text(spark):
    # A long text whose lines are all the same, and one without any line or punctuation mark.
    texts = spark.range(1).select(F.explode(F.array(F.repeat(F.lit("all the same here\n"), 200_000),
                                                    F.repeat(F.lit("word "), 500_000))).alias("text"))
    trees = texts.select(merkle.merkle_tree("text").alias("a"), merkle.merkle_tree(F.concat("text", F.lit("!"))).alias("b"))
    near = trees.select(merkle.likeness(F.col("a"), F.col("b")).alias("n"), merkle.first_change(F.col("a"), F.col("b")).alias("l"))
    assert [r["l"] for r in near.collect()] == [200_001, 1]


def test_rows_with_other_columns_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "a", "b", "own")] * 2, "doc_id long, text string, edited string, next_text string, root string")
    assert compare_versions(docs).count() == 2
    assert compare_versions(docs.limit(0)).count() == 0
