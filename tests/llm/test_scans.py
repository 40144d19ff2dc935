"""Running totals and cuts against Python's own, and texts with very many spans."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from lumenstat.llm import chat, pii, scans


def test_running_totals_and_cuts(spark):
    pick = random.Random(1)
    rows = [(i, [pick.randrange(-5, 9) for _ in range(n)]) for i, n in enumerate([0, 1, 2, 3, 8, 9, 10, 99, 100, 101, 5000])]
    df = spark.createDataFrame(rows, "id int, x array<int>")
    got = df.select("x", scans.running(F.col("x")).alias("sum"), scans.running(F.col("x"), F.greatest).alias("max")).collect()
    for r in got:
        assert r["sum"] == list(itertools.accumulate(r["x"], initial=0))[:-1]
        assert r["max"] == list(itertools.accumulate(r["x"], max, initial=0))[:-1]
    text = "".join(pick.choices("ab é😀\n", k=5000))
    spans = [(0, 5000), (0, 0), (5000, 5000), (1023, 1025), (1024, 2048), (4999, 5000), (7, 3000)]
    df = spark.createDataFrame([(text, *s) for s in spans], "t string, a int, b int")
    cut = df.select("a", "b", scans.cut(scans.chunks(F.col("t")), F.col("a"), F.col("b")).alias("c")).collect()
    assert [r["c"] for r in cut] == [text[r["a"]:r["b"]] for r in cut]


@pytest.mark.parametrize("kind", ["addresses", "turns"])
def test_a_hundred_thousand_spans_in_one_text(spark, kind):
    # Made-up addresses and chat turns. Work in the square of their number would take hours.
    start = time.monotonic()
    if kind == "addresses":
        text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.concat(F.lit("é a"), i, F.lit("@b.org"))), ", ")
        masked = pii.mask_personal_data(spark.range(1).select(text.alias("text"))).first()["text"]
        assert masked == ", ".join(["é [email]"] * 100_000)
    else:
        turns = F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.struct(
            F.when(i % 2 == 0, "assistant").otherwise("user").alias("role"), F.concat(F.lit("turn "), i).alias("content")))
        made = chat.format_chats(spark.range(1).select(F.to_json(F.struct(turns.alias("messages"))).alias("record")))
        learnt = made.select(chat.learnt_text(F.col("formatted"), F.col("loss")).alias("t")).first()["t"]
        assert learnt == "".join(f"turn {i}" for i in range(2, 100_001, 2))
    assert time.monotonic() - start < 120
