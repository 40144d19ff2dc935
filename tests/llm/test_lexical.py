"""Ranked search against scores worked out term by term for every document."""

import math
import random
import re
from collections import Counter

import pytest

from lumenstat.llm import lexical

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in re.findall(TERM, text or "")]


def ranked(docs, queries, k):
    held = {i: Counter(terms(text)) for i, text in docs.items()}
    known = Counter(t for c in held.values() for t in c)
    n, total = sum(bool(c) for c in held.values()), sum(map(Counter.total, held.values()))
    out = []
    for item, text in queries.items():
        scores = {}
        for doc, counts in held.items():
            norm = 75 + 25 * counts.total() * n // total if total else 0
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * known[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * norm))
                for t in terms(text) if counts[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(out)


def some_tables(docs=400):
    """Made-up texts over few frequent and many rare words, with odd letters, copies and long texts."""
    pick = random.Random(11)
    words = ["the", "Of", "río", "ÉTÉ", "x9", "😀", *(f"w{i}" for i in range(300))]
    weights = [400 / (i + 1) for i in range(len(words))]

    def text(most):
        return pick.choice([" ", ", ", "\n", "\x00_"]).join(pick.choices(words, weights, k=pick.randrange(most)))
    texts = {i * 3: text(60) for i in range(docs)}
    texts |= {1: None, 2: "", 4: "...", 5: "the " * 5000, 7: texts[30], 8: texts[30], 10: texts[33]}
    return texts, {i: text(30) for i in range(40)} | {100: None, 101: "", 102: "unknownword", 103: texts[30], 104: "the the the"}


@pytest.mark.parametrize("shard,block,queries,k", [(1 << 16, 1 << 11, 256, 20), (64, 16, 7, 3)])
def test_ranks_equal_brute_force(spark, monkeypatch, shard, block, queries, k):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("QUERIES", queries)):
        monkeypatch.setattr(lexical, name, value)
    docs, asked = some_tables()
    found = lexical.rank_documents(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3),
                                   spark.createDataFrame(list(asked.items()), "item_id int, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, asked, k)


def test_blocks_are_rejected_before_they_are_unpacked(monkeypatch):
    # One document holds both rare terms; the frequent one is in all of them.
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(lexical, "BLOCK", 64)
    texts = ["rare other all"] + ["all and more"] * 5000
    shard = lexical.Shard()
    shard.add(np.arange(len(texts)), lexical.split_terms(pa.array(texts)), np.ones(lexical.BITS, bool))
    rows = shard.rows(0)
    rows["weight"] = rows["term"].map({"rare": 8000, "other": 8000, "all": 1}).fillna(1).astype(int)
    rows["uses"] = [[] if t in ("", "and", "more") else [{"query": 1, "repeats": 1}] for t in rows["term"]]
    unpacked, real = [], lexical.Lists.unpack
    monkeypatch.setattr(lexical.Lists, "unpack", lambda self, i, block: unpacked.append(block) or real(self, i, block))
    found = lexical.search_shard(rows, 1, len(texts), 3 * len(texts))
    assert found["id"].tolist() == [0] and set(unpacked) == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (None, "a", 3)], "doc_id long, text string, rank int")
    asked = spark.createDataFrame([(None, "a"), (7, "b b"), (7, "b b"), (7, "a")], "item_id long, text string")
    assert sorted(tuple(r)[1:3] for r in lexical.rank_documents(docs, asked).collect()) == [(1, 1)] * 3
    assert lexical.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical.rank_documents(docs, asked.limit(0)).count() == 0
