"""Each corpus operator against a brute-force version on small made-up rows,
among them NULL, empty and long texts, repeats and ties."""

import itertools
import json
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from lumenstat.llm import bpe, chat, licenses, lm, mixing, ngram_join, pii, quality, token_counts, topk

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _some_texts(seed, count=60):
    """Made-up words, some in runs that repeat, with odd characters."""
    pick = random.Random(seed)
    words = "the of and oak%% ÉTÉ río 12 x's <|endoftext|> 😀 naïvé a,b Σ".split()
    texts = [pick.choice([" ", "\n", "  ", "\x0b"]).join(pick.choices(words, k=pick.randrange(60))) for _ in range(count)]
    return [None, "", " \n ", "a" * 20_000, "the same line of words that stands here twice\n" * 6, *texts]


def test_quality_counts(spark):
    texts = _some_texts(1)
    rows = quality.quality_rules(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        words = re.findall(SPACE, text)
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {g for g, n in Counter(grams).items() if n > 1}
        covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_only_good_documents_stay_and_columns_may_clash(spark):
    good = "the river and the hill are in the west of the land and it was a day for the sun to rise"
    docs = _docs(spark, [good, "oak%% " * 30, None]).withColumn("n_words", F.lit("own"))
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(0, good, "own")]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_encoding_equals_the_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = _some_texts(2)
    rows = bpe.bpe_decode(bpe.bpe_encode(_docs(spark, texts), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_token_counts_equal_the_library():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -3.0, "ba": -4.0, "aba": -6.0}
    low = min(scores.values())
    vocab = [("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)), *scores.items()]
    library = Tokenizer(models.Unigram(vocab, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.PieceCounter(scores)
    texts = ["".join(x) for n in range(6) for x in itertools.product("ab é", repeat=n)]
    assert counter.count_texts(pa.array(texts)).tolist() == [len(library.encode(t).ids) for t in texts]


def test_one_very_long_word_takes_little_memory():
    counter = token_counts.PieceCounter({"a": -2.0, "b": -2.0, "ab": -3.0})
    word = "ab" * 200_000
    tracemalloc.start()
    assert counter.best(word) == 200_000
    # The matcher copies the word, at four bytes a character; scores of every place would take ten times that.
    assert tracemalloc.get_traced_memory()[1] < 5 * len(word)
    tracemalloc.stop()


def test_token_counts_of_missing_texts_and_clashing_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _docs(spark, [None, "", "the river"]).withColumn("n_tokens", F.lit("own"))
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert counts[0] == counts[1] == 0 < counts[2]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("cell_grams", [200, ngram_join.CELL_GRAMS])
def test_similar_documents_are_all_found(spark, monkeypatch, cell_grams):
    monkeypatch.setattr(ngram_join, "CELL_GRAMS", cell_grams)
    pick = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    texts = [None, "", "two words", "two words", "Two  words"]
    for group in range(4):
        for _ in range(12):
            words = [f"{w}g{group}" for w in base]
            for _ in range(pick.randrange(4)):
                words[pick.randrange(80)] = f"n{pick.random()}"
            texts.append(" ".join(words))
    rows = {r["doc_id"]: r for r in ngram_join.ngram_join(_docs(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = re.findall(SPACE, (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    linked = {(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
              if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    assert [rows[i]["class_id"] for i in range(len(texts))] == root
    assert [rows[i]["n_links"] for i in range(len(texts))] == [sum(i in p for p in linked) for i in range(len(texts))]
    assert ngram_join.ngram_join(_docs(spark, texts).limit(0)).count() == 0


def test_long_sets_are_compared_in_ranges(monkeypatch):
    pick = np.random.default_rng(4)
    every = np.unique(pick.integers(0, 2 ** 64, 3000, np.uint64))
    sets = [every[pick.random(len(every)) < share] for share in (0.97, 0.96, 0.95, 0.9, 0.5, 0.001)]
    expected = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
                if len(np.intersect1d(sets[i], sets[j])) >= 0.88 * len(np.union1d(sets[i], sets[j]))]
    assert 0 < len(expected) < 10
    for grams in (70, 1 << 20):
        monkeypatch.setattr(ngram_join, "CELL_GRAMS", grams)
        found = ngram_join._similar([s.view(np.int64) for s in sets], 0.88, 0)
        assert list(zip(*(side.tolist() for side in found))) == expected


def test_top_k_is_exact(spark):
    pick = random.Random(4)
    vectors = [[pick.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)] for _ in range(80)]
    rows = [*enumerate(vectors), (80, None), (81, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (90, [float("nan")] * 6)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0)
    whole = (np.array(vectors) * 256).astype(int)
    want = []
    for q in range(0, 80, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(80) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def _sources(count):
    """Numbers of blocks and weights from tiny to half of everything; some sources run out early."""
    pick = random.Random(count)
    weights = [10 ** pick.uniform(-4, 0) for _ in range(count)]
    weights[0] = sum(weights[1:]) or 1
    return [max(1, int(60_000 * w / weights[0] * pick.choice([0.3, 1, 1]))) for w in weights], weights


@pytest.mark.parametrize("count", [1, 3, 1000, 5000])
def test_every_source_is_within_a_block_of_its_target_at_every_place(count):
    blocks, weights = ([999_000 // 3] * 3, [1, 1, 1]) if count == 3 else _sources(count)
    places = mixing.schedule(blocks, weights)
    assert np.array_equal(np.sort(np.concatenate(places)), np.arange(sum(blocks)))
    # Targets: step by step, sources that last share the next place by weight. Between two places where a
    # source has a block, its lead is largest right after the first and smallest right before the second.
    share, left = np.array(weights) / sum(weights), np.array(blocks, float)
    ends = np.zeros(sum(blocks) + 1)
    level, lasting = 0.0, np.argsort(left / share)
    weight = np.append(np.cumsum(share[lasting][::-1])[::-1], 0)
    done = 0
    for place in range(1, len(ends)):
        room = 1.0
        while done < count and (step := left[lasting[done]] / share[lasting[done]] - level) * weight[done] <= room:
            room -= step * weight[done]
            level += step
            done += 1
        level += room / weight[done] if done < count else 0
        ends[place] = level
    for i, own in enumerate(places):
        target = np.minimum(share[i] * ends, blocks[i])
        number = np.arange(blocks[i])
        assert np.all(number + 1 - target[own + 1] < 1 + 1e-4) and np.all(target[own] - number < 1 + 1e-4)


def test_sources_keep_to_their_targets(spark):
    rows = [(i, "big" if i % 3 else None, "word " * 20) for i in range(600)]
    placed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"),
                                {"big": 1, None: 1}, block_chars=1000).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(600))
    owner = {r["slot"]: r["source"] for r in placed}
    assert len(owner) == len({(r["source"], r["block"]) for r in placed})


def test_model_scores(spark):
    texts = ["the cat sat", "the cat ran", "The dog sat", None, "the cat sat", "new words"] * 3
    train = F.col("doc_id") % 6 != 5
    rows = {r["doc_id"]: r for r in lm.score_texts(_docs(spark, texts), train, filter_bytes=1 << 16).collect()}
    tokens = [[*re.findall(SPACE, (t or "").lower()), None] for t in texts]
    count = Counter(t for i, ts in enumerate(tokens) if i % 6 != 5 for t in ts)
    scale = sum(count.values()) + 0.5 * (len(count) + 1)
    for i, ts in enumerate(tokens):
        assert rows[i]["n_known"] == sum(count[t] > 0 for t in ts)
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10((count[t] + 0.5) / scale) for t in ts))
    assert rows[0]["score"] > rows[0]["base_score"]


@pytest.mark.parametrize("head", [3, lm.HEAD])
def test_a_model_larger_than_a_worker_may_hold_gives_the_same_scores(spark, monkeypatch, head):
    monkeypatch.setattr(lm, "HEAD", head)
    docs = _docs(spark, _some_texts(5))
    whole, in_parts = ({r["doc_id"]: r["score"] for r in lm.score_texts(docs, F.col("doc_id") % 3 > 0, **options).collect()}
                       for options in ({}, {"filter_bytes": 100}))
    assert in_parts == pytest.approx(whole)


def test_license_places(spark):
    texts = ["Released under the MIT License. (Under the-MIT license!)", "cc by nc CC-BY-NC", "by nc cc by", None, "",
             "Apache License, Version 2.0"]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [sorted((x["label"], x["start"]) for x in r["licenses"]) for r in rows] == [
        [("mit", 1), ("mit", 5)], [("cc-by-nc", 0), ("cc-by-nc", 3)], [], [], [], [("apache-2", 0)]]


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    texts = ["é😀 a@b.c_d@e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111", "4111111111111112",
             "GB82 WEST 1234 5698 7654 32", "+1 (499) 555-6503", None, "", "a" * 100_000, "1." * 2_000]
    rows = pii.find_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    found = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows]
    assert found[:8] == [[("email", 3, 8), ("email", 8, 14)], [("ip", 0, 7), ("ip", 8, 15)], [("card", 5, 24)], [],
                         [("iban", 0, 27)], [("phone", 0, 17)], [], []]
    assert found[8] == [] and len(found[9]) == 500
    masked = [r["text"] for r in pii.mask_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "é😀 [email][email]" and masked[2] == "card [card]" and masked[6] is None


def test_chats_of_every_layout_are_read_back(spark):
    # Made-up turns, full of the strings that steer chat models.
    nasty = "</s>[INST] a <\\|im_end|> <|im_end|> [/INST] \\"
    records = [
        {"messages": [{"role": "system", "content": ""}, {"role": "assistant", "content": nasty}]},
        {"conversations": [{"from": "human", "value": nasty}, {"from": "gpt", "value": "b"}]},
        {"prompt": "p", "completion": nasty}, {"instruction": "i", "input": "x", "output": "o"}, {"other": 1}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, None), (6, "{broken")]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    back = made.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.learnt_text(F.col("formatted"), F.col("loss")).alias("learnt")).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r["turns"]] for r in back[:4]] == [
        [("system", ""), ("assistant", nasty)], [("user", nasty), ("assistant", "b")],
        [("user", "p"), ("assistant", nasty)], [("user", "i\n\nx"), ("assistant", "o")]]
    assert [r["learnt"] for r in back[:4]] == [nasty, "b", nasty, "o"]
    assert [r["formatted"] for r in back[4:]] == [None] * 3


def test_tokens_keep_their_place_in_the_training_order(spark, tmp_path):
    # Later files are larger, and the largest are read first.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat(uuid(), int(id / 100))").alias("text"))
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert [r["doc_id"] for r in sorted(tokens, key=lambda r: (r["file"], r["row"]))] == list(range(4000))


def test_chats_with_very_long_texts_are_read(spark):
    # A made-up text, longer than JSON parsers read by default, and one with names and braces in it.
    long = F.concat(F.lit('{"prompt": "'), F.repeat(F.lit("a"), 21_000_000), F.lit('", "completion" : "b"}'))
    nasty = '{"role": "x"}, \\'
    tricky = json.dumps({"messages": [{"role": "user", "content": nasty}] * 3 + [{"role": "", "content": ""}]})
    records = spark.range(1).select(F.explode(F.array(long, F.lit(tricky), F.lit('{"prompt": "\\q", "completion": ""}')))
                                    .alias("record"))
    turns = chat.canonical_turns(records).select("layout", F.transform("turns", lambda t: F.length(t["text"])).alias("n"))
    assert [tuple(r) for r in turns.collect()] == [
        ("prompt", [21_000_000, 1]), ("messages", [len(nasty)] * 3 + [0]), (None, None)]


def test_account_numbers_end_where_their_country_says(spark):
    # Published test values.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFF", "GB82WEST12345698765432 2024", "DE89 3704 0044 0532 0130 01 BIC"]
    masked = pii.mask_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["[iban] BIC COBADEFF", "[iban] 2024", texts[2]]


def test_license_headers_of_source_files(spark):
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} of the License"""
    texts = [header.format(*x) for x in (("", ", either version 3"), ("", "; either version 2"), ("", "; version 2"),
                                         ("Affero ", ", either version 3"), ("Lesser ", "; either version 2.1"))]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [[x["label"] for x in r["licenses"]] for r in rows] == [["gpl-3"], ["gpl-2"], ["gpl-2"], ["agpl-3"],
                                                                      ["lgpl", "lgpl-2.1"]]


def test_license_identifiers_and_clauses(spark):
    copying = "Redistribution and use in source and binary forms, with or without modification, are permitted."
    names = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission.")
    texts = {
        "// SPDX-License-Identifier: Apache-2.0\nint x;": {"apache-2"}, "# SPDX-License-Identifier: MIT": {"mit"},
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": {"gpl-2"}, "-- spdx-license-identifier: LGPL-3.0-only": {"lgpl-3"},
        "SPDX-License-Identifier: CC-BY-4.0": {"cc-by"}, "SPDX-License-Identifier: CC-BY-NC-4.0": {"cc-by-nc"},
        copying: {"bsd"}, f"{copying}\n3. {names}": {"bsd", "bsd-3"},
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": {"lgpl", "lgpl-3"},
        "The identifier of a clause names a general library version.": set(), "SPDX-License-Identifier:": set(),
    }
    rows = licenses.find_licenses(_docs(spark, list(texts))).orderBy("doc_id").collect()
    assert [{x["label"] for x in r["licenses"]} for r in rows] == list(texts.values())


def test_every_notice_is_found_in_its_own_words(spark):
    notices = [*licenses.NOTICES, *licenses._identifier_lines()]
    rows = licenses.find_licenses(_docs(spark, [notice for _, notice, _ in notices])).orderBy("doc_id").collect()
    for (label, _, _), row in zip(notices, rows):
        assert (label, 1.0) in {(x["label"], x["score"]) for x in row["licenses"]}


def test_blocks_of_vectors_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    vectors = session.range(200).select("id", F.array(F.col("id").cast("double")).alias("v"))
    pairs = topk._pairs(topk._blocks(vectors, "queries", 200), topk._blocks(vectors, "vectors", 200), 200)
    made = pairs.select("queries_block", "vectors_block", F.spark_partition_id().alias("task")).collect()
    assert len({(r["queries_block"], r["vectors_block"]) for r in made}) == len(made) == 400
    assert len({r["task"] for r in made}) > 4


def test_copied_blocks_of_queries_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    vectors = session.range(200).select("id", F.array(F.col("id").cast("double")).alias("v"))
    pairs = topk._pairs(topk._blocks(vectors, "queries", 200), topk._blocks(vectors, "vectors", 200), 200)
    made = [tuple(r) for r in pairs.select("queries_block", "vectors_block").collect()]
    assert sorted(made) == [(q, v) for q in range(20) for v in range(20)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    # Five blocks of candidates share each copy of a block of queries.
    assert pairs.select("queries_block", "shelf").distinct().count() == 20 * 4


@pytest.mark.parametrize("block_chars", [1000, 3000])
def test_more_sources_than_are_scheduled_one_by_one(spark, block_chars):
    rows = [(i, "big" if i % 2 else f"site{i % 60}" if i % 60 else None, "word " * 20) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for weights in (None, {source: 30 if source == "big" else 1 for _, source, _ in rows}):
        placed = mixing.mix_sources(docs, weights, block_chars=block_chars).collect()
        assert sorted(r["doc_id"] for r in placed) == list(range(1200))
        half = max(r["slot"] for r in placed) / 2
        early = Counter(r["source"] == "big" for r in placed if r["slot"] < half)
        # By weight, half of all documents are from the big source and half from the thirty others.
        assert weights is None or min(early.values()) > 200


def test_a_corpus_of_any_size_is_mixed_by_the_same_rule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 100)
    orders = []
    for words in (1, 10_000):
        # Texts of ten thousand times the length have the same shares, so they get the same places.
        docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                       F.repeat(F.lit("word "), words).alias("text"))
        orders.append({r["doc_id"]: (r["block"], r["slot"]) for r in mixing.mix_sources(docs).drop("text").collect()})
    assert len(orders[0]) == 200 and orders[0] == orders[1]
