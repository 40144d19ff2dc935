"""Scoring texts with a smoothed bigram model kept in Bloom filters.

Counts are gathered over the whole training part. Their logarithms are
quantised, and a word or pair of level q is entered into a filter once for
each level up to q; scoring asks for level 1, 2 and so on until one is absent.
Keys are dealt into segments, each with a filter as large as its entries need.
Workers hold as many segments at a time as fit a fixed size, and texts are
scored in one pass for each such part of the model. The most frequent words
have exact counts, and so have all words behind ``base_score``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.words import MIX, Words, mixed, row_sums, split_words, text_slices
from lumenstat.session import checkpoint_root

# Words whose exact counts are sent to every worker; the others are joined.
HEAD = 1 << 19
# Training tokens whose n-grams are counted together, about.
SEGMENT_TOKENS = 1 << 20
# Segments come in multiples of this number, to spread small corpora too.
SPREAD = 16
# Text handled at once.
SLICE_BYTES = 4 << 20
# Counts grow by this factor from one level to the next.
BASE = 1.5
HASHES = 4
BITS_PER_ENTRY = 8
END = np.uint64(0xE5D00D5E17A9C3B1)
PRIOR = 20.0
# The bits of a key that tell its segment.
LOW = np.uint64(0xFFFFFFFF)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, index of each token among them, offsets): the words of
    each text, then one end."""
    words: Words = split_words(texts)
    starts = words.starts + np.arange(len(words.starts))
    index = np.full(starts[-1], len(words.distinct), np.int32)
    real = np.ones(len(index), bool)
    real[starts[1:] - 1] = False
    index[real] = words.index
    return np.append(words.keys(), END), index, starts


def _pairs(distinct: np.ndarray, index: np.ndarray, starts: np.ndarray, is_head: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; a text begins after an end.

    The pairs of a rare word fall into the word's own segment, so its count is
    at hand with theirs. Those of frequent words, whose counts every worker
    knows, are spread over all segments."""
    keys = distinct[index]
    before = np.roll(keys, 1)
    before[starts[:-1]] = END
    pairs = mixed(before * MIX + keys)
    return np.where(is_head[index], pairs, pairs & ~LOW | keys & LOW)


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys & LOW) % np.uint64(segments)).astype(np.int64)


def _head_counts(distinct: np.ndarray, head: np.ndarray, head_n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each word is a frequent one, its exact count or else 0)."""
    if not len(head):
        return np.zeros(len(distinct), bool), np.zeros(len(distinct), np.int64)
    at = np.minimum(np.searchsorted(head, distinct), len(head) - 1)
    is_head = head[at] == distinct
    return is_head, np.where(is_head, head_n[at], 0)


def _with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _level(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(count) / np.log(BASE) + 1e-9).astype(np.int64)


def _count_at(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level, on a log scale; 0 for 0."""
    return np.where(level > 0, np.maximum(1, BASE ** (level - 0.5)) * (level > 1) + (level == 1), 0.0)


def _places(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Bits of each entry within a filter of ``size`` bits."""
    first = mixed(keys + np.full(1, level, np.uint64) * MIX)
    second = mixed(first) | np.uint64(1)
    for i in range(HASHES):
        yield ((first + np.uint64(i) * second) >> np.uint64(11)) % size


@dataclass
class ModelPart:
    """The filters of some segments, one behind the other. ``size`` has the bits
    of each segment's filter and ``start`` the place of its first; ``own`` tells
    the segments that belong to this part, among them those without entries."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray
    own: np.ndarray

    def owns(self, keys: np.ndarray) -> np.ndarray:
        return self.own[_segment(keys, len(self.own))]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each key that this part owns."""
        distinct, back = np.unique(keys, return_inverse=True)
        segment = _segment(distinct, len(self.own))
        start, size = self.start[segment], self.size[segment]
        level, alive, asked = np.zeros(len(distinct), np.int64), np.flatnonzero(size), 1
        while len(alive):
            present = np.ones(len(alive), bool)
            for place in _places(distinct[alive], asked, size[alive]):
                place = place + start[alive]
                present &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            alive = alive[present]
            level[alive] = asked
            asked += 1
        return _count_at(level)[back]


def _segment_filter(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one segment and enter each key into the segment's
    filter, once for each level."""
    keys, back = np.unique(np.concatenate(group["keys"].to_list()), return_inverse=True)
    level = _level(np.bincount(back, np.concatenate(group["counts"].to_list())))
    keys = keys.view(np.uint64)
    bits = np.zeros(8 * -(-int(level.sum()) * BITS_PER_ENTRY // 8), bool)
    for step in range(1, level.max() + 1):
        keys, level = keys[level >= step], level[level >= step]
        for place in _places(keys, step, np.uint64(len(bits))):
            bits[place] = True
    return pd.DataFrame({"segment": group["segment"].iloc[:1].to_numpy(),
                         "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def fit_model(docs: DataFrame, tokens: int, head: Broadcast, part_bytes: int,
              text: str = "text") -> Iterator[ModelPart]:
    """Count the rarer words and all word pairs of ``docs`` and give the model in
    parts of about ``part_bytes``. ``tokens`` is their number of tokens and
    ``head`` holds the frequent words and their counts."""
    segments = SPREAD * (1 + tokens // (SEGMENT_TOKENS * SPREAD))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE_BYTES):
            distinct, index, starts = _tokens(batch.column(text))
            is_head, _ = _head_counts(distinct, *head.value)
            pairs, pair_times = _with_counts(_pairs(distinct, index, starts, is_head))
            found = np.concatenate([distinct, pairs])
            times = np.concatenate([np.where(is_head, 0, np.bincount(index, minlength=len(distinct))), pair_times])
            found, times = found[times > 0], times[times > 0]
            segment = _segment(found, segments)
            order = np.argsort(segment, kind="stable")
            own, ends = np.unique(segment[order], return_index=True)
            ends = pa.array(np.append(ends, len(order)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(own), pa.ListArray.from_arrays(ends, pa.array(found[order].view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(times[order].astype(np.int32)))],
                names=["segment", "keys", "counts"])

    filters = (docs.select(text).mapInArrow(count, "segment long, keys array<long>, counts array<int>")
               .groupBy("segment").applyInPandas(_segment_filter, "segment long, bits binary").checkpoint())
    left = np.ones(segments, bool)

    def part(rows: list, own: np.ndarray) -> ModelPart:
        start, size = np.zeros(segments, np.uint64), np.zeros(segments, np.uint64)
        at = [r["segment"] for r in rows]
        size[at] = [8 * len(r["bits"]) for r in rows]
        start[at] = np.cumsum(size[at]) - size[at]
        return ModelPart(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8), start, size, own)

    rows, held = [], 0
    for row in filters.toLocalIterator():
        if rows and held + len(row["bits"]) > part_bytes:
            own = np.zeros(segments, bool)
            own[[r["segment"] for r in rows]] = True
            left &= ~own
            yield part(rows, own)
            rows, held = [], 0
        rows.append(row)
        held += len(row["bits"])
    yield part(rows, left)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, n): how often each word of ``docs``, and the end of a text, occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE_BYTES):
            distinct, index, _ = _tokens(batch.column(text))
            times = np.bincount(index, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct[times > 0].view(np.int64)), pa.array(times[times > 0])],
                                             names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(least count, keys, counts) of the most frequent words, HEAD at most."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["words"] for r in counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words")).collect()}
    least, room = max(sizes, default=0) + 1, HEAD
    while sizes.get(least - 1, 0) <= room and least > 0:
        least -= 1
        room -= sizes.get(least, 0)
    head = counts.where(F.col("n") >= 2 ** least).toArrow()
    keys = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return 2 ** least, keys[order], head["n"].to_numpy()[order]


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                filter_bytes: int = 32 << 20) -> DataFrame:
    """Score every text with a model learnt from the rows that ``train`` selects.

    Tokens are words (runs of characters other than ASCII white space, A-Z in
    lower case) and one end per text; a NULL text is an end alone. Columns:
    ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under exact smoothed
    word counts) and ``score`` (under the bigram model in the filters, each pair
    backed by its word). Rows equal in key and text give one row. Without
    training rows every token is unknown.

    A worker holds about ``filter_bytes`` of the model at a time. A larger model
    takes more passes over ``docs``, with the same scores.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    chosen = docs.where(train)
    counts = word_counts(chosen, text).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, scale = total["tokens"], total["tokens"] + 0.5 * (total["words"] + 1)
    least, head, head_n = _frequent(counts)
    sent = spark.sparkContext.broadcast((head, head_n))

    parts = [spark.sparkContext.broadcast(part) for part in fit_model(chosen, tokens, sent, filter_bytes, text)]

    def scorer(part: Broadcast, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Score under one part of the model; the first pass also gives all that needs no filter."""
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = part.value
            for batch in text_slices(batches, text, SLICE_BYTES):
                distinct, index, starts = _tokens(batch.column(text))
                rows = np.repeat(np.arange(batch.num_rows), np.diff(starts))
                is_head, head_times = _head_counts(distinct, *sent.value)
                # The model: each pair's count, with the word's own probability as prior. A pair is divided by the
                # count of its first word; over a text these are the same words as the second ones.
                pairs = _pairs(distinct, index, starts, is_head)
                own, rarer = np.flatnonzero(model.owns(pairs)), np.flatnonzero(~is_head & model.owns(distinct))
                alone = head_times.astype(float)
                alone[rarer] = model.counts(distinct[rarer])
                alone = alone[index[own]]
                chance = np.zeros(len(index))
                chance[own] = np.log10((model.counts(pairs[own]) + PRIOR * (alone + 0.5) / scale) / (alone + PRIOR))
                # Exact counts of frequent words; rarer ones leave as rows to be joined.
                exact = np.where(is_head & first, np.log10(head_times + 0.5), 0.0)[index]
                known, left = (is_head & first)[index], (~is_head & first)[index]
                rare, times = _with_counts(rows[left] * len(distinct) + index[left])
                rare = rare // len(distinct), distinct[rare % len(distinct)]
                none = np.zeros(len(times))
                owner = np.concatenate([np.arange(batch.num_rows), rare[0]])
                place = batch.column(key).take(pa.array(owner)), batch.column("print").take(pa.array(owner))
                spread = mixed(distinct[index[starts[:-1]]] + starts[:-1].astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    *place, pa.array(np.concatenate([spread, rare[1]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(batch.num_rows, np.int64), times])),
                    *(pa.array(np.concatenate([row_sums(v, starts), none.astype(v.dtype)]))
                      for v in (np.full(len(index), first, np.int64), known.astype(np.int64), exact, chance)),
                    pa.array(np.concatenate([np.full(batch.num_rows, first, np.int64), none.astype(np.int64)])),
                ], names=["id", "print", "word", "times", "n_tokens", "n_known", "exact", "score", "copies"])
        return score

    id_type = docs.schema[key].dataType.simpleString()
    schema = (f"id {id_type}, print long, word long, times long, n_tokens long, n_known long, exact double, "
              "score double, copies long")
    texts = docs.select(key, text, F.xxhash64(text).alias("print"))
    scored = reduce(DataFrame.union, [texts.mapInArrow(scorer(part, i == 0), schema) for i, part in enumerate(parts)])
    rare = counts.where(F.col("n") < least)
    n, copies = F.coalesce("n", F.lit(0)), F.sum("copies")
    return (scored.join(rare, "word", "left").groupBy("id", "print").agg(
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_known"),
        (F.sum(F.col("exact") + F.col("times") * F.log10(n + 0.5)) / copies).alias("exact"),
        (F.sum("score") / copies).alias("score"))
        .select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                (F.col("exact") - F.col("n_tokens") * float(np.log10(scale))).alias("base_score"), "score"))
