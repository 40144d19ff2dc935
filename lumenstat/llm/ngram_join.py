"""Joining documents whose word n-grams overlap (Jaccard similarity).

Each document's n-grams are hashed and reduced to a MinHash signature, cut
into bands; documents that agree on a whole band are candidates. Candidates
are verified on their full n-gram sets. Documents with equal sets are joined
first and count as one from then on, so groups of copies never multiply.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.components import connected
from lumenstat.llm.words import MIX, mixed, split_words, text_slices
from lumenstat.session import checkpoint_root

# Hashes in a band.
ROWS = 4

# Distinct sets of one cell, and about how many n-grams they have together. A
# large group of similar texts is cut into cells, and each pair of cells is
# compared in a task of its own.
CELL = 256
CELL_GRAMS = 1 << 20
# Text handled at once. Larger slices are no faster and leave more memory with the worker.
SLICE_BYTES = 2 << 20
# n-grams compared at once within a task.
COLUMNS = 4096


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` hashes that find a pair of just this similarity with
    probability ``recall``; more similar pairs are found more surely."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the distinct n-grams of all texts in a row, offsets of the
    texts). A text of fewer than ``n`` words has one n-gram, all its words;
    one without words has none."""
    words = split_words(texts)
    size, starts = words.lengths, words.starts
    # Zeros behind the last word let every place begin an n-gram.
    keys = np.append(words.keys()[words.index], np.zeros(n, np.uint64))
    total = np.zeros(len(keys) - n, np.uint64)
    for step in range(n):
        total = total * MIX + keys[step:len(total) + step]
    grams = mixed(total)
    full = size - n + 1
    for row in np.flatnonzero((full < 1) & (size > 0)):
        own = np.append(keys[starts[row]:starts[row + 1]], np.uint64(size[row]))
        grams[starts[row]] = mixed(np.bitwise_xor.reduce(mixed(own * (MIX + np.arange(len(own), dtype=np.uint64) * 2)),
                                                         keepdims=True))[0]
    full = np.maximum(full, size > 0)
    found = []
    for start, count in zip(starts.tolist(), full.tolist()):
        own = np.sort(grams[start:start + count])
        found.append(own[np.append(True, own[1:] != own[:-1])] if count > 1 else own)
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.cumsum([0, *map(len, found)])


def _signatures(grams: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band; texts must have n-grams."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    out = np.zeros((len(starts), bands), np.uint64)
    for i, seed in enumerate(seeds):
        low = np.minimum.reduceat(grams * seed, starts)
        out[:, i // rows] = mixed(out[:, i // rows] * MIX + low)
    return out


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))


def _sketches(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Fingerprint of the n-gram set and hash of each band, for texts with words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            grams, starts = ngram_sets(batch.column("text"), n)
            some = np.flatnonzero(np.diff(starts) > 0)
            if len(some):
                prints = [np.add.reduceat(mixed(grams ^ np.uint64(salt)), starts[some]) for salt in (0, 0x5BF03635)]
                hashes = _signatures(grams, starts[some], bands, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(some)), pa.array(np.diff(starts)[some]), *(pa.array(p.view(np.int64)) for p in prints),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()),
                                             pa.array(hashes.ravel().view(np.int64))),
                ], names=["id", "size", "print", "print2", "bands"])

    return texts.mapInArrow(sketch, "id long, size long, print long, print2 long, bands array<long>")


def _cells(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the distinct sets that share a band with another into cells of like
    sets. Returns (id, copies, cell) and the pairs of cells that share a band,
    as (pair, cell)."""
    bands = sets.select("id", "size", F.posexplode("bands").alias("band", "hash"))
    leads = bands.groupBy("band", "hash").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    members = bands.join(leads.drop("n"), ["band", "hash"]).checkpoint()
    homes = members.groupBy("id").agg(F.min("lead").alias("home"), F.any_value("size").alias("size"))
    parts = homes.groupBy("home").agg(
        F.greatest(F.ceil(F.count("*") / CELL), F.ceil(F.sum("size") / CELL_GRAMS)).alias("parts"))
    cells = homes.join(parts, "home").select(
        "id", F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("cell")).checkpoint()
    found = members.join(cells, "id").select("band", "hash", "cell").distinct()
    other = found.withColumnRenamed("cell", "cell2")
    pairs = found.join(other, ["band", "hash"]).where("cell <= cell2").select("cell", "cell2").distinct()
    pairs = pairs.select(F.xxhash64("cell", "cell2").alias("pair"),
                         F.explode(F.array_distinct(F.array("cell", "cell2"))).alias("cell"))
    return cells.join(sets.select("id", "copies"), "id"), pairs


def _with_grams(texts: DataFrame, n: int) -> DataFrame:
    """Replace the text by its distinct n-grams."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            found, starts = ngram_sets(batch.column("text"), n)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int64)))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, lists], names=[*rest.schema.names, "grams"])

    schema = texts.drop("text").withColumn("grams", F.array().cast("array<long>")).schema
    return texts.mapInArrow(grams, schema)


def _add_common(common: np.ndarray, grams: list[np.ndarray]) -> None:
    """Add the number of n-grams that each two sets share."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, column, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, columns, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((len(grams), min(COLUMNS, columns - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T


def _similar(grams: list[np.ndarray], threshold: float, split: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of sets with at least this Jaccard similarity. With
    ``split`` only pairs across that place are compared."""
    count = len(grams)
    size = np.array([len(g) for g in grams])
    common = np.zeros((count, count))
    # Sets are sorted, so those of long texts can be compared one range of hashes after the other.
    ranges = int(-(-size.sum() // CELL_GRAMS))
    edges = np.array([i * 2 ** 64 // ranges for i in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(g.view(np.uint64), edges), len(g)] for g in grams])
    for low, high in zip(cuts.T, cuts.T[1:]):
        _add_common(common, [g[a:b] for g, a, b in zip(grams, low, high)])
    union = size[:, None] + size[None, :] - common
    i, j = np.nonzero(np.triu(common >= threshold * union, 1))
    return (i[(i < split) & (j >= split)], j[(i < split) & (j >= split)]) if split else (i, j)


def _compare(threshold: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links of each set within a pair of cells, and the smallest set that
        they connect it to."""
        group = group.sort_values(["cell", "id"])
        ids, copies, cells = (group[c].to_numpy() for c in ("id", "copies", "cell"))
        split = int((cells == cells[0]).sum())
        i, j = _similar(group["grams"].tolist(), threshold, split if split < len(ids) else 0)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        found = pd.DataFrame({"id": ids, "other": root, "links": links.astype(np.int64)})
        return found[links > 0]
    return compare


def ngram_join(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
               recall: float = 0.9999) -> DataFrame:
    """Find all pairs of documents whose n-gram sets have a Jaccard similarity
    of at least ``threshold`` and return one row per document.

    Columns: ``key``, ``class_id`` (the smallest key among the documents that
    links connect, directly or through others) and ``n_links`` (documents the
    row is itself linked to, copies included). Words are runs of characters
    other than ASCII white space, with A-Z in lower case; a text shorter than
    ``n`` words is one n-gram. A document without words, or a NULL text, is a
    class of its own with no links. Rows with a NULL key have none and are left
    out; repeated keys give one row each.

    Bands and rows are chosen so that a pair at the threshold becomes a
    candidate with probability ``recall``.
    """
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs, key, text)
    sketches = _sketches(texts, n, bands_for(threshold, recall), ROWS).checkpoint()
    prints = ["print", "print2"]
    sets = sketches.groupBy(*prints).agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                         F.any_value("bands").alias("bands"), F.any_value("size").alias("size"))
    cells, pairs = _cells(sets)
    whole = _with_grams(texts.join(cells, "id").dropDuplicates(["id"]), n)
    found = (whole.join(pairs, "cell").groupBy("pair")
             .applyInPandas(_compare(threshold), "id long, other long, links long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = sets.drop("bands", "size").join(links, "id", "left").join(connected(found), "id", "left")
    linked = sketches.select("id", *prints).join(classes.select(
        *prints, F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), prints).drop(*prints)
    return (texts.select("id").join(linked.dropDuplicates(["id"]), "id", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class of :func:`ngram_join`, the one with the
    smallest key; columns unchanged. Rows with a NULL key are kept."""
    classes = ngram_join(docs, key, text, **options)
    drop = classes.where(F.col("class_id") != F.col(key)).select(key).distinct()
    return docs.join(drop, key, "left_anti").select(*docs.columns)
