"""Ranked lexical search: the best documents for each query by BM25 in whole numbers.

Documents are indexed in shards. A term's list of documents is cut into blocks,
and the largest score that the list and each of its blocks can give is known
before they are unpacked. Per query, lists that together can't lift a document
into the best ones so far are not essential: only documents from the other
lists are looked at, and the block maxima of the lists left reject most of
these before any of their blocks is unpacked. The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.llm.words import Words, split_words, text_slices
from lumenstat.session import checkpoint_root

# Documents of a shard, and those that one block covers.
SHARD = 1 << 16
BLOCK = 1 << 11
# Terms of no query are left out by this many bits, whatever their number is.
BITS = 1 << 20
# Queries that a task answers together.
QUERIES = 256
# A term's lists are dealt over so many tasks.
SALTS = 32

INDEX = ("shard long, term string, n long, tokens long, blocks array<int>, starts array<int>, most array<int>, "
         "least array<int>, docs binary, times binary")


def _folded() -> np.ndarray:
    """What each byte becomes: ASCII letters lower-case, other ASCII characters but
    digits a space. Bytes of all other characters stay."""
    table = np.arange(256, dtype=np.uint8)
    for byte in range(128):
        table[byte] = ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    return table


FOLDED = _folded()


def split_terms(texts: pa.Array) -> Words:
    """Terms of each text: runs of ASCII letters and digits and all characters beyond
    ASCII, with A-Z in lower case. NULL has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]] if len(texts) else FOLDED[:0]
    offsets = (ends - ends[:1]).astype(np.int32)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return split_words(plain, lower=False)


def _bits(words: Words) -> np.ndarray:
    return (words.keys() % np.uint64(BITS)).astype(np.int64)


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query, term, repeats, bit) of each query's text."""
    for batch in text_slices(batches):
        words = split_terms(batch.column("text"))
        pairs, repeats = np.unique(words.rows * max(1, len(words.distinct)) + words.index, return_counts=True)
        row, term = np.divmod(pairs, max(1, len(words.distinct)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("query").take(pa.array(row)), words.distinct.take(pa.array(term)), pa.array(repeats),
             pa.array(_bits(words)[term])], names=["query", "term", "repeats", "bit"])


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(packed: bytes, size: int) -> np.ndarray:
    """Undo :func:`_narrow` for ``size`` numbers, as a view that is not yet unpacked."""
    return np.frombuffer(packed, f"u{len(packed) // size}" if size else np.uint8)


@dataclass
class Shard:
    """Documents that are being indexed together."""

    ids: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    terms: list[pa.Array] = field(default_factory=list)
    docs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, ids: np.ndarray, words: Words, wanted: np.ndarray) -> None:
        kept = wanted[_bits(words)][words.index] if len(words.index) else np.zeros(0, bool)
        many = max(1, len(words.distinct))
        pairs, times = np.unique(words.rows[kept] * many + words.index[kept], return_counts=True)
        self.ids.append(ids)
        self.lengths.append(words.lengths)
        self.terms.append(words.distinct.take(pa.array(pairs % many)).dictionary_encode())
        self.docs.append(self.size + pairs // many)
        self.times.append(times)
        self.size += len(ids)

    def rows(self, number: int) -> pd.DataFrame:
        """The shard's rows of the index. The one with an empty term has the ids and
        lengths of its documents."""
        ids, lengths = np.concatenate(self.ids), np.concatenate(self.lengths)
        rows = [(number, "", int((lengths > 0).sum()), int(lengths.sum()), [], [], [], [], ids.tobytes(),
                 lengths.astype(np.int64).tobytes())]
        terms = pa.chunked_array(self.terms).unify_dictionaries().combine_chunks()
        terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
        code, docs, times = terms.indices.to_numpy(), np.concatenate(self.docs), np.concatenate(self.times)
        order = np.argsort(code, kind="stable")
        code, docs, times, size = code[order], docs[order], times[order], lengths[docs[order]]
        # First posting of each block of each list.
        place = code.astype(np.int64) * (SHARD * 2 // BLOCK) + docs // BLOCK
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        most, least = (f.reduceat(v, first) if len(first) else v for f, v in ((np.maximum, times), (np.minimum, size)))
        lists = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        names = terms.dictionary.take(pa.array(code[lists])).to_pylist()
        for name, start, end in zip(names, lists, np.append(lists[1:], len(code))):
            a, b = np.searchsorted(first, [start, end])
            rows.append((number, name, end - start, 0, docs[first[a:b]] // BLOCK, first[a:b] - start, most[a:b], least[a:b],
                         (docs[start:end] % BLOCK).astype(np.uint16).tobytes(), _narrow(times[start:end])))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])


def build_index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Index ``docs`` (``id`` and ``text``) by all terms whose bit is ``wanted``, and some others."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        schema = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("tokens", pa.int64()),
                            *[(c, pa.list_(pa.int32())) for c in ("blocks", "starts", "most", "least")],
                            ("docs", pa.binary()), ("times", pa.binary())])

        def rows() -> Iterator[pa.RecordBatch]:
            yield from pa.Table.from_pandas(shard.rows(number), schema, preserve_index=False).to_batches(1024)

        for batch in text_slices(batches):
            shard.add(batch.column("id").to_numpy(), split_terms(batch.column("text")), sent.value)
            if shard.size >= SHARD:
                yield from rows()
                shard, number = Shard(), number + 1
        if shard.size:
            yield from rows()

    return docs.mapInArrow(index, INDEX)


@dataclass
class Best:
    """The ``k`` best documents of a query so far."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def floor(self) -> int:
        """The least score that can still come in; with a smaller id, an equal one can."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term with weight 1 adds to a document's score."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class Lists:
    """The lists of one shard, with the largest score of each block and list."""

    def __init__(self, rows: pd.DataFrame, docs: int, tokens: int) -> None:
        own = rows[rows["term"] == ""].iloc[0]
        self.ids = np.frombuffer(own["docs"], np.int64)
        self.norm = self._norm(np.frombuffer(own["times"], np.int64), docs, tokens)
        self.rows = rows[rows["term"] != ""].reset_index(drop=True)
        self.blocks = -(-len(self.ids) // BLOCK)
        self.bound = np.zeros((len(self.rows), self.blocks), np.int64)
        self.packed, self.weight = [], self.rows["weight"].to_numpy()
        for i, row in enumerate(self.rows.itertuples(index=False)):
            most, least = row.most.astype(np.int64), row.least.astype(np.int64)
            self.bound[i, row.blocks] = row.weight * _share(most, self._norm(least, docs, tokens))
            ends = np.append(row.starts, row.n)
            self.packed.append((np.frombuffer(row.docs, np.uint16), _wide(row.times, row.n),
                                dict(zip(row.blocks.tolist(), zip(ends.tolist(), ends[1:].tolist())))))
        self.largest = self.bound.max(axis=1, initial=0)

    @staticmethod
    def _norm(lengths: np.ndarray, docs: int, tokens: int) -> np.ndarray:
        return 75 + 25 * lengths * docs // tokens

    def unpack(self, which: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and scores there."""
        docs, times, parts = self.packed[which]
        start, end = parts[block]
        place = docs[start:end].astype(np.int64)
        return place, self.weight[which] * _share(times[start:end].astype(np.int64), self.norm[block * BLOCK + place])


def search_block(lists: Lists, block: int, which: np.ndarray, repeats: np.ndarray, best: Best, unpacked: dict) -> None:
    """Add the documents of one block that belong to a query's best. ``which`` are the
    query's lists, those with the largest scores last."""
    bound, floor = lists.bound[which, block] * repeats, best.floor
    if bound.sum() < floor:
        return

    def add(i: int) -> None:
        if which[i] not in unpacked:
            unpacked[which[i]] = lists.unpack(which[i], block)
        place, scores = unpacked[which[i]]
        total[place] += repeats[i] * scores

    total = np.zeros(BLOCK, np.int64)
    essential = int(np.searchsorted(np.cumsum(lists.largest[which] * repeats), floor))
    for i in range(essential, len(which)):
        if bound[i]:
            add(i)
    found = np.flatnonzero(total)
    left = int(bound[:essential].sum())
    for i in range(essential - 1, -1, -1):
        found = found[total[found] + left >= floor]
        if not len(found):
            return
        if bound[i]:
            add(i)
            left -= int(bound[i])
    found = found[total[found] >= floor]
    if len(found):
        best.add(total[found], lists.ids[block * BLOCK + found])


def search_shard(rows: pd.DataFrame, k: int, docs: int, tokens: int) -> pd.DataFrame:
    """The ``k`` best documents of a shard for each query that ``rows`` name in ``uses``."""
    lists = Lists(rows, docs, tokens)
    asked: dict[int, list[tuple[int, int]]] = {}
    for i, uses in enumerate(lists.rows["uses"]):
        for use in uses:
            asked.setdefault(use["query"], []).append((i, use["repeats"]))
    queries = []
    for query, terms in asked.items():
        which, repeats = np.array(terms, np.int64).T
        order = np.argsort(lists.largest[which] * repeats, kind="stable")
        queries.append((query, which[order], repeats[order], Best(k)))
    for block in range(lists.blocks):
        unpacked: dict = {}
        for _, which, repeats, best in queries:
            search_block(lists, block, which, repeats, best, unpacked)
    return pd.DataFrame({"query": np.repeat([q for q, *_ in queries], [len(b.ids) for *_, b in queries]).astype(np.int64),
                         "id": np.concatenate([np.zeros(0, np.int64), *(b.ids for *_, b in queries)]),
                         "score": np.concatenate([np.zeros(0, np.int64), *(b.scores for *_, b in queries)])})


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest BM25 scores for each query.

    Both tables have a ``text``; ``key`` is a whole number. Terms are runs of ASCII
    letters and digits and all characters beyond ASCII, with A-Z in lower case. Scores
    are whole numbers (k1 = 1.2, b = 0.25, in thousandths), so they and the ranks are
    exact; equal scores go to the smaller key. A term that repeats in a query counts
    as often. Returns ``item``, ``rank`` (from 1), ``key`` and ``score``.

    Documents without terms are never found, and a query without a known term gives
    no rows. NULL texts have no terms. Documents with a NULL key are left out. Each
    row of ``docs`` is a document; queries equal in item and text count once, and
    those equal in item alone are ranked apart. Other columns are dropped.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = queries.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct().withColumn(
        "query", F.xxhash64("item", "text"))
    terms = asked.select("query", "text").mapInArrow(query_terms, "query long, term string, repeats long, bit long")
    wanted = np.zeros(BITS, bool)
    wanted[terms.select("bit").distinct().toArrow()["bit"].to_numpy()] = True
    own = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    index = build_index(own, wanted).checkpoint()
    total = index.where("term = ''").agg(F.sum("n").alias("docs"), F.sum("tokens").alias("tokens")).first()
    docs_n, tokens = total["docs"] or 0, total["tokens"] or 1

    parts = -(-asked.count() // QUERIES)
    part = F.pmod("query", F.lit(max(1, parts))).alias("part")
    known = index.where("term != ''").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * docs_n + 2) / (2 * F.col("df") + 1))).alias("weight")
    uses = (terms.join(known, "term").groupBy(part, "term", weight)
            .agg(F.collect_list(F.struct("query", "repeats")).alias("uses")))
    every = spark.range(parts).select(F.col("id").alias("part"), F.lit("").alias("term"), F.lit(0).cast("long").alias("weight"),
                                      F.array().cast("array<struct<query: bigint, repeats: bigint>>").alias("uses"))
    uses = uses.union(every).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = index.withColumn("salt", F.pmod(F.xxhash64("shard"), F.lit(SALTS)).cast("int")).join(uses, ["term", "salt"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_shard(rows, k, docs_n, tokens)

    found = joined.groupBy("shard", "part").applyInPandas(search, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "item"), "query").select(
        F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
