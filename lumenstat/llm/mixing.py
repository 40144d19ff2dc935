"""Mixing sources to target weights.

The corpus is put into a training order: each source's documents are dealt
into blocks, and the blocks of all sources are interleaved so that every
stretch of the order holds the sources in their target proportions. Each block
has a release time and a deadline, between which its source's share of the
order passes from one whole block to the next; at each step the released block
with the earliest deadline comes next. No source is then ever a whole block
ahead of or behind its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks that a corpus of any size is dealt into, besides the last one of each source.
BLOCKS = 1 << 16


def _order_times(blocks: np.ndarray, weights: np.ndarray, level: np.ndarray) -> np.ndarray:
    """How many blocks stand in the ideal order when each source that lasts has given
    ``level`` times its weight, and the others all their blocks."""
    ends = blocks / weights
    order = np.argsort(ends)
    given = np.append(0, np.cumsum(blocks[order]))
    lasting = np.append(np.cumsum(weights[order][::-1])[::-1], 0)
    at = np.searchsorted(ends[order], level, side="right")
    return given[at] + level * lasting[at]


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> list[np.ndarray]:
    """The places of each source's blocks in the order. ``blocks`` are their numbers of
    blocks, 1 at least, and ``weights`` their positive target weights, which need
    not be whole or add up to anything. A source that has given all its blocks
    leaves its share to the others."""
    blocks, weights = np.asarray(blocks, np.int64), np.asarray(weights, float) / np.sum(weights)
    starts = np.cumsum(blocks) - blocks
    source = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(source)) - starts[source]
    # Times are sums of doubles: those next to a whole number are that number.
    release, deadline = (np.round(_order_times(blocks, weights, n / weights[source]), 6) for n in (number, number + 1))
    release, deadline = np.floor(release).astype(np.int64), np.ceil(deadline).astype(np.int64)
    waiting = np.argsort(release, kind="stable").tolist()
    released, urgent = release[waiting].tolist(), list(zip(deadline.tolist(), range(len(source))))
    ready: list[tuple[int, int]] = []
    place, seen = np.zeros(len(source), np.int64), 0
    for now in range(len(source)):
        while seen < len(waiting) and (released[seen] <= now or not ready):
            heapq.heappush(ready, urgent[waiting[seen]])
            seen += 1
        place[heapq.heappop(ready)[1]] = now
    # Blocks of one source have rising deadlines, so their places rise too.
    return np.split(place, starts[1:])


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.7,
                source: str = "source", key: str = "doc_id", text: str = "text",
                block_chars: int | None = None) -> DataFrame:
    """Add each document's place in the training order: ``block`` (from 0, within
    its source) and ``slot`` (from 0, place of the block among all blocks).

    Documents are dealt at random, by a hash of their key, into blocks of
    about ``block_chars`` characters, by default a ``BLOCKS``-th of the corpus, so a
    source of any size is spread evenly and no source is gathered in one task.
    ``weights`` names a positive weight for every source; by default a source
    weighs its share of the characters to the power ``flatten``, which lifts small
    sources. Every row stays, once. A NULL source is a source of its own and a
    NULL text counts as empty. Columns named ``block`` or ``slot`` are replaced.

    At every slot each source is within one block of its target share. A source
    that runs out leaves its share to the others, in proportion to their weights.

    Sources that fill no more than one block are within a block of their target
    wherever they stand. They share the blocks of a pool, which has their weights
    together; ``block`` then counts within the pool. So there are never more sources to
    schedule than blocks, however many the corpus has.
    """
    docs = docs.drop("block", "slot")
    sizes = docs.groupBy(source).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars"))
    spark, kind = docs.sparkSession, docs.schema[source].dataType.simpleString()
    if weights is None:
        sizes = sizes.withColumn("weight", F.greatest("chars", F.lit(1)).cast("double") ** flatten)
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"`_source` {kind}, weight double")
        sizes = sizes.join(given, sizes[source].eqNullSafe(given["_source"]), "left").drop("_source")
        if missing := [r[source] for r in sizes.where(~(F.coalesce("weight", F.lit(0.0)) > 0)).limit(20).collect()]:
            raise ValueError(f"no positive weight for sources {missing}")
    size = block_chars or max(1, -(-(sizes.agg(F.sum("chars")).first()[0] or 0) // BLOCKS))
    pooled = F.col("chars") <= size
    members = (sizes.groupBy(pooled.alias("pooled"), F.when(~pooled, F.col(source)).alias("_source"))
               .agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight"))
               .orderBy("pooled", F.desc("chars"), "_source").collect())
    slots = schedule([max(1, -(-r["chars"] // size)) for r in members], [r["weight"] for r in members]) if members else []
    places = [(r["pooled"], r["_source"], s.tolist()) for r, s in zip(members, slots)]
    own = spark.createDataFrame([p[1:] for p in places if not p[0]], f"`_source` {kind}, `_own` array<long>")
    joined = docs.join(F.broadcast(own), docs[source].eqNullSafe(F.col("_source")), "left")
    slots_of = F.col("_own")
    if shared := [p[2:] for p in places if p[0]]:
        pool = spark.createDataFrame(shared, "`_shared` array<long>")
        joined = joined.join(F.broadcast(pool), F.col("_own").isNull(), "left")
        slots_of = F.coalesce("_own", "_shared")
    block = F.pmod(F.xxhash64(key), F.size(slots_of).cast("long"))
    return joined.select(*(docs[c] for c in docs.columns), block.alias("block"), F.get(slots_of, block.cast("int")).alias("slot"))


def in_training_order(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` sorted into the order of :func:`mix_sources`, so that
    files written from them hold the mixture from first to last."""
    mixed = mix_sources(docs, key=key, **options).withColumnRenamed("slot", "_slot")
    return mixed.orderBy("_slot", F.xxhash64(key)).select(*docs.columns)
