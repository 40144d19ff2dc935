"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.session import checkpoint_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them: the larger
    neighbours if ``large``, else the smaller ones and the node itself."""
    down = edges.select(F.greatest("id", "other").alias("u"), F.least("id", "other").alias("v"))
    pairs = down.union(down.select("v", "u")) if large else down
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = pairs.join(least, "u")
    moved = hung.where(F.col("v") > F.col("u")) if large else hung
    out = moved.select(F.col("v").alias("id"), F.col("m").alias("other"))
    if not large:
        out = out.union(least.select("u", "m"))
    return out.where("id != other").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``root``, the smallest node connected to it, for every
    node that is not itself the smallest.

    ``edges`` has the columns ``id`` and ``other``. The number of rounds grows
    with the logarithm of the longest chain. Each round is written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("id != other").select("id", "other").distinct().checkpoint()
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("id", "other")))
    before, now = None, edges.agg(state).first()
    while now != before:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        before, now = now, edges.agg(state).first()
    return edges.withColumnRenamed("other", "root")
