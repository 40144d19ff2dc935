"""Exact top-k search by inner product over embeddings.

Vectors are cut into segments, and each segment's mean and deviation bound
its part of an inner product from above. Bounds are refined from one segment
to many; only vectors whose bound reaches the k-th best score so far are
compared in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a block. One block of queries is compared with one of candidates at a time.
BLOCK = 2048
# Most blocks of candidates that a query block meets in one task per copy.
SHELF = 16
LEVELS = (1, 4, 16)
# Vectors compared in full at each level, to learn what a good score is.
PROBES = 64
# Whole numbers up to here are exact as doubles.
EXACT = 2 ** 53


def _segments(vectors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and spread of each segment, scaled so that the products of the
    sums and of the spreads add up to a bound of the inner product."""
    edges = np.linspace(0, vectors.shape[1], parts + 1).astype(int)[:-1]
    size = np.diff([*edges, vectors.shape[1]])
    total = np.add.reduceat(vectors, edges, axis=1)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    spread = np.sqrt(np.maximum(squares - total * total / size, 0))
    return total / np.sqrt(size), spread


def _inner(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, queries by vectors."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if reach < EXACT:
        return queries @ vectors.T
    # Python integers: slow, but components this large are freaks.
    return np.array([[int(x) for x in row] for row in queries], object) @ np.array(
        [[int(x) for x in row] for row in vectors], object).T


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to
    the smaller id; a query never meets its own id."""
    open_pairs = query_ids[:, None] != ids[None, :]
    floor = np.full((len(query_ids), 1), -np.inf)
    for parts in (p for p in LEVELS if p <= vectors.shape[1]):
        (q_sum, q_spread), (v_sum, v_spread) = _segments(queries, parts), _segments(vectors, parts)
        # Vectors that no query needs any more drop out of the finer levels.
        alive = np.flatnonzero(open_pairs.any(axis=0))
        bound = q_sum @ v_sum[alive].T + q_spread @ v_spread[alive].T
        # Full scores of the vectors most promising on the whole give a floor.
        first = alive[np.argsort(-bound.mean(axis=0))[:PROBES]]
        score = np.where(open_pairs[:, first], _inner(queries, vectors[first]).astype(float), -np.inf)
        if len(first) >= k:
            floor = np.maximum(floor, np.partition(score, -k, axis=1)[:, -k:][:, :1])
        # Bounds are doubles: allow for their rounding.
        open_pairs[:, alive] &= bound + 1e-6 * (1 + np.abs(bound)) >= floor
    alive = np.flatnonzero(open_pairs.any(axis=0))
    score = _inner(queries, vectors[alive])
    rough = np.where(open_pairs[:, alive], score.astype(float), -np.inf)
    if len(alive) > k:
        last = np.partition(rough, -k, axis=1)[:, -k:][:, :1]
        open_pairs[:, alive] &= rough >= np.where(np.isfinite(last), last - 1e-9 * np.abs(last), last)
    q, v = np.nonzero(open_pairs[:, alive])
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[alive[v]], "score": score[q, v].astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _number(rows: int) -> int:
    """How many blocks ``rows`` vectors are dealt into."""
    return max(1, -(-rows // BLOCK))


def _blocks(vectors: DataFrame, name: str, rows: int) -> DataFrame:
    """Rows packed into blocks of about ``BLOCK`` vectors of equal length."""
    return (vectors.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(_number(rows))).alias("block"))
            .agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(name))
            .withColumnRenamed("block", f"{name}_block"))


def _pairs(queries: DataFrame, candidates: DataFrame, rows: int) -> DataFrame:
    """Every block of queries beside every block of the ``rows`` candidates of
    equal length. Candidate blocks stand on shelves, a few for each task, and each
    query block is copied once per shelf. The copies are many times larger than the
    queries, so they are merged with the shelves and never broadcast."""
    blocks = _number(rows)
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shelves = -(-blocks // min(SHELF, max(1, blocks // (4 * tasks))))
    copies = queries.withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))))
    shelved = candidates.withColumn("shelf", F.pmod("vectors_block", F.lit(shelves).cast("long")))
    return copies.join(shelved.hint("merge"), ["dim", "shelf"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` selects, its ``k`` best matches among all rows.

    Each component x counts as floor(scale * x), and the score is the whole-
    numbered inner product. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id, and a query with fewer than k
    candidates gets all of them. Rows whose key or vector is NULL, or whose
    vector is empty or holds a NULL or non-finite component, take no part.
    Vectors are compared with those of equal length. Equal rows count once.

    Queries and candidates are packed into blocks, and every block of queries
    meets every block of candidates. The pairs of blocks are spread over many
    tasks, which hold a few at a time and pass on k rows per query.
    """
    component = F.col(vector)
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    clean = (vectors.where(F.col(key).isNotNull() & (F.size(component) > 0) & finite)
             .select(F.col(key).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks")).distinct())
    rows = clean.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    queries = _blocks(clean.where("asks"), "queries", rows["q"])
    candidates = _blocks(clean, "vectors", rows["n"])
    pairs = _pairs(queries, candidates, rows["n"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield best_matches(np.asarray(row.queries_ids), np.asarray(row.queries).reshape(-1, row.dim),
                                   np.asarray(row.vectors_ids), np.asarray(row.vectors).reshape(-1, row.dim), k)

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
