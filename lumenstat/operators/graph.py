"""Following ownership chains.

Each company has at most one current owner. The chain of owners is followed
one hop per iteration with a join of the open paths against the owner
table; every iteration's open paths are checkpointed to the shared
checkpoint folder so the lineage stays short and a lost executor recomputes
one hop, not the whole chain. A path keeps the companies it has visited, so
a return to one of them is reported as a cycle instead of looping forever.
The number of iterations is the longest chain, and the work per iteration
is the number of paths still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.session import checkpoint_root


def follow_chains(owner: DataFrame, child: str = "company_id", parent: str = "owner_id") -> DataFrame:
    """Ultimate owner, depth and cycle flag for every company with an owner.

    ``owner`` has one row per company (``child``) with its direct owner
    (``parent``). The ultimate owner is the first company reached that has
    no owner; depth counts the hops taken. If a path returns to a company
    already visited, it stops with ``cycle`` true and a NULL owner.
    """
    spark = owner.sparkSession
    checkpoint_root(spark)
    edges = owner.select(F.col(child).alias("__cur"), F.col(parent).alias("__next"))
    state = owner.select(F.col(child).alias("company_id"), F.col(parent).alias("__cur"),
                         F.lit(1).alias("depth"), F.array(F.col(child)).alias("__seen"))
    finished = []
    while True:
        step = state.join(edges, on="__cur", how="left")
        step = step.checkpoint()
        finished.append(step.where(F.col("__next").isNull()).select(
            "company_id", F.col("__cur").alias("ultimate_owner_id"), "depth", F.lit(False).alias("cycle")))
        seen = F.array_append("__seen", F.col("__cur"))
        looped = F.array_contains(seen, F.col("__next"))
        finished.append(step.where(F.col("__next").isNotNull() & looped).select(
            "company_id", F.lit(None).cast("bigint").alias("ultimate_owner_id"),
            (F.col("depth") + 1).alias("depth"), F.lit(True).alias("cycle")))
        state = step.where(F.col("__next").isNotNull() & ~looped).select(
            "company_id", F.col("__next").alias("__cur"), (F.col("depth") + 1).alias("depth"),
            seen.alias("__seen"))
        if state.isEmpty():
            break
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select(F.col("company_id").cast("bigint"), F.col("ultimate_owner_id").cast("bigint"),
                      F.col("depth").cast("int"), "cycle")
