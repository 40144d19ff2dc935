"""Distributed ranks and exact quantiles.

An unpartitioned window would send every row to one task, and the exact
``percentile`` aggregate holds all distinct values of a group in one task.
Both break when one group holds a large share of the rows. Instead:

1. Count rows per distinct (group, value); partial aggregation collapses
   repeated values before the shuffle.
2. Cut each group's distinct values into ``buckets`` ranges by approximate
   quantile split points (a bounded array per group).
3. Take running counts inside each (group, bucket) and add the bucket
   offsets, which come from a window over at most ``buckets`` rows per group.

The split points only balance the work; the ranks are exact. From the ranks,
interpolated quantiles and mid-ranks follow without sorting a group in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.common import as_list, join_null_safe
from lumenstat.operators.marts import subtotals

LEAST_BUCKETS = 64


def distinct_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                    count_col: str = "cnt") -> DataFrame:
    """Rows per distinct non-NULL (by, value)."""
    by = as_list(by)
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_col)))


def value_ranks(counts: DataFrame, value: str, count_col: str = "cnt",
                by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact rank offsets of distinct values.

    ``counts`` has one row per distinct (by, value) with its row count; other
    columns are carried along. The result adds ``below`` (rows of the group
    with a smaller value) and ``n`` (rows of the group). The 1-based mid-rank
    of a value is ``below + (cnt + 1) / 2``. A group is cut into ``buckets``
    ranges, by default as many as there are shuffle partitions (64 at least).
    """
    by = as_list(by)
    buckets = buckets or max(LEAST_BUCKETS, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*by).agg(
        F.percentile_approx(F.col(value), probs, 10_000).alias("__splits"))
    with_bucket = join_null_safe(counts, splits, by, "inner").withColumn(
        "__bucket", F.size(F.filter(F.col("__splits"), lambda s: s < F.col(value)))
    ).drop("__splits")
    per_bucket = with_bucket.groupBy(*by, "__bucket").agg(F.sum(count_col).alias("__bcnt"))
    group_w = Window.partitionBy(*by)
    per_bucket = per_bucket.select(
        *by, "__bucket",
        F.coalesce(F.sum("__bcnt").over(group_w.orderBy("__bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.sum("__bcnt").over(group_w).alias("n"))
    ranked = join_null_safe(with_bucket, per_bucket, by + ["__bucket"], "inner")
    in_bucket = Window.partitionBy(*by, "__bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    return ranked.withColumn(
        "below", F.col("__offset") + F.coalesce(F.sum(count_col).over(in_bucket), F.lit(0))
    ).drop("__bucket", "__offset")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, by: Sequence[str] = (),
                    buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group (NULLs ignored).

    Matches SQL ``percentile_cont``: for probability q over n values the
    position is q (n - 1), interpolated between its neighbouring order
    statistics. One row per group with at least one non-NULL value; join it
    back for groups without values.
    """
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    base = df.select(*as_list(by), F.col(value).cast("double").alias("__v"))
    return quantiles_of_counts(distinct_counts(base, "__v", by), "__v", probs, names, by, buckets)


def quantiles_of_counts(counts: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                        by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """:func:`exact_quantiles` of a table with one row per distinct (by, value) and the
    number of rows as ``cnt``."""
    by = as_list(by)
    ranks = value_ranks(counts, value, "cnt", by, buckets).withColumnRenamed(value, "__v")
    hits: list[Column] = []
    aggs: list[Column] = []
    upper = F.col("below") + F.col("cnt")
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        has_lo = (F.col("below") <= lo) & (lo < upper)
        has_hi = (F.col("below") <= hi) & (hi < upper)
        hits += [has_lo, has_hi]
        aggs += [F.max(F.when(has_lo, F.col("__v"))).alias(f"__lo{i}"),
                 F.max(F.when(has_hi, F.col("__v"))).alias(f"__hi{i}")]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    picked = ranks.where(any_hit).groupBy(*by).agg(F.max("n").alias("__n"), *aggs)
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        outs.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*by, *outs)


def mid_ranks(counts: DataFrame, value: str, count_col: str = "cnt",
              by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Distinct values with their 1-based mid-rank (ties share the mean rank)."""
    ranked = value_ranks(counts, value, count_col, by, buckets)
    return ranked.withColumn("mid_rank", F.col("below") + (F.col(count_col) + 1) / F.lit(2.0))


def grouped_medians(df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = (),
                    buckets: int | None = None, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Exact medians of several columns per group, ranked in one pass.

    ``columns`` maps an output name to a source column. The columns are
    unpivoted to (measure, value) and ranked together with the measure as one
    more grouping key, so the rank pipeline runs once however many medians
    are asked for; a small pivot over one row per (group, measure) turns them
    back into columns. One row per group with any non-NULL value; a measure
    without values in a group is NULL there.

    ``sets`` are grouping sets of ``by``: the result then has medians at each of these
    levels and their ``grouping_id``. Rows are counted per distinct value at the
    finest level, and only the counts are added up again.
    """
    by = as_list(by)
    pairs = [F.struct(F.lit(name).alias("__measure"), F.col(src).cast("double").alias("__value"))
             for name, src in columns.items()]
    long = df.select(*by, F.explode(F.array(*pairs)).alias("__p")).select(*by, "__p.*")
    counts = distinct_counts(long, "__value", [*by, "__measure"])
    if sets is not None:
        counts = subtotals(counts, by, sets, ["cnt"], ["__measure", "__value"])
        by = [*by, "grouping_id"]
    med = quantiles_of_counts(counts, "__value", [0.5], ["__median"], [*by, "__measure"], buckets)
    return med.groupBy(*by).agg(*[F.max(F.when(F.col("__measure") == name, F.col("__median"))).alias(name)
                                  for name in columns])


def standings(df: DataFrame, key: str, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Where each row stands in its group under several measures, ties sharing a place.

    The measures are whole numbers without NULLs and ``key`` is unique. Adds for
    each measure m ``m_below`` and ``m_above``, the rows of the group with a smaller and
    a larger value, and ``rows``, all rows of the group. All measures are ranked in one pass, with the measure as one
    more key, and a group of any size is spread over many tasks.
    """
    by = as_list(by)
    pairs = [F.struct(F.lit(m).alias("__measure"), F.col(m).cast("bigint").alias("__value")) for m in measures]
    long = df.select(key, *by, F.explode(F.array(*pairs)).alias("__p")).select(key, *by, "__p.*")
    group = [*by, "__measure"]
    ranks = value_ranks(distinct_counts(long, "__value", group), "__value", by=group)
    places = join_null_safe(long, ranks, [*group, "__value"], "inner").groupBy(key).agg(F.max("n").alias("rows"), *[
        F.max(F.when(F.col("__measure") == m, place)).alias(f"{m}_{name}") for m in measures
        for name, place in (("below", F.col("below")), ("above", F.col("n") - F.col("below") - F.col("cnt")))])
    return df.join(places, key)
