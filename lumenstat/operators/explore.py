"""Exploratory analysis: descriptive statistics, shares, histograms, cross
tables, correlations, segment comparisons, popularity, top-k, overlaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.common import as_list, count_where, join_null_safe, safe_div
from lumenstat.operators.ranks import distinct_counts, exact_quantiles, mid_ranks


def _unpivot(df: DataFrame, cols: Sequence[str], by: Sequence[str],
             name_col: str = "measure", value_col: str = "value") -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(*[f"`{b}`" for b in by],
                         f"stack({len(cols)}, {pairs}) AS ({name_col}, {value_col})")


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] | None = None,
             exact: bool = True) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max per measure (and group).

    Measures are unpivoted into (measure, value) so one aggregate covers all
    of them. ``sd`` is NULL when fewer than two values; quartiles are linearly
    interpolated when ``exact``, otherwise approximate.
    """
    by = as_list(by)
    long = _unpivot(df, cols, by)
    keys = by + ["measure"]
    basic = long.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    if exact:
        q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], keys)
    else:
        q = long.groupBy(*keys).agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000).alias("__q")) \
            .select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(["q1", "median", "q3"])])
    out = join_null_safe(basic, q, keys, "left")
    return out.select(*keys, "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def category_share(df: DataFrame, col: str, by: Sequence[str] | None = None,
                   count_name: str = "n") -> DataFrame:
    """Rows and within-group share of each category; NULL is a category.
    The share window runs over the aggregated rows, not the facts."""
    by = as_list(by)
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*by))
    return counts.withColumn("share", safe_div(F.col(count_name), total))


def _even_bins(vals: DataFrame, bins: int, lo: float | None, hi: float | None) -> tuple[DataFrame, DataFrame]:
    """(values with the number of their bin, the bins) for bins of equal width."""
    if lo is None or hi is None:
        bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    else:
        bounds = vals.sparkSession.range(1).select(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
    bounds = bounds.where(F.col("lo").isNotNull()).withColumn(
        "k", F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("k"))
    idx = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.col("k") - 1)
    placed = vals.join(F.broadcast(bounds), on=F.lit(True), how="inner").withColumn(
        "bin", F.when(F.col("x").between(F.col("lo"), F.col("hi")), F.when(F.col("width") > 0, idx).otherwise(F.lit(0))))
    grid = bounds.select(F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"), "lo", "hi", "width", "k").select(
        "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lo"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("hi"))
    return placed, grid


def _given_bins(vals: DataFrame, edges: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """As :func:`_even_bins`, for bins between the given ``edges``."""
    edges = [float(e) for e in edges]
    passed = F.size(F.filter(F.array(*map(F.lit, edges[:-1])), lambda e: e <= F.col("x")))
    placed = vals.withColumn("bin", F.when(F.col("x").between(edges[0], edges[-1]), passed - 1))
    bins = [F.struct(F.lit(i).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return placed, vals.sparkSession.range(1).select(F.inline(F.array(*bins)))


def histogram(df: DataFrame, col: str, bins: int | Sequence[float] = 20, lo: float | None = None,
              hi: float | None = None, by: Sequence[str] | None = None) -> DataFrame:
    """Histogram with empty bins included, overall or per group.

    ``bins`` is a number of bins of equal width, or the ascending edges of the
    bins, which may be infinite at the ends. Bins are ``[lo, hi)`` except the
    last, which includes its end. For equal widths the data's minimum and
    maximum are used unless bounds are given; if all values are equal there is
    one bin. Groups share their bins, and values outside all bins are left out.
    Output: the columns of ``by``, bin (0-based), lo, hi, n.
    """
    by = as_list(by)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("x"))
    placed, grid = _even_bins(vals, bins, lo, hi) if isinstance(bins, int) else _given_bins(vals, bins)
    counts = placed.groupBy(*by, F.col("bin").cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # One row per group with its filled bins, to look the bins of the grid up in.
    filled = F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "n")))
    found = counts.groupBy(*by).agg(F.map_from_entries(filled).alias("__found"))
    grid = grid.withColumn("bin", F.col("bin").cast("int"))
    return found.join(F.broadcast(grid), on=F.lit(True)).select(
        *by, "bin", "lo", "hi", F.coalesce(F.try_element_at("__found", F.col("bin")), F.lit(0)).cast("bigint").alias("n"))


def crosstab(df: DataFrame, row: str, col: str, values: Mapping[str, Column] | None = None,
             medians: Mapping[str, str] | None = None, count_name: str = "n") -> DataFrame:
    """Two-way table in long form: every pair of a row value and a column value
    present, empty pairs included.

    Cells carry the row count, any extra aggregates in ``values`` and exact
    medians of the columns in ``medians``. The grid of pairs is the product of
    the distinct row values and the distinct non-NULL column values, which is
    the size of the result itself; Spark chooses how to build it.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [expr.alias(name) for name, expr in (values or {}).items()]
    cells = df.groupBy(row, col).agg(*aggs)
    for name, source in (medians or {}).items():
        cells = join_null_safe(cells, exact_quantiles(df, source, [0.5], [name], [row, col]),
                               [row, col], "left")
    col_values = df.select(col).where(F.col(col).isNotNull()).distinct()
    rows = df.select(row).where(F.col(row).isNotNull()).distinct()
    grid = rows.crossJoin(col_values)
    out = join_null_safe(grid, cells, [row, col], "left")
    return out.fillna({count_name: 0})


def pearson(x: Column, y: Column) -> Column:
    """Sample correlation from ``covar_samp`` and ``stddev_samp``; NULL when
    fewer than two rows or a side is constant (instead of an error)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]], method: str = "both",
              by: Sequence[str] | None = None) -> DataFrame:
    """Pearson and/or Spearman correlation per pair on pairwise-complete rows.

    Spearman is the Pearson correlation of mid-ranks. All pairs are stacked
    into one table keyed by (x, y) names, so one aggregation gives every
    Pearson coefficient and one run of the distributed rank helper
    (:func:`lumenstat.operators.ranks.mid_ranks`, exact) ranks every column;
    ranks are joined back to the rows by value. One row per (group, pair):
    x, y, n, pearson, spearman.
    """
    by = as_list(by)
    stacked = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("__xv"),
                        F.col(y).cast("double").alias("__yv")) for x, y in pairs]
    rows = (df.select(*by, F.explode(F.array(*stacked)).alias("__p")).select(*by, "__p.*")
            .where(F.col("__xv").isNotNull() & F.col("__yv").isNotNull() & ~F.isnan("__xv") & ~F.isnan("__yv")))
    keys = by + ["x", "y"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pearson(F.col("__xv"), F.col("__yv")).alias("pearson"))
    if method in ("both", "spearman"):
        sides = rows.select(*keys, F.explode(F.array(
            F.struct(F.lit("x").alias("__side"), F.col("__xv").alias("__v")),
            F.struct(F.lit("y").alias("__side"), F.col("__yv").alias("__v")))).alias("__s")).select(*keys, "__s.*")
        ranks = mid_ranks(distinct_counts(sides, "__v", keys + ["__side"]), "__v", "cnt", keys + ["__side"])
        rx = ranks.where(F.col("__side") == "x").select(*keys, F.col("__v").alias("__xv"), F.col("mid_rank").alias("rx"))
        ry = ranks.where(F.col("__side") == "y").select(*keys, F.col("__v").alias("__yv"), F.col("mid_rank").alias("ry"))
        ranked = join_null_safe(join_null_safe(rows, rx, keys + ["__xv"]), ry, keys + ["__yv"])
        sp = ranked.groupBy(*keys).agg(pearson(F.col("rx"), F.col("ry")).alias("spearman"))
        stats = join_null_safe(stats, sp, keys, "left")
    else:
        stats = stats.withColumn("spearman", F.lit(None).cast("double"))
    if method == "spearman":
        stats = stats.withColumn("pearson", F.lit(None).cast("double"))
    return stats.select(*by, "x", "y", "n", "pearson", "spearman")


def compare_segments(df: DataFrame, user: str, segment: str, metrics: Mapping[str, Column],
                     baseline: str) -> DataFrame:
    """Per-user metrics by segment, with the difference from a baseline segment.

    Facts are aggregated per (user, segment), then per segment (users and the
    mean of each metric). The baseline row is one row, broadcast to the rest.
    Adds ``diff_<m>`` and ``rel_<m>`` (NULL when the baseline value is 0).
    """
    per_user = df.groupBy(user, segment).agg(*[expr.alias(name) for name, expr in metrics.items()])
    per_seg = per_user.groupBy(segment).agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(name).alias(f"mean_{name}") for name in metrics])
    base = per_seg.where(F.col(segment) == baseline).select(
        *[F.col(f"mean_{name}").alias(f"__b_{name}") for name in metrics])
    out = per_seg.join(F.broadcast(base), on=F.lit(True), how="left")
    for name in metrics:
        diff = F.col(f"mean_{name}") - F.col(f"__b_{name}")
        out = out.withColumn(f"diff_{name}", diff).withColumn(
            f"rel_{name}", F.try_divide(diff, F.col(f"__b_{name}")))
    return out.drop(*[f"__b_{name}" for name in metrics])


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows overall or per group under an explicit total order.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only k rows per group and partition move.
    """
    by = as_list(by)
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def popularity(df: DataFrame, dims: Sequence[str], user: str, k: int = 10, measure: str | None = None) -> DataFrame:
    """Top ``k`` values of each dimension by rows, or by the sum of ``measure``,
    with distinct users, share and cumulative share.

    The dimensions are unpivoted into (dimension, value), so one aggregate
    serves all of them; distinct users are counted in two phases
    (distinct (dimension, value, user), then count). Ranks: rows or sum
    descending, then value ascending. Shares are of all rows or of the whole
    sum. With a ``measure`` its sum is returned under its name.
    """
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dims)
    main, extra = ("orders", []) if measure is None else (measure, [measure])
    long = df.selectExpr(f"`{user}` AS __u", *[f"`{m}`" for m in extra], f"stack({len(dims)}, {pairs}) AS (dimension, value)")
    per_user = long.groupBy("dimension", "value", "__u").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(m).alias(m) for m in extra])
    per_value = per_user.groupBy("dimension", "value").agg(
        F.sum("__n").alias("orders"), F.count("__u").alias("buyers"),
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in extra])
    total = df.agg((F.count(F.lit(1)) if measure is None else F.sum(measure)).alias("__total"))
    ranked = top_k(per_value, [F.col(main).desc(), F.col("value").asc_nulls_last()], k, ["dimension"])
    ranked = ranked.join(F.broadcast(total), on=F.lit(True))
    running = Window.partitionBy("dimension").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select(
        "dimension", "value", F.col("rank").cast("int").alias("rank"),
        F.col("orders").cast("bigint").alias("orders"), F.col("buyers").cast("bigint").alias("buyers"), *extra,
        safe_div(F.col(main), F.col("__total")).alias("share"),
        safe_div(F.sum(main).over(running), F.col("__total")).alias("cum_share"))


def audience_overlap(a: DataFrame, b: DataFrame, user: str) -> DataFrame:
    """Users in both groups, in only one, in either, and the Jaccard index.

    Both sides are reduced to distinct users and full-outer joined on the
    user, so the work is one shuffle of distinct users.
    """
    ua = a.select(F.col(user).alias("__u")).where(F.col("__u").isNotNull()).distinct().withColumn("__a", F.lit(True))
    ub = b.select(F.col(user).alias("__u")).where(F.col("__u").isNotNull()).distinct().withColumn("__b", F.lit(True))
    both = ua.join(ub, on="__u", how="full_outer")
    return both.agg(
        count_where(F.col("__a").isNotNull()).alias("a_users"),
        count_where(F.col("__b").isNotNull()).alias("b_users"),
        count_where(F.col("__a").isNotNull() & F.col("__b").isNotNull()).alias("both"),
        count_where(F.col("__b").isNull()).alias("only_a"),
        count_where(F.col("__a").isNull()).alias("only_b"),
        F.count(F.lit(1)).alias("either"),
    ).withColumn("jaccard", safe_div(F.col("both"), F.col("either")))
