"""Home-sale listings of a city and its region: cleaning the ads, how long
they stay on the market, seasonality, unit prices and the market dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.text import locality_key, norm_label, yo_to_ye
from lumenstat.operators import (activity_duration, correlate, describe, filter_outliers, histogram,
                                 impute, missing_profile, seasonality, unit_price_profile)
from lumenstat.operators.common import count_where, join_null_safe, safe_div
from lumenstat.operators.marts import rollup_sets, subtotals
from lumenstat.operators.ranks import exact_quantiles, grouped_medians
from lumenstat.operators.regression import fit_effects
from lumenstat.operators.spells import merge_spells
from lumenstat.session import job_location
from lumenstat.sources import read_table, write_mart, write_table

LISTING_COLUMNS = ["listing_id", "published_at", "locality", "last_price", "total_area", "rooms",
                   "living_area", "kitchen_area", "ceiling_height", "floor", "floors_total", "is_apartment",
                   "balcony", "city_centre_m", "airport_m", "days_active"]


def _listings(spark: SparkSession, base: str, declared: bool = False) -> DataFrame:
    """Ads with repeated rows once (rows equal in listing_id are copies)."""
    return read_table(spark, base, "listings", declared).dropDuplicates(["listing_id"])


# SQL for the same normalisation: squish, lower case, ё -> е, settlement kind removed.
_LOCALITY_SQL = ("regexp_replace(replace(lower(regexp_replace(trim(locality), '\\s+', ' ', 'g')), 'ё', 'е'), "
                 "'^(поселок городского типа|городской поселок|коттеджный поселок|поселок|деревня|село) ', '')")
_LOCALITY_LABEL_SQL = "lower(regexp_replace(trim(locality), '\\s+', ' ', 'g'))"


def invalid_reason():
    """Name of the first rule an ad breaks, or NULL for a valid ad."""
    rules = [("non_positive_price", F.col("last_price") <= 0), ("non_positive_area", F.col("total_area") <= 0),
             ("floor_below_1", F.col("floor") < 1), ("floor_above_total", F.col("floors_total") < F.col("floor")),
             ("negative_days_active", F.col("days_active") < 0)]
    expr = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def ceiling_fixed(c):
    """Ceiling typed without the decimal point (20-40) divided by 10; values
    outside 2-6 m after that are NULL."""
    v = F.when(c.between(20, 40), c / 10).otherwise(c)
    return F.when((v < 2) | (v > 6), F.lit(None).cast("double")).otherwise(v)


def listings_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load raw ads with the declared schema, drop repeats, normalise the
    locality, quarantine invalid ads (with the rule they break) and write the
    clean table. Returns the clean table re-read."""
    path = out or job_location(spark, "listings_ingest", base)
    ads = _listings(spark, base, declared=True).withColumn("reason", invalid_reason())
    write_table(ads.where(F.col("reason").isNotNull()), f"{path}/quarantine")
    clean = ads.where(F.col("reason").isNull()).select(
        "listing_id", locality_key("locality").alias("locality_norm"),
        F.to_date("published_at").alias("published_day"), "last_price", "total_area", "rooms",
        ceiling_fixed(F.col("ceiling_height")).alias("ceiling_fixed"),
        F.col("days_active").isNull().alias("is_open"))
    return write_mart(clean, f"{path}/clean")


LISTINGS_INGEST_SQL = f"""
SELECT listing_id, {_LOCALITY_SQL} AS locality_norm, CAST(published_at AS DATE) AS published_day,
       last_price, total_area, rooms,
       CASE WHEN (CASE WHEN ceiling_height BETWEEN 20 AND 40 THEN ceiling_height / 10 ELSE ceiling_height END) < 2
              OR (CASE WHEN ceiling_height BETWEEN 20 AND 40 THEN ceiling_height / 10 ELSE ceiling_height END) > 6
            THEN NULL
            ELSE (CASE WHEN ceiling_height BETWEEN 20 AND 40 THEN ceiling_height / 10 ELSE ceiling_height END)
       END AS ceiling_fixed,
       days_active IS NULL AS is_open
FROM (SELECT DISTINCT * FROM listings)
WHERE NOT coalesce(last_price <= 0, false) AND NOT coalesce(total_area <= 0, false)
  AND NOT coalesce(floor < 1, false) AND NOT coalesce(floors_total < floor, false)
  AND NOT coalesce(days_active < 0, false)
"""


def listings_exposure_bands(spark: SparkSession, base: str) -> DataFrame:
    """Ads per time-on-market band (0-30, 31-90, 91-180, 181+ days; open and
    negative apart) with share, mean and median days active."""
    return activity_duration(_listings(spark, base), "days_active", (0, 31, 91, 181))


LISTINGS_EXPOSURE_BANDS_SQL = """
WITH b AS (SELECT *, CASE WHEN days_active IS NULL THEN 'open' WHEN days_active < 0 THEN 'negative'
                          WHEN days_active < 31 THEN '0-30' WHEN days_active < 91 THEN '31-90'
                          WHEN days_active < 181 THEN '91-180' ELSE '181+' END AS band
           FROM (SELECT DISTINCT * FROM listings))
SELECT band, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share, avg(days_active) AS mean_days,
       quantile_cont(days_active, 0.5) AS median_days
FROM b GROUP BY band
"""


def listings_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar month: mean count of new ads over the years the month is
    in range (empty months count 0), its ratio to the average month and its rank."""
    return seasonality(_listings(spark, base), "published_at")


LISTINGS_SEASONALITY_SQL = """
WITH m AS (SELECT date_trunc('month', published_at) AS m, count(*) AS cnt
           FROM (SELECT DISTINCT * FROM listings) GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m), INTERVAL 1 MONTH)) AS m),
f AS (SELECT cal.m, coalesce(m.cnt, 0) AS cnt FROM cal LEFT JOIN m ON cal.m = m.m),
pm AS (SELECT month(m) AS month, avg(cnt) AS mean_new FROM f GROUP BY 1)
SELECT CAST(month AS INTEGER) AS month, mean_new, mean_new / avg(mean_new) OVER () AS ratio,
       CAST(dense_rank() OVER (ORDER BY mean_new DESC) AS INTEGER) AS rank
FROM pm
"""


def listings_unit_price(spark: SparkSession, base: str) -> DataFrame:
    """Mean and median price per square metre by normalised locality; ads
    without a positive area and price are counted apart."""
    ads = _listings(spark, base).withColumn("locality_norm", locality_key("locality"))
    return unit_price_profile(ads, "last_price", "total_area", ["locality_norm"])


LISTINGS_UNIT_PRICE_SQL = f"""
WITH l AS (SELECT *, {_LOCALITY_SQL} AS locality_norm,
                  CASE WHEN total_area > 0 AND last_price > 0 THEN last_price / total_area END AS ppm
           FROM (SELECT DISTINCT * FROM listings))
SELECT locality_norm, count(*) AS ads, count(ppm) AS priced, count(*) - count(ppm) AS unpriced,
       avg(ppm) AS mean_ppm, quantile_cont(ppm, 0.5) AS median_ppm
FROM l GROUP BY locality_norm
"""


def _ads_with_kind(spark: SparkSession, base: str) -> DataFrame:
    """Ads with their locality kind ``area_kind`` ('main' = the most frequent
    normalised locality, else 'region'). The most frequent locality is one
    row, found by an aggregate and broadcast."""
    ads = _listings(spark, base).withColumn("__loc", norm_label("locality"))
    top = (ads.where(F.col("__loc").isNotNull()).groupBy("__loc").agg(F.count(F.lit(1)).alias("__n"))
           .orderBy(F.col("__n").desc(), F.col("__loc").asc()).limit(1).select(F.col("__loc").alias("__top")))
    kind = F.when(F.col("__loc") == F.col("__top"), F.lit("main")).otherwise(F.lit("region"))
    return ads.join(F.broadcast(top), on=F.lit(True), how="left").withColumn("area_kind", kind).drop("__loc", "__top")


def _kind_month_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ads with their locality kind, publication month, days active and price per
    square metre (NULL without a positive price and area)."""
    return _ads_with_kind(spark, base).select(
        "area_kind",
        F.trunc(F.to_date("published_at"), "month").alias("period"), "days_active",
        F.when((F.col("last_price") > 0) & (F.col("total_area") > 0),
               F.col("last_price") / F.col("total_area")).alias("__ppm"))


def listings_market_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dashboard table by locality kind ('main' = the most frequent normalised
    locality, else 'region') and publication month, with a subtotal per kind
    and a grand total, exact at every level. Written
    partitioned by period; a rerun replaces only the periods it supplies."""
    ads = _kind_month_ads(spark, base)
    dims = ["area_kind", "period"]
    levels = rollup_sets(dims)
    finest = ads.groupBy(*dims).agg(F.count(F.lit(1)).alias("ads"), F.count("days_active").alias("closed"))
    counts = subtotals(finest, dims, levels, ["ads", "closed"]).withColumn(
        "share_closed", safe_div(F.col("closed"), F.col("ads")))
    medians = grouped_medians(ads, {"median_days": "days_active", "median_ppm": "__ppm"}, dims, sets=levels)
    mart = join_null_safe(counts, medians, [*dims, "grouping_id"], "left")
    mart = mart.select("area_kind", "period", F.col("grouping_id").cast("int").alias("grouping_id"),
                       "ads", "share_closed", "median_days", "median_ppm")
    path = out or job_location(spark, "listings_market_mart", base)
    return write_mart(mart, path, ["period"])


LISTINGS_MARKET_MART_SQL = f"""
WITH l AS (SELECT *, {_LOCALITY_LABEL_SQL} AS loc FROM (SELECT DISTINCT * FROM listings)),
top AS (SELECT loc FROM l WHERE loc IS NOT NULL GROUP BY loc ORDER BY count(*) DESC, loc LIMIT 1),
a AS (SELECT CASE WHEN l.loc = (SELECT loc FROM top) THEN 'main' ELSE 'region' END AS area_kind,
             CAST(date_trunc('month', published_at) AS DATE) AS period, days_active,
             CASE WHEN last_price > 0 AND total_area > 0 THEN last_price / total_area END AS ppm
      FROM l)
SELECT area_kind, period, CAST(grouping(area_kind, period) AS INTEGER) AS grouping_id, count(*) AS ads,
       count(days_active) / count(*) AS share_closed, quantile_cont(days_active, 0.5) AS median_days,
       quantile_cont(ppm, 0.5) AS median_ppm
FROM a GROUP BY ROLLUP (area_kind, period)
"""


def listings_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly price trend per locality kind: ads with a price per square
    metre, their median price per square metre, and that median as an index
    on the kind's first month with such ads (= 100), the trend line of the
    market dashboard."""
    ads = _kind_month_ads(spark, base).where(F.col("__ppm").isNotNull())
    keys = ["area_kind", "period"]
    counts = ads.groupBy(*keys).agg(F.count(F.lit(1)).alias("ads"))
    medians = grouped_medians(ads, {"median_ppm": "__ppm"}, keys)
    out = counts.join(medians, on=keys, how="inner")
    first = F.first("median_ppm").over(Window.partitionBy("area_kind").orderBy("period"))
    return out.select(*keys, F.col("ads").cast("bigint"), "median_ppm",
                      (F.lit(100.0) * safe_div(F.col("median_ppm"), first)).alias("price_index"))


LISTINGS_PRICE_INDEX_SQL = f"""
WITH l AS (SELECT *, {_LOCALITY_LABEL_SQL} AS loc FROM (SELECT DISTINCT * FROM listings)),
top AS (SELECT loc FROM l WHERE loc IS NOT NULL GROUP BY loc ORDER BY count(*) DESC, loc LIMIT 1),
a AS (SELECT CASE WHEN l.loc = (SELECT loc FROM top) THEN 'main' ELSE 'region' END AS area_kind,
             CAST(date_trunc('month', published_at) AS DATE) AS period, last_price / total_area AS ppm
      FROM l WHERE last_price > 0 AND total_area > 0),
m AS (SELECT area_kind, period, count(*) AS ads, quantile_cont(ppm, 0.5) AS median_ppm FROM a GROUP BY ALL)
SELECT area_kind, period, ads, median_ppm,
       100 * median_ppm / nullif(first_value(median_ppm) OVER (PARTITION BY area_kind ORDER BY period), 0)
         AS price_index
FROM m
"""


def listings_time_to_sell_by_price_band(spark: SparkSession, base: str) -> DataFrame:
    """Do overpriced ads sit longer? Within each locality kind, ads are put in
    quartile bands of price per square metre (Q1 cheapest; edges are the
    kind's exact interpolated quartiles, each edge in the lower band; ads
    without a price per metre in 'no_price'). Per band: ads, closed ads
    (days_active known), share closed and the median days active of closed
    ads. The quartile edges are one row per kind, joined to the ads."""
    ads = _kind_month_ads(spark, base)
    edges = exact_quantiles(ads, "__ppm", [0.25, 0.5, 0.75], ["__q1", "__q2", "__q3"], ["area_kind"])
    ppm = F.col("__ppm")
    band = (F.when(ppm.isNull(), F.lit("no_price")).when(ppm <= F.col("__q1"), F.lit("Q1"))
            .when(ppm <= F.col("__q2"), F.lit("Q2")).when(ppm <= F.col("__q3"), F.lit("Q3")).otherwise(F.lit("Q4")))
    banded = ads.join(edges, on="area_kind", how="left").select("area_kind", band.alias("price_band"), "days_active")
    keys = ["area_kind", "price_band"]
    counts = banded.groupBy(*keys).agg(F.count(F.lit(1)).alias("ads"), F.count("days_active").alias("closed"))
    medians = grouped_medians(banded, {"median_days_closed": "days_active"}, keys)
    return counts.join(medians, on=keys, how="left").select(
        *keys, F.col("ads").cast("bigint"), F.col("closed").cast("bigint"),
        safe_div(F.col("closed"), F.col("ads")).alias("share_closed"), "median_days_closed")


LISTINGS_TIME_TO_SELL_BY_PRICE_BAND_SQL = f"""
WITH l AS (SELECT *, {_LOCALITY_LABEL_SQL} AS loc FROM (SELECT DISTINCT * FROM listings)),
top AS (SELECT loc FROM l WHERE loc IS NOT NULL GROUP BY loc ORDER BY count(*) DESC, loc LIMIT 1),
a AS (SELECT CASE WHEN l.loc = (SELECT loc FROM top) THEN 'main' ELSE 'region' END AS area_kind, days_active,
             CASE WHEN last_price > 0 AND total_area > 0 THEN last_price / total_area END AS ppm
      FROM l),
e AS (SELECT area_kind, quantile_cont(ppm, 0.25) AS q1, quantile_cont(ppm, 0.5) AS q2,
             quantile_cont(ppm, 0.75) AS q3 FROM a GROUP BY area_kind),
b AS (SELECT a.area_kind, days_active,
             CASE WHEN ppm IS NULL THEN 'no_price' WHEN ppm <= q1 THEN 'Q1' WHEN ppm <= q2 THEN 'Q2'
                  WHEN ppm <= q3 THEN 'Q3' ELSE 'Q4' END AS price_band
      FROM a LEFT JOIN e USING (area_kind))
SELECT area_kind, price_band, count(*) AS ads, count(days_active) AS closed, count(days_active) / count(*) AS share_closed,
       quantile_cont(days_active, 0.5) AS median_days_closed
FROM b GROUP BY ALL
"""


def listings_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of missing values (NULL, NaN, blank text) for every
    listings column, over all rows including repeats."""
    return missing_profile(read_table(spark, base, "listings"))


_TEXT_COLUMNS = {"locality"}
_DOUBLE_COLUMNS = {"last_price", "total_area", "living_area", "kitchen_area", "ceiling_height",
                   "city_centre_m", "airport_m", "days_active"}


def _missing_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return f"{c} IS NULL OR trim({c}) = ''"
    if c in _DOUBLE_COLUMNS:
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


LISTINGS_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS share FROM listings"
    for c in LISTING_COLUMNS)


DESCRIBED = ["last_price", "total_area", "rooms", "ceiling_height", "days_active"]


def listings_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of price, area, rooms,
    ceiling and days active."""
    return describe(_listings(spark, base), DESCRIBED)


LISTINGS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM (SELECT DISTINCT * FROM listings)"
    for c in DESCRIBED)


def listings_price_histogram(spark: SparkSession, base: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of log10 of the price over ``bins`` bins from the
    minimum to the maximum, empty bins included."""
    ads = _listings(spark, base).where(F.col("last_price") > 0).select(F.log10("last_price").alias("x"))
    return histogram(ads, "x", bins).withColumnRenamed("n", "ads")


LISTINGS_PRICE_HISTOGRAM_SQL = """
WITH x AS (SELECT log10(last_price) AS x FROM (SELECT DISTINCT * FROM listings) WHERE last_price > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN 40 ELSE 1 END AS k FROM x),
w AS (SELECT lo, hi, k, (hi - lo) / k AS width FROM b WHERE lo IS NOT NULL),
c AS (SELECT CAST(CASE WHEN width > 0 THEN least(floor((x - lo) / width), k - 1) ELSE 0 END AS INTEGER) AS bin,
             count(*) AS n
      FROM x, w GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * width AS blo,
             CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * width END AS bhi
      FROM w, range(0, k) t(i))
SELECT g.bin, g.blo AS lo, g.bhi AS hi, coalesce(c.n, 0) AS ads FROM g LEFT JOIN c USING (bin)
"""


def listings_outlier_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ads whose price per square metre lies within the 1.5 IQR fences of
    their locality (inclusive); ads without a price per metre are kept."""
    ads = _listings(spark, base).select(
        "listing_id", norm_label("locality").alias("locality_norm"),
        F.when(F.col("total_area") > 0, F.col("last_price") / F.col("total_area")).alias("ppm"))
    kept = filter_outliers(ads, "ppm", "iqr", ["locality_norm"], k=1.5)
    return kept.select("listing_id", "locality_norm", "ppm", "lower_fence", "upper_fence")


LISTINGS_OUTLIER_FILTER_SQL = f"""
WITH l AS (SELECT listing_id, {_LOCALITY_LABEL_SQL} AS locality_norm,
                  CASE WHEN total_area > 0 THEN last_price / total_area END AS ppm
           FROM (SELECT DISTINCT * FROM listings)),
q AS (SELECT locality_norm, quantile_cont(ppm, 0.25) AS q1, quantile_cont(ppm, 0.75) AS q3
      FROM l WHERE ppm IS NOT NULL GROUP BY locality_norm),
f AS (SELECT locality_norm, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT l.listing_id, l.locality_norm, l.ppm, f.lower_fence, f.upper_fence
FROM l LEFT JOIN f ON l.locality_norm IS NOT DISTINCT FROM f.locality_norm
WHERE l.ppm IS NULL OR l.ppm BETWEEN f.lower_fence AND f.upper_fence
"""


def listings_impute_ceiling(spark: SparkSession, base: str) -> DataFrame:
    """Ceiling height per ad: the valid value (2-6 m) or the median of valid
    ceilings of ads with the same number of floors (all ads when that group
    has none), with a flag for filled rows."""
    ads = _listings(spark, base).select("listing_id", "floors_total", "ceiling_height")
    valid = F.col("ceiling_height").between(2, 6)
    filled = impute(ads, "ceiling_height", "median", ["floors_total"], valid=valid,
                    out_col="ceiling", flag_col="filled")
    return filled.select("listing_id", "ceiling", "filled")


LISTINGS_IMPUTE_CEILING_SQL = """
WITH l AS (SELECT listing_id, floors_total,
                  CASE WHEN ceiling_height BETWEEN 2 AND 6 THEN ceiling_height END AS ok
           FROM (SELECT DISTINCT * FROM listings)),
g AS (SELECT floors_total, quantile_cont(ok, 0.5) AS med FROM l GROUP BY floors_total),
a AS (SELECT quantile_cont(ok, 0.5) AS med FROM l)
SELECT l.listing_id, coalesce(l.ok, g.med, a.med) AS ceiling, l.ok IS NULL AS filled
FROM l LEFT JOIN g ON l.floors_total IS NOT DISTINCT FROM g.floors_total CROSS JOIN a
"""


CORRELATED = ["total_area", "rooms", "city_centre_m"]


def listings_price_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman correlation of the price with area, rooms and the
    distance to the centre, each on the rows where both values are present."""
    return correlate(_listings(spark, base), [("last_price", y) for y in CORRELATED])


LISTINGS_PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT 'last_price' AS x, '{y}' AS y, count(*) AS n,
       covar_samp(a, b) / nullif(stddev_samp(a) * stddev_samp(b), 0) AS pearson,
       covar_samp(ra, rb) / nullif(stddev_samp(ra) * stddev_samp(rb), 0) AS spearman
FROM (SELECT a, b,
             rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS ra,
             rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS rb
      FROM (SELECT CAST(last_price AS DOUBLE) AS a, CAST({y} AS DOUBLE) AS b
            FROM (SELECT DISTINCT * FROM listings) WHERE last_price IS NOT NULL AND {y} IS NOT NULL))
""" for y in CORRELATED)


# What tells one home from another.
HOME = ["home", "rooms", "total_area", "floor", "floors_total", "alone"]


def listings_relisting_spells(spark: SparkSession, base: str, gap_days: int = 30) -> DataFrame:
    """Homes advertised again under a new id, one row per spell on the market.

    Ads show the same home when locality, rooms, area, floor and number of
    floors are equal; an ad that lacks one of these is a home of its own. An ad
    that starts at most ``gap_days`` after the latest end of the home's earlier
    ads continues their spell. Gives the ads of each spell, its days on the
    market and how the price changed from its first ad to its last.
    """
    started = F.to_date("published_at")
    locality = yo_to_ye(norm_label("locality"))
    known = F.concat(locality, "rooms", "total_area", "floor", "floors_total").isNotNull()
    ads = _listings(spark, base).select(
        "listing_id", "last_price", "rooms", "total_area", "floor", "floors_total", locality.alias("home"),
        F.when(~known, F.col("listing_id")).alias("alone"), started.alias("start"),
        F.when(F.col("days_active").isNotNull(), F.date_add(
            started, F.greatest(F.floor("days_active"), F.lit(0)).cast("int"))).alias("end"))
    days = ads.groupBy(*HOME, "start").agg(
        F.count(F.lit(1)).alias("ads"), F.min(F.struct("listing_id", "last_price")).alias("first"),
        F.max(F.struct("listing_id", "last_price")).alias("last"))
    spells = merge_spells(ads, HOME, "start", "end", gap_days)
    per_spell = join_null_safe(days, spells, [*HOME, "start"]).groupBy(*HOME, "spell_start", "spell_end").agg(
        F.sum("ads").alias("ads"), F.min_by("first", "start").alias("first"), F.max_by("last", "start").alias("last"))
    return per_spell.select(
        F.col("first.listing_id").alias("first_listing_id"), "ads", F.col("spell_start").alias("start_day"),
        F.col("spell_end").alias("end_day"), F.datediff("spell_end", "spell_start").cast("bigint").alias("days_on_market"),
        F.col("first.last_price").alias("first_price"), F.col("last.last_price").alias("final_price"),
        (safe_div(F.col("last.last_price"), F.col("first.last_price")) - 1).alias("price_change"))


LISTINGS_RELISTING_SPELLS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (listing_id) listing_id, last_price, rooms, total_area, floor, floors_total,
                  replace({_LOCALITY_LABEL_SQL}, 'ё', 'е') AS home, CAST(published_at AS DATE) AS s,
                  CASE WHEN days_active IS NULL THEN DATE '9999-12-31'
                       ELSE CAST(published_at AS DATE) + CAST(greatest(floor(days_active), 0) AS INTEGER) END AS e
           FROM listings),
k AS (SELECT *, CASE WHEN home IS NULL OR rooms IS NULL OR total_area IS NULL OR floor IS NULL OR floors_total IS NULL
                     THEN listing_id END AS alone FROM a),
p AS (SELECT *, max(e) OVER (PARTITION BY home, rooms, total_area, floor, floors_total, alone ORDER BY s, listing_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM k),
g AS (SELECT *, sum(CASE WHEN latest IS NULL OR s - latest > 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY home, rooms, total_area, floor, floors_total, alone ORDER BY s, listing_id
                      ROWS UNBOUNDED PRECEDING) AS spell FROM p)
SELECT arg_min(listing_id, (s, listing_id)) AS first_listing_id, count(*) AS ads, min(s) AS start_day,
       nullif(max(e), DATE '9999-12-31') AS end_day, nullif(max(e), DATE '9999-12-31') - min(s) AS days_on_market,
       arg_min(last_price, (s, listing_id)) AS first_price, arg_max(last_price, (s, listing_id)) AS final_price,
       CASE WHEN arg_min(last_price, (s, listing_id)) <> 0
            THEN arg_max(last_price, (s, listing_id)) / arg_min(last_price, (s, listing_id)) - 1 END AS price_change
FROM g GROUP BY home, rooms, total_area, floor, floors_total, alone, spell
"""


def listings_removal_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Ads removed against ads published per calendar month, to show the seasons of
    sales: mean monthly numbers over the years in range, how removals compare with
    their average month, and median price per square metre and mean area of both.
    The range runs from the first to the last month with a publication.

    Each ad enters both calendars: as published, and as removed if it was. A
    removal that counts nothing stands on its publication day, so both calendars
    have the same range.
    """
    published = F.to_date("published_at")
    removed = F.when(F.col("days_active") >= 0, F.date_add(published, F.floor("days_active").cast("int")))
    ads = _listings(spark, base).select(
        published.alias("published"), removed.alias("removed"), "total_area",
        F.when((F.col("last_price") > 0) & (F.col("total_area") > 0), F.col("last_price") / F.col("total_area")).alias("ppm"))
    last = ads.agg(F.last_day(F.max("published")).alias("last"))
    entry = lambda kind, day, n: F.struct(F.lit(kind).alias("kind"), day.alias("day"), F.lit(n).alias("n"))
    entries = F.array(entry("published", F.col("published"), 1), entry("removed", F.col("published"), 0),
                      entry("removed", F.col("removed"), 1))
    rows = (ads.join(F.broadcast(last), on=F.lit(True)).select("total_area", "ppm", "last", F.explode(entries).alias("e"))
            .select("total_area", "ppm", "last", "e.*").where(F.col("day") <= F.col("last")))
    means = seasonality(rows, "day", ["kind"], measure="n")
    priced = rows.where((F.col("n") == 1) & F.col("ppm").isNotNull()).withColumn("month", F.month("day"))
    keys = ["kind", "month"]
    areas = priced.groupBy(*keys).agg(F.avg("total_area").alias("area"))
    medians = exact_quantiles(priced, "ppm", [0.5], ["median_ppm"], keys)
    out = means.join(areas, keys, "left").join(medians, keys, "left")

    def of(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column)))
    return out.groupBy("month").agg(
        of("published", "mean_new").alias("published"), of("removed", "mean_new").alias("removed"),
        of("removed", "ratio").alias("removed_ratio"), of("published", "median_ppm").alias("published_ppm"),
        of("removed", "median_ppm").alias("removed_ppm"), of("published", "area").alias("published_area"),
        of("removed", "area").alias("removed_area"))


LISTINGS_REMOVAL_SEASONALITY_SQL = """
WITH l AS (SELECT DISTINCT ON (listing_id) CAST(published_at AS DATE) AS p, total_area AS area,
                  CASE WHEN days_active >= 0 THEN CAST(published_at AS DATE) + CAST(floor(days_active) AS INTEGER) END AS r,
                  CASE WHEN last_price > 0 AND total_area > 0 THEN last_price / total_area END AS ppm FROM listings),
cal AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(p)) FROM l), (SELECT date_trunc('month', max(p)) FROM l),
                                      INTERVAL 1 MONTH)) AS m),
e AS (SELECT 'p' AS kind, date_trunc('month', p) AS m, area, ppm FROM l
      UNION ALL SELECT 'r', date_trunc('month', r), area, ppm FROM l WHERE date_trunc('month', r) <= (SELECT max(m) FROM cal)),
c AS (SELECT cal.m, count(*) FILTER (kind = 'p') AS p, count(*) FILTER (kind = 'r') AS r FROM cal LEFT JOIN e USING (m) GROUP BY cal.m),
a AS (SELECT month(m) AS month, avg(p) AS published, avg(r) AS removed FROM c GROUP BY 1),
q AS (SELECT month(m) AS month, quantile_cont(ppm, 0.5) FILTER (kind = 'p') AS published_ppm,
             quantile_cont(ppm, 0.5) FILTER (kind = 'r') AS removed_ppm, avg(area) FILTER (kind = 'p') AS published_area,
             avg(area) FILTER (kind = 'r') AS removed_area FROM e WHERE ppm IS NOT NULL GROUP BY 1)
SELECT CAST(a.month AS INTEGER) AS month, published, removed, removed / nullif(avg(removed) OVER (), 0) AS removed_ratio,
       published_ppm, removed_ppm, published_area, removed_area
FROM a LEFT JOIN q USING (month)
"""


def listings_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """How long ads stay active per locality kind when ads that are still open count
    too: ads at risk, removed and the share still open per age, and the median age.

    An open ad counts until the age it had on the latest publication date. Ads
    are counted per age first, so the running product passes over ages, not ads.
    """
    ads = _ads_with_kind(spark, base).select("area_kind", F.to_date("published_at").alias("day"), "days_active")
    latest = ads.agg(F.max("day").alias("latest"))
    removed = F.col("days_active").isNotNull()
    age = F.when(removed, F.greatest(F.floor("days_active"), F.lit(0))).otherwise(F.datediff("latest", "day"))
    ages = (ads.join(F.broadcast(latest), on=F.lit(True)).groupBy("area_kind", age.cast("bigint").alias("age_days"))
            .agg(count_where(removed).alias("removed"), F.count(F.lit(1)).alias("ads")))
    kind = Window.partitionBy("area_kind")
    ages = ages.withColumn("at_risk", F.sum("ads").over(
        kind.orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0))).where("removed > 0")
    stays = 1 - F.col("removed") / F.col("at_risk")
    ages = ages.withColumn("share_open", F.product(stays).over(
        kind.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)))
    half = F.min(F.when(F.round("share_open", 9) <= 0.5, F.col("age_days"))).over(kind)
    return ages.select("area_kind", "age_days", "at_risk", "removed", "share_open", half.alias("median_days"))


LISTINGS_SURVIVAL_CURVE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (listing_id) {_LOCALITY_LABEL_SQL} AS loc, CAST(published_at AS DATE) AS day, days_active FROM listings),
top AS (SELECT loc FROM l WHERE loc IS NOT NULL GROUP BY loc ORDER BY count(*) DESC, loc LIMIT 1),
a AS (SELECT CASE WHEN loc = (SELECT loc FROM top) THEN 'main' ELSE 'region' END AS area_kind, days_active IS NOT NULL AS gone,
             CAST(CASE WHEN days_active IS NOT NULL THEN greatest(floor(days_active), 0)
                       ELSE (SELECT max(day) FROM l) - day END AS BIGINT) AS age_days FROM l),
c AS (SELECT area_kind, age_days, count(*) FILTER (gone) AS removed, count(*) AS n FROM a GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY area_kind ORDER BY age_days DESC) AS BIGINT) AS at_risk FROM c),
s AS (SELECT area_kind, age_days, at_risk, removed,
             product(1 - removed / at_risk) OVER (PARTITION BY area_kind ORDER BY age_days) AS share_open FROM r WHERE removed > 0)
SELECT *, min(CASE WHEN round(share_open, 9) <= 0.5 THEN age_days END) OVER (PARTITION BY area_kind) AS median_days FROM s
"""


def listings_fair_price(spark: SparkSession, base: str) -> DataFrame:
    """What each home should cost given its area, rooms, locality and month, to find
    ads priced suspiciously low: expected price and price / expected price.

    The logarithm of the price is fitted by least squares on the logarithm of the
    area with one effect for each locality, number of rooms and month."""
    ads = _listings(spark, base).where((F.col("last_price") > 0) & (F.col("total_area") > 0)).select(
        "listing_id", locality_key("locality").alias("locality_norm"), "last_price", "rooms",
        F.trunc(F.to_date("published_at"), "month").alias("month"), F.log("total_area").alias("log_area"),
        F.log("last_price").alias("log_price"))
    fitted = fit_effects(ads, "log_price", "log_area", "locality_norm", ["rooms", "month"], "fitted")
    expected = F.exp("fitted")
    return fitted.select("listing_id", "locality_norm", "last_price", expected.alias("expected_price"),
                         (F.col("last_price") / expected).alias("price_ratio"))
