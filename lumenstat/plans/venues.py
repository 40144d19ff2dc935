"""Food-service venues of one city: cleaning the list and studying the
market for promising places to open a new venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.hours import WEEK_HOURS, week_hours
from lumenstat.functions.text import contains_ci, norm_label
from lumenstat.operators import (category_share, crosstab, deduplicate, market_structure,
                                 opportunity_rank, top_k)
from lumenstat.operators.common import count_where, join_null_safe, safe_div
from lumenstat.operators.ranks import exact_quantiles
from lumenstat.session import job_location
from lumenstat.sources import read_table, write_mart

# Text that opens an average-bill value in the venue export.
BILL_PREFIX = "Средний счёт:"
# Marker of round-the-clock opening hours.
ROUND_THE_CLOCK = "круглосуточно"


def bill_bounds(text: Column) -> tuple[Column, Column]:
    """Low and high bill from 'Средний счёт:A–B ₽', '…:≈A ₽' or '…:от A ₽';
    anything else gives NULL and NULL."""
    t = F.trim(text)
    rest = F.when(t.startswith(BILL_PREFIX), F.substring(t, len(BILL_PREFIX) + 1, 1 << 20))

    def grab(pattern: str, idx: int) -> Column:
        return F.nullif(F.regexp_extract(rest, pattern, idx), F.lit("")).cast("double")

    rng = r"^\s*(\d+)\s*–\s*(\d+)\s*₽\s*$"
    approx = r"^\s*≈\s*(\d+)\s*₽\s*$"
    from_ = r"^\s*от\s+(\d+)\s*₽\s*$"
    low = F.coalesce(grab(rng, 1), grab(approx, 1), grab(from_, 1))
    high = F.coalesce(grab(rng, 2), grab(approx, 1))
    return low, high


def bill_mid(low: Column, high: Column) -> Column:
    return F.when(high.isNull(), low).otherwise((low + high) / 2)


def _venues(spark: SparkSession, base: str) -> DataFrame:
    """Venues with normalised category and the parsed bill midpoint."""
    v = read_table(spark, base, "venues")
    low, high = bill_bounds(F.col("avg_bill_text"))
    return v.withColumns({"category_norm": norm_label("category"), "bill_mid": bill_mid(low, high)})


def venues_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean the venue list and write it.

    Names and categories are trimmed, space-collapsed and lower-cased; a venue
    listed twice (equal normalised name and address) keeps its smallest id;
    the bill text is parsed into low, high and mid values. The table is read
    with the declared schema and stored, then returned re-read.
    """
    v = read_table(spark, base, "venues", declared=True)
    low, high = bill_bounds(F.col("avg_bill_text"))
    clean = v.select(
        "venue_id", norm_label("name").alias("name_norm"), norm_label("category").alias("category_norm"),
        "address", "district", "rating", "chain", "seats",
        low.alias("bill_low"), high.alias("bill_high"), bill_mid(low, high).alias("bill_mid"),
        contains_ci("hours", ROUND_THE_CLOCK).alias("round_the_clock"))
    merged = deduplicate(clean, ["name_norm", "address"], ["venue_id"]).drop("address")
    path = out or job_location(spark, "venues_ingest", base)
    return write_mart(merged.select("venue_id", "name_norm", "category_norm", "district", "rating", "chain",
                                    "seats", "bill_low", "bill_high", "bill_mid", "round_the_clock"), path)


_BILL_SQL = """
CASE WHEN starts_with(trim(avg_bill_text), 'Средний счёт:') THEN substr(trim(avg_bill_text), 14) END
"""

_VENUES_SQL = f"""
WITH b AS (SELECT *, {_BILL_SQL} AS rest FROM venues),
p AS (SELECT *,
   coalesce(CAST(nullif(regexp_extract(rest, '^\\s*(\\d+)\\s*–\\s*(\\d+)\\s*₽\\s*$', 1), '') AS DOUBLE),
            CAST(nullif(regexp_extract(rest, '^\\s*≈\\s*(\\d+)\\s*₽\\s*$', 1), '') AS DOUBLE),
            CAST(nullif(regexp_extract(rest, '^\\s*от\\s+(\\d+)\\s*₽\\s*$', 1), '') AS DOUBLE)) AS bill_low,
   coalesce(CAST(nullif(regexp_extract(rest, '^\\s*(\\d+)\\s*–\\s*(\\d+)\\s*₽\\s*$', 2), '') AS DOUBLE),
            CAST(nullif(regexp_extract(rest, '^\\s*≈\\s*(\\d+)\\s*₽\\s*$', 1), '') AS DOUBLE)) AS bill_high,
   lower(regexp_replace(trim(category), '\\s+', ' ', 'g')) AS category_norm,
   lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS name_norm
   FROM b),
v AS (SELECT *, CASE WHEN bill_high IS NULL THEN bill_low ELSE (bill_low + bill_high) / 2 END AS bill_mid FROM p)
"""

VENUES_INGEST_SQL = _VENUES_SQL + """
SELECT venue_id, name_norm, category_norm, district, rating, chain, seats, bill_low, bill_high, bill_mid,
       coalesce(contains(lower(hours), 'круглосуточно'), false) AS round_the_clock
FROM (SELECT *, row_number() OVER (PARTITION BY name_norm, address ORDER BY venue_id) AS rn FROM v)
WHERE rn = 1
"""


def venue_category_share(spark: SparkSession, base: str) -> DataFrame:
    """Number and share of venues per normalised category within each district."""
    v = _venues(spark, base)
    return category_share(v, "category_norm", ["district"], "venues").select(
        "district", F.col("category_norm").alias("category"), "venues", "share")


VENUE_CATEGORY_SHARE_SQL = _VENUES_SQL + """
SELECT district, category_norm AS category, count(*) AS venues,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM v GROUP BY district, category_norm
"""


def venue_district_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Long-form crosstab of venues and median rating for every pair of a
    district and a category present, empty pairs included."""
    v = _venues(spark, base).where(F.col("district").isNotNull())
    t = crosstab(v, "district", "category_norm", medians={"median_rating": "rating"}, count_name="venues")
    return t.select("district", F.col("category_norm").alias("category"),
                    F.col("venues").cast("bigint").alias("venues"), "median_rating")


VENUE_DISTRICT_CROSSTAB_SQL = _VENUES_SQL + """
, d AS (SELECT DISTINCT district FROM v WHERE district IS NOT NULL),
c AS (SELECT DISTINCT category_norm FROM v WHERE district IS NOT NULL),
cells AS (SELECT district, category_norm, count(*) AS venues, quantile_cont(rating, 0.5) AS median_rating
          FROM v WHERE district IS NOT NULL GROUP BY district, category_norm)
SELECT d.district, c.category_norm AS category, coalesce(cells.venues, 0) AS venues, cells.median_rating
FROM d CROSS JOIN c LEFT JOIN cells ON cells.district = d.district
     AND cells.category_norm IS NOT DISTINCT FROM c.category_norm
"""


def venue_market_structure(spark: SparkSession, base: str) -> DataFrame:
    """Per district and category: venues, share of the district, market share
    of the category, location quotient, median seats and median bill."""
    v = _venues(spark, base)
    m = market_structure(v, "district", "category_norm", {"median_seats": "seats", "median_bill": "bill_mid"})
    return m.select("district", F.col("category_norm").alias("category"), "venues", "district_share",
                    "market_share", "location_quotient", "median_seats", "median_bill")


VENUE_MARKET_STRUCTURE_SQL = _VENUES_SQL + """
, cells AS (SELECT district, category_norm, count(*) AS venues, quantile_cont(seats, 0.5) AS median_seats,
                   quantile_cont(bill_mid, 0.5) AS median_bill
            FROM v GROUP BY district, category_norm),
s AS (SELECT *, venues / sum(venues) OVER (PARTITION BY district) AS district_share,
             sum(venues) OVER (PARTITION BY category_norm) / sum(venues) OVER () AS market_share FROM cells)
SELECT district, category_norm AS category, venues, district_share, market_share,
       district_share / nullif(market_share, 0) AS location_quotient, median_seats, median_bill
FROM s
"""


def venue_bill_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Spread of the average bill per district and category: venues with a
    parsed bill and the quartiles of the bill midpoint, to read next to the
    median bill of the market structure. Only pairs with a parsed bill appear."""
    v = _venues(spark, base).where(F.col("bill_mid").isNotNull())
    keys = ["district", "category_norm"]
    counts = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("venues_with_bill"))
    q = exact_quantiles(v, "bill_mid", [0.25, 0.5, 0.75], ["bill_q1", "bill_median", "bill_q3"], keys)
    out = join_null_safe(counts, q, keys, "inner")
    return out.select("district", F.col("category_norm").alias("category"),
                      F.col("venues_with_bill").cast("bigint"), "bill_q1", "bill_median", "bill_q3")


VENUE_BILL_BY_DISTRICT_SQL = _VENUES_SQL + """
SELECT district, category_norm AS category, count(*) AS venues_with_bill,
       quantile_cont(bill_mid, 0.25) AS bill_q1, quantile_cont(bill_mid, 0.5) AS bill_median,
       quantile_cont(bill_mid, 0.75) AS bill_q3
FROM v WHERE bill_mid IS NOT NULL GROUP BY district, category_norm
"""


def venue_opportunity_rank(spark: SparkSession, base: str, min_venues: int = 5) -> DataFrame:
    """Rank district-category niches with at least ``min_venues`` venues by
    -z(venues) + z(median bill) + z(mean rating): few competitors, a high
    bill and a high rating make a promising niche."""
    v = _venues(spark, base)
    keys = ["district", "category_norm"]
    counts = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
    med = exact_quantiles(v, "bill_mid", [0.5], ["median_bill"], keys)
    niches = join_null_safe(counts.where(F.col("venues") >= min_venues), med, keys, "left")
    ranked = opportunity_rank(niches, {"venues": -1.0, "median_bill": 1.0, "mean_rating": 1.0}, keys)
    return ranked.select("district", F.col("category_norm").alias("category"), "venues", "median_bill",
                         "mean_rating", "score", "rank")


VENUE_OPPORTUNITY_RANK_SQL = _VENUES_SQL + """
, n AS (SELECT district, category_norm, count(*) AS venues, quantile_cont(bill_mid, 0.5) AS median_bill,
               avg(rating) AS mean_rating
        FROM v GROUP BY district, category_norm HAVING count(*) >= 5),
z AS (SELECT *,
        coalesce((venues - avg(venues) OVER ()) / nullif(stddev_samp(venues) OVER (), 0), 0) AS zv,
        coalesce((median_bill - avg(median_bill) OVER ()) / nullif(stddev_samp(median_bill) OVER (), 0), 0) AS zb,
        coalesce((mean_rating - avg(mean_rating) OVER ()) / nullif(stddev_samp(mean_rating) OVER (), 0), 0) AS zr
      FROM n)
SELECT district, category_norm AS category, venues, median_bill, mean_rating, -zv + zb + zr AS score,
       CAST(rank() OVER (ORDER BY -zv + zb + zr DESC) AS INTEGER) AS rank
FROM z
"""


def venue_top_rated(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The ``k`` best-rated venues of each district (rating, then seats with
    NULL last, then id)."""
    v = read_table(spark, base, "venues")
    order = [F.col("rating").desc(), F.col("seats").desc_nulls_last(), F.col("venue_id").asc()]
    return top_k(v, order, k, ["district"], "position").select(
        "district", F.col("position").cast("int").alias("position"), "venue_id", "name", "rating")


VENUE_TOP_RATED_SQL = """
SELECT district, CAST(position AS INTEGER) AS position, venue_id, name, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY rating DESC, seats DESC NULLS LAST, venue_id)
         AS position FROM venues)
WHERE position <= 15
"""


def venue_chain_share(spark: SparkSession, base: str) -> DataFrame:
    """Per category: venues, chain venues, chain share and the mean rating of
    chain and of independent venues."""
    v = _venues(spark, base)
    is_chain = F.col("chain") == 1
    return v.groupBy(F.col("category_norm").alias("category")).agg(
        F.count(F.lit(1)).alias("venues"), count_where(is_chain).alias("chains"),
        safe_div(count_where(is_chain), F.count(F.lit(1))).alias("chain_share"),
        F.avg(F.when(is_chain, F.col("rating"))).alias("chain_rating"),
        F.avg(F.when(~is_chain, F.col("rating"))).alias("other_rating"))


VENUE_CHAIN_SHARE_SQL = _VENUES_SQL + """
SELECT category_norm AS category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chains,
       count(*) FILTER (WHERE chain = 1) / count(*) AS chain_share,
       avg(rating) FILTER (WHERE chain = 1) AS chain_rating,
       avg(rating) FILTER (WHERE chain <> 1) AS other_rating
FROM v GROUP BY category_norm
"""


def venue_largest_chains(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` chains with most venues, with districts covered, main
    category (most venues, ties alphabetical) and mean rating."""
    v = _venues(spark, base).where(F.col("chain") == 1).withColumn("chain_name", norm_label("name"))
    per_cat = v.groupBy("chain_name", "category_norm").agg(F.count(F.lit(1)).alias("__n"))
    main = per_cat.groupBy("chain_name").agg(F.min_by("category_norm", F.struct(
        (-F.col("__n")).alias("n"), F.col("category_norm").isNull().alias("nul"),
        F.col("category_norm").alias("c"))).alias("main_category"))
    per_chain = v.groupBy("chain_name").agg(
        F.count(F.lit(1)).alias("venues"), F.count_distinct("district").alias("districts"),
        F.avg("rating").alias("mean_rating"))
    joined = join_null_safe(per_chain, main, ["chain_name"], "left")
    ranked = top_k(joined, [F.col("venues").desc(), F.col("chain_name").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "chain_name", "venues", "districts",
                         "main_category", "mean_rating")


VENUE_LARGEST_CHAINS_SQL = _VENUES_SQL + """
, c AS (SELECT *, name_norm AS chain_name FROM v WHERE chain = 1),
m AS (SELECT chain_name, arg_min(category_norm, (-n, category_norm IS NULL, category_norm)) AS main_category
      FROM (SELECT chain_name, category_norm, count(*) AS n FROM c GROUP BY ALL) GROUP BY chain_name),
pc AS (SELECT chain_name, count(*) AS venues, count(DISTINCT district) AS districts, avg(rating) AS mean_rating
       FROM c GROUP BY chain_name)
SELECT CAST(rank AS INTEGER) AS rank, chain_name, venues, districts, main_category, mean_rating FROM (
  SELECT pc.*, m.main_category, row_number() OVER (ORDER BY venues DESC, chain_name NULLS LAST) AS rank
  FROM pc LEFT JOIN m USING (chain_name))
WHERE rank <= 20
"""


def venue_chain_districts(spark: SparkSession, base: str) -> DataFrame:
    """Chain presence per district: for every chain (normalised name of chain
    venues) and district it is in, its venues there, the district's venues,
    its share of them, and the chain's rank in the district by venues (equal
    counts share a rank). A chain with a large share dominates that district.

    Both counts are aggregations and the district totals are joined to the
    chain counts, one row per district; the rank is a window per district
    over its chains."""
    v = _venues(spark, base)
    per_district = v.groupBy("district").agg(F.count(F.lit(1)).alias("district_venues"))
    chains = v.where(F.col("chain") == 1).withColumn("chain_name", norm_label("name")) \
        .groupBy("chain_name", "district").agg(F.count(F.lit(1)).alias("chain_venues"))
    out = join_null_safe(chains, per_district, ["district"], "inner")
    rank = F.rank().over(Window.partitionBy("district").orderBy(F.col("chain_venues").desc()))
    return out.select("chain_name", "district", F.col("chain_venues").cast("bigint"),
                      F.col("district_venues").cast("bigint"),
                      safe_div(F.col("chain_venues"), F.col("district_venues")).alias("district_share"),
                      rank.cast("int").alias("rank_in_district"))


VENUE_CHAIN_DISTRICTS_SQL = _VENUES_SQL + """
, d AS (SELECT district, count(*) AS district_venues FROM v GROUP BY district),
c AS (SELECT name_norm AS chain_name, district, count(*) AS chain_venues FROM v WHERE chain = 1 GROUP BY ALL)
SELECT c.chain_name, c.district, c.chain_venues, d.district_venues, c.chain_venues / d.district_venues AS district_share,
       CAST(rank() OVER (PARTITION BY c.district ORDER BY c.chain_venues DESC) AS INTEGER) AS rank_in_district
FROM c JOIN d ON c.district IS NOT DISTINCT FROM d.district
"""


def venue_round_the_clock(spark: SparkSession, base: str) -> DataFrame:
    """Share of venues open around the clock per district and category."""
    v = _venues(spark, base).withColumn("__rtc", contains_ci("hours", ROUND_THE_CLOCK))
    return v.groupBy("district", F.col("category_norm").alias("category")).agg(
        F.count(F.lit(1)).alias("venues"), count_where(F.col("__rtc")).alias("round_the_clock"),
        safe_div(count_where(F.col("__rtc")), F.count(F.lit(1))).alias("share"))


VENUE_ROUND_THE_CLOCK_SQL = _VENUES_SQL + """
SELECT district, category_norm AS category, count(*) AS venues,
       count(*) FILTER (WHERE contains(lower(hours), 'круглосуточно')) AS round_the_clock,
       count(*) FILTER (WHERE contains(lower(hours), 'круглосуточно')) / count(*) AS share
FROM v GROUP BY district, category_norm
"""


def venue_open_hours_map(spark: SparkSession, base: str) -> DataFrame:
    """Venues open in each hour of the week per district and category, to find times
    with little competition: ``known`` venues with readable opening hours, ``open``
    ones at the hour's first minute and their share.

    Venues are counted per distinct text first, so each text is read once per
    district and category and its hours are not repeated for every venue.
    """
    keys = ["district", "category"]
    texts = (read_table(spark, base, "venues").select("district", norm_label("category").alias("category"), "hours")
             .groupBy(*keys, "hours").agg(F.count(F.lit(1)).alias("venues")).withColumn("at", week_hours("hours")))
    known = texts.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("at").isNotNull(), F.col("venues"))), F.lit(0)).alias("known"))
    grid = known.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    counts = (texts.select(*keys, "venues", F.explode("at").alias("at")).groupBy(*keys, "at")
              .agg(F.sum("venues").alias("open")))
    out = join_null_safe(grid, counts, [*keys, "at"], "left").fillna({"open": 0})
    return out.select(*keys, (F.floor(F.col("at") / 24) + 1).cast("int").alias("weekday"),
                      (F.col("at") % 24).cast("int").alias("hour"), "known", "open",
                      safe_div(F.col("open"), F.col("known")).alias("share"))


# Each part of a text as days, times and break; hours are judged at their first minute.
_SQL_DAY = "(?:пн|вт|ср|чт|пт|сб|вс)"
_SQL_PART = (f"^\\s*(ежедневно|{_SQL_DAY}(?:-{_SQL_DAY})?(?:,\\s*{_SQL_DAY}(?:-{_SQL_DAY})?)*),?\\s*"
             "(круглосуточно|(\\d\\d:\\d\\d)–(\\d\\d:\\d\\d))(?:,\\s*перерыв (\\d\\d:\\d\\d)–(\\d\\d:\\d\\d))?\\s*$")

VENUE_OPEN_HOURS_MAP_SQL = f"""
WITH v AS (SELECT venue_id, district, lower(regexp_replace(trim(category), '\\s+', ' ', 'g')) AS category, lower(hours) AS hours
           FROM venues),
p AS (SELECT venue_id, unnest(string_split(hours, ';')) AS part FROM v),
ok AS (SELECT venue_id FROM p GROUP BY venue_id HAVING bool_and(regexp_matches(part, '{_SQL_PART}'))),
x AS (SELECT venue_id, regexp_extract(part, '{_SQL_PART}', 1) AS days, regexp_extract(part, '{_SQL_PART}', 2) AS times,
             regexp_extract(part, '{_SQL_PART}', 3) AS o, regexp_extract(part, '{_SQL_PART}', 4) AS c,
             regexp_extract(part, '{_SQL_PART}', 5) AS b1, regexp_extract(part, '{_SQL_PART}', 6) AS b2
      FROM p SEMI JOIN ok USING (venue_id)),
d AS (SELECT x.*, unnest(range(0, 7)) AS day FROM x),
n AS (SELECT venue_id, day,
             CASE WHEN times = 'круглосуточно' THEN 0 ELSE CAST(o[1:2] AS INTEGER) * 60 + CAST(o[4:5] AS INTEGER) END AS a,
             CASE WHEN times = 'круглосуточно' THEN 1440 ELSE CAST(c[1:2] AS INTEGER) * 60 + CAST(c[4:5] AS INTEGER) END AS z,
             CASE WHEN b1 <> '' THEN CAST(b1[1:2] AS INTEGER) * 60 + CAST(b1[4:5] AS INTEGER) END AS q,
             CASE WHEN b2 <> '' THEN CAST(b2[1:2] AS INTEGER) * 60 + CAST(b2[4:5] AS INTEGER) END AS r
      FROM d
      WHERE days = 'ежедневно' OR len(list_filter(string_split(days, ','), lambda s: day BETWEEN
              list_position(['пн', 'вт', 'ср', 'чт', 'пт', 'сб', 'вс'], trim(string_split(s, '-')[1])) - 1
              AND list_position(['пн', 'вт', 'ср', 'чт', 'пт', 'сб', 'вс'], trim(string_split(s, '-')[-1])) - 1)) > 0),
h AS (SELECT DISTINCT venue_id, (day * 24 + t) % 168 AS slot
      FROM (SELECT *, unnest(range(0, 48)) AS t FROM n)
      WHERE t * 60 >= a AND t * 60 < CASE WHEN z <= a THEN z + 1440 ELSE z END
        AND NOT coalesce(t * 60 >= q AND t * 60 < r, false)),
g AS (SELECT district, category, count(ok.venue_id) AS known FROM v LEFT JOIN ok USING (venue_id) GROUP BY ALL),
o AS (SELECT district, category, slot, count(*) AS open FROM h JOIN v USING (venue_id) GROUP BY ALL)
SELECT g.district, g.category, CAST(i.slot // 24 + 1 AS INTEGER) AS weekday, CAST(i.slot % 24 AS INTEGER) AS hour, known,
       coalesce(open, 0) AS open, CASE WHEN known > 0 THEN coalesce(open, 0) / known END AS share
FROM g CROSS JOIN (SELECT unnest(range(0, 168)) AS slot) i
LEFT JOIN o ON o.district IS NOT DISTINCT FROM g.district AND o.category IS NOT DISTINCT FROM g.category AND o.slot = i.slot
"""
