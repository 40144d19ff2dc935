"""Food delivery and conferences: the dashboard marts. Orders stand in for
deliveries (customer, the customer's nation as city, order month, order
price as amount); line items stand in for conference talks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.operators import cohort_retention, customer_base, days_since_previous, exact_quantiles
from lumenstat.operators.common import count_where, join_null_safe, safe_div
from lumenstat.operators.marts import distinct_per_level, rollup_sets, subtotals
from lumenstat.operators.ranks import standings
from lumenstat.session import checkpoint_root, job_location
from lumenstat.sources import read_table, write_mart


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    """One row per order: customer, city (the customer's nation), month and amount."""
    orders = read_table(spark, base, "orders")
    customer = read_table(spark, base, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, base, "nation").select("n_nationkey", "n_name")
    d = (orders.join(customer, orders.o_custkey == customer.c_custkey, "left")
         .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    return d.select(F.col("o_custkey").alias("customer"), F.col("n_name").alias("city"),
                    F.trunc(F.to_date("o_orderdate"), "month").alias("month"),
                    F.col("o_totalprice").alias("amount"))


def delivery_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dashboard table by city and month with a subtotal per city and a grand
    total: active and new customers, orders, revenue, average order and the
    share of customers with two or more orders, computed afresh per row.

    Orders shrink to one row per (city, month, customer), which is then added
    up per level and customer and counted. Written partitioned by month."""
    dims, sums = ["city", "month"], ["__n", "__rev"]
    finest = deliveries(spark, base).groupBy(*dims, "customer").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__rev"))
    first = finest.where(F.col("customer").isNotNull()).groupBy("customer").agg(F.min("month").alias("__first"))
    per_customer = subtotals(finest, dims, rollup_sets(dims), sums, ["customer"]).join(first, "customer", "left").withColumn(
        "__new", (F.col("grouping_id") != 0) | F.coalesce(F.col("__first") == F.col("month"), F.lit(False)))
    known = F.col("customer").isNotNull()
    mart = per_customer.groupBy(*dims, "grouping_id").agg(
        count_where(known).alias("active"), count_where(known & F.col("__new")).alias("new"),
        F.sum("__n").cast("bigint").alias("orders"), F.sum("__rev").alias("revenue"),
        count_where(known & (F.col("__n") >= 2)).alias("__repeat"))
    mart = mart.select("city", "month", F.col("grouping_id").cast("int").alias("grouping_id"), "active", "new",
                       "orders", "revenue", safe_div(F.col("revenue"), F.col("orders")).alias("avg_order"),
                       safe_div(F.col("__repeat"), F.col("active")).alias("repeat_share"))
    path = out or job_location(spark, "delivery_mart", base)
    return write_mart(mart, path, ["month"])


_DELIVERIES_SQL = """
d AS (SELECT o.o_custkey AS c, n.n_name AS city, CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month,
             o.o_totalprice AS amount
      FROM orders o LEFT JOIN customer cu ON cu.c_custkey = o.o_custkey
      LEFT JOIN nation n ON n.n_nationkey = cu.c_nationkey)
"""

DELIVERY_MART_SQL = "WITH " + _DELIVERIES_SQL + """,
f AS (SELECT c, min(month) AS fm FROM d WHERE c IS NOT NULL GROUP BY c),
x AS (SELECT d.*, f.fm FROM d LEFT JOIN f USING (c)),
pc AS (SELECT city, month, grouping(city, month) AS g, c, count(*) AS n, sum(amount) AS rev,
              bool_or(fm = month) AS isnew
       FROM x GROUP BY GROUPING SETS ((city, month, c), (city, c), (c)))
SELECT city, month, CAST(g AS INTEGER) AS grouping_id, count(c) AS active,
       count(c) FILTER (WHERE g <> 0 OR isnew) AS new, CAST(sum(n) AS BIGINT) AS orders, sum(rev) AS revenue,
       sum(rev) / sum(n) AS avg_order, count(c) FILTER (WHERE n >= 2) / nullif(count(c), 0) AS repeat_share
FROM pc GROUP BY city, month, g
"""


def delivery_customer_retention(spark: SparkSession, base: str, horizon: int = 12) -> DataFrame:
    """Monthly retention of customers by the month of their first order, for
    ages 0 to ``horizon`` months."""
    orders = read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull())
    return cohort_retention(orders, "o_custkey", "o_orderdate", "month", horizon).withColumnRenamed(
        "cohort_users", "cohort_customers")


DELIVERY_CUSTOMER_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT o_custkey AS c, CAST(date_trunc('month', o_orderdate) AS DATE) AS m
           FROM orders WHERE o_custkey IS NOT NULL),
f AS (SELECT c, min(m) AS cohort FROM u GROUP BY c),
a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, u.m) AS INTEGER) AS age, count(*) AS active
      FROM u JOIN f USING (c) GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_customers FROM f GROUP BY cohort),
g AS (SELECT sz.cohort, CAST(t.age AS INTEGER) AS age, sz.cohort_customers
      FROM sz, range(0, 13) t(age) WHERE sz.cohort + to_months(CAST(t.age AS INTEGER)) <= (SELECT max(m) FROM u))
SELECT g.cohort, g.age, g.cohort_customers, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_customers AS retention
FROM g LEFT JOIN a USING (cohort, age)
"""


def conference_mart(spark: SparkSession, base: str) -> DataFrame:
    """Conference dashboard table for three grouping sets - (year),
    (year, conference) and (topic) - with conferences, talks, speakers and
    total and mean views. grouping_id has bit 2 for year, bit 1 for
    conference and bit 0 for topic, set when the column is rolled up.

    Talks shrink to one row per conference, year and topic for all but the speakers.
    A speaker seldom returns to a conference in a year, so speakers are counted apart."""
    line = read_table(spark, base, "lineitem")
    part = read_table(spark, base, "part").select("p_partkey", "p_type")
    talks = line.join(part, line.l_partkey == part.p_partkey, "left").select(
        F.year("l_shipdate").cast("int").alias("year"), F.col("l_suppkey").alias("conference_id"),
        F.col("p_type").alias("topic"), F.col("l_partkey").alias("speaker_id"), F.col("l_quantity").alias("views"))
    dims, levels = ["year", "conference_id", "topic"], [["year"], ["year", "conference_id"], ["topic"]]
    finest = talks.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("talks"), F.sum("views").alias("views"), F.count("views").alias("viewed"))
    per_conference = subtotals(finest.withColumn("__conference", F.col("conference_id")), dims, levels,
                               ["talks", "views", "viewed"], ["__conference"])
    totals = per_conference.groupBy(*dims, "grouping_id").agg(
        F.count("__conference").alias("conferences"), F.sum("talks").alias("talks"), F.sum("views").alias("views_total"),
        F.sum("viewed").alias("viewed"))
    speakers = distinct_per_level(talks, dims, levels, "speaker_id", "speakers")
    return join_null_safe(totals, speakers, [*dims, "grouping_id"]).select(
        *dims, F.col("grouping_id").cast("int").alias("grouping_id"), "conferences", "talks", "speakers", "views_total",
        safe_div(F.col("views_total"), F.col("viewed")).alias("views_mean"))


CONFERENCE_MART_SQL = """
WITH t AS (SELECT CAST(year(l.l_shipdate) AS INTEGER) AS year, l.l_suppkey AS conference_id, p.p_type AS topic,
                  l.l_partkey AS speaker_id, l.l_quantity AS views
           FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey)
SELECT year, conference_id, topic, CAST(grouping(year, conference_id, topic) AS INTEGER) AS grouping_id,
       count(DISTINCT conference_id) AS conferences, count(*) AS talks, count(DISTINCT speaker_id) AS speakers,
       sum(views) AS views_total, avg(views) AS views_mean
FROM t GROUP BY GROUPING SETS ((year), (year, conference_id), (topic))
"""


def delivery_order_gaps(spark: SparkSession, base: str) -> DataFrame:
    """How often delivery customers reorder, per city (the customer's
    nation; NULL when unknown): customers, orders, repeat orders (orders after
    a customer's first), mean and median days since the customer's previous
    order, and the share of repeat orders placed within 30 days. Orders
    without a customer are left out.

    Gaps come from one row per (customer, day), so a customer with a huge
    share of the orders needs no window over all of them."""
    orders = (read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull())
              .select(F.col("o_custkey").alias("customer"), F.to_date("o_orderdate").alias("day"), "o_orderkey"))
    gaps = days_since_previous(orders, "customer", "day", "o_orderkey", "gap_days")
    customer = read_table(spark, base, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, base, "nation").select("n_nationkey", F.col("n_name").alias("city"))
    cities = customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left") \
        .select(F.col("c_custkey").alias("customer"), "city")
    rows = gaps.join(cities, on="customer", how="left")
    stats = rows.groupBy("city").agg(
        F.count_distinct("customer").alias("customers"), F.count(F.lit(1)).alias("orders"),
        F.count("gap_days").alias("repeat_orders"), F.avg("gap_days").alias("mean_gap_days"),
        safe_div(count_where(F.col("gap_days") <= 30), F.count("gap_days")).alias("share_within_30d"))
    med = exact_quantiles(rows, "gap_days", [0.5], ["median_gap_days"], ["city"])
    return join_null_safe(stats, med, ["city"], "left").select(
        "city", "customers", "orders", "repeat_orders", "mean_gap_days", "median_gap_days", "share_within_30d")


DELIVERY_ORDER_GAPS_SQL = """
WITH o AS (SELECT o_custkey AS c, CAST(o_orderdate AS DATE) AS day, o_orderkey FROM orders WHERE o_custkey IS NOT NULL),
g AS (SELECT c, CAST(day - lag(day) OVER (PARTITION BY c ORDER BY day, o_orderkey) AS DOUBLE) AS gap FROM o),
cc AS (SELECT cu.c_custkey AS c, n.n_name AS city FROM customer cu LEFT JOIN nation n ON n.n_nationkey = cu.c_nationkey),
x AS (SELECT cc.city, g.c, g.gap FROM g LEFT JOIN cc USING (c))
SELECT city, count(DISTINCT c) AS customers, count(*) AS orders, count(gap) AS repeat_orders,
       avg(gap) AS mean_gap_days, quantile_cont(gap, 0.5) AS median_gap_days,
       count(*) FILTER (WHERE gap <= 30) / nullif(count(gap), 0) AS share_within_30d
FROM x GROUP BY city
"""


def _customer_cities(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's city (the customer's nation), NULL when unknown."""
    customer = read_table(spark, base, "customer").select(F.col("c_custkey").alias("customer"), "c_nationkey")
    nation = read_table(spark, base, "nation").select("n_nationkey", F.col("n_name").alias("city"))
    return customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left").select("customer", "city")


def delivery_city_customer_base(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """State of the customer base per city and month, stored for the dashboard:
    active, new, retained, returned and lapsed customers, customers to date and
    the share of last month's customers who lapsed. Every city gets all months
    from the first to the last with deliveries anywhere.

    Orders shrink to one row per customer and month before cities are joined."""
    months = (read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
              .select(F.col("o_custkey").alias("customer"), F.trunc(F.to_date("o_orderdate"), "month").alias("day")).distinct())
    state = customer_base(months.join(_customer_cities(spark, base), "customer", "left"), "customer", "day", "month", ["city"])
    order = Window.partitionBy("city").orderBy("period")
    rows = state.select(
        "city", F.col("period").alias("month"), "active", "new", "retained", "returned", "lapsed",
        F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("customers_to_date"),
        safe_div(F.col("lapsed"), F.lag("active").over(order)).alias("lapse_share"))
    return write_mart(rows, out or job_location(spark, "delivery_city_customer_base", base))


DELIVERY_CITY_CUSTOMER_BASE_SQL = """
WITH o AS (SELECT DISTINCT o_custkey AS c, CAST(date_trunc('month', o_orderdate) AS DATE) AS m FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
cc AS (SELECT cu.c_custkey AS c, n.n_name AS city FROM customer cu LEFT JOIN nation n ON n.n_nationkey = cu.c_nationkey),
x AS (SELECT c, m, city, min(m) OVER (PARTITION BY c) AS f, lag(m) OVER (PARTITION BY c ORDER BY m) AS p,
             lead(m) OVER (PARTITION BY c ORDER BY m) AS n FROM o LEFT JOIN cc USING (c)),
a AS (SELECT city, m, count(*) AS active, count(*) FILTER (m = f) AS new,
             count(*) FILTER (m > f AND p + INTERVAL 1 MONTH = m) AS retained,
             count(*) FILTER (m > f AND p + INTERVAL 1 MONTH < m) AS returned FROM x GROUP BY city, m),
l AS (SELECT city, CAST(m + INTERVAL 1 MONTH AS DATE) AS m, count(*) AS lapsed FROM x
      WHERE n IS NULL OR n > m + INTERVAL 1 MONTH GROUP BY 1, 2),
g AS (SELECT city, CAST(unnest(generate_series((SELECT min(m) FROM o), (SELECT max(m) FROM o), INTERVAL 1 MONTH)) AS DATE) AS m
      FROM (SELECT DISTINCT city FROM x)),
r AS (SELECT g.city, g.m AS month, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(retained, 0) AS retained,
             coalesce(returned, 0) AS returned, coalesce(lapsed, 0) AS lapsed
      FROM g LEFT JOIN a ON a.city IS NOT DISTINCT FROM g.city AND a.m = g.m
      LEFT JOIN l ON l.city IS NOT DISTINCT FROM g.city AND l.m = g.m)
SELECT *, CAST(sum(new) OVER w AS BIGINT) AS customers_to_date, lapsed / nullif(lag(active) OVER w, 0) AS lapse_share
FROM r WINDOW w AS (PARTITION BY city ORDER BY month)
"""


def delivery_customer_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every customer from 1 to 5 within their city by how recently, how often
    and for how much they ordered, for marketing lists. A score is the fifth of
    the city's customers that the customer stands in; equal values score alike."""
    orders = read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    customers = orders.groupBy(F.col("o_custkey").alias("customer")).agg(
        F.max(F.to_date("o_orderdate")).alias("last_day"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).cast("double").alias("revenue"))
    customers = customers.join(_customer_cities(spark, base), "customer", "left").withColumns({
        "recency": F.unix_date("last_day"), "frequency": F.col("orders"), "value": F.round(F.col("revenue") * 100)})
    names = ["recency", "frequency", "value"]
    ranked = standings(customers, "customer", names, ["city"])

    def score(name: str):
        # Customers of the city: those below, those above and the ones with an equal value.
        return (F.floor(5 * F.col(f"{name}_below") / F.col("rows")) + 1).cast("int").alias(f"{name}_score")
    return ranked.select(F.col("customer").alias("customer_id"), "city", "last_day", "orders", "revenue", *map(score, names))


DELIVERY_CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT o_custkey AS customer_id, CAST(max(o_orderdate) AS DATE) AS last_day, count(*) AS orders,
                  coalesce(sum(o_totalprice), 0) AS revenue
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey),
x AS (SELECT c.*, n.n_name AS city, count(*) OVER (PARTITION BY n.n_name) AS n
      FROM c LEFT JOIN customer ON c_custkey = customer_id LEFT JOIN nation n ON n_nationkey = c_nationkey)
SELECT customer_id, city, last_day, orders, revenue,
       CAST(1 + (5 * (rank() OVER (PARTITION BY city ORDER BY last_day) - 1)) // n AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (PARTITION BY city ORDER BY orders) - 1)) // n AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (PARTITION BY city ORDER BY round(revenue * 100)) - 1)) // n AS INTEGER) AS value_score
FROM x
"""


def delivery_restaurant_value(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which restaurants earn a city's delivery revenue and which bring in customers of
    high lifetime value, stored for the dashboard. Line items stand in for dishes
    and their suppliers for restaurants.

    Dishes shrink to one row per order and restaurant, then to one per customer and
    restaurant, before anything is counted. The rows per city and restaurant, which ranks
    and totals read several times, are checkpointed, so that they are made from the dishes once."""
    dishes = (read_table(spark, base, "lineitem").where(F.col("l_suppkey").isNotNull())
              .groupBy(F.col("l_orderkey").alias("order_id"), F.col("l_suppkey").alias("restaurant_id"))
              .agg(F.coalesce(F.sum("l_extendedprice"), F.lit(0.0)).alias("worth")))
    orders = (read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
              .select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer"), F.col("o_orderdate").alias("at")))
    sold = dishes.join(orders, "order_id")
    customers = sold.groupBy("customer").agg(
        F.sum("worth").alias("value"), F.min(F.struct("at", "order_id"))["order_id"].alias("first_order"))
    per_customer = (sold.join(customers, "customer").groupBy("customer", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("worth").alias("revenue"), F.max("value").alias("value"),
        F.max(F.col("order_id") == F.col("first_order")).alias("newcomer")).join(_customer_cities(spark, base), "customer", "left"))
    keys = ["city", "restaurant_id"]
    rows = per_customer.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"),
        count_where(F.col("newcomer")).alias("newcomers"), F.avg(F.when(F.col("newcomer"), F.col("value"))).alias("newcomer_value"))
    checkpoint_root(spark)
    rows = rows.checkpoint()
    ranked = standings(rows.withColumns({"place": F.struct(*keys), "cents": F.round(F.col("revenue") * 100)}), "place", ["cents"], ["city"])
    totals = rows.groupBy("city").agg(F.sum("revenue").alias("total"))
    result = join_null_safe(ranked, totals, ["city"]).select(
        *keys, "orders", "customers", "revenue", safe_div(F.col("revenue"), F.col("total")).alias("revenue_share"),
        (F.col("cents_above") + 1).alias("revenue_rank"), "newcomers", "newcomer_value")
    return write_mart(result, out or job_location(spark, "delivery_restaurant_value", base))


DELIVERY_RESTAURANT_VALUE_SQL = """
WITH d AS (SELECT l_orderkey AS k, l_suppkey AS r, sum(coalesce(l_extendedprice, 0)) AS w FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY 1, 2),
s AS (SELECT d.*, o_custkey AS c, o_orderdate AS t, n_name AS city FROM d JOIN orders ON o_orderkey = k
      LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
      WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, arg_min(k, (t, k)) AS first, sum(w) AS value FROM s GROUP BY c),
g AS (SELECT city, r AS restaurant_id, count(*) AS orders, count(DISTINCT c) AS customers, sum(w) AS revenue,
             count(*) FILTER (k = first) AS newcomers, avg(value) FILTER (k = first) AS newcomer_value
      FROM s JOIN f USING (c) GROUP BY 1, 2)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY city), 0) AS revenue_share,
       rank() OVER (PARTITION BY city ORDER BY round(revenue * 100) DESC) AS revenue_rank
FROM g
"""


def conference_edition_review(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Past conferences edition by edition, stored for the dashboard: talks, speakers and
    those new to the conference, views against its previous edition and the topic
    with most views. An edition is a conference in one year.

    Talks shrink to one row per edition, speaker and topic first; the window over a
    conference's editions has one row per year."""
    topics = read_table(spark, base, "part").select(F.col("p_partkey").alias("speaker"), F.col("p_type").alias("topic"))
    talks = (read_table(spark, base, "lineitem").where(F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull())
             .groupBy(F.col("l_suppkey").alias("conference_id"), F.year("l_shipdate").alias("year"), F.col("l_partkey").alias("speaker"))
             .agg(F.count(F.lit(1)).alias("talks"), F.coalesce(F.sum("l_quantity"), F.lit(0)).cast("double").alias("views")))
    edition = ["conference_id", "year"]
    debut = talks.where(F.col("speaker").isNotNull()).groupBy("conference_id", "speaker").agg(F.min("year").alias("year"))
    debut = debut.groupBy(*edition).agg(F.count(F.lit(1)).alias("new_speakers"))
    leading = (talks.join(topics, "speaker").where(F.col("topic").isNotNull()).groupBy(*edition, "topic").agg(F.sum("views").alias("views"))
               .groupBy(*edition).agg(F.min_by("topic", F.struct(-F.col("views"), F.col("topic"))).alias("top_topic")))
    editions = talks.groupBy(*edition).agg(
        F.sum("talks").alias("talks"), F.count("speaker").alias("speakers"), F.sum("views").alias("views_total"))
    editions = editions.withColumn("views_mean", F.col("views_total") / F.col("talks"))
    before = F.lag("views_mean").over(Window.partitionBy("conference_id").orderBy("year"))
    result = editions.withColumn("views_change", safe_div(F.col("views_mean"), before) - 1).join(debut, edition, "left").join(
        leading, edition, "left").fillna({"new_speakers": 0})
    return write_mart(result.select(*edition, "talks", "speakers", "new_speakers", "views_total", "views_mean", "views_change",
                                    "top_topic"), out or job_location(spark, "conference_edition_review", base))


CONFERENCE_EDITION_REVIEW_SQL = """
WITH t AS (SELECT l_suppkey AS conference_id, CAST(year(l_shipdate) AS INTEGER) AS year, l_partkey AS s, p_type AS topic,
                  CAST(coalesce(l_quantity, 0) AS DOUBLE) AS v,
                  min(year(l_shipdate)) OVER (PARTITION BY l_suppkey, l_partkey) AS debut
           FROM lineitem LEFT JOIN part ON p_partkey = l_partkey WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL),
e AS (SELECT conference_id, year, count(*) AS talks, count(DISTINCT s) AS speakers, count(DISTINCT s) FILTER (debut = year) AS new_speakers,
             sum(v) AS views_total, avg(v) AS views_mean FROM t GROUP BY 1, 2),
p AS (SELECT conference_id, year, topic, sum(v) AS v FROM t WHERE topic IS NOT NULL GROUP BY ALL),
b AS (SELECT conference_id, year, arg_min(topic, (-v, topic)) AS top_topic FROM p GROUP BY 1, 2)
SELECT e.*, views_mean / nullif(lag(views_mean) OVER (PARTITION BY conference_id ORDER BY year), 0) - 1 AS views_change, top_topic
FROM e LEFT JOIN b USING (conference_id, year)
"""
