"""Event ticketing: the enriched order fact, autumn demand, popularity of
event types, cities, venues and organizers, mobile against desktop buyers,
and the dashboard mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.dates import days_between, iso_weekday, month_start, periods_between, week_start
from lumenstat.operators import (audience_overlap, compare_segments, demand_dynamics, histogram, join_audit,
                                 popularity, rank_test, reach_share, slice_period)
from lumenstat.operators.common import join_null_safe, safe_div
from lumenstat.operators.marts import cube_sets, subtotals
from lumenstat.operators.ranks import exact_quantiles, standings
from lumenstat.plans._sql import join_audit_sql, normal_upper_sql
from lumenstat.session import job_location
from lumenstat.sources import read_table, write_mart, write_table

AUTUMN = ("2025-09-01", "2025-11-01")
SEPTEMBER = ("2025-09-01", "2025-10-01")
OCTOBER = ("2025-10-01", "2025-11-01")


def _orders(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Distinct orders (rows equal in order_id are copies) with the device
    trimmed and lower-cased. The condition ``where`` is applied before copies
    are removed, so it reaches the scan; copies agree on it."""
    orders = read_table(spark, base, "ticket_orders")
    orders = orders if where is None else orders.where(where)
    return (orders.dropDuplicates(["order_id"])
            .withColumn("device_norm", F.lower(F.trim("device"))))


def _between(col: str, bounds: tuple[str, str]):
    return (F.col(col) >= F.lit(bounds[0]).cast("timestamp_ntz")) & (F.col(col) < F.lit(bounds[1]).cast("timestamp_ntz"))


_ORDERS_SQL = "(SELECT *, lower(trim(device)) AS device_norm FROM (SELECT DISTINCT * FROM ticket_orders))"


def ticket_orders_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the enriched order fact: distinct orders with the show's event
    type, city and organizer. Orders naming an unknown show go to a
    quarantine table; the fact is written partitioned by order month and
    returned re-read. Every distinct order with a known show appears once."""
    path = out or job_location(spark, "ticket_orders_ingest", base)
    orders = _orders(spark, base).withColumn("order_day", F.to_date("created_ts"))
    shows = read_table(spark, base, "shows").select("show_id", "event_type", "city", "organizer")
    write_table(orders.join(shows, on="show_id", how="left_anti"), f"{path}/quarantine")
    fact = orders.join(shows, on="show_id", how="inner").select(
        "order_id", "user_id", "order_day", "device_norm", "currency_code", "revenue", "tickets_count",
        "event_type", "city", "organizer", F.trunc("order_day", "month").alias("order_month"))
    stored = write_mart(fact, f"{path}/fact", ["order_month"])
    return stored.drop("order_month")


TICKET_ORDERS_INGEST_SQL = f"""
SELECT o.order_id, o.user_id, CAST(o.created_ts AS DATE) AS order_day, o.device_norm, o.currency_code,
       o.revenue, o.tickets_count, s.event_type, s.city, s.organizer
FROM {_ORDERS_SQL} o JOIN shows s USING (show_id)
"""


def ticket_join_audit(spark: SparkSession, base: str) -> DataFrame:
    """How all ticket-order rows match shows on show_id, without the join."""
    return join_audit(read_table(spark, base, "ticket_orders"), read_table(spark, base, "shows"), "show_id")


TICKET_JOIN_AUDIT_SQL = join_audit_sql("ticket_orders", "shows", "show_id")


def _rub_orders_with_shows(spark: SparkSession, base: str, when: Column | None = None) -> DataFrame:
    shows = read_table(spark, base, "shows").select("show_id", "event_type")
    roubles = F.col("currency_code") == "rub"
    return _orders(spark, base, roubles if when is None else roubles & when).join(shows, on="show_id", how="inner")


def ticket_autumn_demand(spark: SparkSession, base: str) -> DataFrame:
    """Daily autumn series per event type of rouble orders: orders, tickets
    and revenue for every day (0 when none), change on the previous day,
    7-day mean and running total of orders."""
    facts = _rub_orders_with_shows(spark, base, _between("created_ts", AUTUMN))
    series = demand_dynamics(
        facts, "created_ts",
        {"orders": F.count(F.lit(1)), "tickets": F.sum("tickets_count").cast("bigint"),
         "revenue": F.sum("revenue")},
        AUTUMN[0], AUTUMN[1], "day", 7, ["event_type"])
    return series.select("event_type", F.col("period").alias("day"), "orders", "tickets", "revenue",
                         "orders_change", "orders_7d_mean", "orders_running")


TICKET_AUTUMN_DEMAND_SQL = f"""
WITH o AS (SELECT o.*, s.event_type FROM {_ORDERS_SQL} o JOIN shows s USING (show_id)
           WHERE currency_code = 'rub' AND created_ts >= TIMESTAMP '2025-09-01'
             AND created_ts < TIMESTAMP '2025-11-01'),
d AS (SELECT event_type, CAST(created_ts AS DATE) AS day, count(*) AS orders, sum(tickets_count) AS tickets,
             sum(revenue) AS revenue FROM o GROUP BY ALL),
cal AS (SELECT et.event_type, CAST(t.day AS DATE) AS day
        FROM (SELECT DISTINCT event_type FROM o) et,
             range(DATE '2025-09-01', DATE '2025-11-01', INTERVAL 1 DAY) t(day)),
s AS (SELECT cal.event_type, cal.day, coalesce(d.orders, 0) AS orders, coalesce(d.tickets, 0) AS tickets,
             coalesce(d.revenue, 0) AS revenue
      FROM cal LEFT JOIN d ON cal.event_type = d.event_type AND cal.day = d.day)
SELECT event_type, day, orders, CAST(tickets AS BIGINT) AS tickets, revenue,
       orders - lag(orders) OVER w AS orders_change,
       avg(orders) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7d_mean,
       CAST(sum(orders) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS orders_running
FROM s WINDOW w AS (PARTITION BY event_type ORDER BY day)
"""


POPULARITY_DIMS = ["event_type", "city", "venue_name", "organizer"]


def ticket_popularity(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` event types, cities, venues and organizers by orders, with
    distinct buyers, share and cumulative share of all joined orders."""
    shows = read_table(spark, base, "shows").select("show_id", *POPULARITY_DIMS)
    facts = _orders(spark, base).join(shows, on="show_id", how="inner")
    return popularity(facts, POPULARITY_DIMS, "user_id", k)


TICKET_POPULARITY_SQL = f"""
WITH f AS (SELECT o.user_id, s.event_type, s.city, s.venue_name, s.organizer
           FROM {_ORDERS_SQL} o JOIN shows s USING (show_id)),
l AS ({" UNION ALL ".join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, user_id FROM f"
                          for d in POPULARITY_DIMS)}),
a AS (SELECT dimension, value, count(*) AS orders, count(DISTINCT user_id) AS buyers FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY orders DESC, value NULLS LAST) AS rank FROM a),
t AS (SELECT count(*) AS total FROM f)
SELECT dimension, value, CAST(rank AS INTEGER) AS rank, orders, buyers, orders / total AS share,
       sum(orders) OVER (PARTITION BY dimension ORDER BY rank ROWS UNBOUNDED PRECEDING) / total AS cum_share
FROM r, t WHERE rank <= 10
"""


def ticket_popularity_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` event types, cities, venues and organizers by revenue of rouble
    orders, to set beside their popularity by orders."""
    shows = read_table(spark, base, "shows").select("show_id", *POPULARITY_DIMS)
    facts = _orders(spark, base, F.col("currency_code") == "rub").join(shows, on="show_id", how="inner")
    return popularity(facts, POPULARITY_DIMS, "user_id", k, "revenue")


TICKET_POPULARITY_BY_REVENUE_SQL = f"""
WITH f AS (SELECT o.user_id, o.revenue, s.event_type, s.city, s.venue_name, s.organizer
           FROM {_ORDERS_SQL} o JOIN shows s USING (show_id) WHERE currency_code = 'rub'),
l AS ({" UNION ALL ".join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, user_id, revenue FROM f"
                          for d in POPULARITY_DIMS)}),
a AS (SELECT dimension, value, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue
      FROM l GROUP BY dimension, value),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, value NULLS LAST) AS rank FROM a),
t AS (SELECT sum(revenue) AS total FROM f)
SELECT dimension, value, CAST(rank AS INTEGER) AS rank, orders, buyers, revenue, revenue / total AS share,
       sum(revenue) OVER (PARTITION BY dimension ORDER BY rank ROWS UNBOUNDED PRECEDING) / total AS cum_share
FROM r, t WHERE rank <= 10
"""


# Roubles; refunds and free orders fall below and into the first bounded band.
VALUE_BANDS = (0, 100, 250, 500, 1000, 2500, 5000, 10000)


def ticket_order_value_bands(spark: SparkSession, base: str) -> DataFrame:
    """Rouble orders per device and band of revenue, empty bands included, to see
    how order values differ between mobile and desktop. The outer bands are open,
    and their missing end is NULL."""
    ends = float("inf")
    orders = _orders(spark, base, F.col("currency_code") == "rub").select(F.col("device_norm").alias("device"), "revenue")
    bands = histogram(orders, "revenue", (-ends, *VALUE_BANDS, ends), by=["device"])
    return bands.select("device", F.col("bin").alias("band"), F.when(F.col("lo") > -ends, F.col("lo")).alias("revenue_from"),
                        F.when(F.col("hi") < ends, F.col("hi")).alias("revenue_below"), F.col("n").alias("orders"))


TICKET_ORDER_VALUE_BANDS_SQL = f"""
WITH o AS (SELECT device_norm AS device, revenue FROM {_ORDERS_SQL} WHERE currency_code = 'rub'),
e AS (SELECT band, ends[band] AS revenue_from, ends[band + 1] AS revenue_below
      FROM (SELECT {list(VALUE_BANDS)}::DOUBLE[] AS ends), range({len(VALUE_BANDS) + 1}) t(band))
SELECT d.device, CAST(band AS INTEGER) AS band, revenue_from, revenue_below, count(o.revenue) AS orders
FROM (SELECT DISTINCT device FROM o) d CROSS JOIN e
LEFT JOIN o ON o.device = d.device AND o.revenue >= coalesce(revenue_from, '-infinity'::DOUBLE)
           AND o.revenue < coalesce(revenue_below, 'infinity'::DOUBLE)
GROUP BY ALL
"""


def ticket_device_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Per-user orders, tickets and revenue of mobile against desktop buyers
    (rouble orders), with the difference from mobile. A user counts under
    each device they ordered from."""
    orders = _orders(spark, base, F.col("currency_code") == "rub")
    res = compare_segments(orders, "user_id", "device_norm",
                           {"orders": F.count(F.lit(1)), "tickets": F.sum("tickets_count"),
                            "revenue": F.sum("revenue")}, "mobile")
    return res.select(F.col("device_norm").alias("device"), "users", "mean_orders", "mean_tickets",
                      "mean_revenue", "diff_orders", "diff_revenue", "rel_orders", "rel_revenue")


TICKET_DEVICE_COMPARISON_SQL = f"""
WITH u AS (SELECT user_id, device_norm, count(*) AS orders, sum(tickets_count) AS tickets, sum(revenue) AS revenue
           FROM {_ORDERS_SQL} WHERE currency_code = 'rub' GROUP BY ALL),
s AS (SELECT device_norm AS device, count(*) AS users, avg(orders) AS mean_orders, avg(tickets) AS mean_tickets,
             avg(revenue) AS mean_revenue FROM u GROUP BY device_norm),
b AS (SELECT * FROM s WHERE device = 'mobile')
SELECT s.device, s.users, s.mean_orders, s.mean_tickets, s.mean_revenue,
       s.mean_orders - b.mean_orders AS diff_orders, s.mean_revenue - b.mean_revenue AS diff_revenue,
       (s.mean_orders - b.mean_orders) / nullif(b.mean_orders, 0) AS rel_orders,
       (s.mean_revenue - b.mean_revenue) / nullif(b.mean_revenue, 0) AS rel_revenue
FROM s LEFT JOIN b ON true
"""


def ticket_device_rank_test(spark: SparkSession, base: str) -> DataFrame:
    """Mann-Whitney test of whether desktop buyers spend more per user than
    mobile buyers (rouble orders); users with both devices are excluded and
    counted."""
    orders = _orders(spark, base, F.col("currency_code") == "rub")
    per_user = orders.groupBy("user_id").agg(
        F.count_distinct("device_norm").alias("__devices"), F.first("device_norm").alias("device"),
        F.sum(F.col("revenue").cast("decimal(18,2)")).alias("revenue"))
    excluded = per_user.where(F.col("__devices") > 1).agg(F.count(F.lit(1)).alias("excluded"))
    single = per_user.where(F.col("__devices") == 1)
    res = rank_test(single, "device", "revenue", "mobile", "desktop", "greater")
    return res.join(F.broadcast(excluded), on=F.lit(True)).select("n_a", "n_b", "excluded", "u", "z", "p_value")


TICKET_DEVICE_RANK_TEST_SQL = f"""
WITH u AS (SELECT user_id, count(DISTINCT device_norm) AS devices, any_value(device_norm) AS device,
                  sum(CAST(revenue AS DECIMAL(18, 2))) AS revenue
           FROM {_ORDERS_SQL} WHERE currency_code = 'rub' GROUP BY user_id),
x AS (SELECT * FROM u WHERE devices = 1 AND device IN ('mobile', 'desktop')),
r AS (SELECT *, rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2 AS mr FROM x),
t AS (SELECT sum(c * c * c - c) AS tie FROM (SELECT CAST(count(*) AS DOUBLE) AS c FROM x GROUP BY revenue)),
s AS (SELECT count(*) FILTER (WHERE device = 'mobile') AS n_a, count(*) FILTER (WHERE device = 'desktop') AS n_b,
             sum(mr) FILTER (WHERE device = 'desktop') AS rb FROM r),
z AS (SELECT n_a, n_b, rb - n_b * (n_b + 1) / 2 AS u,
             n_a * n_b / 12 * (n_a + n_b + 1 - t.tie / ((n_a + n_b) * (n_a + n_b - 1))) AS var FROM s, t)
SELECT n_a, n_b, (SELECT count(*) FROM u WHERE devices > 1) AS excluded, u,
       (u - n_a * n_b / 2 - 0.5) / sqrt(var) AS z,
       {normal_upper_sql("((u - n_a * n_b / 2 - 0.5) / sqrt(var))")} AS p_value
FROM z
"""


def ticket_dashboard_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dashboard table of rouble orders by event type, device and week with
    every subtotal of the cube: revenue, orders, tickets, distinct buyers and
    average order. Orders shrink to one row per buyer and finest cell before
    subtotals are made. Written partitioned by week; a
    rerun replaces only the weeks it supplies."""
    facts = _rub_orders_with_shows(spark, base).select(
        "event_type", F.col("device_norm").alias("device"), week_start("created_ts").alias("week"),
        "user_id", "revenue", "tickets_count")
    dims = ["event_type", "device", "week"]
    finest = facts.groupBy(*dims, "user_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").alias("tickets"))
    per_buyer = subtotals(finest, dims, cube_sets(dims), ["revenue", "orders", "tickets"], ["user_id"])
    mart = per_buyer.groupBy(*dims, "grouping_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
        F.sum("tickets").cast("bigint").alias("tickets"), F.count("user_id").alias("buyers"))
    mart = mart.select(*dims, F.col("grouping_id").cast("int").alias("grouping_id"), "revenue", "orders",
                       "tickets", "buyers", safe_div(F.col("revenue"), F.col("orders")).alias("avg_order"))
    path = out or job_location(spark, "ticket_dashboard_mart", base)
    return write_mart(mart, path, ["week"])


TICKET_DASHBOARD_MART_SQL = f"""
WITH f AS (SELECT s.event_type, o.device_norm AS device,
                  CAST(date_trunc('week', o.created_ts) AS DATE) AS week, o.user_id, o.revenue, o.tickets_count
           FROM {_ORDERS_SQL} o JOIN shows s USING (show_id) WHERE o.currency_code = 'rub')
SELECT event_type, device, week, CAST(grouping(event_type, device, week) AS INTEGER) AS grouping_id,
       sum(revenue) AS revenue, count(*) AS orders, CAST(sum(tickets_count) AS BIGINT) AS tickets,
       count(DISTINCT user_id) AS buyers, sum(revenue) / count(*) AS avg_order
FROM f GROUP BY CUBE (event_type, device, week)
"""


def ticket_user_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per buyer: first order (time, device, event type), orders,
    tickets, mean rouble revenue, days to the second order and repeat flags.

    First and second orders are found with aggregates (``min_by`` and a
    ``min`` after excluding the first order), not with a window over all of
    a user's orders."""
    orders = _orders(spark, base)
    order_key = F.struct("created_ts", "order_id")
    per_user = orders.groupBy("user_id").agg(
        F.min_by(F.struct("created_ts", "order_id", "device_norm", "show_id"), order_key).alias("__first"),
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").cast("bigint").alias("tickets"),
        F.avg(F.when(F.col("currency_code") == "rub", F.col("revenue"))).alias("mean_revenue_rub"))
    firsts = per_user.select("user_id", F.col("__first.order_id").alias("__first_id"))
    second = (orders.join(firsts, on="user_id", how="inner").where(F.col("order_id") != F.col("__first_id"))
              .groupBy("user_id").agg(F.min(order_key).alias("__second")))
    shows = read_table(spark, base, "shows").select(F.col("show_id").alias("__show"), "event_type")
    out = (per_user.join(second, on="user_id", how="left")
           .join(shows, on=F.col("__first.show_id") == F.col("__show"), how="left"))
    return out.select(
        "user_id", F.col("__first.created_ts").alias("first_ts"), F.col("__first.device_norm").alias("first_device"),
        F.col("event_type").alias("first_event_type"), "orders", "tickets", "mean_revenue_rub",
        days_between(F.col("__first.created_ts"), F.col("__second.created_ts")).alias("days_to_second"),
        (F.col("orders") >= 2).alias("is_two_plus"), (F.col("orders") >= 5).alias("is_five_plus"))


TICKET_USER_PROFILE_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_ts, order_id) AS rn FROM {_ORDERS_SQL}),
a AS (SELECT user_id, count(*) AS orders, sum(tickets_count) AS tickets,
             avg(revenue) FILTER (WHERE currency_code = 'rub') AS mean_revenue_rub FROM o GROUP BY user_id)
SELECT a.user_id, f.created_ts AS first_ts, f.device_norm AS first_device, s.event_type AS first_event_type,
       a.orders, CAST(a.tickets AS BIGINT) AS tickets, a.mean_revenue_rub,
       (epoch_us(t.created_ts) - epoch_us(f.created_ts)) / 86400000000.0 AS days_to_second,
       a.orders >= 2 AS is_two_plus, a.orders >= 5 AS is_five_plus
FROM a JOIN o f ON f.user_id = a.user_id AND f.rn = 1
LEFT JOIN o t ON t.user_id = a.user_id AND t.rn = 2
LEFT JOIN shows s ON s.show_id = f.show_id
"""


def ticket_weekday_hours(spark: SparkSession, base: str) -> DataFrame:
    """Orders, distinct buyers and share of orders for each of the 168
    (weekday, hour) cells of order creation, empty cells with 0."""
    orders = _orders(spark, base)
    cells = orders.groupBy(iso_weekday("created_ts").alias("weekday"), F.hour("created_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"))
    total = orders.agg(F.count(F.lit(1)).alias("__total"))
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    out = grid.join(cells, on=["weekday", "hour"], how="left").fillna({"orders": 0, "buyers": 0})
    out = out.join(F.broadcast(total), on=F.lit(True))
    return out.select("weekday", "hour", F.col("orders").cast("bigint").alias("orders"),
                      F.col("buyers").cast("bigint").alias("buyers"),
                      safe_div(F.col("orders"), F.col("__total")).alias("share"))


TICKET_WEEKDAY_HOURS_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS_SQL}),
c AS (SELECT CAST(isodow(created_ts) AS INTEGER) AS weekday, CAST(hour(created_ts) AS INTEGER) AS hour,
             count(*) AS orders, count(DISTINCT user_id) AS buyers FROM o GROUP BY ALL),
g AS (SELECT CAST(i // 24 + 1 AS INTEGER) AS weekday, CAST(i % 24 AS INTEGER) AS hour FROM range(168) t(i))
SELECT g.weekday, g.hour, coalesce(c.orders, 0) AS orders, coalesce(c.buyers, 0) AS buyers,
       coalesce(c.orders, 0) / (SELECT count(*) FROM o) AS share
FROM g LEFT JOIN c USING (weekday, hour)
"""


def ticket_month_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Buyers of September against buyers of October 2025: in both, only one,
    either, and the Jaccard index."""
    orders = _orders(spark, base, _between("created_ts", (SEPTEMBER[0], OCTOBER[1])))
    return audience_overlap(orders.where(_between("created_ts", SEPTEMBER)),
                            orders.where(_between("created_ts", OCTOBER)), "user_id")


TICKET_MONTH_AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM ticket_orders
           WHERE created_ts >= TIMESTAMP '2025-09-01' AND created_ts < TIMESTAMP '2025-10-01'),
b AS (SELECT DISTINCT user_id FROM ticket_orders
      WHERE created_ts >= TIMESTAMP '2025-10-01' AND created_ts < TIMESTAMP '2025-11-01'),
j AS (SELECT a.user_id AS ua, b.user_id AS ub FROM a FULL JOIN b ON a.user_id = b.user_id)
SELECT count(ua) AS a_users, count(ub) AS b_users, count(*) FILTER (WHERE ua IS NOT NULL AND ub IS NOT NULL) AS both,
       count(*) FILTER (WHERE ub IS NULL) AS only_a, count(*) FILTER (WHERE ua IS NULL) AS only_b,
       count(*) AS either,
       count(*) FILTER (WHERE ua IS NOT NULL AND ub IS NOT NULL) / nullif(count(*), 0) AS jaccard
FROM j
"""


def ticket_week_facts(spark: SparkSession, base: str) -> DataFrame:
    """Rouble orders of known shows with their Monday week, the input of the weekly sales mart."""
    return _rub_orders_with_shows(spark, base).select(
        "order_id", "user_id", "created_ts", week_start("created_ts").alias("week"), "event_type",
        F.col("device_norm").alias("device"), "revenue", "tickets_count")


def weekly_sales(facts: DataFrame) -> DataFrame:
    """Weekly sales mart rows per (week, event type, device): orders,
    tickets, revenue and distinct buyers. Rows never span weeks, so one week
    can be recomputed and its partition replaced on its own."""
    return facts.groupBy("week", "event_type", "device").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").cast("bigint").alias("tickets"),
        F.sum("revenue").alias("revenue"), F.count_distinct("user_id").alias("buyers"))


def ticket_cohort_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of buyer cohorts: per month of a buyer's first rouble order
    (cohort) and months since it (age): cohort buyers, buyers ordering at that
    age, the revenue of that age and the cumulative revenue per cohort buyer
    (realised lifetime value). Every age from 0 to the last month of data is
    present, 0 when nobody ordered.

    Orders are reduced to one row per (buyer, month) before anything else, so
    a reseller with thousands of orders is a handful of rows; the age grid is
    built per cohort from its size row and the one-row last month."""
    orders = _orders(spark, base, F.col("currency_code") == "rub")
    per_month = orders.groupBy("user_id", month_start("created_ts").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    first = per_month.groupBy("user_id").agg(F.min("month").alias("cohort"))
    cells = per_month.join(first, on="user_id", how="inner").groupBy(
        "cohort", periods_between(F.col("cohort"), F.col("month"), "month").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    last = per_month.agg(F.max("month").alias("__last"))
    grid = sizes.join(F.broadcast(last), on=F.lit(True)).select(
        "cohort", "cohort_buyers",
        F.explode(F.sequence(F.lit(0), periods_between(F.col("cohort"), F.col("__last"), "month").cast("int")))
        .alias("age"))
    out = grid.join(cells, on=["cohort", "age"], how="left").fillna({"active_buyers": 0, "revenue": 0.0})
    to_date = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "cohort", F.col("age").cast("int"), F.col("cohort_buyers").cast("bigint"),
        F.col("active_buyers").cast("bigint"), "revenue",
        safe_div(F.sum("revenue").over(to_date), F.col("cohort_buyers")).alias("cum_revenue_per_buyer"))


TICKET_COHORT_REVENUE_SQL = """
WITH um AS (SELECT user_id, CAST(date_trunc('month', created_ts) AS DATE) AS month, sum(revenue) AS revenue
            FROM (SELECT DISTINCT * FROM ticket_orders) WHERE currency_code = 'rub' GROUP BY ALL),
f AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_buyers FROM f GROUP BY ALL),
c AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, um.month) AS INTEGER) AS age, count(*) AS active_buyers,
             sum(um.revenue) AS revenue
      FROM um JOIN f USING (user_id) GROUP BY ALL),
g AS (SELECT cohort, cohort_buyers, CAST(unnest(range(0, date_diff('month', cohort, last) + 1)) AS INTEGER) AS age
      FROM sz, (SELECT max(month) AS last FROM um) m)
SELECT g.cohort, g.age, g.cohort_buyers, coalesce(c.active_buyers, 0) AS active_buyers,
       coalesce(c.revenue, 0) AS revenue,
       sum(coalesce(c.revenue, 0)) OVER (PARTITION BY g.cohort ORDER BY g.age) / g.cohort_buyers
         AS cum_revenue_per_buyer
FROM g LEFT JOIN c ON c.cohort = g.cohort AND c.age = g.age
"""


REPEAT_HORIZONS = (7, 30, 90)


def ticket_second_order_curve(spark: SparkSession, base: str) -> DataFrame:
    """How soon buyers come back: per device and event type of a buyer's first
    rouble order (NULL event type for an unknown show), buyers and the share
    who placed a second rouble order within 7, 30 and 90 days of the first.

    Orders are ordered by time, then order id. The first order is a
    ``min_by`` per buyer; the second is the earliest later order, found by
    joining orders to that one row per buyer and aggregating, so a reseller
    with thousands of orders needs no per-buyer window."""
    shows = read_table(spark, base, "shows").select("show_id", "event_type")
    orders = (_orders(spark, base, F.col("currency_code") == "rub")
              .join(shows, on="show_id", how="left")
              .select("user_id", "order_id", "created_ts", "device_norm", "event_type"))
    first = orders.groupBy("user_id").agg(F.min_by(
        F.struct("device_norm", "event_type", "created_ts", "order_id"),
        F.struct("created_ts", "order_id")).alias("__f")).select(
        "user_id", F.col("__f.device_norm").alias("first_device"), F.col("__f.event_type").alias("first_event_type"),
        F.col("__f.created_ts").alias("__t1"), F.col("__f.order_id").alias("__id1"))
    later = (orders.join(first.select("user_id", "__t1", "__id1"), on="user_id", how="inner")
             .where((F.col("created_ts") > F.col("__t1"))
                    | ((F.col("created_ts") == F.col("__t1")) & (F.col("order_id") > F.col("__id1"))))
             .groupBy("user_id").agg(F.min("created_ts").alias("__t2")))
    buyers = first.join(later, on="user_id", how="left").withColumn("__days", days_between("__t1", "__t2"))
    n = F.count(F.lit(1))
    return buyers.groupBy("first_device", "first_event_type").agg(
        n.alias("buyers"),
        *[safe_div(F.count_if(F.col("__days") <= d), n).alias(f"share_{d}d") for d in REPEAT_HORIZONS])


TICKET_SECOND_ORDER_CURVE_SQL = """
WITH o AS (SELECT o.user_id, o.order_id, o.created_ts, lower(trim(o.device)) AS dev, s.event_type
           FROM (SELECT DISTINCT * FROM ticket_orders) o LEFT JOIN shows s USING (show_id)
           WHERE o.currency_code = 'rub'),
f AS (SELECT user_id, arg_min({'d': dev, 'e': event_type, 't': created_ts, 'i': order_id}, (created_ts, order_id)) AS r
      FROM o GROUP BY user_id),
s2 AS (SELECT f.user_id, min(o.created_ts) AS t2 FROM f JOIN o ON o.user_id = f.user_id
         AND (o.created_ts > f.r.t OR (o.created_ts = f.r.t AND o.order_id > f.r.i)) GROUP BY f.user_id),
u AS (SELECT f.r.d AS first_device, f.r.e AS first_event_type,
             (epoch_us(s2.t2) - epoch_us(f.r.t)) / 86400000000.0 AS days
      FROM f LEFT JOIN s2 USING (user_id))
SELECT first_device, first_event_type, count(*) AS buyers,
       count(*) FILTER (WHERE days <= 7) / count(*) AS share_7d,
       count(*) FILTER (WHERE days <= 30) / count(*) AS share_30d,
       count(*) FILTER (WHERE days <= 90) / count(*) AS share_90d
FROM u GROUP BY ALL
"""


def ticket_show_sellout_pace(spark: SparkSession, base: str) -> DataFrame:
    """How fast shows sell: days from a show's first order to the first day by whose
    end half of its tickets were sold, next to the median over shows of the same
    event type and city.

    Orders are added up per show and day before shows are joined and running
    totals taken, so one show with most orders is no more work than another.
    """
    orders = read_table(spark, base, "ticket_orders").select("order_id", "show_id", "created_ts", "tickets_count")
    days = (orders.dropDuplicates(["order_id"]).groupBy("show_id", F.to_date("created_ts").alias("day"))
            .agg(F.sum("tickets_count").alias("tickets")))
    pace = reach_share(days, ["show_id"], "day", "tickets", 0.5)
    shows = read_table(spark, base, "shows").select("show_id", "event_type", "city")
    pace = pace.join(shows, "show_id").withColumn("days_to_half", F.datediff("reached", "first_period"))
    peers = ["event_type", "city"]
    medians = exact_quantiles(pace, "days_to_half", [0.5], ["peer_median_days"], peers)
    return join_null_safe(pace, medians, peers, "left").select(
        "show_id", *peers, F.col("first_period").alias("first_day"), F.col("total").alias("tickets"),
        F.col("reached").alias("half_day"), "days_to_half", "peer_median_days")


TICKET_SHOW_SELLOUT_PACE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, show_id, CAST(created_ts AS DATE) AS day, tickets_count FROM ticket_orders),
d AS (SELECT show_id, day, sum(tickets_count) AS n FROM o GROUP BY show_id, day),
r AS (SELECT *, sum(n) OVER (PARTITION BY show_id ORDER BY day) AS sold, sum(n) OVER (PARTITION BY show_id) AS tickets FROM d),
p AS (SELECT show_id, min(day) AS first_day, CAST(any_value(tickets) AS BIGINT) AS tickets,
             min(CASE WHEN 2 * sold >= tickets THEN day END) AS half_day FROM r GROUP BY show_id),
s AS (SELECT p.show_id, event_type, city, first_day, tickets, half_day, CAST(half_day - first_day AS INTEGER) AS days_to_half
      FROM p JOIN shows USING (show_id))
SELECT *, quantile_cont(days_to_half, 0.5) OVER (PARTITION BY event_type, city) AS peer_median_days FROM s
"""


SUMMER = ("2025-06-01", "2025-09-01")
SEASON_DIMENSIONS = ["event_type", "city", "venue_name", "organizer"]


def ticket_season_mix(spark: SparkSession, base: str) -> DataFrame:
    """How autumn shifts ticket sales between event types, cities, venues and
    organizers, next to summer: tickets, revenue and share of revenue per
    season, the change of share and of the price of a ticket, and the place by
    autumn revenue and tickets. Orders in roubles; unknown shows are left out.

    Orders are added up per show in one pass over both seasons, and the sums,
    not the orders, are counted once for each dimension.
    """
    orders = slice_period(read_table(spark, base, "ticket_orders"), "created_ts", SUMMER[0], AUTUMN[1],
                          where=F.col("currency_code") == "rub")
    orders = orders.select("order_id", "show_id", "created_ts", "tickets_count", "revenue").dropDuplicates(["order_id"])
    sums = {f"{season}_{name}": F.coalesce(F.sum(F.when(_between("created_ts", bounds), F.col(column))), F.lit(0))
            for season, bounds in (("summer", SUMMER), ("autumn", AUTUMN))
            for name, column in (("tickets", "tickets_count"), ("revenue", "revenue"))}
    shows = read_table(spark, base, "shows").select("show_id", *SEASON_DIMENSIONS)
    per_show = orders.groupBy("show_id").agg(*[total.alias(name) for name, total in sums.items()]).join(shows, "show_id")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in SEASON_DIMENSIONS])
    values = (per_show.select(*sums, F.explode(pairs).alias("pair")).groupBy("pair.dimension", "pair.value")
              .agg(*[F.sum(name).alias(name) for name in sums]))
    totals = values.groupBy("dimension").agg(F.sum("summer_revenue").alias("__summer"), F.sum("autumn_revenue").alias("__autumn"))
    ranked = standings(values.withColumns({"revenue": F.round(F.col("autumn_revenue") * 100), "tickets": F.col("autumn_tickets"),
                                           "pair": F.struct("dimension", "value")}), "pair", ["revenue", "tickets"], ["dimension"])
    shares = [safe_div(F.col(f"{season}_revenue"), F.col(f"__{season}")) for season in ("summer", "autumn")]
    prices = [safe_div(F.col(f"{season}_revenue"), F.col(f"{season}_tickets")) for season in ("summer", "autumn")]
    return ranked.join(totals, "dimension").select(
        "dimension", "value", "summer_tickets", "autumn_tickets", "summer_revenue", "autumn_revenue",
        shares[0].alias("summer_share"), shares[1].alias("autumn_share"), (shares[1] - shares[0]).alias("share_change"),
        (safe_div(prices[1], prices[0]) - 1).alias("price_change"),
        (F.col("revenue_above") + 1).alias("revenue_rank"), (F.col("tickets_above") + 1).alias("tickets_rank"))


TICKET_SEASON_MIX_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, show_id, created_ts >= TIMESTAMP '2025-09-01' AS autumn, tickets_count AS n, revenue AS r
           FROM ticket_orders WHERE currency_code = 'rub' AND created_ts >= TIMESTAMP '2025-06-01' AND created_ts < TIMESTAMP '2025-11-01'),
j AS (SELECT * FROM o JOIN shows USING (show_id)),
l AS (SELECT 'event_type' AS dimension, event_type AS value, autumn, n, r FROM j UNION ALL SELECT 'city', city, autumn, n, r FROM j
      UNION ALL SELECT 'venue_name', venue_name, autumn, n, r FROM j UNION ALL SELECT 'organizer', organizer, autumn, n, r FROM j),
v AS (SELECT dimension, value, CAST(coalesce(sum(n) FILTER (NOT autumn), 0) AS BIGINT) AS summer_tickets,
             CAST(coalesce(sum(n) FILTER (autumn), 0) AS BIGINT) AS autumn_tickets,
             coalesce(sum(r) FILTER (NOT autumn), 0) AS summer_revenue, coalesce(sum(r) FILTER (autumn), 0) AS autumn_revenue
      FROM l GROUP BY dimension, value),
s AS (SELECT *, summer_revenue / nullif(sum(summer_revenue) OVER d, 0) AS summer_share,
             autumn_revenue / nullif(sum(autumn_revenue) OVER d, 0) AS autumn_share FROM v WINDOW d AS (PARTITION BY dimension))
SELECT *, autumn_share - summer_share AS share_change,
       (autumn_revenue / nullif(autumn_tickets, 0)) / nullif(summer_revenue / nullif(summer_tickets, 0), 0) - 1 AS price_change,
       rank() OVER (PARTITION BY dimension ORDER BY round(autumn_revenue * 100) DESC) AS revenue_rank,
       rank() OVER (PARTITION BY dimension ORDER BY autumn_tickets DESC) AS tickets_rank
FROM s
"""
