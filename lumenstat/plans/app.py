"""Event log of an entertainment app: the clean event table, sessions,
active users, retention, revenue, the state of the user base, the purchase
funnel and how late events reach the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.dates import micros_between, seconds_between, week_start
from lumenstat.operators import (active_users, cohort_retention, customer_base, ordered_funnel,
                                 payer_share, revenue_metrics, rolling_active_users, sessionize)
from lumenstat.operators.common import count_where, join_null_safe, safe_div
from lumenstat.operators.paths import event_paths
from lumenstat.session import job_location
from lumenstat.sources import read_table, write_mart

FUNNEL_STEPS = ["login", "product_page", "product_cart", "purchase"]
DAY_US = 86_400 * 1_000_000
HOUR_US = 3_600 * 1_000_000
EVENT_KEY = ["user_id", "event_dt", "event_name", "details"]


def normalized_events(df: DataFrame) -> DataFrame:
    """Event names trimmed and lower-cased."""
    return df.withColumn("event_name", F.lower(F.trim("event_name")))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return normalized_events(read_table(spark, base, "app_events"))


def _distinct_events(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows once, then names normalised."""
    return normalized_events(read_table(spark, base, "app_events").dropDuplicates())


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per event: rows equal in user, time, normalised name and
    details (NULL equal to NULL) are one event whose received_at is the
    earliest; adds event_day and ``late`` (received more than 24 hours after
    the event). An aggregation, so repeats collapse before the shuffle."""
    events = normalized_events(raw).groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
    return events.select(*EVENT_KEY, "received_at", F.to_date("event_dt").alias("event_day"),
                         (micros_between("event_dt", "received_at") > F.lit(DAY_US)).alias("late"))


def app_events_clean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the clean event table partitioned by event day (dynamic
    partition overwrite, so a rerun over the same input leaves it unchanged)
    and return it re-read."""
    path = out or job_location(spark, "app_events_clean", base)
    return write_mart(clean_events(read_table(spark, base, "app_events")), path, ["event_day"])


APP_EVENTS_CLEAN_SQL = """
SELECT user_id, event_dt, event_name, details, min(received_at) AS received_at, CAST(event_dt AS DATE) AS event_day,
       epoch_us(min(received_at)) - epoch_us(event_dt) > 86400000000 AS late
FROM (SELECT user_id, event_dt, lower(trim(event_name)) AS event_name, details, received_at FROM app_events)
GROUP BY user_id, event_dt, event_name, details
"""


def app_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user: a pause strictly longer than ``gap_seconds`` starts
    a new one. Start, end, events, duration and purchases per session."""
    events = _distinct_events(spark, base)
    s = sessionize(events, "user_id", "event_dt", gap_seconds,
                   {"purchases": count_where(F.col("event_name") == "purchase")})
    return s.select("user_id", "session_start", "session_end", "events", "duration_s", "purchases")


APP_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events),
g AS (SELECT *, CASE WHEN lag(event_dt) OVER w IS NULL
                       OR epoch_us(event_dt) - epoch_us(lag(event_dt) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_dt)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_dt ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_dt) AS session_start, max(event_dt) AS session_end, count(*) AS events,
       CAST(trunc((epoch_us(max(event_dt)) - epoch_us(min(event_dt))) / 1000000) AS BIGINT) AS duration_s,
       count(*) FILTER (WHERE lower(trim(event_name)) = 'purchase') AS purchases
FROM s GROUP BY user_id, sid
"""


def app_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly (Monday) and monthly active users and the share who
    purchased, from one scan of the log."""
    events = _events(spark, base)
    return active_users(events, "user_id", "event_dt", ("day", "week", "month"),
                        F.col("event_name") == "purchase")


APP_ACTIVE_USERS_SQL = """
WITH e AS (SELECT user_id, event_dt, lower(trim(event_name)) AS n FROM app_events),
p AS (SELECT 'day' AS grain, CAST(event_dt AS DATE) AS period, user_id, n FROM e
      UNION ALL SELECT 'week', CAST(date_trunc('week', event_dt) AS DATE), user_id, n FROM e
      UNION ALL SELECT 'month', CAST(date_trunc('month', event_dt) AS DATE), user_id, n FROM e)
SELECT grain, period, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE n = 'purchase') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE n = 'purchase') / count(DISTINCT user_id) AS buyer_share
FROM p GROUP BY ALL
"""


def app_stickiness(spark: SparkSession, base: str, window_days: int = 28) -> DataFrame:
    """Per day with events: daily active users, users active in the trailing
    ``window_days`` days including that day, and stickiness, their ratio
    (DAU/MAU), a measure of how habitual use of the app is."""
    daily = rolling_active_users(_events(spark, base), "user_id", "event_dt", window_days)
    return daily.withColumn("stickiness", safe_div(F.col("dau"), F.col("rolling_users")))


APP_STICKINESS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, CAST(event_dt AS DATE) AS day FROM app_events),
d AS (SELECT day, count(*) AS dau FROM ud GROUP BY day)
SELECT d.day, d.dau, count(DISTINCT u.user_id) AS rolling_users, d.dau / count(DISTINCT u.user_id) AS stickiness
FROM d JOIN ud u ON u.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day, d.dau
"""


def app_active_users_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate daily active users (HyperLogLog++, relative standard
    deviation ``rsd``) for histories too large for exact distinct counts."""
    events = read_table(spark, base, "app_events")
    return events.groupBy(F.to_date("event_dt").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users_est"))


def app_cohort_retention(spark: SparkSession, base: str, horizon: int = 5) -> DataFrame:
    """Weekly retention of first-activity cohorts for ages 0 to ``horizon``."""
    return cohort_retention(read_table(spark, base, "app_events"), "user_id", "event_dt", "week", horizon)


APP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_dt) AS DATE) AS w FROM app_events),
f AS (SELECT user_id, min(w) AS cohort FROM u GROUP BY user_id),
a AS (SELECT f.cohort, CAST((u.w - f.cohort) / 7 AS INTEGER) AS age, count(*) AS active
      FROM u JOIN f USING (user_id) GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY cohort),
g AS (SELECT sz.cohort, CAST(t.age AS INTEGER) AS age, sz.cohort_users
      FROM sz, range(0, 6) t(age) WHERE sz.cohort + CAST(t.age * 7 AS INTEGER) <= (SELECT max(w) FROM u))
SELECT g.cohort, g.age, g.cohort_users, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / g.cohort_users AS retention
FROM g LEFT JOIN a USING (cohort, age)
"""


def app_revenue_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue, purchases, average order, active users, payers, ARPU,
    ARPPU and realised lifetime value (revenue to date / users seen to date)."""
    events = _distinct_events(spark, base)
    out = revenue_metrics(events, "user_id", "event_dt", F.col("details"), F.col("event_name") == "purchase", "day")
    return out.withColumnRenamed("period", "day")


APP_REVENUE_METRICS_SQL = """
WITH e AS (SELECT user_id, event_dt, lower(trim(event_name)) AS n, details FROM (SELECT DISTINCT * FROM app_events)),
d AS (SELECT CAST(event_dt AS DATE) AS day, user_id,
             sum(CASE WHEN n = 'purchase' THEN coalesce(details, 0) ELSE 0 END) AS rev,
             count(*) FILTER (WHERE n = 'purchase') AS np FROM e GROUP BY ALL),
nw AS (SELECT day, count(*) AS new FROM (SELECT user_id, min(day) AS day FROM d GROUP BY user_id) GROUP BY day),
p AS (SELECT day, sum(rev) AS revenue, sum(np) AS purchases, count(*) AS active_users,
             count(*) FILTER (WHERE np > 0) AS payers FROM d GROUP BY day)
SELECT p.day, revenue, CAST(purchases AS BIGINT) AS purchases, revenue / nullif(purchases, 0) AS avg_order,
       active_users, payers, revenue / active_users AS arpu, revenue / nullif(payers, 0) AS arppu,
       sum(revenue) OVER w / sum(coalesce(new, 0)) OVER w AS ltv
FROM p LEFT JOIN nw USING (day) WINDOW w AS (ORDER BY p.day ROWS UNBOUNDED PRECEDING)
"""


def app_customer_base(spark: SparkSession, base: str) -> DataFrame:
    """Per Monday week: active, new, retained, returned and lapsed users."""
    out = customer_base(read_table(spark, base, "app_events"), "user_id", "event_dt", "week")
    return out.withColumnRenamed("period", "week")


APP_CUSTOMER_BASE_SQL = """
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_dt) AS DATE) AS w FROM app_events),
x AS (SELECT u.*, f.fw, lag(w) OVER (PARTITION BY user_id ORDER BY w) AS pw,
             lead(w) OVER (PARTITION BY user_id ORDER BY w) AS nw
      FROM u JOIN (SELECT user_id, min(w) AS fw FROM u GROUP BY user_id) f USING (user_id)),
c AS (SELECT w, count(*) AS active, count(*) FILTER (WHERE w = fw) AS new,
             count(*) FILTER (WHERE w <> fw AND pw = w - 7) AS retained,
             count(*) FILTER (WHERE w <> fw AND (pw IS NULL OR pw <> w - 7)) AS returned
      FROM x GROUP BY w),
l AS (SELECT w + 7 AS w, count(*) AS lapsed FROM x WHERE nw IS NULL OR nw <> w + 7 GROUP BY 1),
cal AS (SELECT CAST(t.w AS DATE) AS w
        FROM range((SELECT min(w) FROM u), (SELECT max(w) FROM u) + INTERVAL 1 DAY, INTERVAL 7 DAY) t(w))
SELECT cal.w AS week, CAST(coalesce(active, 0) AS BIGINT) AS active, CAST(coalesce(new, 0) AS BIGINT) AS new,
       CAST(coalesce(retained, 0) AS BIGINT) AS retained, CAST(coalesce(returned, 0) AS BIGINT) AS returned,
       CAST(coalesce(lapsed, 0) AS BIGINT) AS lapsed
FROM cal LEFT JOIN c USING (w) LEFT JOIN l USING (w)
"""


def app_event_funnel(spark: SparkSession, base: str, within_days: int = 14) -> DataFrame:
    """Users passing login, product page, cart and purchase in time order
    within ``within_days`` of their first login."""
    return ordered_funnel(_events(spark, base), "user_id", "event_dt", "event_name", FUNNEL_STEPS,
                          within_days * 86_400)


def _funnel_sql() -> str:
    parts = ["e AS (SELECT user_id, event_dt AS t, lower(trim(event_name)) AS n FROM app_events)",
             f"s1 AS (SELECT user_id, min(t) AS t, min(t) AS t1 FROM e WHERE n = '{FUNNEL_STEPS[0]}' GROUP BY user_id)"]
    for i, name in enumerate(FUNNEL_STEPS[1:], start=2):
        parts.append(
            f"s{i} AS (SELECT e.user_id, min(e.t) AS t, any_value(p.t1) AS t1 FROM e JOIN s{i - 1} p USING (user_id) "
            f"WHERE e.n = '{name}' AND e.t > p.t AND epoch_us(e.t) - epoch_us(p.t1) <= {14 * DAY_US} "
            f"GROUP BY e.user_id)")
    counts = " UNION ALL ".join(f"SELECT {i} AS step, '{n}' AS event_name, count(*) AS users FROM s{i}"
                                for i, n in enumerate(FUNNEL_STEPS, start=1))
    return ("WITH " + ",\n".join(parts) + f",\nc AS ({counts})\n"
            "SELECT CAST(step AS INTEGER) AS step, event_name, users,\n"
            "       CASE WHEN step = 1 THEN 1.0 ELSE users / nullif(lag(users) OVER (ORDER BY step), 0) END"
            " AS step_conversion,\n"
            "       users / nullif(first_value(users) OVER (ORDER BY step), 0) AS overall_conversion\nFROM c")


APP_EVENT_FUNNEL_SQL = _funnel_sql()


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_NAMES = ["p25", "p50", "p75", "p90", "p99"]


def app_purchase_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per Monday week: exact purchase count and approximate quartiles, 90th
    and 99th percentiles of purchase amounts (Greenwald-Khanna sketch with
    rank error at most purchases / ``accuracy``), mergeable across tasks."""
    p = _events(spark, base).where((F.col("event_name") == "purchase") & F.col("details").isNotNull())
    q = p.groupBy(week_start("event_dt").alias("week")).agg(
        F.count(F.lit(1)).alias("purchases"), F.percentile_approx("details", QUANTILES, accuracy).alias("__q"))
    return q.select("week", "purchases", *[F.col("__q")[i].alias(n) for i, n in enumerate(QUANTILE_NAMES)])


def app_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: rows, rows more than an hour and more than a day late,
    the largest delay in seconds and the share over a day late, to choose
    the watermark of streaming jobs."""
    events = read_table(spark, base, "app_events")
    delay = micros_between("event_dt", "received_at")
    out = events.groupBy(F.to_date("event_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), count_where(delay > F.lit(HOUR_US)).alias("late_1h"),
        count_where(delay > F.lit(DAY_US)).alias("late_1d"),
        F.max(seconds_between("event_dt", "received_at")).alias("max_delay_s"))
    return out.withColumn("share_late_1d", safe_div(F.col("late_1d"), F.col("rows")))


APP_LATE_ARRIVALS_SQL = """
SELECT CAST(event_dt AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_dt) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_dt) > 86400000000) AS late_1d,
       CAST(max(trunc((epoch_us(received_at) - epoch_us(event_dt)) / 1000000)) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_dt) > 86400000000) / count(*) AS share_late_1d
FROM app_events GROUP BY 1
"""


def app_event_paths(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Which event follows which within sessions, and where sessions start and
    end, for a path diagram of user behaviour. Events equal in all columns after
    normalising their names count once."""
    events = _events(spark, base).dropDuplicates()
    return event_paths(events, "user_id", "event_dt", "event_name", gap_seconds)


APP_EVENT_PATHS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_dt, lower(trim(event_name)) AS event_name, details, received_at FROM app_events),
w AS (SELECT user_id, event_name, event_dt, lag(event_name) OVER o AS before, lag(event_dt) OVER o AS before_dt,
             lead(event_dt) OVER o AS after_dt
      FROM e WINDOW o AS (PARTITION BY user_id ORDER BY event_dt, event_name, details, received_at)),
f AS (SELECT *, before_dt IS NULL OR epoch_us(event_dt) - epoch_us(before_dt) > 1800000000 AS starts,
             after_dt IS NULL OR epoch_us(after_dt) - epoch_us(event_dt) > 1800000000 AS ends FROM w),
s AS (SELECT user_id, CASE WHEN starts THEN '(start)' ELSE before END AS from_event, event_name AS to_event,
             CASE WHEN NOT starts THEN (epoch_us(event_dt) - epoch_us(before_dt)) / 1e6 END AS seconds FROM f
      UNION ALL SELECT user_id, event_name, '(end)', NULL FROM f WHERE ends)
SELECT from_event, to_event, count(*) AS steps, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share, avg(seconds) AS mean_seconds
FROM s GROUP BY from_event, to_event
"""


def user_segments(spark: SparkSession, base: str) -> DataFrame:
    """One region and device per user, those of the earliest experiment sign-up."""
    chosen = F.min_by(F.struct("region", "device"), F.struct("first_date", "ab_test", "group")).alias("chosen")
    return read_table(spark, base, "ab_participants").groupBy("user_id").agg(chosen).select("user_id", "chosen.*")


def app_segment_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Weekly metrics per region and device: active users, buyers, revenue per user
    and per buyer, and how many of the users whose first login falls in the week
    go on to view, cart and buy in this order within 14 days.

    A user has one region and device, those of their earliest experiment sign-up
    (NULL without one), so segments add up to the whole app."""
    segment = ["region", "device"]
    events = _events(spark, base).dropDuplicates().join(user_segments(spark, base), "user_id", "left")
    purchase = F.col("event_name") == "purchase"
    weeks = revenue_metrics(events, "user_id", "event_dt", F.col("details"), purchase, "week", segment)
    entry = (events.where(F.col("event_name") == FUNNEL_STEPS[0]).groupBy("user_id")
             .agg(week_start(F.min("event_dt")).alias("week")))
    funnel = ordered_funnel(events.join(entry, "user_id"), "user_id", "event_dt", "event_name", FUNNEL_STEPS,
                            14 * 86_400, ["week", *segment])
    names = ["entered", "viewed", "carted", "bought"]
    reached = funnel.groupBy("week", *segment).agg(*[
        F.max(F.when(F.col("step") == i, F.col("users"))).alias(name) for i, name in enumerate(names, 1)])
    weeks = weeks.select(F.col("period").alias("week"), *segment, "active_users", F.col("payers").alias("buyers"), "revenue",
                         "arpu", "arppu")
    return join_null_safe(weeks, reached, ["week", *segment], "left").fillna(0, names)


APP_SEGMENT_DASHBOARD_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_dt, lower(trim(event_name)) AS event_name, details, received_at FROM app_events),
s AS (SELECT DISTINCT ON (user_id) user_id, region, device FROM ab_participants ORDER BY user_id, first_date, ab_test, "group"),
x AS (SELECT e.*, region, device, CAST(date_trunc('week', event_dt) AS DATE) AS week FROM e LEFT JOIN s USING (user_id)),
m AS (SELECT week, region, device, count(DISTINCT user_id) AS active_users,
             count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
             coalesce(sum(details) FILTER (event_name = 'purchase'), 0) AS revenue FROM x GROUP BY ALL),
f1 AS (SELECT user_id, min(event_dt) AS t0 FROM e WHERE event_name = 'login' GROUP BY 1),
f2 AS (SELECT user_id, t0, min(event_dt) AS t FROM e JOIN f1 USING (user_id)
       WHERE event_name = 'product_page' AND event_dt > t0 AND event_dt <= t0 + INTERVAL 14 DAY GROUP BY 1, 2),
f3 AS (SELECT user_id, t0, min(event_dt) AS t FROM e JOIN f2 USING (user_id)
       WHERE event_name = 'product_cart' AND event_dt > t AND event_dt <= t0 + INTERVAL 14 DAY GROUP BY 1, 2),
f4 AS (SELECT user_id, min(event_dt) AS t FROM e JOIN f3 USING (user_id)
       WHERE event_name = 'purchase' AND event_dt > t AND event_dt <= t0 + INTERVAL 14 DAY GROUP BY 1),
f AS (SELECT CAST(date_trunc('week', f1.t0) AS DATE) AS week, region, device, count(*) AS entered, count(f2.user_id) AS viewed,
             count(f3.user_id) AS carted, count(f4.user_id) AS bought
      FROM f1 LEFT JOIN s USING (user_id) LEFT JOIN f2 ON f2.user_id = f1.user_id LEFT JOIN f3 ON f3.user_id = f1.user_id
      LEFT JOIN f4 ON f4.user_id = f1.user_id GROUP BY 1, 2, 3)
SELECT m.*, revenue / active_users AS arpu, revenue / nullif(buyers, 0) AS arppu, coalesce(entered, 0) AS entered,
       coalesce(viewed, 0) AS viewed, coalesce(carted, 0) AS carted, coalesce(bought, 0) AS bought
FROM m LEFT JOIN f ON f.week = m.week AND f.region IS NOT DISTINCT FROM m.region AND f.device IS NOT DISTINCT FROM m.device
"""


def app_payer_share(spark: SparkSession, base: str) -> DataFrame:
    """Per region and device, how many users ever paid, their share of all users
    and what they spent, to see where the app earns its money. Users without an
    experiment sign-up have no region or device and form a segment of their own."""
    events = _events(spark, base).dropDuplicates()
    users = events.select("user_id").distinct().join(user_segments(spark, base), "user_id", "left")
    payments = events.where(F.col("event_name") == "purchase")
    return payer_share(users, payments, "user_id", "details", ["region", "device"])


APP_PAYER_SHARE_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_dt, lower(trim(event_name)) AS event_name, details, received_at FROM app_events),
s AS (SELECT DISTINCT ON (user_id) user_id, region, device FROM ab_participants ORDER BY user_id, first_date, ab_test, "group"),
u AS (SELECT user_id, sum(details) FILTER (event_name = 'purchase' AND details > 0) AS paid FROM e GROUP BY user_id)
SELECT region, device, count(*) AS users, count(paid) AS payers, count(paid) / count(*) AS payer_share,
       coalesce(sum(paid), 0) AS revenue
FROM u LEFT JOIN s USING (user_id) GROUP BY region, device
"""
