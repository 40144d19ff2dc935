"""E-book and audiobook app: do St Petersburg users spend more time reading
and listening than Moscow users, and daily activity by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.dates import micros_between
from lumenstat.operators import cohort_retention, mean_test, rank_test
from lumenstat.operators.common import safe_div
from lumenstat.plans._sql import normal_upper_sql, t_upper_sql
from lumenstat.session import job_location
from lumenstat.sources import read_table, write_mart, write_table

# The two capitals as they read after trimming and lower-casing.
MOSCOW = "москва"
ST_PETERSBURG = "санкт-петербург"
MS_PER_HOUR = 3_600_000.0


def _city(c):
    return F.lower(F.trim(c))


def reading_units(spark: SparkSession, base: str) -> DataFrame:
    """One row per user with positive listening or reading time: hours and
    the city of most of their sessions (ties to the alphabetically first).

    Both parts are aggregations per user (the city through a count per
    (user, city) and ``min_by``), so no window over a user's sessions."""
    s = read_table(spark, base, "reading_sessions").where(F.col("duration_ms") > 0)
    hours = s.groupBy("user_id").agg((F.sum("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours"))
    return hours.join(user_city(s), on="user_id", how="inner")


def user_city(sessions: DataFrame) -> DataFrame:
    """One row per user: the normalised city of most of the user's sessions
    (ties to the alphabetically first, NULL last), by a count per (user,
    city) and ``min_by``."""
    per_city = sessions.withColumn("city_norm", _city("city")).groupBy("user_id", "city_norm") \
        .agg(F.count(F.lit(1)).alias("__n"))
    return per_city.groupBy("user_id").agg(F.min_by("city_norm", F.struct(
        (-F.col("__n")).alias("n"), F.col("city_norm").isNull().alias("nul"), F.col("city_norm").alias("c")))
        .alias("city"))


_UNITS_SQL = """
WITH s AS (SELECT user_id, lower(trim(city)) AS city, duration_ms FROM reading_sessions WHERE duration_ms > 0),
h AS (SELECT user_id, sum(duration_ms) / 3600000.0 AS hours FROM s GROUP BY user_id),
c AS (SELECT user_id, arg_min(city, (-n, city IS NULL, coalesce(city, ''))) AS city
      FROM (SELECT user_id, city, count(*) AS n FROM s GROUP BY ALL) GROUP BY user_id),
u AS (SELECT h.user_id, h.hours, c.city FROM h JOIN c USING (user_id))
"""


def reading_city_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch t-test of hours per user, St Petersburg (B) against Moscow (A),
    alternative B > A, with Cohen's d."""
    units = reading_units(spark, base).where(F.col("city").isin(MOSCOW, ST_PETERSBURG))
    return mean_test(units, "city", "hours", MOSCOW, ST_PETERSBURG, alternative="greater")


READING_CITY_TEST_SQL = _UNITS_SQL + f"""
, g AS (SELECT count(*) FILTER (WHERE city = '{MOSCOW}') AS n_a, count(*) FILTER (WHERE city = '{ST_PETERSBURG}') AS n_b,
               avg(hours) FILTER (WHERE city = '{MOSCOW}') AS mean_a, avg(hours) FILTER (WHERE city = '{ST_PETERSBURG}') AS mean_b,
               var_samp(hours) FILTER (WHERE city = '{MOSCOW}') AS va, var_samp(hours) FILTER (WHERE city = '{ST_PETERSBURG}') AS vb
        FROM u),
t AS (SELECT *, mean_b - mean_a AS diff, (mean_b - mean_a) / sqrt(va / n_a + vb / n_b) AS t,
             pow(va / n_a + vb / n_b, 2) / (pow(va / n_a, 2) / (n_a - 1) + pow(vb / n_b, 2) / (n_b - 1)) AS df,
             (mean_b - mean_a) / sqrt(((n_a - 1) * va + (n_b - 1) * vb) / (n_a + n_b - 2)) AS cohens_d
      FROM g)
SELECT n_a, n_b, mean_a, mean_b, diff, t, df, {t_upper_sql("t", "df")} AS p_value, cohens_d FROM t
"""


def reading_city_rank_test(spark: SparkSession, base: str) -> DataFrame:
    """Mann-Whitney test of hours per user, St Petersburg (B) against Moscow
    (A), alternative B > A: robust to the skew of reading time."""
    units = reading_units(spark, base).where(F.col("city").isin(MOSCOW, ST_PETERSBURG))
    return rank_test(units, "city", "hours", MOSCOW, ST_PETERSBURG, alternative="greater")


READING_CITY_RANK_TEST_SQL = _UNITS_SQL + f"""
, x AS (SELECT * FROM u WHERE city IN ('{MOSCOW}', '{ST_PETERSBURG}')),
r AS (SELECT *, rank() OVER (ORDER BY hours) + (count(*) OVER (PARTITION BY hours) - 1) / 2 AS mr FROM x),
tie AS (SELECT sum(c * c * c - c) AS tie FROM (SELECT CAST(count(*) AS DOUBLE) AS c FROM x GROUP BY hours)),
rs AS (SELECT count(*) FILTER (WHERE city = '{MOSCOW}') AS n_a, count(*) FILTER (WHERE city = '{ST_PETERSBURG}') AS n_b,
              sum(mr) FILTER (WHERE city = '{ST_PETERSBURG}') AS rb FROM r),
z AS (SELECT n_a, n_b, rb - n_b * (n_b + 1) / 2 AS u,
             n_a * n_b / 12 * (n_a + n_b + 1 - tie.tie / ((n_a + n_b) * (n_a + n_b - 1))) AS var FROM rs, tie)
SELECT n_a, n_b, u, (u - n_a * n_b / 2 - 0.5) / sqrt(var) AS z,
       {normal_upper_sql("((u - n_a * n_b / 2 - 0.5) / sqrt(var))")} AS p_value
FROM z
"""


def reading_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per city (NULL its own group) and day: active users, readers,
    listeners, hours (positive durations only) and hours per active user."""
    s = read_table(spark, base, "reading_sessions").withColumn("city", _city("city"))
    pos = F.when(F.col("duration_ms") > 0, F.col("duration_ms"))
    out = s.groupBy("city", F.to_date("started_at").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("kind") == "read", F.col("user_id"))).alias("readers"),
        F.count_distinct(F.when(F.col("kind") == "listen", F.col("user_id"))).alias("listeners"),
        (F.coalesce(F.sum(pos), F.lit(0)) / F.lit(MS_PER_HOUR)).alias("hours"))
    return out.withColumn("hours_per_user", safe_div(F.col("hours"), F.col("active_users")))


READING_DAILY_ACTIVITY_SQL = """
SELECT lower(trim(city)) AS city, CAST(started_at AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'read') AS readers,
       count(DISTINCT user_id) FILTER (WHERE kind = 'listen') AS listeners,
       coalesce(sum(duration_ms) FILTER (WHERE duration_ms > 0), 0) / 3600000.0 AS hours,
       coalesce(sum(duration_ms) FILTER (WHERE duration_ms > 0), 0) / 3600000.0 / count(DISTINCT user_id) AS hours_per_user
FROM reading_sessions GROUP BY ALL
"""


def reading_weekly_retention(spark: SparkSession, base: str, horizon: int = 6) -> DataFrame:
    """Weekly retention of reading-app users by the Monday week of their first
    session and their city (the city of most of their sessions): cohort
    users, users with a session N weeks later and the share, N = 0..horizon.
    Weeks after the last week of data are left out."""
    sessions = read_table(spark, base, "reading_sessions")
    with_city = sessions.select("user_id", "started_at").join(user_city(sessions), on="user_id", how="inner")
    return cohort_retention(with_city, "user_id", "started_at", "week", horizon, by=["city"])


READING_WEEKLY_RETENTION_SQL = """
WITH c AS (SELECT user_id, arg_min(city, (-n, city IS NULL, coalesce(city, ''))) AS city
           FROM (SELECT user_id, lower(trim(city)) AS city, count(*) AS n FROM reading_sessions GROUP BY ALL)
           GROUP BY user_id),
u AS (SELECT DISTINCT s.user_id, c.city, CAST(date_trunc('week', s.started_at) AS DATE) AS w
      FROM reading_sessions s JOIN c USING (user_id)),
f AS (SELECT user_id, city, min(w) AS cohort FROM u GROUP BY ALL),
a AS (SELECT f.city, f.cohort, CAST((u.w - f.cohort) / 7 AS INTEGER) AS age, count(*) AS active
      FROM u JOIN f USING (user_id) GROUP BY ALL),
sz AS (SELECT city, cohort, count(*) AS cohort_users FROM f GROUP BY ALL),
g AS (SELECT sz.*, CAST(unnest(range(0, 7)) AS INTEGER) AS age FROM sz),
last AS (SELECT max(w) AS lw FROM u)
SELECT g.city, g.cohort, g.age, g.cohort_users, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_users AS retention
FROM g LEFT JOIN a ON a.city IS NOT DISTINCT FROM g.city AND a.cohort = g.cohort AND a.age = g.age
WHERE g.cohort + 7 * g.age <= (SELECT lw FROM last)
"""


DAY_MICROS = 86_400 * 1_000_000


def reading_time_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Time each user really spent reading and listening per day: overlapping sessions
    count once, and time past midnight belongs to its own day. Stored as the daily
    table; sessions of another kind or without a positive duration go to a
    quarantine table.

    A session adds only what reaches beyond the latest end before it, so one sorted
    pass over a user's day measures the time covered in all, by reading and by
    listening."""
    path = out or job_location(spark, "reading_time_ledger", base)
    sessions = read_table(spark, base, "reading_sessions").withColumn("kind", F.lower(F.trim("kind")))
    valid = F.coalesce((F.col("duration_ms") > 0) & F.col("kind").isin("read", "listen"), F.lit(False))
    write_table(sessions.where(~valid), f"{path}/quarantine")
    first = F.to_date("started_at")
    start = micros_between(first.cast("timestamp_ntz"), F.col("started_at"))
    pieces = (sessions.where(valid).select("user_id", "kind", first.alias("first"), start.alias("start"),
                                           (start + F.col("duration_ms") * 1000).alias("end"))
              .withColumn("n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("end") - 1) / DAY_MICROS)))))
    inside = [F.greatest(F.lit(0), F.least(F.lit(DAY_MICROS), F.col(c) - F.col("n") * DAY_MICROS)).alias(c) for c in ("start", "end")]
    days = pieces.select("user_id", F.date_add("first", F.col("n").cast("int")).alias("day"), *inside,
                         F.explode(F.array(F.lit("total"), F.col("kind"))).alias("kind"))
    before = F.max("end").over(Window.partitionBy("user_id", "day", "kind").orderBy("start", "end")
                               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))), F.lit(0))
    seconds = lambda kind: (F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("added"))), F.lit(0)) / 1e6).alias(f"{kind}_s")
    ledger = days.withColumn("added", added).groupBy("user_id", "day").agg(
        F.count_if(F.col("kind") == "total").alias("sessions"), seconds("total"), seconds("read"), seconds("listen"))
    return write_mart(ledger, f"{path}/daily")


READING_TIME_LEDGER_SQL = """
WITH s AS (SELECT session_id, user_id, lower(trim(kind)) AS kind, epoch_us(started_at) AS a, epoch_us(started_at) + duration_ms * 1000 AS b
           FROM reading_sessions WHERE duration_ms > 0 AND lower(trim(kind)) IN ('read', 'listen')),
p AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS d FROM s),
c AS (SELECT session_id, user_id, kind, d, greatest(a, d * 86400000000) AS a, least(b, (d + 1) * 86400000000) AS b FROM p),
k AS (SELECT user_id, d, a, b, unnest(['total', kind]) AS kind FROM c),
m AS (SELECT *, max(b) OVER (PARTITION BY user_id, d, kind ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM k),
t AS (SELECT user_id, d, kind, count(*) AS n, sum(greatest(b - greatest(a, coalesce(seen, a)), 0)) / 1e6 AS s FROM m GROUP BY ALL)
SELECT user_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(sum(n) FILTER (kind = 'total') AS BIGINT) AS sessions,
       sum(s) FILTER (kind = 'total') AS total_s, coalesce(sum(s) FILTER (kind = 'read'), 0) AS read_s,
       coalesce(sum(s) FILTER (kind = 'listen'), 0) AS listen_s
FROM t GROUP BY user_id, d
"""
