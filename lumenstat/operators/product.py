"""Product metrics and event analytics: active users, sessions, funnels,
retention, revenue and the state of the user base.

Per-user work is expressed as aggregations and joins on the user key rather
than as windows over all of a user's events, so a single very active account
(a load-test or reseller account) is split across tasks: aggregations
combine map-side and adaptive execution splits skewed join partitions.
Windows run only over bounded rows: one row per user and period or slice of
time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.functions.dates import (micros_between, period_start, period_step,
                                      periods_between, seconds_between, shift_period)
from lumenstat.operators.common import as_list, count_where, join_null_safe, safe_div


def active_users(df: DataFrame, user: str, ts: str, grains: Sequence[str] = ("day",),
                 target: Column | None = None, exact: bool = True, rsd: float = 0.01,
                 by: Sequence[str] | None = None) -> DataFrame:
    """Distinct users per (grain, period) and, with ``target``, distinct users
    who did the target action and their share. ``by`` splits them by segment.

    Exact counts run in two phases: distinct (grain, period, user) with a
    target flag, then counts per period. Each event is expanded once per
    grain, so one scan serves every grain. ``exact=False`` uses HyperLogLog++
    with relative standard deviation ``rsd``.
    """
    by = as_list(by)
    keys = [*by, "grain", "period"]
    flag = F.lit(False) if target is None else F.coalesce(target, F.lit(False))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(ts, g).alias("period")) for g in grains])
    rows = df.select(F.col(user).alias("__u"), *by, flag.alias("__t"), F.explode(periods).alias("__p")) \
        .select("__u", *by, "__t", "__p.grain", "__p.period")
    if not exact:
        return rows.groupBy(*keys).agg(
            F.approx_count_distinct("__u", rsd).alias("active_users"),
            F.approx_count_distinct(F.when(F.col("__t"), F.col("__u")), rsd).alias("buyers"))
    per_user = rows.groupBy(*keys, "__u").agg(F.max("__t").alias("__t"))
    out = per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_users"), count_where(F.col("__t")).alias("buyers"))
    return out.withColumn("buyer_share", safe_div(F.col("buyers"), F.col("active_users")))


def sessionize(df: DataFrame, user: str, ts: str, gap_seconds: int = 1800,
               extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per session: user, session_start, session_end, events, and any
    ``extra`` aggregates. A pause strictly longer than ``gap_seconds`` starts
    a new session; events with equal timestamps share one.

    Time is cut into slices as long as the gap, so all events of a user in one
    slice share a session. Each (user, slice) shrinks to its first and last
    time, however many events it has, and only these rows are sorted per user to
    link slices into sessions. Each event then takes its slice's session start
    by a join, which adaptive execution can split for a heavy user, and
    ``extra`` aggregates run over the events. A slice that is one instant and
    starts a session stays out of the join: its events start the session.
    """
    gap = int(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    events = df.withColumn("__slice", micros - F.pmod(micros, F.lit(max(gap, 1))))
    slices = events.groupBy(user, "__slice").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
    order = Window.partitionBy(user).orderBy("__slice")
    pause = micros_between(F.lag("__last").over(order), "__first")
    slices = slices.withColumn("__start", F.when(F.coalesce(pause > F.lit(gap), F.lit(True)), F.col("__first")))
    slices = slices.withColumn("session_start", F.last("__start", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    longer = slices.where(F.col("session_start") < F.col("__last")).select(user, "__slice", "session_start")
    tagged = join_null_safe(events, longer, [user, "__slice"], "left").withColumn(
        "session_start", F.coalesce("session_start", ts))
    aggs = [F.min(ts).alias("__s"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    out = tagged.groupBy(user, "session_start").agg(*aggs).drop("__s")
    return out.withColumn("duration_s", seconds_between("session_start", "session_end"))


def ordered_funnel(df: DataFrame, user: str, ts: str, event: str, steps: Sequence[str],
                   within_seconds: int, by: Sequence[str] | None = None) -> DataFrame:
    """Users reaching each step in strict time order within a limit counted
    from their entry (first event of step 1).

    Step k is reached at the earliest event named ``steps[k]`` strictly after
    the time of step k-1 and at most ``within_seconds`` after entry. Each step
    is one aggregation joined to the previous step's per-user table, so no
    per-user window is needed. One row per step: step, event_name, users,
    step_conversion, overall_conversion. ``by`` names attributes of the user (one
    value per user) that split the funnel; its segments are those of users who
    entered.
    """
    by = as_list(by)
    first = (df.where(F.col(event) == steps[0]).groupBy(user, *by).agg(F.min(ts).alias("__t")))
    reached = first.withColumn("__entry", F.col("__t"))
    counts = [reached.select(F.lit(1).alias("step"), *by)]
    for i, name in enumerate(steps[1:], start=2):
        cand = df.where(F.col(event) == name).select(user, F.col(ts).alias("__ts"))
        nxt = (cand.join(reached, on=user, how="inner")
               .where((F.col("__ts") > F.col("__t"))
                      & (micros_between("__entry", "__ts") <= F.lit(int(within_seconds * 1_000_000))))
               .groupBy(user, *by).agg(F.min("__ts").alias("__t"), F.first("__entry").alias("__entry")))
        reached = nxt
        counts.append(reached.select(F.lit(i).alias("step"), *by))
    per_step = counts[0]
    for c in counts[1:]:
        per_step = per_step.unionByName(c)
    grid = df.sparkSession.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step int, event_name string")
    tallies = per_step.groupBy(*by, "step").agg(F.count(F.lit(1)).alias("users"))
    if by:
        grid = tallies.where("step = 1").select(*by).join(F.broadcast(grid), on=F.lit(True))
    out = join_null_safe(grid, tallies, [*by, "step"], "left").fillna({"users": 0})
    w = Window.partitionBy(*by).orderBy("step")
    return out.select(
        *by,
        F.col("step").cast("int").alias("step"), "event_name", F.col("users").cast("bigint").alias("users"),
        F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
            safe_div(F.col("users"), F.lag("users").over(w))).alias("step_conversion"),
        safe_div(F.col("users"), F.first("users").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("overall_conversion"))


def user_periods(df: DataFrame, user: str, ts: str, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (user, period) pairs with each user's first period; ``by``
    columns are attributes of the user (one value per user) carried along."""
    by = as_list(by)
    up = df.select(F.col(user).alias("user"), *by, period_start(ts, grain).alias("period")).distinct()
    first = up.groupBy("user", *by).agg(F.min("period").alias("first_period"))
    return join_null_safe(up, first, ["user"] + by, "inner")


def cohort_retention(df: DataFrame, user: str, ts: str, grain: str = "month",
                     horizon: int = 12, by: Sequence[str] | None = None) -> DataFrame:
    """Share of each first-activity cohort active N periods later, N = 0..horizon.

    Cells whose period lies after the last period with activity are omitted;
    observed empty cells are 0, and age 0 is 1. ``by`` splits cohorts by
    attributes of the user (one value per user, NULL a group of its own).
    One row per (by, cohort, age): by, cohort, age, cohort_users, active,
    retention.
    """
    by = as_list(by)
    up = user_periods(df, user, ts, grain, by).withColumn(
        "age", periods_between(F.col("first_period"), F.col("period"), grain))
    cells = up.where(F.col("age") <= horizon).groupBy(*by, F.col("first_period").alias("cohort"), "age") \
        .agg(F.count(F.lit(1)).alias("active"))
    sizes = up.where(F.col("age") == 0).groupBy(*by, F.col("first_period").alias("cohort")) \
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    last = up.agg(F.max("period").alias("__last"))
    grid = sizes.join(F.broadcast(last), on=F.lit(True)).select(
        *by, "cohort", "cohort_users", "__last", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("age"))
    grid = grid.where(shift_period("cohort", grain, F.col("age")) <= F.col("__last")).drop("__last")
    out = join_null_safe(grid, cells, by + ["cohort", "age"], "left").fillna({"active": 0})
    return out.select(*by, "cohort", F.col("age").cast("int").alias("age"),
                      F.col("cohort_users").cast("bigint").alias("cohort_users"),
                      F.col("active").cast("bigint").alias("active"),
                      safe_div(F.col("active"), F.col("cohort_users")).alias("retention"))


def customer_base(df: DataFrame, user: str, ts: str, grain: str = "week", by: Sequence[str] | None = None) -> DataFrame:
    """Per period from the first to the last with activity: active, new,
    retained, returned and lapsed users. ``by`` names attributes of the user (one
    value per user); each of their segments gets all periods.

    new: first period ever; retained: active this and the previous period,
    not new; returned: active, not new, not active the previous period;
    lapsed: active the previous period but not this one. The windows run
    over one row per (user, period).
    """
    by = as_list(by)
    up = user_periods(df, user, ts, grain, by)
    w = Window.partitionBy("user").orderBy("period")
    step = period_step(grain)
    up = up.withColumns({"__prev": F.lag("period").over(w), "__next": F.lead("period").over(w)})
    is_new = F.col("period") == F.col("first_period")
    consecutive = F.col("__prev").isNotNull() & (shift_period("__prev", grain) == F.col("period"))
    counts = up.groupBy(*by, "period").agg(
        F.count(F.lit(1)).alias("active"), count_where(is_new).alias("new"),
        count_where(~is_new & consecutive).alias("retained"),
        count_where(~is_new & ~consecutive).alias("returned"))
    lapsed = up.where(F.col("__next").isNull() | (F.col("__next") != shift_period("period", grain))) \
        .groupBy(*by, shift_period("period", grain).alias("period")).agg(F.count(F.lit(1)).alias("lapsed"))
    bounds = up.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    if by:
        bounds = up.select(*by).distinct().join(F.broadcast(bounds), on=F.lit(True))
    calendar = bounds.select(*by, F.explode(F.sequence("lo", "hi", step)).alias("period"))
    keys = [*by, "period"]
    out = join_null_safe(join_null_safe(calendar, counts, keys, "left"), lapsed, keys, "left") \
        .fillna({"active": 0, "new": 0, "retained": 0, "returned": 0, "lapsed": 0})
    return out.select(*by, F.col("period"), *[F.col(c).cast("bigint").alias(c)
                                         for c in ("active", "new", "retained", "returned", "lapsed")])


def revenue_metrics(df: DataFrame, user: str, ts: str, amount: Column, is_purchase: Column,
                    grain: str = "day", by: Sequence[str] | None = None) -> DataFrame:
    """Per period: revenue, purchases, average order, active users, payers,
    revenue per active user and per payer, and realised lifetime value
    (revenue to date / distinct users seen to date). ``by`` splits them by
    attributes of the user (one value per user).

    Distinct counts run in two phases through one row per (period, user).
    Running totals are windows over the period series, one row per period.
    """
    by = as_list(by)
    keys = [*by, "period"]
    rows = df.select(F.col(user).alias("__u"), *by, period_start(ts, grain).alias("period"),
                     F.coalesce(is_purchase, F.lit(False)).alias("__p"),
                     F.when(is_purchase, F.coalesce(amount, F.lit(0.0))).otherwise(F.lit(0.0)).alias("__amt"))
    per_user = rows.groupBy(*keys, "__u").agg(
        F.sum("__amt").alias("__rev"), count_where(F.col("__p")).alias("__n"))
    first_seen = per_user.groupBy("__u", *by).agg(F.min("period").alias("period")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("__new"))
    per_period = per_user.groupBy(*keys).agg(
        F.sum("__rev").alias("revenue"), F.sum("__n").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("active_users"), count_where(F.col("__n") > 0).alias("payers"))
    out = join_null_safe(per_period, first_seen, keys, "left").fillna({"__new": 0})
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        *keys, "revenue", "purchases",
        safe_div(F.col("revenue"), F.col("purchases")).alias("avg_order"),
        "active_users", "payers",
        safe_div(F.col("revenue"), F.col("active_users")).alias("arpu"),
        safe_div(F.col("revenue"), F.col("payers")).alias("arppu"),
        safe_div(F.sum("revenue").over(w), F.sum("__new").over(w)).alias("ltv"))


def rolling_active_users(df: DataFrame, user: str, ts: str, window_days: int = 28) -> DataFrame:
    """Per day with activity: users active that day (``dau``) and users active
    on any of the ``window_days`` days ending that day (``rolling_users``).

    Each distinct (user, day) covers the days from itself up to the day
    before the user's next active day, at most ``window_days`` days ahead, so
    a user's covered spans never overlap. Every span adds +1 at its start and
    -1 after its end; the rolling count of a day is the running sum of those
    steps. The per-user window runs over one row per active day and the
    running sum over one row per calendar day, so nothing grows with the
    number of events, and no row is copied per covered day.
    """
    days = df.where(F.col(user).isNotNull()).select(user, F.to_date(ts).alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy(user).orderBy("day"))
    limit = F.date_add(F.col("day"), window_days)
    spans = days.select("day", F.least(F.coalesce(nxt, limit), limit).alias("__stop"))
    steps = (spans.select(F.col("day").alias("__d"), F.lit(1).alias("__s"))
             .unionByName(spans.select(F.col("__stop").alias("__d"), F.lit(-1).alias("__s")))
             .groupBy("__d").agg(F.sum("__s").alias("__s")))
    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    running = steps.select(F.col("__d").alias("day"), F.sum("__s").over(
        Window.orderBy("__d").rowsBetween(Window.unboundedPreceding, 0)).alias("rolling_users"))
    return dau.join(running, on="day", how="inner").select(
        "day", F.col("dau").cast("bigint"), F.col("rolling_users").cast("bigint"))
