"""Which event follows which within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.functions.dates import hour_start, micros_between
from lumenstat.operators.common import safe_div

START, END = "(start)", "(end)"


def neighbours(df: DataFrame, user: str, ts: str, event: str) -> DataFrame:
    """Each event of a user beside the one before it, as structs ``before`` and
    ``after`` of (at, name): a user's first event has no ``before``, and one more row
    with the last event has no ``after``.

    Events are sorted within (user, hour) slices. Only the first and last event of a
    slice are then sorted per user, to link the slices, so the events of one very
    active user are spread over many tasks and need no join.
    """
    stamp = F.struct(F.col(ts).alias("at"), F.col(event).alias("name"))
    events = df.select(F.col(user).alias("user"), hour_start(ts).alias("slice"), stamp.alias("after"))
    inside = Window.partitionBy("user", "slice").orderBy("after")
    events = events.withColumns({"before": F.lag("after").over(inside), "next": F.lead("after").over(inside)})
    pairs = events.where(F.col("before").isNotNull()).select("user", "before", "after")
    edges = events.where(F.col("before").isNull() | F.col("next").isNull()).select("user", "after", F.col("before").isNull().alias("opens"))
    order = Window.partitionBy("user").orderBy("after", F.desc("opens"))
    edges = edges.withColumns({"before": F.lag("after").over(order), "next": F.lead("after").over(order)})
    pair = lambda before, after: F.struct(before.alias("before"), after.alias("after"))
    link = F.when(F.col("opens"), pair(F.col("before"), F.col("after")))
    end = F.when(F.col("next").isNull(), pair(F.col("after"), F.col("next")))
    links = edges.select("user", F.explode(F.array_compact(F.array(link, end))).alias("pair")).select("user", "pair.*")
    return pairs.unionByName(links)


def _steps(pause: Column) -> Column:
    """The steps that a pair of neighbours stands for: one between them, or the end of
    one session and the start of the next."""
    before, after = F.col("before.name"), F.col("after.name")
    seconds = micros_between("before.at", "after.at")
    step = lambda a, b, micros: F.struct(a.alias("from_event"), b.alias("to_event"), micros.alias("micros"))
    none = F.lit(None).cast("bigint")
    opens, closes = step(F.lit(START), after, none), step(before, F.lit(END), none)
    return (F.when(F.col("before").isNull(), F.array(opens)).when(F.col("after").isNull(), F.array(closes))
            .when(pause, F.array(closes, opens)).otherwise(F.array(step(before, after, seconds))))


def event_paths(df: DataFrame, user: str, ts: str, event: str, gap_seconds: int = 1800) -> DataFrame:
    """How often one event follows another within a session.

    A pause strictly longer than ``gap_seconds`` ends a session; events at the same
    time are ordered by name. Each session gives a step from '(start)' to its
    first event, one between each two neighbours and one from its last event to
    '(end)'. One row per pair that occurs: from_event, to_event, steps, users
    (distinct), share of all steps from from_event, and mean_seconds between the
    two (NULL at the start and end). Steps are counted per user before users are.
    """
    pause = micros_between("before.at", "after.at") > F.lit(int(gap_seconds * 1_000_000))
    steps = neighbours(df, user, ts, event).select("user", F.explode(_steps(pause)).alias("step")).select("user", "step.*")
    pair = ["from_event", "to_event"]
    per_user = steps.groupBy(*pair, "user").agg(F.count(F.lit(1)).alias("steps"), F.sum("micros").alias("micros"))
    counts = per_user.groupBy(*pair).agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("users"), F.sum("micros").alias("micros"))
    total = F.sum("steps").over(Window.partitionBy("from_event"))
    return counts.select(*pair, "steps", "users", safe_div(F.col("steps"), total).alias("share"),
                         (F.col("micros") / F.col("steps") / F.lit(1e6)).alias("mean_seconds"))
