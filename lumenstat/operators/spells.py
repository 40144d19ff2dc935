"""Merging time intervals that overlap or nearly touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.common import as_list

# The end of an interval that never ends.
NEVER = "9999-12-31"


def merge_spells(df: DataFrame, by: str | Sequence[str], start: str, end: str, gap_days: int = 0) -> DataFrame:
    """Join intervals of days into spells: an interval that starts at most
    ``gap_days`` after the latest end so far continues the spell, so a long one
    covers short ones inside it.

    One row per (``by``, start day) with its ``spell_start`` and ``spell_end`` (the latest
    end of its spell; NULL if one never ends). A NULL ``end`` never ends; NULLs in ``by``
    are a group of their own. Intervals are reduced to their latest end per
    start day before any sort, so a group never has more rows than there are
    days, however many intervals it holds.
    """
    by = as_list(by)
    days = df.groupBy(*by, start).agg(F.max(F.coalesce(end, F.lit(NEVER).cast("date"))).alias("__end"))
    order = Window.partitionBy(*by).orderBy(start)
    so_far = F.max("__end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = so_far.isNull() | (F.datediff(start, so_far) > gap_days)
    days = days.withColumn("__opens", F.when(opens, F.col(start)))
    days = days.withColumn("spell_start", F.last("__opens", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max("__end").over(Window.partitionBy(*by, "spell_start"))
    return days.select(*by, start, "spell_start", F.nullif(last, F.lit(NEVER).cast("date")).alias("spell_end"))
