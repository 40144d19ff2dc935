"""Calendar expressions.

Periods are returned as dates. Weeks start on Monday. Everything works on
``timestamp_ntz`` inputs without a detour through zoned timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str) -> Column:
    """Monday of the week of a date or timestamp."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the day, week or month containing ``c``."""
    if grain == "day":
        return F.to_date(_col(c))
    if grain == "week":
        return week_start(c)
    if grain == "month":
        return month_start(c)
    raise ValueError(f"unknown grain {grain!r}")


def period_step(grain: str) -> Column:
    """The interval between consecutive period starts, for ``sequence``."""
    return {"day": F.expr("INTERVAL 1 DAY"), "week": F.expr("INTERVAL 7 DAYS"),
            "month": F.expr("INTERVAL 1 MONTH")}[grain]


def periods_between(first: Column, last: Column, grain: str) -> Column:
    """Age in whole periods from period start ``first`` to ``last``."""
    if grain == "day":
        return F.datediff(last, first)
    if grain == "week":
        return (F.datediff(last, first) / 7).cast("int")
    if grain == "month":
        return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    raise ValueError(f"unknown grain {grain!r}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; exact for sub-second timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)


def hour_start(c: Column | str) -> Column:
    """Start of the hour of a ``timestamp_ntz`` value, still without zone."""
    ts = _col(c)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def iso_weekday(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(F.to_date(_col(c))) + 1


def shift_period(c: Column | str, grain: str, n: int | Column = 1) -> Column:
    """The period start ``n`` periods after period start ``c`` (a date)."""
    d = _col(c)
    k = n if isinstance(n, Column) else F.lit(n)
    if grain == "day":
        return F.date_add(d, k)
    if grain == "week":
        return F.date_add(d, k * 7)
    if grain == "month":
        return F.add_months(d, k)
    raise ValueError(f"unknown grain {grain!r}")
