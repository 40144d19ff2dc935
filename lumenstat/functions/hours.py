"""Reading opening-hours texts such as 'пн-пт 09:00–18:00, перерыв 13:00–14:00; сб 10:00–15:00'.

A text has parts separated by ';'. Each part names days (a list, ranges or
'ежедневно' for all), then times ('круглосуточно' for all day), then a break if
there is one. A closing time that is not after the opening time lies on the
next day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
DAY_MINUTES = 24 * 60
WEEK_HOURS = 7 * 24

_DAY = f"(?:{'|'.join(WEEKDAYS)})"
_RUN = rf"{_DAY}(?:\s*[-–]\s*{_DAY})?"
_CLOCK = r"(?:[01]?\d|2[0-4]):[0-5]\d"
_TIMES = rf"({_CLOCK})\s*[-–]\s*({_CLOCK})"
# Groups: days, times, opening, closing, start and end of the break.
PART = (rf"^\s*(ежедневно|{_RUN}(?:\s*,\s*{_RUN})*)\s*,?\s*(круглосуточно|{_TIMES})"
        rf"(?:\s*,\s*перерыв\s+{_TIMES})?\s*$")


def _minutes(clock: Column) -> Column:
    """Minutes from midnight of an 'HH:MM' text; NULL for an empty one."""
    parts = F.split(clock, ":")
    return F.when(clock != "", F.get(parts, F.lit(0)).cast("int") * 60 + F.get(parts, F.lit(1)).cast("int"))


def _day_number(day: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.array_position(F.array(*map(F.lit, WEEKDAYS)), day).cast("int") - 1


def _days(text: Column) -> Column:
    """Day numbers named by a list of days and ranges; a range may pass Sunday."""
    def run(item: Column) -> Column:
        ends = F.split(item, r"\s*[-–]\s*")
        first, last = _day_number(F.trim(F.get(ends, F.lit(0)))), _day_number(F.trim(F.element_at(ends, -1)))
        return F.transform(F.sequence(first, first + F.pmod(last - first, F.lit(7))), lambda d: d % 7)
    return F.when(text == "ежедневно", F.sequence(F.lit(0), F.lit(6))).otherwise(
        F.flatten(F.transform(F.split(text, ","), run)))


def _read(part: Column) -> Column:
    """Days and minutes of one part, as written."""
    group = lambda number: F.regexp_extract(part, PART, number)
    all_day = group(2) == "круглосуточно"
    return F.struct(
        _days(group(1)).alias("days"), F.when(all_day, 0).otherwise(_minutes(group(3))).alias("opening"),
        F.when(all_day, DAY_MINUTES).otherwise(_minutes(group(4))).alias("closing"),
        _minutes(group(5)).alias("pause"), _minutes(group(6)).alias("pause_end"))


def _open_hours(part: Column) -> Column:
    """Hours of the week, from 0 for Monday's first, at whose first minute a part that
    was read is open. An hour is looked at on its day and as the next day's."""
    def between(minute: Column, start: Column, end: Column) -> Column:
        return (minute >= start) & (minute < F.when(end <= start, end + DAY_MINUTES).otherwise(end))

    def is_open(hour: Column) -> Column:
        minute = hour * 60
        paused = between(minute, part["pause"], part["pause_end"]) | between(minute - DAY_MINUTES, part["pause"], part["pause_end"])
        return between(minute, part["opening"], part["closing"]) & ~F.coalesce(paused, F.lit(False))
    hours = F.filter(F.sequence(F.lit(0), F.lit(47)), is_open)
    return F.flatten(F.transform(part["days"], lambda day: F.transform(hours, lambda h: (day * 24 + h) % WEEK_HOURS)))


def week_hours(text: Column | str) -> Column:
    """The hours of the week, from 0 (Monday 0:00) to 167, at whose first minute a
    place with these opening hours is open, in order and once each. NULL for a
    NULL text and for one with any part that can't be read."""
    text = F.lower(F.col(text) if isinstance(text, str) else text)
    parts = F.split(text, ";")
    readable = F.forall(parts, lambda p: F.regexp_like(p, F.lit(PART)))
    return F.when(readable, F.array_sort(F.array_distinct(F.flatten(F.transform(F.transform(parts, _read), _open_hours)))))
