"""Spells, opening hours and running totals against answers worked out by hand or by brute force."""

import datetime as dt
import random

import pytest

from lumenstat.functions.hours import week_hours
from lumenstat.operators import merge_spells

DAY = dt.date(2024, 1, 1)


def _date(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_a_long_interval_covers_short_ones(spark):
    # The second home's last interval starts 31 days after the latest end, not after the last one's.
    rows = [("a", 0, 100), ("a", 10, 12), ("a", 20, 25), ("a", 131, 140), ("b", 0, 5), ("b", 35, 40), ("b", 71, 72),
            (None, 3, None), (None, 500, 501)]
    df = spark.createDataFrame([(h, _date(s), _date(e)) for h, s, e in rows], "home string, start date, end date")
    got = {(r["home"], (r["start"] - DAY).days): ((r["spell_start"] - DAY).days, r["spell_end"])
           for r in merge_spells(df, "home", "start", "end", 30).collect()}
    assert got == {("a", 0): (0, _date(100)), ("a", 10): (0, _date(100)), ("a", 20): (0, _date(100)),
                   ("a", 131): (131, _date(140)), ("b", 0): (0, _date(40)), ("b", 35): (0, _date(40)),
                   ("b", 71): (71, _date(72)), (None, 3): (3, None), (None, 500): (3, None)}


def test_spells_against_brute_force(spark):
    pick = random.Random(1)
    rows = [(pick.randrange(12), s := pick.randrange(400), s + pick.choice([0, 3, 20, 90])) for _ in range(300)]
    df = spark.createDataFrame([(h, _date(s), _date(e)) for h, s, e in rows], "home int, start date, end date")
    want = {}
    for home in range(12):
        covered = {d for h, s, e in rows if h == home for d in range(s, e + 8)}
        for start in {s for h, s, _ in rows if h == home}:
            first = start
            while first - 1 in covered:
                first -= 1
            want[home, _date(start)] = _date(first)
    got = merge_spells(df, "home", "start", "end", 8).collect()
    assert {(r["home"], r["start"]): r["spell_start"] for r in got} == want


def _hours(day, start, end):
    return {(day * 24 + h) % 168 for h in range(start, end)}


@pytest.mark.parametrize("text,want", [
    ("ежедневно, круглосуточно", set(range(168))),
    ("пн 09:00–12:00", _hours(0, 9, 12)),
    ("ПН,ср 09:30–12:00", _hours(0, 10, 12) | _hours(2, 10, 12)),
    ("сб-пн 10:00–11:00", _hours(5, 10, 11) | _hours(6, 10, 11) | _hours(0, 10, 11)),
    ("вс 22:00–02:00", _hours(6, 22, 26)),
    ("вт 10:00–10:00", _hours(1, 10, 34)),
    ("вт 09:00–18:00, перерыв 13:00–14:00; ср 09:00–10:00", _hours(1, 9, 13) | _hours(1, 14, 18) | _hours(2, 9, 10)),
    ("пт 18:00–04:00, перерыв 01:00–02:00", _hours(4, 18, 25) | _hours(4, 26, 28)),
    ("пн 09:00–12:00; по звонку", None), ("", None), (None, None), ("пн 09:00", None)])
def test_opening_hours(spark, text, want):
    got = spark.createDataFrame([(text,)], "hours string").select(week_hours("hours").alias("at")).first()["at"]
    assert got == (None if want is None else sorted(want))
