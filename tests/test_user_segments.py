"""Event paths, and product metrics split by segment, on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumenstat.operators import active_users, customer_base, event_paths, ordered_funnel, revenue_metrics
from lumenstat.operators.paths import neighbours

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def events(spark):
    """One user does a third of everything; pauses and hour borders fall between events."""
    pick = random.Random(4)
    rows = []
    for _ in range(900):
        user = pick.choice([1, pick.randrange(2, 30), pick.randrange(2, 30)])
        at = START + dt.timedelta(minutes=pick.choice([15, 30, 61]) * pick.randrange(700), seconds=pick.randrange(3))
        rows.append((user, at, pick.choice(["login", "page", "buy"]), "EU" if user % 3 else None, pick.randrange(50) / 2))
    return rows, spark.createDataFrame(rows, "user long, at timestamp_ntz, name string, region string, amount double").cache()


def test_paths(events):
    rows, df = events
    steps, seconds = Counter(), defaultdict(float)
    users = defaultdict(set)

    def step(user, a, b, pause=None):
        steps[a, b] += 1
        users[a, b].add(user)
        if pause is not None:
            seconds[a, b] += pause

    sessions = 0
    for user in {r[0] for r in rows}:
        own = sorted((at, name) for u, at, name, *_ in rows if u == user)
        for before, now in zip([None, *own], own):
            pause = (now[0] - before[0]).total_seconds() if before else None
            if before and pause <= 1800:
                step(user, before[1], now[1], pause)
                continue
            sessions += 1
            step(user, "(start)", now[1])
            if before:
                step(user, before[1], "(end)")
        step(user, own[-1][1], "(end)")
    got = {(r["from_event"], r["to_event"]): r for r in event_paths(df, "user", "at", "name").collect()}
    assert {k: r["steps"] for k, r in got.items()} == dict(steps)
    assert {k: r["users"] for k, r in got.items()} == {k: len(v) for k, v in users.items()}
    for (a, b), r in got.items():
        assert r["share"] == pytest.approx(steps[a, b] / sum(n for (x, _), n in steps.items() if x == a))
        assert r["mean_seconds"] == (pytest.approx(seconds[a, b] / steps[a, b]) if (a, b) in seconds else None)
    assert sum(n for (a, _), n in steps.items() if a == "(start)") == sessions
    assert sum(n for (_, b), n in steps.items() if b == "(end)") == sessions


def test_neighbours_link_odd_events_from_one_pass_over_the_log(spark, tmp_path):
    """Unknown users are one user; events without a time come first; repeats follow each other."""
    pick = random.Random(8)
    times = [None, *(START + dt.timedelta(minutes=20 * i) for i in range(12))]
    rows = [(pick.choice([None, 1, 2, 3]), pick.choice(times), pick.choice([None, "login", "page"])) for _ in range(120)] + [(4, None, None)]
    known = lambda value: (value is not None, value)
    want = Counter()
    for user in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == user), key=lambda e: (known(e[0]), known(e[1])))
        want.update((user, before, after) for before, after in zip([None, *own], [*own, None]))
    spark.createDataFrame(rows, "user_id long, at timestamp_ntz, name string").write.parquet(f"{tmp_path}/log")
    found = neighbours(spark.read.parquet(f"{tmp_path}/log"), "user_id", "at", "name")
    assert Counter((r["user"], r["before"] and tuple(r["before"]), r["after"] and tuple(r["after"])) for r in found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def _by_segment(df, metric):
    """Rows of a metric split by region, and the same of each region's events alone."""
    split = metric(df, ["region"]).drop("region")
    alone = metric(df.where("region = 'EU'"), None).unionByName(metric(df.where("region IS NULL"), None))
    return sorted(map(str, split.collect())), sorted(map(str, alone.select(split.columns).collect()))


@pytest.mark.parametrize("metric", [
    lambda df, by: active_users(df, "user", "at", ["day", "week"], F.col("name") == "buy", by=by),
    lambda df, by: revenue_metrics(df, "user", "at", F.col("amount"), F.col("name") == "buy", "week", by=by),
    lambda df, by: ordered_funnel(df, "user", "at", "name", ["login", "page", "buy"], 86_400, by=by)],
    ids=["active users", "revenue", "funnel"])
def test_segments_equal_their_own_events(events, metric):
    split, alone = _by_segment(events[1], metric)
    assert split == alone


def test_active_users_of_segments_add_up(events):
    whole = {r["period"]: r["active_users"] for r in active_users(events[1], "user", "at", ["week"]).collect()}
    parts = Counter()
    for r in active_users(events[1], "user", "at", ["week"], by=["region"]).collect():
        parts[r["period"]] += r["active_users"]
    assert parts == whole


def test_customer_base_gives_every_segment_all_periods(events):
    rows = customer_base(events[1].where("region = 'EU' OR at < '2026-03-05'"), "user", "at", "week", by=["region"]).collect()
    weeks = {r["period"] for r in rows}
    assert Counter(r["region"] for r in rows) == {"EU": len(weeks), None: len(weeks)}
    assert all(r["active"] == r["new"] + r["retained"] + r["returned"] for r in rows)
    assert sum(r["new"] for r in rows) == len({r[0] for r in events[0] if r[3] or r[1] < dt.datetime(2026, 3, 5)})
