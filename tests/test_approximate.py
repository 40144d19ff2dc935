"""The approximate app-log jobs against exact answers computed by DuckDB:
daily active users within 6% of the exact distinct count, and weekly
purchase quantiles that are amounts of that week whose rank is within 1% of
the week's purchases of the exact rank."""

import os

import pytest

from lumenstat.plans import app
from tests.helpers import duck_tables

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_active_users_estimate_is_close(spark, data_dir, dataset):
    base = os.path.join(data_dir, dataset)
    got = {r["day"]: r["active_users_est"] for r in app.app_active_users_approx(spark, base).collect()}
    exact = dict(duck_tables(base).sql(
        "SELECT CAST(event_dt AS DATE), count(DISTINCT user_id) FROM app_events GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.06 * n, (day, got[day], n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_weekly_purchase_quantiles_are_within_rank_error(spark, data_dir, dataset):
    base = os.path.join(data_dir, dataset)
    result = app.app_purchase_quantiles_approx(spark, base).collect()
    con = duck_tables(base)
    con.execute("""CREATE TEMP TABLE p AS
        SELECT CAST(date_trunc('week', event_dt) AS DATE) AS week, details AS x FROM app_events
        WHERE lower(trim(event_name)) = 'purchase' AND details IS NOT NULL""")
    exact_counts = dict(con.sql("SELECT week, count(*) FROM p GROUP BY 1").fetchall())
    assert {r["week"] for r in result} == set(exact_counts)
    for r in result:
        n = exact_counts[r["week"]]
        assert r["purchases"] == n
        for q, name in zip(app.QUANTILES, app.QUANTILE_NAMES):
            v = r[name]
            below, upto = con.execute(
                "SELECT count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x <= ?) FROM p WHERE week = ?",
                [v, v, r["week"]]).fetchone()
            assert upto > below, f"{name}={v} is not an amount of week {r['week']}"
            target = q * n
            nearest = min(max(target, below + 1), upto)
            # Ranks are whole numbers: in a week of fewer than 100 purchases q * n can fall
            # between two order statistics by more than 1% of n, so one rank is the floor.
            assert abs(nearest - target) <= max(0.01 * n, 1.0), (r["week"], name, v, below, upto, n)
