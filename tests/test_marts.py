"""Subtotals and distinct counts per level, against plain Python, and how their work is spread."""

from __future__ import annotations

import datetime as dt
import random
from lumenstat.plans import delivery
from lumenstat.plans.delivery import conference_mart


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_restaurants_are_ranked_without_reading_the_dishes_again(spark, tmp_path, monkeypatch):
    day = dt.datetime(2024, 5, 1)
    tables = {
        "lineitem": ("l_orderkey bigint, l_suppkey bigint, l_extendedprice double",
                     [(1, 10, 5.0), (1, 10, 5.0), (1, None, 7.0), (2, 11, None), (2, 10, 2.0), (3, 11, 4.0), (4, 10, 100.0), (5, 10, 1.0)]),
        "orders": ("o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
                   [(1, 1, day), (2, 1, day + dt.timedelta(1)), (3, 2, day), (4, None, day), (5, 9, day)]),
        "customer": ("c_custkey bigint, c_nationkey bigint", [(1, 1), (2, 1)]), "nation": ("n_nationkey bigint, n_name string", [(1, "PERU")])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(delivery, "write_mart", lambda df, path: df)
    value = delivery.delivery_restaurant_value(spark, str(tmp_path))
    assert not any("FileScan" in line for line in _plan(value))
    assert {tuple(r) for r in value.collect()} == {
        ("PERU", 10, 2, 1, 12.0, 0.75, 1, 1, 12.0), ("PERU", 11, 2, 2, 4.0, 0.25, 2, 1, 4.0), (None, 10, 1, 1, 1.0, 1.0, 1, 1, 1.0)}
