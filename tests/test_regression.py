"""Fitted effects against a solver that gets every effect as a column of its own."""

import random

import numpy as np
import pytest

from lumenstat.operators.regression import fit_effects


def test_fit_equals_the_full_solution(spark):
    pick = random.Random(6)
    # One group holds a third of the rows; some groups have one row or none of their own months.
    rows = [(i, pick.choice(["big", *[f"g{pick.randrange(60)}", None] * 1]), pick.randrange(4), pick.choice([None, "jan", "feb"]),
             pick.random() * 3, pick.gauss(0, 1)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, place string, rooms int, month string, x double, y double")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Groups are then cut by batches of rows.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        got = {r["id"]: r["fit"] for r in fit_effects(df, "y", "x", "place", ["rooms", "month"], "fit").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    columns = [np.ones(len(rows)), np.array([r[4] for r in rows])]
    for c in (1, 2, 3):
        columns += [np.array([r[c] == v for r in rows], float) for v in {r[c] for r in rows}]
    full, y = np.column_stack(columns), np.array([r[5] for r in rows])
    want = full @ np.linalg.lstsq(full, y, rcond=None)[0]
    assert [got[r[0]] for r in rows] == pytest.approx(want.tolist())
