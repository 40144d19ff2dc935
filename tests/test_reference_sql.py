"""Every job with reference SQL returns the same rows as that SQL in DuckDB,
on the regular tables and on the small copy with nulls, repeats and repeated keys."""

import importlib
import inspect
import os
import pkgutil

import pytest

import lumenstat.plans as plans_pkg
from tests.helpers import duck_tables, rows_of_duck, rows_of_spark, same_rows


def _pairs():
    out = []
    for mod_info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"lumenstat.plans.{mod_info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql:
                out.append((f"{mod_info.name}.{name}", fn, sql))
    return out


PAIRS = _pairs()
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def get(base):
        if base not in cache:
            cache[base] = duck_tables(base)
        return cache[base]
    return get


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("label,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_dir, duck, dataset, label, fn, sql):
    base = os.path.join(data_dir, dataset)
    result = fn(spark, base)
    columns = result.columns
    got = rows_of_spark(result, columns)
    want = rows_of_duck(duck(base), sql, columns)
    ok, msg = same_rows(got, want)
    assert ok, f"{label} on {dataset}: {msg}"
