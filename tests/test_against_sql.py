"""Every query with an equivalent SQL statement gives the same rows in Spark and in DuckDB.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

import importlib
import pkgutil

import loadcurve.plans
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def _cases() -> dict:
    """Every job in ``loadcurve.plans`` that has a ``<NAME>_SQL`` constant beside it."""
    found = {}
    for info in pkgutil.iter_modules(loadcurve.plans.__path__):
        module = importlib.import_module(f"loadcurve.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found[name] = (fn, getattr(module, attr))
    return found


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    s_cols, s_rows = spark_rows(fn(spark, root))
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols
    assert_same_rows(s_rows, d_rows)
