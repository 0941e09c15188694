"""Every query with a SQL statement must return the same rows as the SQL, on the
regular tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import souk.plans
from souk.plans import sql as sql_statements
from support import data_root, diff, duck, rows_of_duck, rows_of_spark


def _jobs() -> dict:
    jobs = {}
    for mod in pkgutil.iter_modules(souk.plans.__path__):
        if mod.name == "sql":
            continue
        m = importlib.import_module(f"souk.plans.{mod.name}")
        for name, fn in vars(m).items():
            if callable(fn) and not name.startswith("_"):
                jobs.setdefault(name, fn)
    return jobs


JOBS = _jobs()
NAMES = sorted(n for n in sql_statements.available() if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statements(spark, name, folder):
    root = data_root(folder)
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), sql_statements.load(name))
    assert got == want, diff(got, want)
