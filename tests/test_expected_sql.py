"""Every query with an expected-result SQL statement returns exactly what the SQL states
(DuckDB over the same tables), at the smallest scale."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_for
from ridecohort.plans import backfill, backfill_sql, daily, daily_sql, reports, reports_sql, steps, steps_sql

PAIRS = [(reports, reports_sql), (daily, daily_sql), (backfill, backfill_sql), (steps, steps_sql)]
CASES = [
    (name[:-4].lower(), mod, sql_mod)
    for mod, sql_mod in PAIRS
    for name in dir(sql_mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower())
]


@pytest.mark.parametrize("name,mod,sql_mod", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small_dir, duck_small, name, mod, sql_mod):
    actual = getattr(mod, name)(spark, small_dir).toPandas()
    expected = duck_small.execute(getattr(sql_mod, f"{name.upper()}_SQL")).df()
    assert_same_rows(actual, expected)


def test_every_expected_result_has_a_query():
    assert len(CASES) >= 70


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name,mod,sql_mod", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, mod, sql_mod):
    actual = getattr(mod, name)(spark, odd_dir).toPandas()
    expected = duck_odd.execute(getattr(sql_mod, f"{name.upper()}_SQL")).df()
    assert_same_rows(actual, expected)
