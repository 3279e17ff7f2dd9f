"""Each query that has a DuckDB statement beside its code must return the same rows as it,
on the sf0.01 sample and on the small copy of the tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import os
from importlib import resources

import duckdb
import pytest

from framewise import jobs
from tests.compare import assert_same_rows, duck_rows, reorder, spark_rows

TABLES = ("players", "tournaments", "matches", "scores")
STATEMENTS = sorted(f.name[:-4] for f in resources.files("framewise.plans").iterdir() if f.name.endswith(".sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root) -> str:
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def duck(sample):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sample, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(name, spark, sample, duck):
    sql = resources.files("framewise.plans").joinpath(f"{name}.sql").read_text()
    names, expected = duck_rows(duck, sql)
    df = getattr(jobs, name)(spark, sample)
    cols = df.columns
    assert sorted(cols) == sorted(names), (cols, names)
    actual = spark_rows(df, cols)
    assert len(actual) > 0, f"{name} returned no rows"
    assert_same_rows(actual, reorder(names, expected, cols), label=name)
