"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    """Rows of a Spark DataFrame as tuples of plain Python values, in ``columns`` order."""
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB query."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def reorder(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 2)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-9, label: str = "") -> None:
    """Equal as multisets; floats may differ by ``float_tol``, far less than the last printed digit."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and abs(float(u) - float(v)) <= float_tol, \
                    f"{label}: row {i} col {j}: {x} != {y}"
            else:
                assert u == v, f"{label}: row {i} col {j}: {x} != {y}"
