"""Column expressions for names, labels and the break text of the score feed.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim surrounding spaces; case is kept."""
    return F.trim(col_(c))


def fold(c: str | Column) -> Column:
    """Comparison key of a name or label: trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def concat_text(*parts: str | Column) -> Column:
    """Join values as text, treating NULL as empty text."""
    return F.concat_ws("", *[col_(p).cast("string") if not isinstance(p, str) else F.lit(p) for p in parts])


def recode(c: str | Column, members: list[str] | tuple[str, ...], label: str) -> Column:
    """Replace any of ``members`` with ``label``; other values, NULL included, pass through."""
    c = col_(c)
    return F.when(c.isin(list(members)), F.lit(label)).otherwise(c)


# A break cell holds one break ("104", "104.0", " 77 ") or several separated
# by commas ("55,60").  Anything else (empty, "n/a", other text) holds none.
_SINGLE = r"^[0-9]+(\.0)?$"
_LIST = r"^[0-9]+( *, *[0-9]+)+$"
_PLAIN = r"^[0-9]+$"


def break_text_kind(c: str | Column) -> Column:
    """Classify break text: 'none' (null, empty, n/a), 'value', 'list' or 'bad'."""
    t = F.trim(col_(c))
    return (
        F.when(t.isNull() | (t == "") | (F.lower(t) == "n/a"), F.lit("none"))
        .when(t.rlike(_SINGLE), F.lit("value"))
        .when(t.rlike(_LIST), F.lit("list"))
        .otherwise(F.lit("bad"))
    )


def is_plain_integer(c: str | Column) -> Column:
    return F.trim(col_(c)).rlike(_PLAIN)


def parse_breaks(c: str | Column) -> Column:
    """The breaks held by a break cell, as ``array<int>`` in text order (empty if none)."""
    t = F.trim(col_(c))
    single = F.array(F.regexp_replace(t, r"\.0$", "").try_cast("int"))
    parts = F.transform(F.split(t, ","), lambda p: F.trim(p).try_cast("int"))
    parsed = F.when(t.rlike(_SINGLE), single).when(t.rlike(_LIST), parts)
    empty = F.array().cast("array<int>")
    return F.coalesce(F.filter(parsed, lambda v: v.isNotNull()), empty)
