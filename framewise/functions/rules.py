"""Domain rules and the defaults the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.functions.text import col_, fold

PROFESSIONAL = "Professional"

# The recognised spellings of tournament status.
STATUSES = ("Professional", "Amateur", "Pro-Am", "Seniors")

RANKING = "Ranking"

# The three most prestigious events, the "Triple Crown".
MAJORS = ("World Championship", "UK Championship", "Masters")

# Pivot column order of the major-titles table and the column names it uses.
MAJOR_COLUMNS = (
    ("World Championship", "world_championship"),
    ("Masters", "masters"),
    ("UK Championship", "uk_championship"),
)

WORLD_CHAMPIONSHIP = "World Championship"

FINAL = "Final"

# Stages played at the main venue of the World Championship.
MAIN_STAGES = ("Final", "Semi-Final", "Quarter-Final", "Last 16", "Last 32")

# Stages counted by the stage-reach table, with their column names.
REACH_STAGES = (
    ("final", "final"),
    ("semi-final", "semi_final"),
    ("quarter-final", "quarter_final"),
    ("last 16", "last_16"),
    ("last 32", "last_32"),
)

# Home nations that charting tools know only as one country.
UK_NATIONS = ("England", "Scotland", "Wales", "Northern Ireland")
UNITED_KINGDOM = "United Kingdom"

CENTURY = 100
MAXIMUM = 147


def is_pro(status: str | Column = "status") -> Column:
    """Professional status, ignoring case."""
    return F.lower(col_(status)) == PROFESSIONAL.lower()


def is_title_stage(stage: str | Column = "stage") -> Column:
    """A final in the strict sense used for titles: exactly 'Final', case kept."""
    return col_(stage) == FINAL


def is_final_any_case(stage: str | Column = "stage") -> Column:
    return fold(stage) == FINAL.lower()


def spelled_as(c: str | Column, values) -> Column:
    """The one of ``values`` that equals ``c`` ignoring case and surrounding spaces, in its own spelling; else NULL."""
    out = F.lit(None).cast("string")
    for value in reversed(values):
        out = F.when(fold(c) == value.strip().lower(), F.lit(value)).otherwise(out)
    return out


def in_folded(c: str | Column, values) -> Column:
    """Membership that ignores case and surrounding spaces."""
    return fold(c).isin([v.strip().lower() for v in values])
