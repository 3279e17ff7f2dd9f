"""Unfolding two-sided rows into one row per participant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unfold_sides(df: DataFrame, sides: Sequence[Mapping[str, Column]], keep: Sequence[str] = ()) -> DataFrame:
    """Emit one row per side of each input row, in a single scan.

    ``sides`` lists, per side, the output columns as expressions over the
    input row; every side must produce the same names.  ``keep`` columns are
    copied to each side's row.  This replaces a self-``UNION`` of the input,
    which would scan and join it once per side.
    """
    names = list(sides[0].keys())
    structs = [F.struct(*[side[n].alias(n) for n in names]) for side in sides]
    return df.select(*keep, F.inline(F.array(*structs)))
