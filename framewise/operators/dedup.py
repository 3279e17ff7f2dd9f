"""Choosing one row per key: latest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rn") -> DataFrame:
    """Keep, per key, the first row under ``order`` (e.g. greatest ``loaded_at``).

    ``row_number() == 1`` is planned as a ``WindowGroupLimit`` on both sides of
    the shuffle, so only one candidate per key and map task crosses the
    network.  ``order`` should end in enough columns to make the choice
    deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
