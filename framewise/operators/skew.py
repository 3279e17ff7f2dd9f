"""Joins that stay even when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_spread(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per ``key`` and its number of rows in ``n``.

    ``total`` is the number of ``rows``. Fewer than ``HOT_KEYS`` keys can each have more than that fraction of them, so these
    are broadcast and their rows stay where they are. The rows of any other key are few and are shuffled by it.
    """
    is_hot = F.col("n") > total / HOT_KEYS
    marked = rows.join(F.broadcast(keys.where(is_hot)), key, "left")
    others = marked.where("n is null").select(*rows.columns).join(keys.where(~is_hot), key)
    return marked.where("n is not null").unionByName(others).drop("n")
