"""Session views over the raw tables and the base relations, for Spark SQL users.

``register_views`` names the four raw tables and the three base relations
(``match_results``, ``title_holders``, ``player_breaks``) in the session
catalog, so reports can be written as ``spark.sql(...)`` over them, a view
reading another view as needed.  The views are lazy plans: Catalyst inlines
them into each query that reads them, with the same pushdown and pruning as
the DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from framewise.plans import base
from framewise.sources.readers import read_table

RAW_TABLES = ("players", "tournaments", "matches", "scores")
BASE_VIEWS = ("match_results", "title_holders", "player_breaks")


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Create or replace temporary views of the raw tables and base relations; returns their names."""
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    mr = base.match_results(raw["matches"], raw["tournaments"], raw["players"])
    views = dict(raw)
    views["match_results"] = mr
    views["title_holders"] = base.title_holders(mr)
    views["player_breaks"] = base.player_breaks(raw["scores"], raw["matches"], raw["tournaments"], raw["players"])
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Drop the named temporary views if they exist, so they can be defined again."""
    for name in names:
        spark.catalog.dropTempView(name)
