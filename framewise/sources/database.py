"""The results database: the four feeds as catalog tables and the base relations as views over them.

Analysts query it by name, in this session or, with a persistent catalog, in any other. The views are stored as SQL, so rows
added to a table show in them at once. They return the same rows as the functions of the same names in
``framewise.plans.base``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("players", "tournaments", "matches", "scores")

# In the order in which they are defined: a view may read those before it. ``{db}`` stands for the database.
VIEWS = {
    "match_results": """
        WITH register AS (
            SELECT lower(trim(full_name)) AS name_key, min(trim(full_name)) AS name, min(country) AS country
            FROM {db}.players WHERE full_name IS NOT NULL GROUP BY lower(trim(full_name))
        ), newest AS (
            SELECT max(struct(loaded_at, match_id, tournament_id, stage, player1_name, player2_name, score1, score2, match_date)) AS m
            FROM {db}.matches WHERE match_id <> 0 GROUP BY match_id
        )
        SELECT m.match_id, t.name AS tournament_name, t.year, t.status, t.category, trim(m.stage) AS stage,
               one.name AS winner, one.country AS winner_country, m.score1 AS winner_score,
               two.name AS loser, two.country AS loser_country, m.score2 AS loser_score
        FROM newest
        JOIN {db}.tournaments t ON t.id = m.tournament_id
        JOIN register one ON one.name_key = lower(trim(m.player1_name))
        JOIN register two ON two.name_key = lower(trim(m.player2_name))""",
    "title_holders": """
        SELECT player, tournament_wins, concat(-latest.back, ' ', latest.name) AS most_recent_win
        FROM (
            SELECT winner AS player, count(*) AS tournament_wins,
                   min(CASE WHEN year IS NOT NULL THEN struct(-year AS back, lower(tournament_name) AS folded, tournament_name AS name) END) AS latest
            FROM {db}.match_results WHERE lower(status) = 'professional' AND stage = 'Final' GROUP BY winner
        ) WHERE latest IS NOT NULL""",
    "player_breaks": """
        WITH cells AS (
            SELECT DISTINCT match_id, frame, player, score, breaks_50plus_str
            FROM {db}.scores
            WHERE match_id <> 0 AND trim(breaks_50plus_str) RLIKE '^[0-9]+([.]0|( *, *[0-9]+)*)$'
        ), newest AS (
            SELECT max(struct(loaded_at, match_id, tournament_id, stage, player1_name, player2_name, score1, score2, match_date)) AS m
            FROM {db}.matches WHERE match_id <> 0 GROUP BY match_id
        ), register AS (
            SELECT lower(trim(full_name)) AS name_key, min(trim(full_name)) AS name
            FROM {db}.players WHERE full_name IS NOT NULL GROUP BY lower(trim(full_name))
        ), breaks AS (
            SELECT t.name AS tournament_name, t.year, c.match_id, trim(m.stage) AS stage,
                   trim(CASE WHEN c.player = 1 THEN m.player1_name ELSE m.player2_name END) AS side_name,
                   explode(split(regexp_replace(trim(c.breaks_50plus_str), '[.]0$', ''), ',')) AS digits
            FROM cells c JOIN newest ON c.match_id = m.match_id JOIN {db}.tournaments t ON t.id = m.tournament_id
            WHERE lower(t.status) = 'professional'
        )
        SELECT tournament_name, year, match_id, stage, coalesce(register.name, side_name) AS player, try_cast(trim(digits) AS int) AS break_
        FROM breaks LEFT JOIN register ON name_key = lower(side_name)
        WHERE try_cast(trim(digits) AS int) IS NOT NULL""",
}


def _name(database: str, relation: str) -> str:
    return f"`{database}`.`{relation}`"


def build_database(spark: SparkSession, feeds: Mapping[str, DataFrame], database: str, folder: str) -> None:
    """Store ``feeds`` as tables of ``database`` and define the views; relations of an earlier build are replaced.

    The files go to ``folder``, which should be new and shared, and are complete before any name changes. Files of an earlier
    build stay where they are. A table of one of these names whose files belong to the catalog was not made here: it is left alone
    and the build fails.
    """
    for name in FEEDS:
        feeds[name].write.parquet(posixpath.join(folder, name))
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{posixpath.join(folder, 'database')}'")
    for name in FEEDS:
        if spark.catalog.tableExists(_name(database, name)) and spark.catalog.getTable(_name(database, name)).tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and was not made by build_database")
    for name in reversed(VIEWS):
        spark.sql(f"DROP VIEW IF EXISTS {_name(database, name)}")
    for name in FEEDS:
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, name)}")
        spark.catalog.createTable(_name(database, name), path=posixpath.join(folder, name), source="parquet")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE VIEW {_name(database, name)} AS {query.format(db=f'`{database}`')}")


def relations(spark: SparkSession, database: str) -> DataFrame:
    """``relation, kind, rows, columns`` of the database's seven relations, as the catalog has them."""
    def described(name: str) -> DataFrame:
        kind = "view" if spark.catalog.getTable(_name(database, name)).tableType == "VIEW" else "table"
        rows = spark.table(_name(database, name))
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "rows", F.array(*map(F.lit, rows.columns)).alias("columns"))

    return reduce(DataFrame.unionByName, map(described, [*FEEDS, *VIEWS]))
