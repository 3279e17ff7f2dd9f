"""The base relations every report is built on.

The raw feed is dirty: matches are resent with corrections, rows repeat,
names differ in case and padding.  These functions resolve that once:

* ``current_matches``: the newest delivery of every match.
* ``player_register``: one row per player name, compared trimmed and
  ignoring case, with the display spelling and nationality.
* ``match_results``: each current match with its tournament and both
  players' countries (the base of all match reports).
* ``player_breaks``: every recorded break of 50+ in a professional event.
* ``participant_rows``: each match result unfolded to one row per player.
* ``frame_results``: both sides of every frame on one row.

All are lazy DataFrames; nothing here triggers a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.rules import is_pro, is_title_stage
from framewise.functions.text import break_text_kind, clean, fold, parse_breaks
from framewise.operators.dedup import latest_per_key
from framewise.operators.sides import unfold_sides
from framewise.sources.schemas import MATCH_FIELDS, SCORE_ROW_KEY

UNATTRIBUTED_MATCH = 0


def current_matches(matches: DataFrame) -> DataFrame:
    """Per ``match_id`` other than 0, the row delivered last (greatest ``loaded_at``).

    Exact repeats collapse into one.  If two different rows share the
    greatest ``loaded_at``, the choice is made deterministic by ordering on
    the remaining columns, so the result never depends on file order.
    """
    order = [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last() for c in MATCH_FIELDS if c != "loaded_at"]
    return latest_per_key(matches.where(F.col("match_id") != UNATTRIBUTED_MATCH), ["match_id"], order)


def player_register(players: DataFrame) -> DataFrame:
    """One row per player, two spellings being one player when equal trimmed and ignoring case.

    Columns: ``name_key`` (trimmed, lower case), ``full_name`` (smallest trimmed
    spelling in binary order), ``country`` (smallest non-null value) and
    ``variants`` (distinct raw spellings).
    """
    return (players.where(F.col("full_name").isNotNull())
            .groupBy(fold("full_name").alias("name_key"))
            .agg(F.min(clean("full_name")).alias("full_name"),
                 F.min("country").alias("country"),
                 F.count_distinct("full_name").cast("int").alias("variants")))


def match_results(matches: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Each current match with its tournament and both registered players.

    Matches whose tournament or either player is unknown are dropped.  The
    winner is player 1 and the loser player 2 as the feed lists them, even
    when ``score1 < score2``.
    """
    return with_event_and_players(current_matches(matches), tournaments, players)


def with_event_and_players(rows: DataFrame, tournaments: DataFrame, players: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Match rows of the feed in the columns of ``match_results``, followed by their columns ``keep``."""
    register = player_register(players).select("name_key", "full_name", "country")
    p1 = register.select(F.col("name_key").alias("_k1"), F.col("full_name").alias("winner"),
                         F.col("country").alias("winner_country"))
    p2 = register.select(F.col("name_key").alias("_k2"), F.col("full_name").alias("loser"),
                         F.col("country").alias("loser_country"))
    t = tournaments.select(F.col("id").alias("tournament_id"), F.col("name").alias("tournament_name"),
                           "year", "status", "category")
    m = rows.select(
        "match_id", "tournament_id", clean("stage").alias("stage"),
        fold("player1_name").alias("_k1"), fold("player2_name").alias("_k2"),
        F.col("score1").alias("winner_score"), F.col("score2").alias("loser_score"), *keep)
    joined = m.join(t, "tournament_id").join(p1, "_k1").join(p2, "_k2")
    return joined.select(
        "match_id", "tournament_name", "year", "status", "category", "stage",
        "winner", "winner_country", "winner_score", "loser", "loser_country", "loser_score", *keep)


def participant_rows(mr: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unfold each match result into one row per participant, result from that side, with the columns ``keep`` added."""
    sides = []
    for side, me, other, mine, theirs in ((1, "winner", "loser", "winner_score", "loser_score"),
                                          (2, "loser", "winner", "loser_score", "winner_score")):
        f_for, f_against = F.col(mine), F.col(theirs)
        sides.append({
            "side": F.lit(side),
            "player": F.col(me),
            "opponent": F.col(other),
            "frames_for": f_for,
            "frames_against": f_against,
            "result": (F.when(f_for > f_against, "W").when(f_for < f_against, "L")
                       .when(f_for == f_against, "D")),
        })
    rows = unfold_sides(mr, sides, keep=["match_id", "tournament_name", "year", "status", "category", "stage", *keep])
    return rows.select("match_id", "side", "player", "opponent", "frames_for", "frames_against", "result",
                       "tournament_name", "year", "status", "category", "stage", *keep)


def title_rows(mr: DataFrame) -> DataFrame:
    """Professional matches whose stage is exactly 'Final': a title for the listed winner."""
    return mr.where(is_pro("status") & is_title_stage("stage"))


def title_holders(mr: DataFrame) -> DataFrame:
    """Every player with a professional title in a known year, with the count and latest title.

    The latest title is the one in the latest year, the alphabetically first
    (ignoring case) among several that year.  Titles with no year count but
    cannot be the latest.
    """
    latest = F.when(F.col("year").isNotNull(),
                    F.struct((-F.col("year")).alias("neg_year"), F.lower("tournament_name").alias("folded"),
                             F.col("tournament_name").alias("name"), F.col("year").alias("year")))
    holders = (title_rows(mr).groupBy(F.col("winner").alias("player"))
               .agg(F.count(F.lit(1)).alias("tournament_wins"), F.min(latest).alias("_latest")))
    return holders.where(F.col("_latest").isNotNull()).select(
        "player", "tournament_wins",
        F.concat(F.col("_latest.year").cast("string"), F.lit(" "), F.col("_latest.name")).alias("most_recent_win"))


def score_rows(scores: DataFrame, sides_only: bool = True) -> DataFrame:
    """Score rows of real matches (match_id other than 0), optionally only sides 1 and 2."""
    s = scores.where(F.col("match_id") != UNATTRIBUTED_MATCH)
    if sides_only:
        s = s.where(F.col("player").isin(1, 2))
    return s


def pro_current_matches(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Current matches of professional tournaments, with the edition they belong to."""
    pro = tournaments.where(is_pro("status")).select(
        F.col("id").alias("tournament_id"), F.col("name").alias("tournament_name"), "year")
    return current_matches(matches).join(pro, "tournament_id")


def player_breaks(scores: DataFrame, matches: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Every recorded break of 50+ in a professional event, one row per break.

    Score rows equal in all their key columns count once; a cell holding
    several comma-separated breaks gives one row each.  The side number is
    resolved to the match's player 1 (side 1) or player 2 (any other side),
    shown in the register's spelling when the name is registered.
    """
    # Repeats are removed by an aggregate on the whole row key, combined map-side before the shuffle, so
    # even a match holding a large share of the feed is spread over many tasks; the join on match_id
    # that follows is left to AQE, which splits skewed partitions.
    cells = (scores.where(F.col("breaks_50plus_str").isNotNull() & (F.col("match_id") != UNATTRIBUTED_MATCH))
             .where(break_text_kind("breaks_50plus_str").isin("value", "list"))
             .select(*SCORE_ROW_KEY).dropDuplicates(SCORE_ROW_KEY))
    m = pro_current_matches(matches, tournaments).select(
        "match_id", "tournament_name", "year", clean("stage").alias("stage"),
        clean("player1_name").alias("_p1"), clean("player2_name").alias("_p2"))
    joined = cells.join(m, "match_id").select(
        "tournament_name", "year", "match_id", "stage",
        F.when(F.col("player") == 1, F.col("_p1")).otherwise(F.col("_p2")).alias("_name"),
        F.explode(parse_breaks("breaks_50plus_str")).alias("break_"))
    register = player_register_names(players)
    named = joined.join(register, fold("_name") == F.col("name_key"), "left")
    return named.select("tournament_name", "year", "match_id", "stage",
                        F.coalesce("full_name", "_name").alias("player"), "break_")


def player_register_names(players: DataFrame) -> DataFrame:
    """``name_key`` and display ``full_name`` of every registered player."""
    return player_register(players).select("name_key", "full_name")


def frame_results(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Both sides of every frame of a current match on one row, with the players' names."""
    m = current_matches(matches).select("match_id", clean("player1_name").alias("player1_name"),
                                        clean("player2_name").alias("player2_name"))
    return frame_points(scores).join(m, "match_id").select(
        "match_id", "frame", "player1_name", "player2_name", "points1", "points2", "frame_winner", "complete")


def frame_points(scores: DataFrame) -> DataFrame:
    """Both sides of every frame on one row: ``match_id, frame, points1, points2, frame_winner, complete``.

    ``points1``/``points2`` are the largest score of each side (NULL when the
    side has no row or no score), ``frame_winner`` the side with more points
    (0 on equal points) and ``complete`` whether both sides have a row.
    Repeated score rows cannot change a maximum, so the score rows are
    aggregated directly, with map-side combining before the shuffle.
    """
    per_frame = (score_rows(scores).groupBy("match_id", "frame")
                 .agg(F.max(F.when(F.col("player") == 1, F.col("score"))).alias("points1"),
                      F.max(F.when(F.col("player") == 2, F.col("score"))).alias("points2"),
                      F.max(F.when(F.col("player") == 1, F.lit(True))).alias("_has1"),
                      F.max(F.when(F.col("player") == 2, F.lit(True))).alias("_has2")))
    p1, p2 = F.col("points1"), F.col("points2")
    return per_frame.select(
        "match_id", "frame", "points1", "points2",
        F.when(p1 > p2, 1).when(p1 < p2, 2).when(p1 == p2, 0).alias("frame_winner"),
        (F.coalesce("_has1", F.lit(False)) & F.coalesce("_has2", F.lit(False))).alias("complete"))
