"""Match and title reports over ``match_results``.

Every per-player aggregate here is a plain ``groupBy`` so partial
aggregation combines rows map-side: a player who appears in a third of all
matches still sends one partial row per map task, never all of their rows
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.numeric import count_when, pct, sum_when
from framewise.functions.rules import MAJOR_COLUMNS, MAJORS, RANKING, in_folded, is_final_any_case, is_pro, is_title_stage, spelled_as
from framewise.functions.text import concat_text, fold
from framewise.operators.ranking import extremes_per_group, top_k_per_group
from framewise.operators.sides import unfold_sides
from framewise.plans.base import title_holders, title_rows


def _side_rows(mr: DataFrame) -> DataFrame:
    """Each match as a winner-side row and a loser-side row: (player, side, pro, mine, theirs)."""
    return unfold_sides(mr, [
        {"player": F.col("winner"), "side": F.lit(1), "mine": F.col("winner_score"), "theirs": F.col("loser_score")},
        {"player": F.col("loser"), "side": F.lit(2), "mine": F.col("loser_score"), "theirs": F.col("winner_score")},
    ], keep=["match_id", "status"]).withColumn("pro", is_pro("status"))


def _win_loss_counts(mr: DataFrame, consistent_status: bool = False, include_one_sided: bool = False) -> DataFrame:
    """Wins and draws from professional winner-side rows; losses and draws from all loser-side rows.

    With ``consistent_status`` losses too come from professional matches only.  Only players with a professional
    winner-side row and a loser-side row appear, unless ``include_one_sided`` asks for those with either.
    """
    s = _side_rows(mr.where(is_pro("status")) if consistent_status else mr)
    side1, side2, pro = F.col("side") == 1, F.col("side") == 2, F.col("pro")
    mine, theirs = F.col("mine"), F.col("theirs")
    counts = s.groupBy("player").agg(
        count_when(side1 & pro & (mine > theirs)).alias("wins"),
        (count_when(side1 & pro & (mine == theirs)) + count_when(side2 & (mine == theirs))).alias("draws"),
        count_when(side2 & (mine < theirs)).alias("losses"),
        count_when(side1 & pro).alias("_pro_winner_rows"),
        count_when(side2).alias("_loser_rows"),
    )
    won, lost = F.col("_pro_winner_rows") > 0, F.col("_loser_rows") > 0
    return counts.where(won | lost if include_one_sided else won & lost).drop("_pro_winner_rows", "_loser_rows")


def match_win_rates(mr: DataFrame, min_matches: int = 100, consistent_status: bool = False,
                    include_one_sided: bool = False) -> DataFrame:
    """Wins, draws, losses and match win percentage for players with ``min_matches`` counted matches.

    By default wins are professional ones while losses come from all events, and players who never won or never
    lost are absent; ``consistent_status`` and ``include_one_sided`` change that.
    """
    c = _win_loss_counts(mr, consistent_status, include_one_sided)
    total = F.col("wins") + F.col("draws") + F.col("losses")
    return (c.where(total >= min_matches)
            .select("player", "wins", "draws", "losses", pct("wins", total).alias("match_win_percentage"))
            .orderBy(F.col("match_win_percentage").desc(), "player"))


def matches_played(mr: DataFrame, consistent_status: bool = False, include_one_sided: bool = False) -> DataFrame:
    """The number of matches counted by ``match_win_rates`` with the same options, and no minimum."""
    c = _win_loss_counts(mr, consistent_status, include_one_sided)
    return (c.select("player", (F.col("wins") + F.col("draws") + F.col("losses")).alias("matches_played"))
            .orderBy(F.col("matches_played").desc(), "player"))


def whitewash_rates(mr: DataFrame, min_frames: int = 6, min_matches: int = 100) -> DataFrame:
    """Share of professional wins of ``min_frames``+ frames in which the opponent won no frame."""
    rows = mr.where(is_pro("status") & (F.col("winner_score") >= min_frames))
    g = rows.groupBy(F.col("winner").alias("player")).agg(
        count_when(F.col("loser_score") == 0).alias("whitewashes"),
        F.count(F.lit(1)).alias("matches_played"))
    return (g.where(F.col("matches_played") >= min_matches)
            .withColumn("whitewash_percentage", pct("whitewashes", "matches_played"))
            .orderBy(F.col("whitewash_percentage").desc(), "player"))


def title_leaderboard(mr: DataFrame) -> DataFrame:
    """Title holders, most titles first."""
    return title_holders(mr).orderBy(F.col("tournament_wins").desc(), "player")


def title_conversion_rates(mr: DataFrame, min_entries: int = 100) -> DataFrame:
    """Professional titles against events entered, for ranking events, other events and overall.

    An entry is a distinct (player, tournament_name, year, category).  The
    first aggregate builds the entries and carries each entry's title count
    and winner-side rows; the second sums them per player.
    """
    pro = mr.where(is_pro("status"))
    sides = unfold_sides(pro, [
        {"player": F.col("winner"), "side": F.lit(1)},
        {"player": F.col("loser"), "side": F.lit(2)},
    ], keep=["tournament_name", "year", "category", "stage"])
    entries = sides.groupBy("player", "tournament_name", "year", "category").agg(
        count_when(F.col("side") == 1).alias("_winner_rows"),
        count_when((F.col("side") == 1) & is_title_stage("stage")).alias("_titles"))
    ranking = F.lower(F.col("category")) == RANKING.lower()
    other = F.col("category").isNotNull() & ~ranking
    per_player = entries.groupBy("player").agg(
        F.sum("_winner_rows").alias("_winner_rows"),
        F.nullif(F.sum(F.when(ranking, F.col("_titles"))), F.lit(0)).cast("bigint").alias("ranking_wins"),
        count_when(ranking).alias("ranking_entries"),
        F.nullif(F.sum(F.when(other, F.col("_titles"))), F.lit(0)).cast("bigint").alias("non_ranking_wins"),
        count_when(other).alias("non_ranking_entries"),
        F.nullif(F.sum("_titles"), F.lit(0)).cast("bigint").alias("total_wins"))
    total_entries = F.col("ranking_entries") + F.col("non_ranking_entries")
    return (per_player.where((F.col("_winner_rows") > 0) & (total_entries >= min_entries))
            .select("player",
                    "ranking_wins", "ranking_entries", pct("ranking_wins", "ranking_entries").alias("ranking_win_percentage"),
                    "non_ranking_wins", "non_ranking_entries",
                    pct("non_ranking_wins", "non_ranking_entries").alias("non_ranking_win_percentage"),
                    "total_wins", total_entries.alias("total_entries"),
                    pct("total_wins", total_entries).alias("total_win_percentage"))
            .orderBy(F.col("total_win_percentage").desc_nulls_last(), "player"))


def best_without_ranking_title(mr: DataFrame, category: str = RANKING) -> DataFrame:
    """Title holders none of whose professional titles came in a ranking event."""
    ranking_winners = (title_rows(mr).where(F.lower(F.col("category")) == category.lower())
                       .select(F.col("winner").alias("player")))
    return (title_holders(mr).join(ranking_winners, "player", "left_anti")
            .select("player", "tournament_wins")
            .orderBy(F.col("tournament_wins").desc(), "player"))


def worst_major_defeats(mr: DataFrame, events=MAJORS, top_n: int = 40) -> DataFrame:
    """For the ``top_n`` players with most titles, their widest-margin defeat at each major.

    The leaders are a global top-n (``TakeOrderedAndProject``), at most
    ``top_n`` rows, so broadcasting them is safe; defeats are narrowed to the
    leaders before the per-group ranking.
    """
    leaders = (title_holders(mr).orderBy(F.col("tournament_wins").desc(), F.col("player").asc())
               .limit(top_n).select("player", "tournament_wins"))
    defeats = mr.where(in_folded("tournament_name", events)
                       & F.col("winner_score").isNotNull() & F.col("loser_score").isNotNull())
    mine = defeats.join(F.broadcast(leaders), defeats["loser"] == leaders["player"])
    worst = top_k_per_group(mine, ["player", "tournament_name"],
                            [(F.col("winner_score") - F.col("loser_score")).desc(), F.col("match_id").asc()], 1)
    return (worst.orderBy(F.col("tournament_wins").desc(), "player", F.col("tournament_name").desc())
            .select("player", "tournament_name", "year", "stage", F.col("winner").alias("lost_to"),
                    concat_text(F.col("loser_score"), " - ", F.col("winner_score")).alias("score")))


def decider_rates(mr: DataFrame, events=MAJORS, min_matches: int = 30) -> DataFrame:
    """Per major and stage, the share of matches won by a single frame (1-0 included)."""
    rows = mr.where(in_folded("tournament_name", events))
    g = rows.groupBy("tournament_name", fold("stage").alias("stage")).agg(
        sum_when(F.col("winner_score") - F.col("loser_score") == 1).alias("number_of_deciders"),
        F.count(F.lit(1)).alias("matches_played"))
    return (g.where(F.col("matches_played") >= min_matches)
            .withColumn("perc_deciders", pct("number_of_deciders", "matches_played"))
            .orderBy(F.col("perc_deciders").desc_nulls_last(), "tournament_name", "stage"))


def _major_finals(mr: DataFrame, events) -> DataFrame:
    return mr.where(is_final_any_case("stage") & in_folded("tournament_name", events))


def major_titles_rollup(mr: DataFrame, events=MAJORS) -> DataFrame:
    """Major finals won per title holder and event, with a per-player total and a grand total."""
    holders = title_holders(mr).select(F.col("player").alias("winner"), "tournament_wins")
    finals = _major_finals(mr, events).join(holders, "winner")
    rolled = finals.rollup("winner", "tournament_name").agg(
        F.count(F.lit(1)).alias("number_of_titles"),
        F.min("tournament_wins").alias("_career"),
        F.grouping("winner").alias("_gw"), F.grouping("tournament_name").alias("_gt"))
    return (rolled.orderBy("_gw", F.col("_career").desc(), "winner", "_gt", "tournament_name")
            .select(F.when(F.col("_gw") == 1, F.lit("All Players")).otherwise(F.col("winner")).alias("player"),
                    F.when(F.col("_gt") == 1, F.lit("Total")).otherwise(F.col("tournament_name")).alias("tournament_name"),
                    "number_of_titles"))


def major_titles_pivot(mr: DataFrame, events=MAJOR_COLUMNS) -> DataFrame:
    """Major finals won per player, one column per major (0 if none) and a row total.

    The pivot values are passed explicitly, so no extra job discovers them.
    """
    names = [name for name, _ in events]
    finals = _major_finals(mr, names).select("winner", spelled_as("tournament_name", names).alias("_event"))
    wide = finals.groupBy(F.col("winner").alias("player")).pivot("_event", names).count().fillna(0, subset=names)
    cols = [F.col(f"`{name}`").cast("bigint").alias(alias) for name, alias in events]
    total = sum((F.col(f"`{name}`") for name in names), F.lit(0)).cast("bigint")
    return wide.select("player", *cols, total.alias("total")).orderBy(F.col("total").desc(), "player")


def head_to_head_extremes(mr: DataFrame, min_frames: int = 4, min_meetings: int = 10) -> DataFrame:
    """Each title holder's best and worst regular opponent by win ratio.

    Meetings are professional matches with ``winner_score >= min_frames``;
    a draw is a meeting without a win, and a missing loser score is no draw.  Opponents are ranked by
    wins / meetings, then meetings, both descending, then name.
    """
    rows = mr.where(is_pro("status") & (F.col("winner_score") >= min_frames))
    sides = unfold_sides(rows, [
        {"player": F.col("winner"), "opponent": F.col("loser"),
         "win": ~F.col("winner_score").eqNullSafe(F.col("loser_score")), "side": F.lit(1)},
        {"player": F.col("loser"), "opponent": F.col("winner"), "win": F.lit(False), "side": F.lit(2)},
    ], keep=["match_id"])
    # A match against oneself is one meeting, won if the winner side won.
    sides = sides.where((F.col("player") != F.col("opponent")) | (F.col("side") == 1))
    pairs = sides.groupBy("player", "opponent").agg(
        count_when(F.col("win")).alias("wins"), F.count(F.lit(1)).alias("matches_played"))
    pairs = pairs.where(F.col("matches_played") >= min_meetings)
    holders = title_holders(mr).select("player", "tournament_wins")
    mine = pairs.join(holders, "player")
    ratio = F.col("wins").cast("double") / F.col("matches_played").cast("double")
    ends = extremes_per_group(mine, ["player"], [ratio.desc(), F.col("matches_played").desc(), F.col("opponent").asc()])
    return (ends.orderBy(F.col("tournament_wins").desc(), "player", "rank_")
            .select("player", F.when(F.col("rank_") == 1, F.lit("Best")).otherwise(F.lit("Worst")).alias("opponent_type"),
                    F.col("opponent").alias("opponent_name"), "wins", "matches_played",
                    pct("wins", "matches_played").alias("win_percentage")))
