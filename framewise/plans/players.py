"""Player-level reports over participant rows, frame results and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.numeric import count_when, decade, pct
from framewise.functions.rules import RANKING, REACH_STAGES, is_final_any_case, is_pro, is_title_stage
from framewise.functions.text import clean, concat_text, fold
from framewise.operators.sides import unfold_sides
from framewise.operators.windows import running_max
from framewise.plans.base import player_register_names
from framewise.plans.base import title_rows as base_title_rows

SKETCH_BITS = 12  # 2**12 registers, a standard error of about 1.6 %


def head_to_head_records(pr: DataFrame) -> DataFrame:
    """Full record of every ordered pair of players who met, all statuses."""
    r = F.col("result")
    # A match has one row for each side, so rows count meetings; one against oneself is counted on side 1 alone.
    return pr.groupBy("player", "opponent").agg(
        count_when((F.col("player") != F.col("opponent")) | (F.col("side") == 1)).alias("meetings"),
        count_when(r == "W").alias("wins"), count_when(r == "L").alias("losses"), count_when(r == "D").alias("draws"),
        F.coalesce(F.sum("frames_for"), F.lit(0)).cast("bigint").alias("frames_for"),
        F.coalesce(F.sum("frames_against"), F.lit(0)).cast("bigint").alias("frames_against"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def player_season_records(pr: DataFrame) -> DataFrame:
    """Each player's professional record per season year."""
    r = F.col("result")
    rows = pr.where(is_pro("status") & F.col("year").isNotNull())
    g = rows.groupBy("player", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        count_when(r == "W").alias("wins"), count_when(r == "L").alias("losses"), count_when(r == "D").alias("draws"),
        F.coalesce(F.sum("frames_for"), F.lit(0)).cast("bigint").alias("frames_won"),
        F.coalesce(F.sum("frames_against"), F.lit(0)).cast("bigint").alias("frames_lost"))
    return g.withColumn("win_percentage", pct("wins", "matches"))


def career_survival(seasons: DataFrame) -> DataFrame:
    """Of the players who began in each year, how many were still playing after one, two and more years.

    A career runs from a player's first season to the last one; years off don't end it. Every span up to the last year of the
    data has a row, also when nobody is left.
    """
    careers = seasons.groupBy("player").agg(F.min("year").alias("debut_year"), F.max("year").alias("last_year"))
    ends = careers.groupBy("debut_year", "last_year").agg(F.count(F.lit(1)).alias("players"))
    # From here on there is one row per year, however many players there are.
    debuts = ends.groupBy("debut_year").agg(F.sum("players").alias("debuts"), F.max("last_year").alias("last_year"),
                                            F.collect_list(F.struct("last_year", "players")).alias("ends"))
    spans = debuts.withColumn("final_year", F.max("last_year").over(Window.partitionBy())).select(
        "debut_year", "debuts", "ends", F.explode(F.sequence(F.lit(0), F.col("final_year") - F.col("debut_year"))).alias("years_later"))
    until = F.col("debut_year") + F.col("years_later")
    still = F.aggregate("ends", F.lit(0).cast("bigint"), lambda n, e: n + F.when(e["last_year"] >= until, e["players"]).otherwise(0))
    return spans.select("debut_year", "years_later", "debuts", still.alias("still_playing")).withColumn(
        "survival_percentage", pct("still_playing", "debuts"))


def rolling_win_rate(seasons: DataFrame, span: int = 3) -> DataFrame:
    """Win rate over a moving window of ``span`` calendar years, and the best such rate so far.

    The window is a RANGE over the year value, so missing seasons contribute
    nothing.  Each player's partition holds one row per season, bounded by
    the calendar whatever the data volume.
    """
    w = Window.partitionBy("player").orderBy("year").rangeBetween(-(span - 1), Window.currentRow)
    rolled = seasons.select(
        "player", "year",
        F.sum("matches").over(w).cast("bigint").alias("window_matches"),
        F.sum("wins").over(w).cast("bigint").alias("window_wins"))
    rolled = rolled.withColumn("rolling_win_percentage", pct("window_wins", "window_matches"))
    return rolled.withColumn("best_so_far", running_max("rolling_win_percentage", ["year"], ["player"]))


def tournament_champions(mr: DataFrame) -> DataFrame:
    """Champion, runner-up and score of every final (stage 'final' in any case), all statuses."""
    s1, s2 = F.col("winner_score"), F.col("loser_score")
    swapped = s1 < s2
    champ_frames = F.when(swapped, s2).otherwise(s1)
    runner_frames = F.when(swapped, s1).otherwise(s2)
    return mr.where(is_final_any_case("stage")).select(
        "match_id", "tournament_name", "year", "status", "category",
        F.when(swapped, F.col("loser")).otherwise(F.col("winner")).alias("champion"),
        F.when(swapped, F.col("winner")).otherwise(F.col("loser")).alias("runner_up"),
        concat_text(champ_frames, "-", runner_frames).alias("final_score"),
        F.coalesce(swapped, F.lit(False)).alias("reversed"))


def country_title_counts(mr: DataFrame) -> DataFrame:
    """Professional titles per player nationality and year; home nations stay separate."""
    titles = mr.where(is_pro("status") & is_title_stage("stage"))
    return titles.groupBy(F.col("winner_country").alias("country"), "year").agg(
        F.count(F.lit(1)).alias("titles"), F.count_distinct("winner").alias("distinct_champions"))


def stage_reach_counts(pr: DataFrame, stages=REACH_STAGES) -> DataFrame:
    """Distinct editions in which each player reached each stage of professional events."""
    rows = pr.where(is_pro("status")).select(
        "player", "tournament_name", "year", fold("stage").alias("stage"),
        (is_final_any_case("stage") & (F.col("result") == "W")).alias("won_final"))
    reached = rows.groupBy("player", "tournament_name", "year", "stage").agg(
        F.max(F.col("won_final").cast("int")).alias("won_final"))
    aggs = [count_when(F.col("stage") == key).alias(name) for key, name in stages]
    aggs.append(count_when((F.col("stage") == "final") & (F.col("won_final") == 1)).alias("titles"))
    return reached.groupBy("player").agg(*aggs)


def nation_head_to_head(mr: DataFrame) -> DataFrame:
    """Match record of each nationality against each other nationality in professional events."""
    rows = mr.where(is_pro("status") & F.col("winner_country").isNotNull() & F.col("loser_country").isNotNull()
                    & (F.col("winner_country") != F.col("loser_country"))
                    & F.col("winner_score").isNotNull() & F.col("loser_score").isNotNull())
    sides = unfold_sides(rows, [
        {"country": F.col("winner_country"), "opponent_country": F.col("loser_country"),
         "mine": F.col("winner_score"), "theirs": F.col("loser_score")},
        {"country": F.col("loser_country"), "opponent_country": F.col("winner_country"),
         "mine": F.col("loser_score"), "theirs": F.col("winner_score")},
    ])
    mine, theirs = F.col("mine"), F.col("theirs")
    return sides.groupBy("country", "opponent_country").agg(
        F.count(F.lit(1)).alias("matches"), count_when(mine > theirs).alias("wins"),
        count_when(mine == theirs).alias("draws"), count_when(mine < theirs).alias("losses"))


def host_country_summary(tournaments: DataFrame) -> DataFrame:
    """Professional events and host cities per host country and decade."""
    t = tournaments.where(is_pro("status") & F.col("year").isNotNull()).select(
        clean("country").alias("country"), decade("year").alias("decade"), "name", "year",
        clean("city").alias("city"), (F.lower("category") == RANKING.lower()).alias("_ranking"))
    edition = F.struct("name", "year")
    return t.groupBy("country", "decade").agg(
        F.count_distinct(edition).alias("editions"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct(F.when(F.col("_ranking"), edition)).alias("ranking_editions"))


def frame_sides(fr: DataFrame, players: DataFrame) -> DataFrame:
    """Complete frames as one row per named player: (player, side, won, tied, points_for, points_against).

    Names are shown in the register's spelling when registered, else trimmed;
    the register is joined once, after unfolding both sides.
    """
    rows = fr.where(F.col("complete"))
    sides = unfold_sides(rows, [
        {"_name": F.col("player1_name"), "side": F.lit(1), "points_for": F.col("points1"),
         "points_against": F.col("points2")},
        {"_name": F.col("player2_name"), "side": F.lit(2), "points_for": F.col("points2"),
         "points_against": F.col("points1")},
    ], keep=["frame_winner"]).where(F.col("_name").isNotNull())
    register = player_register_names(players)
    named = sides.join(register, fold("_name") == F.col("name_key"), "left")
    return named.select(F.coalesce("full_name", clean("_name")).alias("player"), "side", "frame_winner",
                        "points_for", "points_against")


def frame_win_rates(fr: DataFrame, players: DataFrame) -> DataFrame:
    """Frames played, won and tied per player, from complete frames."""
    s = frame_sides(fr, players)
    g = s.groupBy("player").agg(
        F.count(F.lit(1)).alias("frames_played"),
        count_when(F.col("frame_winner") == F.col("side")).alias("frames_won"),
        count_when(F.col("frame_winner") == 0).alias("frames_tied"))
    return g.withColumn("frame_win_percentage", pct("frames_won", "frames_played"))


def points_per_frame(fr: DataFrame, players: DataFrame) -> DataFrame:
    """Mean points scored and conceded per complete frame with both scores known."""
    s = frame_sides(fr, players).where(F.col("points_for").isNotNull() & F.col("points_against").isNotNull())
    g = s.groupBy("player").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"))
    return g.select("player", "frames", "points_for", "points_against",
                    (F.col("points_for") / F.col("frames")).alias("avg_points_for"),
                    (F.col("points_against") / F.col("frames")).alias("avg_points_against"))


def century_rate_per_player(centuries: DataFrame, frame_rates: DataFrame) -> DataFrame:
    """Centuries per 100 complete frames, for players in both inputs."""
    j = centuries.join(frame_rates.select("player", "frames_played"), "player")
    return j.select("player", F.col("century_breaks").alias("centuries"), "frames_played",
                    pct("century_breaks", "frames_played").alias("centuries_per_100_frames"))


def deciding_frame_records(pr: DataFrame, min_deciders: int = 20) -> DataFrame:
    """Record in matches decided by one frame, for players with ``min_deciders`` of them."""
    rows = pr.where(F.abs(F.col("frames_for") - F.col("frames_against")) == 1)
    g = rows.groupBy("player").agg(F.count(F.lit(1)).alias("deciders_played"),
                                   count_when(F.col("result") == "W").alias("deciders_won"))
    return (g.where(F.col("deciders_played") >= min_deciders)
            .withColumn("decider_win_percentage", pct("deciders_won", "deciders_played")))


def player_career_summary(register: DataFrame, pr: DataFrame, holders: DataFrame, centuries: DataFrame,
                          highest: DataFrame) -> DataFrame:
    """One row per registered player: career span, matches, wins, titles, centuries and best break.

    All inputs are reduced to one row per player before the left joins.
    """
    careers = pr.groupBy("player").agg(
        F.count(F.lit(1)).alias("matches"), count_when(F.col("result") == "W").alias("wins"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    out = (register.select("full_name", "country")
           .join(careers.withColumnRenamed("player", "full_name"), "full_name", "left")
           .join(holders.select(F.col("player").alias("full_name"), "tournament_wins"), "full_name", "left")
           .join(centuries.select(F.col("player").alias("full_name"), "century_breaks"), "full_name", "left")
           .join(highest.select(F.col("player").alias("full_name"), "highest_break"), "full_name", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("full_name", "country",
                      F.coalesce("matches", zero).alias("matches"), F.coalesce("wins", zero).alias("wins"),
                      "first_year", "last_year",
                      F.coalesce("tournament_wins", zero).alias("titles"),
                      F.coalesce("century_breaks", zero).alias("centuries"), "highest_break")


def approx_distinct_opponents(pr: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct opponents per player (HyperLogLog++), with the exact match count.

    The sketch has a fixed size per group whatever the history length, and
    sketches merge map-side before the shuffle.
    """
    return pr.groupBy("player").agg(F.approx_count_distinct("opponent", rsd).alias("distinct_opponents"),
                                    F.count(F.lit(1)).alias("matches"))


def opponent_sketches(pr: DataFrame) -> DataFrame:
    """``player, year, matches, opponents``: each season's opponents as a sketch that can be merged with other seasons'."""
    return pr.where("year is not null").groupBy("player", "year").agg(
        F.count(F.lit(1)).alias("matches"), F.hll_sketch_agg("opponent", F.lit(SKETCH_BITS)).alias("opponents"))


def opponents_in_period(sketches: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Per player, an estimate of the different opponents faced from ``first_year`` to ``last_year``, both included.

    Reads only the stored sketches of those seasons, so any period costs a few rows a player however many matches were
    played. Without a limit the period is open at that end. Players without a match in the period have no row.
    """
    within = F.lit(True)
    if first_year is not None:
        within &= F.col("year") >= first_year
    if last_year is not None:
        within &= F.col("year") <= last_year
    return sketches.where(within).groupBy("player").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("matches").alias("matches"),
        F.hll_sketch_estimate(F.hll_union_agg("opponents")).alias("distinct_opponents"))


def approx_players_per_edition(pr: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct players per edition, with the exact number of matches (each has one row for side 1).

    Editions are many and small, and a sketch takes more room than an edition's rows. So the rows are dealt out by edition first.
    Then they are sorted by edition, which Spark does where a text is among the values (here the edition's name), so that a task
    holds one sketch at a time instead of one for every edition.
    """
    rows = pr.select("tournament_name", "year", "player", "side").repartition("tournament_name", "year")
    return rows.groupBy("tournament_name", "year").agg(
        F.min("tournament_name").alias("name"),
        F.approx_count_distinct("player", rsd).alias("players"),
        count_when(F.col("side") == 1).alias("matches")).select(F.col("name").alias("tournament_name"), "year", "players", "matches")


def stage_win_rates(pr: DataFrame, min_matches: int = 20) -> DataFrame:
    """Per player and stage (compared ignoring case and spaces), the professional record at that stage.

    Shows where in a draw a player converts or falls away: a high last-32
    rate with a low semi-final rate is a player who reaches but rarely wins
    the late rounds.  Only (player, stage) pairs with at least
    ``min_matches`` matches are kept, so rates rest on a real sample.
    """
    r = F.col("result")
    rows = pr.where(is_pro("status") & F.col("stage").isNotNull())
    g = rows.groupBy("player", fold("stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("matches"), count_when(r == "W").alias("wins"),
        count_when(r == "L").alias("losses"), count_when(r == "D").alias("draws"))
    return g.where(F.col("matches") >= min_matches).withColumn("win_percentage", pct("wins", "matches"))


def title_gaps(mr: DataFrame) -> DataFrame:
    """Per title holder, the span of their titles and the longest wait between two of them.

    Titles with a known year are ordered per player; ``longest_gap_years``
    is the largest difference between consecutive title years (0 when all
    titles fall in one year, null with a single title).  Titles are counted per
    year first, so a player's window holds one row per year.
    """
    titles = base_title_rows(mr).where(F.col("year").isNotNull()).select(F.col("winner").alias("player"), "year")
    years = titles.groupBy("player", "year").agg(F.count(F.lit(1)).alias("_titles"))
    w = Window.partitionBy("player").orderBy("year")
    gap = F.coalesce(F.col("year") - F.lag("year").over(w), F.when(F.col("_titles") > 1, 0))
    return years.withColumn("_gap", gap).groupBy("player").agg(
        F.sum("_titles").alias("titles"), F.min("year").alias("first_title_year"),
        F.max("year").alias("last_title_year"), F.max("_gap").alias("longest_gap_years"))
