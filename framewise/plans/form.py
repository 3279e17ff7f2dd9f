"""Reports on players' form: field strength, winning streaks, and forecasts learned from past seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.numeric import count_when, utc_day
from framewise.functions.rules import is_pro
from framewise.operators.sides import unfold_sides


def edition_field_strength(pr: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per professional edition, the mean prior-season win rate of its entrants.

    ``seasons`` is ``player_season_records``.  Every entrant weighs the same; those without a season in the year
    before are counted but left out of the mean.
    """
    entrants = pr.where(is_pro("status") & F.col("year").isNotNull()).select("tournament_name", "year", "player").distinct()
    prior = seasons.select("player", (F.col("year") + 1).alias("year"), (100 * F.col("wins") / F.col("matches")).alias("rate"))
    return entrants.join(prior, ["player", "year"], "left").groupBy("tournament_name", "year").agg(
        F.count(F.lit(1)).alias("entrants"), F.count("rate").alias("rated_entrants"), F.avg("rate").alias("field_strength"))


def longest_win_streaks(pr: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per player, the longest run of consecutive professional wins in order of play, the earliest if several.

    A match is placed by the start of its last session; matches without one are left out, as are those without a
    result.  A streak is known by the last match before it that was not won.  That match is found day by day
    first and then within a day, so that no task has to hold a whole career.
    """
    times = sessions.where(F.col("started_at").isNotNull()).groupBy("match_id").agg(F.max("started_at").alias("time"))
    rows = pr.where(is_pro("status") & F.col("result").isNotNull()).join(times, "match_id").select(
        "player", "year", (F.col("result") == "W").alias("won"), utc_day("time").alias("day"), F.struct("time", "match_id", "side").alias("place"))
    stop = F.when(~F.col("won"), F.col("place"))
    earlier_days = Window.partitionBy("player").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("player", "day").agg(F.max(stop).alias("last_stop")).select(
        "player", "day", F.max("last_stop").over(earlier_days).alias("before"))
    same_day = Window.partitionBy("player", "day").orderBy("place")
    wins = rows.join(days, ["player", "day"]).withColumn("after", F.coalesce(F.max(stop).over(same_day), "before")).where("won")
    match = F.struct("place", "year")
    streaks = wins.groupBy("player", "after").agg(F.count(F.lit(1)).alias("wins"), F.min(match).alias("first"), F.max(match).alias("last"))
    best = streaks.groupBy("player").agg(F.min(F.struct((-F.col("wins")).alias("less"), "first", "last")).alias("best"))
    return best.select("player", (-F.col("best.less")).alias("longest_streak"), F.col("best.first.place.match_id").alias("first_match_id"),
                       F.col("best.last.place.match_id").alias("last_match_id"), F.col("best.first.year").alias("first_year"),
                       F.col("best.last.year").alias("last_year"))


def decided_matches(mr: DataFrame) -> DataFrame:
    """Professional matches with a winner: ``match_id, year, player, opponent, won``, the two names in binary order."""
    first = F.col("winner") < F.col("loser")
    won = F.col("winner_score") > F.col("loser_score")
    return mr.where(is_pro("status") & F.col("year").isNotNull() & (F.col("winner") != F.col("loser"))
                    & (F.col("winner_score") != F.col("loser_score"))).select(
        "match_id", "year", F.least("winner", "loser").alias("player"), F.greatest("winner", "loser").alias("opponent"),
        (first == won).alias("won"))


def player_strengths(decided: DataFrame, prior: float = 3.0, spread: float = 1.4) -> DataFrame:
    """``player, strength``: the log odds of winning against an average player.

    ``prior`` wins and losses are added to every record, so short ones say little.  ``spread`` makes up for the
    fact that strong players mostly meet strong ones.
    """
    sides = unfold_sides(decided, [{"player": F.col("player"), "won": F.col("won")}, {"player": F.col("opponent"), "won": ~F.col("won")}])
    record = sides.groupBy("player").agg(count_when(F.col("won")).alias("wins"), count_when(~F.col("won")).alias("losses"))
    return record.select("player", (spread * F.log((F.col("wins") + prior) / (F.col("losses") + prior))).alias("strength"))


def forecast(pairings: DataFrame, strengths: DataFrame) -> DataFrame:
    """``pairings`` (with ``player`` and ``opponent``) and the chance that ``player`` wins; newcomers count as average.

    The chance stays above 0 and below 1 however long the records are.
    """
    other = strengths.select(F.col("player").alias("opponent"), F.col("strength").alias("_theirs"))
    rows = pairings.join(strengths, "player", "left").join(other, "opponent", "left")
    lead = F.coalesce("strength", F.lit(0.0)) - F.coalesce("_theirs", F.lit(0.0))
    lead = F.least(F.greatest(lead, F.lit(-30.0)), F.lit(30.0))
    return rows.select(*pairings.columns, (1 / (1 + F.exp(-lead))).alias("win_probability"))
