"""Chart-ready extracts: final progressions, entry outcomes and country participation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.rules import FINAL, UK_NATIONS, UNITED_KINGDOM, WORLD_CHAMPIONSHIP, in_folded, is_pro
from framewise.functions.text import recode
from framewise.operators.sides import unfold_sides
from framewise.operators.windows import running_count
from framewise.plans.base import score_rows, title_rows
from framewise.sources.schemas import SCORE_ROW_KEY


def final_progressions(mr: DataFrame, scores: DataFrame, event: str = WORLD_CHAMPIONSHIP, stage: str = FINAL,
                       per_match: bool = False) -> DataFrame:
    """After each frame of each final of ``event``, frames won so far by the listed winner.

    Score rows are narrowed to the finals (a semi-join against a handful of
    matches) and grouped by frame, which pairs its two sides in one scan.  The running
    count is partitioned by year, so two finals in one year share one count,
    unless ``per_match`` is set.
    """
    finals = mr.where(in_folded("tournament_name", [event]) & in_folded("stage", [stage])).select(
        "match_id", "year", "winner", "loser")
    rows = (score_rows(scores).join(finals.select("match_id"), "match_id", "left_semi")
            .select(*SCORE_ROW_KEY).distinct())
    # Structs keep missing scores in the lists; different rows of one side are all paired with the other's.
    of_side = lambda side, name: F.collect_list(F.when(F.col("player") == side, F.struct(F.col("score").alias(name)))).alias(name)
    frames = (rows.groupBy("match_id", "frame").agg(of_side(1, "s1"), of_side(2, "s2"))
              .select("match_id", "frame", F.inline("s1"), F.col("s2").alias("_two"))
              .select("match_id", "frame", "s1", F.inline("_two")).join(finals, "match_id"))
    part = ["match_id"] if per_match else ["year"]
    return frames.select(
        "year", "winner", "loser", F.col("frame").alias("frames_played"),
        running_count(F.col("s1") > F.col("s2"), [F.col("frame")], part).alias("frames_won"))


def entry_outcomes(mr: DataFrame) -> DataFrame:
    """Every entry to an edition with a professional final, marked 'Won' or 'Lost'.

    Entries are distinct (player, tournament_name, year, category) over both
    sides of all matches; year and category in the output are the final's.
    Several finals in one edition repeat its entries.
    """
    entries = unfold_sides(mr, [{"player": F.col("winner")}, {"player": F.col("loser")}],
                           keep=["tournament_name", "year", "category"]).distinct()
    finals = title_rows(mr).select(F.col("tournament_name").alias("_t"), F.col("year").alias("_y"),
                                   F.col("category").alias("_c"), F.col("winner").alias("_w"))
    joined = entries.join(finals, (entries["tournament_name"] == finals["_t"]) & (entries["year"] == finals["_y"]))
    return (joined.select("player", "tournament_name", F.col("_y").alias("year"), F.col("_c").alias("category"),
                          F.when(F.col("player") == F.col("_w"), F.lit("Won")).otherwise(F.lit("Lost")).alias("outcome"))
            .orderBy("player", "tournament_name", "year"))


def country_participation(mr: DataFrame, tournaments: DataFrame, members=UK_NATIONS,
                          label: str = UNITED_KINGDOM) -> DataFrame:
    """Each professional tournament with the number of professional players from its host country.

    Countries in ``members`` count as ``label`` on both sides.  Count groups
    with no event keep one row with no tournament; events in countries
    without players are absent.
    """
    pro = mr.where(is_pro("status"))
    players = unfold_sides(pro, [
        {"player": F.col("winner"), "country": recode("winner_country", members, label)},
        {"player": F.col("loser"), "country": recode("loser_country", members, label)},
    ]).distinct()
    counts = players.groupBy("country").agg(F.count(F.lit(1)).alias("country_player_count"))
    events = tournaments.where(is_pro("status")).select(
        F.col("name").alias("tournament_name"), "year", recode("country", members, label).alias("_country"), "city")
    joined = counts.join(events, counts["country"] == events["_country"], "left")
    return joined.select("tournament_name", "year", "country", "city", "country_player_count")
