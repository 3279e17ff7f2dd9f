"""Reports on how matches unfold frame by frame, and how close they end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.numeric import count_when, pct
from framewise.functions.rules import MAJORS, in_folded, is_pro, spelled_as
from framewise.functions.text import concat_text, fold
from framewise.plans.base import frame_points, participant_rows
from framewise.plans.players import tournament_champions


def frame_margin_distribution(mr: DataFrame, events=MAJORS) -> DataFrame:
    """Per major and stage, how often matches end by each frame margin.

    Shows how close the late rounds are.  Matches of all years and statuses count, whichever side is listed
    first; a draw has margin 0.  A missing stage is a stage of its own.
    """
    rows = mr.where(in_folded("tournament_name", events) & F.col("winner_score").isNotNull() & F.col("loser_score").isNotNull())
    counts = rows.groupBy(spelled_as("tournament_name", events).alias("tournament_name"), fold("stage").alias("stage"),
                          F.abs(F.col("winner_score") - F.col("loser_score")).alias("margin")).agg(F.count(F.lit(1)).alias("matches"))
    whole_stage = Window.partitionBy("tournament_name", "stage")  # one row per margin
    return (counts.withColumn("stage_matches", F.sum("matches").over(whole_stage))
            .withColumn("percentage", pct("matches", "stage_matches")))


def _running_scores(results: DataFrame, scores: DataFrame) -> DataFrame:
    """``results`` (with ``match_id``) once per frame that a side won: ``frame, frames1, frames2`` won up to it.

    Score rows are narrowed to the given matches before the frames are put together.  A match's window holds its
    own frames only, a few dozen at most.
    """
    wanted = scores.join(results.select("match_id"), "match_id", "left_semi")
    won = frame_points(wanted).where(F.col("frame_winner").isin(1, 2)).select("match_id", "frame", "frame_winner")
    so_far = Window.partitionBy("match_id").orderBy("frame")
    count = lambda side: F.count_if(F.col("frame_winner") == side).over(so_far).cast("int")
    return won.select("match_id", "frame", count(1).alias("frames1"), count(2).alias("frames2")).join(results, "match_id")


def lead_conversion_rates(mr: DataFrame, scores: DataFrame) -> DataFrame:
    """For every frame score reached in professional matches, how often the player in front went on to win.

    Only matches whose recorded frames add up to the match score count, as the running score is unknown in the
    others.
    """
    decided = mr.where(is_pro("status") & (F.col("winner_score") != F.col("loser_score"))).select("match_id", "winner_score", "loser_score")
    whole = Window.partitionBy("match_id")
    rows = _running_scores(decided, scores).withColumns({"all1": F.max("frames1").over(whole), "all2": F.max("frames2").over(whole)})
    one, two = F.col("frames1"), F.col("frames2")
    rows = rows.where((F.col("all1") == F.col("winner_score")) & (F.col("all2") == F.col("loser_score")) & (one != two)).select(
        F.greatest("winner_score", "loser_score").alias("frames_to_win"), F.greatest(one, two).alias("leader_frames"),
        F.least(one, two).alias("trailer_frames"), ((one > two) == (F.col("winner_score") > F.col("loser_score"))).alias("_won"))
    # A frame changes the running score, so a match reaches each score once.
    rates = rows.where(F.col("leader_frames") < F.col("frames_to_win")).groupBy("frames_to_win", "leader_frames", "trailer_frames").agg(
        F.count(F.lit(1)).alias("times_reached"), count_when(F.col("_won")).alias("times_won"))
    return rates.withColumn("win_percentage", pct("times_won", "times_reached"))


def player_comebacks(mr: DataFrame, scores: DataFrame) -> DataFrame:
    """Finals that the champion won after trailing in frames, with the largest deficit they made up.

    Frames without a winner, or missing from the feed, count for neither side.
    """
    finals = tournament_champions(mr.where(F.col("winner_score") != F.col("loser_score")))
    rows = _running_scores(finals, scores)
    mine = F.when(F.col("reversed"), F.col("frames2")).otherwise(F.col("frames1"))
    theirs = F.when(F.col("reversed"), F.col("frames1")).otherwise(F.col("frames2"))
    kept = ["tournament_name", "year", "status", "champion", "runner_up", "final_score"]
    worst = rows.where(mine < theirs).groupBy("match_id", *kept).agg(
        F.min(F.struct((mine - theirs).alias("lead"), "frame", mine.alias("mine"), theirs.alias("theirs"))).alias("low"))
    return worst.select(
        "match_id", "tournament_name", "year", "status", F.col("champion").alias("player"), F.col("runner_up").alias("opponent"),
        (-F.col("low.lead")).alias("largest_deficit"), F.col("low.frame").alias("after_frame"),
        concat_text(F.col("low.mine"), "-", F.col("low.theirs")).alias("score_then"), "final_score")


def close_finishers(mr: DataFrame, scores: DataFrame) -> DataFrame:
    """Per player, the record in matches that were level with two frames to play, to see who holds up under pressure.

    Level means that each side still needed two frames to win, or one frame to draw in a match that ended level. Matches that
    begin so close don't count, nor do those whose recorded frames don't add up to the match score.
    """
    one, two = F.col("winner_score"), F.col("loser_score")
    level_at = F.when(one == two, one - 1).otherwise(F.greatest(one, two) - 2)
    # The side behind must have reached the level score as well, which the match score alone shows.
    close = mr.withColumn("level_at", level_at).where((F.col("level_at") >= 1) & (F.least(one, two) >= F.col("level_at")))
    reached = (F.col("frames1") == F.col("level_at")) & (F.col("frames2") == F.col("level_at"))
    level = _running_scores(close.select("match_id", "winner_score", "loser_score", "level_at"), scores).groupBy(
        "match_id", "winner_score", "loser_score").agg(
        F.max("frames1").alias("all1"), F.max("frames2").alias("all2"), F.bool_or(reached).alias("level"))
    level = level.where((F.col("all1") == one) & (F.col("all2") == two) & F.col("level"))
    result = F.col("result")
    record = participant_rows(close.join(level.select("match_id"), "match_id", "left_semi")).groupBy("player").agg(
        F.count(F.lit(1)).alias("matches"), count_when(result == "W").alias("wins"), count_when(result == "D").alias("draws"))
    return record.withColumn("win_percentage", pct("wins", "matches"))
