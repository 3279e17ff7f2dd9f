"""Player ratings that carry from season to season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.rules import is_pro

START = 1500.0
_SEASON = "player string, before double, after double, n long, year int"


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """The share of wins that a player should have against an opponent."""
    return 1 / (1 + F.pow(F.lit(10.0), (opponent_rating - rating) / 400))


def rated_matches(participants: DataFrame) -> DataFrame:
    """Professional matches with a year and a result, one row for each side; ``score`` is 1, 0.5 or 0."""
    score = F.when(F.col("result") == "W", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    return participants.where(is_pro("status") & F.col("year").isNotNull() & F.col("result").isNotNull() & (F.col("player") != F.col("opponent"))).select(
        "match_id", "side", "year", "player", "opponent", "result", score.alias("score"))


def season_ratings(matches: DataFrame, folder: str) -> DataFrame:
    """``player, before, after, year``: ratings at the start and end of every season in which a player played.

    Seasons follow each other, each as one job over its pairs of players, however many matches they played. All players'
    ratings are written to ``folder`` after each season, and the next one starts from there.
    """
    spark = matches.sparkSession
    pairs = matches.groupBy("year", "player", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    pairs.write.partitionBy("year").parquet(f"{folder}/pairs")
    pairs = spark.read.schema("player string, opponent string, n long, score double, year int").parquet(f"{folder}/pairs")
    known = spark.createDataFrame([], _SEASON)
    done = []
    for year in sorted(r["year"] for r in pairs.select("year").distinct().collect()):
        season = pairs.where(F.col("year") == year).join(known.select("player", F.col("after").alias("rating")), "player", "left")
        season = season.join(known.select(F.col("player").alias("opponent"), F.col("after").alias("opponent_rating")), "opponent", "left")
        expected = expected_score(*(F.coalesce(c, F.lit(START)) for c in ("rating", "opponent_rating")))
        season = season.select("player", "rating", "n", (F.col("score") - F.col("n") * expected).alias("beyond"))
        idle = known.select("player", F.col("after").alias("rating"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("beyond"))
        season = season.unionByName(idle).groupBy("player").agg(F.coalesce(F.max("rating"), F.lit(START)).alias("before"), F.sum("n").alias("n"), F.sum("beyond").alias("beyond"))
        after = F.col("before") + 400 / (20 + F.col("n")) * F.col("beyond")
        done.append(f"{folder}/season-{year}")
        season.select("player", "before", after.alias("after"), "n", F.lit(year).alias("year")).write.parquet(done[-1])
        known = spark.read.schema(_SEASON).parquet(done[-1])
    return (spark.read.schema(_SEASON).parquet(*done) if done else known).where("n > 0").drop("n")


def rating_before_match(participants: DataFrame, folder: str) -> DataFrame:
    """Both players' ratings before the season of each match, and the score that they let expect.

    A rating depends on earlier seasons alone. Everyone starts at 1500; after a season with n matches a player gains
    400 / (20 + n) times what they scored beyond expectation.
    """
    matches = rated_matches(participants)
    ratings = season_ratings(matches, folder).select("year", "player", F.col("before").alias("rating"))
    rows = matches.join(ratings, ["year", "player"]).join(ratings.select("year", F.col("player").alias("opponent"), F.col("rating").alias("opponent_rating")), ["year", "opponent"])
    return rows.select("match_id", "side", "year", "player", "opponent", "result", "rating", "opponent_rating",
                       expected_score(F.col("rating"), F.col("opponent_rating")).alias("expected"))
