"""Reports on the graph of who played and who beat whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.numeric import count_when
from framewise.operators.graph import connected_components, pagerank, shortest_hops


def player_pagerank(pr: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over 'l lost to v' edges weighted by match count; draws are ignored.

    A player's losses pass their rank on to the players who beat them, so
    wins over strong opponents count for more.
    """
    decided = pr.where(F.col("result").isin("W", "L"))
    losses = decided.where(F.col("result") == "L").groupBy(
        F.col("player").alias("src"), F.col("opponent").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    record = decided.groupBy("player").agg(count_when(F.col("result") == "W").alias("wins"),
                                           count_when(F.col("result") == "L").alias("losses"))
    ranks = pagerank(losses, damping=damping, tol=tol)
    # Every decided match has a loser and a winner, so every player of ``record`` is a node of the edges.
    return record.join(ranks.withColumnRenamed("node", "player"), "player").select(
        "player", F.col("rank").alias("rank_score"), "wins", "losses")


def opponent_components(mr: DataFrame) -> DataFrame:
    """Each player's circuit: the smallest name among players linked through chains of matches."""
    edges = mr.select(F.col("winner").alias("a"), F.col("loser").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("player"), "component", "component_size")


def beat_chain_distance(pr: DataFrame, holders: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest 'A beat B' steps from ``source`` (default: the player with most titles) to every player."""
    if source is None:
        top = holders.orderBy(F.col("tournament_wins").desc(), F.col("player").asc()).select("player").first()
        if top is None:
            return pr.sparkSession.createDataFrame([], "player string, distance int, via string")
        source = top[0]
    edges = pr.where(F.col("result") == "W").select(F.col("player").alias("src"), F.col("opponent").alias("dst"))
    hops = shortest_hops(edges, source)
    return hops.select(F.col("node").alias("player"), "distance", "via")


def beat_circles(pr: DataFrame, min_meetings: int = 2) -> DataFrame:
    """Circles of three players who each have the better record against the next: no ranking can do all three justice.

    One row per circle: ``player`` leads ``second``, who leads ``third``, who leads ``player``, and ``player`` is the first
    of the three by name. ``meetings`` counts the decided matches among them. A player leads another with more wins than
    losses in at least ``min_meetings`` decided matches.

    Every circle is found at the one of its players who has the fewest such records, by name if equal. The opponents that
    are joined there have at least as many, so even a player who met everyone has few pairs to look at.
    """
    won = F.col("result") == "W"
    met = pr.where(F.col("result").isin("W", "L") & (F.col("player") != F.col("opponent"))).groupBy("player", "opponent").agg(
        count_when(won).alias("wins"), F.count(F.lit(1)).alias("met"))
    leads = met.where((2 * F.col("wins") > F.col("met")) & (F.col("met") >= min_meetings)).select(
        F.col("player").alias("a"), F.col("opponent").alias("b"), "met")
    degree = leads.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("d"))
    place = lambda end: degree.select(F.col("node").alias(end), F.struct("d", "node").alias(f"{end}_place"))
    placed = leads.join(place("a"), "a").join(place("b"), "b")

    # The lowest player of a circle leads one higher player and trails the other, who must be led by the first.
    ahead = placed.where("a_place < b_place").select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("met").alias("met_xy"))
    behind = placed.where("b_place < a_place").select(F.col("b").alias("x"), F.col("a").alias("z"), F.col("met").alias("met_zx"))
    closing = leads.select(F.col("a").alias("y"), F.col("b").alias("z"), F.col("met").alias("met_yz"))
    circles = ahead.join(behind, "x").join(closing, ["y", "z"])
    first = F.least("x", "y", "z")
    from_first = lambda one, two, three: F.when(first == F.col("x"), F.col(one)).when(first == F.col("y"), F.col(two)).otherwise(F.col(three))
    return circles.select(first.alias("player"), from_first("y", "z", "x").alias("second"), from_first("z", "x", "y").alias("third"),
                          (F.col("met_xy") + F.col("met_yz") + F.col("met_zx")).alias("meetings"))
