"""Iterative graph algorithms on edge DataFrames: PageRank, connected components, shortest hops.

Each round is a join and an aggregate over the edge list, so the work is
spread over the cluster whatever the size of the graph.  Only a scalar per
round (a convergence measure or a row count) reaches the driver.  Each
round is checkpointed to the session's reliable checkpoint folder, so plans
stay short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.operators.skew import join_spread
from framewise.sources.storage import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round into the reliable checkpoint folder and cut its lineage.

    Caching alone is not enough: a cached frame still carries its whole
    logical plan, and rounds that reference the previous round several times
    would make planning grow exponentially.  A checkpoint starts the next
    round from the stored rows, and survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 500, rounds_per_job: int = 16) -> DataFrame:
    """PageRank of every node in ``edges``, weights normalised per source; ranks sum to 1.

    Nodes with no out-edge spread their rank evenly over all nodes.  With a
    uniform teleport, that ranking is the normalised solution of
    ``x = (1 - d) / N + d * M x`` where ``M`` simply drops the rank of nodes
    without out-edges (Langville and Meyer, "Deeper Inside PageRank", 2004).
    That iteration needs no global sum per round, so ``rounds_per_job``
    rounds are chained into one Spark job; rounds stop when the L1 change of
    ``x`` falls below ``tol``.  Returns (node, rank).
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("out_w"))
    norm = e.join(out_w, "s").select("s", "d", (F.col("w") / F.col("out_w")).alias("p"))
    norm = _cut(norm)
    nodes = e.select(F.col("s").alias("node")).union(e.select(F.col("d").alias("node"))).distinct()
    nodes = _cut(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        # One reference to ``x`` per round, so chained rounds grow the plan linearly: every node sends
        # its rank along its out-edges and a message to itself that carries its previous rank.
        sent = x.join(norm, x["node"] == norm["s"], "left").select(F.inline(F.array(
            F.struct(F.col("d").alias("to"), (F.col("p") * F.col("rank")).alias("c"),
                     F.lit(None).cast("double").alias("old")),
            F.struct(F.col("node").alias("to"), F.lit(0.0).alias("c"), F.col("rank").alias("old")))))
        got = sent.where(F.col("to").isNotNull()).groupBy(F.col("to").alias("node")).agg(
            F.sum("c").alias("c"), F.max("old").alias("old"))
        return got.select("node", "old", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))

    x = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    done = 0
    while done < max_rounds:
        y = x
        for _ in range(rounds_per_job):
            y = step(y.select("node", "rank"))
        done += rounds_per_job
        x = _cut(y)
        change = x.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {done} rounds")
    total = x.agg(F.sum("rank")).first()[0]
    return x.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component (binary order).

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need
    O(log^2 n) rounds whatever the diameter.  Returns (node, component).
    """
    und = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = und.select(F.col("u").alias("node")).union(und.select(F.col("v").alias("node"))).distinct()
    e = und.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = _cut(e)
    for _ in range(max_rounds):
        near = _cut(_surroundings(e))
        # A star forest is stable under both steps: every edge hangs a node off its component's smallest
        # node, so no centre is also a leaf and no leaf has two centres.
        if near.where("smallest < largest or (smallest < u and n > 0)").isEmpty():
            break
        e = _cut(_large_star(e, near))
        e = _cut(_small_star(e))
    else:
        raise RuntimeError(f"components are not settled after {max_rounds} rounds")
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    out = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    return out


def _surroundings(e: DataFrame) -> DataFrame:
    """Every node ``u`` with its ``smallest`` and ``largest`` smaller neighbour, and its number ``n`` of larger ones.

    ``u`` is the smaller end of every edge. A node without smaller neighbours has itself as ``smallest``.
    """
    ends = e.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("u").alias("smaller")),
                                     F.struct("u", F.lit(None).cast(e.schema["u"].dataType).alias("smaller")))))
    return ends.groupBy("u").agg(F.coalesce(F.min("smaller"), F.col("u")).alias("smallest"), F.max("smaller").alias("largest"),
                                 F.sum(F.col("smaller").isNull().cast("long")).alias("n"))


def _large_star(e: DataFrame, near: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    return join_spread(e, near.where("n > 0").select("u", "smallest", "n"), "u", e.count()).select(F.col("smallest").alias("u"), "v")


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("v").agg(F.min("u").alias("m"), F.count(F.lit(1)).alias("n"))
    others = join_spread(e, smallest.where(F.col("n") > 1), "v", e.count()).where(F.col("u") != F.col("m"))
    return smallest.select(F.col("m").alias("u"), "v").union(others.select("m", "u")).distinct()


def shortest_hops(edges: DataFrame, source: str, src: str = "src", dst: str = "dst",
                  max_rounds: int = 10_000) -> DataFrame:
    """Breadth-first search from ``source`` along directed edges.

    Returns (node, distance, via): the least number of edges from ``source``
    and the smallest-named node just before on a shortest path.  Each round
    extends the frontier by one hop with a join and drops nodes already
    reached with an anti-join.
    """
    e = _cut(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct())
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0, None)], "node string, distance int, via string")
    for step in range(1, max_rounds + 1):
        frontier = reached.where(F.col("distance") == step - 1).select(F.col("node").alias("s"))
        found = (frontier.join(e, "s")
                 .join(reached.select(F.col("node").alias("d")), "d", "left_anti")
                 .groupBy(F.col("d").alias("node")).agg(F.min("s").alias("via"))
                 .select("node", F.lit(step).alias("distance"), "via"))
        reached = _cut(reached.unionByName(found))
        if reached.where(F.col("distance") == step).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"nodes are left to reach after {max_rounds} rounds")
    return reached
