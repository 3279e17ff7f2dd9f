"""Graph reports against brute-force versions in plain Python, and approximate reports against exact counts."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise import jobs
from framewise.operators.graph import connected_components, pagerank, shortest_hops
from framewise.operators.skew import join_spread
from framewise.plans.graphs import beat_circles


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _power_iteration(edges, damping=0.85, rounds=2000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    p = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.full(n, (1 - damping) / n)
        dangling = sum(p[idx[v]] for v in nodes if out[v] == 0)
        nxt += damping * dangling / n
        for a, b, w in edges:
            nxt[idx[b]] += damping * p[idx[a]] * w / out[a]
        p = nxt
    return dict(zip(nodes, p))


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    # A made-up graph: "e" has no out-edge and "f" only points at itself.
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3), ("c", "e", 1), ("f", "f", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df, tol=1e-13).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9, k


def test_components_match_union_find(spark):
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("m", "m"), ("c", "d"), ("z", "y"), ("e", "d")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_components_of_a_long_chain(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    got = connected_components(spark.createDataFrame(chain, "a string, b string"))
    assert got.select("component").distinct().collect()[0][0] == "n0000"
    assert got.count() == 301


def test_shortest_hops_match_bfs(spark):
    edges = [("s", "a"), ("s", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "s"), ("x", "y")]
    got = {r["node"]: (r["distance"], r["via"]) for r in
           shortest_hops(spark.createDataFrame(edges, "src string, dst string"), "s").collect()}
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, via, q = {"s": 0}, {"s": None}, deque(["s"])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                via[v] = u
                q.append(v)
            elif dist[v] == dist[u] + 1 and u < via[v]:
                via[v] = u
    assert got == {k: (dist[k], via[k]) for k in dist}


def test_opponent_components_cover_every_player(spark, sample):
    out = jobs.opponent_components(spark, sample)
    mr = jobs.match_results(spark, sample)
    players = mr.select(F.col("winner").alias("p")).union(mr.select(F.col("loser").alias("p"))).distinct()
    assert out.count() == players.count()
    bad = (mr.join(out.select(F.col("player").alias("winner"), F.col("component").alias("c1")), "winner")
           .join(out.select(F.col("player").alias("loser"), F.col("component").alias("c2")), "loser")
           .where(F.col("c1") != F.col("c2")))
    assert bad.count() == 0
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max("component_size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0


def test_distinct_opponent_estimates_within_bounds(spark, sample):
    est = jobs.approx_distinct_opponents(spark, sample)
    pr = jobs.participant_rows(spark, sample)
    exact = pr.groupBy("player").agg(F.count_distinct("opponent").alias("exact"), F.count(F.lit(1)).alias("m"))
    rows = est.join(exact, "player").collect()
    assert len(rows) == exact.count()
    errs = [abs(r["distinct_opponents"] - r["exact"]) / r["exact"] for r in rows]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15
    assert all(r["matches"] == r["m"] for r in rows)


def test_break_quantiles_are_recorded_values_near_their_rank(spark, sample):
    br = jobs.player_breaks(spark, sample).where("year IS NOT NULL").withColumn(
        "decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    values = defaultdict(list)
    for r in br.select("decade", "break_").collect():
        values[r[0]].append(r[1])
    for r in jobs.approx_break_quantiles(spark, sample).collect():
        v = sorted(values[r["decade"]])
        n = len(v)
        assert r["breaks"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < got for x in v)
            hi = sum(x <= got for x in v)
            assert got in v
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_break_makers_bounds(spark, sample):
    top = {r[0]: r[1] for r in jobs.approx_top_break_makers(spark, sample).collect()}
    exact = {r[0]: r[1] for r in jobs.player_breaks(spark, sample).where("player IS NOT NULL")
             .groupBy("player").count().collect()}
    total = sum(exact.values())
    assert len(top) <= 20
    for p, c in exact.items():
        if c > 0.01 * total:
            assert p in top
    for p, e in top.items():
        assert exact[p] <= e <= exact[p] + 0.001 * total
    unlisted = max((c for p, c in exact.items() if p not in top), default=0)
    assert min(exact[p] for p in top) >= unlisted - 0.001 * total


def test_graph_rounds_that_run_out_raise(spark):
    chain = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(30)], "src string, dst string, weight int")
    for search in (lambda: connected_components(chain, "src", "dst", max_rounds=1), lambda: shortest_hops(chain, "n00", max_rounds=2),
                   lambda: pagerank(chain, max_rounds=1, rounds_per_job=1)):
        with pytest.raises(RuntimeError):
            search()


def test_components_with_a_hub_and_random_links(spark):
    rng = np.random.default_rng(3)
    pairs = [(5000, int(x)) for x in rng.integers(0, 5000, 3000)] + [(int(a), int(b)) for a, b in rng.integers(6000, 9000, (1400, 2))]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    want = {}
    for node in sorted(near):
        queue = deque([] if node in want else [node])
        while queue:
            x = queue.popleft()
            if x not in want:
                want[x] = node
                queue.extend(near[x])
    assert got == want


def test_join_of_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(0, i) for i in range(3000)] + [(k, -k) for k in range(1, 1500)] + [(None, 1)], "k long, v long")
    keys = spark.createDataFrame([(0, 3000, "hot")] + [(k, 1, "rare") for k in range(1, 1000)], "k long, n long, kind string")
    got = join_spread(rows, keys, "k", 4500)
    assert got.columns == ["k", "v", "kind"]
    assert sorted(map(tuple, got.collect())) == [(0, i, "hot") for i in range(3000)] + [(k, -k, "rare") for k in range(1, 1000)]


def _circles(results, min_meetings):
    wins, met = defaultdict(int), defaultdict(int)
    for player, opponent, result in results:
        if result in ("W", "L") and player != opponent:
            met[player, opponent] += 1
            wins[player, opponent] += result == "W"
    leads = defaultdict(set)
    for (a, b), n in met.items():
        if n >= min_meetings and 2 * wins[a, b] > n:
            leads[a].add(b)
    return sorted((a, b, c, met[a, b] + met[b, c] + met[c, a]) for a in list(leads) for b in leads[a] for c in leads[b]
                  if a in leads[c] and a < min(b, c))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_beat_circles_match_every_triple(spark, data_root, folder):
    results = jobs.participant_rows(spark, os.path.join(data_root, folder)).select("player", "opponent", "result")
    for least in (1, 2):
        want = _circles(map(tuple, results.collect()), least)
        assert sorted(map(tuple, beat_circles(results, least).collect())) == want
        assert want or least > 1


def test_opponents_of_any_period_from_stored_seasons(spark, sample, scratch):
    stored = os.path.join(scratch, "seasons")
    rows = jobs.participant_rows(spark, sample).where("year is not null").select("player", "opponent", "year").collect()
    jobs.opponents_in_any_period(spark, sample, folder=stored)
    for first, last in ((None, None), (2000, 2009), (2015, None), (1900, 1901)):
        want = defaultdict(list)
        for r in rows:
            if (first or 0) <= r["year"] <= (last or 9999):
                want[r["player"]].append(r)
        # The stored seasons are all that a later call reads: it is given no feed.
        got = jobs.opponents_in_any_period(spark, os.path.join(scratch, "no feed"), first, last, folder=stored).collect()
        assert {r["player"]: (r["matches"], r["first_year"], r["last_year"]) for r in got} == {
            p: (len(m), min(x["year"] for x in m), max(x["year"] for x in m)) for p, m in want.items()}
        for r in got:
            exact = len({m["opponent"] for m in want[r["player"]]})
            assert abs(r["distinct_opponents"] - exact) <= max(1, 0.05 * exact)
