"""Exact search for the vectors with the largest inner products, by two cover trees.

Vectors are dealt into blocks, one a task. A task builds a cover tree over its block and one over each batch of queries, and
descends both together. The covering radii of two nodes bound every score between their vectors; a pair of nodes is left out
when that bound is below the worst k-th score that the queries of its node have so far. Leaves are large, so that most scores
come from products of whole matrices.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CANDIDATES, _MOST_CANDIDATES, _BLOCKS = 8192, 131_072, 128  # vectors in a block; blocks grow once there are so many
_LEAF, _CHILDREN = 1024, 24
_SCORE = pa.decimal128(38, 0)


@dataclass
class Node:
    """``rows`` lie within ``radius`` of ``centre``; the children of a node share them out."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover_tree(points: np.ndarray, leaf: int = _LEAF) -> Node:
    """Cover tree over the rows of ``points``.

    The children of a node are centred on rows more than half its radius apart, its own centre first, until all rows lie
    that near to one, or until there are _CHILDREN of them; every row goes to its nearest centre.
    """
    def build(rows: np.ndarray, centre: int) -> Node:
        near = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
        node = Node(points[centre], float(near.max(initial=0)), rows)
        if len(rows) <= leaf or not node.radius:
            return node
        centres, owner = [centre], np.zeros(len(rows), np.int64)
        while len(centres) < _CHILDREN and near.max() > node.radius / 2:
            centres.append(int(rows[near.argmax()]))
            distance = np.sqrt(((points[rows] - points[centres[-1]]) ** 2).sum(axis=1))
            owner[distance < near] = len(centres) - 1
            near = np.minimum(near, distance)
        node.children = [build(rows[owner == i], c) for i, c in enumerate(centres) if (owner == i).any()]
        return node

    return build(np.arange(len(points)), 0)


def best_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of each query, by score and then smaller id; a missing one has id -1.

    All numbers are whole. Scores are worked out in floating point where that is exact, else in whole numbers of any size.
    """
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (queries, points)]
    if largest[0] * largest[1] * max(queries.shape[1], 1) >= 2.0**53:
        return _best_of_large(queries, query_ids, points, ids, k)
    q, p = queries.astype(float), points.astype(float)
    query_tree, tree = cover_tree(q, _LEAF // 2), cover_tree(p)
    # No sum of products exceeds the product of the lengths, so single precision is exact below 2^24.
    if np.sqrt((q * q).sum(axis=1).max(initial=0) * (p * p).sum(axis=1).max(initial=0)) < 2.0**24 - 1:
        q, p = q.astype(np.float32), p.astype(np.float32)
    found, scores = np.full((len(q), k), -1, np.int64), np.full((len(q), k), -np.inf)

    def bound(a: Node, b: Node) -> float:
        most = float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return most + 1e-9 * abs(most) + 1

    stack = [(bound(query_tree, tree), query_tree, tree)]
    while stack:
        most, a, b = stack.pop()
        if most < scores[a.rows, -1].min(initial=np.inf):
            continue
        if not a.children and not b.children:
            values, others = q[a.rows] @ p[b.rows].T, ids[b.rows]
            own = np.isin(query_ids[a.rows], others)
            values[own] = np.where(query_ids[a.rows][own][:, None] == others, -np.inf, values[own])
            better = values.max(axis=1, initial=-np.inf) >= scores[a.rows, -1]
            _keep_best(scores, found, a.rows[better], values[better], others)
            continue
        split_query = a.children and (not b.children or a.radius > b.radius)
        pairs = [(bound(c, b), c, b) for c in a.children] if split_query else [(bound(a, c), a, c) for c in b.children]
        stack += sorted(pairs, key=lambda x: x[0])  # the most promising is taken next
    return found, scores


def _keep_best(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
    """Put those of ``values`` that are among the best of their row into ``scores`` and ``found``."""
    if not values.size:
        return
    k, worst = scores.shape[1], scores[rows, -1:]
    least = np.partition(values, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
    row, place = np.nonzero((values >= least) & ((values > worst) | ((values == worst) & (ids < found[rows, -1:]))))
    row = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
    all_scores = np.concatenate([scores[rows].ravel(), values[row[len(rows) * k:], place]])
    all_ids = np.concatenate([found[rows].ravel(), ids[place]])
    order = np.lexsort((all_ids, -all_scores, row))
    first = np.searchsorted(row[order], np.arange(len(rows)))
    best = order[first[:, None] + np.arange(k)]
    scores[rows], found[rows] = all_scores[best], all_ids[best]


def _best_of_large(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for components so large that only whole numbers of any size are exact; these are few, and all are compared."""
    found, scores = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), None, object)
    points = points.astype(object)
    for i, (query, own) in enumerate(zip(queries.astype(object), query_ids)):
        best = heapq.nsmallest(k, ((-score, other) for score, other in zip((points @ query).tolist(), ids.tolist()) if other != own))
        found[i, :len(best)], scores[i, :len(best)] = [other for _, other in best], [-score for score, _ in best]
    return found, scores


def _held(score: int) -> int:
    return max(min(score, 10**38 - 1), 1 - 10**38)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of a block for each query; the block's own vectors come first."""
    def unpack(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rows.column("id").to_numpy(), rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)

    members = []
    for batch in batches:
        own = batch.num_rows - batch.column("asks").true_count
        if own:
            members.append(unpack(batch.slice(0, own)))
        if own == batch.num_rows or not members:
            continue
        if len(members) > 1:
            members = [tuple(np.concatenate(part) for part in zip(*members))]
        (ids, points), (query_ids, queries) = members[0], unpack(batch.slice(own))
        found, scores = best_scores(queries, query_ids, points, ids, k)
        flat = scores.ravel()
        if flat.dtype == object:
            there = np.array([v is not None for v in flat])
            flat = pa.array([_held(v) for v in flat[there]], _SCORE)
        else:
            there = flat > -np.inf
            flat = pa.array(flat[there].astype(np.int64)).cast(_SCORE)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, k)[there]), pa.array(found.ravel()[there]), flat],
                                         ["query_id", "vec_id", "score"])


def quantised(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` with every component x as floor(scale * x), held within 64 bits.

    Vectors that are null or hold null or non-finite components are left out, as are null ids.
    """
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    good = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & good).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Both inputs have ``id`` and ``vector``, an array of whole numbers; shorter vectors count as filled up with zeros. A
    query's own id is no candidate. Ties go to the smaller id. With fewer candidates there are fewer rows, with none
    none. A score beyond 64 bits has its rank but is null. Ids should be unique.
    """
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(size[1] or 0, asked[1] or 0, 1)

    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))).alias("vector")
    blocks = -(-size[0] // min(max(size[0] // _BLOCKS, _CANDIDATES), _MOST_CANDIDATES)) or 1
    members = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", full)
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", full)
    # Every block has a task of its own, however few bytes it holds: the work is in comparing them.
    dealt = members.unionByName(asking).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
    found = dealt.mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score decimal(38,0)")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score"))
