"""Score document quality with gradient-boosted trees over text statistics.

Trees are grown from histograms of binned statistics on a bounded labelled sample. They are complete binary trees
stored as arrays, so a block of documents walks all trees with a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.labelled import held_out, training_sample
from framewise.llm.text_arrays import Block, blocks, mixed

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&|<>@=+/\\~^_{}[]`", b"\n"]
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_CLASSES):
    _CLASS_OF[list(_characters)] = _number + 1
_CLASS_OF[128:] = len(_CLASSES) + 1


def statistics(block: Block) -> np.ndarray:
    """One row per text: length, word length, shares of kinds of characters, and how much repeats."""
    n = block.size
    starts, ends, words = block.words()
    doc = np.repeat(np.arange(n), words)
    kinds = len(_CLASSES) + 2
    text_of = np.repeat(np.arange(n) * kinds, np.diff(block.offsets))
    chars = np.bincount(text_of + _CLASS_OF[block.data], minlength=n * kinds).reshape(n, kinds)[:, 1:]
    hashes = block.hashes(starts, ends)
    some = np.maximum(words, 1)

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=n)

    own = mixed(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    inside = np.flatnonzero(doc[2:] == doc[:-2])
    runs = mixed(own[inside] * np.uint64(3) + own[inside + 1] * np.uint64(5) + own[inside + 2] * np.uint64(7))
    letters = np.bincount(doc, weights=ends - starts, minlength=n)
    return np.column_stack([np.log1p(words), letters / some, chars / np.maximum(letters, 1)[:, None], distinct(own, doc) / some,
                            distinct(runs, doc[inside]) / np.maximum(words - 2, 1)])


@dataclass
class Trees:
    """``depth`` levels of tests per tree; node i leads to 2i+1, or to 2i+2 if the value exceeds the threshold."""

    depth: int
    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x 2**depth

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        node = np.zeros((len(rows), len(self.features)), np.int64)
        tree = np.arange(len(self.features))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
        total = self.base + self.leaves[tree, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> Trees:
    """Boost trees on the logistic loss. One kind of label alone gives trees that score its share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    model = Trees(depth, base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)])
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best, feature, cut = np.full(count, 1e-6), np.zeros(count, np.int64), np.full(count, bins)
            for f in range(width):
                key = (node - first) * bins + binned[:, f]
                g = np.cumsum(np.bincount(key, slope, count * bins).reshape(count, bins), axis=1)
                h = np.cumsum(np.bincount(key, bend, count * bins).reshape(count, bins), axis=1)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[:, len(cuts[f]):] = 0  # no test lies beyond the last cut
                at = gain.argmax(axis=1)
                better = gain[np.arange(count), at] > best
                best[better], feature[better], cut[better] = gain[np.arange(count), at][better], f, at[better]
            model.features[t, first: first + count] = feature
            model.thresholds[t, first: first + count] = [cuts[f][c] if c < len(cuts[f]) else np.inf for f, c in zip(feature, cut)]
            here = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[here]] > cut[here])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += model.leaves[t, leaf]
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> Trees:
    """Train on at most ``per_class`` labelled documents of either quality that are not held out."""
    rows = training_sample(docs, labels, "quality", per_class)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(list(statistics(block)), pa.list_(pa.float64())),
                                                  batch.column(1).slice(block.first, block.size)], ["values", "label"])

    found = rows.mapInArrow(measure, "values array<double>, label int").collect()
    values = np.array([r["values"] for r in found], float).reshape(len(found), -1)
    return train(values, np.array([r["label"] for r in found], float))


def score(docs: DataFrame, model: Trees, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row: the chance of good quality, from the whole text.

    Only the text enters the score. Null texts score as empty ones; equal texts score alike; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.size), pa.array(model.score(statistics(block)))], ["doc_id", "score"])

    scored = docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
