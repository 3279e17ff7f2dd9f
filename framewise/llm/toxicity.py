"""Score the toxicity of documents from subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean of its words, and a linear softmax tells
toxic passages from others. Vectors and softmax are trained together in numpy on a bounded labelled sample. A misspelt
or inflected insult shares most of its n-grams with known ones. A document is as toxic as its most toxic passage, so
that a few words in a long text count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.labelled import held_out, training_sample
from framewise.llm.text_arrays import Block, blocks

BITS = 17  # buckets of n-grams, as a power of two
SIZES = (3, 4, 5, 6)
PASSAGE = 8  # words
SHIFTS = (0, PASSAGE // 2)  # passages overlap by half, so that none cuts an insult of a few words
_OPENING = np.uint64(0x5851F42D4C957F2D)  # sets n-grams at the start of a word apart


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the distinct words of a block: owner and bucket of each n-gram; for all words, in order: distinct word and text."""
    block = block.lowered()
    starts, ends, counts = block.words()
    sums = block.prefix()
    _, first, which = np.unique(block.ranges(sums, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    owners, buckets = [], []
    for size in SIZES:
        places = np.maximum(ends - starts - size + 1, 1 if size == SIZES[0] else 0)  # a shorter word is one n-gram
        owner = np.repeat(np.arange(len(starts)), places)
        at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
        hashes = block.ranges(sums, at, np.minimum(at + size, ends[owner]))
        hashes = np.where(at == starts[owner], hashes * _OPENING, hashes)
        owners.append(owner)
        buckets.append((hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets), which, np.repeat(np.arange(block.size), counts)


def _passages(text: np.ndarray, shift: int = 0) -> np.ndarray:
    """Number of the passage of each word; passages do not cross texts, and the first is ``shift`` words shorter."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
    return np.cumsum((place == 0) | ((place + shift) % PASSAGE == 0)) - 1


def _means(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    count = np.maximum(np.bincount(group, minlength=groups), 1)
    return np.column_stack([np.bincount(group, v, groups) for v in values.T]) / count[:, None]


@dataclass
class Model:
    """``weights``: what each bucket adds to the log odds of a word; ``slope`` and ``shift`` calibrate the highest passage."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, block: Block) -> np.ndarray:
        """Log odds of the most toxic passage of each text; texts without words have the lowest."""
        out = np.full(block.size, -30.0)
        owner, bucket, which, text = subwords(block)
        if len(which):
            word = np.bincount(owner, self.weights[bucket]) / np.bincount(owner)
            for shift in SHIFTS:
                passage = _passages(text, shift)
                values = np.bincount(passage, word[which]) / np.bincount(passage)
                first = np.flatnonzero(np.diff(passage, prepend=-1))
                np.maximum.at(out, text[first], values)
        return out

    def score(self, block: Block) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.odds(block) + self.shift, -30, 30)))


def train(texts: list[str], labels: np.ndarray, size: int = 8, steps: int = 200, batch: int = 100, rate: float = 0.05) -> Model:
    """Train n-gram vectors and softmax together by Adagrad.

    Every epoch learns from one passage of each text, the most toxic one: it is the one that a toxic label speaks of, and the
    one that a clean label most needs to correct. The first half of the epochs takes for it the passage whose n-grams occur
    in more toxic texts than chance would have it, which finds insults that few labelled texts hold. There are four epochs, or as many as
    it takes to make ``steps`` steps.
    """
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.1, (2**BITS, size))
    softmax = rng.normal(0, 0.5, (size, 2))
    seen, seen_softmax = np.full((2**BITS, 1), 1e-12), 1e-4
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(2**BITS), 1.0, 5.0 if len(labels) and labels[0] else -5.0)
    weight = np.where(labels == 1, len(labels) / (2 * labels.sum()), len(labels) / (2 * (len(labels) - labels.sum())))
    parts = []
    order = rng.permutation(len(texts))
    for i in range(0, len(order), batch):
        rows = order[i: i + batch]
        [block] = blocks(pa.array([texts[r] for r in rows], pa.string()), most=1 << 40)
        parts.append((rows, subwords(block)))
    in_texts = np.zeros((2, 2**BITS))
    for rows, (owner, bucket, which, text) in parts:
        words = np.unique(text * (owner.max(initial=0) + 1) + which)  # distinct words of each text
        of, word = np.divmod(words, owner.max(initial=0) + 1)
        by_word = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[by_word], np.arange(owner.max(initial=0) + 2))
        count = np.diff(ends)[word]
        at = np.repeat(ends[word], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        held = np.unique(np.repeat(of, count) * 2**BITS + bucket[by_word][at])
        np.add.at(in_texts, (labels[rows][held >> BITS].astype(int), held & 2**BITS - 1), 1)
    chance = in_texts.sum(axis=0) * labels.mean()
    surprise = (in_texts[1] - chance) / np.sqrt(chance + 1)
    epochs = max(4, -(-steps // max(len(parts), 1)))
    for epoch in range(epochs):
        for rows, (owner, bucket, which, text) in parts:
            if not len(which):
                continue
            used, place = np.unique(bucket, return_inverse=True)
            word = _means(vectors[used][place], owner, owner.max() + 1)
            group = _passages(text, SHIFTS[epoch % len(SHIFTS)])
            groups = group.max() + 1
            bag = _means(word[which], group, groups)
            logits = bag @ softmax
            of = np.zeros(groups, np.int64)
            of[group] = text
            toxic = logits[:, 1] - logits[:, 0]
            if 2 * epoch < epochs:
                toxic = np.bincount(group, (np.bincount(owner, surprise[bucket]) / np.bincount(owner))[which]) / np.bincount(group)
            chosen = np.lexsort((-toxic, of))
            chosen = chosen[np.diff(of[chosen], prepend=-1) != 0]  # one bag for each text with words
            y, w = labels[rows][of[chosen]], weight[rows][of[chosen]]
            error = (1 / (1 + np.exp(-np.clip((logits[:, 1] - logits[:, 0])[chosen], -30, 30))) - y) * w / len(rows)
            slope = np.column_stack([-error, error])
            to_bag = np.zeros((groups, size))
            to_bag[chosen] = slope @ softmax.T
            to_softmax = bag[chosen].T @ slope
            to_word = np.column_stack([np.bincount(which, v, owner.max() + 1) for v in (to_bag / np.bincount(group)[:, None])[group].T])
            to_ngram = (to_word / np.bincount(owner)[:, None])[owner]
            step = np.column_stack([np.bincount(place, v, len(used)) for v in to_ngram.T])
            seen[used] += (step**2).mean(axis=1, keepdims=True)
            vectors[used] -= rate * step / np.sqrt(seen[used])
            seen_softmax += float((to_softmax**2).mean())
            softmax -= 0.1 * to_softmax / np.sqrt(seen_softmax)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]))


def calibrated(model: Model, texts: list[str], labels: np.ndarray, toxic_share: float) -> Model:
    """Fit a logistic curve to odds of texts that did not train the vectors; ``toxic_share`` is the share in all labels."""
    if len(set(labels.tolist())) < 2:
        return model
    x = np.concatenate([model.odds(b) for b in blocks(pa.array(texts, pa.string()))])
    weight = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    middle, spread = x.mean(), x.std() + 1e-9
    rows, beta = np.column_stack([(x - middle) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-rows @ beta))
        bend = rows.T * (weight * p * (1 - p)) @ rows + 0.5 * np.eye(2)
        beta += np.linalg.solve(bend, rows.T @ (weight * (labels - p)) - 0.5 * beta)
    return Model(model.weights, beta[0] / spread, beta[1] - beta[0] * middle / spread)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2_500) -> Model:
    """Train on at most ``per_class`` labelled documents of either kind that are not held out; a fifth calibrates."""
    rows = training_sample(docs, labels, "toxic", per_class).collect()
    texts, y = [r["text"] for r in rows], np.array([r["label"] for r in rows], float)
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0] or 0.0
    last = np.arange(len(y)) % 5 == 4
    model = train([t for t, l in zip(texts, last) if not l], y[~last])
    return calibrated(model, [t for t, l in zip(texts, last) if l], y[last], min(max(share, 0.001), 0.999))


def score(docs: DataFrame, model: Model, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row: the chance that its whole text is toxic.

    Only the text enters the score. Null and empty texts get the lowest score; equal texts score alike; an empty table
    gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.size), pa.array(model.score(block))], ["doc_id", "score"])

    scored = docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
