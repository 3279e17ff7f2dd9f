"""Score texts by masked pseudo-likelihood: how well each word follows from the words on both sides of it.

A small window network predicts a hidden word from its neighbours. It is trained on the whole corpus: every word is
hidden once, all in one round or disjoint shares of them in several. In a round each task starts from the same weights and learns
to fill in the hidden words of all its texts, and Spark averages the tasks' weights by the number of words. The score of a text is the sum of the log-probabilities of all its
words, each given its neighbours.

The network predicts numbers. Frequent words have their own, the others share some, and a word that shares a number has
the number's probability times its own part of the number's occurrences. Words are counted whole over the whole corpus, so
every word has a probability of its own, and those of all words add up to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.text_arrays import Block, blocks, mixed
from framewise.sources.storage import run_folder

REACH = 2  # neighbours on either side
CLASSES = 32  # least number of classes: words are predicted in two steps, a class and then one of as many words in it
WORDS = CLASSES * CLASSES
SHARED = 64  # numbers that rare words share, by the first six bits of their hash
SIZE = 16
_LESSON = 8192  # words learned from at once
_SENT = 1_000_000  # most words whose counts are sent to every task; the others' counts are joined
_HELD = 2_000_000  # counts that a task holds before it merges them
_UNIT = 2.0**32  # joined logarithms are added as whole numbers of this part, so that their order does not matter


def _shapes(classes: int) -> list[tuple[int, ...]]:
    return [(2 * REACH, classes**2 + 1, SIZE), (SIZE, classes), (classes,), (classes, SIZE, classes), (classes, classes)]


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, lower-cased, and the number of words of each text."""
    block = block.lowered()
    starts, ends, counts = block.words()
    return block.hashes(starts, ends).view(np.int64), counts


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in an ordered table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


@dataclass
class Numbering:
    """The number of every word: frequent words have their own, the others share the last SHARED."""

    classes: int
    words: np.ndarray  # hashes of the words with their own number, in order
    own: np.ndarray

    @classmethod
    def new(cls, frequent: np.ndarray, classes: int) -> Numbering:
        """From the hashes of frequent words, the most frequent first."""
        frequent = frequent[: classes**2 - SHARED]
        order = np.argsort(frequent)
        return cls(classes, frequent[order], cls.spread(order, classes))

    @staticmethod
    def spread(rank: np.ndarray, classes: int) -> np.ndarray:
        """Numbers by rank, dealt over the classes."""
        return rank % classes * classes + rank // classes

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and whether other words share it."""
        place, there = _find(self.words, hashes)
        shared = self.spread(self.classes**2 - SHARED + np.arange(SHARED), self.classes)[hashes >> 58 & SHARED - 1]
        return (np.where(there, self.own[place], shared) if len(self.own) else shared), ~there


@dataclass
class Vocabulary:
    """The numbering, and how often the words that share a number occur."""

    numbering: Numbering
    words: np.ndarray  # hashes of the more frequent words, in order
    log_counts: np.ndarray
    log_totals: np.ndarray  # occurrences of each shared number
    rarer: DataFrame  # word, n: the words that occur more than once and are not in ``words``


def windows(words: np.ndarray, counts: np.ndarray, beyond: int = WORDS) -> np.ndarray:
    """The neighbours of every word, one row each; past a text's ends stands the number ``beyond``."""
    text = np.repeat(np.arange(len(counts)), counts)
    out = np.full((len(words), 2 * REACH), beyond, np.int64)
    for column, step in enumerate([s for s in range(-REACH, REACH + 1) if s]):
        a, b = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        out[a, column] = np.where(text[a] == text[b], words[b], beyond)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.clip(x, -60, 60))  # cheaper than taking off each row's maximum, and training stays well within
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class Network:
    """Neighbour vectors by place, and the two steps of the softmax."""

    parts: list[np.ndarray]

    @classmethod
    def new(cls, classes: int = CLASSES, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls([rng.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 and i != 4 else np.zeros(s, np.float32) for i, s in enumerate(_shapes(classes))])

    @classmethod
    def from_flat(cls, flat: np.ndarray, classes: int) -> Network:
        ends = np.cumsum([int(np.prod(s)) for s in _shapes(classes)])
        return cls([p.reshape(s).astype(np.float32) for p, s in zip(np.split(flat, ends[:-1]), _shapes(classes))])

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    @property
    def classes(self) -> int:
        return len(self.parts[2])

    def hidden(self, near: np.ndarray) -> np.ndarray:
        vectors = self.parts[0]
        return np.tanh(sum(vectors[i][near[:, i]] for i in range(2 * REACH)))

    def log_probabilities(self, near: np.ndarray, words: np.ndarray, step: int = 20_000) -> np.ndarray:
        """Log-probability of each word given its neighbours."""
        _, to_class, class_bias, to_word, word_bias = self.parts
        classes = self.classes
        out = np.zeros(len(words))
        for i in range(0, len(words), step):
            h, target = self.hidden(near[i: i + step]), words[i: i + step]
            group, place = target // classes, target % classes
            p = _softmax(h @ to_class + class_bias)[np.arange(len(h)), group]
            order = np.argsort(group, kind="stable")
            ends = np.searchsorted(group[order], np.arange(classes + 1))
            sorted_h, sorted_place, inner = h[order], place[order], np.empty(len(h), h.dtype)
            for c in range(classes):
                rows = slice(ends[c], ends[c + 1])
                if ends[c] < ends[c + 1]:
                    inner[rows] = _softmax(sorted_h[rows] @ to_word[c] + word_bias[c])[np.arange(ends[c + 1] - ends[c]), sorted_place[rows]]
            p[order] *= inner
            out[i: i + step] = np.log(np.maximum(p, 1e-30))
        return out

    def learn(self, near: np.ndarray, words: np.ndarray, seen: list[np.ndarray], rate: float = 0.1) -> None:
        """One Adagrad step on a batch; ``seen`` holds the squared gradients so far."""
        vectors, to_class, class_bias, to_word, word_bias = self.parts
        h, n, classes = self.hidden(near), len(words), self.classes
        group, place = words // classes, words % classes
        error = _softmax(h @ to_class + class_bias)
        error[np.arange(n), group] -= 1
        back = error @ to_class.T
        steps = [None, h.T @ error / n, error.mean(axis=0), np.zeros_like(to_word), np.zeros_like(word_bias)]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(classes + 1))
        sorted_h, sorted_place, sorted_back = h[order], place[order], np.empty_like(h)
        for c in range(classes):
            rows = slice(ends[c], ends[c + 1])
            if ends[c] < ends[c + 1]:
                inner = _softmax(sorted_h[rows] @ to_word[c] + word_bias[c])
                inner[np.arange(len(inner)), sorted_place[rows]] -= 1
                sorted_back[rows] = inner @ to_word[c].T
                steps[3][c], steps[4][c] = sorted_h[rows].T @ inner / n, inner.sum(axis=0) / n
        back[order] += sorted_back
        back *= (1 - h * h) / n
        for i in range(2 * REACH):
            order = np.argsort(near[:, i], kind="stable")
            own = near[order, i]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            step = np.add.reduceat(back[order], first, axis=0)
            own = own[first]
            seen[0][i][own] += step**2
            vectors[i][own] -= rate * step / np.sqrt(seen[0][i][own])
        for k in range(1, 5):
            seen[k] += steps[k] ** 2
            self.parts[k] -= rate * steps[k] / np.sqrt(seen[k])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: the hash of every word of the corpus and how often it occurs."""
    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([n for _, n in held]), len(words)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for block in blocks(batch.column(0)):
                held.append(np.unique(word_hashes(block)[0], return_counts=True))
                if sum(len(w) for w, _ in held) > _HELD:
                    held = [merged(held)]
                    if len(held[0][0]) > _HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(held)], ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count and number the words of the corpus.

    There are about as many numbers as the square root of the number of different words, and at least WORDS.
    """
    path = run_folder(docs.sparkSession, "pseudo_likelihood")
    count_words(docs, text_col).write.parquet(f"{path}/words")
    counted = docs.sparkSession.read.parquet(f"{path}/words")
    least, different = 2, 0  # words that occur once need no count
    for r in sorted(counted.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        different += r["words"]
        if different > _SENT:
            least = max(least, r["n"] + 1)
    table = counted.where(F.col("n") >= least).toArrow()
    words, counts = (table.column(c).to_numpy() for c in ("word", "n"))
    order = np.lexsort((words, -counts))
    numbering = Numbering.new(words[order], max(CLASSES, math.ceil(different**0.25)))
    totals = np.zeros(SHARED)
    for r in counted.groupBy(F.shiftrightunsigned("word", 58).alias("slot")).agg(F.sum("n").alias("n")).collect():
        totals[r["slot"]] = r["n"]
    _, own = _find(numbering.words, words)
    totals -= np.bincount(words[own] >> 58 & SHARED - 1, counts[own], SHARED)
    order = np.argsort(words)
    return Vocabulary(numbering, words[order], np.log(counts[order]), np.log(np.maximum(totals, 1)), counted.where((F.col("n") > 1) & (F.col("n") < least)))


def train_round(docs: DataFrame, numbering: Numbering, start: Network, turn: int, rounds: int, text_col: str = "text") -> Network:
    """Train from ``start`` on all texts, hiding share ``turn`` of ``rounds`` of their words, and average over the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network.from_flat(start.flat(), start.classes)
        seen = [np.full(s, 1e-6, np.float32) for s in _shapes(start.classes)]
        learned = 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, counts = word_hashes(block)
                words, _ = numbering.numbers(hashes)
                near = windows(words, counts, numbering.classes**2)
                place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
                draw = mixed(hashes.view(np.uint64) + mixed(place.astype(np.uint64)))  # the same in every round, wherever the text lies
                masked = np.flatnonzero(draw % np.uint64(rounds) == turn)
                masked = masked[np.argsort(draw[masked])]
                for i in range(0, len(masked), _LESSON):
                    rows = masked[i: i + _LESSON]
                    model.learn(near[rows], words[rows], seen)
                learned += len(masked)
        if learned:
            flat = model.flat()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat.astype(float) * learned),
                                              pa.array(np.full(len(flat), learned))], ["place", "value", "n"])

    flat = start.flat()
    mean = (F.sum("value") / F.sum("n")).alias("value")
    for r in docs.select(text_col).mapInArrow(run, "place int, value double, n long").groupBy("place").agg(mean).toLocalIterator():
        flat[r["place"]] = r["value"]
    return Network.from_flat(flat, start.classes)


def fit(docs: DataFrame, rounds: int = 1, text_col: str = "text") -> tuple[Vocabulary, Network]:
    """Number the words of the corpus and train the network on each of them once.

    More rounds average the tasks' weights more often, which fits a little better and reads the corpus again each time.
    """
    vocabulary = learn_words(docs, text_col)
    model = Network.new(vocabulary.numbering.classes)
    for turn in range(rounds):
        model = train_round(docs, vocabulary.numbering, model, turn, rounds, text_col)
    return vocabulary, model


def score(docs: DataFrame, vocabulary: Vocabulary, model: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_probability, mean_log_probability`` of every row, over its whole text.

    The mean is null and the sum 0 for null texts and texts without words. A word that the corpus does not have counts as
    one that it has once. Equal texts score alike; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    numbering, known, log_counts, log_totals = vocabulary.numbering, vocabulary.words, vocabulary.log_counts, vocabulary.log_totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, counts = word_hashes(block)
                words, shared = numbering.numbers(hashes)
                each = model.log_probabilities(windows(words, counts, numbering.classes**2), words)
                text = np.repeat(np.arange(block.size), counts)
                rows = np.flatnonzero(shared)
                place, there = _find(known, hashes[rows])
                each[rows] -= log_totals[hashes[rows] >> 58 & SHARED - 1]
                each[rows[there]] += log_counts[place[there]]
                rare = rows[~there]
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=block.size))]).astype(np.int32)
                total = np.bincount(text, each, block.size).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size), batch.column(2).slice(block.first, block.size), pa.array(counts), pa.array(total),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare]))], ["doc_id", "row", "n_words", "total", "rare"])

    path = run_folder(docs.sparkSession, "pseudo_likelihood")
    rows = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("row"))
    rows.mapInArrow(run, f"doc_id {kind}, row long, n_words long, total double, rare array<long>").write.parquet(f"{path}/scores")
    scored = docs.sparkSession.read.parquet(f"{path}/scores")
    counted = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.rarer, "word")
    more = counted.groupBy("row").agg((F.sum(F.round(F.log("n") * _UNIT).cast("long")) / _UNIT).alias("more"))
    scored = scored.join(more, "row", "left").select("doc_id", "n_words", (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("log_probability"))
    return scored.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))
