"""Suggest registered players for names that the register does not have."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors then need no copy of this module

_CELLS = 1 << 15  # pairs of names compared in one step; so few stay in a processor's cache


class _Letters:
    """Where each letter stands in known names, as a bit for each place, so that a name is compared with all of them at once."""

    def __init__(self, names: list[str], kind: type):
        places = defaultdict(lambda: [0] * len(names))
        for i, name in enumerate(names):
            for place, letter in enumerate(name):
                places[letter][i] |= 1 << place
        self.names, self.shortest = names, min(map(len, names))
        self.rows = {letter: row for row, letter in enumerate(places, 1)}
        self.places = np.array([[0] * len(names), *places.values()], kind)  # the first row is for letters that none of the names has
        self.all = np.array([(1 << len(name)) - 1 for name in names], kind)

    def distances(self, names: list[str]) -> np.ndarray:
        """The edits from each of ``names``, all of one length, to each of the known names, by Myers' algorithm.

        Along a known name the distance goes up or down by one, or stays, from place to place; ``up`` and ``down`` have these places.
        """
        up, down = np.tile(self.all, (len(names), 1)), self.all & 0
        for letters in zip(*names, strict=True):
            same = self.places[[self.rows.get(letter, 0) for letter in letters]]
            diagonal = (((same & up) + up) ^ up) | same | down
            more = (down | ~(diagonal | up)) << 1 | 1
            up, down = (diagonal & up) << 1 | ~(diagonal | more), diagonal & more
        return len(names[0]) + np.bitwise_count(up & self.all).astype(np.int32) - np.bitwise_count(down & self.all).astype(np.int32)


def _by_length(names: Iterable[str]) -> list[_Letters]:
    """Names of up to 32 and 64 letters fit in machine words; longer ones take Python's unbounded integers."""
    groups = {np.uint32: [], np.uint64: [], object: []}
    for name in names:
        groups[np.uint32 if len(name) <= 32 else np.uint64 if len(name) <= 64 else object].append(name)
    return [_Letters(group, kind) for kind, group in groups.items() if group]


def _nearest(names: list[str], known: list[_Letters]) -> Iterator[tuple[str, int, int]]:
    """For each of ``names``, all of one length: the nearest known name (the first in order, if several are), its distance, and how many are that near."""
    found = []
    for group in known:
        # A name that is longer by more letters than the nearest one has edits is further away, and so are all that follow.
        if found and group.shortest - len(names[0]) > np.hstack(found).min(axis=1).max():
            break
        found.append(group.distances(names))
    distances, shown = np.hstack(found), [name for group in known for name in group.names]
    for row, least in zip(distances, distances.min(axis=1), strict=True):
        near = np.flatnonzero(row == least)
        yield min(shown[i] for i in near), int(least), len(near)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of known names come first, then those of the names to compare."""
    names, known = set(), None
    for batch in batches:
        is_known = batch["_known"]
        names.update(batch.filter(is_known)["name_key"].to_pylist())
        rows = batch.filter(pc.invert(is_known)).drop_columns(["_known"])
        if not rows.num_rows:
            continue
        known = known or _by_length(names)
        asked, nearest = rows["name_key"].to_pylist(), {}
        for alike in [list(group) for _, group in groupby(sorted(asked, key=len), len)] if known else []:
            step = max(1, _CELLS // len(names))
            for some in [alike[i:i + step] for i in range(0, len(alike), step)]:
                nearest.update(zip(some, _nearest(some, known), strict=True))
        found = zip(*(nearest.get(name, (None, None, 0)) for name in asked), strict=True)
        for column, values, kind in zip(("suggestion_key", "distance", "candidates"), found, (pa.string(), pa.int32(), pa.int64()), strict=True):
            rows = rows.append_column(column, pa.array(values, kind))
        yield rows


def with_nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown`` with ``suggestion_key, distance, candidates``: its nearest ``known`` name by edits, null if there are no known names.

    Both inputs have ``name_key``, never null; the ``known`` ones must fit in memory, as a register of players does. Every task gets all of them and
    its share of the unknown names, so the work is shared out evenly, whatever letters the names have in common, and no pairs are made.
    """
    # The names are few bytes but much work, so the number of tasks must not follow from their size.
    tasks = int(unknown.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = unknown.select(F.pmod(F.xxhash64("name_key"), F.lit(tasks)).cast("int").alias("_task"), F.lit(False).alias("_known"), "*")
    register = known.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_task"), F.lit(True).alias("_known"), "name_key")
    dealt = share.unionByName(register, allowMissingColumns=True).repartitionById(tasks, F.col("_task")).drop("_task")
    schema = StructType(unknown.schema.fields).add("suggestion_key", StringType()).add("distance", IntegerType()).add("candidates", LongType())
    return dealt.sortWithinPartitions(F.desc("_known")).mapInArrow(_compare, schema)


def nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``name_key, suggestion_key, distance, candidates``: the nearest ``known`` name of each ``unknown`` one, by edits."""
    return with_nearest_names(unknown.select("name_key"), known).where("distance is not null")


def unknown_name_suggestions(unknown: DataFrame, register: DataFrame) -> DataFrame:
    """For each name of ``unknown_player_names``, the registered player with the fewest letters to change.

    ``distance`` counts characters to insert, delete or replace in the folded names; ``candidates`` players are that near, and the
    one whose folded name comes first is suggested.
    """
    found = with_nearest_names(unknown.where("name_key is not null").select("name_key", "matches"), register)
    shown = register.select(F.col("name_key").alias("suggestion_key"), F.col("full_name").alias("suggestion"))
    return found.join(shown, "suggestion_key", "left").select("name_key", "suggestion", "distance", "candidates", "matches")
