"""Group near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

Documents with equal sets of word shingles form a class at once and are represented by one of them. Bands of the
signatures bring similar representatives into shared buckets; a union-find over estimated similarity within each bucket
gives candidate groups. Only documents in such groups are read again, and every link is confirmed on full sets. Groups
too large for one task are split into chunks, and each pair of chunks is a task of its own; tasks return links that span
their groups, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.text_arrays import Block, blocks, mixed
from framewise.operators.graph import connected_components
from framewise.sources.storage import run_folder

SLOTS = 64
WORDS = 5
_NO_BAND = 1e-5  # most of the pairs at the similarity asked for that may share no band
_TOO_FEW = 3e-5  # most of them that may have fewer equal slots than a candidate needs
_CHUNK_DOCS = 4096
_CHUNK_SHINGLES = 2_000_000
_SMALL_ROWS = 500_000
_PLACE = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def sieve(similarity: float) -> tuple[int, int]:
    """Slots per band and the least number of equal slots of a candidate, so that hardly a pair of this similarity is missed."""
    band = max((b for b in range(1, SLOTS + 1) if (1 - similarity**b) ** (SLOTS // b) <= _NO_BAND), default=1)
    fewer, equal = 0.0, 0
    while equal < SLOTS:
        fewer += math.comb(SLOTS, equal) * similarity**equal * (1 - similarity) ** (SLOTS - equal)
        if fewer > _TOO_FEW:
            break
        equal += 1
    return band, equal


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every text, in order within a text, and where each text's begin."""
    block = block.lowered()
    starts, ends, words = block.words()
    hashes = block.hashes(starts, ends)
    first = np.cumsum(words) - words
    counts = np.where(words >= WORDS, words - WORDS + 1, np.minimum(words, 1))
    doc = np.repeat(np.arange(block.size), counts)
    at = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    value = np.zeros(len(at), np.uint64)
    for i in range(WORDS):  # a text with fewer words is one shingle of all of them
        inside = i < words[doc]
        value += np.where(inside, hashes[np.where(inside, at + i, 0)] * _PLACE[i], np.uint64(0)) if len(hashes) else 0
    value = mixed(value)
    order = np.lexsort((value, doc)) if len(doc) else np.zeros(0, np.int64)
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return value[new], np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=block.size))])


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of SLOTS values per set.

    Every element visits the slots in a random order of its own, and its visit number j gives the slot a value in
    [j, j + 1). A slot keeps its least value. A set whose slots are all filled by the first visits is finished, as later
    visits bring larger values; only the elements of unfinished sets go on.
    """
    sets = len(offsets) - 1
    out = np.full(sets * SLOTS, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    order = None
    for visit in range(SLOTS):
        draw = mixed(values + np.uint64((visit + 1) * int(_PLACE[0]) % 2**64))
        pick = visit + (draw % np.uint64(SLOTS - visit)).astype(np.int64)
        if visit == 0:
            slot = pick
        else:
            rows = np.arange(len(values))
            slot = order[rows, pick]
            order[rows, pick] = order[:, visit]
            order[:, visit] = slot
        np.minimum.at(out, owner * SLOTS + slot, (np.uint64(visit) << np.uint64(58)) | (draw >> np.uint64(6)))
        open_sets = (out.reshape(sets, SLOTS).max(axis=1) >> np.uint64(58)) > np.uint64(visit)
        left = open_sets[owner]
        if not left.any():
            break
        if order is None:
            values, owner, slot = values[left], owner[left], slot[left]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(values), 1))
            order[np.arange(len(values)), slot] = 0
            order[:, 0] = slot
        else:
            values, owner, order = values[left], owner[left], order[left]
    return out.reshape(sets, SLOTS)


def _sketch(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            values, offsets = shingles(block)
            full = signatures(values, offsets)
            sizes = np.diff(offsets)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mixed(values), out=sums[1:])
            again = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mixed(values ^ _PLACE[1]), out=again[1:])
            bands = np.zeros((block.size, SLOTS // band), np.uint64)
            for i in range(band):
                bands = mixed(bands + full[:, i: SLOTS // band * band: band] * _PLACE[i % 4])
            bands += np.arange(SLOTS // band, dtype=np.uint64) * _PLACE[4]
            short = pa.array([r.tobytes() for r in (mixed(full) & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(block.size + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.view(np.int64).ravel()))
            key = lambda s: pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.size), pa.array(sizes), key(sums), key(again), short, lists],
                                             ["doc_id", "n_shingles", "key_a", "key_b", "signature", "bands"])


def _linked(batches: Iterator[pa.RecordBatch], confirm: bool, least: float) -> Iterator[pa.RecordBatch]:
    """Links that span the groups of each row's members, found by union-find from member to member.

    A member is compared only with those that no group has reached yet, so a group of copies costs little
    more than one comparison each, while members of different groups are all compared.
    """
    _, enough = sieve(least)
    for batch in batches:
        ends_a: list[int] = []
        ends_b: list[int] = []
        for members in batch.column(0):
            rows = members.as_py()
            ids = [r["id"] for r in rows]
            marks = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint16).reshape(len(rows), SLOTS)
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows] if confirm else []
            free = np.arange(len(rows))
            while len(free):
                reached, free = [int(free[0])], free[1:]
                while reached and len(free):
                    x = reached.pop()
                    near = (marks[free] == marks[x]).sum(axis=1) >= enough
                    if confirm:
                        for k in np.flatnonzero(near).tolist():
                            other = sets[free[k]]
                            small, large = sorted((sets[x], other), key=len)
                            if len(small) < least * len(large):
                                near[k] = False
                                continue
                            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                            common = int((large[at] == small).sum())
                            near[k] = 100 * common >= round(100 * least) * (len(small) + len(large) - common)
                    ends_a += [ids[x]] * int(near.sum())
                    ends_b += [ids[i] for i in free[near]]
                    reached += free[near].tolist()
                    free = free[~near]
        yield pa.RecordBatch.from_arrays([pa.array(ends_a, pa.int64()), pa.array(ends_b, pa.int64())], ["a", "b"])


def _grouped(members: DataFrame, key: str, weight: str, most: int, columns: list[str]) -> DataFrame:
    """Members of each key as one array, or, beyond ``most`` in weight, one array for each pair of chunks."""
    total = members.groupBy(key).agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_count")).where("_count > 1")
    chunks = F.ceil(F.col("_weight") / most).cast("int")
    rows = members.join(total, key).select(key, *columns, chunks.alias("_chunks"))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int"))
    # With one chunk there is one pair, 0 and 0; a chunk meets every other and, in those tasks, itself.
    other = F.explode(F.when(F.col("_chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda c: c != F.col("_own"))))
    rows = rows.select(key, *columns, "_own", other.alias("_other"))
    return rows.groupBy(key, F.least("_own", "_other"), F.greatest("_own", "_other")).agg(
        F.collect_list(F.struct(*columns)).alias("members")).select("members")


def group(docs: DataFrame, similarity: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row per document of ``docs``.

    Documents are linked when the share of common shingles of five words is at least ``similarity``; A to Z are
    lower-cased. ``component_id`` is the smallest id that links reach, and ``kept`` is true for that document alone. A text
    of one to four words is a single shingle; null and empty texts have none and stay alone. Rows with a null id are kept
    and not linked. Ids must be whole numbers; rows that repeat an id share its group.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    band, _ = sieve(similarity)
    texts.mapInArrow(lambda b: _sketch(b, band), "doc_id long, n_shingles long, key_a long, key_b long, signature binary, bands array<long>").write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("n_shingles", "key_a", "key_b").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.join(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band", "left_semi")
    shared = shared.join(classes.select("id", "signature"), "id").withColumn("one", F.lit(1))
    links = lambda rows, confirm: rows.mapInArrow(lambda b: _linked(b, confirm, similarity), "a long, b long")
    links(_grouped(shared, "band", "one", _CHUNK_DOCS, ["id", "signature"]), False).distinct().write.parquet(f"{path}/candidates")
    candidates = connected_components(spark.read.parquet(f"{path}/candidates"))
    candidates.write.parquet(f"{path}/candidate_groups")
    candidates = spark.read.parquet(f"{path}/candidate_groups")

    wanted = candidates.join(classes.select(F.col("id").alias("node"), "signature", "n_shingles"), "node")
    wanted = wanted.select(F.col("node").alias("doc_id"), "component", "signature", "n_shingles")
    few = candidates.count() <= _SMALL_ROWS // 5
    read_again = texts.join(F.broadcast(wanted) if few else wanted, "doc_id").select("doc_id", "text", "component", "signature", "n_shingles")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values, offsets = shingles(block)
                raw = pa.Array.from_buffers(pa.large_binary(), block.size, [None, pa.py_buffer(offsets.astype(np.int64) * 8), pa.py_buffer(np.ascontiguousarray(values))])
                yield pa.RecordBatch.from_arrays([c.slice(block.first, block.size) for i, c in enumerate(batch.columns) if i != 1] + [raw.cast(pa.binary())],
                                                 ["id", "component", "signature", "n_shingles", "shingles"])

    sets = read_again.mapInArrow(full_sets, "id long, component long, signature binary, n_shingles long, shingles binary")
    links(_grouped(sets, "component", "n_shingles", _CHUNK_SHINGLES, ["id", "signature", "shingles"]), True).write.parquet(f"{path}/links")
    components = connected_components(spark.read.parquet(f"{path}/links"))

    labelled = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "n_shingles", "key_a", "key_b", F.coalesce("component", "id").alias("component_id"))
    out = sketches.join(labelled, ["n_shingles", "key_a", "key_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one(docs: DataFrame, similarity: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, its columns unchanged; of rows that repeat an id, one stays."""
    path = run_folder(docs.sparkSession, "near_duplicates")
    group(docs, similarity, id_col, text_col).write.parquet(f"{path}/groups")
    groups = docs.sparkSession.read.parquet(f"{path}/groups")
    few = lambda rows: F.broadcast(rows) if rows.count() <= _SMALL_ROWS else rows
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").cast("long").alias("doc_id"))
    left = rows.join(few(groups.where("not kept").select("doc_id").distinct()), "doc_id", "left_anti")
    repeated = few(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    text = F.col("row").getField(text_col)
    first = left.join(repeated, "doc_id").withColumn("place", F.row_number().over(Window.partitionBy("doc_id").orderBy(text.isNull(), text))).where("place = 1")
    return left.join(repeated, "doc_id", "left_anti").select("row").union(first.select("row")).select("row.*")
