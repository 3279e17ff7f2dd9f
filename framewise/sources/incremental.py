"""Incremental loads: apply daily deliveries of the feed to stored tables.

A delivery is the rows whose ``loaded_at`` falls on one UTC calendar day. The
stored table keeps every delivery apart, so a load writes only the days that
are new or have grown since they were last applied, whenever their late rows
arrive, and the rows of other days are neither read nor written again. What
was applied is recorded after it is written, with its number of rows: a load
that stops halfway leaves no trace in the table, and the next one repeats it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.numeric import utc_day
from framewise.operators.dedup import latest_per_key
from framewise.plans.base import UNATTRIBUTED_MATCH
from framewise.sources.schemas import MATCH_FIELDS, SCORE_ROW_KEY
from framewise.sources.storage import path_exists

_PROGRESS = "day date, received long, step int, load string"
_ROWS = 500_000  # in a task
_FRAMES = 64  # whose rows stay together


def applied(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per applied delivery day: the number of its rows in the feed and the load that holds it. One row per day."""
    path = posixpath.join(table_dir, "_progress")
    log = spark.read.schema(_PROGRESS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _PROGRESS)
    return log.groupBy("day").agg(F.max(F.struct("step", "received", "load")).alias("last")).select("day", "last.*")


def _stored(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of every day from the load that applied it last."""
    current = applied(spark, table_dir).select("load", "day")
    loads = [r[0] for r in current.select("load").distinct().collect()]
    if not loads:
        return None
    folder = posixpath.join(table_dir, "loads")
    rows = spark.read.option("basePath", folder).parquet(*[posixpath.join(folder, f"load={name}") for name in loads])
    return rows.join(F.broadcast(current), ["load", "day"], "left_semi").drop("load", "day")


def _apply_changed_days(spark: SparkSession, feed: DataFrame, table_dir: str, until, together: list[Column], reduce) -> DataFrame:
    """Write the days of ``feed`` up to ``until`` that have more or fewer rows than when last applied.

    Rows are dealt out once, by day and, within large days, by ``together``. ``reduce`` gets them with that ``part`` of the day;
    it must group by ``day`` and ``part`` among others, so that nothing is shuffled again before it is written.
    """
    received = feed.groupBy(utc_day("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("received"))
    if until is not None:
        received = received.where(F.col("day") <= F.lit(until))
    known = {r["day"]: (r["received"], r["step"]) for r in applied(spark, table_dir).collect()}
    changed = [r for r in received.orderBy("day").collect() if known.get(r["day"], (None,))[0] != r["received"]]
    if changed:
        days = spark.createDataFrame([(r["day"], r["received"] // _ROWS + 1) for r in changed], "day date, parts long")
        rows = feed.withColumn("day", utc_day("loaded_at")).join(F.broadcast(days), "day").withColumn("part", F.pmod(F.xxhash64(*together), "parts")).drop("parts")
        load = uuid.uuid4().hex
        reduce(rows.repartition(_tasks(sum(r["received"] for r in changed)), "day", "part")).write.partitionBy("day").parquet(posixpath.join(table_dir, "loads", f"load={load}"))
        step = 1 + max((s for _, s in known.values()), default=0)
        spark.createDataFrame([(r["day"], r["received"], step, load) for r in changed], _PROGRESS).coalesce(1).write.mode(
            "append").parquet(posixpath.join(table_dir, "_progress"))
    stored = _stored(spark, table_dir)
    return reduce(feed.limit(0).withColumn("day", utc_day("loaded_at")).withColumn("part", F.lit(0))).drop("day") if stored is None else stored


def _tasks(rows: int) -> int:
    return rows // _ROWS + 1


def _newest_first() -> list[Column]:
    return [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last() for c in MATCH_FIELDS if c != "loaded_at"]


def merge_match_deliveries(spark: SparkSession, feed: DataFrame, table_dir: str, until=None) -> DataFrame:
    """Apply all new or grown deliveries (up to ``until``) and return the current row of every match.

    A row is replaced only by one with a greater ``loaded_at``; match_id 0 is
    skipped. Each stored day holds its newest row per match.
    """
    rows = feed.where(F.col("match_id") != UNATTRIBUTED_MATCH)
    newest = lambda r: latest_per_key(r, ["day", "part", "match_id"], _newest_first()).select("day", *MATCH_FIELDS)
    stored = _apply_changed_days(spark, rows, table_dir, until, [F.col("match_id")], newest)
    return latest_per_key(stored.select(*MATCH_FIELDS), ["match_id"], _newest_first())


def append_score_deliveries(spark: SparkSession, feed: DataFrame, table_dir: str, until=None) -> DataFrame:
    """Apply all new or grown deliveries (up to ``until``) and return one row per distinct score row.

    Each has the earliest delivery time of its copies and the number of copies
    received. Rows are dealt out by match and runs of frames: those of a match, which
    resemble each other, take little room side by side, and the frames of the
    unattributed match 0 are spread.
    """
    frames = F.floor(F.col("frame") / _FRAMES)
    once = lambda r: r.groupBy("day", "part", *SCORE_ROW_KEY).agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies")).drop("part")
    stored = _apply_changed_days(spark, feed, table_dir, until, [F.col("match_id"), frames], once)
    rows = applied(spark, table_dir).agg(F.sum("received")).first()[0] or 0
    return stored.withColumn("frames", frames).repartition(_tasks(rows), "match_id", "frames").groupBy("frames", *SCORE_ROW_KEY).agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.sum("copies").cast("int").alias("copies")).drop("frames")
