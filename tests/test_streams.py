"""Streaming and incremental jobs: their final tables equal a batch over the whole feed,
whatever the batch sizes, and a stop followed by a restart from the saved progress changes nothing."""

from __future__ import annotations

import collections
import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from framewise import jobs
from framewise.functions.numeric import utc_day
from framewise.plans import base
from framewise.sources import incremental, storage
from framewise.sources.readers import read_stream, read_table
from framewise.sources.schemas import MATCH_FIELDS, SCHEMAS, SCORE_ROW_KEY
from framewise.streaming import changelog, matches as sm
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _split_feed(spark, small, name, parts, folder):
    """Write the feed as ``parts`` files in file order, as a feed delivering in several pieces would."""
    raw = spark.read.parquet(os.path.join(small, f"{name}.parquet")).coalesce(1).withColumn(
        "_pos", F.monotonically_increasing_id())
    n = raw.count()
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        piece = raw.where((F.col("_pos") >= lo) & (F.col("_pos") < hi))
        path = posixpath.join(folder, f"part{i}")
        piece.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_dir(spark, paths, name, out):
    """Copy the pieces one by one into a folder the stream reads, returning a function that adds the next one."""
    feed = posixpath.join(out, "feed")
    os.makedirs(feed, exist_ok=True)
    state = {"i": 0}

    def add():
        i = state["i"]
        df = spark.read.parquet(paths[i])
        df.coalesce(1).write.parquet(posixpath.join(out, f"stage{i}"))
        src = [f for f in os.listdir(posixpath.join(out, f"stage{i}")) if f.endswith(".parquet")][0]
        os.link(posixpath.join(out, f"stage{i}", src), posixpath.join(feed, f"{name}-{i:03d}.parquet"))
        state["i"] += 1
    return feed, add


def _stream(spark, feed, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(feed)


def test_matches_stream_upsert_equals_batch_across_restart(spark, small, scratch):
    paths = _split_feed(spark, small, "matches", 3, posixpath.join(scratch, "pieces"))
    feed, add = _stream_dir(spark, paths, "matches", scratch)
    out = posixpath.join(scratch, "job")
    add()
    sm.matches_stream_upsert(spark, _stream(spark, feed, "matches"), out)
    add()
    add()
    result = sm.matches_stream_upsert(spark, _stream(spark, feed, "matches"), out)
    expected = base.current_matches(read_table(spark, small, "matches"))
    assert_same_rows(spark_rows(result, MATCH_FIELDS), spark_rows(expected, MATCH_FIELDS), label="upsert")


def test_change_log_is_read_from_its_latest_snapshot(spark, scratch):
    root = posixpath.join(scratch, "log")
    table = lambda **kw: sorted(map(tuple, changelog.latest_view(spark, root, ["k"], **kw).collect()))
    want, steps = {}, []
    for batch in range(8):
        new = {k: batch for k in range(10) if k % (batch + 1) == 0}
        changelog.write_changes(spark.createDataFrame(list(new.items()), "k int, v int"), root, batch, ["k"], every=3)
        want |= new
        steps.append(sorted(want.items()))
        assert table() == steps[-1]
    assert [table(before=b) for b in range(1, 9)] == steps
    assert sorted(storage.finished_folders(spark, f"{root}_snapshots")) == ["2", "5"]
    # What the snapshot holds is not read from the log again, and a batch that is replayed replaces its snapshot.
    changelog.write_batch(spark.createDataFrame([(99, 0)], "k int, v int"), root, 4)
    assert table() == steps[-1]
    changelog.write_changes(spark.createDataFrame([(0, 5), (6, 5)], "k int, v int"), root, 5, ["k"], every=3)
    assert (99, 0) in table()


def test_hourly_volume_takes_a_backlog_of_files_at_once(spark, small, scratch):
    """Every batch goes through the hours that its rows fall in, so one for each waiting file would repeat that work."""
    read_table(spark, small, "scores").repartition(6).write.parquet(posixpath.join(scratch, "scores.parquet"))
    got = jobs.scores_stream_hourly_volume(spark, scratch, posixpath.join(scratch, "job"))
    assert [f for f in os.listdir(posixpath.join(scratch, "job", "deliveries")) if f.startswith("batch_id")] == ["batch_id=0"]
    want = jobs.scores_stream_hourly_volume(spark, small, posixpath.join(scratch, "other"))
    assert_same_rows(spark_rows(got, got.columns), spark_rows(want, got.columns), label="backlog")


def test_title_alerts_final_state(spark, small, scratch):
    m, t, p = (read_table(spark, small, n) for n in ("matches", "tournaments", "players"))
    result = sm.title_alerts_stream(spark, read_stream(spark, small, "matches"), t, p, posixpath.join(scratch, "job"))
    latest = base.current_matches(m)
    pro = t.where(F.lower("status") == "professional").select(F.col("id").alias("tournament_id"))
    finals = latest.join(pro, "tournament_id").where(F.trim("stage") == "Final").select("match_id")
    assert sorted(r[0] for r in result.select("match_id").collect()) == sorted(r[0] for r in finals.collect())
    versions = m.where("match_id <> 0").distinct().groupBy("match_id").count()
    got = {r[0]: r[1] for r in result.select("match_id", "versions").collect()}
    want = {r[0]: r[1] for r in versions.join(finals, "match_id").collect()}
    assert got == want


def _halfway(feed):
    days = [r[0] for r in feed.select(utc_day("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    return days[len(days) // 2]


def test_incremental_merge_equals_batch_and_reruns_cleanly(spark, small, scratch):
    feed = read_table(spark, small, "matches")
    table = posixpath.join(scratch, "current")
    incremental.merge_match_deliveries(spark, feed, table, until=_halfway(feed))
    # A rerun of the same step after a stop leaves the table as it was.
    incremental.merge_match_deliveries(spark, feed, table, until=_halfway(feed))
    result = jobs.matches_incremental_merge(spark, small, table)
    expected = base.current_matches(feed)
    assert_same_rows(spark_rows(result, MATCH_FIELDS), spark_rows(expected, MATCH_FIELDS), label="merge")


def test_incremental_append_counts_every_copy_once(spark, small, scratch):
    feed = read_table(spark, small, "scores")
    table = posixpath.join(scratch, "scores")
    incremental.append_score_deliveries(spark, feed, table, until=_halfway(feed))
    result = jobs.scores_incremental_append(spark, small, table)
    expected = feed.groupBy(*SCORE_ROW_KEY).agg(F.min("loaded_at").alias("first_loaded_at"),
                                               F.count(F.lit(1)).cast("int").alias("copies"))
    cols = [*SCORE_ROW_KEY, "first_loaded_at", "copies"]
    assert_same_rows(spark_rows(result, cols), spark_rows(expected, cols), label="append")


@pytest.mark.parametrize("name, load", [("matches", incremental.merge_match_deliveries), ("scores", incremental.append_score_deliveries)])
def test_rows_are_shuffled_once_before_they_are_stored(spark, small, scratch, monkeypatch, name, load):
    plans, apply = [], incremental._apply_changed_days

    def spied(*args):
        def reduce(rows):
            plans.append(args[-1](rows)._jdf.queryExecution().executedPlan().toString())
            return args[-1](rows)
        return apply(*args[:-1], reduce)

    monkeypatch.setattr(incremental, "_apply_changed_days", spied)
    load(spark, read_table(spark, small, name), posixpath.join(scratch, "table"))
    assert plans[0].count("- Exchange ") == 1 and "rebalance" not in plans[0].lower()


@pytest.mark.parametrize("name, load", [("matches", incremental.merge_match_deliveries), ("scores", incremental.append_score_deliveries)])
def test_incremental_loads_take_rows_that_arrive_late_for_applied_days(spark, small, scratch, name, load):
    feed = read_table(spark, small, name).where("match_id between 0 and 400")
    part = feed.where(F.pmod(F.xxhash64("match_id"), F.lit(3)) != 0)  # leaves rows of many days for later
    load(spark, part, posixpath.join(scratch, "steps"))
    result = load(spark, feed, posixpath.join(scratch, "steps"))
    assert part.count() < feed.count()
    at_once = load(spark, feed, posixpath.join(scratch, "once"))
    assert_same_rows(spark_rows(result, result.columns), spark_rows(at_once, result.columns), label=name)
