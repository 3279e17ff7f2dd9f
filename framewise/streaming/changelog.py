"""A fault-tolerant table sink for streaming jobs: a change log keyed by micro-batch.

Structured Streaming records which input each micro-batch read, and replays
a batch after a failure with the same ``batch_id``.  Writing each batch's
output to its own folder ``batch_id=<n>`` with overwrite therefore makes the
sink idempotent: a replay replaces its own earlier, possibly partial,
output and nothing else.  The current table is a view over the log: per key,
the row of the latest batch.  From time to time ``write_changes`` also stores
that table beside the log, so reading it costs the table and the batches
since then, however long the stream has run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators.dedup import latest_per_key
from framewise.sources.storage import finished_folders, path_exists

SNAPSHOT_EVERY = 100


def batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_log(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All rows of a change log with their ``batch_id``, or None if nothing was written yet."""
    if not path_exists(spark, root):
        return None
    return spark.read.parquet(root)


def snapshot_folder(root: str, batch_id: int) -> str:
    return posixpath.join(f"{root}_snapshots", str(batch_id))


def latest_view(spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[Column] = (), before: int | None = None) -> DataFrame | None:
    """Per key, the row written by the latest batch (ties broken by ``order``), optionally of those before batch ``before``."""
    log = read_log(spark, root) if before is None else log_before(spark, root, before)
    if log is None:
        return None
    stored = [int(name) for name in finished_folders(spark, f"{root}_snapshots")]
    through = max((n for n in stored if before is None or n < before), default=None)
    if through is not None:
        table = spark.read.parquet(snapshot_folder(root, through)).withColumn("batch_id", F.lit(through))
        log = log.where(F.col("batch_id") > through).unionByName(table)
    return latest_per_key(log, keys, [F.col("batch_id").desc(), *order]).drop("batch_id")


def write_changes(df: DataFrame, root: str, batch_id: int, keys: Sequence[str], every: int = SNAPSHOT_EVERY) -> None:
    """Write (or rewrite) one micro-batch's rows, at most one per key, and after each ``every`` batches the table as it then stands."""
    write_batch(df, root, batch_id)
    if (batch_id + 1) % every == 0:
        # A replay must not read the snapshot that it replaces, so the table is built from the earlier ones.
        before, now = latest_view(df.sparkSession, root, keys, before=batch_id), df.sparkSession.read.parquet(batch_folder(root, batch_id))
        before.join(now.select(*keys), list(keys), "left_anti").unionByName(now).write.mode("overwrite").parquet(snapshot_folder(root, batch_id))


def log_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``: the state a replayed batch must start from."""
    log = read_log(spark, root)
    if log is None:
        return None
    return log.where(F.col("batch_id") < batch_id)


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process everything the source holds now, then stop (``availableNow`` trigger).

    Progress and operator state live under ``checkpoint``; running again with
    the same folder resumes after the last committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
