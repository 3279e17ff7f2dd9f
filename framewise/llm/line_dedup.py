"""Drop lines that many documents share, keeping each in one document.

Documents go through in batches, the largest ids first. Keys of shared lines that earlier batches held lie in sorted runs. A
batch keeps the shared lines that an anti-join against the runs lets through, and adds their keys as a run of its own. When a
level has enough runs they are merged into one run of the next level, so that few runs are read however many batches came.

Everything is DataFrame operations. Only keys, ids and places of lines are shuffled, never texts, unless documents that lose
lines are too many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.sources.storage import run_folder

SPACE = " \t\n\u000b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOT_KEYS = 10_000  # at most so many keys can each hold more than this part of all lines


class LineRuns:
    """Keys seen so far, each with the row that came with it, in sorted runs on levels.

    ``merge_at`` runs of a level become one run of the next, so n batches leave about ``merge_at`` runs for each power of
    ``merge_at`` in n. Runs are written once beneath ``folder`` and never changed.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_at: int = 3) -> None:
        self.spark, self.folder, self.merge_at = spark, folder, merge_at
        self.levels: list[list[str]] = []
        self.written = 0

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``key`` no run has."""
        for path in (p for level in self.levels for p in level):
            # An anti-join as such would be moved below the aggregation of ``rows``, and shuffle all lines of a hot key to one task.
            run = self.spark.read.parquet(path).select("key", F.lit(True).alias("seen"))
            rows = rows.join(run.hint("merge"), "key", "left").where("seen is null").drop("seen")
        return rows

    def add(self, rows: DataFrame) -> None:
        """Add rows with new keys as a run, and merge the levels that are full."""
        level = 0
        path = self._write(rows)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(path)
            if len(self.levels[level]) < self.merge_at:
                return
            path = self._write(self.spark.read.parquet(*self.levels[level]))
            self.levels[level] = []
            level += 1

    def rows(self) -> DataFrame | None:
        """All rows of all runs: one for each key. None if nothing was added."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.hint("rebalance").sortWithinPartitions("key").write.parquet(path)
        return path


def line_keys(text: Column) -> Column:
    """The key of every line of a text: white space stripped at both ends, A to Z in lower case."""
    return F.transform(F.split(F.translate(text, _UPPER, _LOWER), "\n"), lambda x: F.btrim(x, F.lit(SPACE)))


def _with_key(rows: DataFrame, keys: DataFrame, total: int) -> DataFrame:
    """Inner join on ``key``, where ``keys`` says in ``n`` how many of the ``total`` rows each key has.

    Keys with many rows are few, so they are broadcast; each other key has few rows, so none makes a task long.
    """
    hot = F.broadcast(keys.where(F.col("n") > total // _HOT_KEYS))
    others = rows.join(hot.select("key"), "key", "left_anti")  # so that rows of hot keys are not shuffled by key at all
    return rows.join(hot, "key").unionByName(others.join(keys.where(F.col("n") <= total // _HOT_KEYS), "key"))


def shared_lines(docs: DataFrame, least_chars: int, least_docs: int, batches: int, path: str) -> DataFrame:
    """``line_doc, version, dropped``: the documents that lose lines, by id and hash of the text, and the places of these."""
    spark = docs.sparkSession
    long = F.filter(F.transform(line_keys(F.col("text")), lambda x, i: F.struct(i.alias("place"), x.alias("line"))), lambda x: F.length(x["line"]) >= least_chars)
    lines = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").alias("line_doc"), F.xxhash64("text").alias("version"), F.inline(long))
    lines = lines.select("line_doc", "version", "place", F.unhex(F.md5("line")).alias("key"))
    lines.write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    total = lines.count()

    often = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_docs)
    often.write.parquet(f"{path}/often")
    held = _with_key(lines, spark.read.parquet(f"{path}/often"), total)
    held = held.groupBy("key", "line_doc", "version").agg(F.collect_list("place").alias("places"))
    held.write.parquet(f"{path}/held")
    held = spark.read.parquet(f"{path}/held")
    shared = held.groupBy("key").agg(F.count_distinct("line_doc").alias("n")).where(F.col("n") >= least_docs)
    shared.write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    runs = LineRuns(spark, f"{path}/runs")
    edges = sorted(set(held.approxQuantile("line_doc", [i / batches for i in range(1, batches)], 0.01)), reverse=True) if batches > 1 else []
    above = None
    for edge in [*edges, None]:
        batch = held if edge is None else held.where(F.col("line_doc") > edge)
        batch = batch if above is None else batch.where(F.col("line_doc") <= above)
        first = batch.groupBy("key").agg(F.max("line_doc").alias("keeper")).join(shared, "key")
        runs.add(runs.unseen(first))
        above = edge
    lost = _with_key(held, runs.rows(), total).where(F.col("line_doc") < F.col("keeper"))
    return lost.groupBy("line_doc", "version").agg(F.flatten(F.collect_list("places")).alias("dropped"))


def drop_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 6, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``row``, all columns of a document as a struct, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are alike if they agree in all but case of A to Z and white space at their ends. A line of at least ``least_chars``
    characters that at least ``least_docs`` documents hold loses all its copies except those in the document with the largest
    id. Other lines stay as they are and in order. A null or empty text is one empty line. Documents with a null id keep all
    their lines and do not count; rows that repeat an id count as one document. An empty table gives no rows.
    """
    path = run_folder(docs.sparkSession, "line_dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shared_lines(texts, least_chars, least_docs, batches, path).write.parquet(f"{path}/dropped")
    dropped = docs.sparkSession.read.parquet(f"{path}/dropped")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("line_doc"), F.xxhash64(text_col).alias("version"))
    rows = rows.join(dropped, ["line_doc", "version"], "left").select("row", "dropped", F.coalesce(F.col("row").getField(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return rows.select("row", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("long").alias("n_dropped"),
                       kept.alias("kept_text"))
