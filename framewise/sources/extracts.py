"""Text extracts for charting tools, each checked by reading it back."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null is written as nothing and empty text as "".  On reading, quoted nothing gets a mark, since it would become null.
_EMPTY = "\u0000empty\u0000"
_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_text_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header; line breaks and quotes in texts are kept."""
    df.write.options(**_TEXT, nullValue="", emptyValue='""').csv(path)


def read_text_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an extract with its declared types: the same rows as were written."""
    raw = spark.read.schema(schema).options(**_TEXT, nullValue="", emptyValue=_EMPTY, multiLine=True).csv(path)
    return raw.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                        if f.dataType.simpleString() == "string" else F.col(f.name) for f in schema.fields])


def export_extracts(spark: SparkSession, extracts: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each extract as text and report what it holds: ``extract, rows, null_values, columns``.

    A run writes to new folders and then adds a line for each extract to the list of finished ones,
    ``<folder>/finished``.  The newest line tells where an extract lies, so a reader never meets half an extract.
    """
    report = None
    for name, df in extracts.items():
        path = posixpath.join(folder, name, uuid.uuid4().hex)
        write_text_extract(df, path)
        stored = read_text_extract(spark, path, df.schema)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        line = stored.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("bigint").alias("null_values")).select(
            F.lit(name).alias("extract"), "rows", "null_values", F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
            F.lit(path).alias("path"), F.current_timestamp().alias("finished_at"))
        report = line if report is None else report.unionByName(line)
    finished = posixpath.join(folder, "finished")
    report.coalesce(1).write.mode("append").parquet(finished)
    return finished_extracts(spark, folder).drop("path")


def finished_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished version of each extract in ``folder``: ``extract, rows, null_values, columns, path``."""
    lines = spark.read.parquet(posixpath.join(folder, "finished"))
    newest = F.max_by(F.struct("rows", "null_values", "columns", "path"), F.struct("finished_at", "path")).alias("line")
    return lines.groupBy("extract").agg(newest).select("extract", "line.*")
