"""Batch and streaming readers for the raw tables.

A data directory holds one Parquet table per name (``<dir>/<name>.parquet``);
CSV with a header row is accepted too, and so are the tables of a catalog
database (``fmt="table"``, with the database's name for the directory).  Columns are selected and cast by
name against the declared schema, so extra columns are ignored and column
order does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    if fmt == "table":
        return _conform(spark.table(f"`{data_dir}`.`{name}`"), name)
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        raw = spark.read.schema(schema).option("header", True).csv(path)
    else:
        raw = spark.read.schema(schema).format(fmt).load(path)
    return _conform(raw, name)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        path = data_dir
    return _conform(reader.load(path), name)
