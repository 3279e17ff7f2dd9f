"""Labelled documents for classifiers, with a fixed quarter held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id as text is 2 modulo 4. Null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int, most_chars: int = 200_000_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text, label`` of labelled documents that are not held out, whole texts of any length.

    At most ``per_class`` ids with each label are drawn, in the order of a hash of the id, and their texts are taken in that order until
    they have ``most_chars`` characters together, so the sample fits the driver however large the corpus is.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), F.col(target).alias("label"))
    drawn = [known.where(F.col("label") == v).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class) for v in (0, 1)]
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "labelled_id")
    order = Window.orderBy(F.xxhash64("labelled_id"), "labelled_id", "text")
    texts = texts.withColumns({"place": F.row_number().over(order), "so_far": F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    return texts.where(F.col("so_far") <= most_chars).orderBy("place").select("text", "label")
