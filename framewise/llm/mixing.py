"""Mix sources of documents to target shares by Pareto order sampling.

A source whose target exceeds its size gives every document whole times over. What is left of the target is a
fixed-size sample: documents are ranked by their random odds divided by their inclusion odds, and taken in that
order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.storage import run_folder

SPACE = " \t\n\u000b\f\r"
_RANK_BUCKETS = 4096
_SMALL_ROWS = 20_000  # a table of per-source figures up to this many rows is broadcast


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 0x09 to 0x0D; null has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, "[ \\x09-\\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``source, source_size, target``: shares of all words by weight, none above ``most_copies`` times its source.

    ``sizes`` has one row per source. Sources take the weights in turn, by code point, null last. What a capped
    source cannot take goes to the others by weight. A source is capped exactly if its size per unit of weight is
    below the final common level, so sorting by that ratio and running sums find the level in one pass.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    s = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    s = s.withColumn("cap", most_copies * F.col("source_size").cast("double")).withColumn("ratio", F.col("cap") / F.col("weight"))
    below = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    s = s.withColumn("total", F.sum("source_size").over(everything)).withColumn("all_weight", F.sum("weight").over(everything))
    level = (F.col("total") - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / (F.col("all_weight") - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
    s = s.withColumn("own_level", level)
    # The first source that its level does not fill sets the level of all after it.
    s = s.withColumn("level", F.min(F.when(F.col("own_level") <= F.col("ratio"), F.struct("ratio", "own_level"))).over(everything)["own_level"])
    return s.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _rank(chance: Column, doc_id: Column, size: Column, seed: int) -> Column:
    """A document's random odds over its inclusion odds, from a draw that its id, size and ``seed`` fix."""
    chance = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 11) + 0.5) / 2.0**53
    return (draw / (1 - draw)) / (chance / (1 - chance))


def _decide(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add what ``plan`` takes to rows with ``doc_id, source, size, preference``; the plan is broadcast only if it is short."""
    plan = F.broadcast(plan) if plan.count() <= _SMALL_ROWS else plan
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
    rows = rows.withColumn("rank", _rank(F.col("part") * F.col("preference") / F.col("mean_preference"), F.col("doc_id"), F.col("size"), seed))
    if "cut" not in plan.columns:
        return rows
    again = (F.col("size") > 0) & (F.col("rank") < F.col("cut"))
    return rows.withColumns({
        "copies": F.when(F.col("size") > 0, F.col("whole") + F.coalesce(again, F.lit(False)).cast("long")).otherwise(0).cast("int"),
        "extra": F.when((F.col("size") > 0) & (F.col("rank") == F.col("cut")), F.least("size", "cut_words")).otherwise(0).cast("long")})


def _measured(docs: DataFrame, preference: Column | None, id_col: str, text_col: str, source_col: str) -> list[Column]:
    size = word_count(F.col(text_col))
    return [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
            (preference if preference is not None else F.log2(size + 2)).cast("double").alias("preference")]


def plan_mix(sizes: DataFrame, path: str, weights: tuple[float, ...], most_copies: int, seed: int) -> DataFrame:
    """One row per source: its target, how often documents are taken whole, and the rank at which its sample ends."""
    spark = sizes.sparkSession
    stats = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    stats.write.parquet(f"{path}/sources")
    stats = spark.read.parquet(f"{path}/sources")
    targets = source_targets(stats.select("source", "source_size"), weights, most_copies)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(share + 1e-12)
    mean = F.when(F.col("preferred") > 0, F.col("preferred") / F.col("source_size")).otherwise(1.0)
    plan = targets.join(stats.select(F.col("source").alias("plan_source"), "preferred"), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "plan_source", "source_size", "target", mean.alias("mean_preference"), whole.alias("whole"), F.greatest(share - whole, F.lit(0.0)).alias("part"))
    plan.write.parquet(f"{path}/targets")
    plan = spark.read.parquet(f"{path}/targets")
    # Running words in rank order: sums per bucket of ranks first, then row by row in the one bucket where the target is met.
    ranked = _decide(sizes, plan, seed).where("size > 0").select("source", "size", "rank", F.floor(F.col("rank") / (1 + F.col("rank")) * _RANK_BUCKETS).alias("bucket"),
                                                                 F.round(F.col("part") * F.col("source_size")).cast("long").alias("wanted"))
    summed = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    summed = summed.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
    summed.where("before < wanted and before + words >= wanted").select(
        F.col("source").alias("edge_source"), F.col("bucket").alias("edge"), "before").write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    edges = F.broadcast(edges) if edges.count() <= _SMALL_ROWS else edges
    last = ranked.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bucket") == F.col("edge")))
    last = last.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"), F.first("wanted").alias("wanted"), F.first("before").alias("before"))
    running = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank")) - F.col("words")
    cuts = last.withColumn("left", F.col("wanted") - running).where("left > 0 and left <= words").select(
        F.col("source").alias("cut_source"), F.col("rank").alias("cut"), F.floor(F.col("left") / F.col("rows")).alias("cut_words"))
    plan.join(cuts, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source").write.parquet(f"{path}/plan")
    return spark.read.parquet(f"{path}/plan")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_copies: int = 3, seed: int = 11,
        preference: Column | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of each document: ``doc_id, source, size, source_size, target, copies, extra, taken``.

    The document is taken ``copies`` times whole and once more for its first ``extra`` words, which is 0 but
    for the document at which its source meets its target. ``taken`` counts words, never above ``most_copies`` times
    ``size``. ``preference``, a positive column over ``docs``, says how likely a document is to be in the sampled part of its
    source; without it the likelihood grows with the logarithm of the document's size, so that whole articles go before fragments. The choice depends on ids, sizes and ``seed``, so reruns agree;
    rows alike in id and size share their rank. Null sources form a source of their own; documents without words are never
    taken; an empty table gives no rows.
    """
    path = run_folder(docs.sparkSession, "mixing")
    docs.select(*_measured(docs, preference, id_col, text_col, source_col)).write.parquet(f"{path}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{path}/sizes")
    out = _decide(sizes, plan_mix(sizes, path, weights, most_copies, seed), seed)
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", "extra", (F.col("copies") * F.col("size") + F.col("extra")).alias("taken"))


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_copies: int = 3, seed: int = 11,
              id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with the same columns.

    Texts stay whole: the document at which a source meets its target is taken once more if ``mix`` takes half of it or more.
    """
    path = run_folder(docs.sparkSession, "mixing")
    docs.select(*_measured(docs, None, id_col, text_col, source_col)).write.parquet(f"{path}/sizes")
    plan = plan_mix(docs.sparkSession.read.parquet(f"{path}/sizes"), path, weights, most_copies, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_measured(docs, None, id_col, text_col, source_col))
    rows = rows.select(F.inline(F.array(F.struct(*rows.columns))))  # so that sizes are worked out once
    times = F.col("copies") + (F.col("extra") > 0).cast("int") * (2 * F.col("extra") >= F.col("size")).cast("int")
    rows = _decide(rows, plan, seed).select("row", times.alias("times")).where("times > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
