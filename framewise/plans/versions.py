"""The history of corrections to the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.numeric import utc_day
from framewise.functions.rules import is_pro
from framewise.operators.dedup import latest_per_key
from framewise.plans.base import UNATTRIBUTED_MATCH, participant_rows, with_event_and_players
from framewise.sources.schemas import MATCH_FIELDS


def match_version_history(matches: DataFrame) -> DataFrame:
    """Every version of each match with its period of validity and what changed, to audit past reports.

    A delivery that changes nothing starts no version.  Of several rows with one delivery time the smallest by its
    columns counts, so file order does not matter.
    """
    fields = [c for c in MATCH_FIELDS if c not in ("match_id", "loaded_at")]
    rows = matches.where(F.col("match_id") != UNATTRIBUTED_MATCH).groupBy("match_id", "loaded_at").agg(F.min(F.struct(*fields)).alias("now"))
    in_time = Window.partitionBy("match_id").orderBy("loaded_at")
    rows = rows.withColumns({"before": F.lag("now").over(in_time), "delivery": F.row_number().over(in_time)})
    names = F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields])
    changed = F.when(F.col("delivery") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(names))
    rows = rows.withColumn("changed", changed).where((F.col("delivery") == 1) | (F.size("changed") > 0))
    return rows.select("match_id", F.row_number().over(in_time).alias("version"), F.col("loaded_at").alias("valid_from"),
                       F.lead("loaded_at").over(in_time).alias("valid_to"), "changed", "now.*")


def season_record_history(matches: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Every player's season record as it stood after each UTC delivery day that changed it.

    Reproduces ``player_season_records`` of any past day: the latest row up to that day holds. A record whose last match a
    correction took away is all 0. Tournaments and players count as they are now.

    A match's state after a day counts from that day on and is taken back on the day of the next one, so each day's changes are
    added up rather than working out every past day again.
    """
    newest = [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last() for c in MATCH_FIELDS if c != "loaded_at"]
    rows = matches.where(F.col("match_id") != UNATTRIBUTED_MATCH).withColumn("load_day", utc_day("loaded_at"))
    states = latest_per_key(rows, ["match_id", "load_day"], newest)
    states = states.withColumn("next_day", F.lead("load_day").over(Window.partitionBy("match_id").orderBy("load_day")))
    sides = participant_rows(with_event_and_players(states, tournaments, players, keep=["load_day", "next_day"]), keep=["load_day", "next_day"])

    steps = F.array(F.struct(F.col("load_day").alias("load_day"), F.lit(1).alias("sign")), F.struct(F.col("next_day").alias("load_day"), F.lit(-1).alias("sign")))
    changes = sides.where(is_pro("status") & F.col("year").isNotNull()).select("*", F.explode(steps).alias("step")).where("step.load_day is not null")
    counted = {"matches": F.lit(1), **{name: F.when(F.col("result") == r, 1).otherwise(0) for name, r in (("wins", "W"), ("losses", "L"), ("draws", "D"))},
               "frames_won": F.coalesce("frames_for", F.lit(0)), "frames_lost": F.coalesce("frames_against", F.lit(0))}
    daily = changes.groupBy("player", "year", "step.load_day").agg(*[F.sum(F.col("step.sign") * v).alias(c) for c, v in counted.items()])
    changed = daily.where(" or ".join(f"{c} <> 0" for c in counted))
    so_far = Window.partitionBy("player", "year").orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changed.select("player", "year", "load_day", *[F.sum(c).over(so_far).alias(c) for c in counted])
