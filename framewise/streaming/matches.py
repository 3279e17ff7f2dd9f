"""Streaming jobs over the match feed: the current-match table and title alerts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.rules import is_pro, is_title_stage
from framewise.functions.text import clean, concat_text, fold
from framewise.plans.base import UNATTRIBUTED_MATCH, player_register_names
from framewise.sources.schemas import MATCH_FIELDS
from framewise.streaming.changelog import latest_view, run_available, write_changes

_NON_TIME = [c for c in MATCH_FIELDS if c != "loaded_at"]


def latest_match_state(stream: DataFrame) -> DataFrame:
    """Stateful aggregate: per match_id, the greatest row by (loaded_at, other columns).

    The state store holds one row per match; a late row with a smaller
    ``loaded_at`` cannot displace it, and an exact repeat leaves it unchanged.
    """
    latest = F.max(F.struct("loaded_at", *_NON_TIME)).alias("_latest")
    return (stream.where(F.col("match_id") != UNATTRIBUTED_MATCH)
            .groupBy("match_id").agg(latest)
            .select(*[F.col(f"_latest.{c}").alias(c) for c in MATCH_FIELDS]))


def matches_stream_upsert(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Keep the current version of every match as the feed streams in; returns the table.

    Each micro-batch emits the matches it touched (update mode) and appends
    them to a change log; the table is the latest logged row per match_id.
    Progress and state are kept under ``out_dir``, so a rerun resumes.
    """
    log = posixpath.join(out_dir, "changes")
    run_available(latest_match_state(stream), posixpath.join(out_dir, "checkpoint"),
                  lambda df, batch_id: write_changes(df, log, batch_id, ["match_id"]))
    return current_table(spark, log)


def current_table(spark: SparkSession, log: str) -> DataFrame:
    view = latest_view(spark, log, ["match_id"], [F.col("loaded_at").desc()])
    return view.select(*MATCH_FIELDS)


def _champion_columns() -> list:
    s1, s2 = F.col("score1"), F.col("score2")
    swapped = s1 < s2
    return [
        F.when(swapped, F.col("_p2")).otherwise(F.col("_p1")).alias("champion"),
        F.when(swapped, F.col("_p1")).otherwise(F.col("_p2")).alias("runner_up"),
        concat_text(F.when(swapped, s2).otherwise(s1), "-", F.when(swapped, s1).otherwise(s2)).alias("final_score"),
    ]


def title_alerts_stream(spark: SparkSession, stream: DataFrame, tournaments: DataFrame, players: DataFrame,
                        out_dir: str) -> DataFrame:
    """Publish each professional final's champion once, and again when a newer row corrects it.

    State per match_id (streaming dedup of exact repeats, then an aggregate)
    holds the latest row and the number of distinct rows received.  Each
    micro-batch resolves the touched matches against the static tournament
    and player tables, logs their state, and publishes to ``alerts`` finals
    whose result is new or has changed; a match that is no longer a final is
    published once more as ``withdrawn``.
    Returns the final state: one row per final from its latest row.
    """
    state = (stream.where(F.col("match_id") != UNATTRIBUTED_MATCH).dropDuplicates(MATCH_FIELDS)
             .groupBy("match_id")
             .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                  F.max(F.struct("loaded_at", *_NON_TIME)).alias("_latest"))
             .select("match_id", "versions", *[F.col(f"_latest.{c}").alias(c) for c in MATCH_FIELDS if c != "match_id"]))
    pro = tournaments.select(F.col("id").alias("tournament_id"), F.col("name").alias("tournament_name"), "year",
                             is_pro("status").alias("_pro"))
    names = player_register_names(players)
    n1 = names.select(F.col("name_key").alias("_k1"), F.col("full_name").alias("_n1"))
    n2 = names.select(F.col("name_key").alias("_k2"), F.col("full_name").alias("_n2"))
    state_log = posixpath.join(out_dir, "finals")
    alerts_log = posixpath.join(out_dir, "alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.join(pro, "tournament_id", "left")
                .withColumn("_k1", fold("player1_name")).withColumn("_k2", fold("player2_name"))
                .join(n1, "_k1", "left").join(n2, "_k2", "left")
                .withColumn("_p1", F.coalesce("_n1", clean("player1_name")))
                .withColumn("_p2", F.coalesce("_n2", clean("player2_name")))
                .select("match_id", "tournament_name", "year", *_champion_columns(), "versions", "loaded_at",
                        (F.coalesce(F.col("_pro"), F.lit(False)) & F.coalesce(is_title_stage(clean("stage")), F.lit(False)))
                        .alias("is_final")))
        write_changes(rows, state_log, batch_id, ["match_id"])
        published = latest_view(spark, alerts_log, ["match_id"], before=batch_id)
        news = F.col("is_final")
        if published is not None:
            shown = ["tournament_name", "year", "champion", "runner_up", "final_score"]
            last = published.select("match_id", F.struct("withdrawn", *shown).alias("_last"))
            rows = rows.join(last, "match_id", "left")
            same = F.struct(*shown).eqNullSafe(F.struct(*[F.col(f"_last.{c}") for c in shown]))
            standing = F.col("_last").isNotNull() & ~F.coalesce(F.col("_last.withdrawn"), F.lit(False))
            news = F.when(F.col("is_final"), ~(standing & same)).otherwise(standing)
        alerts = rows.where(news).withColumn("withdrawn", ~F.col("is_final")).drop("is_final", "_last")
        write_changes(alerts, alerts_log, batch_id, ["match_id"])

    run_available(state, posixpath.join(out_dir, "checkpoint"), sink)
    view = latest_view(spark, state_log, ["match_id"])
    return view.where("is_final").select("match_id", "tournament_name", "year", "champion", "runner_up",
                                         "final_score", "versions")
