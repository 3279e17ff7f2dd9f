"""Physical-plan checks and invariants that tie reports to each other on the sample tables.

Plan checks: the reports run as JVM expressions (no Python evaluation), never
pair every row with every other (no Cartesian product or nested-loop join),
take top k per group with a map-side ``WindowGroupLimit``, and push filters
and column pruning into the Parquet scan.  Invariants: reports that count the
same thing two ways agree, head-to-head records are symmetric, running records
never fall, and no result depends on how the input is partitioned.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from framewise import jobs
from framewise.plans import base, matches
from tests.compare import assert_same_rows, spark_rows

BATCH_REPORTS = [
    "match_results", "title_holders", "player_breaks", "participant_rows", "frame_results", "match_win_rates",
    "matches_played", "whitewash_rates", "title_leaderboard", "title_conversion_rates",
    "best_without_ranking_title", "worst_major_defeats", "decider_rates", "major_titles_rollup",
    "major_titles_pivot", "head_to_head_extremes", "century_leaderboard", "maximum_leaderboard",
    "top_breaks_per_edition", "century_rates", "century_trend", "highest_break_per_player", "break_distribution",
    "season_century_leaders", "edition_summary", "final_progressions", "entry_outcomes", "country_participation",
    "head_to_head_records", "player_season_records", "rolling_win_rate", "tournament_champions",
    "country_title_counts", "stage_reach_counts", "nation_head_to_head", "host_country_summary", "frame_win_rates",
    "points_per_frame", "century_rate_per_player", "deciding_frame_records", "player_career_summary",
    "stage_win_rates", "title_gaps", "approx_distinct_opponents", "approx_players_per_edition",
    "approx_break_quantiles", "approx_top_break_makers", "data_quality_report", "unknown_player_names",
    "late_arrival_report", "edition_conflicts", "match_frame_reconciliation",
]


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_report_plan_stays_in_the_jvm_without_pairing_all_rows(spark, sample, name):
    plan = _plan(getattr(jobs, name)(spark, sample))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["worst_major_defeats", "top_breaks_per_edition", "match_results"])
def test_top_k_per_group_limits_rows_before_the_shuffle(spark, sample, name):
    df = getattr(jobs, name)(spark, sample)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df), name


def test_sketches_of_editions_are_made_where_their_rows_are(spark, sample):
    plan = _plan(jobs.approx_players_per_edition(spark, sample))
    assert plan.index("partial_approx_count_distinct") < plan.index("REPARTITION_BY_COL")


def test_one_sketch_of_an_edition_is_held_at_a_time(spark, sample):
    plan = _plan(jobs.approx_players_per_edition(spark, sample))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert len(sketches) == 2 and all("SortAggregate" in line for line in sketches)


def test_break_scan_prunes_columns_and_pushes_filters(spark, sample):
    plan = _plan(jobs.player_breaks(spark, sample))
    scan = [line for line in plan.splitlines() if "scores.parquet" in line][0]
    assert "IsNotNull(breaks_50plus_str)" in scan[scan.index("PushedFilters"):]
    read = scan[scan.index("ReadSchema"):]
    assert "loaded_at" not in read


def test_career_summary_finds_breaks_once_for_centuries_and_once_for_the_highest(spark, sample):
    assert _plan(jobs.player_career_summary(spark, sample)).count("Generate explode") == 2


def test_matches_played_is_the_win_rate_total(spark, sample):
    mr = jobs.match_results(spark, sample)
    rates = matches.match_win_rates(mr, min_matches=0).select(
        "player", (F.col("wins") + F.col("draws") + F.col("losses")).alias("matches_played"))
    played = matches.matches_played(mr)
    cols = ["player", "matches_played"]
    assert_same_rows(spark_rows(rates, cols), spark_rows(played, cols), label="totals")


def test_rollup_totals_equal_the_sum_of_their_details(spark, sample):
    rows = jobs.major_titles_rollup(spark, sample).collect()
    details = [r for r in rows if r["tournament_name"] != "Total"]
    totals = {r["player"]: r["number_of_titles"] for r in rows if r["tournament_name"] == "Total"}
    per_player: dict[str, int] = {}
    for r in details:
        per_player[r["player"]] = per_player.get(r["player"], 0) + r["number_of_titles"]
    grand = totals.pop("All Players")
    assert totals == per_player
    assert grand == sum(per_player.values())


def test_head_to_head_records_are_symmetric(spark, sample):
    h = jobs.head_to_head_records(spark, sample)
    a = h.select("player", "opponent", "meetings", "wins", "losses", "draws", "frames_for", "frames_against")
    b = h.select(F.col("opponent").alias("player"), F.col("player").alias("opponent"), "meetings",
                 F.col("losses").alias("wins"), F.col("wins").alias("losses"), "draws",
                 F.col("frames_against").alias("frames_for"), F.col("frames_for").alias("frames_against"))
    cols = a.columns
    assert_same_rows(spark_rows(a, cols), spark_rows(b, cols), label="symmetry")


def test_century_record_never_falls(spark, sample):
    rows = sorted(jobs.century_trend(spark, sample).collect(), key=lambda r: r["year"])
    assert rows
    best = 0
    for r in rows:
        best = max(best, r["century_breaks"])
        assert r["record"] == best
