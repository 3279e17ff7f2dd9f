"""The nine-match hand fixture: every report against results worked out by hand from the report definitions.

All names, events and scores are made up for the tests.  Sample-size
minimums are set to 1 where a report has one; other parameters keep their
defaults.  A second group of tests builds tiny inputs for single rules:
rounding, century and maximum thresholds, side resolution and reversed
scores.
"""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest

from framewise import jobs
from framewise.plans import matches, players
from framewise.sources.schemas import SCHEMAS

T0 = dt.datetime(2020, 1, 1)

PLAYERS = [("Ann", "England"), ("Bob", "Wales"), ("Cy", "China"), ("Di", None), ("Ed", "Malta")]
TOURNAMENTS = [
    (1, "World Championship", 2019, "Professional", "Ranking", "England", "Sheffield"),
    (2, "Masters", 2019, "Professional", "Invitational", "England", "London"),
    (3, "Masters", 2020, "Professional", "Invitational", "England", "London"),
    (4, "Club Cup", 2020, "Amateur", "Non-ranking", "Malta", "Valletta"),
    (5, "Berlin Open", 2020, "Professional", None, "Germany", "Berlin"),
]
MATCHES = [m + (None, T0) for m in [
    (1, 1, "Final", "Ann", "Bob", 2, 1), (2, 1, "Semi-final", "Ann", "Cy", 6, 0), (3, 2, "Final", "Ann", "Cy", 6, 5),
    (4, 3, "Final", "Bob", "Ann", 6, 2), (5, 3, "final", "Cy", "Di", 4, 1), (6, 4, "Final", "Ed", "Ann", 4, 0),
    (7, 5, "Group", "Ann", "Bob", 4, 4), (8, 5, "Final", "Bob", "Di", 6, 0), (9, 1, "Last 32", "Zed", "Bob", 6, 3),
]]
SCORES = [s + (T0,) for s in [
    (1, 1, 1, 100, "100"), (1, 1, 2, 0, None), (1, 2, 1, 10, None), (1, 2, 2, 99, "99"), (1, 3, 1, 147, "147"),
    (1, 3, 2, 0, None), (2, 1, 1, 120, "120"), (3, 1, 2, 55, "55"), (6, 1, 1, 130, "130"), (9, 1, 1, 120, "120"),
]]


def _write(spark, folder, players, tournaments, matches_, scores):
    for name, rows in (("players", players), ("tournaments", tournaments), ("matches", matches_),
                       ("scores", scores)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(posixpath.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory) -> str:
    return _write(spark, str(tmp_path_factory.mktemp("hand")), PLAYERS, TOURNAMENTS, MATCHES, SCORES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_base_relations(spark, hand):
    assert jobs.match_results(spark, hand).count() == 8
    assert jobs.player_breaks(spark, hand).count() == 6


def test_whitewashes(spark, hand):
    got = _rows(matches.whitewash_rates(jobs.match_results(spark, hand), min_matches=1))
    assert got == sorted([("Ann", 1, 2, 50.0), ("Bob", 1, 2, 50.0)], key=repr)


def test_title_conversion_keeps_null_rates(spark, hand):
    got = _rows(matches.title_conversion_rates(jobs.match_results(spark, hand), min_entries=1))
    assert got == sorted([
        ("Ann", 1, 1, 100.0, 1, 2, 50.0, 2, 3, 66.667),
        ("Bob", None, 1, None, 1, 1, 100.0, 2, 2, 100.0),
        ("Cy", None, 1, None, None, 2, None, None, 3, None),
    ], key=repr)


def test_best_without_ranking_title_and_worst_defeats(spark, hand):
    assert _rows(jobs.best_without_ranking_title(spark, hand)) == [("Bob", 2)]
    assert _rows(jobs.worst_major_defeats(spark, hand)) == sorted([
        ("Ann", "Masters", 2020, "Final", "Bob", "2 - 6"),
        ("Bob", "World Championship", 2019, "Final", "Ann", "1 - 2"),
    ], key=repr)


def test_deciders_group_stages_ignoring_case(spark, hand):
    got = _rows(matches.decider_rates(jobs.match_results(spark, hand), min_matches=1))
    assert got == sorted([("World Championship", "final", 1, 1, 100.0), ("Masters", "final", 1, 3, 33.333),
                          ("World Championship", "semi-final", None, 1, None)], key=repr)


def test_head_to_head_extremes(spark, hand):
    got = _rows(matches.head_to_head_extremes(jobs.match_results(spark, hand), min_meetings=1))
    assert got == sorted([("Ann", "Best", "Cy", 2, 2, 100.0), ("Ann", "Worst", "Bob", 0, 2, 0.0),
                          ("Bob", "Best", "Di", 1, 1, 100.0), ("Bob", "Worst", "Ann", 1, 2, 50.0)], key=repr)


def test_century_rates_and_trend(spark, hand):
    assert _rows(jobs.century_rates(spark, hand)) == sorted([
        ("World Championship", 2019, 4, 18, 0.222), ("Masters", 2019, None, 11, None)], key=repr)
    assert _rows(jobs.century_trend(spark, hand)) == [(2019, 4, 4.0, 4)]


def test_entry_outcomes(spark, hand):
    rows = jobs.entry_outcomes(spark, hand).collect()
    assert len(rows) == 12
    won = sorted((r["player"], r["tournament_name"], r["year"]) for r in rows if r["outcome"] == "Won")
    assert won == [("Ann", "Masters", 2019), ("Ann", "World Championship", 2019), ("Bob", "Berlin Open", 2020),
                   ("Bob", "Masters", 2020)]


def test_country_participation(spark, hand):
    assert _rows(jobs.country_participation(spark, hand)) == sorted([
        (None, None, None, None, 1), (None, None, "China", None, 1),
        ("Masters", 2020, "United Kingdom", "London", 2), ("Masters", 2019, "United Kingdom", "London", 2),
        ("World Championship", 2019, "United Kingdom", "Sheffield", 2)], key=repr)


def test_century_rate_rounds_half_up(spark, tmp_path):
    # 201 centuries in 400 frames: 0.5025 rounds to 0.503.
    tours = [(1, "Open", 2000, "Professional", "Ranking", "Malta", "Valletta")]
    ms = [(i, 1, "Group", "Ann", "Bob", 2, 2, None, T0) for i in range(1, 101)]
    sc = [(1 + i // 3, 1 + i % 3, 1, 120, "120", T0) for i in range(201)]
    folder = _write(spark, str(tmp_path), PLAYERS, tours, ms, sc)
    assert _rows(jobs.century_rates(spark, folder)) == [("Open", 2000, 201, 400, 0.503)]


def test_head_to_head_counts_a_win_without_a_loser_score(spark, scratch):
    rows = [(1, 2, "Final", "Ann", "Bob", 6, None, None, T0), (2, 2, "Group", "Ann", "Bob", 4, 4, None, T0)]
    _write(spark, scratch, PLAYERS, TOURNAMENTS, rows, SCORES)
    got = matches.head_to_head_extremes(jobs.match_results(spark, scratch), min_meetings=1).collect()
    assert [(r["player"], r["opponent_name"], r["wins"], r["matches_played"]) for r in got][0] == ("Ann", "Bob", 1, 2)


def test_title_alerts_are_repeated_only_for_news_and_survive_restarts(spark, scratch):
    day = lambda n: T0 + dt.timedelta(days=n)
    feed, folder = posixpath.join(scratch, "matches.parquet"), posixpath.join(scratch, "job")
    _write(spark, scratch, PLAYERS, TOURNAMENTS, [(1, 2, "Final", "Ann", "Bob", 6, 5, None, day(0))], SCORES)
    later = [(1, 2, "Final", "Ann", "Bob", 6, 5, None, day(1)), (1, 2, "Final", "Bob", "Ann", 6, 5, None, day(2)),
             (1, 2, "Semi-final", "Bob", "Ann", 6, 5, None, day(3))]
    jobs.title_alerts_stream(spark, scratch, folder)
    for row in later:
        spark.createDataFrame([row], SCHEMAS["matches"]).coalesce(1).write.mode("append").parquet(feed)
        finals = jobs.title_alerts_stream(spark, scratch, folder)
    assert finals.count() == 0
    alerts = spark.read.option("recursiveFileLookup", True).parquet(posixpath.join(folder, "alerts")).orderBy("loaded_at").collect()
    assert [(r["champion"], r["withdrawn"]) for r in alerts] == [("Ann", False), ("Bob", False), ("Bob", True)]


PRO = "Professional"
EXPECTED = {
    "player_season_records": [
        ("Ann", 2019, 3, 3, 0, 0, 14, 6, 100.0), ("Bob", 2019, 1, 0, 1, 0, 1, 2, 0.0), ("Cy", 2019, 2, 0, 2, 0, 5, 12, 0.0),
        ("Ann", 2020, 2, 0, 1, 1, 6, 10, 0.0), ("Bob", 2020, 3, 2, 0, 1, 16, 6, 66.667), ("Cy", 2020, 1, 1, 0, 0, 4, 1, 100.0),
        ("Di", 2020, 2, 0, 2, 0, 1, 10, 0.0)],
    "rolling_win_rate": [
        ("Ann", 2019, 3, 3, 100.0, 100.0), ("Ann", 2020, 5, 3, 60.0, 100.0), ("Bob", 2019, 1, 0, 0.0, 0.0), ("Bob", 2020, 4, 2, 50.0, 50.0),
        ("Cy", 2019, 2, 0, 0.0, 0.0), ("Cy", 2020, 3, 1, 33.333, 33.333), ("Di", 2020, 2, 0, 0.0, 0.0)],
    "tournament_champions": [
        (1, "World Championship", 2019, PRO, "Ranking", "Ann", "Bob", "2-1", False), (3, "Masters", 2019, PRO, "Invitational", "Ann", "Cy", "6-5", False),
        (4, "Masters", 2020, PRO, "Invitational", "Bob", "Ann", "6-2", False), (5, "Masters", 2020, PRO, "Invitational", "Cy", "Di", "4-1", False),
        (6, "Club Cup", 2020, "Amateur", "Non-ranking", "Ed", "Ann", "4-0", False), (8, "Berlin Open", 2020, PRO, None, "Bob", "Di", "6-0", False)],
    "country_title_counts": [("England", 2019, 2, 1), ("Wales", 2020, 2, 1)],
    "stage_reach_counts": [("Ann", 3, 1, 0, 0, 0, 2), ("Bob", 3, 0, 0, 0, 0, 2), ("Cy", 2, 1, 0, 0, 0, 1), ("Di", 2, 0, 0, 0, 0, 0)],
    "nation_head_to_head": [("England", "Wales", 3, 1, 1, 1), ("Wales", "England", 3, 1, 1, 1), ("England", "China", 2, 2, 0, 0),
                            ("China", "England", 2, 0, 0, 2)],
    "host_country_summary": [("England", 2010, 2, 2, 1), ("England", 2020, 1, 1, 0), ("Germany", 2020, 1, 1, 0)],
    "frame_win_rates": [("Ann", 3, 2, 0, 66.667), ("Bob", 3, 1, 0, 33.333)],
    "points_per_frame": [("Ann", 3, 257, 99, 257 / 3, 33.0), ("Bob", 3, 99, 257, 33.0, 257 / 3)],
    "century_rate_per_player": [("Ann", 3, 3, 100.0)],
    "player_career_summary": [
        ("Ann", "England", 6, 3, 2019, 2020, 2, 3, 147), ("Bob", "Wales", 4, 2, 2019, 2020, 2, 0, 99), ("Cy", "China", 3, 1, 2019, 2020, 0, 0, 55),
        ("Di", None, 2, 0, 2020, 2020, 0, 0, None), ("Ed", "Malta", 1, 1, 2020, 2020, 0, 0, None)],
    "highest_break_per_player": [("Ann", 147, 1, 2019, 3), ("Bob", 99, 1, 2019, 1), ("Cy", 55, 1, 2019, 1), ("Zed", 120, 1, 2019, 1)],
    "break_distribution": [(2010, 50, 1, 1 / 6), (2010, 90, 1, 1 / 6), (2010, 100, 1, 1 / 6), (2010, 120, 2, 2 / 6), (2010, 140, 1, 1 / 6)],
    "season_century_leaders": [(2019, 1, "Ann", 3), (2019, 2, "Zed", 1)],
    "edition_summary": [
        ("World Championship", 2019, 3, 18, 5, 4, 147, "Ann"), ("Masters", 2019, 1, 11, 1, 0, 55, "Ann"), ("Masters", 2020, 2, 13, 0, 0, None, "Bob"),
        ("Club Cup", 2020, 1, 4, 0, 0, None, None), ("Berlin Open", 2020, 2, 14, 0, 0, None, "Bob")],
    "match_frame_reconciliation": [
        (2, 6, 0, 1, 0, 0, "missing_frames"), (3, 6, 5, 1, 0, 0, "missing_frames"), (4, 6, 2, 0, 0, 0, "missing_frames"),
        (5, 4, 1, 0, 0, 0, "missing_frames"), (6, 4, 0, 1, 0, 0, "missing_frames"), (7, 4, 4, 0, 0, 0, "missing_frames"),
        (8, 6, 0, 0, 0, 0, "missing_frames"), (9, 6, 3, 1, 0, 0, "missing_frames")],
    "unknown_player_names": [("zed", 1, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_worked_out_by_hand(spark, hand, name):
    assert _rows(getattr(jobs, name)(spark, hand)) == sorted(EXPECTED[name], key=repr)


def test_records_by_stage_and_in_deciders(spark, hand):
    pr = jobs.participant_rows(spark, hand)
    assert _rows(players.deciding_frame_records(pr, min_deciders=1)) == [("Ann", 2, 2, 100.0), ("Bob", 1, 0, 0.0), ("Cy", 1, 0, 0.0)]
    assert _rows(players.stage_win_rates(pr, min_matches=1)) == sorted([
        ("Ann", "final", 3, 2, 1, 0, 66.667), ("Ann", "semi-final", 1, 1, 0, 0, 100.0), ("Ann", "group", 1, 0, 0, 1, 0.0),
        ("Bob", "final", 3, 2, 1, 0, 66.667), ("Bob", "group", 1, 0, 0, 1, 0.0), ("Cy", "final", 2, 1, 1, 0, 50.0),
        ("Cy", "semi-final", 1, 0, 1, 0, 0.0), ("Di", "final", 2, 0, 2, 0, 0.0)], key=repr)


def test_reports_come_in_their_order(spark, hand):
    assert [tuple(r) for r in jobs.matches_played(spark, hand).collect()] == [("Ann", 6), ("Bob", 4), ("Cy", 3)]
    assert [tuple(r) for r in jobs.title_leaderboard(spark, hand).collect()] == [("Ann", 2, "2019 Masters"), ("Bob", 2, "2020 Berlin Open")]
    assert [tuple(r) for r in jobs.century_leaderboard(spark, hand).collect()] == [("Ann", 3), ("Zed", 1)]
    rates = jobs.match_win_rates(spark, hand, min_matches=1).collect()
    assert [(r["player"], r["match_win_percentage"]) for r in rates] == [("Ann", 50.0), ("Bob", 50.0), ("Cy", 33.333)]
    assert [(r["player"], r["tournament_name"]) for r in jobs.major_titles_rollup(spark, hand).collect()] == [
        ("Ann", "Masters"), ("Ann", "World Championship"), ("Ann", "Total"), ("Bob", "Masters"), ("Bob", "Total"), ("All Players", "Total")]
