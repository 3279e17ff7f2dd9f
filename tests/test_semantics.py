"""Reports on a small hand-made tournament history whose results can be checked by eye.

All names, events and scores below are made up for the tests.  The feed
includes the kinds of dirt the loaders must absorb: a resent match with a
corrected score, an exact repeated row, padded and upper-case names, a
player unknown to the register, and break text in several spellings.
"""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from framewise import jobs
from framewise.functions.text import parse_breaks
from framewise.operators.windows import moving_average
from framewise.sources.schemas import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


PLAYERS = [("Ann", "England"), ("Bob", "Wales"), ("Cy", "China"), ("Di", None), ("Ed", "Malta"),
           ("Ann", "England"), ("bob ", None)]
TOURNAMENTS = [
    (1, "World Championship", 2019, "Professional", "Ranking", "England", "Sheffield"),
    (2, "Masters", 2019, "Professional", "Invitational", "England", "London"),
    (3, "Masters", 2020, "Professional", "Invitational", "England", "London"),
    (4, "Club Cup", 2020, "Amateur", "Non-ranking", "Malta", "Valletta"),
    (5, "Berlin Open", 2020, "Professional", None, "Germany", "Berlin"),
]
MATCHES = [
    (1, 1, "Final", "Ann", "Bob", 2, 1, None, _at(1)),
    (2, 1, "Semi-final", " ann", "Cy", 6, 0, None, _at(2)),
    (3, 2, "Final", "Ann", "Cy", 6, 5, None, _at(3)),
    (4, 3, "Final", "Bob", "Ann", 6, 2, None, _at(4)),
    (5, 3, "final", "Cy", "Di", 4, 1, None, _at(5)),
    (6, 4, "Final", "Ed", "Ann", 4, 0, None, _at(6)),
    (7, 5, "Group", "Ann", "Bob", 4, 4, None, _at(7)),
    (8, 5, "Final", "Bob", "Di", 6, 1, None, _at(8)),
    (8, 5, "Final", "Bob", "Di", 6, 0, None, _at(30)),
    (8, 5, "Final", "Bob", "Di", 6, 0, None, _at(30)),
    (9, 1, "Last 32", "Zed", "Bob", 6, 3, None, _at(9)),
    (0, 0, None, None, None, None, None, None, _at(0)),
]
SCORES = [
    (1, 1, 1, 100, "100", _at(1)), (1, 1, 2, 0, None, _at(1)),
    (1, 2, 1, 10, None, _at(1)), (1, 2, 2, 99, " 99 ", _at(1)),
    (1, 3, 1, 147, "147.0", _at(1)), (1, 3, 2, 0, "", _at(1)),
    (1, 3, 1, 147, "147.0", _at(1)),
    (2, 1, 1, 120, "120", _at(2)),
    (3, 1, 2, 55, "55", _at(3)),
    (3, 2, None, 60, "60", _at(3)),
    (6, 1, 1, 130, "130", _at(6)),
    (9, 1, 1, 120, "120", _at(9)),
    (4, 1, 1, 140, "70,70", _at(4)),
    (4, 2, 1, 20, "n/a", _at(4)),
    (0, 7, 1, 77, "77", _at(0)),
]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("history"))
    for name, rows in (("players", PLAYERS), ("tournaments", TOURNAMENTS), ("matches", MATCHES), ("scores", SCORES)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(posixpath.join(folder, f"{name}.parquet"))
    return folder


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_match_results_resolve_names_and_versions(spark, history):
    mr = jobs.match_results(spark, history)
    assert _rows(mr, "match_id") == [(m,) for m in range(1, 9)]
    row = mr.where("match_id = 8").first()
    assert (row["winner"], row["winner_score"], row["loser_score"]) == ("Bob", 6, 0)
    assert mr.where("match_id = 2").first()["winner"] == "Ann"
    assert mr.where("match_id = 1").first()["loser_country"] == "Wales"


def test_titles_count_only_exact_final(spark, history):
    got = _rows(jobs.title_holders(spark, history), "player", "tournament_wins", "most_recent_win")
    assert got == [("Ann", 2, "2019 Masters"), ("Bob", 2, "2020 Berlin Open")]


def test_win_rates_mix_pro_wins_with_all_losses(spark, history):
    from framewise.plans import base, matches
    mr = jobs.match_results(spark, history)
    got = _rows(matches.match_win_rates(mr, min_matches=1), "player", "wins", "draws", "losses", "match_win_percentage")
    assert got == [("Ann", 3, 1, 2, 50.0), ("Bob", 2, 1, 1, 50.0), ("Cy", 1, 0, 2, 33.333)]
    played = dict(_rows(matches.matches_played(mr), "player", "matches_played"))
    assert played == {"Ann": 6, "Bob": 4, "Cy": 3}
    assert base.participant_rows(mr).count() == 16


def test_majors_rollup_and_pivot_disagree_on_lower_case_final(spark, history):
    rollup = _rows(jobs.major_titles_rollup(spark, history), "player", "tournament_name", "number_of_titles")
    assert rollup == [("All Players", "Total", 3), ("Ann", "Masters", 1), ("Ann", "Total", 2),
                      ("Ann", "World Championship", 1), ("Bob", "Masters", 1), ("Bob", "Total", 1)]
    pivot = _rows(jobs.major_titles_pivot(spark, history), "player", "world_championship", "masters",
                  "uk_championship", "total")
    assert pivot == [("Ann", 1, 1, 0, 2), ("Bob", 0, 1, 0, 1), ("Cy", 0, 1, 0, 1)]


def test_breaks_parse_text_and_resolve_sides(spark, history):
    br = jobs.player_breaks(spark, history)
    got = _rows(br, "match_id", "player", "break_")
    assert got == [(1, "Ann", 100), (1, "Ann", 147), (1, "Bob", 99), (2, "Ann", 120), (3, "Cy", 55),
                   (3, "Cy", 60), (4, "Bob", 70), (4, "Bob", 70), (9, "Zed", 120)]
    assert dict(_rows(jobs.century_leaderboard(spark, history), "player", "century_breaks")) == {"Ann": 3, "Zed": 1}
    assert dict(_rows(jobs.maximum_leaderboard(spark, history), "player", "maximum_breaks")) == {"Ann": 1}


def test_top_breaks_break_ties_by_player(spark, history):
    got = _rows(jobs.top_breaks_per_edition(spark, history), "tournament_name", "year", "rank_", "player", "break_")
    assert got == [("Masters", 2019, 1, "Cy", 60), ("Masters", 2019, 2, "Cy", 55),
                   ("Masters", 2020, 1, "Bob", 70), ("Masters", 2020, 2, "Bob", 70),
                   ("World Championship", 2019, 1, "Ann", 147), ("World Championship", 2019, 2, "Ann", 120),
                   ("World Championship", 2019, 3, "Zed", 120)]


def test_final_progression_counts_frames_won_so_far(spark, history):
    got = _rows(jobs.final_progressions(spark, history), "year", "winner", "loser", "frames_played", "frames_won")
    assert got == [(2019, "Ann", "Bob", 1, 1), (2019, "Ann", "Bob", 2, 1), (2019, "Ann", "Bob", 3, 2)]


def test_head_to_head_extremes_single_opponent_is_best(spark, history):
    from framewise.plans import matches
    got = _rows(matches.head_to_head_extremes(jobs.match_results(spark, history), min_meetings=1),
                "player", "opponent_type", "opponent_name", "wins", "matches_played")
    assert ("Ann", "Best", "Cy", 2, 2) in got and ("Ann", "Worst", "Bob", 0, 2) in got
    assert ("Bob", "Best", "Di", 1, 1) in got and ("Bob", "Worst", "Ann", 1, 2) in got


def test_country_participation_groups_home_nations(spark, history):
    got = _rows(jobs.country_participation(spark, history).fillna("-"), "tournament_name", "year", "country",
                "country_player_count")
    uk = [r for r in got if r[2] == "United Kingdom"]
    assert sorted(r[0] for r in uk) == ["Masters", "Masters", "World Championship"]
    assert all(r[3] == 2 for r in uk)
    assert ("-", None, "China", 1) in got and ("-", None, "-", 1) in got


def test_moving_average_spans_six_rows(spark):
    df = spark.createDataFrame([(2000 + i, i) for i in range(1, 8)], "year int, n int")
    last = df.select("year", F.round(moving_average("n", ["year"], 5), 3).alias("a")).orderBy("year").collect()[-1]
    assert last["a"] == 4.5


def test_break_text_spellings(spark):
    # Made-up cells covering each spelling the feed uses.
    cells = ["104", "104.0", " 77 ", "55,60", "", "n/a", None, "12a", "1.5"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(parse_breaks("t")).collect()]
    assert got == [[104], [104], [77], [55, 60], [], [], [], [], []]


def test_loaders_write_and_quarantine(spark, history):
    players = jobs.load_players(spark, history)
    assert _rows(players, "name_key", "full_name", "country", "variants") == [
        ("ann", "Ann", "England", 1), ("bob", "Bob", "Wales", 2), ("cy", "Cy", "China", 1),
        ("di", "Di", None, 1), ("ed", "Ed", "Malta", 1)]
    latest = jobs.load_matches_latest(spark, history)
    assert _rows(latest.where("match_id = 8"), "score2", "versions", "valid") == [(0, 2, True)]
    scores = jobs.load_scores_clean(spark, history)
    assert scores.where("match_id = 0").count() == 0
    assert _rows(scores.where("match_id = 4"), "frame", "breaks", "top_break") == [(1, [70, 70], 70), (2, [], None)]


def test_quality_counts(spark, history):
    got = {(r[0], r[1]): r[2] for r in jobs.data_quality_report(spark, history).collect()}
    assert got[("players", "exact_repeat")] == 1
    assert got[("players", "name_variant")] == 1
    assert got[("matches", "exact_repeat")] == 1
    assert got[("matches", "resent")] == 1
    assert got[("matches", "unknown_player")] == 1
    assert got[("scores", "exact_repeat")] == 1
    assert got[("scores", "bad_side")] == 1
    assert got[("scores", "bad_break")] == 5
    assert got[("scores", "unattributed")] == 1
    assert len(got) == 14


def test_sql_over_registered_views_equals_dataframe_reports(spark, history):
    from framewise.sources.catalog import drop_views, register_views
    names = register_views(spark, history, prefix="hist_")
    try:
        by_sql = spark.sql("SELECT player, count(*) AS century_breaks FROM hist_player_breaks "
                           "WHERE break_ >= 100 GROUP BY player")
        assert _rows(by_sql, "player", "century_breaks") == _rows(
            jobs.century_leaderboard(spark, history), "player", "century_breaks")
        chained = spark.sql("WITH pro AS (SELECT * FROM hist_match_results WHERE lower(status) = 'professional'), "
                            "finals AS (SELECT winner FROM pro WHERE stage = 'Final') "
                            "SELECT winner AS player, count(*) AS tournament_wins FROM finals GROUP BY winner")
        assert _rows(chained, "player", "tournament_wins") == _rows(
            jobs.title_holders(spark, history), "player", "tournament_wins")
        holders = spark.sql("SELECT * FROM hist_title_holders")
        assert _rows(holders, "player", "tournament_wins") == _rows(
            jobs.title_holders(spark, history), "player", "tournament_wins")
    finally:
        drop_views(spark, names)
    assert not spark.catalog.tableExists("hist_match_results")


def test_title_gaps_within_one_season_are_zero(spark, history):
    got = _rows(jobs.title_gaps(spark, history), "player", "titles", "first_title_year", "last_title_year",
                "longest_gap_years")
    assert got == [("Ann", 2, 2019, 2019, 0), ("Bob", 2, 2020, 2020, 0)]


def test_delivery_buckets_are_utc_whatever_the_session_zone(spark):
    from framewise.functions.numeric import utc_day, utc_hour_start
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2020-01-01 23:45:10 UTC is already 2 January, 05:15 in a +05:30 zone.
        df = spark.sql("SELECT TIMESTAMP'2020-01-01 23:45:10 UTC' AS t")
        row = df.select(utc_day("t").alias("d"), F.unix_seconds(utc_hour_start("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2020, 1, 1)
    assert row["h"] == int(dt.datetime(2020, 1, 1, 23, tzinfo=dt.timezone.utc).timestamp())
