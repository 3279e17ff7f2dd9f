"""Close matches, form, forecasts, corrections and text extracts against results worked out by hand.

All names, events and scores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from framewise.plans import extracts, form, matches, players, scorelines, versions
from framewise.sources.extracts import export_extracts, finished_extracts, read_text_extract
from framewise.sources.schemas import MATCHES, SCORES, SESSIONS

T0 = dt.datetime(2020, 1, 1)
RESULTS = ("match_id long, tournament_name string, year int, status string, category string, stage string, winner string, "
           "winner_country string, winner_score int, loser string, loser_country string, loser_score int")


def _results(spark, rows):
    """Match results from (id, event, year, status, stage, winner, its score, loser, its score)."""
    return spark.createDataFrame([(i, e, y, s, None, g, w, None, a, l, None, b) for i, e, y, s, g, w, a, l, b in rows], RESULTS)


def _frames(spark, winners):
    """Score rows of matches given as {match_id: winner of each frame}; 0 is a tie, None a frame missing from the feed."""
    points = {1: (70, 20), 2: (10, 60), 0: (40, 40)}
    return spark.createDataFrame([(m, n + 1, side, points[w][side - 1], None, T0) for m, own in winners.items()
                                  for n, w in enumerate(own) if w is not None for side in (1, 2)], SCORES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_margins_of_majors(spark):
    mr = _results(spark, [
        (1, "masters ", 2001, "Amateur", "Final", "Ann", 6, "Bob", 5), (2, "Masters", 2002, "Professional", " FINAL", "Ann", 5, "Bob", 6),
        (3, "Masters", 2003, "Professional", "final", "Ann", 6, "Bob", 0), (4, "Masters", 2003, "Professional", None, "Ann", 2, "Bob", 2),
        (5, "Masters", 2003, "Professional", "final", "Ann", None, "Bob", 0), (6, "Club Cup", 2003, "Professional", "final", "Ann", 3, "Bob", 0)])
    assert _rows(scorelines.frame_margin_distribution(mr)) == sorted([
        ("Masters", "final", 1, 2, 3, 66.667), ("Masters", "final", 6, 1, 3, 33.333), ("Masters", None, 0, 1, 1, 100.0)], key=repr)


def test_leads_that_were_converted(spark):
    mr = _results(spark, [
        (1, "Open", 2001, "professional", "Last 16", "Ann", 2, "Bob", 1), (2, "Open", 2001, "Professional", "Last 16", "Cy", 1, "Bob", 2),
        (3, "Open", 2001, "Professional", "Last 16", "Cy", 2, "Ann", 0), (4, "Open", 2001, "Amateur", "Last 16", "Cy", 2, "Ann", 0)])
    frames = _frames(spark, {1: [2, 1, 0, 1], 2: [2, 1, 2], 3: [1], 4: [1, 1]})
    # Match 3 lacks a frame. Bob led 1-0 twice and won once; the last frame of a match ends it and is no lead.
    assert _rows(scorelines.lead_conversion_rates(mr, frames)) == [(2, 1, 0, 2, 1, 50.0)]


def test_comebacks_in_finals(spark):
    mr = _results(spark, [
        (1, "Open", 2001, "Professional", "Final", "Ann", 4, "Bob", 3), (2, "Cup", 2002, "Amateur", "final", "Cy", 1, "Ann", 3),
        (3, "Open", 2003, "Professional", "Final", "Ann", 2, "Bob", 0), (4, "Open", 2003, "Professional", "Last 16", "Ann", 2, "Bob", 1)])
    frames = _frames(spark, {1: [2, 2, 1, 2, 1, 1, 1], 2: [1, 0, None, 2, 2, 2], 3: [1, 1], 4: [2, 1, 1]})
    assert _rows(scorelines.player_comebacks(mr, frames)) == [
        (1, "Open", 2001, "Professional", "Ann", "Bob", 2, 2, "0-2", "4-3"), (2, "Cup", 2002, "Amateur", "Ann", "Cy", 1, 1, "0-1", "3-1")]


def _participants(spark, rows):
    """Participant rows from (id, side, player, opponent, result, event, year, status)."""
    return spark.createDataFrame(
        [(i, s, p, o, {"W": 2, "L": 0, "D": 1}.get(r), {"W": 0, "L": 2, "D": 1}.get(r), r, e, y, t) for i, s, p, o, r, e, y, t in rows],
        "match_id long, side int, player string, opponent string, frames_for int, frames_against int, result string, "
        "tournament_name string, year int, status string")


def test_field_strength_uses_the_season_before(spark):
    pro = "Professional"
    pr = _participants(spark, [
        (1, 1, "Ann", "Bob", "W", "Open", 2001, pro), (1, 2, "Bob", "Ann", "L", "Open", 2001, pro), (2, 1, "Ann", "Bob", "D", "Cup", 2001, pro),
        (2, 2, "Bob", "Ann", "D", "Cup", 2001, pro), (3, 1, "Ann", "Cy", "L", "Open", 2002, pro), (3, 2, "Cy", "Ann", "W", "Open", 2002, pro),
        (4, 1, "Ann", "Bob", "L", "Open", 2002, "professional"), (4, 2, "Bob", "Ann", "W", "Open", 2002, "professional"),
        (5, 1, "Di", "Ed", "W", "Club", 2002, "Amateur"), (6, 1, "Di", "Ed", "W", "Open", None, pro)])
    got = _rows(form.edition_field_strength(pr, players.player_season_records(pr)))
    assert got == sorted([("Open", 2001, 2, 0, None), ("Cup", 2001, 2, 0, None), ("Open", 2002, 3, 2, 25.0)], key=repr)


def test_streaks_follow_the_order_of_play(spark):
    pro = "Professional"
    # In order of play Ann has W (5), W (1), L (2), W (3), W (4), then a match without a result, without a time, and amateur.
    pr = _participants(spark, [(i, 1, "Ann", "Bob", r, "Open", y, s) for i, r, y, s in [
        (1, "W", 2002, pro), (2, "L", 2002, pro), (3, "W", 2002, pro), (4, "W", 2003, pro), (5, "W", 2001, pro), (6, None, 2003, pro),
        (7, "W", 2003, pro), (8, "W", 2003, "Amateur")]] + [(2, 2, "Bob", "Ann", "W", "Open", 2002, pro), (5, 2, "Bob", "Ann", "L", "Open", 2001, pro),
                                                           (3, 2, "Cy", "Ann", "L", "Open", 2002, pro)])
    at = lambda day, hour=9: dt.datetime(2002, 1, day, hour)
    sessions = spark.createDataFrame([
        (5, 1, at(1), 1), (1, 1, at(1), 1), (1, 2, at(2), 1), (1, 2, at(2), 1), (2, 1, at(2, 12), 1), (3, 1, at(2, 15), 1), (4, 1, at(9), 1),
        (6, 1, at(9, 12), 1), (7, 1, None, 1), (8, 1, at(9, 15), 1)], SESSIONS)
    assert _rows(form.longest_win_streaks(pr, sessions)) == [("Ann", 2, 5, 1, 2001, 2002), ("Bob", 1, 2, 2, 2002, 2002)]


def test_forecast_depends_on_earlier_seasons_only(spark):
    mr = _results(spark, [(i, "Open", 2000 + i % 3, "Professional", "Last 16", "Bob", 4, "Ann", 1) for i in range(12)]
                  + [(20, "Open", 2003, "Professional", "Final", "Ann", 4, "Bob", 1), (21, "Open", 2003, "Professional", "Final", "New", 4, "Ann", 1),
                     (22, "Open", 2003, "Professional", "Final", "Bob", 1, "Ann", 4), (23, "Open", 2003, "Professional", "Final", "Ann", 4, "Ann", 1)])
    decided = form.decided_matches(mr)
    rows = {r["match_id"]: r for r in form.forecast(decided.where("year = 2003"), form.player_strengths(decided.where("year < 2003"))).collect()}
    assert sorted(rows) == [20, 21, 22]
    assert (rows[20]["player"], rows[20]["opponent"], rows[20]["won"]) == ("Ann", "Bob", True) == tuple(rows[22][c] for c in ("player", "opponent", "won"))
    assert rows[21]["won"] is False
    # 0 wins and 12 losses, with 3 of each added, are odds of 1 to 5.
    assert rows[20]["win_probability"] == rows[22]["win_probability"] == pytest.approx(1 / (1 + 25 ** 1.4))
    assert rows[21]["win_probability"] == pytest.approx(1 / (1 + 5 ** 1.4))


def test_versions_of_a_match(spark):
    hour = lambda h: dt.datetime(2020, 1, 1, h)
    row = lambda i, stage, score, h: (i, 7, stage, "Ann", "Bob", score, 1, None, hour(h))
    feed = [row(1, "Final", 4, 1), row(1, "Final", 4, 2), row(1, None, 5, 3), row(1, None, 5, 3), row(1, "Final", 5, 3), row(1, "Final", 5, 4),
            row(2, "Group", None, 1), row(0, "Group", 1, 1)]
    want = [(1, 1, hour(1), hour(3), [], 7, "Final", "Ann", "Bob", 4, 1, None), (1, 2, hour(3), hour(4), ["stage", "score1"], 7, None, "Ann", "Bob", 5, 1, None),
            (1, 3, hour(4), None, ["stage"], 7, "Final", "Ann", "Bob", 5, 1, None), (2, 1, hour(1), None, [], 7, "Group", "Ann", "Bob", None, 1, None)]
    for rows in (feed, feed[::-1]):
        assert _rows(versions.match_version_history(spark.createDataFrame(rows, MATCHES))) == sorted(want, key=repr)


def test_text_extracts_hold_exactly_the_rows_written(spark, scratch):
    texts = ["plain", "a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\r", " spaces ", "Żółć", "", None, "\\", "\\N", "null", '""', "#x", "plain"]
    df = spark.createDataFrame([(t, i if i % 3 else None, t) for i, t in enumerate(texts)], "name string, n int, `last one` string")
    none = df.limit(0)
    for more in (df, df.unionByName(df)):  # a second run replaces the first
        report = {r["extract"]: tuple(r)[1:] for r in export_extracts(spark, {"texts": more, "none": none}, scratch).collect()}
        n = more.count() // len(texts)
        assert report == {"texts": (17 * n, 8 * n, ["name", "n", "last one"]), "none": (0, 0, ["name", "n", "last one"])}
        path = finished_extracts(spark, scratch).where("extract = 'texts'").first()["path"]
        assert _rows(read_text_extract(spark, path, df.schema)) == _rows(more)


def test_final_progressions_pair_all_different_rows(spark):
    mr = _results(spark, [(1, "World Championship", 2001, "Professional", "Final", "Ann", 2, "Bob", 0)])
    scores = spark.createDataFrame([(1, 1, 1, 70, None, T0), (1, 1, 1, 70, None, T0), (1, 1, 2, 3, None, T0), (1, 2, 1, None, None, T0), (1, 2, 2, 5, None, T0),
                                    (1, 3, 1, 9, None, T0), (1, 4, 1, 60, "60", T0), (1, 4, 1, 61, "60", T0), (1, 4, 2, 2, None, T0)], SCORES)
    got = [(r["frames_played"], r["frames_won"]) for r in extracts.final_progressions(mr, scores).collect()]
    assert [n for n, _ in sorted(got)] == [1, 2, 4, 4] and max(got)[1] == 3


def test_titles_meetings_and_matches_are_counted_once(spark):
    mr = _results(spark, [(i, "Open", y, "Professional", "Final", w, 4, "Bob", 1) for i, (y, w) in enumerate(
        [(2001, "Ann"), (2001, "Ann"), (2005, "Ann"), (2006, "Ann"), (2003, "Cy"), (2004, "Di"), (2004, "Di"), (None, "Di")])])
    assert _rows(players.title_gaps(mr)) == [("Ann", 4, 2001, 2006, 4), ("Cy", 1, 2003, 2003, None), ("Di", 2, 2004, 2004, 0)]
    pr = _participants(spark, [(1, 1, "Ann", "Bob", "W", "Open", 2001, "x"), (1, 2, "Bob", "Ann", "L", "Open", 2001, "x"),
                               (2, 1, "Ann", "Ann", "W", "Open", 2001, "x"), (2, 2, "Ann", "Ann", "L", "Open", 2001, "x")])
    assert [r[:3] for r in _rows(players.head_to_head_records(pr))] == [("Ann", "Ann", 1), ("Ann", "Bob", 1), ("Bob", "Ann", 1)]
    assert _rows(players.approx_players_per_edition(pr)) == [("Open", 2001, 2, 2)]
