"""Close finishes, careers, the event calendar, record history and impossible breaks, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from framewise import jobs
from framewise.plans import players, schedule, scorelines, versions
from framewise.sources.readers import read_table
from framewise.sources.schemas import MATCHES, SCORES, SESSIONS

SAMPLES = pytest.mark.parametrize("sample", ["sf0.001", "odd"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def percentage(part, whole):
    return pytest.approx(100 * part / whole, abs=0.00051)


@SAMPLES
def test_close_finishers(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    frames = collections.defaultdict(list)
    for r in jobs.frame_results(spark, folder).collect():
        if r["frame_winner"]:
            frames[r["match_id"]].append((r["frame"], r["frame_winner"]))
    want = collections.defaultdict(lambda: [0, 0, 0])
    for m in jobs.match_results(spark, folder).where("winner_score is not null and loser_score is not null").collect():
        one, two = m["winner_score"], m["loser_score"]
        level, count, reached = (one - 1 if one == two else max(one, two) - 2), [0, 0], False
        for _, side in sorted(frames[m["match_id"]]):
            count[side - 1] += 1
            reached |= count == [level, level]
        if level >= 1 and reached and count == [one, two]:
            for player, mine, other in ((m["winner"], one, two), (m["loser"], two, one)):
                want[player] = [a + b for a, b in zip(want[player], (1, mine > other, mine == other))]
    got = {r["player"]: r for r in jobs.close_finishers(spark, folder).collect()}
    assert {p: [r["matches"], r["wins"], r["draws"]] for p, r in got.items()} == want and want
    assert all(r["win_percentage"] == percentage(r["wins"], r["matches"]) for r in got.values())


@SAMPLES
def test_career_survival(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    years = collections.defaultdict(set)
    for r in jobs.player_season_records(spark, folder).collect():
        years[r["player"]].add(r["year"])
    final = max(map(max, years.values()))
    want = [(debut, later, len(own), sum(max(y) >= debut + later for y in own))
            for debut in {min(y) for y in years.values()} for own in [[y for y in years.values() if min(y) == debut]]
            for later in range(final - debut + 1)]
    got = jobs.career_survival(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    assert all(r["survival_percentage"] == percentage(r["still_playing"], r["debuts"]) for r in got)


def test_careers_without_rows(spark):
    assert players.career_survival(spark.createDataFrame([], "player string, year int")).count() == 0


@SAMPLES
def test_event_calendar(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    event = {r["match_id"]: r["tournament_id"] for r in jobs.load_matches_latest(spark, folder).collect()}
    days = collections.defaultdict(set)
    for r in read_table(spark, folder, "sessions").selectExpr("match_id", "cast(started_at as date) day").where("day is not null").collect():
        if r["match_id"] in event:
            days[event[r["match_id"]]].add(r["day"])
    events = [r for r in read_table(spark, folder, "tournaments").collect() if r["id"] != 0]
    place = {}
    for year in {r["year"] for r in events} - {None}:
        order = sorted((max(days[r["id"]]), min(days[r["id"]]), r["id"]) for r in events if r["year"] == year and days[r["id"]])
        place |= {key[2]: n for n, key in enumerate(order, 1)}
    want = [(r["id"], r["name"], r["year"], r["status"], min(days[r["id"]], default=None), max(days[r["id"]], default=None),
             len(days[r["id"]]), place.get(r["id"])) for r in events]
    assert rows(jobs.event_calendar(spark, folder)) == sorted(want, key=repr) and place


def test_events_that_end_together(spark):
    """Made-up events: two end on one day, one has no year, one no session."""
    at = lambda day: dt.datetime(2001, 1, day, 12)
    events = spark.createDataFrame([(i, f"E{i}", None if i == 4 else 2001, "Amateur") for i in range(6)], "id long, name string, year int, status string")
    matches = spark.createDataFrame([(i, i, "Final", "A", "B", 1, 0, None, at(1)) for i in range(1, 5)], MATCHES)
    sessions = spark.createDataFrame([(1, 1, at(2), 1), (1, 2, at(5), 1), (2, 1, at(1), 1), (2, 2, at(5), 1), (3, 1, at(3), 1), (3, 1, at(3), 1),
                                      (4, 1, at(1), 1), (5, 1, None, 1), (9, 1, at(1), 1)], SESSIONS)
    got = {r["tournament_id"]: (r["playing_days"], r["place_in_year"]) for r in schedule.event_calendar(events, matches, sessions).collect()}
    assert got == {1: (2, 3), 2: (2, 2), 3: (1, 1), 4: (1, None), 5: (0, None)}


def test_record_history_repeats_every_past_day(spark, data_root):
    folder = f"{data_root}/odd"
    matches, events, register = (read_table(spark, folder, n) for n in ("matches", "tournaments", "players"))
    history = versions.season_record_history(matches, events, register).collect()
    loaded = sorted(r[0] for r in matches.selectExpr("cast(loaded_at as date)").distinct().collect())
    for day in (loaded[len(loaded) // 3], loaded[-1]):
        past = matches.where(f"cast(loaded_at as date) <= date'{day}'")
        records = players.player_season_records(jobs.base.participant_rows(jobs.base.match_results(past, events, register)))
        want = {tuple(r)[:2]: tuple(r)[2:8] for r in records.collect()}
        latest = {tuple(r)[:2]: tuple(r)[3:] for r in sorted(history, key=lambda r: r["load_day"]) if r["load_day"] <= day}
        assert {k: v for k, v in latest.items() if v[0]} == want and want
        assert all(not any(v) for v in latest.values() if not v[0])


def test_record_history_of_corrections(spark):
    """Made-up deliveries: a result turned round, changed back within a day, and given to another player."""
    at = lambda day, hour: dt.datetime(2020, 1, day, hour)
    row = lambda winner, loser, one, two, when: (1, 1, "Final", winner, loser, one, two, None, when)
    deliveries = [row("Ann", "Bob", 2, 1, at(1, 1)), row("Ann", "Bob", 1, 2, at(2, 1)), row("Ann", "Bob", 5, 0, at(3, 1)),
                  row("Ann", "Bob", 1, 2, at(3, 2)), row("Cy", "Bob", 2, 1, at(4, 1))]
    events = spark.createDataFrame([(1, "Open", 2001, "Professional", None)], "id long, name string, year int, status string, category string")
    register = spark.createDataFrame([(n, None) for n in ("Ann", "Bob", "Cy")], "full_name string, country string")
    got = versions.season_record_history(spark.createDataFrame(deliveries * 2, MATCHES), events, register)
    day = lambda n: dt.date(2020, 1, n)
    assert rows(got) == sorted([
        ("Ann", 2001, day(1), 1, 1, 0, 0, 2, 1), ("Ann", 2001, day(2), 1, 0, 1, 0, 1, 2), ("Ann", 2001, day(4), 0, 0, 0, 0, 0, 0),
        ("Bob", 2001, day(1), 1, 0, 1, 0, 1, 2), ("Bob", 2001, day(2), 1, 1, 0, 0, 2, 1), ("Bob", 2001, day(4), 1, 0, 1, 0, 1, 2),
        ("Cy", 2001, day(4), 1, 1, 0, 0, 2, 1)], key=repr)


def test_level_matches(spark):
    """Made-up matches: level at 1-1 and won, never level, drawn after 1-1, and one that begins level."""
    mr = spark.createDataFrame([(i, "Open", 2001, "Amateur", None, "Final", "Ann", None, a, "Bob", None, b) for i, a, b in [(1, 3, 1), (2, 3, 1), (3, 2, 2), (4, 1, 1), (5, None, 1)]],
                               "match_id long, tournament_name string, year int, status string, category string, stage string, winner string, winner_country string, winner_score int, loser string, loser_country string, loser_score int")
    winners = {1: [1, 2, 1, 1], 2: [1, 1, 2, 1], 3: [1, 2, 2, 1], 4: [1, 2]}
    scores = spark.createDataFrame([(m, n, side, 60 if side == w else 20, None, dt.datetime(2020, 1, 1)) for m, own in winners.items() for n, w in enumerate(own, 1) for side in (1, 2)], SCORES)
    assert rows(scorelines.close_finishers(mr, scores)) == [("Ann", 2, 1, 1, 50.0), ("Bob", 2, 0, 1, 0.0)]
