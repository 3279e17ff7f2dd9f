"""Clashing sessions, busy spells, ratings and suggested names, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from framewise import jobs
from framewise.plans import names, schedule
from framewise.sources.readers import read_table


def due(spark, folder):
    """Per player, the start of every session of each of their matches: (match_id, session) to time."""
    starts = {}
    for r in read_table(spark, folder, "sessions").where("started_at is not null").collect():
        key = r["match_id"], r["session"]
        starts[key] = min(starts.get(key, r["started_at"]), r["started_at"])
    sessions = collections.defaultdict(list)
    for (match, session), at in starts.items():
        sessions[match].append((session, at))
    out = collections.defaultdict(dict)
    for r in jobs.participant_rows(spark, folder).collect():
        for session, at in sessions[r["match_id"]]:
            out[r["player"]][r["match_id"], session] = at
    return out


def clashes(calendar, hours):
    for player, own in calendar.items():
        for (match, session), at in own.items():
            near = [(abs(other - at), m) for (m, _), other in own.items() if m != match and abs(other - at) <= dt.timedelta(hours=hours)]
            if near:
                yield player, match, session, at, len(near), min(near)[1]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_clashes_equal_all_pairs(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    got = jobs.session_clashes(spark, folder)
    assert "NestedLoop" not in got._jdf.queryExecution().toString() and "Cartesian" not in got._jdf.queryExecution().toString()
    assert sorted(map(tuple, got.collect())) == sorted(clashes(due(spark, folder), 3))


def test_clashes_at_borders_and_ties(spark):
    start = dt.datetime(1970, 1, 1) + 300 * dt.timedelta(days=30)  # a border between the spans of time that are worked on apart
    minutes = [(1, 1, -170), (1, 2, 0), (2, 1, 0), (3, 1, 0), (4, 1, 10), (5, 1, 180), (6, 1, 361), (6, 2, 400), (7, 1, None), (9, 1, 500), (8, 1, 300)]
    sessions = spark.createDataFrame([(m, s, None if at is None else start + dt.timedelta(minutes=at)) for m, s, at in minutes] * 2, "match_id long, session int, started_at timestamp")
    players = spark.createDataFrame([("A", m) for m in range(1, 10)] + [("B", 1), (None, 2), (None, 3)], "player string, match_id long")
    calendar = {"A": {(m, s): start + dt.timedelta(minutes=at) for m, s, at in minutes if at is not None}}
    got = sorted(map(tuple, schedule.session_clashes(players, sessions).collect()))
    assert got == sorted(clashes(calendar, 3)) and len(got) == 10


def test_tasks_of_session_clashes_hold_few_sessions(spark, monkeypatch):
    monkeypatch.setattr(schedule, "_SESSIONS", 10)
    start = dt.datetime(2020, 1, 1)
    sessions = spark.createDataFrame([(m, 1, start + dt.timedelta(hours=2 * m), 1) for m in range(95)], "match_id long, session int, started_at timestamp, table_no int")
    players = spark.createDataFrame([("A", m) for m in range(95)], "player string, match_id long")
    got = schedule.session_clashes(players, sessions)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(player#\w+, span#\w+, (\d+)\)", plan) == ["10"] and got.count() == 95


def test_busy_spells(spark, data_root):
    folder, week = f"{data_root}/sf0.001", dt.timedelta(days=7)
    want = []
    for player, own in due(spark, folder).items():
        spell = []
        for at, match in sorted((at, match) for (match, _), at in own.items()) + [(dt.datetime.max, None)]:
            if spell and at - spell[-1][0] >= week:
                want.append((player, spell[0][0], spell[-1][0], len({m for _, m in spell}), len(spell)))
                spell = []
            spell.append((at, match))
    assert sorted(map(tuple, jobs.busy_spells(spark, folder).collect())) == sorted(want)


def test_ratings_follow_the_seasons(spark, data_root):
    folder = f"{data_root}/sf0.001"
    seasons = collections.defaultdict(list)
    for r in jobs.participant_rows(spark, folder).collect():
        if (r["status"] or "").lower() == "professional" and r["year"] is not None and r["result"] and r["player"] != r["opponent"]:
            seasons[r["year"]].append(r)
    ratings, want = collections.defaultdict(lambda: 1500.0), {}
    for year in sorted(seasons):
        beyond = collections.defaultdict(list)
        for r in seasons[year]:
            one, other = ratings[r["player"]], ratings[r["opponent"]]
            expected = 1 / (1 + 10 ** ((other - one) / 400))
            want[r["match_id"], r["side"]] = (year, r["player"], r["opponent"], r["result"], one, other, expected)
            beyond[r["player"]].append({"W": 1, "D": 0.5, "L": 0}[r["result"]] - expected)
        for player, more in beyond.items():
            ratings[player] += 400 / (20 + len(more)) * sum(more)
    got = {(r["match_id"], r["side"]): tuple(r)[2:] for r in jobs.rating_before_match(spark, folder).collect()}
    assert got.keys() == want.keys() and len({r[4] for r in want.values()}) > 50
    assert all(got[k][:4] == v[:4] and got[k][4:] == pytest.approx(v[4:], abs=1e-9) for k, v in want.items())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def nearest(unknown, known):
    for name in unknown:
        at = [(edits(name, k), k) for k in known]
        yield name, min(at)[1], min(at)[0], sum(d == min(at)[0] for d, _ in at)


def test_nearest_names_equal_comparing_all(spark):
    known = ["ann", "anna", "bo", "jörg wåd", "jorg wad (ii)", "x" * 30, "maria da silva", "mario da silva", "zz"]
    unknown = ["an", "", "b", "jorg wåd", "mari da silva", "qqqqqqqqqqqqqqqqqqqqqqqqqqqqqqq", "zzz", "ab", "maria da silv", "a" * 60, "mariö da silva", "z"]
    rows = lambda values: spark.createDataFrame([(v,) for v in values], "name_key string")
    assert sorted(map(tuple, names.nearest_names(rows(unknown), rows(known)).collect())) == sorted(nearest(unknown, known))
    assert names.nearest_names(rows(unknown), rows([])).count() == 0


def test_names_are_compared_where_they_are(spark):
    """Names with common letters are no pairs in a shuffle, and few names are still spread over all tasks."""
    rows = spark.range(50).selectExpr("concat('anna ', id) as name_key")
    found = names.nearest_names(rows, rows.where("name_key like '%7'"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan and "REPARTITION_BY_NUM" in plan
    assert found.where("distance = 0").count() == 5


def test_long_names_are_compared_in_full(spark):
    """Names around and beyond the length of a machine word, on either side."""
    known = [("ab " * 40)[:n] for n in (1, 31, 32, 33, 63, 64, 65, 100)] + ["é" * 32, "é" * 64, "é" * 70]
    unknown = [("ba " * 40)[:n] for n in (2, 32, 33, 64, 66, 110)] + ["é" * 31 + "e", "é" * 65 + "e", "é" * 48, "q"]
    rows = lambda values: spark.createDataFrame([(v,) for v in values], "name_key string")
    assert sorted(map(tuple, names.nearest_names(rows(unknown), rows(known)).collect())) == sorted(nearest(unknown, known))


def test_suggestions_read_the_feed_once_and_make_no_pairs(spark, data_root):
    plan = jobs.unknown_name_suggestions(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Scan parquet .*matches.parquet", plan)) == 1 and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_suggestions_for_the_feed(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    shown = {r["full_name"].strip(" ").lower(): r for r in read_table(spark, folder, "players").collect()}
    matches = {r["name_key"]: r["matches"] for r in jobs.unknown_player_names(spark, folder).collect() if r["name_key"] is not None}
    got = {r["name_key"]: r for r in jobs.unknown_name_suggestions(spark, folder).collect()}
    some = sorted(got)[:12]
    assert got.keys() == matches.keys() and some
    for name, key, distance, candidates in nearest(some, shown):
        r = got[name]
        assert (r["suggestion"].lower(), r["distance"], r["candidates"], r["matches"]) == (key, distance, candidates, matches[name])
