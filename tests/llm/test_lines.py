"""Dropping shared lines, against a plain Python version. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from framewise.llm import jobs, line_dedup

SPACE = " \t\n\v\f\r"


def plain(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = collections.defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


@pytest.mark.parametrize("hot_keys", [10_000, 1])
def test_shared_lines_equal_plain_python(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(line_dedup, "_HOT_KEYS", hot_keys)
    rng = random.Random(3)
    shared = [f"{k} Éditions: all rights reserved, printed in ".ljust(40 - k % 2, "x") for k in range(30)]
    def line():
        own = rng.choice(shared[: rng.choice([2, 30])]) if rng.random() < 0.5 else f"own {rng.random()} " * rng.randint(0, 4)
        return rng.choice(["", " ", "\t"]) + rng.choice([str, lambda x: x.replace("all", "ALL")])(own) + rng.choice(["", "\r", "  "])
    docs = {i * 7: "\n".join(line() for _ in range(rng.randint(1, 12))) for i in range(300)} | {5: None, 6: "", 8: "\n\n", 9: "\n".join([shared[0]] * 3000)}
    rows = spark.createDataFrame([(i, t, "r", 1) for i, t in docs.items()], "doc_id long, text string, row string, n_lines long")
    got = {r["row"]["doc_id"]: tuple(r)[1:] for r in line_dedup.drop_shared_lines(rows).collect()}
    assert got == plain(docs) and sum(x[1] for x in got.values()) > 3000


def test_odd_rows_and_empty_tables(spark):
    text = "a line that is long enough to count as one of these\nshort"
    rows = spark.createDataFrame([(None, text), (None, text), *[(i, text) for i in range(4)], (3, text)], "doc_id int, text string")
    assert [r["n_dropped"] for r in line_dedup.drop_shared_lines(rows).collect()] == [0] * 7
    more = rows.unionByName(spark.createDataFrame([(9, text)], "doc_id int, text string"))
    assert sorted((str(r["row"]["doc_id"]), r["n_dropped"]) for r in line_dedup.drop_shared_lines(more).collect()) == [
        ("0", 1), ("1", 1), ("2", 1), ("3", 1), ("3", 1), ("9", 0), ("None", 0), ("None", 0)]
    other = more.unionByName(spark.createDataFrame([(2, "one more text of the same id, of one line only")], "doc_id int, text string"))
    assert sum(r["n_dropped"] for r in line_dedup.drop_shared_lines(other).collect()) == 5
    assert line_dedup.drop_shared_lines(rows.limit(0)).count() == 0


def test_runs_are_merged_and_hold_every_key_once(spark, scratch):
    runs = line_dedup.LineRuns(spark, scratch + "/lines", merge_at=2)
    assert runs.rows() is None
    for start in range(0, 70, 10):
        runs.add(runs.unseen(spark.range(start, start + 15).withColumnRenamed("id", "key")))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert sorted(r["key"] for r in runs.rows().collect()) == list(range(75))


def test_registered_job(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.documents_without_shared_lines(spark, folder).collect()}
    assert got == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain(docs).items()}
    assert sum(d for _, d, _ in got.values()) > 0
