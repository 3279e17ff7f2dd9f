"""Late deliveries, against a plain count over the rows of a sample in any order."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from framewise import jobs
from framewise.sources.readers import read_table

DAY = 86_400_000_000


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_late_rows_are_those_of_matches_seen_on_an_earlier_day(spark, data_root, sample):
    want = {}
    for feed in ("matches", "scores"):
        rows = [tuple(r) for r in read_table(spark, f"{data_root}/{sample}", feed).select("match_id", F.unix_micros("loaded_at")).collect()]
        first = {}
        for match, at in rows:
            first[match] = min(first.get(match, at), at)
        days = collections.defaultdict(lambda: [0, 0, 0])
        for match, at in rows:
            own = days[feed, at // DAY]
            own[0] += 1
            if match and at // DAY > first[match] // DAY:
                own[1] += 1
                own[2] = max(own[2], (at - first[match]) // 1_000_000)
        want |= {k: tuple(v) for k, v in days.items()}
    got = jobs.late_arrival_report(spark, f"{data_root}/{sample}").select("feed", F.unix_date("load_day"), "rows", "late_rows", "max_delay_seconds").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and any(v[1] for v in want.values())
