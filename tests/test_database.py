"""The results database: its views follow its tables and equal the reports of the same names."""

from __future__ import annotations

import pytest

from framewise import jobs
from framewise.plans import base
from framewise.sources.database import VIEWS


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_views_equal_the_reports(spark, data_root, sample):
    got = {r["relation"]: r for r in jobs.report_catalog_build(spark, f"{data_root}/{sample}").collect()}
    assert len(got) == 7
    for name in VIEWS:
        report = getattr(jobs, name)(spark, f"{data_root}/{sample}")
        view = spark.table(f"results.{name}")
        assert view.columns == report.columns == got[name]["columns"] and rows_of(view) == rows_of(report)
        assert got[name]["kind"] == "view" and got[name]["rows"] == report.count()
    for name in ("players", "tournaments", "matches", "scores"):
        raw = spark.read.parquet(f"{data_root}/{sample}/{name}.parquet")
        assert tuple(got[name]) == (name, "table", raw.count(), raw.columns)
        assert raw.exceptAll(spark.table(f"results.{name}")).count() == 0


def test_tables_made_by_others_are_left_alone(spark, data_root, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS other_tour LOCATION '{scratch}/other'")
    spark.range(3).write.saveAsTable("other_tour.matches")
    with pytest.raises(ValueError):
        jobs.report_catalog_build(spark, f"{data_root}/sf0.001", "other_tour")
    assert spark.table("other_tour.matches").count() == 3
