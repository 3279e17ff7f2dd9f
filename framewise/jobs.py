"""Runnable jobs: one function per report, taking ``(spark, data_dir)``.

Each job reads the raw tables it needs from ``data_dir`` with their declared
schemas and returns the report as a lazy DataFrame; the caller decides
whether to show, collect or write it.  The DataFrame-level functions in
``framewise.plans`` hold the logic and can be used on any inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.plans import base, breaks as bk, extracts as ex, form as fm, graphs as gr, matches as mt, players as pl
from framewise.plans import names as nm, quality as qa, ratings as rt, schedule as sc, scorelines as sl, versions as vs
from framewise.sources import database as db, extracts as tx, incremental as inc, loaders as ld
from framewise.sources.readers import read_stream, read_table, table_path
from framewise.sources.storage import path_exists, read_written, run_folder, write_table
from framewise.streaming import matches as sm, scores as ss


def _mr(spark: SparkSession, data_dir: str) -> DataFrame:
    m, t, p = (read_table(spark, data_dir, n) for n in ("matches", "tournaments", "players"))
    return base.match_results(m, t, p)


def _breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    s, m, t, p = (read_table(spark, data_dir, n) for n in ("scores", "matches", "tournaments", "players"))
    return base.player_breaks(s, m, t, p)


# Base relations.

def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mr(spark, data_dir)


def title_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return base.title_holders(_mr(spark, data_dir))


def player_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _breaks(spark, data_dir)


def participant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return base.participant_rows(_mr(spark, data_dir))


def frame_results(spark: SparkSession, data_dir: str) -> DataFrame:
    s, m = (read_table(spark, data_dir, n) for n in ("scores", "matches"))
    return base.frame_results(s, m)


# Match and title reports.

def match_win_rates(spark: SparkSession, data_dir: str, min_matches: int = 100) -> DataFrame:
    return mt.match_win_rates(_mr(spark, data_dir), min_matches=min_matches)


def matches_played(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.matches_played(_mr(spark, data_dir))


def whitewash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.whitewash_rates(_mr(spark, data_dir))


def title_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.title_leaderboard(_mr(spark, data_dir))


def title_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.title_conversion_rates(_mr(spark, data_dir))


def best_without_ranking_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.best_without_ranking_title(_mr(spark, data_dir))


def worst_major_defeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.worst_major_defeats(_mr(spark, data_dir))


def decider_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.decider_rates(_mr(spark, data_dir))


def major_titles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.major_titles_rollup(_mr(spark, data_dir))


def major_titles_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.major_titles_pivot(_mr(spark, data_dir))


def head_to_head_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.head_to_head_extremes(_mr(spark, data_dir))


# Break reports.

def century_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.century_leaderboard(_breaks(spark, data_dir))


def maximum_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.maximum_leaderboard(_breaks(spark, data_dir))


def top_breaks_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.top_breaks_per_edition(_breaks(spark, data_dir))


def century_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    m, t = (read_table(spark, data_dir, n) for n in ("matches", "tournaments"))
    return bk.century_rates(_breaks(spark, data_dir), m, t)


def century_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.century_trend(_breaks(spark, data_dir))


def highest_break_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.highest_break_per_player(_breaks(spark, data_dir))


def break_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.break_distribution(_breaks(spark, data_dir))


def season_century_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.season_century_leaders(_breaks(spark, data_dir))


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m, t = (read_table(spark, data_dir, n) for n in ("matches", "tournaments"))
    champions = base.title_rows(_mr(spark, data_dir)).select(
        "tournament_name", "year", F.col("winner").alias("champion"))
    return bk.edition_summary(_breaks(spark, data_dir), m, t, champions)


def approx_break_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.approx_break_quantiles(_breaks(spark, data_dir))


def approx_top_break_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.approx_top_break_makers(_breaks(spark, data_dir))


# Chart extracts.

def final_progressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.final_progressions(_mr(spark, data_dir), read_table(spark, data_dir, "scores"))


def entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.entry_outcomes(_mr(spark, data_dir))


def country_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.country_participation(_mr(spark, data_dir), read_table(spark, data_dir, "tournaments"))


def chart_extracts_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the three chart datasets as text into ``folder`` and report what each holds."""
    extracts = {f.__name__: f(spark, data_dir) for f in (final_progressions, entry_outcomes, country_participation)}
    return tx.export_extracts(spark, extracts, folder or run_folder(spark, "chart_extracts_export"))


# Player reports.

def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.head_to_head_records(participant_rows(spark, data_dir))


def player_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.player_season_records(participant_rows(spark, data_dir))


def rolling_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.rolling_win_rate(player_season_records(spark, data_dir))


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.career_survival(player_season_records(spark, data_dir))


def tournament_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.tournament_champions(_mr(spark, data_dir))


def country_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.country_title_counts(_mr(spark, data_dir))


def stage_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.stage_reach_counts(participant_rows(spark, data_dir))


def nation_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.nation_head_to_head(_mr(spark, data_dir))


def host_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.host_country_summary(read_table(spark, data_dir, "tournaments"))


def frame_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.frame_win_rates(frame_results(spark, data_dir), read_table(spark, data_dir, "players"))


def points_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.points_per_frame(frame_results(spark, data_dir), read_table(spark, data_dir, "players"))


def century_rate_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.century_rate_per_player(century_leaderboard(spark, data_dir), frame_win_rates(spark, data_dir))


def deciding_frame_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.deciding_frame_records(participant_rows(spark, data_dir))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    register = base.player_register(read_table(spark, data_dir, "players"))
    mr = _mr(spark, data_dir)
    br = _breaks(spark, data_dir)
    return pl.player_career_summary(register, base.participant_rows(mr), base.title_holders(mr),
                                    bk.century_leaderboard(br), bk.highest_break_per_player(br))


def stage_win_rates(spark: SparkSession, data_dir: str, min_matches: int = 20) -> DataFrame:
    return pl.stage_win_rates(participant_rows(spark, data_dir), min_matches=min_matches)


def title_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.title_gaps(_mr(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.approx_distinct_opponents(participant_rows(spark, data_dir))


def opponents_in_any_period(spark: SparkSession, data_dir: str, first_year: int | None = None, last_year: int | None = None,
                            folder: str | None = None) -> DataFrame:
    """Different opponents per player over any span of seasons.

    Every season is summed up once and stored in ``folder``; a later call that names the same folder reads no matches.
    """
    path = folder or run_folder(spark, "opponents_in_any_period")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(pl.opponent_sketches(participant_rows(spark, data_dir)), path)
    return pl.opponents_in_period(read_written(spark, path), first_year, last_year)


def approx_players_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.approx_players_per_edition(participant_rows(spark, data_dir))


# Close matches, form and forecasts.

def frame_margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.frame_margin_distribution(_mr(spark, data_dir))


def lead_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.lead_conversion_rates(_mr(spark, data_dir), read_table(spark, data_dir, "scores"))


def player_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.player_comebacks(_mr(spark, data_dir), read_table(spark, data_dir, "scores"))


def close_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.close_finishers(_mr(spark, data_dir), read_table(spark, data_dir, "scores"))


def edition_field_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    pr = participant_rows(spark, data_dir)
    return fm.edition_field_strength(pr, pl.player_season_records(pr))


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.longest_win_streaks(participant_rows(spark, data_dir), read_table(spark, data_dir, "sessions"))


def match_outcome_forecast(spark: SparkSession, data_dir: str, first_year: int = 2016, folder: str | None = None) -> DataFrame:
    """Learn players' strengths from the seasons before ``first_year``, keep them in ``folder``, forecast the later matches."""
    decided = fm.decided_matches(_mr(spark, data_dir))
    path = (folder or run_folder(spark, "match_outcome_forecast")) + "/strengths"
    write_table(fm.player_strengths(decided.where(F.col("year") < first_year)), path)
    later = fm.forecast(decided.where(F.col("year") >= first_year), read_written(spark, path))
    return later.select("match_id", "year", "player", "opponent", "won", "win_probability")


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.match_version_history(read_table(spark, data_dir, "matches"))


def season_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.season_record_history(*(read_table(spark, data_dir, n) for n in ("matches", "tournaments", "players")))


# Order of play and ratings.

def session_clashes(spark: SparkSession, data_dir: str, max_hours: int = 3) -> DataFrame:
    return sc.session_clashes(participant_rows(spark, data_dir), read_table(spark, data_dir, "sessions"), max_hours)


def busy_spells(spark: SparkSession, data_dir: str, rest_days: int = 7) -> DataFrame:
    return sc.busy_spells(participant_rows(spark, data_dir), read_table(spark, data_dir, "sessions"), rest_days)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.event_calendar(*(read_table(spark, data_dir, n) for n in ("tournaments", "matches", "sessions")))


def rating_before_match(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return rt.rating_before_match(participant_rows(spark, data_dir), folder or run_folder(spark, "rating_before_match"))


# Graph reports.

def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.player_pagerank(participant_rows(spark, data_dir))


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.opponent_components(_mr(spark, data_dir))


def beat_chain_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    mr = _mr(spark, data_dir)
    return gr.beat_chain_distance(base.participant_rows(mr), base.title_holders(mr), source)


def beat_circles(spark: SparkSession, data_dir: str, min_meetings: int = 2) -> DataFrame:
    return gr.beat_circles(participant_rows(spark, data_dir), min_meetings)


# Data quality.

def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p, t, m, s = (read_table(spark, data_dir, n) for n in ("players", "tournaments", "matches", "scores"))
    return qa.data_quality_report(p, t, m, s)


def unknown_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.unknown_player_names(read_table(spark, data_dir, "matches"), read_table(spark, data_dir, "players"))


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.unknown_name_suggestions(unknown_player_names(spark, data_dir), base.player_register(read_table(spark, data_dir, "players")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_arrival_report(read_table(spark, data_dir, "matches"), read_table(spark, data_dir, "scores"))


def edition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.edition_conflicts(read_table(spark, data_dir, "tournaments"), read_table(spark, data_dir, "matches"))


def match_frame_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.match_frame_reconciliation(frame_results(spark, data_dir), read_table(spark, data_dir, "matches"))


def impossible_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.impossible_breaks(ld.clean_scores(read_table(spark, data_dir, "scores")))


# Loaders and incremental loads; a named folder is loaded further or resumed, else each run
# writes to a new one beneath the session's checkpoint folder.

def load_players(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ld.load_players(spark, data_dir, folder or run_folder(spark, "load_players"))


def load_tournaments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ld.load_tournaments(spark, data_dir, folder or run_folder(spark, "load_tournaments"))


def load_matches_latest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ld.load_matches_latest(spark, data_dir, folder or run_folder(spark, "load_matches_latest"))


def load_scores_clean(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ld.load_scores_clean(spark, data_dir, folder or run_folder(spark, "load_scores_clean"))


def report_catalog_build(spark: SparkSession, data_dir: str, database: str = "results", folder: str | None = None) -> DataFrame:
    """Set up the results database that analysts query by name; a rerun replaces it. ``folder`` must be new."""
    feeds = {name: spark.read.parquet(table_path(data_dir, name)) for name in db.FEEDS}
    db.build_database(spark, feeds, database, folder or run_folder(spark, "report_catalog_build"))
    return db.relations(spark, database)


def matches_incremental_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    feed = read_table(spark, data_dir, "matches")
    return inc.merge_match_deliveries(spark, feed, folder or run_folder(spark, "matches_incremental_merge"))


def scores_incremental_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    feed = read_table(spark, data_dir, "scores")
    return inc.append_score_deliveries(spark, feed, folder or run_folder(spark, "scores_incremental_append"))


# Streaming jobs: each run streams the feed folder to completion (availableNow) and returns its table.

def matches_stream_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return sm.matches_stream_upsert(spark, read_stream(spark, data_dir, "matches"),
                                    folder or run_folder(spark, "matches_stream_upsert"))


def title_alerts_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    t, p = (read_table(spark, data_dir, n) for n in ("tournaments", "players"))
    return sm.title_alerts_stream(spark, read_stream(spark, data_dir, "matches"), t, p,
                                  folder or run_folder(spark, "title_alerts_stream"))


def scores_stream_hourly_volume(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ss.scores_stream_hourly_volume(spark, read_stream(spark, data_dir, "scores"),
                                          folder or run_folder(spark, "scores_stream_hourly_volume"))


def live_match_scoreline(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return ss.live_match_scoreline(spark, read_stream(spark, data_dir, "scores"),
                                   read_table(spark, data_dir, "matches"), folder or run_folder(spark, "live_match_scoreline"))


def live_century_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    m, t, p = (read_table(spark, data_dir, n) for n in ("matches", "tournaments", "players"))
    return ss.live_century_counts(spark, read_stream(spark, data_dir, "scores"), m, t, p,
                                  folder or run_folder(spark, "live_century_counts"))
