"""Reports on the order of play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.numeric import utc_day
from framewise.plans.base import current_matches

UNATTRIBUTED_EVENT = 0
_HOUR = 3_600_000_000  # microseconds
_SPAN = 30 * 24 * _HOUR
_SESSIONS = 50_000  # in a task


def session_starts(sessions: DataFrame) -> DataFrame:
    """``match_id, session, started_at``: when each session began, by its earliest row; sessions without a time are left out."""
    return sessions.groupBy("match_id", "session").agg(F.min("started_at").alias("started_at")).where("started_at is not null")


def session_clashes(participants: DataFrame, sessions: DataFrame, max_hours: int = 3) -> DataFrame:
    """Sessions that a player can't keep: a session of another match begins at most ``max_hours`` earlier or later.

    One row per player and session, with the number of sessions it clashes with and the match of the nearest one (the
    smallest ``match_id`` of several).

    A player's sessions are counted with windows over time, so no pairs of sessions are formed. Each player's time is cut into
    spans that are worked on apart; a session near a border also appears, uncounted, in the span beyond it.
    """
    due = participants.select("player", "match_id").where("player is not null").distinct().join(session_starts(sessions), "match_id")
    reach = max_hours * _HOUR
    at = F.unix_micros("started_at")
    spans = F.array_distinct(F.array(F.floor((at - reach) / _SPAN), F.floor((at + reach) / _SPAN)))
    # Each window sorts a task's rows again, so tasks are kept small whatever the number of sessions.
    tasks = sessions.count() // _SESSIONS + 1
    rows = due.select("*", at.alias("at"), F.explode(spans).alias("span")).repartition(tasks, "player", "span")

    own = Window.partitionBy("player", "span")
    near = F.count(F.lit(1)).over(own.orderBy("at").rangeBetween(-reach, reach))
    same_match = F.count(F.lit(1)).over(Window.partitionBy("player", "span", "match_id").orderBy("at").rangeBetween(-reach, reach))

    def last_of_another_match(*order: Column) -> Column:
        """Time and match of the last row before this one in ``order`` that belongs to another match."""
        ordered = own.orderBy(*order, "session")
        before = F.lag("match_id").over(ordered)
        return F.when(before != F.col("match_id"), F.struct(F.lag("at").over(ordered).alias("other_at"), before.alias("other")))

    # Falling ids, so that of matches that begin together the smallest comes last.
    orders = {"earlier": (F.col("at"), F.col("match_id").desc()), "later": (F.col("at").desc(), F.col("match_id").desc())}
    rows = rows.withColumns({"clashes": near - same_match, "together": F.min("match_id").over(Window.partitionBy("player", "span", "at")),
                             **{k: last_of_another_match(*o) for k, o in orders.items()}})
    rows = rows.withColumns({k: F.last(k, ignorenulls=True).over(own.orderBy(*o, "session")) for k, o in orders.items()})
    distance = lambda k: F.when(F.col(k).isNotNull(), F.struct(F.abs(F.col(k)["other_at"] - F.col("at")).alias("gap"), F.col(k)["other"].alias("other")))
    nearest = F.when(F.col("together") != F.col("match_id"), F.col("together")).otherwise(F.least(distance("earlier"), distance("later"))["other"])
    return rows.where((F.col("clashes") > 0) & (F.col("span") == F.floor(F.col("at") / _SPAN))).select(
        "player", "match_id", "session", "started_at", "clashes", nearest.alias("nearest_match_id"))


def busy_spells(participants: DataFrame, sessions: DataFrame, rest_days: int = 7) -> DataFrame:
    """Each player's spells of play without ``rest_days`` days between one session and the next.

    One row per spell: its first and last session's time, and how many matches and sessions it holds.
    """
    due = participants.select("player", "match_id").where("player is not null").distinct().join(session_starts(sessions), "match_id")
    spell = F.session_window("started_at", f"{rest_days} days")
    return due.groupBy("player", spell.alias("spell")).agg(
        F.min("started_at").alias("first_session"), F.max("started_at").alias("last_session"),
        F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("sessions")).drop("spell")


def event_calendar(tournaments: DataFrame, matches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every event's first and last day of play, number of days played and place among the events of its year.

    Days are UTC days on which a session of one of the event's current matches began. Events are placed by last day, then first
    day, then id; one without a year or a day of play has no place.
    """
    played = sessions.where("started_at is not null").select("match_id", utc_day("started_at").alias("day")).distinct()
    days = played.join(current_matches(matches).select("match_id", "tournament_id"), "match_id").select("tournament_id", "day").distinct()
    span = days.groupBy("tournament_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("playing_days"))
    events = tournaments.where(F.col("id") != UNATTRIBUTED_EVENT).select(
        F.col("id").alias("tournament_id"), F.col("name").alias("tournament_name"), "year", "status").join(span, "tournament_id", "left")

    # Events are ranked among those that end on the same day, after the number that ended earlier: no task holds a whole year.
    placed = F.col("year").isNotNull() & F.col("last_day").isNotNull()
    ended = events.where(placed).groupBy("year", "last_day").agg(F.count(F.lit(1)).alias("ended"))
    before = Window.partitionBy("year").orderBy("last_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ended.select("year", "last_day", F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("earlier"))
    same_day = F.row_number().over(Window.partitionBy("year", "last_day").orderBy("first_day", "tournament_id"))
    return events.withColumn("same_day", F.when(placed, same_day)).join(earlier, ["year", "last_day"], "left").select(
        "tournament_id", "tournament_name", "year", "status", "first_day", "last_day",
        F.coalesce("playing_days", F.lit(0)).alias("playing_days"), (F.col("earlier") + F.col("same_day")).cast("int").alias("place_in_year"))
