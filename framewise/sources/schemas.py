"""Declared schemas of the raw result tables.

Every reader in the library applies these schemas explicitly, so a file with
extra columns or a wrong type fails loudly instead of being inferred.
"""

from pyspark.sql import types as T

PLAYERS = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("country", T.StringType()),
])

TOURNAMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("tournament_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("player1_name", T.StringType()),
    T.StructField("player2_name", T.StringType()),
    T.StructField("score1", T.IntegerType()),
    T.StructField("score2", T.IntegerType()),
    T.StructField("match_date", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCORES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("frame", T.IntegerType()),
    T.StructField("player", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("breaks_50plus_str", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SESSIONS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("session", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("table_no", T.IntegerType()),
])

SCHEMAS = {
    "players": PLAYERS,
    "tournaments": TOURNAMENTS,
    "matches": MATCHES,
    "scores": SCORES,
    "sessions": SESSIONS,
}

# The columns that identify one frame-side row of the score feed; rows equal
# in all of them are repeats of one delivery.
SCORE_ROW_KEY = ["match_id", "frame", "player", "score", "breaks_50plus_str"]

# Every column of a match row except its delivery time.
MATCH_FIELDS = [f.name for f in MATCHES.fields]
