"""Schemas, stat lists and display labels shared by every job.

The stored table is the player game log: one row per (game_id, person_id), 38 columns.
Landed inputs are the game listing, the raw box-score payloads and the name-search log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Percentages are stored exactly; NUMERIC without precision would truncate 0.456 to 0.
PCT = T.DecimalType(10, 6)

# The stored game-log table, column by column, in stored order.
GAME_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("game_id", T.StringType()),
    ("game_date", T.DateType()),
    ("away_team_id", T.LongType()),
    ("home_team_id", T.LongType()),
    ("team_id", T.LongType()),
    ("team_name", T.StringType()),
    ("team_city", T.StringType()),
    ("team_tricode", T.StringType()),
    ("team_slug", T.StringType()),
    ("person_id", T.LongType()),
    ("first_name", T.StringType()),
    ("family_name", T.StringType()),
    ("name_i", T.StringType()),
    ("player_slug", T.StringType()),
    ("position", T.StringType()),
    ("comment", T.StringType()),
    ("jersey_num", T.StringType()),
    ("minutes", T.StringType()),
    ("field_goals_made", T.IntegerType()),
    ("field_goals_attempted", T.IntegerType()),
    ("field_goals_percentage", PCT),
    ("three_pointers_made", T.IntegerType()),
    ("three_pointers_attempted", T.IntegerType()),
    ("three_pointers_percentage", PCT),
    ("free_throws_made", T.IntegerType()),
    ("free_throws_attempted", T.IntegerType()),
    ("free_throws_percentage", PCT),
    ("rebounds_offensive", T.IntegerType()),
    ("rebounds_defensive", T.IntegerType()),
    ("rebounds_total", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("steals", T.IntegerType()),
    ("blocks", T.IntegerType()),
    ("turnovers", T.IntegerType()),
    ("fouls_personal", T.IntegerType()),
    ("points", T.IntegerType()),
    ("plus_minus_points", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
]

GAME_LOG_KEY = ("game_id", "person_id")

GAME_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable=n not in GAME_LOG_KEY) for n, t in GAME_LOG_FIELDS]
)
GAME_LOG_COLUMNS = [n for n, _ in GAME_LOG_FIELDS]

# One player line inside a box-score payload: every stored column but game_date and
# created_at. person_id arrives as text because team-total lines carry "" or "0".
BOX_SCORE_LINE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n == "person_id" else t)
        for n, t in GAME_LOG_FIELDS
        if n not in ("game_date", "created_at")
    ]
)
BOX_SCORE_LINE_COLUMNS = [f.name for f in BOX_SCORE_LINE_SCHEMA.fields]

# The landed game list, one row per team per game, upper-case names as landed.
GAME_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("GAME_ID", T.StringType()),
        T.StructField("GAME_DATE", T.StringType()),
        T.StructField("LEAGUE_ID", T.StringType()),
        T.StructField("SEASON_ID", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("TEAM_ABBREVIATION", T.StringType()),
        T.StructField("TEAM_NAME", T.StringType()),
        T.StructField("MATCHUP", T.StringType()),
    ]
)

# Landed box scores: the requested id, the raw payload text, and the landing time.
PAYLOAD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Logged name searches from the player search box.
SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("since_date", T.DateType()),
        T.StructField("searched_at", T.TimestampType()),
    ]
)

# The 20 dashboard stats, in display order.
STAT_COLS = [
    "minutes_pg",
    "points",
    "field_goals_made",
    "field_goals_attempted",
    "field_goals_percentage",
    "three_pointers_made",
    "three_pointers_attempted",
    "three_pointers_percentage",
    "free_throws_made",
    "free_throws_attempted",
    "free_throws_percentage",
    "rebounds_offensive",
    "rebounds_defensive",
    "rebounds_total",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "fouls_personal",
    "plus_minus_points",
]

# Short display labels of the 20 stats, in the same order as STAT_COLS.
STAT_LABELS = {
    "minutes_pg": "Minutes",
    "points": "Points",
    "field_goals_made": "FGM",
    "field_goals_attempted": "FGA",
    "field_goals_percentage": "FG%",
    "three_pointers_made": "3PM",
    "three_pointers_attempted": "3PA",
    "three_pointers_percentage": "3P%",
    "free_throws_made": "FTM",
    "free_throws_attempted": "FTA",
    "free_throws_percentage": "FT%",
    "rebounds_offensive": "OREB",
    "rebounds_defensive": "DREB",
    "rebounds_total": "REB",
    "assists": "AST",
    "steals": "STL",
    "blocks": "BLK",
    "turnovers": "TO",
    "fouls_personal": "PF",
    "plus_minus_points": "+/-",
}

PERCENT_STATS = (
    "field_goals_percentage",
    "three_pointers_percentage",
    "free_throws_percentage",
)

# Game-log report column titles that differ from the title-cased column name.
REPORT_TITLES = {
    "Game Date": "Date",
    "Opponent Tricode": "Opponent",
    "Minutes Pg": "Minutes",
    "Field Goals Made": "FGM",
    "Field Goals Attempted": "FGA",
    "Field Goals Percentage": "FG%",
    "Three Pointers Made": "3PM",
    "Three Pointers Attempted": "3PA",
    "Three Pointers Percentage": "3P%",
    "Free Throws Made": "FTM",
    "Free Throws Attempted": "FTA",
    "Free Throws Percentage": "FT%",
    "Rebounds Offensive": "OREB",
    "Rebounds Defensive": "DREB",
    "Rebounds Total": "REB",
    "Assists": "AST",
    "Steals": "STL",
    "Blocks": "BLK",
    "Turnovers": "TO",
    "Fouls Personal": "PF",
    "Plus Minus Points": "+/-",
}

# Stored text lengths, in characters; a longer value fails the load.
LENGTH_LIMITS = {
    "game_id": 50,
    "team_name": 255,
    "team_city": 100,
    "team_tricode": 10,
    "team_slug": 50,
    "first_name": 255,
    "family_name": 255,
    "name_i": 255,
    "player_slug": 255,
    "position": 10,
    "jersey_num": 25,
    "minutes": 20,
}

# The dashboard's default "since" date: the first day of the 2025-26 season.
DEFAULT_SINCE = _dt.date(2025, 10, 21)

MAIN_LEAGUE = "00"
LAST_N = 5
