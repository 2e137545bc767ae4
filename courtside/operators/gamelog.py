"""The player game log: every player's games since a date, newest first, with opponent.

This is the dashboard's central view; the averages are computed from it. The dashboard shows
one player at a time; here every player is answered at once and a player is an optional
filter, applied only after the opponent rule has seen the other players' rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import minutes_played
from courtside.operators.matchups import opponent_of, with_tricodes
from courtside.schema import DEFAULT_SINCE, LAST_N

# Stat columns of the game log, in display order.
GAME_LOG_STATS = [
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

GAME_LOG_VIEW_COLUMNS = (
    ["person_id", "game_id", "game_date", "team", "opponent_tricode", "team_id", "home_team_id", "minutes"]
    + GAME_LOG_STATS
    + ["minutes_pg", "game_rank"]
)


def games_since(logs: DataFrame, since: _dt.date | str | None = DEFAULT_SINCE) -> DataFrame:
    """Rows dated on or after `since` (inclusive); NULL dates drop out. Reaches the scan."""
    if since is None:
        return logs.filter(F.col("game_date").isNotNull())
    return logs.filter(F.col("game_date") >= F.lit(since).cast("date"))


def newest_first():
    """The game-log order: newest game_date first, ties by game_id descending."""
    return [F.col("game_date").desc_nulls_last(), F.col("game_id").desc()]


def with_game_rank(rows: DataFrame, name: str = "game_rank") -> DataFrame:
    """Number each player's rows from 1, newest game_date first, ties by game_id descending.

    Two levels, so that a player holding a large share of all rows never lands in one task:
    per (player, date) counts are ranked over the player's dates (bounded by the calendar,
    whatever the row count), and rows are numbered within (player, date) on top of the count
    of newer rows. `rows` must have non-NULL game_date (every game-log view filters them
    out); the join back is then a plain equi-join whose partitioning by (player, date) the
    numbering window reuses, so the rows are shuffled once.
    """
    per_day = rows.groupBy(F.col("person_id").alias("_d_person"), F.col("game_date").alias("_d_date")).agg(
        F.count(F.lit(1)).alias("_day_rows")
    )
    newer = Window.partitionBy("_d_person").orderBy(F.col("_d_date").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.withColumn("_newer_rows", F.coalesce(F.sum("_day_rows").over(newer), F.lit(0)))
    joined = rows.join(
        per_day,
        (F.col("person_id") == F.col("_d_person")) & (F.col("game_date") == F.col("_d_date")),
        "inner",
    ).drop("_d_person", "_d_date", "_day_rows")
    within = Window.partitionBy("person_id", "game_date").orderBy(F.col("game_id").desc())
    return joined.withColumn(
        name, (F.col("_newer_rows") + F.row_number().over(within)).cast("int")
    ).drop("_newer_rows")


def player_game_log(
    logs: DataFrame,
    since: _dt.date | str | None = DEFAULT_SINCE,
    person_id: int | None = None,
    rank: bool = True,
) -> DataFrame:
    """Game log of every player (or one) since `since`: opponent, decimal minutes and rank.

    The date predicate is on a key the opponent rule groups by, so it is applied to both
    the rows and the lookup and reaches the scan; the player filter is not. Views that do not
    need the newest-first rank pass rank=False and skip its join.
    """
    dated = games_since(logs, since)
    rows = dated
    if person_id is not None:
        rows = rows.filter(F.col("person_id") == F.lit(int(person_id)).cast("long"))
    rows = rows.select(
        "person_id", "game_id", "game_date", "team_tricode", "team_id", "home_team_id", "away_team_id",
        "minutes", *GAME_LOG_STATS,
    )
    if rank:
        # The rank depends on the player's own rows only, so it is taken before the
        # opponent join and its per-day counts read just two columns of the scan.
        rows = with_game_rank(rows)
    with_codes = with_tricodes(rows, dated)
    log = with_codes.select(
        "person_id",
        "game_id",
        "game_date",
        F.col("team_tricode").alias("team"),
        opponent_of().alias("opponent_tricode"),
        "team_id",
        "home_team_id",
        "minutes",
        *GAME_LOG_STATS,
        minutes_played("minutes").alias("minutes_pg"),
        *(["game_rank"] if rank else []),
    )
    return log.select(*GAME_LOG_VIEW_COLUMNS) if rank else log


def last_n_rows(rows: DataFrame, n: int = LAST_N, name: str = "game_rank") -> DataFrame:
    """Each player's n newest rows (unplayed games included), with their rank.

    A rank filter over row_number lets Spark keep only n rows per player on each side of
    the shuffle (WindowGroupLimit), so a hot player costs n rows per partition.
    """
    w = Window.partitionBy("person_id").orderBy(*newest_first())
    return rows.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def last_n_games(logs: DataFrame, since=DEFAULT_SINCE, n: int = LAST_N) -> DataFrame:
    rows = games_since(logs, since).select("person_id", "game_id", "game_date")
    return last_n_rows(rows, n).select("person_id", "game_id", "game_date", "game_rank")


def player_games_since(logs: DataFrame, person_id: int, since=DEFAULT_SINCE) -> DataFrame:
    """One player's game-log rows from an inclusive date; opponents still use all rows."""
    log = player_game_log(logs, since, person_id=person_id)
    return log.select("person_id", "game_id", "game_date", "opponent_tricode", "points", "game_rank")


def games_vs_opponent(log: DataFrame, opponent: str) -> DataFrame:
    """Rows of a game log against one opponent tricode, compared exactly."""
    return log.filter(F.col("opponent_tricode") == F.lit(opponent))


def team_tricode_of(logs: DataFrame, team_id: int) -> DataFrame:
    """The distinct non-NULL tricodes stored for one team id (one row per tricode)."""
    return (
        logs.filter((F.col("team_id") == F.lit(int(team_id)).cast("long")) & F.col("team_tricode").isNotNull())
        .select(F.col("team_tricode").alias("opponent_tricode"))
        .distinct()
    )


def games_vs_team(logs: DataFrame, team_id: int, since=DEFAULT_SINCE) -> DataFrame:
    """Every player's game-log rows against the team `team_id`, by that team's tricode.

    The tricode is resolved by a semi-join with the team's distinct stored tricodes, so the
    driver never looks at the data.
    """
    log = player_game_log(logs, since)
    codes = team_tricode_of(logs, team_id)
    return log.join(F.broadcast(codes), "opponent_tricode", "left_semi").select(
        "person_id", "game_id", "game_date", "opponent_tricode", "points", "game_rank"
    )
