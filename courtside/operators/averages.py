"""The dashboard's averages for every player at once: season, home/away, last five, per opponent.

All are grouped aggregations with map-side partial sums (exact integers), so a hot player or
team costs one partial row per partition before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import home_away_flag, season_label
from courtside.functions.means import stat_means, stat_sums
from courtside.operators.gamelog import games_since, last_n_rows, player_game_log
from courtside.schema import DEFAULT_SINCE, LAST_N


def grouped_means(rows: DataFrame, keys: list[str], games: str | None = None) -> DataFrame:
    """Rounded means of the 20 stats per group; `games` names an optional row count."""
    aggs = stat_sums()
    if games:
        aggs = [F.count(F.lit(1)).alias(games)] + aggs
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *([games] if games else []), *stat_means())


def season_averages(logs: DataFrame, since: _dt.date | str | None = DEFAULT_SINCE) -> DataFrame:
    """Each player's means over every game since `since`."""
    return grouped_means(games_since(logs, since), ["person_id"])


def home_away_averages(logs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Means per player and venue; a venue with no games has no row."""
    rows = games_since(logs, since).withColumn("home_away", home_away_flag())
    return grouped_means(rows, ["person_id", "home_away"])


def last_n_averages(logs: DataFrame, since=DEFAULT_SINCE, n: int = LAST_N) -> DataFrame:
    """Means over each player's n newest games since `since` (fewer if fewer exist)."""
    rows = last_n_rows(games_since(logs, since), n)
    return grouped_means(rows, ["person_id"], games="games")


def opponent_averages(logs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Games played and means per player and opponent; rows without minutes count as games."""
    log = player_game_log(logs, since, rank=False).filter(F.col("opponent_tricode").isNotNull())
    return grouped_means(log, ["person_id", "opponent_tricode"], games="games_played")


def opponents_faced(logs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Each player's distinct opponents, numbered in ascending binary order."""
    log = player_game_log(logs, since, rank=False)
    distinct = log.filter(F.col("opponent_tricode").isNotNull()).select("person_id", "opponent_tricode").distinct()
    w = Window.partitionBy("person_id").orderBy("opponent_tricode")
    return distinct.withColumn("opponent_order", F.row_number().over(w).cast("int"))


def player_season_averages(logs: DataFrame) -> DataFrame:
    """Games and means per player and season over the whole stored history."""
    rows = logs.filter(F.col("game_date").isNotNull()).withColumn("season", season_label("game_date"))
    return grouped_means(rows, ["person_id", "season"], games="games")
