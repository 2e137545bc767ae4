"""Jobs about games to come, over a folder of tables: previews, projections and how good these were."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import averages, outlook
from courtside.plans.ingest import RUN_AS_OF, RUN_LOADED_AT
from courtside.schema import DEFAULT_SINCE
from courtside.sources.landing import read_game_index, read_game_logs, read_payloads, table_path
from courtside.streaming.available import decide, listed_dates


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_game_logs(spark, table_path(folder, "game_logs")), read_game_index(spark, table_path(folder, "game_index"))


def game_previews(spark: SparkSession, folder: str, *, as_of: _dt.date = RUN_AS_OF, since=DEFAULT_SINCE) -> DataFrame:
    """Each expected player's averages side by side, before every game from `as_of` on."""
    return outlook.game_previews(*_tables(spark, folder), as_of, since)


def player_projections(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """Projected minutes, points, rebounds and assists in every game after the newest stored one."""
    return outlook.player_projections(*_tables(spark, folder), since)


def projection_errors(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """The projections' errors on landed games, beside those of the plain averages."""
    logs, games = _tables(spark, folder)
    landed = decide(read_payloads(spark, table_path(folder, "box_score_payloads")), listed_dates(games), RUN_LOADED_AT)[0]
    return outlook.projection_errors(outlook.player_projections(logs, games, since), averages.season_averages(logs, since), landed)
