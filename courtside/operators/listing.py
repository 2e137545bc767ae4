"""The landed game list: one league and season, parsed dates, and the games a load selects."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import parse_game_date


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column renamed to its lower-case name; values and repeats unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def season_listing(games: DataFrame, league: str, season_id: str | None) -> DataFrame:
    """Listing rows of one league (and season, unless None) with parsed dates.

    Columns: game_id, game_date_text (as landed), game_date (parsed), league_id.
    Exact repeats stay.
    """
    rows = games.filter(F.col("LEAGUE_ID") == F.lit(league))
    if season_id is not None:
        rows = rows.filter(F.col("SEASON_ID") == F.lit(season_id))
    return rows.select(
        F.col("GAME_ID").alias("game_id"),
        F.col("GAME_DATE").alias("game_date_text"),
        parse_game_date("GAME_DATE").alias("game_date"),
        F.col("LEAGUE_ID").alias("league_id"),
    )


def _as_date(d: _dt.date | str) -> Column:
    return F.lit(d).cast("date")


def completed_games(listing: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Listing rows dated strictly before `as_of`; NULL or unparseable dates drop out."""
    return listing.filter(F.col("game_date") < _as_date(as_of)).select("game_id", "game_date")


def new_games(listing: DataFrame, start: _dt.date | str | None | Column, as_of: _dt.date | str) -> DataFrame:
    """Listing rows with start <= date < as_of; no lower bound when start is None.

    `start` may be a Column (e.g. the table's mark + 1 day from a one-row DataFrame joined in)
    or a value.
    """
    rows = listing.filter(F.col("game_date") < _as_date(as_of))
    if start is not None:
        bound = start if isinstance(start, Column) else _as_date(start)
        rows = rows.filter(F.col("game_date") >= bound)
    return rows.select("game_id", "game_date")


def new_games_after(listing: DataFrame, mark: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Listing rows after a mark given as a one-row DataFrame (column `mark`), before `as_of`.

    The mark is a scalar subquery, evaluated once; a NULL mark keeps the whole season.
    """
    value = mark.select("mark").scalar()
    rows = listing.filter(F.col("game_date") < _as_date(as_of))
    rows = rows.filter(value.isNull() | (F.col("game_date") >= F.date_add(value, 1)))
    return rows.select("game_id", "game_date")


def new_games_after_mark(listing: DataFrame, logs: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Listing rows after the stored high-water mark and before `as_of`.

    The mark is a scalar subquery, evaluated once and never collected by this code;
    a NULL mark (absent, empty or undated table) keeps the whole season.
    """
    mark = logs.agg(F.max("game_date")).scalar()
    rows = listing.filter(F.col("game_date") < _as_date(as_of))
    rows = rows.filter(mark.isNull() | (F.col("game_date") >= F.date_add(mark, 1)))
    return rows.select("game_id", "game_date")


def distinct_games(selected: DataFrame) -> DataFrame:
    """One row per game id the load will fetch."""
    return selected.select("game_id").distinct()


def distinct_game_dates(selected: DataFrame) -> DataFrame:
    """The date lookup of the load: distinct (game_id, game_date) pairs."""
    return selected.select("game_id", "game_date").distinct()


def load_window(logs: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row: start_date = mark + 1 day (NULL: no lower bound) and end_date = as_of."""
    return logs.agg(F.max("game_date").alias("_mark")).select(
        F.date_add("_mark", 1).alias("start_date"), _as_date(as_of).alias("end_date")
    )
