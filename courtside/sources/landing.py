"""Readers for landed inputs and the stored table, each with an explicit schema.

Paths are arguments; a folder of tables is read with `table_path(folder, name)`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schema import (
    GAME_INDEX_SCHEMA,
    GAME_LOG_COLUMNS,
    GAME_LOG_SCHEMA,
    PAYLOAD_ROW_SCHEMA,
    SEARCH_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_game_index(spark: SparkSession, path: str) -> DataFrame:
    """The landed game list, upper-case column names as landed."""
    return spark.read.schema(GAME_INDEX_SCHEMA).parquet(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed box scores: (game_id, payload text, landed_at)."""
    return spark.read.schema(PAYLOAD_ROW_SCHEMA).parquet(path)


def read_searches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_SCHEMA).parquet(path)


def read_game_logs(spark: SparkSession, path: str) -> DataFrame:
    """A game-log table stored as Parquet, with the declared 38-column schema."""
    return spark.read.schema(GAME_LOG_SCHEMA).parquet(path).select(*GAME_LOG_COLUMNS)


def scan_game_logs(
    logs: DataFrame,
    person_id: int | None = None,
    since: _dt.date | str | None = None,
) -> DataFrame:
    """Stored rows of one player from an inclusive date, parameters bound as literals.

    Both predicates reach the Parquet scan as pushed filters; NULL dates drop out.
    """
    out = logs
    if person_id is not None:
        out = out.filter(F.col("person_id") == F.lit(int(person_id)).cast("long"))
    if since is not None:
        out = out.filter(F.col("game_date") >= F.lit(since).cast("date"))
    return out
