"""Read-only jobs of the load over a folder of tables: the selection, the decoding, the checks
and the reports of a run, without writing anything. Each takes (spark, folder) plus keyword
parameters; the defaults reproduce the daily run of 2026-02-01 at 13:00 (the loader runs once
a day at 13:00) for the main league and the season that date falls in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import decode as dec
from courtside.operators import listing as lst
from courtside.operators import teams
from courtside.operators.validate import key_conflicts as key_conflicts_op
from courtside.operators.validate import length_violations
from courtside.plans import loading
from courtside.schema import MAIN_LEAGUE
from courtside.sources import landing
from courtside.streaming.available import listed_dates

# The run the jobs reproduce by default.
RUN_AS_OF = _dt.date(2026, 2, 1)
RUN_LOADED_AT = _dt.datetime(2026, 2, 1, 13, 0, 0)


def _settings(as_of=RUN_AS_OF, loaded_at=RUN_LOADED_AT, league=MAIN_LEAGUE, season_id=None) -> loading.LoadSettings:
    return loading.LoadSettings(as_of=as_of, loaded_at=loaded_at, league=league, season_id=season_id)


def _games(spark, folder):
    return landing.read_game_index(spark, landing.table_path(folder, "game_index"))


def _payloads(spark, folder):
    return landing.read_payloads(spark, landing.table_path(folder, "box_score_payloads"))


def _logs(spark, folder):
    return landing.read_game_logs(spark, landing.table_path(folder, "game_logs"))


def read_game_index(spark: SparkSession, folder: str, *, league: str = MAIN_LEAGUE, as_of=RUN_AS_OF) -> DataFrame:
    s = _settings(as_of=as_of, league=league)
    return lst.season_listing(_games(spark, folder), s.league, s.season)


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    return lst.lowercase_columns(_games(spark, folder))


def parse_game_date(spark: SparkSession, folder: str) -> DataFrame:
    texts = _games(spark, folder).select(F.col("GAME_DATE").alias("game_date_text")).distinct()
    return texts.select("game_date_text", lst.parse_game_date("game_date_text").alias("game_date"))


def completed_games(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return loading.selected_listing(_games(spark, folder), _settings(as_of=as_of))


def new_games(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return loading.selected_listing(_games(spark, folder), _settings(as_of=as_of), since_mark_of=_logs(spark, folder))


def distinct_games(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return lst.distinct_games(completed_games(spark, folder, as_of=as_of))


def distinct_game_dates(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return lst.distinct_game_dates(completed_games(spark, folder, as_of=as_of))


def pending_box_scores(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return dec.pending_box_scores(_payloads(spark, folder), distinct_games(spark, folder, as_of=as_of))


def read_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    return dec.read_box_scores(_payloads(spark, folder))


def _all_decoded(spark, folder):
    return dec.decode(dec.newest_landings(_payloads(spark, folder)))


def flatten_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    return dec.flatten_box_scores(_all_decoded(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed player line, corrections and repeats included."""
    return dec.union_batches(_payloads(spark, folder))


def valid_player_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = dec.valid_player_rows(flatten_box_scores(spark, folder))
    return rows.select("requested_game_id", "side", "game_id", "person_id", "first_name", "family_name")


def valid_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dec.valid_game_rows(valid_player_rows(spark, folder))


def attach_game_date(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    rows = valid_game_rows(spark, folder)
    dated = dec.attach_game_date(rows, distinct_game_dates(spark, folder, as_of=as_of))
    return dated.select("requested_game_id", "side", "game_id", "person_id", "game_date")


def full_load_batch(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF, loaded_at=RUN_LOADED_AT) -> DataFrame:
    """The full load's 38-column batch before validation, without writing it."""
    s = _settings(as_of=as_of, loaded_at=loaded_at)
    selected = loading.selected_listing(_games(spark, folder), s)
    return loading.batch_rows(loading.decoded_selection(selected, _payloads(spark, folder)), selected, s.loaded_at)


def conform_game_logs(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return length_violations(full_load_batch(spark, folder, as_of=as_of))


def key_conflicts(spark: SparkSession, folder: str, *, league: str = MAIN_LEAGUE, loaded_at=RUN_LOADED_AT) -> DataFrame:
    """Keys of every decodable landed row (as the stream load decodes them, before skipping
    stored keys) that repeat in the batch or are already stored."""
    listed = listed_dates(_games(spark, folder), league, one_date=False)
    known = _all_decoded(spark, folder).join(listed.select("game_id").distinct(), "game_id", "left_semi")
    dated = dec.attach_game_date(dec.valid_game_rows(dec.valid_player_rows(dec.flatten_box_scores(known))), listed)
    return key_conflicts_op(dec.to_game_logs(dated, loaded_at), _logs(spark, folder))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).agg(F.max("game_date").alias("mark"))


def load_window(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    return lst.load_window(_logs(spark, folder), as_of)


def failed_games(spark: SparkSession, folder: str, *, as_of=RUN_AS_OF) -> DataFrame:
    games = _games(spark, folder)
    selected = loading.selected_listing(games, _settings(as_of=as_of))
    return loading.failed_games(games, _payloads(spark, folder), selected)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_summary(_logs(spark, folder))


def approx_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loading.approx_load_summary(_logs(spark, folder))


def late_landings(spark: SparkSession, folder: str, *, league: str = MAIN_LEAGUE) -> DataFrame:
    return loading.late_landings(_games(spark, folder), _payloads(spark, folder), _logs(spark, folder), league)


def team_game_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's summed player lines, and how many stats its total line contradicts."""
    return teams.team_game_totals(flatten_box_scores(spark, folder))


def stat_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each contradicted stat with its sum and the stated value."""
    return teams.stat_differences(flatten_box_scores(spark, folder))


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses, points and position of every team, per league and season."""
    return teams.season_standings(team_game_totals(spark, folder), _games(spark, folder))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's average winning margin, adjusted for the strength of the opponents it met."""
    return teams.team_ratings(team_game_totals(spark, folder), _games(spark, folder))
