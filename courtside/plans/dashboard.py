"""Dashboard jobs over a folder of tables: each reads the stored game logs and answers for
every player at once. Every job takes (spark, folder) plus keyword parameters with the
dashboard's defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.columns import (
    default_position as default_position_col,
    home_away_flag as home_away_flag_col,
    minutes_played as minutes_played_col,
    round_stat,
    season_label as season_label_col,
    search_name as search_name_col,
)
from courtside.operators import averages, form, gamelog, matchups, report, similar
from courtside.schema import DEFAULT_SINCE
from courtside.sources.landing import read_game_logs, scan_game_logs as scan, table_path

# The team whose tricode picks the opponent of games_vs_opponent by default.
DEFAULT_OPPONENT_TEAM_ID = 1690000001
# The player of the single-player views by default.
DEFAULT_PERSON_ID = 100001


def game_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_game_logs(spark, table_path(folder, "game_logs"))


def season_averages(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return averages.season_averages(game_logs(spark, folder), since)


def home_away_averages(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return averages.home_away_averages(game_logs(spark, folder), since)


def last_n_averages(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE, n: int = 5) -> DataFrame:
    return averages.last_n_averages(game_logs(spark, folder), since, n)


def opponent_averages(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return averages.opponent_averages(game_logs(spark, folder), since)


def opponents_faced(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return averages.opponents_faced(game_logs(spark, folder), since)


def player_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    return averages.player_season_averages(game_logs(spark, folder))


def stats_long(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return report.stats_long(averages.season_averages(game_logs(spark, folder), since))


def label_stats(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """Season averages with the 20 stat columns named by their short display labels."""
    return report.label_stats(averages.season_averages(game_logs(spark, folder), since))


def dashboard_averages_long(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return report.dashboard_averages_long(game_logs(spark, folder), since)


def player_game_log(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return gamelog.player_game_log(game_logs(spark, folder), since)


def game_log_columns(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """The dashboard's 25 game-log columns (date, team, opponent, ids, minutes text and the 19
    stats) for every player since `since`, keyed by person_id and game_id."""
    log = gamelog.player_game_log(game_logs(spark, folder), since, rank=False)
    return log.drop("minutes_pg")


def order_game_log(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """Every player's game log, sorted by player and newest game first (a distributed sort)."""
    log = gamelog.player_game_log(game_logs(spark, folder), since)
    return log.orderBy("person_id", "game_rank")


def order_opponents(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    """Each player's opponents in ascending tricode order, sorted."""
    return averages.opponents_faced(game_logs(spark, folder), since).orderBy("person_id", "opponent_order")


def game_log_report(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE) -> DataFrame:
    return report.game_log_report(gamelog.player_game_log(game_logs(spark, folder), since))


def games_vs_opponent(
    spark: SparkSession, folder: str, *, team_id: int = DEFAULT_OPPONENT_TEAM_ID, since=DEFAULT_SINCE
) -> DataFrame:
    return gamelog.games_vs_team(game_logs(spark, folder), team_id, since)


def last_n_games(spark: SparkSession, folder: str, *, since=DEFAULT_SINCE, n: int = 5) -> DataFrame:
    return gamelog.last_n_games(game_logs(spark, folder), since, n)


def player_games_since(
    spark: SparkSession, folder: str, *, person_id: int = DEFAULT_PERSON_ID, since=DEFAULT_SINCE
) -> DataFrame:
    return gamelog.player_games_since(game_logs(spark, folder), person_id, since)


def scan_game_logs(
    spark: SparkSession, folder: str, *, person_id: int = DEFAULT_PERSON_ID, since=DEFAULT_SINCE
) -> DataFrame:
    return scan(game_logs(spark, folder), person_id, since)


def matchup_tricodes(spark: SparkSession, folder: str) -> DataFrame:
    return matchups.matchup_tricodes(game_logs(spark, folder))


def opponent_tricode(spark: SparkSession, folder: str) -> DataFrame:
    return matchups.opponent_tricode(game_logs(spark, folder))


def matchup_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return matchups.matchup_collisions(game_logs(spark, folder))


def minutes_played(spark: SparkSession, folder: str) -> DataFrame:
    return game_logs(spark, folder).select(
        "game_id", "person_id", "minutes", minutes_played_col("minutes").alias("minutes_pg")
    )


def round_stats(spark: SparkSession, folder: str) -> DataFrame:
    return game_logs(spark, folder).select(
        "game_id",
        "person_id",
        round_stat("field_goals_percentage").alias("fg_pct"),
        round_stat("three_pointers_percentage").alias("three_pct"),
        round_stat("free_throws_percentage").alias("ft_pct"),
    )


def home_away_flag(spark: SparkSession, folder: str) -> DataFrame:
    return game_logs(spark, folder).select("game_id", "person_id", home_away_flag_col().alias("home_away"))


def season_label(spark: SparkSession, folder: str) -> DataFrame:
    dates = game_logs(spark, folder).select("game_date").distinct()
    return dates.select("game_date", season_label_col("game_date").alias("season"))


def search_name(spark: SparkSession, folder: str) -> DataFrame:
    return game_logs(spark, folder).select("game_id", "person_id", search_name_col().alias("search_name"))


def default_position(spark: SparkSession, folder: str) -> DataFrame:
    return game_logs(spark, folder).select("game_id", "person_id", default_position_col().alias("position"))


def player_trends(spark: SparkSession, folder: str, *, n: int = 5) -> DataFrame:
    """Each player's means over the last n games, at every game of the stored history."""
    return form.player_trends(game_logs(spark, folder), n)


def player_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's stays at teams: when they came and left, and how they played there."""
    return form.player_stints(game_logs(spark, folder))


def league_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's season totals of the 20 stats, ranked within the league."""
    return form.league_player_totals(game_logs(spark, folder))


def similar_players(spark: SparkSession, folder: str, *, n: int = 10) -> DataFrame:
    """For every player and season, the n players whose averages were most alike."""
    return similar.similar_players(averages.player_season_averages(game_logs(spark, folder)), n)


def teammate_splits(spark: SparkSession, folder: str) -> DataFrame:
    """How each player does with and without each teammate, per season and team."""
    return form.teammate_splits(game_logs(spark, folder))
