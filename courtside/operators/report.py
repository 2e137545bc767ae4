"""Report layouts: long labelled averages and the titled game-log table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import home_away_flag
from courtside.functions.means import stat_means, stat_sums, sum_columns
from courtside.operators.gamelog import player_game_log
from courtside.schema import DEFAULT_SINCE, LAST_N, REPORT_TITLES, STAT_COLS, STAT_LABELS


def _long_stats(keys: list[str]) -> Column:
    """One struct per stat (order, name, label, value) for inline()."""
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stat_order"),
                F.lit(s).alias("stat"),
                F.lit(STAT_LABELS[s]).alias("label"),
                F.col(s).alias("avg"),
            )
            for i, s in enumerate(STAT_COLS)
        ]
    )


def stats_long(means: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Wide means to one row per key and stat, in display order; NULL means are kept."""
    keys = keys or ["person_id"]
    return means.select(*keys, F.inline(_long_stats(keys))).select(
        *keys, F.col("stat_order").cast("int"), "stat", "label", "avg"
    )


def label_stats(means: DataFrame) -> DataFrame:
    """Wide means with each stat column renamed to its short label."""
    return means.withColumnsRenamed({s: STAT_LABELS[s] for s in STAT_COLS if s in means.columns})


def dashboard_averages_long(logs: DataFrame, since=DEFAULT_SINCE, n: int = LAST_N) -> DataFrame:
    """The four dashboard views (season, home/away, last n, per opponent) in one long table.

    Rows are summed once per player, venue, opponent and whether they are among the last n. These sums,
    not the rows, are then copied to the views they belong to and added up.
    """
    log = player_game_log(logs, since)
    parts = log.groupBy("person_id", "opponent_tricode", home_away_flag().alias("home_away"), (F.col("game_rank") <= n).alias("recent")).agg(
        F.count(F.lit(1)).alias("games"), *stat_sums()
    )
    views = F.array(
        F.struct(F.lit("season").alias("view"), F.lit("").alias("grp")),
        F.struct(F.lit("home_away").alias("view"), F.col("home_away").alias("grp")),
        F.when(F.col("recent"), F.struct(F.lit("last_5").alias("view"), F.lit("").alias("grp"))),
        F.when(
            F.col("opponent_tricode").isNotNull(),
            F.struct(F.lit("opponent").alias("view"), F.col("opponent_tricode").alias("grp")),
        ),
    )
    counted = ["games", *sum_columns()]
    fanned = parts.select("person_id", *counted, F.explode(F.array_compact(views)).alias("_v")).select("person_id", "_v.view", "_v.grp", *counted)
    keys = ["person_id", "view", "grp"]
    means = fanned.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counted)).select(*keys, "games", *stat_means())
    return stats_long(means, keys + ["games"]).select(
        "person_id", "view", "grp", "stat_order", "stat", "label", "games", "avg"
    )


def _title(name: str) -> str:
    titled = name.replace("_", " ").title()
    return REPORT_TITLES.get(titled, titled)


def game_log_report(log: DataFrame) -> DataFrame:
    """The game-log table as displayed: ids and minutes text hidden, titled columns.

    person_id and game_rank stay as keys so that many players can share one report.
    """
    shown = [c for c in log.columns if c not in ("team_id", "home_team_id", "minutes", "game_id", "person_id", "game_rank")]
    return log.select("person_id", "game_rank", *[F.col(c).alias(_title(c)) for c in shown])
