"""Both teams' tricodes for every stored row, taken from the rows of the same date and team.

The dashboard's rule: the home tricode of a row is the greatest tricode among rows of the same
game_date and home_team_id whose team_id is that home team; the away tricode likewise. It
groups by date and team, not by game, so a team with two home games on one date shares one
value, and a NULL date groups like any other date.

Instead of two window passes over the whole table (two full shuffles), the rule is computed
on aggregates: one small lookup per (date, team) side, map-side combined, attached to the
distinct (date, home, away) combinations, which are then joined to the rows once. The lookup
is materialised and counted first: under a row bound it is broadcast, so the rows are not
shuffled for this join at all; beyond it the join is a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import is_home
from courtside.functions.sizing import broadcast_if_small
from courtside.session import checkpoint_root


def side_tricodes(logs: DataFrame) -> DataFrame:
    """(game_date, home_team_id, away_team_id) → home_team_tricode, away_team_tricode.

    The rows are read once, for their distinct (date, home, away, team, tricode): a few for each
    game. Each team's greatest tricode at home and away, and the (date, home, away) combinations
    that look them up, come from that small result.
    Key columns come out renamed (_k_date, _k_home, _k_away) so the lookup joins back to rows
    of the same table without ambiguity.
    """
    checkpoint_root(logs.sparkSession)
    logs = logs.select("game_date", "home_team_id", "away_team_id", "team_id", "team_tricode").distinct().checkpoint()
    per_team = (
        logs.filter(F.col("team_id").isNotNull())
        .groupBy(F.col("game_date").alias("_t_date"), F.col("team_id").alias("_t_team"))
        .agg(
            F.max(F.when(F.col("team_id") == F.col("home_team_id"), F.col("team_tricode"))).alias("_as_home"),
            F.max(F.when(F.col("team_id") == F.col("away_team_id"), F.col("team_tricode"))).alias("_as_away"),
        )
    )
    home = per_team.select(
        F.col("_t_date").alias("_h_date"), F.col("_t_team").alias("_h_team"), F.col("_as_home").alias("home_team_tricode")
    )
    away = per_team.select(
        F.col("_t_date").alias("_a_date"), F.col("_t_team").alias("_a_team"), F.col("_as_away").alias("away_team_tricode")
    )
    combos = logs.select(
        F.col("game_date").alias("_k_date"),
        F.col("home_team_id").alias("_k_home"),
        F.col("away_team_id").alias("_k_away"),
    ).distinct()
    with_home = combos.join(
        home,
        F.col("_k_date").eqNullSafe(F.col("_h_date")) & (F.col("_k_home") == F.col("_h_team")),
        "left",
    ).select("_k_date", "_k_home", "_k_away", "home_team_tricode")
    return with_home.join(
        away,
        F.col("_k_date").eqNullSafe(F.col("_a_date")) & (F.col("_k_away") == F.col("_a_team")),
        "left",
    ).select("_k_date", "_k_home", "_k_away", "home_team_tricode", "away_team_tricode")


def with_tricodes(rows: DataFrame, logs: DataFrame) -> DataFrame:
    """Add home_team_tricode and away_team_tricode to `rows`, computed over `logs`.

    `logs` must hold every stored row of the dates in `rows` (the rule looks at other
    players' rows); `rows` may be any subset of it.
    """
    lookup = broadcast_if_small(side_tricodes(logs))
    cond = (
        F.col("game_date").eqNullSafe(F.col("_k_date"))
        & F.col("home_team_id").eqNullSafe(F.col("_k_home"))
        & F.col("away_team_id").eqNullSafe(F.col("_k_away"))
    )
    return rows.join(lookup, cond, "left").drop("_k_date", "_k_home", "_k_away")


def opponent_of(home_tricode: str = "home_team_tricode", away_tricode: str = "away_team_tricode"):
    """The other side's tricode; a NULL team or home id takes the home tricode."""
    return F.when(is_home(), F.col(away_tricode)).otherwise(F.col(home_tricode))


def matchup_tricodes(logs: DataFrame) -> DataFrame:
    """Every stored row with both sides' tricodes."""
    out = with_tricodes(logs.select("game_id", "person_id", "game_date", "team_id", "home_team_id", "away_team_id"), logs)
    return out.select("game_id", "person_id", "home_team_tricode", "away_team_tricode")


def opponent_tricode(logs: DataFrame) -> DataFrame:
    """The opponent's tricode of every stored row."""
    out = with_tricodes(logs.select("game_id", "person_id", "game_date", "team_id", "home_team_id", "away_team_id"), logs)
    return out.select("game_id", "person_id", opponent_of().alias("opponent_tricode"))


def matchup_collisions(logs: DataFrame) -> DataFrame:
    """Dates on which one team has several games on the same side, so tricodes mix games."""
    dated = logs.filter(F.col("game_date").isNotNull())
    sides = []
    for side, team in (("home", "home_team_id"), ("away", "away_team_id")):
        sides.append(
            dated.filter(F.col(team).isNotNull())
            .groupBy("game_date", F.col(team).alias("team_id"))
            .agg(F.count_distinct("game_id").alias("games"))
            .filter(F.col("games") > 1)
            .select("game_date", F.lit(side).alias("side"), "team_id", "games")
        )
    return sides[0].unionByName(sides[1])
