"""Games to come: who is expected to play, their averages side by side, and projected stats."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import is_home, minutes_played, parse_game_date
from courtside.operators import averages
from courtside.operators.gamelog import games_since, last_n_rows
from courtside.schema import DEFAULT_SINCE, MAIN_LEAGUE, STAT_COLS
from courtside.session import checkpoint_root


def scheduled_sides(games: DataFrame, league: str = MAIN_LEAGUE) -> DataFrame:
    """Two rows, one for each side, of every dated game of the league whose listings name one team a side.

    A game listed with several dates takes the earliest. opponent is the other side's tricode.
    """
    on = {"Home": F.col("MATCHUP").contains(" vs. "), "Away": F.col("MATCHUP").contains(" @ ")}
    found = games.filter(F.col("LEAGUE_ID") == league).groupBy(F.col("GAME_ID").alias("game_id")).agg(
        F.min(parse_game_date("GAME_DATE")).alias("game_date"),
        *(f(F.when(is_on, F.col(c))).alias(f"{side}_{name}") for side, is_on in on.items() for f, c, name in (
            (F.min, "TEAM_ID", "team"), (F.max, "TEAM_ID", "last_team"), (F.max, "TEAM_ABBREVIATION", "code"))),
    ).filter("game_date is not null and Home_team = Home_last_team and Away_team = Away_last_team and Home_team != Away_team")

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team").alias("team_id"), F.lit(own).alias("home_away"), F.col(f"{other}_code").alias("opponent"))

    return found.select("game_id", "game_date", F.inline(F.array(side("Home", "Away"), side("Away", "Home"))))


def expected_players(sides: DataFrame, logs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """The sides' rows, once for each player whose newest game since a date was for that team."""
    newest = last_n_rows(games_since(logs, since).select("person_id", "team_id", "game_date", "game_id"), 1)
    return sides.join(newest.select("person_id", "team_id"), "team_id")


def game_previews(logs: DataFrame, games: DataFrame, as_of: _dt.date, since=DEFAULT_SINCE, league: str = MAIN_LEAGUE) -> DataFrame:
    """Each expected player's averages before every game from `as_of` on, one row for each stat.

    The averages are over all games since a date, the last five, those at the same venue, and those against
    the same opponent; NULL where the player has no such games.
    """
    sides = scheduled_sides(games, league).filter(F.col("game_date") >= F.lit(as_of))
    rows = expected_players(sides, logs, since)
    views = {
        "season_avg": averages.season_averages(logs, since),
        "last_5_avg": averages.last_n_averages(logs, since),
        "venue_avg": averages.home_away_averages(logs, since),
        "opponent_avg": averages.opponent_averages(logs, since).withColumnRenamed("opponent_tricode", "opponent"),
    }
    for name, means in views.items():
        keys = [c for c in ("person_id", "home_away", "opponent") if c in means.columns]
        rows = rows.join(means.select(*keys, F.struct(*STAT_COLS).alias(name)), keys, "left")
    stats = F.array(*(F.struct(F.lit(s).alias("stat"), *(F.col(f"{v}.{s}").alias(v) for v in views)) for s in STAT_COLS))
    return rows.select("game_id", "game_date", "person_id", "team_id", "home_away", "opponent", F.inline(stats))


#: The projected stats, by their names in the averages.
PROJECTED = {"minutes": "minutes_pg", "points": "points", "rebounds": "rebounds_total", "assists": "assists"}
#: Length of the two newest periods of the history: a player's form, and the games that weights are learned from.
PERIOD_DAYS = 60
#: Most games of an average player that are added to a player's own.
MOST_SHRINK = 1000.0
#: How far the weights of a player's leads are expected to lie from 1 and 0.
WEIGHT_SPREAD = 0.2


def _history(logs: DataFrame) -> DataFrame:
    """person_id, stat, the sums and counts of all its games, of the two newest periods and at home, and the sum of squares."""
    mark = logs.agg(F.max("game_date")).scalar()
    rows = logs.filter(F.col("game_date").isNotNull()).select(
        "person_id", minutes_played("minutes").alias("minutes"), *(F.col(c).cast("double").alias(name) for name, c in PROJECTED.items() if name != "minutes"),
        is_home().alias("home"), F.floor(F.datediff(mark, "game_date") / PERIOD_DAYS).alias("age"),
    )
    parts = {"all": F.lit(True), "new": F.col("age") == 0, "form": F.col("age") == 1, "home": F.col("home")}
    sums = [f(F.when(of, F.col(name))).alias(f"{name}_{part}{end}") for name in PROJECTED for part, of in parts.items() for f, end in ((F.sum, ""), (F.count, "_n"))]
    squares = [F.sum(F.col(name) ** 2).alias(f"{name}_squares") for name in PROJECTED]
    fields = [f"{part}{end}" for part in parts for end in ("", "_n")] + ["squares"]
    long = F.array(*(F.struct(F.lit(name).alias("stat"), *(F.coalesce(F.col(f"{name}_{f}").cast("double"), F.lit(0.0)).alias(f) for f in fields)) for name in PROJECTED))
    return rows.groupBy("person_id").agg(*sums, *squares).select("person_id", F.inline(long))


def _above(total: Column, games: Column, mean: Column) -> Column:
    """How far a player's mean lies above the league's, after `shrink` games of an average player are added."""
    return F.coalesce(F.try_divide(total - games * mean, games + F.col("shrink")), F.lit(0.0))


def _spreads(players: DataFrame) -> DataFrame:
    """stat, the variance of a player's games (noise), and how many of them say as much as the league's mean (shrink).

    The second is the ratio of that variance to the variance of players' true means.
    """
    c, n = F.col, F.col("all_n")
    sums = players.filter(n > 0).groupBy("stat").agg(
        F.count(F.lit(1)).alias("people"), F.sum(n).alias("games"), F.sum(n * n).alias("games_squared"), F.sum("all").alias("total"),
        F.sum("squares").alias("squares"), F.sum(c("all") ** 2 / n).alias("explained"),
    )
    inside = F.greatest(F.lit(0.0), F.try_divide(c("squares") - c("explained"), c("games") - c("people")))
    between = F.try_divide(c("explained") - c("total") ** 2 / c("games") - (c("people") - 1) * c("noise"), c("games") - c("games_squared") / c("games"))
    shrink = F.try_divide("noise", F.greatest(between, c("noise") / MOST_SHRINK))
    return sums.withColumn("noise", inside).select("stat", "noise", F.coalesce(shrink, F.lit(MOST_SHRINK)).alias("shrink"))


def player_levels(logs: DataFrame) -> DataFrame:
    """person_id, stat, the value expected of the player's next game, and `venue`, what playing at home adds to it.

    The value is the league's mean plus the player's lead over it, which counts for less the fewer games show
    it. The leads in all games and in the newest period are weighted as would have served best in that period,
    knowing only the games before it. With little to learn from, the weights stay near 1 and 0 (ridge regression).
    Everything is learned from sums over all players, as one row for each stat.
    """
    checkpoint_root(logs.sparkSession)
    players = _history(logs).checkpoint()
    c = F.col
    # What a venue adds is seen within players, as a league's home games may be those of better ones.
    away_n = c("all_n") - c("home_n")
    gap = F.try_divide("home", "home_n") - F.try_divide(c("all") - c("home"), away_n)
    both = F.when(gap.isNotNull(), c("home_n") * away_n / c("all_n"))
    league = players.groupBy("stat").agg(F.try_divide(F.sum(gap * both), F.sum(both)).alias("gap"), *(F.sum(f).alias(f"league_{f}") for f in ("all", "all_n", "new", "new_n")))
    mean = F.coalesce(F.try_divide("league_all", "league_all_n"), F.lit(0.0))
    before = F.coalesce(F.try_divide(c("league_all") - c("league_new"), c("league_all_n") - c("league_new_n")), mean)
    league = league.select("stat", mean.alias("mean"), before.alias("before"), F.coalesce(c("gap") / 2, F.lit(0.0)).alias("venue")).join(_spreads(players), "stat", "left").fillna({"noise": 0.0, "shrink": MOST_SHRINK})

    known = players.join(F.broadcast(league), "stat").select(
        "stat", "noise", c("new_n").alias("n"), _above(c("all") - c("new"), c("all_n") - c("new_n"), c("before")).alias("x"),
        _above(c("form"), c("form_n"), c("before")).alias("z"), (c("new") - c("new_n") * c("before")).alias("y"),
    )
    missed = c("y") - c("n") * c("x")
    products = {"xx": c("n") * c("x") ** 2, "xz": c("n") * c("x") * c("z"), "zz": c("n") * c("z") ** 2, "xy": c("x") * missed, "zy": c("z") * missed}
    fit = known.groupBy("stat").agg(*(F.sum(p).alias(name) for name, p in products.items()), (F.max("noise") / WEIGHT_SPREAD**2 + 1e-6).alias("ridge"))
    xx, zz = c("xx") + c("ridge"), c("zz") + c("ridge")
    whole = xx * zz - c("xz") ** 2
    weights = fit.select("stat", (1 + (zz * c("xy") - c("xz") * c("zy")) / whole).alias("long_weight"), ((xx * c("zy") - c("xz") * c("xy")) / whole).alias("form_weight"))

    # Both tables have one row for each stat.
    level = c("mean") + c("long_weight") * _above(c("all"), c("all_n"), c("mean")) + c("form_weight") * _above(c("new"), c("new_n"), c("mean"))
    return players.join(F.broadcast(league), "stat").join(F.broadcast(weights), "stat").select("person_id", "stat", level.alias("level"), "venue")


def player_projections(logs: DataFrame, games: DataFrame, since=DEFAULT_SINCE, league: str = MAIN_LEAGUE) -> DataFrame:
    """Minutes, points, rebounds and assists expected of each player in every game after the newest stored one."""
    sides = scheduled_sides(games, league).filter(F.col("game_date") > logs.agg(F.max("game_date")).scalar())
    levels = player_levels(logs).groupBy("person_id").agg(
        *(F.max(F.when(F.col("stat") == name, F.struct("level", "venue"))).alias(name) for name in PROJECTED)
    )
    sign = F.when(F.col("home_away") == "Home", 1).otherwise(-1)
    values = (F.greatest(F.lit(0.0), F.col(f"{name}.level") + sign * F.col(f"{name}.venue")).alias(name) for name in PROJECTED)
    return expected_players(sides, logs, since).join(levels, "person_id").select("game_id", "game_date", "person_id", "team_id", *values)


def projection_errors(projections: DataFrame, means: DataFrame, played: DataFrame) -> DataFrame:
    """Mean squared errors of the projections and of the players' plain averages, over the games played since.

    One row for each stat: stat, games, projection_error, average_error.
    """
    actual = played.select("game_id", "person_id", F.struct(minutes_played("minutes").alias("minutes_pg"), *(c for c in PROJECTED.values() if c != "minutes_pg")).alias("actual"))
    both = projections.join(actual, ["game_id", "person_id"]).join(means.select("person_id", F.struct(*PROJECTED.values()).alias("average")), "person_id")
    stats = F.array(*(
        F.struct(F.lit(name).alias("stat"), F.col(name).alias("projected"), F.col(f"average.{c}").alias("average"), F.col(f"actual.{c}").cast("double").alias("actual"))
        for name, c in PROJECTED.items()
    ))
    rows = both.select(F.inline(stats)).filter("average is not null and actual is not null")
    return rows.groupBy("stat").agg(
        F.count(F.lit(1)).alias("games"), F.avg((F.col("projected") - F.col("actual")) ** 2).alias("projection_error"), F.avg((F.col("average") - F.col("actual")) ** 2).alias("average_error")
    )
