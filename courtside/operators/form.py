"""Players over time and next to each other: recent form, stays at teams, season totals with league ranks, and teammates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import minutes_seconds, season_label
from courtside.functions.means import mean_stat, stat_means, stat_terms, sum_columns
from courtside.functions.ordinal import sequential_index
from courtside.functions.sizing import join_common_keys
from courtside.operators.gamelog import with_game_rank
from courtside.schema import LAST_N, PERCENT_STATS, STAT_COLS
from courtside.session import checkpoint_root

#: Games of one player that are averaged in one window.
BLOCK_GAMES = 1000


def _in_blocks(ranked: DataFrame, before: int) -> DataFrame:
    """Rows with a game_rank, cut into blocks of each player's games, so that a player with very many
    rows is no single task's work.

    The newest games are in block 0. Each block also gets copies of the `before` games just before its
    first one; in a copy, block differs from own_block.
    """
    own = F.floor((F.col("game_rank") - 1) / BLOCK_GAMES)
    needed = (own > 0) & ((F.col("game_rank") - 1) % BLOCK_GAMES < before)
    return ranked.withColumn("own_block", own).withColumn("block", F.explode(F.when(needed, F.array(own, own - 1)).otherwise(F.array(own))))


def player_trends(logs: DataFrame, n: int = LAST_N) -> DataFrame:
    """At every dated game of every player, the means over that game and the up to n - 1 before it."""
    rows = logs.filter(F.col("game_date").isNotNull()).select("person_id", "game_id", "game_date", *stat_terms())
    blocks = _in_blocks(with_game_rank(rows), n - 1)
    recent = Window.partitionBy("person_id", "block").orderBy(F.desc("game_rank")).rowsBetween(1 - n, 0)
    sums = blocks.select(
        "person_id", "game_id", "game_date", "block", "own_block", F.count(F.lit(1)).over(recent).alias("games"), *(F.sum(c).over(recent).alias(c) for c in sum_columns())
    ).filter("block = own_block")
    return sums.select("person_id", "game_id", "game_date", "games", *(mean_stat(s, f"{s}__sum", f"{s}__n").alias(s) for s in STAT_COLS))


def player_stints(logs: DataFrame) -> DataFrame:
    """Each player's stays at teams, numbered from the oldest, with dates, games and means.

    A stay ends with the first game for another team, not with a season or a long absence. Stays are
    counted inside blocks of games first, then the counts of a player's earlier blocks are added.
    """
    rows = logs.filter(F.col("game_date").isNotNull() & F.col("team_id").isNotNull()).select("person_id", "game_id", "game_date", "team_id", "team_tricode", *stat_terms())
    oldest_first = Window.partitionBy("person_id", "block").orderBy(F.desc("game_rank"))
    moved = ~F.col("team_id").eqNullSafe(F.lag("team_id").over(oldest_first))
    marked = _in_blocks(with_game_rank(rows), 1).withColumn("moved", moved.cast("int")).filter("block = own_block")
    counted = marked.withColumn("in_block", F.sum("moved").over(oldest_first))
    earlier = Window.partitionBy("person_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("person_id", "block").agg(F.sum("moved").alias("stays")).select(
        "person_id", "block", F.coalesce(F.sum("stays").over(earlier), F.lit(0)).alias("before")
    )
    stays = counted.join(blocks, ["person_id", "block"]).withColumn("stint", (F.col("before") + F.col("in_block")).cast("int"))
    named = F.when(F.col("team_tricode").isNotNull(), F.col("game_rank"))
    means = stays.groupBy("person_id", "stint", "team_id").agg(
        F.min_by("team_tricode", named).alias("team_tricode"), F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games"), *(F.sum(c).alias(c) for c in sum_columns()),
    )
    return means.select("person_id", "stint", "team_id", "team_tricode", "first_date", "last_date", "games", *stat_means())


def _season_total(stat: str) -> tuple[list[Column], Column]:
    """Aggregates over a player's season, and the total made of them."""
    if stat in PERCENT_STATS:
        made, attempted = (stat.replace("percentage", kind) for kind in ("made", "attempted"))
        both = F.col(made).isNotNull() & F.col(attempted).isNotNull()
        parts = [F.sum(F.when(both, F.col(c))).alias(f"{stat}_{kind}") for c, kind in ((made, "made"), (attempted, "attempted"))]
        tried = F.col(f"{stat}_attempted")
        return parts, F.when(tried != 0, F.col(f"{stat}_made").cast("double") / tried)
    if stat == "minutes_pg":
        return [F.sum(minutes_seconds("minutes")).alias(stat)], F.col(stat).cast("double") / 60
    return [F.sum(stat).alias(stat)], F.col(stat).cast("double")


def league_player_totals(logs: DataFrame) -> DataFrame:
    """Every player's total of each stat in each season, and its rank in the league.

    Shooting percentages are all makes by all attempts. Equal totals share a rank, and the next ranks are
    skipped. A total is one division of whole numbers, so exactly equal totals, and no others, are equal as
    doubles (up to tens of millions of attempts). Ranks come from numbering all rows of a season and stat in
    order over all partitions, and a total's rank is its first number.
    """
    stats = {s: _season_total(s) for s in STAT_COLS}
    seasons = logs.filter(F.col("game_date").isNotNull()).withColumn("season", season_label("game_date")).groupBy("season", "person_id")
    wide = seasons.agg(*(a for parts, _ in stats.values() for a in parts))
    checkpoint_root(logs.sparkSession)
    long = wide.select("season", "person_id", F.inline(F.array(*(F.struct(F.lit(s).alias("stat"), t.alias("total")) for s, (_, t) in stats.items())))).checkpoint()
    known = long.filter("total is not null")
    placed = sequential_index(known, [F.desc("total"), F.col("person_id")], "place", ["season", "stat"], "bigint")
    ranks = placed.groupBy("season", "stat", "total").agg(F.min("place").cast("int").alias("league_rank"), F.count(F.lit(1)).alias("players"))
    ranked = join_common_keys(known, ranks, ["season", "stat", "total"], "players")
    columns = ["season", "person_id", "stat", "total", "league_rank"]
    return ranked.select(columns).unionByName(long.filter("total is null").withColumn("league_rank", F.lit(None).cast("int")).select(columns))


#: The stats of teammate_splits, by their short names.
SPLIT_STATS = {"minutes": "minutes_pg", "points": "points", "rebounds": "rebounds_total", "assists": "assists"}


def teammate_splits(logs: DataFrame) -> DataFrame:
    """Each player's games and means with and without each teammate, per season and team.

    Only rows with playing time count. Games with a teammate are summed per pair of players who met in a
    game. Games without are the player's total less that, so they need no join. The pairs are many
    more than the rows, so the rows are dealt out by player with their teammates, and pairs are summed where they are formed.
    """
    terms = {"minutes": minutes_seconds("minutes"), **{name: F.col(c).cast("bigint") for name, c in SPLIT_STATS.items() if name != "minutes"}}
    rows = logs.filter(F.col("game_date").isNotNull() & F.col("team_id").isNotNull()).select(
        season_label("game_date").alias("season"), "team_id", "game_id", "person_id", *(t.alias(name) for name, t in terms.items())
    ).filter("minutes > 0")
    player = ["season", "team_id", "person_id"]
    sums = [F.count(F.lit(1)).alias("games"), *(a for name in terms for a in (F.sum(name).alias(name), F.count(name).alias(f"{name}_n")))]
    counted = ["games", *(c for name in terms for c in (name, f"{name}_n"))]

    totals = rows.groupBy(*player).agg(*sums)
    games = rows.groupBy("team_id", "game_id").agg(F.collect_list(F.struct("season", "person_id", *terms)).alias("lines"), F.collect_set("person_id").alias("mates"))
    met = games.select("team_id", "mates", F.inline("lines")).repartition(*player).withColumn("teammate_id", F.explode("mates"))
    together = met.filter("person_id != teammate_id").groupBy(*player, "teammate_id").agg(*sums)
    together = together.withColumnsRenamed({c: f"with_{c}" for c in counted})
    pairs = totals.join(totals.select("season", "team_id", F.col("person_id").alias("teammate_id")), ["season", "team_id"]).filter("person_id != teammate_id")
    both = pairs.join(together, [*player, "teammate_id"], "left").select(
        *player, "teammate_id",
        *(F.coalesce(f"with_{c}", F.lit(0)).alias(f"with_{c}") for c in counted),
        *((F.coalesce(c, F.lit(0)) - F.coalesce(f"with_{c}", F.lit(0))).alias(f"without_{c}") for c in counted),
    )
    means = [mean_stat(SPLIT_STATS[name], f"{way}_{name}", f"{way}_{name}_n").alias(f"{way}_{name}") for way in ("with", "without") for name in terms]
    return both.select(*player, "teammate_id", "with_games", "without_games", *means)
