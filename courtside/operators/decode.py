"""Landed box scores: newest landing per game, JSON decoding, and the player lines inside.

A game can land several times (a later landing carries a stat correction) or repeat exactly;
the newest landing counts (latest landed_at; on equal times the greater payload text). Only
selected games are decoded: the semi-join with the selection runs before `from_json`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import whole_number_id
from courtside.functions.sizing import broadcast_if_small
from courtside.schema import (
    BOX_SCORE_LINE_SCHEMA,
    GAME_LOG_COLUMNS,
    GAME_LOG_SCHEMA,
)

HOME = "home_team_player_traditional"
AWAY = "away_team_player_traditional"


def pending_box_scores(payloads: DataFrame, games: DataFrame) -> DataFrame:
    """Payload rows of the selected games (all landings kept), before any decoding."""
    return payloads.join(games.select("game_id"), "game_id", "left_semi")


def newest_landings(payloads: DataFrame) -> DataFrame:
    """One row per game_id: landings, first_landed_at, and the newest landing's time and text.

    The newest time is found on ids and times alone. Payload texts are then read for the rows of that
    time, and are compared only where a game landed several times at once.
    """
    times = payloads.groupBy("game_id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    newest = broadcast_if_small(
        times.groupBy("game_id").agg(
            F.sum("n").alias("landings"), F.min("landed_at").alias("first_landed_at"), F.max(F.struct("landed_at", "n")).alias("last")
        ).select("game_id", "landings", "first_landed_at", "last.landed_at", F.col("last.n").alias("ties"))
    )
    columns = ["game_id", "landings", "first_landed_at", "landed_at"]

    def texts(found: DataFrame) -> DataFrame:
        # The narrow side is the one kept in memory, so payloads are never sorted for the join.
        on = (F.col("p.game_id") == F.col("n.game_id")) & F.col("p.landed_at").eqNullSafe(F.col("n.landed_at"))
        rows = payloads.alias("p").join(found.hint("shuffle_hash").alias("n"), on)
        return rows.select(*(F.col(f"n.{c}") for c in columns), "p.payload")

    single = texts(newest.filter("ties = 1"))
    tied = newest.filter("ties > 1")
    if tied.isEmpty():
        return single
    return single.unionByName(texts(tied).groupBy(*columns).agg(F.max("payload").alias("payload")))


def decode(newest: DataFrame) -> DataFrame:
    """Add `parsed` (the payload is exactly one JSON object) and each side's elements as JSON texts.

    Validity does not depend on the types of fields. The JSON reader stops after the first value,
    so the payload is read inside an array and inside an object: text after its end breaks one of
    the two. A side that is no array counts as absent.
    """
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>")
    inside = F.from_json(F.concat(F.lit('{"a":'), "payload", F.lit(',"z":1}')), "z int")
    parsed = F.col("payload").rlike(r"^\s*\{") & (F.size(alone) == 1) & (inside["z"] == 1)
    out = newest.withColumn("parsed", F.coalesce(parsed, F.lit(False)))
    sides = F.from_json("payload", f"{HOME} string, {AWAY} string")
    out = out.withColumn("_sides", F.when(F.col("parsed"), sides))
    for side in (HOME, AWAY):
        text = F.col(f"_sides.{side}")
        out = out.withColumn(side, F.when(text.startswith("["), F.from_json(text, "array<string>")))
    return out.drop("_sides")


def read_box_scores(payloads: DataFrame) -> DataFrame:
    """Per game: newest landing time, number of landings, whether it parses, side sizes."""
    decoded = decode(newest_landings(payloads))
    sizes = [F.when(F.col(side).isNotNull(), F.size(side)).cast("int").alias(name) for side, name in ((HOME, "home_players"), (AWAY, "away_players"))]
    return decoded.select("game_id", "landed_at", "landings", "parsed", *sizes)


def typed_field(line: str, field: T.StructField) -> Column:
    """A field of a line of texts in its own type; NULL if the text doesn't fit the type."""
    text = F.col(f"{line}.{field.name}")
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return text.try_cast(field.dataType).alias(field.name)
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number).try_cast(field.dataType).alias(field.name)


def flatten_box_scores(decoded: DataFrame, keep: tuple[str, ...] = (), more: tuple[T.StructField, ...] = (), every_game: bool = False) -> DataFrame:
    """Stack both sides' player lines of every parsed payload; a NULL or empty side adds none.

    Nothing is filtered here: team totals and repeated lines stay. `keep` names columns of the
    payload rows to carry along (`place` is the line's place, home side first), `more` further
    fields of the lines. With `every_game`, a payload without lines has one row without a side.
    """
    def tagged(field: str, side: str):
        return F.transform(F.col(field), lambda e: F.struct(F.lit(side).alias("side"), e.alias("text")))

    fields = [*BOX_SCORE_LINE_SCHEMA.fields, *more]
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    lines = F.flatten(F.array_compact(F.array(tagged(HOME, "home"), tagged(AWAY, "away"))))
    if every_game:
        rows = decoded.select("*", F.posexplode_outer(F.when(F.col("parsed"), lines)).alias("place", "_l"))
    else:
        rows = decoded.filter(F.col("parsed")).select("*", F.posexplode(lines).alias("place", "_l"))
    return rows.withColumn("_line", F.from_json("_l.text", texts)).select(
        F.col("game_id").alias("requested_game_id"), *keep, F.col("_l.side").alias("side"), *[typed_field("_line", f) for f in fields]
    )


def union_batches(payloads: DataFrame) -> DataFrame:
    """The player lines of every landing, older ones and repeats included, matched by name."""
    return flatten_box_scores(decode(payloads), ("landed_at",), (T.StructField("starter_flag", T.IntegerType()),))


def valid_player_rows(lines: DataFrame) -> DataFrame:
    """Lines of real players: person_id text is a whole number other than 0, as a bigint."""
    return lines.withColumn("person_id", whole_number_id("person_id")).filter(F.col("person_id").isNotNull())


def valid_game_rows(players: DataFrame) -> DataFrame:
    """Player lines that carry a game id; the text is not trimmed, so ' ' is kept."""
    return players.filter(F.col("game_id").isNotNull() & (F.col("game_id") != ""))


def attach_game_date(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Left join on the line's own game_id: no date gives NULL, two dates give two rows."""
    lookup = dates.select(F.col("game_id").alias("_date_game_id"), "game_date")
    return rows.join(lookup, rows["game_id"] == lookup["_date_game_id"], "left").drop("_date_game_id")


def to_game_logs(rows: DataFrame, loaded_at: _dt.datetime | str) -> DataFrame:
    """The 38 stored columns in stored order and types; created_at is the load time."""
    cols = []
    for field in GAME_LOG_SCHEMA.fields:
        if field.name == "created_at":
            cols.append(F.lit(loaded_at).cast("timestamp_ntz").alias("created_at"))
        elif field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols).select(*GAME_LOG_COLUMNS)
