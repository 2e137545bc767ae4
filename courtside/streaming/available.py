"""Run-to-completion stream load: every newly landed box score not yet stored is added.

The landed payload files are read as a stream with `trigger(availableNow=True)`: the query
only copies what has landed into a table of pending landings and stops. Then all pending games are
decided at once, so the cut into micro-batches has no effect. They are decoded like the batch load
(newest landing per game, same line filters and types), without a season, mark or as-of filter,
since only finished games land. Rows whose key is already stored are skipped.

Games that are unlisted, or whose newest landing is corrupt, stay pending and are reported as
rejects. A later run decides them again, and adds them once they are listed or land well.

Restarts lose and repeat nothing: the stream checkpoint records which files were copied, a copy made
twice does not change the newest landing, and deciding a game twice finds its keys stored.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.sizing import broadcast_if_small
from courtside.operators import decode as dec
from courtside.operators import listing as lst
from courtside.operators.validate import stored_matches
from courtside.schema import GAME_LOG_KEY, MAIN_LEAGUE, PAYLOAD_ROW_SCHEMA
from courtside.session import checkpoint_root
from courtside.sources.table import SnapshotTable

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("first_landed_at", T.TimestampType()),
    ]
)

_PENDING_SCHEMA = T.StructType([*PAYLOAD_ROW_SCHEMA.fields, T.StructField("batch", T.LongType())])


@dataclasses.dataclass
class StreamLoadResult:
    """The rows and rejects that a run added, and the keys whose landed lines differ."""

    added: DataFrame
    rejects: DataFrame
    differing: DataFrame
    batches: int


def listed_dates(games: DataFrame, league: str = MAIN_LEAGUE, one_date: bool = True) -> DataFrame:
    """Every listed game id of the league with its parsed listing date (NULL if none parses).

    With `one_date`, a game id listed with several dates (e.g. re-used across seasons) takes
    the latest, so each game has one date and stored keys stay unique; without it, each
    distinct date gives its own row.
    """
    listing = lst.season_listing(games, league, None)
    dated = listing.filter(F.col("game_date").isNotNull())
    if one_date:
        dated = dated.groupBy("game_id").agg(F.max("game_date").alias("game_date"))
    else:
        dated = dated.select("game_id", "game_date").distinct()
    ids = listing.select("game_id").distinct()
    return ids.join(dated, "game_id", "left")


def decide(landed: DataFrame, listed: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, rejects, differing) of a set of landed payload rows.

    rows: the conformed game-log rows of listed games, one per key: of several lines with one key
    the one from the newest landing (on equal times the greater payload text), there the first, home
    side before away. differing: the keys whose lines are not all equal. rejects: unlisted games and
    games whose newest landing is NULL or not one JSON object, with the game's earliest landing time.

    Payloads are decoded once: their lines are written to the checkpoint folder, and all results
    come from there.
    """
    checkpoint_root(landed.sparkSession)
    listed_ids = listed.select("game_id").distinct()
    unlisted = landed.join(listed_ids, "game_id", "left_anti").groupBy("game_id").agg(F.min("landed_at").alias("first_landed_at"))
    newest = dec.newest_landings(landed.join(listed_ids, "game_id", "left_semi"))
    status = ("parsed", "first_landed_at", "landed_at", "place")
    decoded = dec.flatten_box_scores(dec.decode(newest), status, every_game=True).checkpoint()
    corrupt = decoded.filter(~F.col("parsed")).select(F.col("requested_game_id").alias("game_id"), F.lit("corrupt").alias("reason"), "first_landed_at")
    rejects = unlisted.select("game_id", F.lit("unlisted").alias("reason"), "first_landed_at").unionByName(corrupt)

    lines = dec.valid_game_rows(dec.valid_player_rows(decoded.filter(F.col("side").isNotNull()))).drop("parsed", "first_landed_at")
    lines = lines.join(broadcast_if_small(_payload_order(lines, newest)), "requested_game_id", "left")
    order = F.struct("landed_at", F.coalesce("payload_order", F.lit(0)), -F.col("place"))
    line = F.struct(*(c for c in lines.columns if c not in (*GAME_LOG_KEY, "landed_at", "place", "requested_game_id", "side", "payload_order")))
    # One shuffle by game serves both the keys and the join with the dates.
    keys = lines.repartition("game_id").groupBy(*GAME_LOG_KEY).agg(F.max_by(line, order).alias("line"), (F.min(F.xxhash64(line)) != F.max(F.xxhash64(line))).alias("differ"))
    dated = dec.attach_game_date(keys.select(*GAME_LOG_KEY, "line.*"), listed.select("game_id", "game_date"))
    return dec.to_game_logs(dated, loaded_at), rejects, keys.filter("differ").select(*GAME_LOG_KEY)


def _payload_order(lines: DataFrame, newest: DataFrame) -> DataFrame:
    """requested_game_id and payload_order of the games that landed at one time with a line of the same key.

    Only their payload texts are compared, which are few: a line mostly comes from its own game.
    """
    same = lines.groupBy(*GAME_LOG_KEY, "landed_at").agg(F.min("requested_game_id").alias("low"), F.max("requested_game_id").alias("high")).filter("low < high")
    contested = lines.join(same, [*GAME_LOG_KEY, "landed_at"], "left_semi").select(F.col("requested_game_id").alias("game_id")).distinct()
    by_text = Window.partitionBy("landed_at").orderBy("payload", "game_id")
    texts = newest.join(broadcast_if_small(contested), "game_id", "left_semi")
    return texts.select(F.col("game_id").alias("requested_game_id"), F.row_number().over(by_text).alias("payload_order"))


def _copy_to(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        """A batch that is handled twice replaces its own partition."""
        copied = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.partitionBy("batch")
        copied.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)

    return handle


def load_available(
    spark: SparkSession,
    landing_dir: str,
    games: DataFrame,
    table: SnapshotTable,
    rejects: SnapshotTable,
    checkpoint: str,
    loaded_at: _dt.datetime,
    league: str = MAIN_LEAGUE,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamLoadResult:
    """Load every payload file landed in `landing_dir` or its sub-folders (file names matching
    `file_glob`) not yet processed, then stop.

    `checkpoint` must be on shared storage and be reused across runs: it is what makes a
    second run over the same input add nothing. Pending landings are plain Parquet, partitioned by
    batch, beside the table of rejects, which holds the games that cannot load at present. Each
    version of that table has its own folder of pending landings, so both change at once.
    """
    table.create_if_absent()
    rejects.create_if_absent()
    version = rejects.version()[0]
    folder = f"{rejects.root}-pending/version={version}"
    # No rows: this makes the folder, for a run in which nothing has landed.
    spark.createDataFrame([], _PENDING_SCHEMA).write.mode("append").partitionBy("batch").parquet(folder)
    reader = (
        spark.readStream.schema(PAYLOAD_ROW_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(landing_dir).writeStream.foreachBatch(_copy_to(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    pending = spark.read.schema(_PENDING_SCHEMA).parquet(folder).drop("batch")
    rows, bad, differing = decide(pending, listed_dates(games, league), loaded_at)
    fresh = rows.join(stored_matches(table.read(), rows), list(GAME_LOG_KEY), "left_anti")
    path = table.write_batch(fresh, sort_by=("game_date", "game_id"))
    added = table.read_batch(path)
    latest = added.agg(F.count(F.lit(1)).alias("n"), F.max("game_date").alias("d")).first()
    if latest["n"]:
        table.append(path, note="stream", mark=latest["d"].isoformat() if latest["d"] is not None else None)

    before = rejects.read()
    bad_path = rejects.write_batch(bad)
    now = rejects.read_batch(bad_path)
    left = pending.join(now.select("game_id"), "game_id", "left_semi").select(*PAYLOAD_ROW_SCHEMA.names)
    left.write.mode("overwrite").parquet(f"{rejects.root}-pending/version={version + 1}/batch=-1")
    rejects.replace(bad_path, note="stream")
    return StreamLoadResult(added, now.join(before, ["game_id", "reason"], "left_anti").select(*REJECT_SCHEMA.names), differing, len(query.recentProgress))
