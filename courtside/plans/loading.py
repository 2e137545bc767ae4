"""Batch loads of the stored game-log table: a full season reload and an incremental append.

Both run one lazy plan from the landed files to a new batch folder of the stored table:
select listing rows, keep the payloads of the selected games (before decoding), take each
game's newest landing, decode, stack both sides, drop team totals and id-less lines, attach
the listing date, and cast to the stored schema. The batch is then materialised (written to
its own folder, which also cuts the lineage) and validated from the written files; only a
valid, non-empty batch is committed, and the commit switches readers over in one step.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import whole_number_id
from courtside.functions.sizing import broadcast_if_small
from courtside.operators import decode as dec
from courtside.operators import listing as lst
from courtside.operators.validate import key_conflicts, length_violations, stored_matches
from courtside.schema import GAME_LOG_KEY, GAME_LOG_SCHEMA, MAIN_LEAGUE
from courtside.sources.table import SnapshotTable


@dataclasses.dataclass(frozen=True)
class LoadSettings:
    """What a load run selects. The season defaults to the one `as_of` falls in."""

    as_of: _dt.date
    loaded_at: _dt.datetime
    league: str = MAIN_LEAGUE
    season_id: str | None = None

    @property
    def season(self) -> str:
        if self.season_id:
            return self.season_id
        start_year = self.as_of.year - (1 if self.as_of.month < 10 else 0)
        return f"2{start_year}"


@dataclasses.dataclass
class LoadResult:
    """Outcome of a load: status, the version written (if any) and report DataFrames."""

    status: str  # loaded | nothing_selected | no_valid_rows | rejected
    version: int | None
    batch_path: str | None
    rows: DataFrame  # rows written by this load (empty unless loaded)
    summary: DataFrame  # load summary of the table after the run
    failed: DataFrame  # failed_games report of the selection
    conflicts: DataFrame | None = None
    violations: DataFrame | None = None
    stages: DataFrame | None = None  # row counts per stage (full loads)


def batch_mark(written: DataFrame) -> str | None:
    """The latest game_date of a written batch, as text, for the table's snapshot entry."""
    mark = written.agg(F.max("game_date")).first()[0]
    return mark.isoformat() if mark is not None else None


def table_mark(table: SnapshotTable) -> DataFrame:
    """The high-water mark of a stored table as a one-row DataFrame (column `mark`).

    Read from the marks recorded with each committed batch when every member has one, so no
    data is scanned; otherwise (adopted files, older members) the stored dates are scanned.
    """
    marks = table.member_marks()
    spark = table.spark
    if marks and all(m is not None for m in marks.values()):
        latest = max(marks.values())
        return spark.createDataFrame([(latest,)], "mark string").select(F.col("mark").cast("date"))
    return table.read().agg(F.max("game_date").alias("mark"))


def selected_listing(games: DataFrame, settings: LoadSettings, since_mark_of: DataFrame | None = None) -> DataFrame:
    """(game_id, game_date) listing rows the load takes; repeats stay.

    Full load: the season's rows dated before as_of. Incremental: also after the mark of
    `since_mark_of` (the stored table).
    """
    listing = lst.season_listing(games, settings.league, settings.season)
    if since_mark_of is None:
        return lst.completed_games(listing, settings.as_of)
    return lst.new_games_after_mark(listing, since_mark_of, settings.as_of)


def decoded_selection(selected: DataFrame, payloads: DataFrame) -> DataFrame:
    """Newest landing of each selected game, decoded (games without payloads are absent)."""
    pending = dec.pending_box_scores(payloads, lst.distinct_games(selected))
    return dec.decode(dec.newest_landings(pending))


def _line_counts(lines: DataFrame) -> list:
    """fetched_rows, player_rows and valid_rows of decoded lines, as aggregate expressions."""
    player = whole_number_id("person_id").isNotNull()
    return [
        F.count(F.lit(1)).alias("fetched_rows"),
        F.count_if(player).alias("player_rows"),
        F.count_if(player & F.col("game_id").isNotNull() & (F.col("game_id") != "")).alias("valid_rows"),
    ]


def batch_rows(decoded: DataFrame, selected: DataFrame, loaded_at, observation: Observation | None = None) -> DataFrame:
    """The conformed 38-column batch of the decoded games.

    With an `observation`, the line counts of each stage are collected by the action that
    writes the batch, in the same pass (no second decode for the run report).
    """
    lines = dec.flatten_box_scores(decoded)
    if observation is not None:
        lines = lines.observe(observation, *_line_counts(lines))
    valid = dec.valid_game_rows(dec.valid_player_rows(lines))
    dated = dec.attach_game_date(valid, lst.distinct_game_dates(selected))
    return dec.to_game_logs(dated, loaded_at)


def failed_games(games: DataFrame, payloads: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected games with no payload ('missing') or whose newest payload does not parse
    ('corrupt'), plus payload games that no listing row knows ('unlisted')."""
    wanted = lst.distinct_games(selected)
    newest = dec.decode(dec.newest_landings(dec.pending_box_scores(payloads, wanted)))
    missing = wanted.join(newest.select("game_id"), "game_id", "left_anti").select(
        "game_id", F.lit("missing").alias("reason")
    )
    corrupt = newest.filter(~F.col("parsed")).select("game_id", F.lit("corrupt").alias("reason"))
    listed = games.select(F.col("GAME_ID").alias("game_id")).distinct()
    unlisted = (
        payloads.select("game_id").distinct().join(listed, "game_id", "left_anti")
        .select("game_id", F.lit("unlisted").alias("reason"))
    )
    return missing.unionByName(corrupt).unionByName(unlisted)


def load_summary(logs: DataFrame) -> DataFrame:
    """total_records, unique_games and unique_players of a game-log table; exact."""
    return logs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("game_id").alias("unique_games"),
        F.count_distinct("person_id").alias("unique_players"),
    )


def approx_load_summary(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The load summary with HyperLogLog++ distinct counts: one pass, no distinct shuffle."""
    return logs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.approx_count_distinct("game_id", rsd).alias("unique_games"),
        F.approx_count_distinct("person_id", rsd).alias("unique_players"),
    )


def _listing_counts(games: DataFrame, settings: LoadSettings) -> DataFrame:
    listing = lst.season_listing(games, settings.league, settings.season)
    done = F.col("game_date") < F.lit(settings.as_of).cast("date")
    return listing.agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_if(done).alias("completed_rows"),
        F.count_distinct(F.when(done, F.col("game_id"))).alias("games"),
    )


_STAGE_COLUMNS = ["listing_rows", "completed_rows", "games", "fetched_rows", "player_rows", "valid_rows", "loaded_rows"]


def stage_counts(games: DataFrame, payloads: DataFrame, settings: LoadSettings, loaded_rows: int) -> DataFrame:
    """Row counts at each stage of a full load, computed on their own: one aggregate pass over
    the listing and one over the decoded lines, joined as a scalar subquery (one row each).
    A load run gets the same counts from its write instead (see load_full)."""
    listing_counts = _listing_counts(games, settings)
    selected = lst.completed_games(lst.season_listing(games, settings.league, settings.season), settings.as_of)
    lines = dec.flatten_box_scores(decoded_selection(selected, payloads))
    c = lines.agg(F.struct(*_line_counts(lines)).alias("c")).scalar()
    return listing_counts.select(
        "listing_rows",
        "completed_rows",
        "games",
        c["fetched_rows"].alias("fetched_rows"),
        c["player_rows"].alias("player_rows"),
        c["valid_rows"].alias("valid_rows"),
        F.lit(int(loaded_rows)).cast("long").alias("loaded_rows"),
    )


def _observed_stages(
    spark: SparkSession, games: DataFrame, settings: LoadSettings, observation: Observation, loaded_rows: int
) -> DataFrame:
    """The stage counts of a run: listing counts from one small job, line counts observed
    during the batch write."""
    seen = observation.get
    listing = _listing_counts(games, settings).first()
    row = (
        listing["listing_rows"],
        listing["completed_rows"],
        listing["games"],
        seen["fetched_rows"],
        seen["player_rows"],
        seen["valid_rows"],
        int(loaded_rows),
    )
    return spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in _STAGE_COLUMNS))


def _validated_write(
    table: SnapshotTable, batch: DataFrame, stored: DataFrame | None
) -> tuple[str, DataFrame, DataFrame, DataFrame, bool, bool]:
    """Materialise the batch in its own folder and check it from the written files.

    Returns (path, written rows, key conflicts, length violations, empty, valid). Nothing
    is visible in the table until the caller commits the folder.
    """
    path = table.write_batch(batch, sort_by=("game_date", "game_id"))
    written = table.read_batch(path)
    if written.isEmpty():
        return path, written, None, None, True, False
    conflicts = key_conflicts(written, stored)
    violations = length_violations(written)
    ok = conflicts.isEmpty() and violations.isEmpty()
    return path, written, conflicts, violations, False, ok


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GAME_LOG_SCHEMA)


def load_full(
    spark: SparkSession,
    games: DataFrame,
    payloads: DataFrame,
    table: SnapshotTable,
    settings: LoadSettings,
) -> LoadResult:
    """Reload the season: on success the table holds exactly this batch, earlier seasons gone.

    A batch with a repeated key or an over-long text is rejected and the table is unchanged;
    no selected game or no valid row stops the run with no new version committed.
    """
    selected = selected_listing(games, settings)
    failed = failed_games(games, payloads, selected)
    if selected.isEmpty():
        stages = stage_counts(games, payloads, settings, 0)
        return LoadResult("nothing_selected", None, None, _empty(spark), load_summary(table.read()), failed, stages=stages)
    observation = Observation("load_stages")
    batch = batch_rows(decoded_selection(selected, payloads), selected, settings.loaded_at, observation)
    path, written, conflicts, violations, empty, ok = _validated_write(table, batch, None)
    if empty:
        # Nothing may have been observed: without any payload the planner drops the whole read.
        stages = stage_counts(games, payloads, settings, 0)
        return LoadResult("no_valid_rows", None, None, _empty(spark), load_summary(table.read()), failed, stages=stages)
    if not ok:
        stages = _observed_stages(spark, games, settings, observation, 0)
        return LoadResult(
            "rejected", None, path, _empty(spark), load_summary(table.read()), failed, conflicts, violations, stages
        )
    version = table.replace(path, note="load_full", mark=batch_mark(written))
    stages = _observed_stages(spark, games, settings, observation, written.count())
    return LoadResult(
        "loaded", version, path, written, load_summary(table.read()), failed, conflicts, violations, stages
    )


def load_incremental(
    spark: SparkSession,
    games: DataFrame,
    payloads: DataFrame,
    table: SnapshotTable,
    settings: LoadSettings,
    on_conflict: str = "error",
) -> LoadResult:
    """Append the games dated after the stored high-water mark.

    on_conflict='error' rejects the whole batch when a key repeats in it or is already
    stored; 'skip' drops the batch rows whose key is already stored. A game dated on or
    before the mark is never taken, even if it was never loaded.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    table.create_if_absent()
    stored = table.read()
    listing = lst.season_listing(games, settings.league, settings.season)
    selected = lst.new_games_after(listing, table_mark(table), settings.as_of)
    failed = failed_games(games, payloads, selected)
    if selected.isEmpty():
        return LoadResult("nothing_selected", None, None, _empty(spark), load_summary(stored), failed)
    batch = batch_rows(decoded_selection(selected, payloads), selected, settings.loaded_at)
    if on_conflict == "skip":
        batch = batch.join(stored_matches(stored, batch), list(GAME_LOG_KEY), "left_anti")
    path, written, conflicts, violations, empty, ok = _validated_write(table, batch, stored)
    if empty:
        return LoadResult("no_valid_rows", None, None, _empty(spark), load_summary(stored), failed)
    if not ok:
        return LoadResult(
            "rejected", None, path, _empty(spark), load_summary(table.read()), failed, conflicts, violations
        )
    version = table.append(path, note="load_incremental", mark=batch_mark(written))
    return LoadResult("loaded", version, path, written, load_summary(table.read()), failed, conflicts, violations)


def late_landings(games: DataFrame, payloads: DataFrame, logs: DataFrame, league: str = MAIN_LEAGUE) -> DataFrame:
    """Listed games dated on or before the stored mark that landed but were never stored.

    The incremental load never revisits them; a full reload or the stream load picks them up.
    """
    mark = logs.agg(F.max("game_date")).scalar()
    listed = (
        lst.season_listing(games, league, None)
        .filter(F.col("game_date").isNotNull() & (F.col("game_date") <= mark))
        .groupBy("game_id")
        .agg(F.min("game_date").alias("game_date"))
    )
    landed = payloads.groupBy("game_id").agg(F.min("landed_at").alias("first_landed_at"))
    candidates = listed.join(landed, "game_id", "inner")
    # Stored game ids among the candidates only: the stored column is scanned, not shuffled.
    stored = logs.select("game_id").join(
        broadcast_if_small(candidates.select("game_id")), "game_id", "left_semi"
    ).distinct()
    return candidates.join(stored, "game_id", "left_anti").select("game_id", "game_date", "first_landed_at")
