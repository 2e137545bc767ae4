"""A Parquet table whose replace and append become visible all at once.

A plain Parquet overwrite deletes the old files before the new ones are complete, so a reader
can see a half-written or empty table. Here every write lands in a new, immutable batch
folder, and a small numbered snapshot file then lists the folders that make up the table.
Readers take the newest snapshot, so they see either the old version or the new one.

    root/data/<batch>/            Parquet files of one validated batch, never rewritten
    root/_snapshots/v=<n>/        one JSON file: the member folders of version n, each with
                                  an optional mark recorded at commit (e.g. its latest date)

Existing Parquet data can be adopted as the first version without copying it. Everything is
read and written with Spark, so the root may live on any shared file system. One writer at a
time is assumed; a second writer racing for the same version fails instead of overwriting.
Old batch folders are kept; only the snapshot decides what is visible.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("mark", T.StringType()),
        T.StructField("v", T.LongType()),
    ]
)


class SnapshotTable:
    """A table at `root` with a fixed schema; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- metadata ---------------------------------------------------------------------------

    def _snapshot_rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_SNAPSHOT_SCHEMA).json(f"{self.root}/_snapshots")
        except AnalysisException:
            return None

    def _newest(self) -> tuple[int | None, dict[str, str | None]]:
        rows = self._snapshot_rows()
        if rows is None:
            return None, {}
        newest = rows.filter(F.col("v") == rows.agg(F.max("v")).scalar()).select("v", "member", "mark").collect()
        if not newest:
            return None, {}
        return int(newest[0]["v"]), {r["member"]: r["mark"] for r in newest if r["member"] is not None}

    def version(self) -> tuple[int | None, list[str]]:
        """The newest committed version and its member folders; (None, []) when absent."""
        v, members = self._newest()
        return v, sorted(members)

    def member_marks(self) -> dict[str, str | None]:
        """Per member folder of the current version, the mark recorded at commit (or None)."""
        return self._newest()[1]

    def exists(self) -> bool:
        return self.version()[0] is not None

    # -- reading ----------------------------------------------------------------------------

    def read(self) -> DataFrame:
        """The current contents; an absent or empty table reads as zero rows."""
        _, members = self.version()
        if not members:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*members).select(*self.schema.names)

    # -- writing ----------------------------------------------------------------------------

    def write_batch(self, df: DataFrame, sort_by: tuple[str, ...] = ()) -> str:
        """Write `df` to a new batch folder (not yet visible) and return its path.

        `sort_by` sorts rows within each written file (no shuffle), so Parquet row-group
        min/max statistics let a filter on those columns skip row groups.
        """
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        out = df.select(*self.schema.names)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(path)
        return path

    def read_batch(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def _commit(self, members: dict[str, str | None] | list[str], based_on: int | None, note: str) -> int:
        """Write version based_on + 1 listing `members` (with their recorded marks).

        The table is for one writer at a time. A writer that comes with an old version mostly
        fails, as the version's folder exists, but two that commit at the same moment may both
        succeed; nothing here prevents that.
        """
        if not isinstance(members, dict):
            members = dict.fromkeys(members)
        v = (based_on or 0) + 1
        rows = [(m, note, mark) for m, mark in members.items()] or [(None, note, None)]
        try:
            (
                self.spark.createDataFrame(rows, "member string, note string, mark string")
                .coalesce(1)
                .write.mode("errorifexists")
                .json(f"{self.root}/_snapshots/v={v}")
            )
        except AnalysisException as e:
            raise RuntimeError(f"table {self.root} already has version {v}; reload and retry") from e
        return v

    def create_if_absent(self) -> bool:
        """Create the table empty when it does not exist; never touch an existing one."""
        if self.exists():
            return False
        self._commit([], None, "create")
        return True

    def adopt(self, path: str) -> int:
        """Make existing Parquet data at `path` the table's contents, without copying it."""
        current, _ = self.version()
        return self._commit([path], current, "adopt")

    def append(self, batch_path: str, note: str = "append", mark: str | None = None) -> int:
        """Add a written batch folder to the table; `mark` is an optional summary value of the
        batch (the game-log table records its latest game_date) kept in the snapshot."""
        current, members = self._newest()
        return self._commit({**members, batch_path: mark}, current, note)

    def replace(self, batch_path: str, note: str = "replace", mark: str | None = None) -> int:
        """Make a written batch folder the whole table; earlier rows are no longer visible."""
        current, _ = self._newest()
        return self._commit({batch_path: mark}, current, note)

    def compact(self, partitions: int, sort_by: tuple[str, ...]) -> int:
        """Rewrite the current contents as one batch, range-partitioned and sorted by
        `sort_by`, and make it the table; earlier folders stay but are no longer read."""
        current, _ = self.version()
        if current is None:
            raise RuntimeError(f"table {self.root} does not exist")
        rows = self.read().repartitionByRange(partitions, *sort_by)
        path = self.write_batch(rows, sort_by)
        return self._commit([path], current, "compact")

    def notes(self) -> DataFrame:
        """Every committed version with its notes (e.g. the stream batches it recorded)."""
        rows = self._snapshot_rows()
        if rows is None:
            return self.spark.createDataFrame([], _SNAPSHOT_SCHEMA)
        return rows
