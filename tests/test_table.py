"""The stored table: written batches stay invisible until committed; commits switch at once."""

from __future__ import annotations

import os

from courtside.schema import GAME_LOG_SCHEMA
from courtside.sources.table import SnapshotTable
from tests import golden


def test_uncommitted_batches_are_invisible(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), GAME_LOG_SCHEMA)
    rows = golden.golden_logs(spark)
    first = table.write_batch(rows)
    assert not table.exists() and table.read().count() == 0
    table.replace(first)
    pending = table.write_batch(rows.limit(2))
    assert table.read().count() == 13  # written, not committed: not read
    v = table.append(pending)
    assert table.version() == (v, sorted([first, pending])) and table.read().count() == 15


def test_replace_switches_readers_at_once(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), GAME_LOG_SCHEMA)
    rows = golden.golden_logs(spark)
    table.replace(table.write_batch(rows))
    old_reader = table.read()  # resolved against version 1
    table.replace(table.write_batch(rows.limit(1)))
    assert old_reader.count() == 13  # the old version's files are kept, so it still reads whole
    assert table.read().count() == 1
    notes = {r.v: r.note for r in table.notes().collect()}
    assert notes == {1: "replace", 2: "replace"}
