"""Broadcast a derived table only after its size has been measured.

The planner cannot estimate the size of an aggregate well, so a small lookup built from a big
table is planned as a sort-merge join and the big side is shuffled before adaptive execution
can switch to a broadcast. Here the lookup is materialised once (checkpointed to the shared
checkpoint folder, which also cuts its lineage), its rows are counted, and it is marked for
broadcast only when the count is under a bound; beyond it the plan stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root, shuffles_removed

# Rows of a narrow lookup (a date, two ids, two short codes: well under 100 bytes) that may be
# broadcast: about 64 MB at most on every executor.
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """`df` materialised, and hinted for broadcast when it has at most `max_rows` rows."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        # A query takes its settings when it is made, so this one is made here.
        stored = df.select("*").checkpoint(eager=True)
        small = stored.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(stored) if small else stored


def join_common_keys(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str, common: int = 100_000) -> DataFrame:
    """Inner join of `rows` with a lookup that has one row for each key, when some keys are very common.

    The lookup's column `count` says how many rows have the key. Keys of more than `common` rows are
    few, at most one for each `common` rows, so they are broadcast and their rows stay where they are.
    """
    often = F.broadcast(lookup.filter(F.col(count) > common))
    seldom = lookup.filter(F.col(count) <= common)
    others = rows.join(F.broadcast(lookup.filter(F.col(count) > common).select(*keys)), keys, "left_anti")
    return rows.join(often, keys).unionByName(others.join(seldom, keys))
