"""Checks a batch must pass before it is written: stored text lengths and the table key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.sizing import broadcast_if_small
from courtside.schema import GAME_LOG_KEY, LENGTH_LIMITS


def length_violations(batch: DataFrame) -> DataFrame:
    """One row per batch row and text column whose value is longer than the stored limit."""
    checks = F.array_compact(
        F.array(
            *[
                F.when(
                    F.length(c) > limit,
                    F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length")),
                )
                for c, limit in LENGTH_LIMITS.items()
            ]
        )
    )
    return batch.select("game_id", "person_id", F.explode(checks).alias("_v")).select(
        "game_id", "person_id", "_v.column_name", "_v.length"
    )


def stored_matches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored keys that also occur in `batch`.

    Only the stored key columns are scanned, and they are never shuffled: the batch's
    distinct keys are measured and broadcast into a semi-join when under the bound (a load or
    a micro-batch is small next to the stored table); beyond it the join is a sort-merge join.
    """
    keys = broadcast_if_small(batch.select(*GAME_LOG_KEY).distinct())
    return stored.select(*GAME_LOG_KEY).join(keys, list(GAME_LOG_KEY), "left_semi")


def key_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*GAME_LOG_KEY).agg(F.count(F.lit(1)).alias("batch_rows"))


def key_conflicts(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Keys repeated within the batch or already stored, with their batch count.

    Only the stored key columns are scanned (see stored_matches).
    """
    counts = key_counts(batch)
    if stored is None:
        return counts.filter(F.col("batch_rows") > 1).withColumn("stored", F.lit(False))
    hits = stored_matches(stored, counts).distinct().withColumn("stored", F.lit(True))
    out = counts.join(hits, list(GAME_LOG_KEY), "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )
    return out.filter((F.col("batch_rows") > 1) | F.col("stored")).select(
        "game_id", "person_id", "batch_rows", "stored"
    )
