"""Dense 1-based numbering of a DataFrame in a total order, without a single-task window.

`row_number()` over a window with no partition moves every row into one task, and one with a
hot partition key (a search that matches most players) does the same for that key. Here the
rows are range-partitioned and sorted by the full order, each row's position inside its sorted
partition is read from `monotonically_increasing_id`, and per-partition counts (one row per
partition and group) give the offsets. The sorted, numbered rows are checkpointed once so that
counting and numbering see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

_LOCAL_BITS = 33


def sequential_index(
    df: DataFrame,
    order: list[Column],
    name: str = "ordinal",
    group: list[str] | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add `name`: 1, 2, ... in `order`, restarting within each `group` key.

    `order` must make the order total within a group (end it with a unique key), otherwise
    tied rows may be numbered either way. `kind` is the type of the numbers.
    """
    checkpoint_root(df.sparkSession)
    group = list(group or [])
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    numbered = (
        df.orderBy(*keys)
        .withColumn("_seq_id", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright("_seq_id", _LOCAL_BITS))
        .withColumn("_seq_pos", F.col("_seq_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_seq_id")
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(
        F.col("_seq_part").alias("_o_part"), *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group)]
    ).agg(F.min("_seq_pos").alias("_seq_first"), F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(*[f"_o_{i}" for i in range(len(group))]).orderBy("_o_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_seq_before", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
    if not group:
        # At most one row per partition: a size bound known before the join runs.
        offsets = F.broadcast(offsets)
    cond = F.col("_seq_part") == F.col("_o_part")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{i}"))
    joined = numbered.join(offsets, cond, "inner")
    ordinal = (F.col("_seq_before") + F.col("_seq_pos") - F.col("_seq_first") + F.lit(1)).cast(kind)
    return joined.select(*df.columns, ordinal.alias(name))
