"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from courtside.session import scratch_path, shuffles_removed

#: Folders written inside the innermost temporary_tables(), if any.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet in a new folder under spark.checkpoint.dir and read it back.

    Later steps read the written rows instead of computing them again, also after an executor
    is lost. The shuffle files behind them are removed at once. The folder stays, as lazy results may
    still need it, unless it is written inside temporary_tables(); give the checkpoint folder an expiry rule.
    """
    path = scratch_path(df.sparkSession, label)
    made = _temporary.get()
    if made is not None:
        made.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that stored() writes inside, at the end.

    What is used afterwards must have been checkpointed inside, or stored outside.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
