"""File sinks: time-partitioned Parquet for scored words and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

TIME_PARTITIONS = ["dt", "hour", "batch_ms"]


def write_time_partitioned(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as Parquet under ``dt=/hour=/batch_ms=`` folders.

    ``key=value`` folders let readers prune by day, hour and minute. A write
    of no rows creates no data files, so an empty batch leaves nothing behind.
    Rows of one minute are brought together first, so that a folder gets a few
    files however many tasks there are; a minute with very many rows is split.
    """
    df = df.hint("rebalance", *TIME_PARTITIONS)
    df.write.mode(mode).partitionBy(*TIME_PARTITIONS).parquet(path)


def write_daily(df: DataFrame, path: str) -> None:
    """Write rows as Parquet under ``dt=`` folders, in few files a day. ``path`` must be new."""
    df.hint("rebalance", "dt").write.partitionBy("dt").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a side table (quarantine, rejects, profiles) as Parquet."""
    df.write.mode(mode).parquet(path)
