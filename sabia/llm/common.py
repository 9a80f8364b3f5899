"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.session import checkpoint_root, work_path

# A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = str.maketrans(UPPER, LOWER)

# Rows (of a few dozen bytes each) up to which a joined side may be broadcast.
MAX_BROADCAST_ROWS = 200_000


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Which of ``folds`` equal shares of the documents an id falls in; -1 for a null id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)),
                      F.lit(-1))


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def saved(df: DataFrame) -> DataFrame:
    """Write rows once to the session's shared checkpoint folder and cut their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, for wide or many rows: as compressed Parquet, which stays in the folder."""
    path = work_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a saved join side for broadcast if its counted rows are few.

    A larger side comes back unmarked, so Spark shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def small_batches(spark: SparkSession, rows: int = 1000, row_group: int = 16 << 20) -> None:
    """Bound what tasks hold of long texts, by settings of the session.

    Parquet readers and Python workers get at most ``rows`` texts at once. Parquet writers
    hold ``row_group`` bytes before they write, unless the session names a size; with the
    default of 128 MB, a few tasks that write texts fill an executor's heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))
    if spark.conf.get("parquet.block.size", None) is None:
        spark.conf.set("parquet.block.size", str(row_group))
