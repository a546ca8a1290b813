"""Reading input tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.session import new_run_dir, table_path

# Words are runs of bytes other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Largest table, in rows of a few dozen bytes, that is sent to every executor.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The files replace the lineage: a lost executor costs no more than the tasks it ran.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows; else leave the
    join to Spark, which then shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
