"""Writers for stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest dictionary of a column in one row group. Parquet's default of 1 MB holds about
# 30,000 hashed phone numbers; beyond it, every call would repeat both numbers in full.
DICTIONARY_BYTES = 32 * 1024 * 1024


def stage_name(stage: str, start: int, end: int) -> str:
    """Stage folders carry the period: ``<stage>_<start>_<end>``."""
    return f"{stage}_{start}_{end}"


def write_stage(df: DataFrame, root: str, stage: str, start: int, end: int,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the Parquet stage ``<root>/<stage>_<start>_<end>``.

    Fails if the stage folder exists: a stage is written once per period and later
    stages read it, so silently replacing it would mix runs. Zstandard takes a good third
    less space than Spark's default for ids and times, and large dictionaries keep each
    phone number once per row group.
    """
    path = f"{root.rstrip('/')}/{stage_name(stage, start, end)}"
    writer = df.write.mode("errorifexists").option("compression", "zstd").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
