"""Ranks and quantiles of a distributed column.

Equal values are counted first. The counts are then dealt out by value range, so each task
sums up its own range, and only one total for each range is needed to place them all. No
task ever sorts a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_positions(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Where each different value stands in the ascending order of its group.

    Returns the group columns and ``value`` with ``n`` (rows that hold it), ``below`` (rows
    of the group with smaller values) and ``mean_rank`` (from 1; equal values share the mean
    of their ranks). NULL values take no part; NaN is the largest.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    # The checkpoint fixes which range each row belongs to.
    dealt = (counts.repartitionByRange(*groups, value)
             .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*groups, "_range").agg(F.sum("n").alias("_n")).select(
        *groups, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(offsets, [*groups, "_range"])
    below = F.col("_offset") + F.col("_inside")
    return placed.select(*groups, value, "n", below.alias("below"), (below + (F.col("n") + 1) / 2).alias("mean_rank"))


def quantiles(df: DataFrame, value: str, groups: Sequence[str], shares: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between neighbouring values.

    ``shares`` names the output columns; share p of n values lies at position 1 + p (n - 1).
    """
    groups = list(groups)
    positions = value_positions(df, value, groups)
    totals = positions.groupBy(*groups).agg(F.sum("n").alias("_total"))
    at = positions.join(totals, groups)

    def held(position):
        return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("n")), F.col(value)))

    bounds, out = [], []
    for name, p in shares.items():
        position = F.lit(float(p)) * (F.col("_total") - 1)
        bounds += [held(F.floor(position)).alias(f"_low_{name}"), held(F.ceil(position)).alias(f"_high_{name}"),
                   F.max(position - F.floor(position)).alias(f"_part_{name}")]
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        out.append((low + F.col(f"_part_{name}") * (high - low)).alias(name))
    return at.groupBy(*groups).agg(*bounds).select(*groups, *out)
