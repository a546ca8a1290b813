"""Areal interpolation: carry tower means to regions by overlap area.

The overlay (tower coverage cells intersected with regions) and the tower table are
dimension tables; each interpolation is one broadcast join and one aggregate by region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welfarecast.functions.aggregates import all_or_null_sum
from welfarecast.operators.joins import broadcast_if_small
from welfarecast.operators.towers import FEATURE_COLUMNS

# Region code of overlay rows that fall outside every region (sea).
OUTSIDE_REGION = 0


def overlay_weights(intersections: DataFrame, areas: DataFrame) -> DataFrame:
    """Each overlap's share of its region's area, not renormalised.

    The weight is NULL when the region has no area row or a zero area.
    """
    a = broadcast_if_small(areas.select("gnd_id", "gnd_area"))
    joined = intersections.select("gnd_id", "tower_id", "intersection_area").join(a, "gnd_id", "left")
    return joined.withColumn("weight", F.try_divide(F.col("intersection_area"), F.col("gnd_area")))


def drop_unassigned(df: DataFrame, key: str = "gnd_id", sentinel=OUTSIDE_REGION) -> DataFrame:
    """Rows without a region (NULL or the outside sentinel) drop."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != F.lit(sentinel)))


def areal_interpolate(values: DataFrame, weights: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS,
                      value_key: str = "home_tower_id") -> DataFrame:
    """Per region, the sum of tower value times overlap weight.

    A region's value is NULL when any of its overlaps has a NULL weight or a tower with
    no value row, so partly known regions are never passed off as complete.
    """
    v = broadcast_if_small(values.select(F.col(value_key).alias("_tower"), *cols))
    w = drop_unassigned(weights)
    joined = w.join(v, w["tower_id"] == v["_tower"], "left")
    return joined.groupBy("gnd_id").agg(
        *[all_or_null_sum(F.col(c) * F.col("weight")).alias(c) for c in cols])


def overlay_coverage(weights: DataFrame) -> DataFrame:
    """Per region, the number of overlaps and the share of its area they cover."""
    return drop_unassigned(weights).groupBy("gnd_id").agg(
        F.count(F.lit(1)).alias("tower_count"),
        all_or_null_sum("weight").alias("coverage"))


def region_representation(homes: DataFrame, intersections: DataFrame, persons: DataFrame) -> DataFrame:
    """Subscribers living in each region next to its census population.

    ``homes`` counts the subscribers at home at each tower, ``persons`` the people of each
    region. A tower's subscribers spread over the regions it overlaps by area, sea left
    out; a tower without such area places nobody. ``representation`` is the region's
    ``penetration`` over that of all regions with a population: above 1, the call records
    over-represent its people.
    """
    land = drop_unassigned(intersections)
    tower_area = F.sum("intersection_area").over(Window.partitionBy("tower_id"))
    shares = land.select("gnd_id", F.col("tower_id").alias("home_tower_id"), F.try_divide("intersection_area", tower_area).alias("share"))
    placed = (shares.join(homes, "home_tower_id", "left").groupBy("gnd_id")
              .agg(F.sum(F.col("subscriber_count") * F.col("share")).alias("subscribers")))
    regions = (placed.join(drop_unassigned(persons.select("gnd_id", "persons")), "gnd_id", "full")
               .select("gnd_id", F.coalesce("subscribers", F.lit(0.0)).alias("subscribers"), "persons")
               .withColumn("penetration", F.try_divide("subscribers", "persons")).checkpoint(eager=True))
    overall = regions.where("penetration is not null").agg(F.try_divide(F.sum("subscribers"), F.sum("persons"))).first()[0]
    return regions.withColumn("representation", F.try_divide("penetration", F.lit(overall).cast("double")))
