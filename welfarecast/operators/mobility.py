"""Mobility features per subscriber: home tower, radius of gyration, towers and entropy.

Everything derives from one subscriber-by-tower roll-up. Its size per subscriber is
bounded by the number of towers, so the window that places each subscriber's centre
of activity and the final per-subscriber aggregate never hold more than a tower list
per subscriber, however many calls a bulk caller makes. The raw calls are shuffled
once, with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welfarecast.functions.aggregates import normalized_entropy
from welfarecast.functions.expressions import date_bit, haversine_km, is_night
from welfarecast.operators.calls import distinct_locations
from welfarecast.operators.joins import broadcast_if_small
from welfarecast.operators.usage import SUBSCRIBER, USAGE_COLUMNS, usage_from_sums, usage_sums, with_subscriber

MOBILITY_COLUMNS = ["home_tower_id", "radius_of_gyration", "unique_tower_count", "spatial_entropy"]


def night_date_sets(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER, sums: dict[str, Column] | None = None) -> DataFrame:
    """Calls and the set of night dates per subscriber and tower, one row for every two months.

    The dates are the bits of one integer, so a home tower with calls every night is
    shuffled as one row, not as one row a night. ``sums`` are further sums over the calls.
    """
    night = is_night("call_time_hhmm")
    block, bit = date_bit("call_date_yyyymmdd")
    return (with_subscriber(calls).groupBy(*keys, "tower_id", block.alias("_months"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("call_duration").alias("_d"),
                 F.max(night).alias("_night"), F.bit_or(F.when(night, bit)).alias("_night_dates"),
                 *[total.alias(name) for name, total in (sums or {}).items()]))


def tower_rollup(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER, sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per (subscriber, tower) with call count, summed duration and night dates.

    ``home_days`` is the number of distinct non-NULL dates of night calls at the tower;
    ``has_night`` tells whether any night call happened there (a night call with an
    unreadable date still makes the tower a home candidate). The rows of
    :func:`night_date_sets` are dealt by subscriber, which serves this roll-up and every
    later step per subscriber with one shuffle. ``sums`` are further sums over the calls.
    """
    return night_date_sets(calls, keys, sums).repartition(*keys).groupBy(*keys, "tower_id").agg(
        F.sum("_n").alias("call_count"),
        F.sum("_d").alias("call_duration"),
        F.max("_night").alias("has_night"),
        F.coalesce(F.sum(F.bit_count("_night_dates")), F.lit(0).cast("bigint")).alias("home_days"),
        *[F.sum(name).alias(name) for name in sums or {}],
    )


def home_tower(rollup: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """The tower with night calls on the most distinct dates; ties go to the smallest id.

    One row per subscriber with at least one night call. The top-1 is a ``min`` over a
    (negated days, tower id) struct, so it is a plain partial aggregate.
    """
    best = F.min(F.struct((-F.col("home_days")).alias("neg_days"), F.col("tower_id").alias("tower")))
    return (rollup.where(F.col("has_night")).groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.tower").alias("home_tower_id"),
                    (-F.col("_best.neg_days")).alias("home_days")))


def located_rollup(rollup: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """The tower roll-up with coordinates, centre of activity and distance to it.

    The centre is the call-weighted mean of the tower coordinates, taken separately for
    latitude and longitude over calls whose coordinate is known. When all of a
    subscriber's located calls share one coordinate, the centre is that coordinate
    exactly, so a one-tower subscriber sits at distance 0.
    """
    loc = broadcast_if_small(distinct_locations(towers))
    located = rollup.join(loc, rollup["tower_id"] == loc["location_id"], "left").drop("location_id")
    w = Window.partitionBy(*keys)
    n = F.col("call_count")

    def centre(c: str):
        weight = F.sum(F.when(F.col(c).isNotNull(), n)).over(w)
        mean = F.try_divide(F.sum(n * F.col(c)).over(w), weight)
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.when(lo == hi, lo).otherwise(mean)

    located = located.withColumns({"center_latitude": centre("latitude"),
                                   "center_longitude": centre("longitude")})
    return located.withColumn("distance_km", haversine_km("latitude", "longitude",
                                                          "center_latitude", "center_longitude"))


def mobility_features(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Home tower, radius of gyration, unique tower count and spatial entropy per subscriber.

    The radius is the root mean square distance of calls from the centre (NULL when no
    call is located). Spatial entropy spreads talk time over towers; unlocated towers
    count. One row per subscriber of the calls; ``home_tower_id`` is NULL without night calls.
    """
    return _located_features(tower_rollup(calls, keys), towers, keys, [])


def usage_and_mobility_features(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """The columns of ``usage_features`` and :func:`mobility_features` from one tower roll-up.

    Few subscribers call twice in the part of a large table that one task reads, so a roll-up
    for usage alone would shuffle nearly a row a call.
    """
    return _located_features(tower_rollup(calls, keys, usage_sums()), towers, keys, usage_from_sums())


def _located_features(rollup: DataFrame, towers: DataFrame, keys: Sequence[str], usage: list[Column]) -> DataFrame:
    """Mobility features of a tower roll-up, after the columns of ``usage`` if there are any."""
    located = located_rollup(rollup, towers, keys)
    n = F.col("call_count")
    dist = F.col("distance_km")
    best = F.min(F.when(F.col("has_night"), F.struct((-F.col("home_days")).alias("neg_days"),
                                                      F.col("tower_id").alias("tower"))))
    return located.groupBy(*keys).agg(
        best.alias("_best"),
        F.sqrt(F.try_divide(F.sum(n * dist * dist), F.sum(F.when(dist.isNotNull(), n)))).alias("radius_of_gyration"),
        F.count("tower_id").alias("unique_tower_count"),
        normalized_entropy("call_duration", "tower_id").alias("spatial_entropy"),
        *usage,
    ).select(*keys, *(USAGE_COLUMNS if usage else []), F.col("_best.tower").alias("home_tower_id"), "radius_of_gyration",
             "unique_tower_count", "spatial_entropy")


def subscriber_centroid(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Centre of activity per subscriber (call-weighted mean tower coordinates)."""
    located = located_rollup(tower_rollup(calls, keys), towers, keys)
    return located.groupBy(*keys).agg(F.first("center_latitude").alias("center_latitude"),
                                      F.first("center_longitude").alias("center_longitude"))


def radius_of_gyration(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return mobility_features(calls, towers, keys).select(*keys, "radius_of_gyration")


def unique_towers(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Distinct towers per subscriber, located or not."""
    return tower_rollup(calls, keys).groupBy(*keys).agg(F.count("tower_id").alias("unique_tower_count"))


def spatial_entropy(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return (tower_rollup(calls, keys).groupBy(*keys)
            .agg(normalized_entropy("call_duration", "tower_id").alias("spatial_entropy")))


def call_distances(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER,
                   chunk: int = 100_000) -> DataFrame:
    """Distance of every call's tower from the subscriber's centre of activity.

    All calls of a subscriber at a tower have the same distance, so the roll-up's row is
    repeated once per call. A row of many calls is first cut into chunks of ``chunk`` calls,
    which are dealt over tasks; the calls are read once and never joined.
    """
    located = located_rollup(tower_rollup(calls, keys), towers, keys)
    columns = [*keys, "tower_id", "distance_km"]
    chunks = located.select(*columns, "call_count", F.explode(F.sequence(F.lit(0), F.floor((F.col("call_count") - 1) / chunk))).alias("_chunk"))
    return (chunks.repartition(*keys, "tower_id", "_chunk")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("call_count") - F.col("_chunk") * chunk))))
            .select(*columns))


def tower_duration_shares(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Each tower's share of a subscriber's total talk time.

    The roll-up has at most one row per tower per subscriber, so the totals are a
    window over a bounded partition.
    """
    rollup = tower_rollup(calls, keys)
    w = Window.partitionBy(*keys)
    total = F.sum("call_duration").over(w)
    return rollup.select(*keys, "tower_id", F.col("call_duration").alias("tower_call_duration"),
                         total.alias("total_call_duration"),
                         F.try_divide(F.col("call_duration").cast("double"), total.cast("double")).alias("share"))
