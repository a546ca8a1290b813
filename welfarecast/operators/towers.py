"""Subscriber merge and tower roll-up: the typical resident of each tower's area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welfarecast.operators.calls import pack_parties, unpack_subscriber
from welfarecast.operators.mobility import MOBILITY_COLUMNS, home_tower, tower_rollup, usage_and_mobility_features
from welfarecast.operators.social import SOCIAL_COLUMNS, social_features
from welfarecast.operators.usage import SUBSCRIBER, USAGE_COLUMNS

# The 13 numeric subscriber features, in output order.
FEATURE_COLUMNS = [
    "call_count", "avg_call_duration", "nighttime_call_count", "avg_nighttime_call_duration",
    "incoming_call_count", "avg_incoming_call_duration", "radius_of_gyration",
    "unique_tower_count", "spatial_entropy", "avg_call_count_per_contact",
    "avg_call_duration_per_contact", "contact_count", "social_entropy",
]


def fill_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Missing numeric features become 0; the home tower stays NULL."""
    return df.na.fill(0, subset=list(cols))


def assemble_features(usage: DataFrame, mobility: DataFrame, social: DataFrame,
                      keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Left-join the three families onto the usage rows and zero-fill the 13 features.

    All three inputs have one row per subscriber and come out of aggregates on the same
    key, so the joins are co-partitioned.
    """
    k = list(keys)
    merged = (usage.select(*k, *USAGE_COLUMNS)
              .join(mobility.select(*k, *MOBILITY_COLUMNS), k, "left")
              .join(social.select(*k, *SOCIAL_COLUMNS), k, "left"))
    return fill_features(merged).select(*k, "home_tower_id", *FEATURE_COLUMNS)


def subscriber_features(calls: DataFrame, towers: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """One zero-filled row of 13 features and the home tower per subscriber."""
    calls = pack_parties(calls)
    features = usage_and_mobility_features(calls, towers, keys).join(social_features(calls, keys), list(keys), "left")
    return unpack_subscriber(fill_features(features).select(*keys, "home_tower_id", *FEATURE_COLUMNS))


def tower_means(features: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of each zero-filled feature over the subscribers homed at a tower.

    Subscribers without a home tower drop. ``prefix`` adds leading group keys (for
    example a period).
    """
    k = [*prefix, "home_tower_id"]
    return (features.where(F.col("home_tower_id").isNotNull()).groupBy(*k)
            .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURE_COLUMNS]))


def tower_weighted_means(features: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    """Call-weighted mean of each zero-filled feature over the subscribers homed at a tower.

    Each subscriber weighs by their call count, so heavy users pull the profile toward
    themselves; set next to :func:`tower_means` it shows how much they do. Also gives
    the number of homed subscribers and their total calls (the weight).
    """
    k = [*prefix, "home_tower_id"]
    w = F.col("call_count").cast("double")
    return (features.where(F.col("home_tower_id").isNotNull()).groupBy(*k).agg(
        F.count(F.lit(1)).alias("subscriber_count"),
        F.sum("call_count").alias("call_total"),
        *[F.try_divide(F.sum(F.col(c).cast("double") * w), F.sum(w)).alias(c) for c in FEATURE_COLUMNS]))


def tower_home_counts(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """How many subscribers call each tower home."""
    homes = home_tower(tower_rollup(calls, keys), keys)
    return homes.groupBy("home_tower_id").agg(F.count(F.lit(1)).alias("subscriber_count"))
