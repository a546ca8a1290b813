"""Social features per subscriber: per-contact usage, contact count and social entropy.

All derive from one subscriber-by-contact roll-up followed by one per-subscriber
aggregate of plain sums and counts. A bulk caller's contacts spread over many tasks
in the roll-up (its shuffle key includes the contact) and collapse to partial sums
before the second shuffle, so no task ever holds one subscriber's contact list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welfarecast.functions.aggregates import normalized_entropy
from welfarecast.operators.joins import salted_join
from welfarecast.operators.usage import SUBSCRIBER, with_subscriber

SOCIAL_COLUMNS = ["avg_call_count_per_contact", "avg_call_duration_per_contact",
                  "contact_count", "social_entropy"]


def contact_rollup(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """One row per (subscriber, other party), both directions pooled; NULL party is one group."""
    return with_subscriber(calls).groupBy(*keys, "other_id").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.sum("call_duration").alias("call_duration"))


def social_features(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Per-contact means, distinct contacts and normalised social entropy per subscriber."""
    return contact_rollup(calls, keys).groupBy(*keys).agg(
        F.avg("call_count").alias("avg_call_count_per_contact"),
        F.avg("call_duration").alias("avg_call_duration_per_contact"),
        F.count("other_id").alias("contact_count"),
        normalized_entropy("call_duration", "other_id").alias("social_entropy"),
    )


def per_contact_usage(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return social_features(calls, keys).select(*keys, "avg_call_count_per_contact",
                                               "avg_call_duration_per_contact")


def contact_count(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return social_features(calls, keys).select(*keys, "contact_count")


def social_entropy(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return social_features(calls, keys).select(*keys, "social_entropy")


def contact_duration_shares(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER, **salting) -> DataFrame:
    """Each contact's share of a subscriber's total talk time.

    A subscriber can have millions of contacts, so the totals come from an aggregate
    (not a window) and are joined back with the subscriber's contact count as the
    salting weight.
    """
    # The roll-up feeds the totals, the hot-key count and the join; a reliable checkpoint
    # keeps the calls from being rolled up more than once.
    rollup = contact_rollup(calls, keys).checkpoint(eager=True)
    totals = rollup.groupBy(*keys).agg(F.sum("call_duration").alias("total_call_duration"),
                                       F.count(F.lit(1)).alias("rows"))
    joined = salted_join(rollup, totals.drop("rows"), list(keys), "left", totals, **salting)
    return joined.select(*keys, "other_id", F.col("call_duration").alias("contact_call_duration"),
                         "total_call_duration",
                         F.try_divide(F.col("call_duration").cast("double"),
                                      F.col("total_call_duration").cast("double")).alias("share"))
