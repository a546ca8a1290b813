"""Usage features per subscriber: call volume, night usage and incoming usage.

All six features come from one conditional aggregation, so the calls are shuffled
once and Spark combines partial counts and sums on the map side; a subscriber with a
third of all calls costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welfarecast.functions.expressions import is_incoming, is_night

SUBSCRIBER = ("subscriber_id",)

USAGE_COLUMNS = ["call_count", "avg_call_duration", "nighttime_call_count",
                 "avg_nighttime_call_duration", "incoming_call_count", "avg_incoming_call_duration"]


def with_subscriber(calls: DataFrame) -> DataFrame:
    """Calls without a subscriber id cannot be attributed and are ignored."""
    return calls.where(F.col("subscriber_id").isNotNull())


def usage_features(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Six usage features per subscriber.

    ``call_count`` counts every call; the averages skip NULL durations. Night and
    incoming counts and averages are NULL, not 0, for a subscriber with no such call.
    """
    d = F.col("call_duration")
    night = is_night("call_time_hhmm")
    incoming = is_incoming("call_direction")
    one = F.lit(1).cast("bigint")
    return with_subscriber(calls).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("call_count"),
        F.avg(d).alias("avg_call_duration"),
        F.sum(F.when(night, one)).alias("nighttime_call_count"),
        F.avg(F.when(night, d)).alias("avg_nighttime_call_duration"),
        F.sum(F.when(incoming, one)).alias("incoming_call_count"),
        F.avg(F.when(incoming, d)).alias("avg_incoming_call_duration"),
    )


def usage_sums() -> dict[str, Column]:
    """Sums over calls that a finer roll-up carries to give :func:`usage_from_sums`.

    They come beside its ``call_count`` and ``call_duration``, so that usage needs no shuffle
    of its own. Calls without a duration are counted, not those with one, as zeros take no space.
    """
    d, night, incoming = F.col("call_duration"), is_night("call_time_hhmm"), is_incoming("call_direction")
    return {
        "_unknown": F.count_if(d.isNull()),
        "_night_calls": F.count_if(night),
        "_night_duration": F.sum(F.when(night, d)),
        "_night_unknown": F.count_if(night & d.isNull()),
        "_incoming_calls": F.count_if(incoming),
        "_incoming_duration": F.sum(F.when(incoming, d)),
        "_incoming_unknown": F.count_if(incoming & d.isNull()),
    }


def usage_from_sums() -> list[Column]:
    """The columns of :func:`usage_features` as aggregates of a roll-up with :func:`usage_sums`."""
    def pair(calls: str, duration: str, unknown: str) -> list[Column]:
        average = F.try_divide(F.sum(F.col(duration).cast("double")), F.sum(calls) - F.sum(unknown))
        return [F.nullif(F.sum(calls), F.lit(0).cast("bigint")), average]

    columns = [*pair("call_count", "call_duration", "_unknown"),
               *pair("_night_calls", "_night_duration", "_night_unknown"),
               *pair("_incoming_calls", "_incoming_duration", "_incoming_unknown")]
    return [column.alias(name) for column, name in zip(columns, USAGE_COLUMNS)]


def call_volume(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return usage_features(calls, keys).select(*keys, "call_count", "avg_call_duration")


def night_usage(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return usage_features(calls, keys).select(*keys, "nighttime_call_count", "avg_nighttime_call_duration")


def incoming_usage(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    return usage_features(calls, keys).select(*keys, "incoming_call_count", "avg_incoming_call_duration")


def active_days(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER) -> DataFrame:
    """Distinct call dates per subscriber, distinct night-call dates, and the first and
    last date seen. The (subscriber, date) roll-up is bounded by the days of the period,
    so heavy callers cost no more than others."""
    night = is_night("call_time_hhmm")
    daily = (with_subscriber(calls).groupBy(*keys, "call_date_yyyymmdd")
             .agg(F.max(night).alias("_night")))
    return daily.groupBy(*keys).agg(
        F.count("call_date_yyyymmdd").alias("active_days"),
        F.count(F.when(F.col("_night"), F.col("call_date_yyyymmdd"))).alias("night_days"),
        F.min("call_date_yyyymmdd").alias("first_date"),
        F.max("call_date_yyyymmdd").alias("last_date"))
