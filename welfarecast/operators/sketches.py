"""Approximate distinct counts per subscriber with Theta sketches.

A Theta sketch keeps the smallest hashes of the values it sees, up to its nominal
size, so it is exact for every subscriber with fewer distinct values than that and
has a relative standard error of about ``2^(-lg/2)`` beyond it. Sketches merge on
the map side: a subscriber with millions of contacts costs one bounded sketch per
task instead of a distinct set, and nothing needs the (subscriber, key) roll-up that
the exact counts in :mod:`welfarecast.operators.social` and
:mod:`welfarecast.operators.mobility` build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welfarecast.operators.usage import SUBSCRIBER, with_subscriber

# log2 of the sketch's nominal entries: exact below 16,384 distinct values, about
# 0.8% relative standard error above, so five per cent is more than six errors away.
SKETCH_LG_ENTRIES = 14


def _estimate(col: str, lg: int):
    # Sketches skip empty strings, which are ids like others; a constant character in front counts them.
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("i"), F.col(col)), lg)).cast("double")


def approx_contact_count(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER,
                         lg: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL other parties per subscriber (0 when there are none)."""
    return with_subscriber(calls).groupBy(*keys).agg(_estimate("other_id", lg).alias("contact_count_estimate"))


def approx_unique_towers(calls: DataFrame, keys: Sequence[str] = SUBSCRIBER,
                         lg: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct towers per subscriber."""
    return with_subscriber(calls).groupBy(*keys).agg(_estimate("tower_id", lg).alias("unique_tower_count_estimate"))
