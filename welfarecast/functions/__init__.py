"""Column expressions, aggregate builders and scalar tail probabilities."""

from welfarecast.functions.aggregates import all_or_null_sum, normalized_entropy
from welfarecast.functions.expressions import (
    haversine_km,
    is_incoming,
    is_night,
    ln_one_plus,
    ln_positive,
    province_of,
)

__all__ = [
    "all_or_null_sum", "normalized_entropy", "haversine_km", "is_incoming", "is_night",
    "ln_one_plus", "ln_positive", "province_of",
]
