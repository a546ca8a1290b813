"""Aggregate expressions built from Spark's partial-aggregation-friendly sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_entropy(amount: Column | str, key: Column | str) -> Column:
    """Normalised Shannon entropy of ``amount`` over rolled-up keys, as one aggregate.

    Use it on a table with one row per (group, key) and the key's summed ``amount``
    (``d_k``). With ``D = sum d_k`` and ``p_k = d_k / D`` the result is
    ``-sum(p_k ln p_k) / ln N`` over the keys with ``p_k > 0``, where ``N`` counts the
    non-NULL keys. NULL when ``N <= 1`` or ``D`` is NULL or 0. A zero amount adds no
    term but counts in ``N``; a NULL key contributes a share but is not in ``N``.

    The sum is rewritten as ``(ln|D| * P - L) / D`` with ``P = sum d_k`` and
    ``L = sum d_k ln|d_k|`` over the keys whose sign matches ``D``, so it needs only
    plain sums. Spark can then combine partial sums on the map side, and no group —
    however many keys it has — has to be gathered in one task or joined back.
    """
    d = (F.col(amount) if isinstance(amount, str) else amount).cast("double")
    k = F.col(key) if isinstance(key, str) else key
    total = F.sum(d)
    n_keys = F.count(k)
    pos_sum = F.sum(F.when(d > 0, d))
    pos_log = F.sum(F.when(d > 0, d * F.log(d)))
    neg_sum = F.sum(F.when(d < 0, d))
    neg_log = F.sum(F.when(d < 0, d * F.log(-d)))
    numer = F.when(total > 0, F.log(total) * pos_sum - pos_log).otherwise(
        F.log(-total) * neg_sum - neg_log)
    value = F.try_divide(numer, total * F.log(n_keys.cast("double")))
    return F.when((n_keys > 1) & total.isNotNull() & (total != 0), value)


def all_or_null_sum(x: Column | str) -> Column:
    """Sum that is NULL as soon as one input row is NULL (R's ``sum`` without ``na.rm``)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
