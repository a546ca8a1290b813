"""Join helpers: size-checked broadcasts and hot-key salting.

Dimension tables (cell lookup, tower locations, overlays) are small but are still
counted before they are broadcast; beyond the bound the join falls back to a shuffle
join. Joins of per-call or per-contact rows against per-subscriber rows split the keys
that hold many rows (a bulk caller can hold a third of all calls) over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000

# A key with more rows than this on the large side is split into
# ceil(rows / HOT_KEY_ROWS) salted sub-keys, so no task joins more rows than this per key.
HOT_KEY_ROWS = 2_000_000

def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is an action on a dimension table, so it is cheap; larger inputs are
    returned unmarked and Spark plans a shuffle join (or a runtime broadcast under
    adaptive execution if the size allows).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def frequent_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS, groups: int = 65_536) -> DataFrame:
    """The number of ``rows`` of every key with more than ``hot_rows``, and of some others.

    Rows are first counted by groups of keys, so only the keys of groups above the bound
    are shuffled; there are fewer of those than ``rows / hot_rows``.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    large = df.groupBy(group.alias("group")).count().where(F.col("count") > hot_rows).collect()
    return df.where(group.isin([r["group"] for r in large])).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str,
                key_rows: DataFrame, rows_col: str = "rows",
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, splitting keys that are hot in ``big``.

    ``small`` must have at most one row per key. ``key_rows`` gives the number of
    ``big`` rows per key (it usually falls out of an aggregate computed anyway). Keys
    above ``hot_rows`` get ``ceil(rows / hot_rows)`` salt values: ``big`` rows pick one
    by a hash of their content and ``small`` rows are repeated once per salt value, so
    every ``big`` row still meets exactly one copy of its partner and the result equals
    the plain join. ``how`` is ``inner`` or ``left`` (``big`` on the left).
    """
    hot = (key_rows.where(F.col(rows_col) > hot_rows)
           .select(*keys, F.ceil(F.col(rows_col) / F.lit(hot_rows)).cast("int").alias("_salts")))
    if hot.isEmpty():
        return big.join(small, keys, how)
    hot_b = broadcast_if_small(hot)
    content = F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = (big.join(hot_b, keys, "left")
             .withColumn("_salt", F.coalesce(F.pmod(content, F.col("_salts")).cast("int"), F.lit(0)))
             .drop("_salts"))
    small_s = (small.join(hot_b, keys, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
               .drop("_salts"))
    return big_s.join(small_s, keys + ["_salt"], how).drop("_salt")
