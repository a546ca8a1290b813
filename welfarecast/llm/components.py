"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welfarecast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that ``links`` (columns a and b) name.

    Alternates between two steps until nothing changes: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step keeps the
    components and shortens the paths; the number of rounds grows with the logarithm of
    the longest path. A link with a null end or with two equal ends links nothing.
    Returns id and component_id; an id without neighbours is not listed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.where("low < a")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(lowest).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now
