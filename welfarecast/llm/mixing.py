"""Mixing the sources of a corpus to target weights.

Every document gets a random key, a hash of its id. Within its source, documents stand in
the order of their keys: they are dealt into ranges of keys, and a document's place in
words is the sum of the ranges before its own and of the documents before it in there.
Each source is then taken from the front until its target is reached, as many times round
as needed, and cut exactly there.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welfarecast.llm.common import WORD_PATTERN, stored, table

RANGE_ROWS = 20_000


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take of each source. The weights repeat over the sources in the order of
    their names, null last. No target exceeds ``most`` times the source; what is above goes
    to the other sources by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights), strict=False))
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[name] for name in open_)
        full = [name for name in open_ if left * weight[name] / total > most * sizes[name]]
        if not full:
            return targets | {name: left * weight[name] / total for name in open_}
        for name in full:
            targets[name] = float(most * sizes[name])
            open_.remove(name)
        left = share * sum(sizes.values()) - sum(targets.values())
    return targets


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Return doc_id, source, size, source_size, target and taken.

    Sizes are in words, ``share`` is the size of the mix in parts of the corpus. ``taken``
    counts the words that the mix takes of the document, repeats included; the document at
    the end of a source's budget gives only a part of its words. Documents without words
    have size 0 and give none. The mix is the same for every run with one ``seed``. The
    names of the sources come to the driver, one row each. ``documents`` needs doc_id,
    text and source; other columns are ignored.
    """
    spark = documents.sparkSession
    sizes = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
                                    F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")).alias("key")), "sizes")
    totals = {row["source"]: row["total"] for row in sizes.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = source_targets(totals, weights, share, most)
    known = spark.createDataFrame([(name, totals[name], float(targets[name])) for name in totals], "source string, source_size long, target double")
    bits = max(1, (sizes.count() // RANGE_ROWS).bit_length())
    dealt = sizes.withColumn("range", F.shiftrightunsigned("key", 64 - bits))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    ranges = ranges.join(F.broadcast(known), ranges["source"].eqNullSafe(known["source"])).drop(known["source"])
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.alias("d").join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.range") == F.col("r.range")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - rounds * F.col("source_size") - F.col("start") - F.col("inside")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, to the nearest whole one."""
    mix = mix_sources(documents, **options).where("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    return (documents.join(mix.where("_copies > 0"), "doc_id").withColumn("_copies", F.explode(F.expr("sequence(1, _copies)")))
            .select(*documents.columns))


def source_mix_table(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by the weights 5, 2 and 1 takes."""
    return mix_sources(table(spark, root, "documents")).drop("source")
