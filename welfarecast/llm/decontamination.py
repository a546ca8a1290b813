"""Documents that hold benchmark items or long passages of them, also with some words changed.

Spaced seeds look at a fixed choice of word positions and ignore those between them, so
that a replaced word breaks only the seeds that look at it. Where four fifths of an item
of 5 to 15 words are left, at least one seed survives whichever words were replaced. Documents
and items whose seeds have equal hashes are then aligned at that place and compared word by
word, in every window of ``WINDOW`` words. Alignments up to ``SHIFT`` words apart count
together, so that a word put in or left out does not part a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welfarecast.llm.columns import positions, word_hashes
from welfarecast.llm.common import small, stored, table

# Any four of five words in a row, as (1, 2, 3, 4) is the first mask one word later.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORTEST = 5
WINDOW, SHIFT = 15, 3


def _seeds(hashed: DataFrame, key: str) -> DataFrame:
    """Seeds of every position; past the end a word is null and takes part as that."""
    seeds = [F.xxhash64(F.lit(number), *[F.get("words", F.col("at") + offset) for offset in mask])
             for number, mask in enumerate(MASKS)]
    return (hashed.select(key, "words", positions("words", len(MASKS[0])).alias("at"))
            .select(key, "at", F.explode(F.array(*seeds)).alias("seed")))


def _pieces(words: Column, hits: Column) -> Column:
    """Each hit with the words it is compared with, so that no row holds the text once per hit.

    The array around ``words`` has them computed once for all hits.
    """
    def piece(all_words: Column, hit: Column) -> Column:
        return F.struct(hit["item_id"].alias("item_id"), hit["first"].alias("first"), hit["near"].alias("near"),
                        F.slice(all_words, hit["first"] + 1, hit["length"] + 2 * SHIFT).alias("piece"))
    return F.flatten(F.transform(F.array(words), lambda all_words: F.transform(hits, lambda hit: piece(all_words, hit))))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return doc_id, item_id and overlap for every document that quotes a benchmark item.

    A document quotes an item if ``similarity`` of the words in some window of the item, or
    of all its words, stand in the document at their place, lower-cased. ``overlap`` is that
    part of all the item's words, at the best place. Items of fewer than five words
    say too little and match nothing, and neither do null texts. Equal items match the
    same documents, repeated rows give the same result once, and an empty table gives no rows. ``documents`` needs doc_id and text, ``benchmark`` item_id and text;
    other columns are ignored.
    """
    items = stored(benchmark.select("item_id", word_hashes("text").alias("words")).where(F.size("words") >= SHORTEST), "items")
    item_seeds = small(stored(_seeds(items, "item_id").withColumnRenamed("at", "offset"), "seeds"))
    hits = (_seeds(documents.select("doc_id", word_hashes("text").alias("words")), "doc_id").join(item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("offset")).alias("start")).distinct())
    around = Window.partitionBy("doc_id", "item_id").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    lengths = small(items.select("item_id", F.size("words").alias("length")).distinct())
    hits = (hits.withColumn("near", F.collect_list("start").over(around)).join(lengths, "item_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", F.greatest(F.col("start") - SHIFT, F.lit(0)).alias("first"), "near", "length")).alias("hits")))
    equal = F.expr("transform(sequence(0, size(item) - 1), i -> if(exists(near, s -> get(piece, s + i - first) = item[i]), 1, 0))")
    overlap = F.expr("size(filter(equal, x -> x = 1)) / size(equal)")
    window = f"least(size(equal), {WINDOW})"
    best = F.expr(f"array_max(transform(sequence(1, size(equal) - {window} + 1), i -> size(filter(slice(equal, i, {window}), x -> x = 1)))) / {window}")
    return (documents.select("doc_id", "text").join(small(stored(hits, "hits")), "doc_id")
            .select("doc_id", F.inline(_pieces(word_hashes("text"), F.col("hits"))))
            .join(small(items.withColumnRenamed("words", "item")), "item_id")
            .select("doc_id", "item_id", equal.alias("equal"))
            .select("doc_id", "item_id", overlap.alias("overlap"), best.alias("best"))
            .where(F.greatest("overlap", "best") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def contaminated_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the matching items."""
    return contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
