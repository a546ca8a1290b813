"""Near-duplicate documents by bottom-k sketches.

Two documents are linked if the word shingles they share are at least ``similarity`` of
all their shingles. Documents that reach each other over links form a component.

1. One hash function orders all shingles. A document's sketch holds its ``SKETCH``
   smallest hashes; documents with equal shingle sets are one from here on.
2. Inverted lists name the documents that retain the same four neighbouring values of the
   sketch. Where a fifth of the values differ, runs of four equal neighbours are missing
   from a whole sketch with a probability of 1e-5, and never from a whole set of 16 or
   more; smaller sets also have lists of fewer neighbours. A passage that many documents
   share rarely gives them equal runs, which keeps the lists short.
3. Lists of up to ``SHORT`` documents give all their pairs. In longer lists every document
   is paired with the one of the smallest id and with the one of the fewest shingles.
4. The similarity estimated on the sketch of the union drops most pairs. Those that are left
   form groups, in which the full sets are compared (:mod:`welfarecast.llm.linking`).
5. A longer list can then still hold documents outside its largest component. Their
   sketches are compared with those of the whole list, in blocks. Each block names as many
   similar pairs as connect its documents, and the groups so formed are compared in the same
   way. Of the links between components that only a long list can show, the estimate misses
   about one in 50,000 at a similarity of 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import stored, table
from welfarecast.llm.components import connected_components
from welfarecast.llm.linking import linked_components
from welfarecast.llm.text import mix, shingle_sets, slices

SKETCH = 56
RUN = 4
SHORT = 24
# How far the estimate, or the part of a sketch that two documents share, may fall short:
# over four standard deviations at a similarity of 0.8.
SLACK = 0.24
# Documents of a long list that are compared with as many others in one task.
BLOCK = 2048
_HIGHEST = np.uint64(1 << 63)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, digests, sketches = [], [], []
                sets, first = shingle_sets(part["text"], size)
                for start, end in zip(first, first[1:], strict=False):
                    found = sets[start:end]
                    counts.append(len(found))
                    digests.append(b"".join(int(x.sum()).to_bytes(8, "little") for x in (mix(found), mix(~found))))
                    # With the highest bit turned over, signed numbers sort as the unsigned ones did.
                    sketches.append((found[:SKETCH] ^ _HIGHEST).view(np.int64))
                yield pa.record_batch([part["doc_id"].combine_chunks(), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                       pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "sketch"])
    return run


def _forest(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of a row and a column that connect all that the true entries connect."""
    rows, columns = found.any(axis=1), found.any(axis=0)
    while rows.any():
        reached = [(int(rows.argmax()), True)]
        rows[reached[0][0]] = False
        while reached:
            at, is_row = reached.pop()
            rest = columns if is_row else rows
            new = np.flatnonzero((found[at] if is_row else found[:, at]) & rest)
            rest[new] = False
            reached.extend((int(i), not is_row) for i in new)
            yield from ((at, int(i)) if is_row else (int(i), at) for i in new)


def _similar(similarity: float):
    """Connect searching and other documents of different components if their sketches share
    about as many values as sets of their sizes and that similarity do."""
    def run(block: pa.Table) -> pa.Table:
        ids, component = block["doc_id"].to_numpy(), block["component_id"].to_numpy()
        sizes = pc.list_value_length(block["sketch"]).to_numpy()
        values, column = np.unique(pc.list_flatten(block["sketch"]).to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        searching = block["searching"].to_numpy()
        left, right = np.flatnonzero(searching), np.flatnonzero(~searching)
        place = np.zeros(len(ids), np.int64)
        place[left], place[right] = np.arange(len(left)), np.arange(len(right))
        both = np.intersect1d(column[searching[row]], column[~searching[row]])
        shared = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, len(both), BLOCK):
            some = both[start: start + BLOCK]
            new = np.full(len(values), -1)
            new[some] = np.arange(len(some))
            held = [np.zeros((len(side), len(some)), np.float32) for side in (left, right)]
            inside = new[column] >= 0
            for side, mask in zip(held, (searching[row], ~searching[row]), strict=True):
                side[place[row[inside & mask]], new[column[inside & mask]]] = 1
            shared += held[0] @ held[1].T
        count = block["n_shingles"].to_numpy()
        a, b = count[left][:, None], count[right][None]
        smaller, larger = np.minimum(a, b), np.maximum(a, b)
        part = similarity / (1 + similarity) * (1 + smaller / larger)
        found = (shared >= (part - SLACK) * np.minimum(larger, SKETCH)) & (smaller >= similarity * larger - 1e-9)
        found &= component[left][:, None] != component[right][None]
        a, b = np.array(list(_forest(found)), int).reshape(-1, 2).T
        a, b = ids[left[a]], ids[right[b]]
        return pa.table({"a": pa.array(np.minimum(a, b), pa.int64()), "b": pa.array(np.maximum(a, b), pa.int64())})
    return run


def _rest(entries: DataFrame, sketches: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Pairs that connect similar documents of the long lists which lie in different components."""
    placed = entries.join(components, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    largest = (placed.groupBy("key", "component_id").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max_by("component_id", F.struct("n", "component_id")).alias("largest"), F.count("*").alias("components"), F.sum("n").alias("all"))
               .where((F.col("components") > 1) & (F.col("all") > SHORT)).select("key", "largest"))
    # Half of each hash is enough to compare sketches.
    halves = sketches.select("doc_id", F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch"))
    long = (placed.join(largest, "key").join(halves, "doc_id")
            .withColumn("blocks", F.ceil(F.col("length") / BLOCK).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    columns = ["key", "doc_id", "n_shingles", "component_id", "sketch"]
    members = long.select(*columns, F.col("own").alias("x"), F.col("other").alias("y"), F.lit(False).alias("searching"))
    searching = long.where("component_id <> largest").select(*columns, F.col("other").alias("x"), F.col("own").alias("y"), F.lit(True).alias("searching"))
    return members.union(searching).groupBy("key", "x", "y").applyInArrow(_similar(similarity), "a long, b long").distinct()


def _entries(sketches: DataFrame) -> DataFrame:
    """The inverted lists of more than one document, a row for each document in them."""
    runs = F.expr(f"""transform(sequence(0, greatest(size(sketch) - {RUN}, 0)), i -> xxhash64(slice(sketch, i + 1, {RUN})))""")
    # Sets of up to 15 shingles can be linked with no more than three equal neighbours,
    # those of four and five among themselves with no more than two.
    three = F.expr("if(n_shingles <= 15, transform(sequence(1, size(sketch) - 2), i -> xxhash64(slice(sketch, i, 3))), array())")
    two = F.expr("if(n_shingles <= 5, transform(sequence(1, size(sketch) - 1), i -> xxhash64(slice(sketch, i, 2))), array())")
    entries = sketches.where("n_shingles > 3").select("doc_id", "n_shingles", F.explode(F.array_distinct(F.concat(runs, three, two))).alias("key"))
    lists = (entries.groupBy("key").agg(F.count("*").alias("length"), F.min("doc_id").alias("first"),
                                        F.min_by("doc_id", F.struct("n_shingles", "doc_id")).alias("shortest"))
             .where("length > 1"))
    return stored(entries.join(lists, "key"), "lists")


def _pairs(entries: DataFrame) -> DataFrame:
    """All pairs of the short lists and two stars of each long one, each pair once."""
    short = (entries.where(F.col("length") <= SHORT).groupBy("key").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
             .select("ids").distinct()
             .select(F.posexplode("ids").alias("at", "a"), "ids").select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b")))
    long = entries.where(F.col("length") > SHORT)
    stars = long.select("doc_id", F.explode(F.array("first", "shortest")).alias("b"))
    return short.union(stars).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    A to Z are lower-cased before the words are taken. A text shorter than a shingle is one
    shingle; one without words, or null, has none and is linked with nothing. Of each
    component the smallest id is kept. ``documents`` needs doc_id, which must be unique and
    not null, and text; other columns are ignored.
    """
    percent = round(100 * similarity)
    documents = documents.select("doc_id", "text")
    sketches = stored(documents.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, digest binary, sketch array<long>"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = stored(sketches.select("doc_id", "n_shingles", "digest").join(classes, ["digest", "n_shingles"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    chosen = sketches.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    entries = _entries(chosen)
    union = f"slice(array_sort(array_union(l.sketch, r.sketch)), 1, {SKETCH})"
    estimate = F.expr(f"size(array_intersect(array_intersect(l.sketch, r.sketch), {union})) / size({union})")
    likely = (_pairs(entries).join(sketches.alias("l"), F.col("a") == F.col("l.doc_id")).join(sketches.alias("r"), F.col("b") == F.col("r.doc_id"))
              .where(100 * F.least("l.n_shingles", "r.n_shingles") >= percent * F.greatest("l.n_shingles", "r.n_shingles"))
              .where(estimate >= similarity - SLACK).select("a", "b"))
    sizes = members.select("doc_id", "n_shingles")
    components = linked_components(documents, sizes, stored(likely, "pairs"), shingle_words, percent)
    rest = stored(_rest(entries, sketches, components.withColumnRenamed("id", "doc_id"), similarity), "rest")
    if not rest.isEmpty():
        ends = rest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        met = ends.join(components, "id", "left").select(F.coalesce("component_id", "id").alias("component_id")).distinct()
        # The members of the components that meet here are compared with each other too.
        meeting = rest.union(components.join(met, "component_id", "left_semi").select("id", "component_id"))
        more = linked_components(documents, sizes, meeting, shingle_words, percent)
        components = connected_components(more.union(components.select("id", "component_id")).toDF("a", "b"))
    components = components.withColumnRenamed("id", "first")
    return (members.join(components, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_table(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=4)
