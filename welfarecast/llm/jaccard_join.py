"""Similarity join of word-shingle sets by partitions of all shingles.

1. Sets are put into bands by size. The sizes of a band and the similarity bound the number
   of shingles that only one of two similar sets holds. With one segment more than that,
   into which a hash deals all shingles, similar sets agree on at least one whole segment.
2. The index lists, for each band and segment, the documents with equal subsets in it. A
   document belongs to the bands of all partners at least as large as itself.
3. A subset that more than ``LONG`` documents hold is costly to look up. These documents also
   list their subsets with one shingle left out, which finds partners that differ by one
   shingle in a segment, so that such a segment counts for two. A document for which cheap
   segments count for enough leaves its costly ones out; the others keep them.
4. Documents that meet in a list are compared exactly (:mod:`welfarecast.llm.linking`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import small, stored, table
from welfarecast.llm.linking import linked_components
from welfarecast.llm.text import mix, shingle_sets, slices

# Documents in a list from which on other segments are preferred.
LONG = 64


class Bands:
    """Upper sizes of the bands, and how many segments each band has."""

    def __init__(self, percent: int):
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 10_000 // percent ** 2))
        self.percent = percent
        self.tops = np.array(tops)
        self.segments = 2 * self.tops * (100 - percent) // (100 + percent) + 1

    def of(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last band that sets of these sizes belong to."""
        return np.searchsorted(self.tops, counts), np.searchsorted(self.tops, 100 * counts // self.percent)


def _subsets(bands: Bands, sets: np.ndarray, first: np.ndarray, band: np.ndarray, rows: np.ndarray):
    """Keys of the segments of the given sets in the given bands.

    Returns each set's number of segments, a key for each segment (a sum over its shingles),
    and each shingle's segment and part of the key.
    """
    counts = np.diff(first)[rows]
    segments = bands.segments[band]
    start = np.cumsum(segments) - segments
    inside = np.arange(counts.sum()) + np.repeat(first[rows] - np.cumsum(counts) + counts, counts)
    place = np.repeat(start, counts) + (mix(sets[inside]) % np.repeat(segments, counts).astype(np.uint64)).astype(np.int64)
    parts = mix(~sets[inside])
    order = np.argsort(place, kind="stable")
    used, begin = np.unique(place[order], return_index=True)
    number = np.arange(segments.sum()) - np.repeat(start, segments)
    keys = mix((np.repeat(band, segments) << 40 | number).astype(np.uint64))
    if len(used):
        keys[used] += np.add.reduceat(parts[order], begin)
    return segments, keys, place, parts


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _signatures(size: int, bands: Bands):
    """Size, digest and, for the first and any further bands, the keys of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, first = shingle_sets(part["text"], size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                digests = np.zeros((len(counts), 2), np.uint64)
                for i, parts in enumerate((mix(sets), mix(~sets)) if len(some) else ()):
                    digests[some, i] = np.add.reduceat(parts, first[some])
                low, high = bands.of(counts)
                keys = []
                for step in range(int((high - low).max(initial=0)) + 1):
                    rows = np.flatnonzero((counts > 0) & (low + step <= high))
                    segments, found, _, _ = _subsets(bands, sets, first, low[rows] + step, rows)
                    lengths = np.zeros(len(counts), np.int64)
                    lengths[rows] = segments
                    keys.append(_lists(found, lengths))
                all_keys = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * len(keys), pa.int32()),
                                                    pa.concat_arrays(keys).take(pa.array(np.arange(len(counts) * len(keys)).reshape(len(keys), -1).T.ravel())))
                yield pa.record_batch([part["doc_id"].combine_chunks(), pa.array(counts, pa.int64()),
                                       pa.array([x.tobytes() for x in digests], pa.binary()), all_keys], ["doc_id", "n_shingles", "digest", "keys"])
    return run


def _neighbours(size: int, bands: Bands):
    """For documents and bands, the keys of all subsets and of these with one shingle left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, first = shingle_sets(part["text"], size)
                rows = np.arange(len(part))
                band = bands.of(np.diff(first))[0] + part["step"].to_numpy()
                segments, keys, place, parts = _subsets(bands, sets, first, band, rows)
                number = np.arange(len(keys)) - np.repeat(np.cumsum(segments) - segments, segments)
                at = np.concatenate((np.arange(len(keys)), place))
                row = np.repeat(rows, segments)[at]
                yield pa.record_batch([part["doc_id"].combine_chunks().take(pa.array(row)), part["step"].combine_chunks().take(pa.array(row)),
                                       pa.array(number[at], pa.int32()), pa.array(np.concatenate((keys, keys[place] - parts)).view(np.int64))],
                                      ["doc_id", "step", "segment", "key"])
    return run


def _listed(entries: DataFrame) -> DataFrame:
    """The entries of lists of more than one document, with the list's length and first one."""
    lists = entries.groupBy("key").agg(F.count("*").alias("length"), F.min("doc_id").alias("first")).where("length > 1")
    return entries.join(lists, "key")


def candidates(documents: DataFrame, signatures: DataFrame, shingle_words: int, bands: Bands) -> DataFrame:
    """Rows (a, b) that connect all documents which may be similar."""
    entries = (signatures.select("doc_id", F.posexplode("keys").alias("step", "keys")).where("size(keys) > 0")
               .select("doc_id", "step", F.size("keys").alias("segments"), F.posexplode("keys").alias("segment", "key")))
    found = stored(_listed(entries), "lists")
    short = found.where(F.col("length") <= LONG).select("doc_id", "first")
    costly = found.where(F.col("length") > LONG)
    users = stored(costly.groupBy("doc_id", "step").agg(F.first("segments").alias("segments"), F.count("*").alias("costly")), "users")
    if users.isEmpty():
        return short.toDF("a", "b")
    near = stored(documents.join(small(users), "doc_id").select("doc_id", "step", "text")
                  .mapInArrow(_neighbours(shingle_words, bands), "doc_id long, step int, segment int, key long"), "neighbours")
    met = stored(_listed(near), "neighbour-lists")
    # A segment counts for two, unless looking up its neighbours is costly too.
    crowded = (met.where(F.col("length") > LONG).select("doc_id", "step", "segment").distinct()
               .join(costly.select("doc_id", "step", "segment"), ["doc_id", "step", "segment"], "left_anti")
               .groupBy("doc_id", "step").agg(F.count("*").alias("crowded")))
    bound = (users.join(crowded, ["doc_id", "step"], "left")
             .where(2 * (F.col("segments") - F.col("costly")) - F.coalesce("crowded", F.lit(0)) < F.col("segments")).select("doc_id", "step"))
    kept = costly.select("doc_id", "step", "key").join(bound, ["doc_id", "step"], "left_semi")
    return (short.union(met.where(F.col("length") <= LONG).select("doc_id", "first"))
            .union(_listed(kept).select("doc_id", "first")).toDF("a", "b"))


def similar_documents(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return doc_id, n_shingles and component_id of every document.

    Two documents are linked if they share ``similarity`` (rounded to hundredths) of all
    their different shingles; a component holds all documents that reach each other over
    links, and is named by its smallest id. A to Z are lower-cased before the words are
    taken. A text shorter than a shingle is one shingle; one without words, or null, has
    none and is linked with nothing. ``documents`` needs doc_id, which must be unique and
    not null, and text; other columns are ignored. An empty table gives no rows.
    """
    bands = Bands(round(100 * similarity))
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signatures = stored(documents.mapInArrow(_signatures(shingle_words, bands), "doc_id long, n_shingles long, digest binary, keys array<array<long>>"), "signatures")
    equal = signatures.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = stored(signatures.select("doc_id", "n_shingles", "digest").join(equal, ["digest", "n_shingles"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    different = signatures.join(members.where("doc_id = first and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")
    components = linked_components(documents, members.select("doc_id", "n_shingles"), candidates(documents, different, shingle_words, bands),
                                   shingle_words, bands.percent)
    return (members.join(components.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id")))


def similar_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, root, "documents"), shingle_words=3, similarity=0.9)
