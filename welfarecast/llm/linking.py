"""Exact links between similar documents within groups of candidates.

An index names documents that may be similar; whoever reaches each other over its entries
forms a group. Every document is sent to its group once, with its whole set of shingles,
and the links found there are as many as are needed to join similar documents, never all
pairs. Large groups are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welfarecast.llm.common import stored
from welfarecast.llm.components import connected_components
from welfarecast.llm.text import shingle_sets, slices

# Size of the shingle sets in one block of a group.
BLOCK_BYTES = 16 << 20


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = shingle_sets(part["text"], size)
                sets = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(first * 8), pa.py_buffer(found)])
                yield pa.record_batch([part["group"].combine_chunks(), part["blocks"].combine_chunks(), part["doc_id"].combine_chunks(), sets.cast(pa.binary())],
                                      ["group", "blocks", "doc_id", "shingles"])
    return run


def _parities(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bitmaps that hold, for each remainder of the hashes, whether the set has an odd number.

    Two bitmaps differ in no more bits than the sets have elements that only one of them holds.
    """
    counts = np.diff(first)
    width = 64 << int(np.clip(np.ceil(np.log2(max(counts.mean(), 1) / 32)), 0, 6))
    out, rows = [], max(1, (1 << 22) // width)
    for start in range(0, len(counts), rows):
        some = counts[start: start + rows]
        place = np.repeat(np.arange(len(some)) * width, some) + (sets[first[start]: first[start + len(some)]] % np.uint64(width)).astype(np.int64)
        out.append(np.packbits((np.bincount(place, minlength=len(some) * width) & 1).astype(np.uint8)).view(np.uint64).reshape(len(some), -1))
    return np.concatenate(out)


def spanning_links(ids: np.ndarray, sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[list, list]:
    """Links that join all sets which reach each other over similar ones.

    Sets are similar if what they share is ``percent`` hundredths of their union. From each
    set, the search goes on with those that it reaches first; a set that is reached leaves
    the rest, so a large group of copies takes few comparisons.
    """
    counts = np.diff(first)
    parities = _parities(sets, first)
    rest = np.argsort(counts, kind="stable")
    left, right = [], []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            u = reached.pop()
            sizes = counts[rest]
            low, high = np.searchsorted(sizes, [-(-percent * counts[u] // 100), 100 * counts[u] // percent + 1])
            some = rest[low:high]
            only = np.bitwise_count(parities[some] ^ parities[u]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(only * (100 + percent) <= (100 - percent) * (counts[some] + counts[u]))
            if not len(near):
                continue
            v = some[near]
            own = sets[first[u]: first[u + 1]]
            ends = np.cumsum(counts[v])
            all_of = np.concatenate([sets[first[i]: first[i + 1]] for i in v])
            same = own[np.minimum(np.searchsorted(own, all_of), len(own) - 1)] == all_of
            shared = np.add.reduceat(same, ends - counts[v], dtype=np.int64)
            found = 100 * shared >= percent * (counts[v] + counts[u] - shared)
            reached.extend(v[found])
            left.extend([ids[u]] * int(found.sum()))
            right.extend(ids[v[found]])
            keep = np.ones(len(rest), bool)
            keep[low + near[found]] = False
            rest = rest[keep]
    return left, right


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        shingles = group["shingles"].combine_chunks().cast(pa.large_binary())
        shingles = pa.concat_arrays(shingles.chunks) if isinstance(shingles, pa.ChunkedArray) else shingles
        first = np.frombuffer(shingles.buffers()[1], np.int64)[shingles.offset: shingles.offset + len(shingles) + 1]
        sets = np.frombuffer(shingles.buffers()[2], np.uint8)[first[0]: first[-1]].view(np.uint64)
        a, b = spanning_links(group["doc_id"].to_numpy(), sets, (first - first[0]) // 8, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def linked_components(documents: DataFrame, sizes: DataFrame, candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return id and component_id of the documents that are similar to one of smaller id.

    ``documents`` holds doc_id and text, ``sizes`` doc_id and n_shingles; ``candidates`` has
    a row (a, b) for entries of the index, enough to connect all documents that may be
    similar.
    """
    groups = connected_components(candidates).toDF("doc_id", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    blocks = (groups.join(sizes, "doc_id").groupBy("group")
              .agg(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("blocks")))
    placed = stored(groups.join(blocks, "group"), "groups")
    sets = (documents.join(placed, "doc_id").select("group", "blocks", "doc_id", "text")
            .mapInArrow(_full_sets(shingle_words), "group long, blocks int, doc_id long, shingles binary"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    others = F.expr("if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), own))")
    pairs = (sets.withColumn("own", own).withColumn("other", F.explode(others))
             .select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "doc_id", "shingles"))
    return connected_components(pairs.groupBy("group", "x", "y").applyInArrow(_links(percent), "a long, b long"))
