"""Removal of passages that repeat across documents.

A passage repeats if ``size`` consecutive words of a document also start in a document
with a smaller id. Every word covered by such a window is removed.

1. Documents are dealt into blocks of a few megabytes by a hash of their id.
2. Each block sketches its windows: one row of counters, wide enough to hold many times
   the corpus's windows and sent sparsely, as the gaps between the counters that are set.
   The sketches are merged by range of counters. A merged counter never falls short of the
   number of blocks that hold a window, so windows estimated to stand in one block only
   are unique, and windows that repeat are never lost.
3. A second pass groups the remaining windows exactly, by a 128-bit hash, and finds the
   smallest document id of each.

What goes to a merging task is one entry for each window and block, however many copies a
block holds, and each task gets a range of hashes. Nothing is collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import table
from welfarecast.llm.text import Words, document_windows

BLOCK_BYTES = 4 << 20
# Counters per merging task. A task gets about RANGE_WINDOWS windows, so that one window
# in COUNTERS / RANGE_WINDOWS is taken for repeated by chance.
COUNTERS = 1 << 28
RANGE_WINDOWS = 4 << 20
SECOND = 0xA24BAED4963EE407


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal significance stand together, so that the leading zeros compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Block:
    """The windows of one block, ordered by range and counter."""

    def __init__(self, documents: pa.Table, size: int, ranges: int):
        self.documents = documents.take(pc.sort_indices(documents["doc_id"]))
        self.ids = self.documents["doc_id"].to_numpy()
        self.words = Words(self.documents["text"])
        hashes = self.words.hashes()
        self.at, self.first = document_windows(self.words, hashes, size)
        self.hashes, self.size, self.ranges = hashes, size, ranges
        # The upper half of the hash picks the counter, the lower half the range.
        self.range = ((self.first & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)).astype(np.uint64)
        self.cell = self.range * np.uint64(COUNTERS) + (self.first >> np.uint64(36))

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """The set counters, and which of them several documents of the block share."""
        order = np.argsort(self.cell, kind="stable")
        cells, owner = self.cell[order], self.words.row[self.at[order]]
        new = np.concatenate(([True], cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        last = np.concatenate((starts[1:], [len(cells)]))[: len(starts)] - 1
        return cells[starts], owner[starts] != owner[last]

    def keys(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct windows in the given counters: both hashes, range, smallest id."""
        found = np.flatnonzero(_isin(self.cell, cells))
        _, second = document_windows(self.words, self.hashes, self.size, SECOND)
        first, second = self.first[found], second[found]
        order = np.lexsort((found, second, first))
        first, second, found = first[order], second[order], found[order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        return first[new], second[new], self.range[found[new]], self.ids[self.words.row[self.at[found[new]]]]


def _isin(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values


def _by_range(ranges: np.ndarray, count: int) -> list[tuple[int, slice]]:
    """The stretches of a sorted array of range numbers."""
    edges = np.searchsorted(ranges, np.arange(count + 1, dtype=np.uint64))
    return [(k, slice(edges[k], edges[k + 1])) for k in range(count) if edges[k] < edges[k + 1]]


def _sketch(size: int, ranges: int):
    def run(documents: pa.Table) -> pa.Table:
        block = _Block(documents, size, ranges)
        cells, _ = block.cells()
        number = documents["block"][0].as_py()
        rows = [(k, number, _pack(np.diff(cells[part] % np.uint64(COUNTERS), prepend=np.uint64(0)).astype(np.uint32)))
                for k, part in _by_range(cells // np.uint64(COUNTERS), ranges)]
        return pa.table({"range": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([r[1] for r in rows], pa.int64()),
                         "cells": pa.array([r[2] for r in rows], pa.binary())})
    return run


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """For each block, the counters of a range that other blocks have set too."""
    parts = [np.cumsum(_unpack(x, "u4"), dtype=np.uint32) for x in sketches["cells"].to_pylist()]
    together = np.sort(np.concatenate(parts))
    repeated = np.unique(together[1:][together[1:] == together[:-1]])
    return pa.table({"block": sketches["block"], "range": sketches["range"],
                     "cells": pa.array([_pack(np.diff(p[_isin(p, repeated)], prepend=np.uint32(0))) for p in parts], pa.binary())})


def _candidates(size: int, ranges: int):
    def run(documents: pa.Table, merged: pa.Table) -> pa.Table:
        if not documents.num_rows:
            documents = documents.slice(0, 0)
        block = _Block(documents, size, ranges)
        cells, shared = block.cells()
        elsewhere = [np.cumsum(_unpack(c, "u4"), dtype=np.uint64) + np.uint64(k * COUNTERS)
                     for k, c in zip(merged["range"].to_pylist(), merged["cells"].to_pylist(), strict=True)]
        first, second, part, ids = block.keys(np.unique(np.concatenate([cells[shared], *elsewhere])))
        order = np.argsort(part, kind="stable")
        first, second, part, ids = first[order], second[order], part[order], ids[order]
        number = documents["block"][0].as_py()
        rows = [(k, number, _pack(first[p]), _pack(second[p]), _pack(ids[p])) for k, p in _by_range(part, ranges)]
        return pa.table({"range": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([r[1] for r in rows], pa.int64())}
                        | {name: pa.array([r[i] for r in rows], pa.binary())
                           for i, name in enumerate(("first", "second", "ids"), 2)})
    return run


def _merge_keys(keys: pa.Table) -> pa.Table:
    """For each block, the windows of which a smaller id stands in another block; windows
    that only this block holds are settled there."""
    blocks = keys["block"].to_numpy()
    parts = [_unpack(x, "u8") for x in keys["first"].to_pylist()]
    first = np.concatenate(parts)
    second = np.concatenate([_unpack(x, "u8") for x in keys["second"].to_pylist()])
    ids = np.concatenate([_unpack(x, "i8") for x in keys["ids"].to_pylist()])
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = np.lexsort((ids, second, first))
    first, second, row = first[order], second[order], row[order]
    later = np.zeros(len(first), bool)
    later[1:] = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    first, row = first[later], row[later]
    order = np.argsort(row, kind="stable")
    edges = np.searchsorted(row[order], np.arange(len(parts) + 1))
    first = first[order]
    return pa.table({"block": pa.array(blocks, pa.int64()),
                     "first": pa.array([_pack(np.diff(first[a:b], prepend=np.uint64(0))) for a, b in zip(edges, edges[1:], strict=False)], pa.binary())})


def _remove(size: int, ranges: int):
    def run(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        block = _Block(documents, size, ranges)
        words = block.words
        elsewhere = [np.cumsum(_unpack(x, "u8"), dtype=np.uint64) for x in repeated["first"].to_pylist()]
        gone = _isin(block.first, np.sort(np.concatenate(elsewhere))) if elsewhere else np.zeros(len(block.first), bool)
        # Within the block, the rows are in the order of their ids.
        order = np.argsort(block.first, kind="stable")
        hashes, ids = block.first[order], block.ids[words.row[block.at[order]]]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        smallest = ids[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(ids) else ids
        gone[order] |= smallest < ids
        change = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(change, block.at[gone], 1)
        np.add.at(change, block.at[gone] + size, -1)
        covered = np.cumsum(change)[:-1] > 0
        removed = np.concatenate(([0], np.cumsum(covered)))
        removed = removed[words.first[1:]] - removed[words.first[:-1]]
        texts = []
        for k, text in enumerate(block.documents["text"].to_pylist()):
            own = (text or "").encode().split()
            if removed[k]:
                own = [own[i] for i in np.flatnonzero(~covered[words.first[k]: words.first[k + 1]])]
            texts.append(b" ".join(own).decode())
        return pa.table({"doc_id": block.documents["doc_id"], "n_words": pa.array(np.diff(words.first), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.string())})
    return run


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Return doc_id, n_words, n_removed and kept_text, the kept words joined by spaces.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null, empty and
    short texts lose nothing. Of equal passages the document with the smallest id keeps
    its own; rows with equal ids keep both. Rows with a null id are treated as the smallest
    id, and an empty table gives an empty result.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((total + 1) / BLOCK_BYTES)
    # A word takes at least two bytes with the space after it, and usually about six.
    ranges = math.ceil((total + 1) / (6 * RANGE_WINDOWS))
    lowest = F.lit(-(1 << 63))
    dealt = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
                             F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), "text")
    by_block = dealt.groupBy("block")
    merged = (by_block.applyInArrow(_sketch(size, ranges), "range int, block long, cells binary")
              .groupBy("range").applyInArrow(_merge_sketches, "block long, range int, cells binary"))
    repeated = (by_block.cogroup(merged.groupBy("block"))
                .applyInArrow(_candidates(size, ranges), "range int, block long, first binary, second binary, ids binary")
                .groupBy("range").applyInArrow(_merge_keys, "block long, first binary"))
    return (by_block.cogroup(repeated.groupBy("block"))
            .applyInArrow(_remove(size, ranges), "doc_id long, n_words long, n_removed long, kept_text string")
            .withColumn("doc_id", F.nullif("doc_id", lowest)))


def repeated_passages_table(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document holds."""
    kept = remove_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
