"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to whole numbers. For a block of vectors, the index holds one
bitmap for each bit of each component, with a bit per vector. The scores of a whole block
are the weighted sum of these slices, which takes only AND, OR and XOR of bitmaps. The best
rows are then chosen from the most significant slice of the scores downward; rows that are
still equal after the last slice are chosen by the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welfarecast.llm.common import stored, table

BLOCK_ROWS = 1 << 16
QUERY_ROWS = 64


def _quantise(factor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for key, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist(), strict=True):
                if key is not None and vector and None not in vector:
                    x = np.floor(np.array(vector, np.float64) * factor)
                    if np.isfinite(x).all():
                        ids.append(key)
                        found.append(x.astype(np.int64))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["vec_id", "vector"])
    return run


def _add(levels: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of the given significance into one bitmap for each significance."""
    total, place = [], 0
    while any(at >= place for at in levels):
        maps = levels.pop(place, [])
        carries = levels.setdefault(place + 1, []) if len(maps) > 1 or any(at > place for at in levels) else []
        while len(maps) > 2:
            a, b, c = maps.pop(), maps.pop(), maps.pop()
            half = a ^ b
            maps.insert(0, half ^ c)
            carries.append((a & b) | (half & c))
        if len(maps) == 2:
            a, b = maps
            maps = [a ^ b]
            carries.append(a & b)
        total.append(maps[0] if maps else None)
        place += 1
    return total


class BitSlicedIndex:
    """``ids`` must ascend; ``vectors`` holds whole numbers, a row for each id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        size = -len(ids) % 64
        self.slices = []
        for column, low, high in zip(vectors.T, self.low, self.high, strict=True):
            code = np.pad(column - low, (0, size)).astype(np.uint64)
            self.slices.append([np.packbits((code >> np.uint64(bit)).astype(np.uint8) & 1, bitorder="little").view(np.uint64)
                                for bit in range(int(high - low).bit_length())])
        self.rows = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, size)), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the scores, less a constant; least significant first. A negative
        weight counts the complement of its component."""
        levels: dict[int, list[np.ndarray]] = {}
        for weight, maps in zip(query.tolist(), self.slices, strict=True):
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    for at, bitmap in enumerate(maps):
                        levels.setdefault(at + bit, []).append(bitmap if weight > 0 else ~bitmap)
        return [x if x is not None else np.zeros_like(self.rows) for x in _add(levels)]

    def top(self, query: np.ndarray, own: int | None, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` best rows other than ``own``."""
        open_, sure = self.rows.copy(), np.zeros_like(self.rows)
        for at in np.flatnonzero(self.ids == own) if own is not None else ():
            open_[at // 64] &= ~np.uint64(1 << (int(at) % 64))
        found = 0
        for bitmap in reversed(self.scores(query)):
            ones = open_ & bitmap
            more = int(np.bitwise_count(ones).sum())
            if found + more > count:
                open_ = ones
            else:
                sure, found, open_ = sure | ones, found + more, open_ & ~bitmap
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_)]
        chosen = np.concatenate((rows[0], rows[1][: count - found]))
        return self.ids[chosen], self.vectors[chosen] @ query


def _search(count: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("vec_id")
            vectors = np.stack([np.asarray(x.values) for x in rows["vector"]])
            index = BitSlicedIndex(rows["vec_id"].to_numpy(), vectors)
            for key, query in zip(queries["vec_id"].to_pylist(), queries["vector"], strict=True):
                ids, scores = index.top(np.asarray(query.values), key, count)
                out.append((np.full(len(ids), key), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), columns, strict=True)})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 5, factor: int = 256) -> DataFrame:
    """Return query_id, rank, vec_id and score of each query's best other vectors.

    ``vectors`` and ``queries`` have vec_id and embedding. Components are multiplied by
    ``factor`` and rounded down; scores must stay below 2 ** 63. Vectors that are null or
    empty, or hold a null or a value that is not finite, take no part. Only vectors of as
    many components are compared. Equal scores rank by the smaller vec_id.

    Every query meets every block of vectors once; a block's work is done within one task.
    """
    kind = "vec_id long, vector array<long>"
    rows = stored(vectors.select("vec_id", "embedding").mapInArrow(_quantise(factor), kind), "vectors").withColumn("size", F.size("vector"))
    asked = stored(queries.select("vec_id", "embedding").mapInArrow(_quantise(factor), kind), "queries").withColumn("size", F.size("vector"))
    blocks, parts = rows.count() // BLOCK_ROWS + 1, asked.count() // QUERY_ROWS + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = rows.withColumn("block", deal(blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", deal(parts)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "block", "part"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(count), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_table(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = table(spark, root, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
