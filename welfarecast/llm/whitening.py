"""Whitening of embeddings on their principal components.

1. Spark reduces the vectors to the distinct ones, whose sums and centred cross-products
   are whole numbers and therefore exact, in any order of the tasks.
2. The covariance, one small matrix, is decomposed in single precision.
3. Steps of the iteration of Ogita and Aishima correct these eigenvectors by matrix products
   in extended precision; each step about doubles the correct digits. Eigenvalues too close
   for a step to tell apart are solved as a small problem of their own.
4. Every vector is centred, projected and scaled in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import stored, table

# Correction steps at most; from single precision, three are usually enough.
STEPS = 20
# Eigenvalues below this share of the largest are rounding errors of zero.
ZERO = 1e-13
# Largest whole number on the grid of the query, far beyond any embedding.
LARGEST = 1 << 22


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, of a symmetric matrix.

    The largest entry of each vector is positive.
    """
    v = matrix.astype(np.longdouble)
    x = np.linalg.eigh(v.astype(np.float32))[1].astype(np.longdouble)
    size, before = np.sqrt((v * v).sum()), np.inf
    for _ in range(STEPS):
        rest = np.eye(len(v)) - x.T @ x
        turned = x.T @ v @ x
        # Only an exactly symmetric matrix keeps the vectors of close eigenvalues orthogonal.
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(rest))
        order = np.argsort(-values, kind="stable")
        x, values, rest, turned = x[:, order], values[order], rest[np.ix_(order, order)], turned[np.ix_(order, order)]
        wrong = turned - np.diag(values)
        unclear = 2 * (np.sqrt((wrong * wrong).sum()) + size * np.sqrt((rest * rest).sum()))
        cluster = np.concatenate(([0], np.cumsum(values[:-1] - values[1:] > unclear)))
        apart = cluster[:, None] != cluster[None]
        gap = np.where(apart, values[None] - values[:, None], 1)
        step = np.where(apart, (turned + values[None] * rest) / gap, rest / 2)
        x = x + x @ step
        for members in (np.flatnonzero(cluster == c) for c in np.flatnonzero(np.bincount(cluster) > 1)):
            # Less their mean, the values of a cluster keep the digits that tell them apart.
            some = x[:, members]
            inner = some.T @ (v @ some) - values[members].mean() * (some.T @ some)
            x[:, members] = some @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
        # Close eigenvalues leave a rest of rounding errors, which further steps don't reduce.
        now = np.abs(step).max()
        if now < 1e-16 or before / 4 < now < 1e-6:
            break
        before = now
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (v @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order].astype(float), (x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(v))])).astype(float)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each entry, for each length of vectors."""
    totals = {}
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths).to_pylist():
            x = _matrix(batch["vector"].filter(pc.equal(lengths, length)), length)
            n, total = totals.get(length, (0, 0))
            totals[length] = n + len(x), total + x.sum(axis=0)
    for length, (n, total) in totals.items():
        yield pa.record_batch([pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()),
                               pa.array([n] * length, pa.int64()), pa.array(total, pa.int64())], ["length", "at", "n", "total"])


def _products(centre: np.ndarray):
    """Cross-products of the vectors less a whole centre, exact while they have up to 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), np.longdouble)
        for batch in batches:
            x = (_matrix(batch["vector"], len(centre)) - centre).astype(float)
            total += x.T @ x
        i, j = np.triu_indices(len(centre))
        if total.any():
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                   pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])
    return run


@dataclass
class Whitening:
    """``n`` distinct vectors with entry sums ``sums``, and the eigenvalues and eigenvectors
    (columns) of their covariance, for the components that vary."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def _centred(self, column: pa.Array) -> np.ndarray:
        return self.n * _matrix(column, len(self.sums)) - self.sums

    def _project(self, centred: np.ndarray) -> np.ndarray:
        return centred / self.n @ self.axes / np.sqrt(self.values)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return vec_id, deviation and whitened, an array with an entry for each component.

        ``deviation`` is the exact squared distance from the mean times the square of n,
        or null where 64 bits can't hold it. Vectors of other lengths are left out.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centred = self._centred(batch["vector"])
                too_long = (centred.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
                whitened = self._project(centred)
                yield pa.record_batch([batch["vec_id"], pa.array((centred * centred).sum(axis=1), pa.int64(), mask=too_long),
                                       pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
        same = vectors.where(F.size("vector") == len(self.sums)).select(F.col("vec_id").cast("long"), "vector")
        return same.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")

    def identity_error(self, distinct: DataFrame) -> float:
        """Largest absolute entry of the whitened vectors' covariance less the identity."""
        count = len(self.values)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((count, count + 1))
            for batch in batches:
                y = self._project(self._centred(batch["vector"]))
                total += y.T @ np.column_stack((y, np.ones(len(y))))
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

        total = np.zeros((count, count + 1))
        for row in distinct.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
            total[row.i, row.j] = row.total / self.n
        return float(np.abs(total[:, :-1] - np.outer(total[:, -1], total[:, -1]) - np.eye(count)).max())


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different vector once, stored for the passes of a fit."""
    return stored(vectors.where(F.size("vector") > 0).select("vector").distinct(), "vectors")


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on the vectors (arrays of long) of the most frequent length.

    Components along which the vectors don't vary are left out. Returns None if there are
    none that vary, as for an empty table or a single vector.
    """
    sums = (distinct.mapInArrow(_sums, "length int, at int, n long, total long").groupBy("length", "at")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    rows = sums.join(F.broadcast(sums.groupBy("length").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).limit(1).select("length")),
                     "length").orderBy("at").collect()
    if not rows:
        return None
    n, total = rows[0].n, [int(row.total) for row in rows]
    centre = [round(Fraction(s, n)) for s in total]
    rest = [s - n * c for s, c in zip(total, centre, strict=True)]
    same = distinct.where(F.size("vector") == len(total))
    covariance = np.zeros((len(total), len(total)), np.longdouble)
    for row in same.mapInArrow(_products(np.array(centre, np.int64)), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        exact = Fraction(n * int(row.total) - rest[row.i] * rest[row.j], n * n)
        high = float(exact)
        covariance[row.i, row.j] = covariance[row.j, row.i] = np.longdouble(high) + np.longdouble(float(exact - Fraction(high)))
    if not covariance.any():
        return None
    values, axes = eigenvectors(covariance)
    kept = min(components, int((values > ZERO * values[0]).sum()))
    return Whitening(n, np.array(total, np.int64), values[:kept], axes[:, :kept], values[:kept] / float(np.trace(covariance)))


def whitened_embeddings(embeddings: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whiten embeddings on a grid of ``steps`` to the unit, a row for each component.

    ``embeddings`` needs vec_id and embedding; other columns are ignored. An entry c becomes
    floor(steps * c) + offset. Rows whose vector is null or empty or holds a null, NaN or
    infinite entry are left out, and so are vectors of a length other than the most frequent
    one. Copies of a vector count once in the fit and are all returned. Tables without two
    different vectors give no rows.

    Returns vec_id, component (from 1), n (different vectors), deviation (see
    :class:`Whitening`), whitened, explained (the component's share of the variance) and
    identity_error.
    """
    whole = f"transform(embedding, c -> cast(greatest(least(floor(cast(c as double) * {steps}), {LARGEST}), -{LARGEST}) as long) + {offset})"
    usable = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    vectors = embeddings.where(usable).select("vec_id", F.expr(whole).alias("vector"))
    distinct = distinct_vectors(vectors)
    fit = fit_whitening(distinct, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = fit.identity_error(distinct.where(F.size("vector") == len(fit.sums)))
    explained = F.array(*[F.lit(float(x)) for x in fit.explained])
    return (fit.transform(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings_table(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened_embeddings(table(spark, root, "embeddings"))
