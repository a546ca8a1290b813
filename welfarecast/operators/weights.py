"""Spatial weights as edge tables: row standardisation, lags and log-determinants.

``W`` is never formed as an n x n matrix. It lives as an edge DataFrame
``(src, dst, weight)``; a lag is a join on ``dst`` and a sum by ``src``. The error
models need ``ln det(I - lambda W)`` for many ``lambda``: ``W = D^-1 A`` is similar to
the symmetric ``S = D^-1/2 A D^-1/2``, so the log-determinant is a Chebyshev series
in ``S`` whose coefficients depend on ``lambda`` and whose traces ``tr T_m(S)`` do not.
The traces are sums over columns, which tasks compute in blocks from the edge table;
``tr T_2m`` and ``tr T_2m+1`` follow from ``T_m`` and ``T_m+1`` by the doubling
identities, so order 2K needs the polynomials only up to K.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Chebyshev order of the log-determinant series that the error-model fits begin with; they
# extend it until the terms left out are negligible at the lambda found.
LOGDET_ORDER = 48

# Regions whose columns one task computes.
COLUMN_BLOCK = 128

# Relative size below which further Chebyshev terms are dropped from the series for
# (I - lambda S)^-1 used in the variance of lambda.
SERIES_TOLERANCE = 1e-10


def restrict_edges(edges: DataFrame, ids: DataFrame, id_col: str = "gnd_id") -> DataFrame:
    """Edges whose two ends are both in ``ids``."""
    keep = ids.select(F.col(id_col).alias("_id")).distinct()
    e = edges.join(keep.withColumnRenamed("_id", "src"), "src", "left_semi")
    return e.join(keep.withColumnRenamed("_id", "dst"), "dst", "left_semi").select("src", "dst")


def row_standardize(edges: DataFrame, ids: DataFrame | None = None, id_col: str = "gnd_id") -> DataFrame:
    """Weight 1 / out-degree, after restricting the edges to ``ids``; islands get no rows."""
    e = restrict_edges(edges, ids, id_col) if ids is not None else edges.select("src", "dst")
    deg = F.count(F.lit(1)).over(Window.partitionBy("src"))
    return e.withColumn("weight", F.lit(1.0) / deg.cast("double"))


def spatial_lag(df: DataFrame, weights: DataFrame, cols: Sequence[str], id_col: str = "gnd_id",
                prefix: str = "w_") -> DataFrame:
    """Neighbour average ``W v`` of each column, 0 for regions without edges.

    One row per row of ``df``; the edges join on ``dst`` and sum by ``src``.
    """
    cols = list(cols)
    vals = df.select(F.col(id_col).alias("dst"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    lagged = (weights.join(vals, "dst", "inner").groupBy("src")
              .agg(*[F.sum(F.col("weight") * F.col(f"_v{i}")).alias(f"{prefix}{c}") for i, c in enumerate(cols)]))
    out = df.join(lagged.withColumnRenamed("src", id_col), id_col, "left")
    return out.withColumns({f"{prefix}{c}": F.coalesce(F.col(f"{prefix}{c}"), F.lit(0.0)) for c in cols})


def symmetric_weights(weights: DataFrame) -> DataFrame:
    """``S = D^-1/2 A D^-1/2`` as ``(i, j, v)`` from a row-standardised symmetric edge set."""
    deg = weights.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("d"))
    e = weights.select("src", "dst")
    e = e.join(deg.withColumnRenamed("src", "_s").withColumnRenamed("d", "ds"), e["src"] == F.col("_s")).drop("_s")
    e = e.join(deg.withColumnRenamed("src", "_t").withColumnRenamed("d", "dt"), e["dst"] == F.col("_t")).drop("_t")
    return e.select(F.col("src").alias("i"), F.col("dst").alias("j"),
                    (F.lit(1.0) / F.sqrt(F.col("ds") * F.col("dt"))).alias("v"))


def _by_column(s: DataFrame, ids: DataFrame, id_col: str, measure, schema: str) -> DataFrame:
    """Apply ``measure`` to blocks of columns of the graph's polynomials.

    The recurrence ``T_m+1 = 2 S T_m - T_m-1`` treats every column on its own. Each task
    gets some regions, whose unit vectors are its columns of ``T_0``, and the edge table of
    the region graph, and returns sums alone; no product of matrices is stored.
    ``measure(product, start, own, degree, regions)`` gets the product with S, the block of
    ``T_0``, the rows of its regions, the degrees of all, and the ids of its regions.
    """
    own = ids.select(F.col(id_col).alias("region")).distinct()
    blocks = own.count() // COLUMN_BLOCK + 1
    own = own.withColumn("block", F.pmod(F.xxhash64("region"), F.lit(blocks)).cast("int"))
    edges = s.select("i", "j", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def run(regions, links):
        if regions.empty:
            return measure(None, np.zeros((0, 0)), np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64))
        links = links.sort_values(["i", "j"])
        nodes = np.unique(np.concatenate([regions["region"], links["i"], links["j"]]).astype(np.int64))
        row, column = np.searchsorted(nodes, links["i"]), np.searchsorted(nodes, links["j"])
        rows, starts = np.unique(row, return_index=True)
        weight = links["v"].to_numpy(float)[:, None]

        def product(x):
            out = np.zeros_like(x)
            if len(rows):
                out[rows] = np.add.reduceat(weight * x[column], starts, axis=0)
            return out

        ids = np.sort(regions["region"].to_numpy(np.int64))
        at = np.searchsorted(nodes, ids)
        start = np.zeros((len(nodes), len(at)))
        start[at, np.arange(len(at))] = 1.0
        return measure(product, start, at, np.bincount(row, minlength=len(nodes)).astype(float), ids)

    return own.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(run, schema)


def chebyshev_traces(s: DataFrame, ids: DataFrame, order: int, id_col: str = "gnd_id") -> list[float]:
    """``tr T_m(S)`` for m = 0..order; islands have empty rows in S.

    S is symmetric, so ``tr T_2m = 2 tr(T_m T_m) - n`` and
    ``tr T_2m+1 = 2 tr(T_m T_m+1) - tr S``: half as many steps as traces.
    """
    def measure(product, start, own, degree, regions):
        traces = np.zeros(order + 3)
        if len(own):
            before, now = start, product(start)
            traces[:2] = len(own), now[own, np.arange(len(own))].sum()
            for m in range(1, order // 2 + 1):
                before, now = now, 2 * product(now) - before
                traces[2 * m] = 2 * (before * before).sum() - traces[0]
                traces[2 * m + 1] = 2 * (before * now).sum() - traces[1]
        return pd.DataFrame({"m": np.arange(order + 1), "trace": traces[: order + 1]})

    sums = _by_column(s, ids, id_col, measure, "m int, trace double").groupBy("m").agg(F.sum("trace").alias("trace"))
    return [row["trace"] for row in sums.orderBy("m").collect()]


def _r_of(lam: float) -> float:
    return lam / (1.0 + math.sqrt(max(0.0, 1.0 - lam * lam)))


@dataclass
class LogDet:
    """``ln det(I - lambda W)`` from the Chebyshev traces of ``S``.

    With ``r = lambda / (1 + sqrt(1 - lambda^2))``,
    ``ln det = -n ln(1 + r^2) - 2 sum_m r^m tr T_m / m``.
    """

    traces: list[float]
    n: int = field(init=False)

    def __post_init__(self):
        self.n = int(round(self.traces[0]))

    def value(self, lam: float) -> float:
        r = _r_of(lam)
        total = -self.n * math.log1p(r * r)
        rm = 1.0
        for m in range(1, len(self.traces)):
            rm *= r
            total -= 2.0 * rm * self.traces[m] / m
        return total

    def derivatives(self, lam: float) -> tuple[float, float]:
        """First and second derivative in lambda, differentiating the series exactly.

        They give ``tr(A) = -f'`` and ``tr(AA) = -f''`` for ``A = W (I - lambda W)^-1``.
        """
        r = _r_of(lam)
        q = 1.0 + r * r
        f_r = -self.n * 2.0 * r / q
        f_rr = -self.n * (2.0 * q - 4.0 * r * r) / (q * q)
        for m in range(1, len(self.traces)):
            f_r -= 2.0 * r ** (m - 1) * self.traces[m]
            if m >= 2:
                f_rr -= 2.0 * (m - 1) * r ** (m - 2) * self.traces[m]
        g = q * q / (2.0 * (1.0 - r * r))
        g_r = r * q * (3.0 - r * r) / (1.0 - r * r) ** 2
        return f_r * g, f_rr * g * g + f_r * g_r * g


def order_for(lam: float, tol: float = SERIES_TOLERANCE) -> int:
    """Order from which on the terms of the series for ``lam`` are below ``tol``."""
    r = abs(_r_of(lam))
    return 2 if r < tol else max(2, math.ceil(math.log(tol) / math.log(r)) + 1)


def _inverse_columns(product, start: np.ndarray, lam: float) -> np.ndarray:
    """The columns of ``(I - lambda S)^-1`` that belong to the unit vectors ``start``.

    The inverse is the Chebyshev series ``g0 I + sum_m g_m T_m(S)`` with ``g_m``
    proportional to ``r^m``.
    """
    r = _r_of(lam)
    scale = (1.0 + r * r) / (1.0 - r * r)
    before, now = start, product(start)
    inverse = scale * start + 2.0 * scale * r * now
    for m in range(2, order_for(lam) + 1):
        before, now = now, 2 * product(now) - before
        inverse = inverse + 2.0 * scale * r ** m * now
    return inverse


def error_variance_factors(s: DataFrame, ids: DataFrame, lam: float, id_col: str = "gnd_id") -> DataFrame:
    """Diagonal of ``(B'B)^-1`` for ``B = I - lambda W``, for the regions in ``ids``.

    It is the sum of squares of each row of ``B^-1 = D^-1/2 (I - lambda S)^-1 D^1/2``; by the
    symmetry of S, a row there is a column here. Regions without neighbours have 1. Returns
    ``id_col`` and ``factor``.
    """
    def measure(product, start, own, degree, regions):
        if not len(own):
            return pd.DataFrame({id_col: regions, "factor": np.zeros(0)})
        weight = np.where(degree[own] > 0, degree[:, None] / np.maximum(degree[own], 1), 0)
        weight[own, np.arange(len(own))] = 1
        return pd.DataFrame({id_col: regions, "factor": (_inverse_columns(product, start, lam) ** 2 * weight).sum(axis=0)})

    return _by_column(s, ids, id_col, measure, f"{id_col} long, factor double")


def trace_ata(s: DataFrame, ids: DataFrame, lam: float, id_col: str = "gnd_id") -> float:
    """``tr(A'A)`` for ``A = W (I - lambda W)^-1``.

    ``A = D^-1/2 M D^1/2`` with ``M = S (I - lambda S)^-1``, so
    ``tr(A'A) = sum_ij M_ij^2 d_i / d_j``. Islands contribute nothing.
    """
    def measure(product, start, own, degree, regions):
        if not len(own):
            return pd.DataFrame({"total": [0.0]})
        inverse = product(start) if abs(lam) < 1e-12 else (_inverse_columns(product, start, lam) - start) / lam
        linked = degree[own] > 0
        return pd.DataFrame({"total": [(inverse[:, linked] ** 2 * degree[:, None] / degree[own][linked]).sum()]})

    return float(_by_column(s, ids, id_col, measure, "total double").agg(F.sum("total")).first()[0] or 0.0)


def weight_traces(weights: DataFrame) -> tuple[float, float]:
    """``tr(W'W)`` and ``tr(WW)`` from the edge table."""
    ww = weights.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0
    rev = weights.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("weight").alias("rw"))
    w2 = weights.join(rev, ["src", "dst"]).agg(F.sum(F.col("weight") * F.col("rw"))).first()[0] or 0.0
    return float(ww), float(w2)
