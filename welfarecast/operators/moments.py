"""Distributed moment matrices for wide numeric tables.

A model or principal-component fit needs sums of products between every pair of
columns. Writing one ``sum`` per pair would mean thousands of aggregate expressions,
so each task multiplies its Arrow batch as a NumPy matrix instead and emits the
partial sums in long form (one row per matrix cell). Spark then adds the partials by
cell. Only the final k x k numbers reach the driver; the rows never do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELL_SCHEMA = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"


def _partial_products(cols: list[str], centre: np.ndarray, pairwise: bool):
    k = len(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[cols].to_numpy(dtype=float) - centre
            present = ~np.isnan(x)
            if not pairwise:
                keep = present.all(axis=1)
                x, present = x[keep], present[keep]
            m = present.astype(float)
            x0 = np.where(present, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m          # sum of x_i over rows where x_j is present
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sx": sx.ravel(), "sy": sx.T.ravel(),
            "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
        })

    return run


class PairMoments:
    """Summed pairwise moments of centred columns: counts, sums and cross-products.

    ``n[i, j]`` counts rows where both columns are present (or complete rows, when
    built with ``pairwise=False``); ``sx[i, j]`` sums column i over those rows, and so on.
    """

    def __init__(self, cols: list[str], centre: np.ndarray, cells: list):
        k = len(cols)
        self.cols = cols
        self.centre = centre
        self.n = np.zeros((k, k))
        self.sx = np.zeros((k, k))
        self.sy = np.zeros((k, k))
        self.sxx = np.zeros((k, k))
        self.syy = np.zeros((k, k))
        self.sxy = np.zeros((k, k))
        for r in cells:
            for name in ("n", "sx", "sy", "sxx", "syy", "sxy"):
                getattr(self, name)[r["i"], r["j"]] = r[name]

    def covariance(self) -> np.ndarray:
        """Sample covariance over the rows each pair shares (divisor n - 1)."""
        n = self.n
        with np.errstate(invalid="ignore", divide="ignore"):
            return (self.sxy - self.sx * self.sy / n) / (n - 1)

    def correlation(self) -> np.ndarray:
        """Pearson correlation over the rows each pair shares."""
        n = self.n
        with np.errstate(invalid="ignore", divide="ignore"):
            cov = self.sxy - self.sx * self.sy / n
            vx = self.sxx - self.sx * self.sx / n
            vy = self.syy - self.sy * self.sy / n
            return cov / np.sqrt(vx * vy)


def column_means(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Mean of each column over its non-NULL values (NaN when it has none)."""
    if not cols:
        return np.zeros(0)
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return np.array([np.nan if row[i] is None else row[i] for i in range(len(cols))], dtype=float)


def pair_moments(df: DataFrame, cols: Sequence[str], pairwise: bool = True,
                 centre: np.ndarray | None = None) -> PairMoments:
    """Pairwise moments of ``cols`` in one distributed pass.

    Values are centred by ``centre`` (by default the column means, from one cheap
    aggregate) before multiplying, which keeps the sums well conditioned.
    """
    cols = list(cols)
    if centre is None:
        centre = np.nan_to_num(column_means(df, cols))
    fn = _partial_products(cols, np.asarray(centre, dtype=float), pairwise)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    partials = data.mapInPandas(fn, _CELL_SCHEMA)
    cells = (partials.groupBy("i", "j")
             .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
             .collect())
    return PairMoments(cols, np.asarray(centre, dtype=float), cells)


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """Uncentred cross-product matrix ``V'V`` of complete rows, and their count."""
    cols = list(cols)
    m = pair_moments(df, cols, pairwise=False, centre=np.zeros(len(cols)))
    return m.sxy, int(m.n[0, 0]) if cols else 0
