"""First principal component of standardised columns, fitted with distributed moments.

The fit reads the table twice (column means, then centred cross-products) and solves
the small correlation eigenproblem on the driver. Scoring is a Column expression, so
applying the index is a projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.functions.expressions import all_not_null
from welfarecast.operators.moments import column_means, pair_moments

LOADINGS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
    T.StructField("loading", T.DoubleType()),
    T.StructField("eigenvalue", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])


@dataclass
class PcaModel:
    """Centres, scales and the signed first loading vector of a fit."""

    columns: list[str]
    means: list[float]
    sds: list[float]
    loadings: list[float]
    eigenvalue: float
    n_rows: int

    def score(self) -> Column:
        """``sum(loading * (x - mean) / sd)``; NULL when a used column is NULL."""
        if not self.columns:
            return F.lit(None).cast("double")
        expr = None
        for c, m, s, w in zip(self.columns, self.means, self.sds, self.loadings):
            term = F.lit(w) * ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
            expr = term if expr is None else expr + term
        return expr

    def transform(self, df: DataFrame, id_col: str = "gnd_id", out_col: str = "pc_1") -> DataFrame:
        return df.select(id_col, self.score().alias(out_col))

    def loadings_frame(self, spark: SparkSession, source: str) -> DataFrame:
        rows = [(source, c, float(m), float(s), float(w), float(self.eigenvalue), int(self.n_rows))
                for c, m, s, w in zip(self.columns, self.means, self.sds, self.loadings)]
        return spark.createDataFrame(rows, LOADINGS_SCHEMA)


def fit_pca(df: DataFrame, cols: Sequence[str], anchor: str | None = None) -> PcaModel:
    """First principal component of the correlation matrix over complete rows.

    Columns with zero sample variance on those rows are left out. The sign makes the
    largest-magnitude loading positive, or the ``anchor`` column's loading positive
    when an anchor is given.
    """
    cols = list(cols)
    complete = df.where(all_not_null(cols)).select(*cols)
    means = column_means(complete, cols)
    moments = pair_moments(complete, cols, pairwise=False, centre=np.nan_to_num(means))
    n = int(moments.n[0, 0]) if cols else 0
    if n < 2:
        return PcaModel([], [], [], [], float("nan"), n)
    cov = moments.covariance()
    var = np.diag(cov).copy()
    keep = [i for i in range(len(cols)) if np.isfinite(var[i]) and var[i] > 0]
    if not keep:
        return PcaModel([], [], [], [], float("nan"), n)
    sd = np.sqrt(var[keep])
    # Exact means: the centring constant plus the mean of the centred values.
    exact_means = moments.centre[keep] + np.diag(moments.sx)[keep] / n
    sub = cov[np.ix_(keep, keep)]
    corr = sub / np.outer(sd, sd)
    values, vectors = np.linalg.eigh(corr)
    top = int(np.argmax(values))
    vec = vectors[:, top]
    used = [cols[i] for i in keep]
    if anchor is not None and anchor in used:
        sign = 1.0 if vec[used.index(anchor)] >= 0 else -1.0
    else:
        sign = 1.0 if vec[int(np.argmax(np.abs(vec)))] >= 0 else -1.0
    vec = vec * sign
    return PcaModel(used, [float(x) for x in exact_means], [float(x) for x in sd],
                    [float(x) for x in vec], float(values[top]), n)
