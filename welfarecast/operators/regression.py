"""Linear and spatial-error regression from distributed cross-products.

Every fit reads the data through one Gram pass. With ``V = [Z, y]`` and its spatial
lag ``WV`` side by side, one pass of :func:`welfarecast.operators.moments.gram_matrix`
gives ``V'V``, ``V'WV`` and ``(WV)'WV``. For the error models the filtered Gram matrix
of ``BV = V - lambda WV`` is ``V'V - lambda (V'WV + WV'V) + lambda^2 (WV)'WV``, so the
likelihood search over lambda never rereads the data; the log-determinant comes from
the Chebyshev traces of the weights (:mod:`welfarecast.operators.weights`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.functions.distributions import chi2_upper, normal_two_sided, t_two_sided
from welfarecast.operators.moments import gram_matrix
from welfarecast.operators.weights import LogDet, spatial_lag

INTERCEPT = "intercept"

COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def lag_name(c: str) -> str:
    return f"lag_{c}"


@dataclass
class Design:
    """Regression data of one sample: the design, its lags and the Gram blocks.

    ``frame`` holds ``id``, the Z columns (``intercept``, predictors and, for Durbin
    designs, ``lag_<predictor>``), ``y``, and ``w_<column>`` lags of all of them.
    """

    frame: DataFrame
    terms: list[str]
    y: str
    n: int
    g: np.ndarray      # V'V with V = [Z, y]
    c: np.ndarray      # V'WV
    h: np.ndarray      # (WV)'WV

    @property
    def k(self) -> int:
        return len(self.terms)

    def filtered(self, lam: float) -> np.ndarray:
        """Gram matrix of ``(I - lambda W) V``."""
        return self.g - lam * (self.c + self.c.T) + lam * lam * self.h

    def without(self, predictors: Sequence[str]) -> Design:
        """The design less some predictors and their lags, from parts of the same products."""
        gone = {*predictors, *map(lag_name, predictors)}
        keep = [i for i, t in enumerate([*self.terms, self.y]) if t not in gone]
        part = np.ix_(keep, keep)
        return Design(self.frame, [t for t in self.terms if t not in gone], self.y, self.n,
                      self.g[part], self.c[part], self.h[part])


def build_design(df: DataFrame, weights: DataFrame, y: str, xs: Sequence[str], durbin: bool,
                 id_col: str = "gnd_id") -> Design:
    """Design ``Z = [1, X]`` (or ``[1, X, WX]`` when ``durbin``) with lags and Gram blocks.

    ``df`` must hold complete rows only; ``weights`` is the row-standardised edge table
    over exactly those rows.
    """
    xs = list(xs)
    base = df.select(id_col, F.lit(1.0).alias(INTERCEPT), *[F.col(c).cast("double").alias(c) for c in xs],
                     F.col(y).cast("double").alias(y))
    terms = [INTERCEPT, *xs]
    if durbin:
        base = spatial_lag(base, weights, xs, id_col, prefix="lag_")
        terms += [lag_name(c) for c in xs]
    v_cols = [*terms, y]
    # The lagged frame feeds the Gram pass, the predictions and the residual tests;
    # a reliable checkpoint keeps those from re-running the joins.
    lagged = spatial_lag(base, weights, v_cols, id_col, prefix="w_").checkpoint(eager=True)
    cols = v_cols + [f"w_{c}" for c in v_cols]
    full, n = gram_matrix(lagged, cols)
    p = len(v_cols)
    return Design(lagged, terms, y, n, full[:p, :p], full[:p, p:], full[p:, p:])


def _solve(zz: np.ndarray, zy: np.ndarray) -> np.ndarray:
    """Least-squares normal equations; the minimum-norm solution when ``zz`` is singular
    (collinear columns, or fewer rows than columns)."""
    try:
        if np.linalg.cond(zz) < 1e12:
            return np.linalg.solve(zz, zy)
    except np.linalg.LinAlgError:
        pass
    return np.linalg.pinv(zz) @ zy


def _inverse(zz: np.ndarray) -> np.ndarray:
    try:
        if np.linalg.cond(zz) < 1e12:
            return np.linalg.inv(zz)
    except np.linalg.LinAlgError:
        pass
    return np.linalg.pinv(zz)


def _sse(gram: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    zz, zy, yy = gram[:k, :k], gram[:k, k], gram[k, k]
    beta = _solve(zz, zy)
    return beta, float(yy - zy @ beta)


def gaussian_loglik(sse: float, n: int) -> float:
    """Concentrated Gaussian log-likelihood; NaN when the fit is exact or the sample empty."""
    if n <= 0 or not sse > 0:
        return float("nan")
    return -n / 2.0 * (math.log(2.0 * math.pi * sse / n) + 1.0)


def _sqrt_diag(cov: np.ndarray) -> np.ndarray:
    d = np.diag(cov).astype(float)
    return np.where(d >= 0, np.sqrt(np.abs(d)), np.nan)


@dataclass
class Fit:
    """A fitted model: coefficients, their errors and the likelihood summary."""

    name: str
    terms: list[str]
    beta: np.ndarray
    se: np.ndarray
    n: int
    sse: float
    log_likelihood: float
    parameters: int
    lam: float | None = None
    lam_se: float | None = None
    t_df: int | None = None            # Student t degrees of freedom (least squares)
    cov: np.ndarray | None = None      # covariance of the coefficients
    extra: dict = field(default_factory=dict)

    @property
    def sigma2(self) -> float:
        return self.sse / self.n

    @property
    def aic(self) -> float:
        return -2.0 * self.log_likelihood + 2.0 * self.parameters

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for term, b, s in zip(self.terms, self.beta, self.se):
            stat = b / s if s and s > 0 else float("nan")
            p = t_two_sided(stat, self.t_df) if self.t_df is not None else normal_two_sided(stat)
            rows.append((term, float(b), float(s), float(stat), float(p)))
        if self.lam is not None:
            stat = self.lam / self.lam_se if self.lam_se else float("nan")
            rows.append(("lambda", float(self.lam), float(self.lam_se), float(stat), float(normal_two_sided(stat))))
        return rows

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(), COEF_SCHEMA)


def fit_least_squares(design: Design, name: str = "ols") -> Fit:
    """OLS (or SLX on a Durbin design): standard errors from ``SSE / (n - k)``."""
    k, n = design.k, design.n
    beta, sse = _sse(design.g, k)
    dof = n - k
    cov = _inverse(design.g[:k, :k]) * (sse / dof if dof > 0 else float("nan"))
    se = _sqrt_diag(cov)
    return Fit(name, design.terms, beta, se, n, sse, gaussian_loglik(sse, n), k + 1, t_df=n - k, cov=cov)


def _golden_max(f, lo: float, hi: float, tol: float = 1e-10) -> float:
    invphi = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - invphi * (b - a), a + invphi * (b - a)
    fc, fd = f(c), f(d)
    while b - a > tol:
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - invphi * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + invphi * (b - a)
            fd = f(d)
    return (a + b) / 2


def fit_spatial_error(design: Design, logdet: LogDet, trace_ata, name: str = "sem",
                      bound: float = 0.9999) -> Fit:
    """Maximum-likelihood spatial error model ``y = Z beta + u, u = lambda W u + e``.

    The concentrated likelihood ``ln det(B) - n/2 (ln(2 pi SSE(lambda)/n) + 1)`` is
    maximised over ``(-bound, bound)``: a grid brackets the maximum, golden sections
    refine it. ``trace_ata(lambda)`` returns ``tr(A'A)`` for the variance of lambda.
    """
    k, n = design.k, design.n

    def loglik(lam: float) -> float:
        _, sse = _sse(design.filtered(lam), k)
        value = logdet.value(lam) + gaussian_loglik(sse, n)
        return value if math.isfinite(value) else -math.inf

    grid = np.linspace(-bound, bound, 401)
    vals = [loglik(float(x)) for x in grid]
    i = int(np.argmax(vals))
    lo, hi = float(grid[max(0, i - 1)]), float(grid[min(len(grid) - 1, i + 1)])
    lam = _golden_max(loglik, lo, hi)
    gram = design.filtered(lam)
    beta, sse = _sse(gram, k)
    sigma2 = sse / n
    cov = sigma2 * _inverse(gram[:k, :k])
    se = _sqrt_diag(cov)
    d1, d2 = logdet.derivatives(lam)
    tr_a, tr_aa = -d1, -d2
    ll = loglik(lam)
    info = tr_aa + trace_ata(lam) - 2.0 * tr_a * tr_a / n
    lam_se = math.sqrt(1.0 / info) if info > 0 else float("nan")
    return Fit(name, design.terms, beta, se, n, sse, ll if math.isfinite(ll) else float("nan"), k + 2,
               lam=lam, lam_se=lam_se, cov=cov,
               extra={"tr_a": tr_a, "tr_aa": tr_aa})


def intercept_only_loglik(design: Design) -> float:
    """Log-likelihood of OLS with the intercept alone (the pseudo R-squared baseline)."""
    n = design.n
    sy, syy = design.g[0, design.k], design.g[design.k, design.k]
    sse0 = syy - sy * sy / n
    return gaussian_loglik(sse0, n)


def nagelkerke(fit: Fit, l0: float) -> float:
    try:
        return 1.0 - math.exp(-2.0 * (fit.log_likelihood - l0) / fit.n)
    except (OverflowError, ZeroDivisionError):
        return float("nan")


# ---------------------------------------------------------------------------------------
# Diagnostics
# ---------------------------------------------------------------------------------------

def lm_tests(ols: Fit, design: Design, tr_wtw: float, tr_ww: float) -> list[tuple]:
    """The five Lagrange multiplier tests on OLS residuals (rows: test, statistic, df, p)."""
    k, n = design.k, design.n
    b = ols.beta
    s2 = ols.sse / n
    coef = np.concatenate([-b, [1.0]])          # e = V coef
    a_stat = coef @ design.c @ coef / s2        # e'We / s2
    b_stat = coef @ design.c[:, k] / s2         # e'Wy / s2
    t = tr_wtw + tr_ww
    # W Z b regressed on Z: residual sum of squares from the blocks.
    hz = design.h[:k, :k]
    cz = design.c[:k, :k]                       # Z'WZ
    wzb_sq = b @ hz @ b
    zt_wzb = cz @ b
    sse_wzb = wzb_sq - zt_wzb @ _solve(design.g[:k, :k], zt_wzb)
    j = t + sse_wzb / s2
    lm_err = a_stat ** 2 / t
    lm_lag = b_stat ** 2 / j
    rlm_err = (a_stat - b_stat * t / j) ** 2 / (t * (1.0 - t / j))
    rlm_lag = (b_stat - a_stat) ** 2 / (j - t)
    sarma = rlm_lag + lm_err
    out = [("LMerr", lm_err, 1), ("LMlag", lm_lag, 1), ("RLMerr", rlm_err, 1), ("RLMlag", rlm_lag, 1),
           ("SARMA", sarma, 2)]
    return [(name, float(v), int(df), float(chi2_upper(v, df))) for name, v, df in out]


def lr_test(full: Fit, restricted: Fit) -> tuple[float, int, float]:
    stat = 2.0 * (full.log_likelihood - restricted.log_likelihood)
    df = full.parameters - restricted.parameters
    return float(stat), int(df), float(chi2_upper(stat, df))


def breusch_pagan(fit: Fit, design: Design) -> tuple[float, int, float]:
    """Studentised Breusch-Pagan test on the spatially filtered residuals.

    ``r = B(y - Z beta)`` per row from the lag columns, ``v = r^2 - mean(r^2)``; ``v`` is
    regressed on ``BZ`` in one more Gram pass.
    """
    lam = fit.lam or 0.0
    terms, y = design.terms, design.y
    f = design.frame
    bz = {f"bz_{i}": F.col(t) - F.lit(lam) * F.col(f"w_{t}") for i, t in enumerate(terms)}
    resid = F.col(y) - F.lit(lam) * F.col(f"w_{y}")
    for i, b in enumerate(fit.beta):
        resid = resid - F.lit(float(b)) * bz[f"bz_{i}"]
    rows = f.select(*[e.alias(n) for n, e in bz.items()], (resid * resid).alias("r2"))
    mean_r2 = rows.agg(F.avg("r2")).first()[0]
    rows = rows.withColumn("v", F.col("r2") - F.lit(mean_r2))
    cols = list(bz) + ["v"]
    gram, n = gram_matrix(rows, cols)
    k = len(terms)
    gamma = _solve(gram[:k, :k], gram[:k, k])
    ss_fit = float(gamma @ gram[:k, k])
    stat = n * ss_fit / float(gram[k, k])
    df = k - 1
    return float(stat), df, float(chi2_upper(stat, df))


def residuals(fit: Fit, design: Design) -> DataFrame:
    """Residual of each row: ``B (y - Z beta)`` with ``B = I - lambda W``, lambda 0 for least squares."""
    lam = fit.lam or 0.0
    out = F.col(design.y) - F.lit(lam) * F.col(f"w_{design.y}")
    for t, b in zip(fit.terms, fit.beta):
        out = out - F.lit(float(b)) * (F.col(t) - F.lit(lam) * F.col(f"w_{t}"))
    return design.frame.select(F.lit(fit.name).alias("model"), out.alias("residual"))


# ---------------------------------------------------------------------------------------
# Prediction
# ---------------------------------------------------------------------------------------

def trend_variance(fit: Fit, values: Sequence[Column]) -> Column:
    """``r V r'`` for the row ``r`` of ``values``, one for each term, and the covariance V."""
    scales, axes = np.linalg.eigh(fit.cov)
    total = F.lit(0.0)
    for scale, axis in zip(scales, axes.T):
        along = F.lit(0.0)
        for value, a in zip(values, axis):
            along = along + F.lit(float(a)) * value
        total = total + F.lit(max(float(scale), 0.0)) * along * along
    return total



PREDICTION_SCHEMA = "gnd_id bigint, fit double, trend double, signal double"


def predict_in_sample(fit: Fit, design: Design, id_col: str = "gnd_id") -> DataFrame:
    """``trend = Z beta``, ``signal = lambda W (y - trend)``, ``fit = trend + signal``."""
    f = design.frame
    trend = F.lit(0.0)
    w_trend = F.lit(0.0)
    for t, b in zip(design.terms, fit.beta):
        trend = trend + F.lit(float(b)) * F.col(t)
        w_trend = w_trend + F.lit(float(b)) * F.col(f"w_{t}")
    lam = fit.lam or 0.0
    signal = F.lit(lam) * (F.col(f"w_{design.y}") - w_trend)
    return f.select(F.col(id_col).alias("gnd_id"), (trend + signal).alias("fit"), trend.alias("trend"),
                    signal.alias("signal"))


def in_sample_variance(fit: Fit, design: Design, id_col: str = "gnd_id") -> DataFrame:
    """Variances of the trend and of the error that its neighbours leave open, per region."""
    lam = F.lit(fit.lam or 0.0)
    filtered = [F.col(t) - lam * F.col(f"w_{t}") for t in fit.terms]
    return design.frame.select(F.col(id_col).alias("gnd_id"), trend_variance(fit, filtered).alias("trend_variance"),
                               F.lit(float(fit.sigma2)).alias("error_variance"))


def predict_out_of_sample(fit: Fit, frame: DataFrame, weights: DataFrame, xs: Sequence[str],
                          durbin: bool, id_col: str = "gnd_id", variance: bool = False) -> DataFrame:
    """``trend = [1, X, WX] beta`` with lags over ``weights``; ``signal = 0``.

    With ``variance``, the column ``trend_variance`` follows.
    """
    xs = list(xs)
    base = frame.select(id_col, *xs)
    if durbin:
        base = spatial_lag(base, weights, xs, id_col, prefix="lag_")
    values = [F.lit(1.0) if t == INTERCEPT else F.col(t) for t in fit.terms]
    trend = F.lit(0.0)
    for value, b in zip(values, fit.beta):
        trend = trend + F.lit(float(b)) * value
    more = [trend_variance(fit, values).alias("trend_variance")] if variance else []
    return base.select(F.col(id_col).alias("gnd_id"), trend.alias("fit"), trend.alias("trend"),
                       F.lit(0.0).alias("signal"), *more)


def stack_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out predictions appended to the fitted ones (no de-duplication)."""
    return train.unionByName(test)


def attach_predictions(regions: DataFrame, predictions: DataFrame, id_col: str = "code_7") -> DataFrame:
    """One row per region polygon, id as text; NULL predictions where nothing was predicted."""
    ids = regions.select(F.col(id_col).alias("gnd_id"))
    return ids.join(predictions, "gnd_id", "left").select(
        F.col("gnd_id").cast("string").alias("gnd_id"), "fit", "trend", "signal")
