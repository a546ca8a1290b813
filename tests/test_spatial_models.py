"""Spatial models on a 6 x 6 lattice of unit squares, against dense NumPy values.

The lattice, its predictors and the expected numbers are a worked example: queen
contiguity gives 220 directed edges, and the fits were computed densely with an exact
determinant, so the error-model rows allow for the series truncation.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from welfarecast.operators import geometry as G, weights as WT
from welfarecast.plans.models import SpatialStudy


def lattice_rows():
    rows = []
    for i in range(36):
        c, r = i % 6, i // 6
        wkt = f"POLYGON (({c} {r}, {c + 1} {r}, {c + 1} {r + 1}, {c} {r + 1}, {c} {r}))"
        x1 = 7 * i % 11
        x2 = i * i % 13
        y = 1 + 2 * x1 - x2 + c + r + (5 * i % 7)
        rows.append((i, "D", wkt, float(x1), float(x2), float(y)))
    return rows


@pytest.fixture(scope="module")
def lattice(spark):
    rows = lattice_rows()
    polys = spark.createDataFrame([(r[0], r[1], r[2]) for r in rows], "code_7 bigint, district string, geometry string")
    frame = spark.createDataFrame([(r[0], r[3], r[4], r[5]) for r in rows],
                                  "gnd_id bigint, x1 double, x2 double, y double")
    edges = G.contiguity_edges(G.region_vertices(polys)).checkpoint(eager=True)
    return polys, frame, edges


@pytest.fixture(scope="module")
def study(lattice):
    _, frame, edges = lattice
    return SpatialStudy(frame, edges, "y", ["x1", "x2"])


def test_queen_edges(lattice):
    _, _, edges = lattice
    rows = edges.collect()
    assert len(rows) == 220
    pairs = {(r["src"], r["dst"]) for r in rows}
    assert all((b, a) in pairs for a, b in pairs)


def test_weight_traces(study):
    wtw, ww = WT.weight_traces(study.weights)
    assert math.isclose(wtw + ww, 12.525833, rel_tol=1e-6)


def test_logdet_matches_dense(study):
    rows = study.weights.collect()
    ids = list(range(36))
    w = np.zeros((36, 36))
    for r in rows:
        w[r["src"], r["dst"]] = r["weight"]
    ld = study.logdet()
    for lam in (-0.5, 0.5, 0.8, 0.9, 0.95):
        exact = np.linalg.slogdet(np.eye(len(ids)) - lam * w)[1]
        assert abs(ld.value(lam) - exact) <= 1e-3 * abs(exact)


def test_ols_and_slx(study):
    ols, slx = study.ols(), study.slx()
    assert np.allclose(ols.beta, [9.130858, 1.839006, -0.906986], atol=1e-5)
    assert math.isclose(ols.log_likelihood, -91.654780, abs_tol=1e-5)
    assert np.allclose(slx.beta, [2.337769, 1.735816, -0.493065, -0.606654, 1.288342], atol=1e-5)
    assert math.isclose(slx.log_likelihood, -87.935400, abs_tol=1e-5)


def test_error_models(study):
    sem, sdem = study.sem(), study.sdem()
    assert np.allclose(sem.beta, [9.339096, 1.891243, -0.988724], atol=1e-3)
    assert math.isclose(sem.lam, 0.768595, abs_tol=1e-3)
    assert math.isclose(sem.log_likelihood, -82.783483, abs_tol=1e-3)
    assert np.allclose(sdem.beta, [13.412895, 1.765093, -1.030543, -0.502698, -0.109415], atol=1e-3)
    assert math.isclose(sdem.lam, 0.768505, abs_tol=1e-3)
    assert math.isclose(sdem.log_likelihood, -82.309596, abs_tol=1e-3)


def test_lm_lr_bp_and_fit(study):
    lm = {r["test"]: r["statistic"] for r in study.lm_tests().collect()}
    want = {"LMerr": 21.960873, "LMlag": 2.747451, "RLMerr": 24.375365, "RLMlag": 5.161943, "SARMA": 27.122816}
    for k, v in want.items():
        assert math.isclose(lm[k], v, rel_tol=1e-5), (k, lm[k], v)
    lr = {r["restricted"]: r["statistic"] for r in study.lr_tests().collect()}
    assert math.isclose(lr["sem"], 0.947774, abs_tol=2e-3)
    assert math.isclose(lr["slx"], 11.251608, abs_tol=2e-3)
    assert math.isclose(lr["ols"], 18.690367, abs_tol=2e-3)
    bp = study.breusch_pagan().first()
    assert math.isclose(bp["statistic"], 2.504522, rel_tol=1e-2)
    summary = {r["model"]: r for r in study.summary().collect()}
    assert math.isclose(summary["sem"]["nagelkerke_r2"], 0.904293, abs_tol=1e-4)
    assert math.isclose(summary["sdem"]["nagelkerke_r2"], 0.906780, abs_tol=1e-4)


def test_lambda_variance_matches_dense(study):
    sem = study.sem()
    rows = study.weights.collect()
    w = np.zeros((36, 36))
    for r in rows:
        w[r["src"], r["dst"]] = r["weight"]
    a = w @ np.linalg.inv(np.eye(36) - sem.lam * w)
    info = np.trace(a @ a) + np.trace(a.T @ a) - 2 * np.trace(a) ** 2 / 36
    assert math.isclose(sem.lam_se, math.sqrt(1 / info), rel_tol=1e-4)


def test_predictions_add_up(study):
    for r in study.predict_in_sample().collect():
        assert math.isclose(r["fit"], r["trend"] + r["signal"], abs_tol=1e-9)


def dense_weights(study, count):
    w = np.zeros((count, count))
    for r in study.weights.collect():
        w[r["src"], r["dst"]] = r["weight"]
    return w


def dense_design(w, durbin):
    x = np.array([[1.0, r[3], r[4]] for r in lattice_rows()])
    return np.column_stack([x, w @ x[:, 1:]]) if durbin else x


def test_predictions_match_dense_values(study):
    """trend = Z beta and signal = lambda W (y - trend), from matrices."""
    w, sdem = dense_weights(study, 36), study.sdem()
    y = np.array([r[5] for r in lattice_rows()])
    trend = dense_design(w, True) @ sdem.beta
    signal = sdem.lam * w @ (y - trend)
    rows = {r["gnd_id"]: r for r in study.predict_in_sample().collect()}
    assert np.allclose([rows[i]["trend"] for i in range(36)], trend, atol=1e-9)
    assert np.allclose([rows[i]["signal"] for i in range(36)], signal, atol=1e-9)
    assert np.allclose([rows[i]["fit"] for i in range(36)], trend + signal, atol=1e-9)


def test_residual_quartiles_match_numpy(study):
    w = dense_weights(study, 36)
    y = np.array([r[5] for r in lattice_rows()])
    rows = {r["model"]: tuple(r)[1:] for r in study.residual_quartiles().collect()}
    for fit in study.fits():
        rest = y - dense_design(w, fit.name in ("slx", "sdem")) @ fit.beta
        rest = rest - (fit.lam or 0) * w @ rest
        assert np.allclose(rows[fit.name], np.quantile(rest, [0, 0.25, 0.5, 0.75, 1]), atol=1e-9)


def test_contributions_equal_separate_fits(spark, lattice, study):
    _, frame, edges = lattice
    rows = {r["left_out"]: r for r in study.contributions({"one": ["x1"], "two": ["x2"]}).collect()}
    for name, rest in (("one", "x2"), ("two", "x1")):
        alone = SpatialStudy(frame, edges, "y", [rest]).sdem()
        assert math.isclose(rows[name]["log_likelihood"], alone.log_likelihood, abs_tol=1e-8)
        assert math.isclose(rows[name]["statistic"], 2 * (study.sdem().log_likelihood - alone.log_likelihood), abs_tol=1e-7)
        assert rows[name]["df"] == 2 and rows[name]["statistic"] >= 0


@pytest.fixture(scope="module")
def partly_observed(spark, lattice):
    """The lattice without the target in its last row, and two islands: one observed, one not."""
    _, frame, edges = lattice
    islands = spark.createDataFrame([(36, 3.0, 4.0, 20.0), (37, 5.0, 2.0, None)], frame.schema)
    known = frame.where("gnd_id < 30").unionByName(islands.where("gnd_id = 36"))
    targets = frame.where("gnd_id >= 30").unionByName(islands.where("gnd_id = 37"))
    return SpatialStudy(known, edges, "y", ["x1", "x2"]), targets, edges


def test_prediction_intervals_match_a_dense_inverse(partly_observed):
    study, targets, edges = partly_observed
    rows = {r["gnd_id"]: r for r in study.prediction_intervals(targets, edges).collect()}
    assert sorted(rows) == list(range(38))
    adjacent = np.zeros((38, 38))
    for r in edges.collect():
        adjacent[r["src"], r["dst"]] = 1
    x = np.array([[1.0, r[3], r[4]] for r in lattice_rows()] + [[1, 3, 4], [1, 5, 2]])
    fit, known = study.sdem(), [*range(30), 36]

    def parts(ids):
        a = adjacent[np.ix_(ids, ids)]
        w = a / np.maximum(a.sum(axis=1, keepdims=True), 1)
        return w, np.column_stack([x[ids], w @ x[ids][:, 1:]]), np.eye(len(ids)) - fit.lam * w

    w, z, b = parts(known)
    cov = fit.sigma2 * np.linalg.inv((b @ z).T @ (b @ z))
    for i, r in zip(known, b @ z):
        assert rows[i]["observed"] and math.isclose(rows[i]["trend_variance"], r @ cov @ r, rel_tol=1e-7)
        assert rows[i]["error_variance"] == fit.sigma2
    w, z, b = parts(list(range(38)))
    spread = np.diag(np.linalg.inv(b.T @ b))
    for i in [*range(30, 36), 37]:
        row = rows[i]
        assert not row["observed"] and math.isclose(row["trend_variance"], z[i] @ cov @ z[i], rel_tol=1e-7)
        assert math.isclose(row["error_variance"], fit.sigma2 * spread[i], rel_tol=1e-7)
        assert math.isclose(row["fit"], z[i] @ fit.beta, rel_tol=1e-9)
        assert math.isclose(row["upper"] - row["lower"], 2 * 1.96 * math.sqrt(row["prediction_variance"]), rel_tol=1e-9)
    assert rows[37]["error_variance"] == fit.sigma2


def test_out_of_sample_predictions_match_dense_values(partly_observed):
    study, targets, edges = partly_observed
    intervals = {r["gnd_id"]: r["fit"] for r in study.prediction_intervals(targets, edges).collect() if not r["observed"]}
    rows = {r["gnd_id"]: r for r in study.predict_out_of_sample(targets, edges).collect()}
    assert rows.keys() == intervals.keys()
    assert all(r["signal"] == 0 and r["fit"] == r["trend"] and math.isclose(r["fit"], intervals[i], rel_tol=1e-12) for i, r in rows.items())


@pytest.mark.parametrize("strength", [0.995, -0.995])
def test_error_model_near_the_bounds(spark, strength):
    """A ring whose errors follow their neighbours almost wholly, against a dense fit."""
    n = 40
    w = np.zeros((n, n))
    w[np.arange(n), (np.arange(n) + 1) % n] = w[np.arange(n), np.arange(n) - 1] = 0.5
    rng = np.random.default_rng(6)
    x = rng.normal(size=n)
    y = 1 + 2 * x + np.linalg.solve(np.eye(n) - strength * w, rng.normal(size=n))
    frame = spark.createDataFrame([(i, float(x[i]), float(y[i])) for i in range(n)], "gnd_id long, x double, y double")
    edges = spark.createDataFrame([(i, j) for i in range(n) for j in range(n) if w[i, j]], "src long, dst long")
    fit = SpatialStudy(frame, edges, "y", ["x"]).sem()
    z = np.column_stack([np.ones(n), x])

    def dense(lam):
        b = np.eye(n) - lam * w
        beta = np.linalg.lstsq(b @ z, b @ y, rcond=None)[0]
        sse = ((b @ (y - z @ beta)) ** 2).sum()
        return np.linalg.slogdet(b)[1] - n / 2 * (math.log(2 * math.pi * sse / n) + 1), beta

    assert abs(fit.lam) > 0.98
    best = max(np.linspace(fit.lam - 1e-4, min(fit.lam + 1e-4, 0.99999), 41), key=lambda lam: dense(lam)[0])
    assert abs(best - fit.lam) <= 1e-5 and math.isclose(fit.log_likelihood, dense(fit.lam)[0], abs_tol=1e-6)
    assert np.allclose(fit.beta, dense(fit.lam)[1], atol=1e-6)
    a = w @ np.linalg.inv(np.eye(n) - fit.lam * w)
    info = np.trace(a @ a) + np.trace(a.T @ a) - 2 * np.trace(a) ** 2 / n
    assert math.isclose(fit.lam_se, 1 / math.sqrt(info), rel_tol=1e-4)
