"""Preparation of the model frame, the four indices' inputs and the joined predictions."""

from __future__ import annotations

import math
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir
from welfarecast.operators import prepare as PR, regression as R
from welfarecast.operators.census import census_shares_wide
from welfarecast.operators.towers import FEATURE_COLUMNS
from welfarecast.plans import models
from welfarecast.plans.indices import PCA_SOURCES, RegionInputs
from welfarecast.sources.tables import SATELLITE_COLUMNS, load_tables


def test_log_transform(spark):
    df = spark.createDataFrame([(1, 2.0, 0.0, 3.0), (2, 0.0, -1.0, None), (3, -1.0, math.e - 1, 5.0)], "gnd_id long, a double, b double, c double")
    rows = {r.gnd_id: r for r in PR.log_transform(df, ["a"], ["b"]).collect()}
    assert list(rows[1].asDict()) == ["gnd_id", "a_log", "b_log", "c"]
    assert math.isclose(rows[1].a_log, math.log(2)) and rows[1].b_log == 0 and rows[1].c == 3
    assert rows[2].a_log is None and rows[2].b_log is None and rows[2].c is None
    assert rows[3].a_log is None and math.isclose(rows[3].b_log, 1)


def test_joins_of_the_sources(spark):
    """Regions without satellite data leave the model inputs but stay in the joint index."""
    def region_rows(ids, columns, start):
        return spark.createDataFrame([(i, *[float(start + i * k) for k in range(len(columns))]) for i in ids],
                                     "gnd_id long, " + ", ".join(f"{c} double" for c in columns))
    mobile, satellite = region_rows([1, 2, 3], FEATURE_COLUMNS, 10), region_rows([2, 3, 4], SATELLITE_COLUMNS, 50)
    target = spark.createDataFrame([(3, 0.5), (4, 0.7)], "gnd_id long, pc_1 double")
    inputs = {r.gnd_id: r for r in PR.join_model_inputs(mobile, satellite, target).collect()}
    assert inputs.keys() == {2, 3} and inputs[2].pc_1 is None and inputs[3].pc_1 == 0.5
    assert inputs[3][FEATURE_COLUMNS[2]] == 16 and inputs[3][SATELLITE_COLUMNS[5]] == 65
    joint = {r.gnd_id: r for r in PR.combine_sources(mobile, satellite).collect()}
    assert joint.keys() == {1, 2, 3} and joint[1][SATELLITE_COLUMNS[0]] is None and joint[2][SATELLITE_COLUMNS[1]] == 52
    assert [r.gnd_id for r in PR.complete_cases(PR.join_model_inputs(mobile, satellite, target), ["pc_1"]).collect()] == [3]


def naive_correlation_drop(corr, cutoff):
    """The pairwise rule with every mean taken anew from the matrix of what is left."""
    c = np.abs(corr)
    np.fill_diagonal(c, np.nan)
    order = sorted(range(len(c)), key=lambda i: -np.nanmean(c[i]))
    left = set(order)

    def mean(rows):
        columns = sorted(left)
        return np.nanmean(c[np.ix_(rows, columns)])

    for at, i in enumerate(order):
        for j in order[at + 1:]:
            if i in left and j in left and c[i, j] > cutoff:
                left.discard(i if mean([i]) > mean(sorted(left - {j})) else j)
    return sorted(set(order) - left)


@pytest.mark.parametrize("seed", range(8))
def test_correlation_drop_equals_the_naive_rule(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 12)) + 0.5 * rng.normal(size=(60, 12))
    corr = np.corrcoef(x.T)
    assert PR.greedy_correlation_drop(corr, 0.6) == naive_correlation_drop(corr.copy(), 0.6)


def test_only_training_rows_are_fitted(spark):
    rng = np.random.default_rng(9)
    n = 120
    pdf = pd.DataFrame({"gnd_id": np.arange(n), "a": rng.normal(5, 3, n), "flat": 1.0, "c": rng.normal(size=n), "pc_1": rng.normal(size=n)})
    pdf["b"] = pdf["a"] * 2 + rng.normal(size=n) * 0.1
    split = spark.createDataFrame([(i, i % 5 != 0) for i in range(n)], "gnd_id long, is_train boolean")
    columns = ["a", "b", "c", "flat"]
    first = PR.prepare_model_frame(spark.createDataFrame(pdf), split, columns)
    assert "c" in first.kept and "flat" not in first.kept and len(first.kept) == 2
    frame = first.frame.toPandas().set_index("gnd_id").sort_index()
    train = frame[frame.split == "train"]
    assert len(train) == 96 and set(frame.split) == {"train", "test"}
    for c in first.kept:
        assert abs(train[c].mean()) < 1e-12 and math.isclose(train[c].std(ddof=1), 1, rel_tol=1e-12)
    # Whatever the test rows hold, nothing else changes.
    test = pdf.gnd_id % 5 == 0
    pdf.loc[test, ["a", "b", "c", "flat"]] = rng.normal(100, 50, (int(test.sum()), 4))
    second = PR.prepare_model_frame(spark.createDataFrame(pdf), split, columns)
    assert (second.kept, second.scaler) == (first.kept, first.scaler)
    again = second.frame.toPandas().set_index("gnd_id").sort_index()
    pd.testing.assert_frame_equal(again[again.split == "train"], train)


def test_every_region_gets_one_prediction_row(spark):
    regions = spark.createDataFrame([(7, "x"), (8, "y"), (9, None)], "code_7 long, geometry string")
    schema = "gnd_id long, fit double, trend double, signal double"
    known, held_out = spark.createDataFrame([(7, 3.0, 2.0, 1.0)], schema), spark.createDataFrame([(8, 4.0, 4.0, 0.0)], schema)
    found = R.attach_predictions(regions, R.stack_predictions(known, held_out)).collect()
    assert sorted(map(tuple, found)) == [("7", 3.0, 2.0, 1.0), ("8", 4.0, 4.0, 0.0), ("9", None, None, None)]


@pytest.fixture(scope="module")
def inputs(spark):
    return models.RegionModels(spark, data_dir("sf0.001"))


def test_the_four_indices_match_numpy(spark, inputs):
    tables = load_tables(spark, data_dir("sf0.001"), "census_counts", "satellite_covariates")
    features, satellite = inputs.region_features().toPandas(), tables["satellite_covariates"].toPandas()
    sources = {"census": census_shares_wide(tables["census_counts"]).toPandas(), "mobile": features, "satellite": satellite,
               "joint": features.merge(satellite, on="gnd_id", how="left")}
    for source in PCA_SOURCES:
        pdf = sources[source].set_index("gnd_id").astype(float).sort_index()
        complete = pdf.dropna()
        complete = complete.loc[:, complete.std() > 0]
        z = (complete - complete.mean()) / complete.std(ddof=1)
        vector = np.linalg.svd(z.to_numpy(), full_matrices=False)[2][0]
        scores = inputs.index(source).toPandas().set_index("gnd_id")["pc_1"].sort_index()
        assert list(scores.index) == list(pdf.index)
        assert set(scores.dropna().index) == set(pdf[complete.columns].dropna().index)
        expected = z.to_numpy() @ vector
        found = scores[complete.index].to_numpy()
        assert np.allclose(found, expected * np.sign(found @ expected), atol=1e-7), source


def test_final_job(spark, inputs):
    """Scores of the job's own split, one row for every polygon, and the report next to them."""
    final = models.FinalModel(inputs)
    path = final.write()
    rows = models.read_csv(spark, path, models.PREDICTION_CSV_SCHEMA).collect()
    codes = [r.code_7 for r in inputs.tables["gnd_polygons"].collect()]
    assert sorted(int(r.gnd_id) for r in rows) == sorted(codes)
    truth = {str(r.gnd_id): (r.split, r.pc_1) for r in final.complete.collect()}
    assert {r.gnd_id for r in rows if r.fit is not None} == truth.keys() & {str(c) for c in codes}
    report = spark.read.option("header", True).csv(f"{inputs.run}/model_comparison")
    assert {r.section for r in report.select("section").distinct().collect()} == {"coefficient", "fit", "lm_test", "lr_test", "breusch_pagan"}
    errors = {s: np.array([r.fit - truth[r.gnd_id][1] for r in rows if r.fit is not None and truth[r.gnd_id][0] == s]) for s in ("train", "test")}
    other = models.RegionModels(spark, None, tables=inputs.tables)
    other._cache.update(region_features=inputs.region_features())
    found = {(r.seed, r.split): r for r in models.cross_validated_scores(other, (2022, 7)).collect()}
    assert len(found) == 6
    for split, e in errors.items():
        mine, another, both = (found[seed, split] for seed in ("2022", "7", "all"))
        assert mine.n == len(e) and math.isclose(mine.rmse, math.sqrt((e ** 2).mean()), rel_tol=1e-6)
        assert math.isclose(mine.mean_error, e.mean(), rel_tol=1e-6, abs_tol=1e-9)
        assert both.n == mine.n + another.n and math.isclose(both.rmse, (mine.rmse + another.rmse) / 2, rel_tol=1e-12)
        assert math.isclose(both.rmse_sd, abs(mine.rmse - another.rmse) / math.sqrt(2), rel_tol=1e-9)


def test_splits_are_scored_side_by_side(spark, inputs, monkeypatch):
    """Each of these splits waits for the other one."""
    other = models.RegionModels(spark, None, tables=inputs.tables)
    other._cache.update({name: None for name in ("model_inputs", "edges")})
    together = Barrier(2, timeout=60)

    class Waiting:
        def __init__(self, inputs, seed):
            self.seed = seed

        def predictions(self):
            together.wait()

        def scores(self, predictions):
            return spark.createDataFrame([("train", 10, float(self.seed), 0.0)], "split string, n long, rmse double, mean_error double")

    monkeypatch.setattr(models, "FinalModel", Waiting)
    found = {r.seed: (r.n, r.rmse) for r in models.cross_validated_scores(other, (1, 2)).collect()}
    assert found == {"1": (10, 1.0), "2": (10, 2.0), "all": (20, 1.5)}
