"""Estimates from newer calls by an earlier model, against a dense calculation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from welfarecast.plans import cdr, models
from welfarecast.session import new_run_dir, table_path

XS = models.DESIGN_PREDICTORS


@pytest.fixture(scope="module")
def periods(spark):
    root = data_dir("sf0.01")
    spans = [models.FITTED_PERIOD, models.NEWER_PERIOD]
    calls = cdr.clean_calls_by_period_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"), spans,
                                          new_run_dir(spark, "periods"))
    return [models.RegionModels(spark, root, calls=calls.where(F.col("period_start") == start)) for start, _ in spans]


def test_estimates_match_dense_values(periods):
    fitted, newer = periods
    got = models.updated_estimates(fitted, newer).toPandas().set_index("gnd_id").sort_index()
    before, after = (m.predictors().toPandas().set_index("gnd_id") for m in periods)
    ids = before.index.intersection(after.index).sort_values()
    assert len(ids) and list(got.index) == list(ids)
    w = np.zeros((len(ids), len(ids)))
    edges = fitted.edges().toPandas()
    edges = edges[edges["src"].isin(ids) & edges["dst"].isin(ids)]
    w[ids.get_indexer(edges["src"]), ids.get_indexer(edges["dst"])] = 1
    w /= np.maximum(w.sum(axis=1, keepdims=True), 1)
    beta = fitted.study().sdem().beta
    for column, frame in (("earlier_fit", before), ("later_fit", after)):
        x = frame.loc[ids, XS].to_numpy(float)
        assert np.allclose(got[column], np.column_stack([np.ones(len(ids)), x, w @ x]) @ beta, atol=1e-8)
    assert np.array_equal(got["change"], got["later_fit"] - got["earlier_fit"]) and got["change"].abs().max() > 0


def test_equal_calls_change_nothing(spark, periods):
    fitted = periods[0]
    again = models.RegionModels(spark, data_dir("sf0.01"), calls=fitted.calls.repartition(7))
    rows = models.updated_estimates(fitted, again)
    assert rows.count() and not rows.where("abs(change) > 1e-9").count()
