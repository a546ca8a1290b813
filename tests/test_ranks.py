"""Distributed ranks, quantiles and correlations against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from welfarecast.operators.ranks import quantiles, value_positions
from welfarecast.plans.indices import index_agreement


def sample():
    rng = np.random.default_rng(4)
    return pd.DataFrame({"kind": rng.choice(["a", "b", "c"], 700, p=[0.8, 0.19, 0.01]), "v": rng.integers(0, 90, 700) / 7})


def test_mean_ranks(spark):
    pdf = sample()
    df = spark.createDataFrame(pdf).repartition(6).unionByName(spark.createDataFrame([("a", None)], "kind string, v double"))
    found = {(r.kind, r.v): (r.n, r.mean_rank) for r in value_positions(df, "v", ["kind"]).collect()}
    pdf["rank"] = pdf.groupby("kind")["v"].rank(method="average")
    assert found == {k: (len(g), g["rank"].iloc[0]) for k, g in pdf.groupby(["kind", "v"])}


def test_quantiles(spark):
    pdf = sample()
    shares = {"low": 0, "q": 0.25, "m": 0.5, "t": 0.9, "high": 1}
    found = {r.kind: tuple(r)[1:] for r in quantiles(spark.createDataFrame(pdf), "v", ["kind"], shares).collect()}
    assert found.keys() == set(pdf.kind)
    for kind, values in pdf.groupby("kind")["v"]:
        assert np.allclose(found[kind], np.quantile(values, list(shares.values())), atol=1e-12)


def test_index_agreement(spark):
    """Indices with equal values, missing regions, a constant one and one of a single region."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 12, 80).astype(float)
    parts = {"census": base, "mobile": np.round(-base + rng.normal(size=80) * 2), "satellite": np.full(80, 2.0), "joint": np.array([1.5])}
    rows = [(s, i, None if s == "mobile" and i % 9 == 0 else float(v)) for s, vs in parts.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "source string, gnd_id long, pc_1 double")
    found = {(r.source_a, r.source_b): tuple(r)[2:] for r in index_agreement(df).collect()}
    assert len(found) == 6
    both = pd.DataFrame({"x": parts["census"], "y": parts["mobile"]})[np.arange(80) % 9 != 0]
    n, pearson, spearman = found[("census", "mobile")]
    assert n == len(both) and math.isclose(pearson, both.corr().iloc[0, 1], rel_tol=1e-12)
    assert math.isclose(spearman, both.rank().corr().iloc[0, 1], rel_tol=1e-12)
    assert found[("census", "satellite")] == (80, None, None) and found[("census", "joint")] == (1, None, None)
    assert found[("mobile", "joint")] == (0, None, None)
