"""Region-level operators against brute-force versions on small inputs and real tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir
from welfarecast.operators import census as CS, geometry as G, prepare as PR, sketches as SK, social as S
from welfarecast.operators.mobility import unique_towers
from welfarecast.operators.pca import fit_pca
from welfarecast.plans.cdr import _clean


def test_census_shares_exclude_other(spark):
    df = spark.createDataFrame([(1, 30, 50, 20, 100, 7), (2, 0, 0, 0, 0, 1), (3, None, 5, 1, 6, 1)],
                               "gnd_id bigint, coo_a bigint, coo_b bigint, coo_other bigint, coo_total bigint, "
                               "age_x bigint")
    rows = {(r["gnd_id"], r["column"]): r["share"] for r in CS.census_shares_long(df).collect()}
    assert set(c for _, c in rows) == {"coo_a", "coo_b"}
    assert math.isclose(rows[(1, "coo_a")], 0.375) and math.isclose(rows[(1, "coo_b")], 0.625)
    assert rows[(2, "coo_a")] is None
    assert rows[(3, "coo_a")] is None and math.isclose(rows[(3, "coo_b")], 1.0)


def test_census_shares_match_reference_sql(spark, duck_sf001):
    from table_checks import assert_same_rows, rows_of_duck, rows_of_spark
    from welfarecast.plans.indices import CENSUS_SHARES_SQL, census_shares_table
    got = rows_of_spark(census_shares_table(spark, data_dir("sf0.01")))
    assert_same_rows(got, rows_of_duck(duck_sf001, CENSUS_SHARES_SQL))


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))
    x[:, 1] += 2 * x[:, 0]
    x[5, 2] = np.nan
    pdf = pd.DataFrame(x, columns=list("abcd"))
    pdf["const"] = 1.0
    pdf.insert(0, "gnd_id", np.arange(200))
    df = spark.createDataFrame(pdf)
    model = fit_pca(df, ["a", "b", "c", "d", "const"])
    assert model.columns == ["a", "b", "c", "d"]
    comp = pdf.dropna()[list("abcd")].to_numpy()
    z = (comp - comp.mean(0)) / comp.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z.T))
    vec = vecs[:, -1] * np.sign(vecs[np.argmax(np.abs(vecs[:, -1])), -1])
    assert math.isclose(model.eigenvalue, vals[-1], rel_tol=1e-10)
    assert np.allclose(model.loadings, vec, atol=1e-10)
    scores = model.transform(df).orderBy("gnd_id").toPandas()["pc_1"].to_numpy()
    want = ((pdf[list("abcd")].to_numpy() - comp.mean(0)) / comp.std(0, ddof=1)) @ vec
    assert np.isnan(scores[5]) and np.allclose(np.delete(scores, 5), np.delete(want, 5), atol=1e-10)


def test_stratified_split_sizes_and_stability(spark):
    ids = [p * 1000000 + i for p in range(1, 10) for i in range(p * 3 + 1)]
    df = spark.createDataFrame([(i,) for i in ids], "gnd_id bigint")
    a = {r["gnd_id"]: r["is_train"] for r in PR.stratified_split(df).collect()}
    b = {r["gnd_id"]: r["is_train"] for r in PR.stratified_split(df.repartition(5).orderBy("gnd_id")).collect()}
    assert a == b
    for p in range(1, 10):
        members = [i for i in ids if str(i)[0] == str(p)]
        assert sum(a[i] for i in members) == math.ceil(0.8 * len(members))


def test_near_zero_variance_brute_force(spark):
    pdf = pd.DataFrame({"gnd_id": range(100),
                        "flat": [1.0] * 100,
                        "rare": [0.0] * 97 + [1.0] * 3,
                        "wide": [float(i) for i in range(100)],
                        "holes": [None if i % 10 == 0 else float(i % 3) for i in range(100)]})
    out = {r["column"]: r for r in PR.near_zero_variance(spark.createDataFrame(pdf), ["flat", "rare", "wide", "holes"]).collect()}
    for c in ["flat", "rare", "wide", "holes"]:
        counts = pdf[c].dropna().value_counts()
        ratio = 0.0 if len(counts) < 2 else counts.iloc[0] / counts.iloc[1]
        pct = 100.0 * len(counts) / len(pdf)
        assert math.isclose(out[c]["freq_ratio"], ratio) and math.isclose(out[c]["percent_unique"], pct)
        assert out[c]["zero_var"] == (len(counts) <= 1)
        assert out[c]["nzv"] == ((len(counts) <= 1) or (ratio > 19 and pct <= 10))


def test_correlation_filter_brute_force(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(300, 3))
    x = np.column_stack([base[:, 0], base[:, 0] + 0.1 * rng.normal(size=300), base[:, 1],
                         base[:, 1] * 0.9 + 0.2 * rng.normal(size=300), base[:, 2]])
    x[7, 1] = np.nan
    cols = ["a", "b", "c", "d", "e"]
    pdf = pd.DataFrame(x, columns=cols)
    kept = {r["column"]: r["kept"] for r in PR.correlation_filter(spark.createDataFrame(pdf), cols).collect()}
    corr = pdf.corr().to_numpy()          # pairwise-complete Pearson
    dropped = set(PR.greedy_correlation_drop(corr))
    assert {c for c in cols if not kept[c]} == {cols[i] for i in dropped}
    survivors = [i for i in range(5) if i not in dropped]
    sub = np.abs(corr[np.ix_(survivors, survivors)]) - np.eye(len(survivors))
    assert sub.max() <= 0.8


def test_scaler(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, None, 4.0], "b": [5.0, None, None, None]})
    sc = PR.fit_scaler(spark.createDataFrame(pdf), ["a", "b"])
    assert math.isclose(sc.means[0], pdf["a"].mean()) and math.isclose(sc.sds[0], pdf["a"].std(ddof=1))
    assert sc.sds[1] is None


def test_wkt_vertices_multipolygon(spark):
    wkt = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 1 1)),((10 10,11 10,11 11,10 10)))"
    df = spark.createDataFrame([(1, "d", wkt), (2, "d", None), (3, "d", "POLYGON((0 0,1 0,1 1,0 0))")],
                               "code_7 bigint, district string, geometry string")
    rows = sorted(tuple(r) for r in G.region_vertices(df).collect())
    assert len([r for r in rows if r[0] == 1]) == 11 and len([r for r in rows if r[0] == 3]) == 4
    assert (1, 0, 1, 1, 2.0, 1.0) in rows and (1, 1, 0, 2, 11.0, 11.0) in rows
    assert not [r for r in rows if r[0] == 2]


def test_contiguity_brute_force(spark):
    polys = spark.read.parquet(os.path.join(data_dir("sf0.01"), "gnd_polygons.parquet"))
    verts = G.region_vertices(polys)
    got = {(r["src"], r["dst"]) for r in G.contiguity_edges(verts).collect()}
    pdf = verts.toPandas().dropna(subset=["x", "y"])
    by = {}
    for code, x, y in zip(pdf.code_7, pdf.x, pdf.y):
        by.setdefault((round(x, 3), round(y, 3)), set()).add(code)
    want = set()
    for codes in by.values():
        for a in codes:
            for b in codes:
                if a != b:
                    want.add((a, b))
    assert got == want


def test_neighbours_match_reference_sql(spark, duck_sf001):
    from table_checks import assert_same_rows, rows_of_duck, rows_of_spark
    from welfarecast.plans import models
    root = data_dir("sf0.01")
    assert_same_rows(rows_of_spark(models.contiguity_edges_table(spark, root)),
                     rows_of_duck(duck_sf001, models.CONTIGUITY_EDGES_SQL))
    assert_same_rows(rows_of_spark(models.island_regions_table(spark, root)),
                     rows_of_duck(duck_sf001, models.ISLAND_REGIONS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_bounds(spark, scale):
    calls = _clean(spark, data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    exact = {r["subscriber_id"]: r["contact_count"] for r in S.contact_count(calls).collect()}
    approx = {r["subscriber_id"]: r["contact_count_estimate"] for r in SK.approx_contact_count(calls).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.05 * v
    towers = {r["subscriber_id"]: r["unique_tower_count"] for r in unique_towers(calls).collect()}
    est = {r["subscriber_id"]: r["unique_tower_count_estimate"] for r in SK.approx_unique_towers(calls).collect()}
    assert all(abs(est[k] - v) <= 0.05 * v and est[k] >= 1 for k, v in towers.items())
