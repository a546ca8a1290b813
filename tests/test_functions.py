"""Scalar helpers and aggregate expressions against direct computations."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from welfarecast.functions.aggregates import normalized_entropy
from welfarecast.functions.distributions import chi2_upper, normal_two_sided, t_two_sided
from welfarecast.functions.expressions import haversine_km, is_night, packed_id, unpacked_id


def test_tail_probabilities():
    assert math.isclose(chi2_upper(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_upper(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_upper(0.5, 3), 0.918891411654, rel_tol=1e-9)
    assert math.isclose(t_two_sided(2.228138851986, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(t_two_sided(1.0, 1), 0.5, rel_tol=1e-9)
    assert math.isclose(normal_two_sided(1.959963984540054), 0.05, rel_tol=1e-9)


def _entropy(amounts):
    """Direct definition: shares of the total, -sum p ln p over p > 0, over ln N."""
    vals = [a for _, a in amounts if a is not None]
    if not vals:
        return None
    total = sum(vals)
    n = len([k for k, _ in amounts if k is not None])
    if n <= 1 or total == 0:
        return None
    terms = [(a / total) * math.log(a / total) for _, a in amounts if a is not None and a / total > 0]
    return -sum(terms) / math.log(n) if terms else None


def test_normalized_entropy_brute_force(spark):
    rng = random.Random(5)
    rows = []
    want = {}
    for g in range(300):
        n = rng.randint(1, 6)
        amounts = []
        for k in range(n):
            key = None if rng.random() < 0.1 else f"k{k}"
            amt = rng.choice([None, 0, -1, rng.randint(1, 500), rng.randint(1, 5)])
            amounts.append((key, amt))
            rows.append((g, key, amt))
        # keys are unique per group except NULL, which the roll-up makes one key
        merged = {}
        for key, amt in amounts:
            prev = merged.get(key, None)
            merged[key] = amt if prev is None else (prev if amt is None else prev + amt)
        want[g] = _entropy(list(merged.items()))
    df = spark.createDataFrame(rows, "g int, k string, d bigint")
    rolled = df.groupBy("g", "k").agg(F.sum("d").alias("d"))
    got = {r["g"]: r["e"] for r in rolled.groupBy("g").agg(normalized_entropy("d", "k").alias("e")).collect()}
    for g, w in want.items():
        if w is None:
            assert got[g] is None, (g, got[g])
        else:
            assert math.isclose(got[g], w, rel_tol=1e-9, abs_tol=1e-12), (g, got[g], w)


def test_haversine_and_night(spark):
    df = spark.createDataFrame([(7.0, 80.0, 7.0, 80.1, 2100), (None, 80.0, 7.0, 80.1, 459),
                                (0.0, 0.0, 0.0, 1.0, 500), (0.0, 0.0, 0.0, 0.0, None)],
                               "a double, b double, c double, d double, t int")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("km"), is_night("t").alias("n")).collect()
    assert math.isclose(rows[2]["km"], 2 * math.pi * 6378.137 / 360, rel_tol=1e-12)
    assert rows[1]["km"] is None and rows[3]["km"] == 0.0
    assert [r["n"] for r in rows] == [True, True, False, False]


def test_packed_ids_stay_different_and_come_back(spark):
    ids = ["00ff", "00FF", "0ff", "ff", "", " 00ff", "00ff ", "\x00", "x", "é", "\x00ff", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id("id"))
    assert df.select("packed").distinct().count() == len(ids)
    assert all(r["id"] == r["back"] for r in df.select("id", unpacked_id("packed").alias("back")).collect())
    assert df.where("length(packed) = 3 and id = '00ff'").count() == 1
