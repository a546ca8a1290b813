"""A hand-worked example through cleaning, the three feature families and tower means.

Ten raw legs cover the edge cases: the first and last minute of the night, a zero
duration, a subscriber without night calls, a home-tower tie, an unknown direction key
at an unlocated tower, an unknown cell and a call at the period end. The expected
values are worked out by hand from the feature definitions.
"""

from __future__ import annotations

import math

import pytest

from welfarecast.operators import calls as C, joins as J, mobility as M, social as S, towers as TW, usage as U

RAW = [
    (2, "A", "B", "c1", "20130101210000", 60),
    (1, "B", "A", "c2", "20130102045959", 120),
    (2, "A", "C", "c3", "20130102050000", 60),
    (2, "A", "C", "c3", "20130102230000", 0),
    (2, "B", "A", "c3", "20130103205959", 30),
    (2, "C", "A", "c3", "20130104220000", 10),
    (2, "C", "A", "c1", "20130105220000", 10),
    (3, "X", "D", "c4", "20130106010000", 40),
    (2, "A", "B", "c9", "20130107120000", 50),
    (2, "A", "B", "c1", "20130201000000", 70),
]
CELLS = [("c1", "T1"), ("c2", "T1"), ("c3", "T2"), ("c4", "T3")]
TOWERS = [("T1", 7.0, 80.0), ("T2", 7.0, 80.1)]


@pytest.fixture(scope="module")
def tables(spark):
    cdr = spark.createDataFrame(RAW, "CALL_DIRECTION_KEY int, ANUMBER string, OTHER_NUMBER string, "
                                "CELL_ID string, CALL_TIME string, DURATION bigint")
    cells = spark.createDataFrame(CELLS, "cellid string, tower_id string")
    towers = spark.createDataFrame(TOWERS, "location_id string, latitude double, longitude double")
    clean = C.clean_calls(cdr, cells, 20130101, 20130201)
    return cdr, cells, towers, clean


def by_sub(df):
    return {r["subscriber_id"]: r for r in df.collect()}


def test_cleaning(tables):
    cdr, cells, _, clean = tables
    assert clean.count() == 8
    reasons = sorted(r["reason"] for r in C.reject_reasons(cdr, cells, 20130101, 20130201).collect())
    assert reasons == ["out_of_period", "unknown_cell"]
    d = [r for r in clean.collect() if r["tower_id"] == "T3"][0]
    assert (d["subscriber_id"], d["other_id"], d["call_direction"]) == ("D", "D", "Outgoing")


def test_usage(tables):
    clean = tables[3]
    u = by_sub(U.usage_features(clean))
    assert (u["A"]["call_count"], u["A"]["avg_call_duration"]) == (4, 60.0)
    assert (u["A"]["nighttime_call_count"], u["A"]["avg_nighttime_call_duration"]) == (3, 60.0)
    assert (u["A"]["incoming_call_count"], u["A"]["avg_incoming_call_duration"]) == (1, 120.0)
    assert u["B"]["nighttime_call_count"] is None and u["B"]["incoming_call_count"] is None
    assert (u["C"]["nighttime_call_count"], u["C"]["avg_nighttime_call_duration"]) == (2, 10.0)


def test_mobility(tables):
    _, _, towers, clean = tables
    m = by_sub(M.mobility_features(clean, towers))
    assert m["A"]["home_tower_id"] == "T1" and m["C"]["home_tower_id"] == "T1"
    assert m["B"]["home_tower_id"] is None and m["D"]["home_tower_id"] == "T3"
    assert math.isclose(m["A"]["radius_of_gyration"], 5.524487, rel_tol=1e-6)
    assert math.isclose(m["C"]["radius_of_gyration"], 5.524487, rel_tol=1e-6)
    assert m["B"]["radius_of_gyration"] == 0.0 and m["D"]["radius_of_gyration"] is None
    assert [m[s]["unique_tower_count"] for s in "ABCD"] == [2, 1, 2, 1]
    assert math.isclose(m["A"]["spatial_entropy"], 0.811278, rel_tol=1e-6)
    assert math.isclose(m["C"]["spatial_entropy"], 1.0, rel_tol=1e-12)
    assert m["B"]["spatial_entropy"] is None and m["D"]["spatial_entropy"] is None


def test_social(tables):
    clean = tables[3]
    s = by_sub(S.social_features(clean))
    assert (s["A"]["avg_call_count_per_contact"], s["A"]["avg_call_duration_per_contact"]) == (2.0, 120.0)
    assert (s["C"]["avg_call_count_per_contact"], s["C"]["avg_call_duration_per_contact"]) == (2.0, 20.0)
    assert [s[x]["contact_count"] for x in "ABCD"] == [2, 1, 1, 1]
    assert math.isclose(s["A"]["social_entropy"], 0.811278, rel_tol=1e-6)
    assert all(s[x]["social_entropy"] is None for x in "BCD")


def test_tower_means(tables):
    _, _, towers, clean = tables
    t = {r["home_tower_id"]: r for r in TW.tower_means(TW.subscriber_features(clean, towers)).collect()}
    assert set(t) == {"T1", "T3"}
    assert t["T1"]["call_count"] == 3.0 and t["T1"]["avg_incoming_call_duration"] == 60.0
    assert math.isclose(t["T1"]["social_entropy"], 0.405639, rel_tol=1e-5)


def test_salted_join_equals_plain_join(spark, tables):
    """Splitting hot keys changes nothing in the result."""
    _, _, towers, clean = tables
    plain = sorted(tuple(r) for r in M.call_distances(clean, towers).collect())
    salted = sorted(tuple(r) for r in M.call_distances(clean, towers, chunk=1).collect())
    assert plain == salted
    big = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(50))], "k int, i int")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k int, name string")
    rows = big.groupBy("k").count().withColumnRenamed("count", "rows")
    want = sorted(tuple(r) for r in big.join(small, ["k"], "left").collect())
    got = sorted(tuple(r) for r in J.salted_join(big, small, ["k"], "left", rows, hot_rows=4).collect())
    assert got == want
