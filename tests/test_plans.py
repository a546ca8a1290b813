"""Physical-plan properties of the call pipeline: pushdown, broadcasts, no Python or
cartesian steps, and no shuffle of raw calls by subscriber alone."""

from __future__ import annotations

import re

import pytest

from table_checks import data_dir
from welfarecast.operators import areal, calls as C, mobility as M, towers as TW
from welfarecast.operators.joins import frequent_keys
from welfarecast.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.01"), "cdr_calls", "cell_lookup", "tower_locations",
                       "gnd_intersections", "gnd_areas")


def test_period_filter_reaches_the_scan(tables):
    df = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    text = plan_text(df)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(CALL_TIME,20130101000000\)", text)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text.split("BroadcastExchange")[0]


def test_chain_has_no_python_or_cartesian_steps(tables):
    calls = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    towers = TW.tower_means(TW.subscriber_features(calls, tables["tower_locations"]))
    weights = areal.overlay_weights(tables["gnd_intersections"], tables["gnd_areas"])
    text = plan_text(areal.areal_interpolate(towers, weights))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _uncombined_raw_below(node) -> bool:
    """True when the raw call scan is reachable from ``node`` without an aggregate."""
    name = node.nodeName()
    if "Aggregate" in name:
        return False
    if "Scan" in name and "cdr_calls" in node.toString():
        return True
    return any(_uncombined_raw_below(c) for c in _children(node))


def _shuffles(node):
    out = [node] if node.nodeName() == "Exchange" else []
    for c in _children(node):
        out += _shuffles(c)
    return out


def test_raw_calls_are_combined_before_every_shuffle(spark, tables):
    """No exchange moves raw call rows: each one sits above a (partial) aggregate, so a
    subscriber with a third of all calls reaches the shuffle already combined."""
    calls = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    df = TW.tower_means(TW.subscriber_features(calls, tables["tower_locations"]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        shuffles = _shuffles(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert shuffles
    bad = [e.toString()[:200] for e in shuffles if any(_uncombined_raw_below(c) for c in _children(e))]
    assert not bad, bad


def _shuffles_by(spark, df, column):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffles = _shuffles(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return [e for e in shuffles if column in e.outputPartitioning().toString()]


def test_mobility_deals_its_rows_by_subscriber_once(spark, tables):
    """One shuffle combines the calls of a night, one serves all steps per subscriber."""
    calls = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    assert len(_shuffles_by(spark, M.mobility_features(calls, tables["tower_locations"]), "subscriber_id")) == 2


def test_feature_shuffles_carry_packed_ids(spark, tables):
    calls = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    shuffles = _shuffles_by(spark, TW.subscriber_features(calls, tables["tower_locations"]), "subscriber_id")
    assert {e.schema().apply("subscriber_id").dataType().typeName() for e in shuffles} == {"binary"}


def test_usage_needs_no_shuffle_of_its_own(spark, tables):
    """Two shuffles serve the roll-up by tower, which carries usage, and two that by contact."""
    calls = C.clean_calls(tables["cdr_calls"], tables["cell_lookup"], 20130101, 20130301)
    assert len(_shuffles_by(spark, TW.subscriber_features(calls, tables["tower_locations"]), "subscriber_id")) == 4


def test_frequent_keys_are_counted_exactly(spark):
    calls = spark.createDataFrame([("a",)] * 5 + [("b",)] * 4 + [("c",), (None,)], "party string")
    assert {r["party"]: r["rows"] for r in frequent_keys(calls, "party", hot_rows=4).collect()} == {"a": 5}
    assert frequent_keys(calls, "party").isEmpty()
