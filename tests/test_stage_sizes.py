"""What the call stages move and write does not grow with repeated ids and nights."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from welfarecast.operators import mobility as M, usage as U
from welfarecast.sources.sinks import write_stage

CALLS = "subscriber_id string, tower_id string, call_time_hhmm int, call_date_yyyymmdd int, call_duration bigint"


def test_nights_at_a_tower_are_one_row(spark):
    dates = [20130100 + d for d in range(1, 32)] + [20130200 + d for d in range(1, 29)]
    calls = spark.createDataFrame([("A", "T1", 2200, d, 1) for d in dates * 2], CALLS)
    assert M.night_date_sets(calls).count() == 1
    row = M.tower_rollup(calls).first()
    assert (row["call_count"], row["call_duration"], row["has_night"], row["home_days"]) == (118, 118, True, 59)


def test_night_dates_are_counted_exactly(spark):
    """Days, integers that are no dates, unreadable dates and calls by day."""
    odd = [20121231, 20130101, 20130131, 20130132, 20130133, 20130199, 20130200, 20130201, 20130301, 20130401, 0, 99, -1, None]
    calls = spark.createDataFrame([("A", "T1", 2200, d, 1) for d in odd * 2]
                                  + [("A", "T2", 1200, d, 1) for d in odd] + [("A", "T3", 100, None, None)], CALLS)
    got = {r["tower_id"]: (r["call_count"], r["call_duration"], r["has_night"], r["home_days"]) for r in M.tower_rollup(calls).collect()}
    assert got == {"T1": (28, 28, True, 13), "T2": (14, 14, False, 0), "T3": (1, None, True, 0)}


def test_usage_from_the_tower_rollup_equals_usage_features(spark):
    """Missing durations, directions and times, and subscribers without night or incoming calls."""
    rows = [("A", "T1", 2200, 20130101, 7, "Incoming"), ("A", "T2", 2300, 20130102, None, "Incoming"), ("A", "T1", 1200, 20130101, 4, "Outgoing"),
            ("B", "T1", 1200, 20130101, None, "Outgoing"), ("B", None, None, None, None, None), ("C", "T2", 100, 20130101, None, "Incoming"),
            ("D", "T2", 900, 20130101, 0, "Outgoing"), (None, "T2", 900, 20130101, 5, "Outgoing")]
    calls = spark.createDataFrame(rows * 2, CALLS + ", call_direction string")
    towers = spark.createDataFrame([("T1", 6.9, 79.9)], "location_id string, latitude double, longitude double")
    both = M.usage_and_mobility_features(calls, towers)
    want = U.usage_features(calls).join(M.mobility_features(calls, towers), "subscriber_id")
    assert both.columns == want.columns and [f.dataType for f in both.schema] == [f.dataType for f in want.schema]
    assert sorted(both.collect()) == sorted(want.collect()) and both.count() == 4


def test_a_stage_keeps_repeated_ids_once(spark, tmp_path):
    rows = 400_000
    ids = spark.range(0, rows, 1, 1).select(F.md5(F.pmod(F.xxhash64("id"), F.lit(50_000)).cast("string")).alias("subscriber_id"))
    path = write_stage(ids, str(tmp_path), "calls", 20130101, 20130201)
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{path}/*.parquet")]
    assert sum(g.num_rows for g in groups) == rows
    assert sum(g.column(0).total_compressed_size for g in groups) < 8 * rows
