"""Headed CSV exchange: every value survives, whatever the names' case and order."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from welfarecast.session import new_run_dir
from welfarecast.sources.csv_files import read_csv, read_lookup, write_csv
from welfarecast.sources.sinks import write_stage
from welfarecast.sources.tables import AREA_SCHEMA, CELL_LOOKUP_SCHEMA, TOWER_LOCATION_SCHEMA

IDS = [None, "", " ", " a ", "NA", "null", "007", "a,b", 'q"u"o', '"', "a\nb", "a\r\nb", "a\rb", "\n", "end\\", '\\"', "#x", "\t", "''", "é"]


def test_text_ids_survive(spark):
    df = spark.createDataFrame([(v, f"{i}") for i, v in enumerate(IDS)], CELL_LOOKUP_SCHEMA)
    path = write_csv(df.repartition(3), new_run_dir(spark, "csv"))
    assert {int(r.tower_id): r.cellid for r in read_csv(spark, path, CELL_LOOKUP_SCHEMA).collect()} == dict(enumerate(IDS))


def test_names_order_and_numbers(spark, tmp_path):
    rows = ["LONGITUDE,extra,Location_ID,LATITUDE", "80.1,x,K1,0.1000000000000000055", "NA,x,NA,6.9", "NA,x,NA,6.9", "1e2,x, K2,bad", "81.25,x,,"]
    (tmp_path / "towers.csv").write_text("\n".join(rows) + "\n")
    found = read_lookup(spark, str(tmp_path / "towers.csv"), TOWER_LOCATION_SCHEMA)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("K1", 0.1, 80.1), ("NA", 6.9, None), (" K2", None, 100.0), (None, None, 81.25)], key=str)
    (tmp_path / "areas.csv").write_text("GND_AREA,gnd_id\n2.5,9007199254740993\n")
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "areas.csv"), AREA_SCHEMA).collect()] == [(9007199254740993, 2.5)]


def test_doubles_keep_full_precision(spark):
    values = [0.1 + 0.2, 1 / 3, 1e-300, 123456789.123456789, -0.0, 5e-324, None]
    df = spark.createDataFrame(list(enumerate(values)), AREA_SCHEMA)
    path = write_csv(df, new_run_dir(spark, "csv"))
    assert {r.gnd_id: r.gnd_area for r in read_csv(spark, path, AREA_SCHEMA).collect()} == dict(enumerate(values))


def test_an_empty_table_keeps_its_columns(spark):
    path = write_csv(spark.createDataFrame([], AREA_SCHEMA).repartition(1), new_run_dir(spark, "csv"))
    assert read_csv(spark, path, AREA_SCHEMA).count() == 0


def test_stages_are_never_overwritten(spark):
    root, df = new_run_dir(spark, "stages"), spark.range(3)
    path = write_stage(df, root, "calls", 20130101, 20130201)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_stage(spark.range(5), root, "calls", 20130101, 20130201)
    assert spark.read.parquet(path).count() == 3
