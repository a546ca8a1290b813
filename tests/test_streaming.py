"""Streams survive a stop between arrivals and end equal to the batch jobs.

The test splits the sf0.001 raw call table into shuffled files (so later files hold
earlier call times, like late deliveries), lets half of them arrive, runs each stream
to completion, stops it, delivers the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, data_dir, rows_of_spark
from welfarecast.operators import calls as C, mobility as M, usage as U
from welfarecast.plans import cdr, streams
from welfarecast.plans.cdr import PERIOD_END, PERIOD_START, read_clean_calls
from welfarecast.sources.tables import load_tables
from welfarecast.streaming import calls_stream as CS

N_FILES = 6


@pytest.fixture(scope="module")
def arrivals():
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "cdr_calls.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    chunks = [table.take(order[i::N_FILES]) for i in range(N_FILES)]
    # A repeated raw row inside one delivery must stay repeated.
    chunks[0] = pa.concat_tables([chunks[0], chunks[0].slice(0, 3)])
    return chunks


def _deliver(folder, chunks, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"cdr_calls_{i:03d}.parquet"))


def _batch_clean(spark, chunks):
    folder = tempfile.mkdtemp(prefix="batch-")
    _deliver(folder, [pa.concat_tables(chunks)], 0, 1)
    cdr = spark.read.schema(CS.CDR_SCHEMA).parquet(folder)
    cells = load_tables(spark, data_dir("sf0.001"), "cell_lookup")["cell_lookup"]
    return C.clean_calls(cdr, cells, PERIOD_START, PERIOD_END)


def _run_twice(start_fn, chunks):
    source = tempfile.mkdtemp(prefix="arrivals-")
    _deliver(source, chunks, 0, N_FILES // 2)
    start_fn(source).awaitTermination()
    _deliver(source, chunks, N_FILES // 2, N_FILES)
    start_fn(source).awaitTermination()


def test_clean_calls_stream_restart(spark, arrivals):
    out = tempfile.mkdtemp(prefix="stream-")
    cells = load_tables(spark, data_dir("sf0.001"), "cell_lookup")["cell_lookup"]
    _run_twice(lambda src: CS.start_clean_calls_stream(spark, src, cells, PERIOD_START, PERIOD_END,
                                                       f"{out}/sink", f"{out}/cp",
                                                       max_files_per_trigger=1), arrivals)
    got = rows_of_spark(read_clean_calls(spark, f"{out}/sink"))
    want = rows_of_spark(_batch_clean(spark, arrivals))
    assert_same_rows(got, want)


def test_usage_stream_restart(spark, arrivals):
    out = tempfile.mkdtemp(prefix="stream-")
    cells = load_tables(spark, data_dir("sf0.001"), "cell_lookup")["cell_lookup"]
    _run_twice(lambda src: CS.start_usage_stream(spark, src, cells, PERIOD_START, PERIOD_END,
                                                 f"{out}/usage", f"{out}/cp",
                                                 max_files_per_trigger=1), arrivals)
    got = CS.read_upserts(spark, f"{out}/usage", ["subscriber_id"])
    want = U.usage_features(_batch_clean(spark, arrivals))
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_home_tower_stream_restart(spark, arrivals):
    out = tempfile.mkdtemp(prefix="stream-")
    cells = load_tables(spark, data_dir("sf0.001"), "cell_lookup")["cell_lookup"]
    _run_twice(lambda src: CS.start_home_tower_stream(spark, src, cells, PERIOD_START, PERIOD_END,
                                                      f"{out}/home", f"{out}/triples", f"{out}/cp",
                                                      max_files_per_trigger=1), arrivals)
    got = CS.read_upserts(spark, f"{out}/home", ["subscriber_id"])
    want = M.home_tower(M.tower_rollup(_batch_clean(spark, arrivals)))
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


@pytest.mark.parametrize("stream,batch", [
    (streams.clean_calls_stream_table, cdr.clean_calls_table),
    (streams.usage_features_stream_table, cdr.usage_features_table),
    (streams.home_tower_stream_table, cdr.home_tower_table),
], ids=["clean_calls", "usage", "home_tower"])
def test_calls_delivered_as_a_folder_of_part_files(spark, arrivals, stream, batch):
    root = tempfile.mkdtemp(prefix="folder-")
    os.mkdir(f"{root}/cdr_calls.parquet")
    _deliver(f"{root}/cdr_calls.parquet", arrivals, 0, N_FILES)
    pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), "cell_lookup.parquet")), f"{root}/cell_lookup.parquet")
    want = batch(spark, root)
    assert want.count() > 0
    assert_same_rows(rows_of_spark(stream(spark, root).select(*want.columns)), rows_of_spark(want))


def test_replayed_batch_is_idempotent(spark, arrivals):
    """Writing the same batch id twice leaves one copy in the upsert log."""
    out = tempfile.mkdtemp(prefix="upsert-")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "subscriber_id string, call_count bigint")
    writer = CS.upsert_writer(out)
    writer(df, 0)
    writer(df, 0)
    writer(spark.createDataFrame([("a", 5)], "subscriber_id string, call_count bigint"), 1)
    rows = sorted(tuple(r) for r in CS.read_upserts(spark, out, ["subscriber_id"]).collect())
    assert rows == [("a", 5), ("b", 2)]
