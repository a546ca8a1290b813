"""Streaming table queries: run a stream over the raw call files of a data folder to
completion (available-now trigger) and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from welfarecast.plans.cdr import PERIOD_END, PERIOD_START, read_clean_calls
from welfarecast.session import new_run_dir
from welfarecast.sources.tables import load_tables
from welfarecast.streaming import calls_stream as CS


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, root, "cell_lookup")["cell_lookup"]


def clean_calls_stream_table(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "clean-stream")
    q = CS.start_clean_calls_stream(spark, root, _cells(spark, root), PERIOD_START, PERIOD_END,
                                    f"{run}/clean_calls", f"{run}/checkpoint")
    q.awaitTermination()
    return read_clean_calls(spark, f"{run}/clean_calls")


def usage_features_stream_table(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "usage-stream")
    q = CS.start_usage_stream(spark, root, _cells(spark, root), PERIOD_START, PERIOD_END,
                              f"{run}/usage_features", f"{run}/checkpoint")
    q.awaitTermination()
    return CS.read_upserts(spark, f"{run}/usage_features", ["subscriber_id"])


def home_tower_stream_table(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "home-stream")
    q = CS.start_home_tower_stream(spark, root, _cells(spark, root), PERIOD_START, PERIOD_END,
                                   f"{run}/home_tower", f"{run}/night_days", f"{run}/checkpoint")
    q.awaitTermination()
    return CS.read_upserts(spark, f"{run}/home_tower", ["subscriber_id"])
