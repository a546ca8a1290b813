"""Keep clean calls, usage features and home towers current from a file stream.

Raw call files land in a folder; the jobs here read them with Structured Streaming,
clean them exactly like the batch job and keep their results current across stops
and restarts:

* ``start_clean_calls_stream`` appends clean calls to a Parquet sink. The file sink's
  commit log and the source offsets in the checkpoint make the output exactly-once.
* ``start_usage_stream`` keeps per-subscriber sums in Spark's state store (update mode)
  and upserts the changed subscribers of each micro-batch.
* ``start_home_tower_stream`` keeps the distinct (subscriber, tower, night date)
  triples as deduplication state, stores each batch's new triples, and recomputes the
  home of the subscribers those triples touch.

Upserts go to a change log partitioned by batch id. A batch rewrites only its own
partition, so a batch replayed after a failure replaces what it wrote before instead
of adding to it; readers take the newest row per key (:func:`read_upserts`). No
watermark is used: late calls update the subscriber they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welfarecast.functions.expressions import is_night
from welfarecast.operators import calls as C, mobility as M, usage as U
from welfarecast.sources.tables import CDR_SCHEMA

RAW_GLOB = "cdr_calls*.parquet"


def raw_call_stream(spark: SparkSession, source_dir: str, glob: str = RAW_GLOB,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw call files of ``source_dir`` as a stream, oldest file first, declared schema.

    ``glob`` names the deliveries: single files, or folders of part files as Spark writes
    them. ``max_files_per_trigger`` bounds a micro-batch; by default each batch takes every
    file that has arrived.
    """
    reader = spark.readStream.schema(CDR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_clean_calls_stream(spark: SparkSession, source_dir: str, cells: DataFrame, start: int, end: int,
                             sink: str, checkpoint: str, available_now: bool = True,
                             glob: str = RAW_GLOB, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean streamed call legs and append them to a Parquet sink."""
    clean = C.clean_calls(raw_call_stream(spark, source_dir, glob, max_files_per_trigger), cells, start, end)
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def upsert_writer(table: str):
    """foreachBatch function writing a batch as its own partition of the upsert log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{table}/batch_id={batch_id}"))
    return write


def read_upserts(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an upsert log: the newest batch's row for every key."""
    log = spark.read.parquet(table)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def start_usage_stream(spark: SparkSession, source_dir: str, cells: DataFrame, start: int, end: int,
                       table: str, checkpoint: str, available_now: bool = True,
                       glob: str = RAW_GLOB, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the six usage features per subscriber; changed subscribers are upserted."""
    clean = C.clean_calls(raw_call_stream(spark, source_dir, glob, max_files_per_trigger), cells, start, end)
    usage = U.usage_features(clean)
    writer = (usage.writeStream.outputMode("update").foreachBatch(upsert_writer(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# Hash buckets of the stored night-date triples. Each batch reads only the bucket
# folders of the subscribers it touched.
STATE_BUCKETS = 64

NIGHT_DATES = "subscriber_id string, tower_id string, call_date_yyyymmdd int, batch_id int, bucket int"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("subscriber_id")), F.lit(STATE_BUCKETS)).cast("int")


def _home_writer(spark: SparkSession, triples_table: str, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{triples_table}/batch_id={batch_id}"))
        changed = batch.select("subscriber_id").distinct().withColumn("bucket", _bucket())
        # At most STATE_BUCKETS values: a bounded list that prunes the state's folders.
        buckets = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        # Batches without night calls leave no file to take the columns from.
        state = spark.read.schema(NIGHT_DATES).parquet(triples_table).where(F.col("bucket").isin(buckets))
        seen = state.join(changed, ["bucket", "subscriber_id"], "left_semi")
        rollup = (seen.groupBy("subscriber_id", "tower_id")
                  .agg(F.count("call_date_yyyymmdd").alias("home_days"))
                  .withColumn("has_night", F.lit(True)))
        homes = M.home_tower(rollup)
        homes.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_home_tower_stream(spark: SparkSession, source_dir: str, cells: DataFrame, start: int, end: int,
                            table: str, triples_table: str, checkpoint: str, available_now: bool = True,
                            glob: str = RAW_GLOB, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each subscriber's home tower current as night calls stream in."""
    clean = C.clean_calls(raw_call_stream(spark, source_dir, glob, max_files_per_trigger), cells, start, end)
    night = (U.with_subscriber(clean).where(is_night("call_time_hhmm"))
             .select("subscriber_id", "tower_id", "call_date_yyyymmdd")
             .dropDuplicates(["subscriber_id", "tower_id", "call_date_yyyymmdd"]))
    writer = (night.writeStream.outputMode("append").foreachBatch(_home_writer(spark, triples_table, table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()
