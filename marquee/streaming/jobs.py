"""Streaming jobs over arriving session rows, file versions and agent replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.dates import utc_day
from marquee.operators import replies as rep
from marquee.operators.viewing import SESSION_COLUMNS, valid_duration
from marquee.plans.knowledge import read_index, replace_partitions, upsert_index_table
from marquee.plans.storage import path_exists, remove_own_folder
from marquee.session import scratch_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keys kept for good would fill the memory of the executors.
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, path: str, schema: StructType,
            files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(spark: SparkSession, writer, trigger: dict | None) -> None:
    """Run a stream to its end, its state on local disk unless the session names another state store.

    A query started earlier goes on with the store that its checkpoint was written by.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def dedup_session_stream(spark: SparkSession, source_path: str, schema: StructType,
                         target_path: str, checkpoint_path: str,
                         files_per_batch: int | None = None, trigger: dict | None = None
                         ) -> DataFrame:
    """Append each distinct session row once, however late its repeat arrives.

    The streaming de-duplication keeps every distinct row's key in the state
    store, so a replayed copy in a later batch is still dropped and no row is
    dropped for arriving late (there is no watermark).  The file sink and the
    checkpoint make restarts exactly-once.
    """
    rows = _source(spark, source_path, schema, files_per_batch).select(*SESSION_COLUMNS)
    writer = (rows.dropDuplicates(SESSION_COLUMNS).writeStream.format("parquet")
              .option("path", target_path).option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    _run(spark, writer, trigger)
    return spark.read.schema(rows.schema).parquet(target_path)


def watch_time_stream(spark: SparkSession, source_path: str, schema: StructType,
                      target_path: str, checkpoint_path: str,
                      files_per_batch: int | None = None, trigger: dict | None = None
                      ) -> DataFrame:
    """Keep per-(UTC day, subscriber) minutes and rows current as sessions arrive.

    The running totals live in the state store (no watermark, so rows arriving
    weeks late still update their day).  The table holds one row per day and
    subscriber: each batch rewrites the days that it touches with the new totals,
    so it does not grow with the number of batches, and a replayed batch writes
    the same totals again.
    """
    valid = (_source(spark, source_path, schema, files_per_batch)
             .filter(F.col("subscriber_id").isNotNull() & valid_duration(True)))
    totals = (valid.groupBy(utc_day("session_start").alias("watch_date"), "subscriber_id")
              .agg(F.sum("duration_minutes").alias("total_watch_time_minutes"),
                   F.count(F.lit(1)).alias("session_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored first: each further use of the batch itself would go through the state store again.
        spark, changed = batch.sparkSession, scratch_path(batch.sparkSession, "changed-totals")
        batch.write.parquet(changed)
        new = spark.read.schema(totals.schema).parquet(changed)
        merged = new
        if path_exists(spark, target_path):
            known = spark.read.schema(totals.schema).parquet(target_path)
            keys = new.select(F.col("watch_date").alias("_day"), F.col("subscriber_id").alias("_who"))
            same_day = F.col("watch_date").eqNullSafe(F.col("_day"))
            others = (known.join(keys.select("_day").distinct(), same_day, "left_semi")
                      .join(keys, same_day & (F.col("subscriber_id") == F.col("_who")), "left_anti"))
            merged = new.unionByName(others)
        replace_partitions(merged, target_path, "watch_date")
        remove_own_folder(spark, changed)

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    _run(spark, writer, trigger)
    return spark.read.schema(totals.schema).parquet(target_path).select(*totals.columns)


def knowledge_base_stream(spark: SparkSession, source_path: str, schema: StructType,
                          index_path: str, checkpoint_path: str,
                          files_per_batch: int | None = None, trigger: dict | None = None
                          ) -> DataFrame:
    """Upsert each batch of saved file versions into the chunk index.

    A version replaces a file's chunks only when it is the newest seen so far;
    the upsert is idempotent, so a replayed batch changes nothing.
    """
    files = _source(spark, source_path, schema, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_index_table(batch, index_path)

    writer = files.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    _run(spark, writer, trigger)
    return read_index(spark, index_path)


def reply_extraction_stream(spark: SparkSession, source_path: str, schema: StructType,
                            target_path: str, checkpoint_path: str,
                            files_per_batch: int | None = None, trigger: dict | None = None
                            ) -> DataFrame:
    """Append the extraction of every logged reply, exactly once per input row."""
    replies = _source(spark, source_path, schema, files_per_batch)
    extracted = rep.extraction_view(rep.extract_replies(replies))
    writer = (extracted.writeStream.format("parquet").option("path", target_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    _run(spark, writer, trigger)
    return spark.read.schema(extracted.schema).parquet(target_path)
