"""Helpers for reading file streams and starting checkpointed, resumable queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostrum.sources.schemas import Schema, to_ddl
from rostrum.sources.scratch import scratch_scope

# Limits the micro-batch size so that a backlog is not processed all at once.
FILES_PER_BATCH = 1000
# Without a watermark, state grows without bound, so use RocksDB to keep it off the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, oldest first."""
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.options(maxFilesPerTrigger=files_per_batch).parquet(folder)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream on ``id_column``, regardless of how late duplicates arrive.

    Spark would shuffle all duplicates of an id to one task. To avoid that skew, each input
    partition is deduplicated first, at the cost of storing each id twice in the state store.
    """
    tagged_df = stream.withColumn("_part", F.spark_partition_id())
    return (
        tagged_df.dropDuplicates([id_column, "_part"])
        .drop("_part")
        .dropDuplicates([id_column])
    )


def start_append_query(
    stream: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Append ``stream`` to the Parquet table ``<folder>/table`` with exactly-once semantics.

    The checkpoint is stored in ``<folder>/checkpoint``. With a trigger ``interval`` such as
    ``"1 minute"`` the query runs until stopped; otherwise it processes available data and ends.
    """
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/table")
    return _start_query(stream.sparkSession, writer, folder, interval)


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its id.

    A restart may replay the last batch. A batch's scratch tables are deleted once it is written.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        scratch_scope()(write_batch)
    )
    return _start_query(stream.sparkSession, writer, folder, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query, applying ``STATE_DEFAULTS`` for settings the session has not configured.

    The query copies the session config on startup, so the defaults are unset again afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_settings = [
        name for name in STATE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    try:
        for name in missing_settings:
            spark.conf.set(name, STATE_DEFAULTS[name])
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
