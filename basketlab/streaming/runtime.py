"""Helpers for reading streams, starting queries and writing micro-batches to sink tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlab.plans.staging import scratch_scope
from basketlab.schemas import INPUT_TABLES
from basketlab.session import session_settings
from basketlab.sources.batch_tables import KeyedTable

# State grows with key cardinality, so default to on-disk RocksDB with changelog checkpointing
# unless the session overrides it. A query captures these settings when it starts.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSink:
    """The shared storage folder for a stream's output table and checkpoint.

    A stream restarted on the same folder resumes from its checkpoint. With a trigger ``interval``
    such as "1 minute" it runs until stopped; otherwise it processes the available data and exits.
    The number of shuffle ``partitions`` defaults to the session's and is fixed at the first start.

    ``table`` overrides the output table's location, for example with its feature store path,
    where training and scoring read it.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None
    table: str | None = None

    @property
    def table_folder(self) -> str:
        """The output table's path."""
        return self.table or f"{self.folder}/table"

    def batch_name(self, batch_id: int) -> str:
        """Return the batch name, scoped to this stream if an external table may outlive it."""
        return f"{self.folder if self.table else 'batch'}-{batch_id}"


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a function to ``read`` its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def read_file_stream(
    spark: SparkSession, input_path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_path`` using the named table's schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a burst of
    retries does not skew one task. In a stream, ``current_timestamp`` is the micro-batch timestamp.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def upsert_changes(
    aggregated_df: DataFrame, key: str, destination: StreamSink
) -> StreamingTable:
    """Run a streaming aggregation and upsert the rows updated by each micro-batch."""
    spark = aggregated_df.sparkSession
    folder = destination.table_folder
    table = KeyedTable(spark, folder, aggregated_df.schema, [key], bucket_key=key)
    return StreamingTable(
        start_stream(aggregated_df, "update", table.upsert, destination), table.read
    )


def start_stream(
    stream_df: DataFrame,
    output_mode: str,
    apply_batch: Callable[[DataFrame, str], bool],
    destination: StreamSink,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch_df, batch_name)`` for every micro-batch.

    After a failure, Spark replays the last batch under the same name. ``apply_batch`` must be
    idempotent: for an already committed batch, it must write nothing and return False.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            applied = apply_batch(batch_df, destination.batch_name(batch_id))
        if not applied:
            # State is only committed when the batch is evaluated, so force it with a no-op write.
            batch_df.write.format("noop").mode("append").save()

    interval = destination.interval
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{destination.folder}/progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    settings = {
        name: spark.conf.get(name, value) for name, value in STATE_STORE_CONF.items()
    }
    if destination.partitions:
        settings["spark.sql.shuffle.partitions"] = str(destination.partitions)
    with session_settings(spark, settings):
        return writer.start()
