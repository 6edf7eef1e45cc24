"""Helpers for reading file streams and starting streaming queries from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderlake.session import conf_defaults

# State is never evicted and would outgrow the heap, so keep it on disk in RocksDB unless the session overrides this.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """The checkpoint location and trigger interval of a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available input and stops.
    """

    checkpoint_path: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer's streaming query, resuming from the checkpoint if there is one."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with conf_defaults(spark, _STATE_CONF):
            return (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` and its ID to `write_batch`, resuming from the checkpoint."""
    return settings.start(
        df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(write_batch)
    )
