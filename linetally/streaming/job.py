"""Shared streaming job infrastructure: query startup, checkpointing and deduplication."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.sources.scratch import scratch_scope

# State grows with the number of clients or messages, so it is stored off-heap in RocksDB unless the
# session is configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under ``output_dir``.

    On restart, Spark replays the last batch with the same id. :meth:`write_batch` reads only table
    versions before that id and writes the version with that id, so replays are idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it
        stops after processing all available data.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._write_and_tidy_up)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _write_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires the ``update`` output mode.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences have the current batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys while a query starts and copies the session config."""
    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
