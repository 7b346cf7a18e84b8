"""Helpers for reading Parquet as a stream and applying each micro-batch to a table exactly once."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetloom.storage.files import Folder
from fleetloom.storage.snapshot import BatchId, SnapshotTable, Transform
from fleetloom.storage.workspace import materialized, new_workspace_path

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger of a streaming query.

    With an ``interval`` (such as ``"1 minute"``) the query keeps running; otherwise it stops after the available data.
    """

    checkpoint: str
    interval: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(
    spark: SparkSession,
    location: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ``schema`` columns of a stored table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split, in order and without a shuffle, into
    enough new files in the shared workspace to keep every core busy in each batch.
    """
    df = spark.read.schema(schema).parquet(location)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        location = new_workspace_path(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        num_files = len(Folder(spark, location).names())
    return read_stream(spark, location, schema, math.ceil(num_files / num_batches))


def for_each_new_batch(
    writer: DataStreamWriter,
    table: SnapshotTable,
    config: StreamConfig,
    batch_fn: Callable[[DataFrame, BatchId], None],
) -> None:
    """Call ``batch_fn`` for each batch not yet committed to ``table``. Empty batches are skipped once the table exists.

    After a restart Spark retries the in-flight batch. ``batch_fn`` must make exactly one commit to the table and pass
    it the batch ID, so that the data and the ID are committed atomically.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch = BatchId(
            table.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_number,
        )
        if table.holds(batch) or (table.latest_version() and batch_df.isEmpty()):
            return
        batch_fn(batch_df, batch)

    config.run(writer.foreachBatch(process_batch))


def upsert_batches(
    stream: DataFrame,
    table: SnapshotTable,
    config: StreamConfig,
    keys: list[str],
    combine: Transform,
    prepare: Transform = lambda df: df,
) -> None:
    """Upsert a stream into a table. ``combine`` receives each batch unioned with the existing rows for its keys.

    ``prepare`` converts a batch to the table's schema. If ``combine`` is associative and commutative, the result is
    independent of batch boundaries and arrival order, and data can arrive arbitrarily late.
    """

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not table.latest_version():
            return table.append(combine(prepare(batch_df)), batch)
        with materialized(combine(prepare(batch_df)), "batch") as changes:
            table.upsert(
                changes,
                keys,
                lambda existing: combine(existing.unionByName(changes)),
                batch,
            )

    for_each_new_batch(stream.writeStream, table, config, upsert_batch)
