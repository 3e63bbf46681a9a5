"""Shared streaming utilities for reading Parquet file sources and processing micro-batches."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from namelink.sources.state import BatchId
from namelink.sources.storage import materialize, read_text_file, temporary_scratch
from namelink.sources.tables import SCHEMAS

_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and sizing settings for a streaming query.

    Without a trigger `interval`, such as "1 minute", the query processes all available files and then stops.
    `max_batch_bytes` limits the batch size, which also bounds how many rows of a hot key one stateful task receives.
    `state_partitions` defaults to the session's shuffle partition count and is fixed when the checkpoint is created.
    Each state partition writes a few files per batch.
    """

    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = 4 << 30
    state_partitions: int | None = None

    def read(self, spark: SparkSession, input_dir: str, table: str) -> DataFrame:
        """Stream the files under `input_dir` with an input table's declared schema, regardless of file age."""
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(input_dir)
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The query copies the session config on start, so the original value can be restored immediately.
        original_partitions = spark.conf.get(_PARTITIONS)
        spark.conf.set(_PARTITIONS, self.state_partitions or original_partitions)
        try:
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            spark.conf.set(_PARTITIONS, original_partitions)

    def start_batches(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, BatchId], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch of new or updated rows and its batch id.

        A batch may be replayed after a crash. Each batch is materialized first to avoid recomputation, and its scratch
        tables are deleted after processing.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = json.loads(read_text_file(spark, f"{self.checkpoint}/metadata"))[
                "id"
            ]
            with temporary_scratch(spark):
                handler(
                    materialize(batch_df, "batch", spark),
                    BatchId(query_id, batch_number),
                )

        return self.start(
            spark,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )
