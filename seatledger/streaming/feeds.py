"""Helpers for reading streaming feeds and processing their micro-batches."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seatledger.run_log import log
from seatledger.schemas import no_rows
from seatledger.scratch import cached
from seatledger.sources.folders import Folder
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import Batch, StoredTable

NUM_SALT_BUCKETS = 256


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in `folder` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per `key`, in the micro-batch where it first appears. State holds only keys.

    The first pass deduplicates on a salted key, to spread a hot key's duplicates across tasks.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])


def start_stream(
    stream: DataFrame,
    name: str,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, Batch], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, caching it during the call.

    Each batch carries its checkpoint ID, so a table rejects writes from a stream that has lost its
    checkpoint and restarted from batch 0.
    """
    checkpoint = Folder(outputs.spark, outputs.checkpoint(name))

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        batch = Batch(
            name, batch_id, json.loads(checkpoint.read_text("metadata"))["id"]
        )
        # Adaptive query execution is disabled in a stateful stream's session. The union rebinds the
        # rows to the caller's session, where joins can split skewed partitions.
        with cached(no_rows(outputs.spark, rows.schema).union(rows)) as batch_df:
            # Spark commits state only once the batch is fully consumed. The count forces that,
            # since `process_batch` may not read every row.
            log.info("%s: batch %d has %d rows", name, batch_id, batch_df.count())
            process_batch(batch_df, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def append_once(table: StoredTable, rows: DataFrame, batch: Batch) -> None:
    """Append a batch idempotently, then compact the table if small appends have accumulated."""
    table.append(rows, batch)
    table.compact()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
