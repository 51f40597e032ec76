"""A ``foreachBatch`` sink that commits each micro-batch to a store exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.filesystem import exists, read_marker
from ledgerloom.sources.store import Batch, Store

_BATCH_LABEL_PREFIX = "micro-batch-"


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    The query stops after processing all available data, or runs on a processing-time trigger if
    given an ``interval`` such as ``"1 minute"``. The checkpoint is kept in the store and commits
    are labelled with the micro-batch ID, so a batch replayed after a restart is not written twice.
    In ``append`` output mode, an aggregate is emitted only after its window has closed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if store.has(label):
            # Spark's aggregation state advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch(label) as batch:
            write_batch(batch_df, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def get_batch_files(batch: Batch, batch_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each file in a micro-batch of a stream with a single file source.

    The paths come from the source's metadata log, so they include empty files that produce no rows.
    Every tenth batch, Spark compacts all log entries so far into a single file.
    """
    batch_id = int(batch.label.removeprefix(_BATCH_LABEL_PREFIX))
    log_path = f"{batch.store.path}/_checkpoint/sources/0/{batch_id}"
    if not exists(batch_df.sparkSession, log_path):
        log_path += ".compact"
    log_df = batch_df.sparkSession.read.json(log_path, "path string, batchId bigint")
    return log_df.filter(log_df["batchId"] == batch_id).select(
        log_df["path"].alias("uri")
    )


def get_previous_watermark(batch: Batch) -> Column:
    """Return the previous micro-batch's watermark from the query's offset log.

    Windows ending at or before it have been evicted, and Spark excludes their late rows from
    aggregations.
    """
    previous_batch_id = int(batch.label.removeprefix(_BATCH_LABEL_PREFIX)) - 1
    log_path = f"{batch.store.path}/_checkpoint/offsets/{max(previous_batch_id, 0)}"
    _, metadata, *_ = read_marker(batch.store.spark, log_path).splitlines()
    return timestamp_millis(lit(json.loads(metadata)["batchWatermarkMs"]))
