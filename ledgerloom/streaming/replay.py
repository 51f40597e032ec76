"""Backfill a streaming job by replaying a stored table in arrival order."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, count: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split a table into ``count`` equal-width ranges of ``arrival_col``.

    The column must be a non-null timestamp or sequence number. Every row belongs to exactly one
    batch. An empty table yields a single empty batch.
    """
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    remaining_df = df
    for batch_number in range(1, count if min_arrival != max_arrival else 1):
        upper_bound = str(
            min_arrival + (max_arrival - min_arrival) * batch_number // count
        )
        is_within_bound = col(arrival_col) <= lit(upper_bound).cast(
            df.schema[arrival_col].dataType
        )
        yield remaining_df.filter(is_within_bound)
        remaining_df = df.filter(~is_within_bound)
    yield remaining_df


def replay(
    df: DataFrame,
    arrival_col: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    count: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write a table to a new landing folder in batches, running a streaming job after each one.

    ``start_query`` receives the folder as a streaming DataFrame. The query is restarted for each
    batch, as a scheduled job would be, and resumes from its checkpoint.
    """
    for batch_df in split_into_batches(df, arrival_col, count):
        batch_df.write.mode("append").parquet(landing_dir)
        stream_df = df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
        start_query(stream_df).awaitTermination()
