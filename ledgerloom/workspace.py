"""Checkpoint, materialize and cache intermediate results so that they survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "LEDGERLOOM_LOCAL_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    Raises ``RuntimeError`` on a cluster if none is configured. A local session falls back to the
    ``LEDGERLOOM_LOCAL_DIR`` environment variable, then to a subfolder of the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        checkpoint_dir = os.environ.get(LOCAL_DIR_ENV_VAR, default_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if provided, otherwise a unique path under the shared folder."""
    return folder or unique_subfolder(get_shared_folder(spark), "ledgerloom")


def unique_subfolder(parent: str, prefix: str) -> str:
    """Return a unique subfolder path that will not collide with other runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark uses
    to decide whether to broadcast it in a join.
    """
    path = resolve_output_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently with ``stored``."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stored, df) for df in dfs))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
