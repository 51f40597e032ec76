"""Memory management for Python workers, which are reused across tasks and share executor memory."""

import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerloom.session import ship_package

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured."""
    ship_package(spark)
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS; their allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
