"""SparkSession setup and default configuration for this library."""

import zipfile
from collections.abc import Mapping
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# These settings do not affect results, so the library also works with an externally built session.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Without this cap, a micro-batch of exports would launch one listing task per file.
    LISTING_PARALLELISM_KEY: "32",
    # A single report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of every column operation doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_SHIP_PACKAGE_LOCK = Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=DEFAULT_SPARK_CONF | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of file listing tasks, unless the session already configures it.

    By default Spark runs one task per path, and the task metadata sent to the driver is far larger
    than the listing result.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, DEFAULT_SPARK_CONF[LISTING_PARALLELISM_KEY]
        )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors' Python workers can import it without installing it.

    The archive is built once per application, under the SparkFiles root directory.
    """
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
