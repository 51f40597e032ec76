"""Read input tables from a data directory and write job output datasets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.filesystem import replacing

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table using the schema stored in its files, for jobs that validate that schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class WriteResult:
    """The path and row count of a written dataset, and a DataFrame that reads it back."""

    path: str
    count: int
    rows: DataFrame


def write_dataset(
    df: DataFrame, path: str, file_format: str = "parquet", folders: Sequence[str] = ()
) -> WriteResult:
    """Write rows in place of any earlier output, with a subfolder per value of ``folders``.

    The earlier output is kept, as ``replacing`` describes. A folder that holds anything else is
    left alone, and is an error. The rows are counted on their way out, and the count is logged.
    """
    output_prefixes = (
        "_SUCCESS",
        "_temporary",
        "part-",
        *(f"{name}=" for name in folders),
    )
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    with replacing(df.sparkSession, path, output_prefixes) as target:
        observed_df.write.save(
            target, file_format, partitionBy=list(folders), ignoreNullFields=False
        )
    count = observation.get["rows"]
    logger.info("Wrote %d rows to %s", count, path)
    written_df = df.sparkSession.read.load(
        path, file_format, df.schema, mode="FAILFAST"
    )
    return WriteResult(path, count, written_df.select(*df.columns))
