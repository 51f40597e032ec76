"""Distributed file listing, so that no single node has to hold every file name."""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from ledgerloom.sources.filesystem import to_pyarrow_uri


def list_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list all files, including empty ones, with their relative path as ``file_id``.

    Like Spark's readers, this skips names starting with ``_`` or ``.``. One task lists the top
    level (or only the given ``subfolders``), and nested directories are distributed across tasks.
    """
    uri = to_pyarrow_uri(spark, folder)

    def make_lister(recursive: bool):
        def expand_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["is_file"])
                for name, is_file in zip(*batch.to_pydict().values()):
                    selector = fs.FileSelector(
                        posixpath.join(root, name), recursive=recursive
                    )
                    file_infos = [] if is_file else file_system.get_file_info(selector)
                    if file_infos:
                        paths = [
                            info.path[len(root) :].lstrip("/") for info in file_infos
                        ]
                        yield pa.record_batch(
                            [paths, [info.is_file for info in file_infos]], batch.schema
                        )

        return expand_directories

    root_dirs = spark.range(1, numPartitions=1).select(
        explode(lit(list(subfolders))).alias("file_id"), lit(False).alias("is_file")
    )
    is_visible = ~col("file_id").rlike(r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))|\._COPYING_\z")
    return (
        root_dirs.mapInArrow(make_lister(recursive=False), root_dirs.schema)
        .filter(is_visible)
        .repartition("file_id")
        .mapInArrow(make_lister(recursive=True), root_dirs.schema)
        .filter(col("is_file") & is_visible)
        .select("file_id")
    )
