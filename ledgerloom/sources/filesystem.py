"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ledgerloom.errors import InvalidDirectoryError

BACKUP_DIR_NAME = "_earlier"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that PyArrow can open on an executor."""
    return to_qualified_uri(spark, path).replace("s3a://", "s3://", 1)


def iter_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


@contextmanager
def replacing(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...]
) -> Iterator[str]:
    """Yield an unused output path whose contents end up at ``folder`` when the block succeeds.

    Nothing is deleted. Existing output stays in place until the new output is complete, so it
    survives a failed job, and is then backed up to the sibling directory ``_earlier/``. If any
    entry in ``folder`` matches none of the ``prefixes``, the directory is not considered previous
    output and ``InvalidDirectoryError`` is raised.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        yield folder
        return
    for name in iter_entry_names(spark, folder):
        if not name.lstrip(".").startswith(prefixes):
            raise InvalidDirectoryError(
                f"{folder} is not replaced, because {name} is no earlier output"
            )
    parent, name = posixpath.split(file_system.makeQualified(hadoop_path).toString())
    backup_path = f"{parent}/{BACKUP_DIR_NAME}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{backup_path}-unfinished"
    yield staging_path
    _move(spark, folder, backup_path)
    _move(spark, staging_path, folder)
    spark.catalog.refreshByPath(folder)


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise InvalidDirectoryError(f"{source} cannot be moved to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small marker file, failing if it already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    no_overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, target, no_overwrite)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a file written by ``create_marker``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
