"""Helpers for text files identified by name, such as exports, saved ledgers and reports."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from ledgerloom.sources.filesystem import make_folder, to_qualified_uri, to_pyarrow_uri


def write_named_files(lines: DataFrame, folder: str, opening: str = "") -> int:
    """Write rows of ``path``, ``position`` and ``text`` as UTF-8 files and return the file count.

    Spark's built-in writers choose their own file names, so tasks write these files directly. Each
    is streamed to a hidden temporary file and then renamed, so readers never see a partial file and
    task retries are idempotent. A single task writes each file, so callers must limit file size.
    Every file starts with ``opening``, and every ``text`` value is followed by a line feed.
    """
    make_folder(lines.sparkSession, folder)
    target_uri = to_pyarrow_uri(lines.sparkSession, folder)

    def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        """Concatenate the batch's lines into one chunk per file."""
        paths = pc.run_end_encode(batch["path"])
        lines_by_file = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], batch["text"]
        )
        separator = pa.scalar(b"", batch["text"].type)
        return zip(
            paths.values.to_pylist(),
            pc.binary_join(lines_by_file, separator).to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        chunks = (chunk for batch in batches for chunk in concat_by_path(batch))
        file_count = 0
        for path, file_chunks in groupby(chunks, key=itemgetter(0)):
            if ".." in path.split("/"):
                raise ValueError(f"A file path must stay within its folder: {path}")
            parent = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                stream.write(opening.encode())
                for _, text in file_chunks:
                    stream.write(text)
            file_system.move(temp_path, f"{root}/{path}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    file_counts = (
        lines.repartition("path")
        .sortWithinPartitions("path", "position")
        .select("path", concat("text", lit("\n")).cast("binary").alias("text"))
        .mapInArrow(write_partition, "files bigint")
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def relative_path(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> Column:
    """Return the path in column ``uri`` (default: the row's source file) relative to ``folder``."""
    prefix = unquote(urlsplit(to_qualified_uri(spark, folder)).path).rstrip("/") + "/"
    encoded_path = regexp_replace(uri, r"\A[^/]*+(?://[^/]*+)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(prefix) + 1))
