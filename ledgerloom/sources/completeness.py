"""Completeness checks that verify a scan read every file in full.

Spark can continue after a file fails to read, but it silently keeps the lines read before the
failure. To detect this, the bytes read from each file are compared with its expected size.
"""

import posixpath
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    regexp_extract,
    when,
)

from ledgerloom.functions.cells import BYTE_ORDER_MARK
from ledgerloom.session import ship_package
from ledgerloom.sources.filesystem import to_pyarrow_uri

DAMAGED_ARCHIVE = "damaged_archive"
READ_ERROR = "read_error"

# File extensions that Spark treats as compressed, mapped to their Arrow codec names.
_STREAM_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}

# Hadoop block compression formats, with the default maximum chunk size in bytes.
_BLOCK_CODECS = {".snappy": ("snappy", 218_422), ".lz4": ("lz4_raw", 261_100)}
_COMPRESSED_EXTENSIONS = (*_STREAM_CODECS, *_BLOCK_CODECS, ".deflate")

_READ_BUFFER_BYTES = 1 << 16


def is_compressed(path: Column | str) -> Column:
    """Return whether Spark treats the file as compressed, based on its extension."""
    return regexp_extract(lower(path), r"\.\w++\z", 0).isin(*_COMPRESSED_EXTENSIONS)


def find_incomplete_reads(files_df: DataFrame, base_dir: str) -> DataFrame:
    """Return files not fully read, with ``DAMAGED_ARCHIVE`` or ``READ_ERROR`` as the ``reason``.

    ``files_df`` has each file's ``path`` relative to ``base_dir``, its ``size`` and the ``bytes``
    read, counting one byte per line terminator. The last two are null if the file produced no
    lines. These columns are enough to validate most files. Only compressed files and files that
    appear truncated, such as those with a byte order mark, are opened.
    """
    ship_package(files_df.sparkSession)
    uri = to_pyarrow_uri(files_df.sparkSession, base_dir)

    @arrow_udf("bigint")
    def uncompressed_size_udf(paths: pa.Array) -> pa.Array:
        file_system, root = fs.FileSystem.from_uri(uri)
        sizes = [
            _get_uncompressed_size(file_system, f"{root}/{path}")
            for path in paths.to_pylist()
        ]
        return pa.array(sizes, pa.int64())

    is_compressed_file = is_compressed("path")
    expected_size = col("expected")
    reason = when(
        is_compressed_file & expected_size.isNull(), DAMAGED_ARCHIVE
    ).otherwise(READ_ERROR)
    return (
        files_df.filter(
            is_compressed_file | isnull("bytes") | (col("bytes") < col("size"))
        )
        .repartition(files_df.sparkSession.sparkContext.defaultParallelism, "path")
        .withColumn("expected", uncompressed_size_udf.asNondeterministic()("path"))
        .filter(expected_size.isNull() | (coalesce("bytes", lit(0)) < expected_size))
        .select(*files_df.columns, reason.alias("reason"))
    )


def _get_uncompressed_size(file_system: fs.FileSystem, path: str) -> int | None:
    """Return the uncompressed size in bytes, excluding any BOM, or None if decompression fails."""
    bom = BYTE_ORDER_MARK.encode()
    extension = posixpath.splitext(path)[1].lower()
    with file_system.open_input_file(path) as input_file:
        if extension not in _COMPRESSED_EXTENSIONS:
            return input_file.size() - len(bom) * (input_file.read(len(bom)) == bom)
        try:
            chunks = _iter_decompressed_chunks(input_file, extension)
            return len(next(chunks, b"").removeprefix(bom)) + sum(map(len, chunks))
        except (OSError, EOFError, zlib.error):
            return None


def _iter_decompressed_chunks(
    input_file: pa.NativeFile, extension: str
) -> Iterator[bytes]:
    def read_exactly(num_bytes: int) -> bytes:
        if num_bytes > input_file.size() - input_file.tell():
            raise EOFError
        return input_file.read(num_bytes)

    if extension in _STREAM_CODECS:
        stream = pa.CompressedInputStream(input_file, _STREAM_CODECS[extension])
        yield from iter(partial(stream.read, _READ_BUFFER_BYTES), b"")
    elif extension in _BLOCK_CODECS:
        codec, max_chunk_size = _BLOCK_CODECS[extension]
        while input_file.tell() < input_file.size():
            for remaining_bytes in range(
                int.from_bytes(read_exactly(4)), 0, -max_chunk_size
            ):
                chunk = read_exactly(int.from_bytes(read_exactly(4)))
                yield pa.decompress(
                    chunk, min(remaining_bytes, max_chunk_size), codec, asbytes=True
                )
    else:
        decompressor = zlib.decompressobj()
        yield from map(
            decompressor.decompress,
            iter(partial(input_file.read, _READ_BUFFER_BYTES), b""),
        )
        if not decompressor.eof:
            raise EOFError
