"""Read directories of CSV exports with mixed delimiters and layouts as one text row per record.

An export is identified by its relative path. A large export may be split into numbered continuation
volumes (``_volumes/<path>/1`` and so on) so that no single task has to write all of it. Volumes are
written before the main file, so the presence of the main file signals that the export is complete.
"""

import re
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    is_valid_utf8,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    rtrim,
    shiftleft,
    split,
    substr,
    substring_index,
    when,
    xxhash64,
)

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.functions.cells import BYTE_ORDER_MARK
from ledgerloom.functions.encodings import decode_utf8_or_cp1252, is_little_endian
from ledgerloom.operators.aligned_columns import delimit_aligned, find_aligned_files
from ledgerloom.operators.delimiters import choose_delimiters
from ledgerloom.operators.framing import split_framing
from ledgerloom.operators.layouts import headers
from ledgerloom.operators.quoted_lines import (
    merge_multiline_records,
    may_have_unclosed_quote,
    requote_records,
)
from ledgerloom.schemas import FILE_KEY
from ledgerloom.session import limit_listing_parallelism
from ledgerloom.skew import join_lookup, union_all
from ledgerloom.sources.completeness import READ_ERROR, find_incomplete_reads
from ledgerloom.sources.filesystem import is_folder
from ledgerloom.sources.listing import list_files
from ledgerloom.sources.named_files import relative_path, write_named_files
from ledgerloom.sources.utf16 import decode_utf16_lines
from ledgerloom.workspace import stored, materialize_all

MAX_FILES_PER_BATCH = 10_000
LINES_PER_VOLUME = 100_000
SUBFOLDERS = 256
_SCAN_TASKS_PER_CORE = 4
_VOLUMES = "_volumes"
_BYTES_PER_VOLUME_BITS = 40
_LINE = ("file_id", "band", "line_no", "line_text", "ending", "doubtful")
_UNSUPPORTED_ENCODING = "unsupported_encoding"

# Preserve carriage returns, since they may be part of a cell value. A corrupt file does not fail
# the scan; ``_scan`` detects it from its byte count and discards the partially read rows.
_READ_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": True,
}


@dataclass(frozen=True)
class Dialect:
    """Options for parsing text into records.

    ``multiline`` allows quoted cells to span lines. ``weigh_delimiters`` infers the delimiter from
    all records. ``strip_framing`` separates preambles, repeated headers and trailers from the data.
    ``aligned`` reads files with space-aligned columns as if they were delimited.
    """

    multiline: bool = True
    weigh_delimiters: bool = False
    strip_framing: bool = False
    aligned: bool = False


@dataclass(frozen=True)
class ExportReadResult:
    """All ``files``, the ``records`` of the valid files, and the rejected files in ``refused``.

    A file is either read completely or yields no records. The rejection ``reason`` is one of
    ``read_error``, ``damaged_archive``, ``unsupported_encoding`` or ``unclosed_quote``. With
    ``weigh_delimiters``, ``delimiters`` holds the inference results and each record includes its
    delimiter. ``framing`` holds any stripped records along with their role.
    """

    files: DataFrame
    records: DataFrame
    refused: DataFrame
    delimiters: DataFrame | None = None
    framing: DataFrame | None = None


def upload_id() -> Column:
    """Extract the upload ID from the ``file_id`` of a file written by ``write_export_folder``."""
    return substring_index(substring_index("file_id", "/", -1), ".", 1).cast("bigint")


def restore_uploads(
    files: DataFrame, lines: DataFrame, folder: str, spread: bool = False
) -> int:
    """Restore exactly the uploads in ``files``, writing one blank line for each empty upload."""
    file_ids = files.select(*FILE_KEY)
    blank_lines = file_ids.join(
        lines.select(*FILE_KEY).distinct(), "file_id", "left_anti"
    ).withColumns(
        {
            "line_no": lit(0),
            "line_text": lit(""),
        }
    )
    upload_lines = requote_records(join_lookup(lines, file_ids, FILE_KEY, "left_semi"))
    return write_export_folder(
        upload_lines.unionByName(blank_lines), folder, spread=spread
    )


def write_export_folder(
    lines: DataFrame,
    folder: str,
    lines_per_volume: int = LINES_PER_VOLUME,
    spread: bool = False,
) -> int:
    """Write each upload's stored lines to ``<file_id>.csv`` and return the number of uploads.

    ``spread`` hash-partitions the files into subdirectories by ID so that no task lists them all.
    """
    path = concat("file_id", lit(".csv"))
    if spread:
        path = concat(pmod(xxhash64("file_id"), SUBFOLDERS), lit("/"), path)
    line, volume = col("line_text"), col("volume")
    # Readers strip a leading byte order mark (BOM), so continuation volumes get an extra one. Where
    # stripping it would change the meaning of a header, prepend an empty line, which is ignored.
    needs_bom_guard = line.startswith(BYTE_ORDER_MARK) & line.rlike(
        rf"\A.(?: *+\z|{BYTE_ORDER_MARK})"
    )
    output_lines = lines.withColumn(
        "volume", floor(col("line_no") / lines_per_volume)
    ).select(
        path.alias("path"),
        col("line_no").alias("position"),
        when(needs_bom_guard, concat(lit("\n"), line)).otherwise(line).alias("text"),
        volume,
    )
    is_continuation = col("position") >= lines_per_volume
    main_lines = output_lines.filter(~is_continuation)
    continuation_lines = output_lines.filter(is_continuation)
    if not continuation_lines.isEmpty():
        volume_lines = continuation_lines.withColumn(
            "path", concat_ws("/", "path", volume)
        )
        write_named_files(volume_lines, f"{folder}/{_VOLUMES}", opening=BYTE_ORDER_MARK)
        # An upload whose line numbers start beyond the first volume would have no main file. Add an
        # empty placeholder line; its null position sorts first.
        placeholders = (
            continuation_lines.select("path").distinct().withColumn("text", lit(""))
        )
        main_lines = main_lines.unionByName(placeholders, allowMissingColumns=True)
    return write_named_files(main_lines, folder)


def load_exports(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> ExportReadResult:
    """Recursively load all exports in a directory, using each relative path as ``file_id``.

    A failed read is retried once before the file is rejected. More than ``MAX_FILES_PER_BATCH``
    failures are treated as a storage problem and raise ``InvalidDirectoryError``.
    """
    limit_listing_parallelism(spark)
    text = _with_file_metadata(spark.read.options(**_READ_OPTIONS).text(folder), folder)
    continued = [""] if is_folder(spark, f"{folder}/{_VOLUMES}") else []
    return _parse_exports(
        _scan(list_files(spark, folder), text, folder, continued), folder, dialect
    )


def read_export_folder(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return only the records from ``load_exports``."""
    return load_exports(spark, folder, dialect).records


def read_export_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream new exports from a directory. Pass each micro-batch to ``load_export_batch``."""
    limit_listing_parallelism(spark)
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFileAge="36500d", maxFilesPerTrigger=max_files_per_batch
    )
    return _with_file_metadata(reader.text(folder), folder)


def load_export_batch(
    batch_df: DataFrame, uris: DataFrame, folder: str, dialect: Dialect = Dialect()
) -> ExportReadResult:
    """Load the exports in one ``read_export_stream`` micro-batch, given each file's ``uri``.

    Only these exports' volumes are read. At most one batch of names is collected to the driver.
    """
    files = uris.select(
        relative_path(batch_df.sparkSession, folder, "uri").alias("file_id")
    )
    return _parse_exports(
        _scan(files, batch_df, folder, _find_multi_volume_files(files, folder)),
        folder,
        dialect,
    )


def _with_file_metadata(text: DataFrame, folder: str) -> DataFrame:
    """Add the file ID, file size and input split offset to each text row."""
    return text.select(
        relative_path(text.sparkSession, folder).alias("file_id"),
        lit(0).cast("bigint").alias("volume"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )


def _read_text_paths(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Recursively read the named directory entries as text. An empty name matches all entries."""
    patterns = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) or "*" for name in names)
    text = spark.read.options(**_READ_OPTIONS).text(
        [f"{folder}/{name}" for name in patterns]
    )
    return _with_file_metadata(text, folder)


def _find_multi_volume_files(files: DataFrame, folder: str) -> list[str]:
    """Return the files with continuation volumes. ``files`` is collected, so it must be small."""
    spark = files.sparkSession
    volumes_dir = f"{folder}/{_VOLUMES}"
    if not is_folder(spark, volumes_dir):
        return []
    return [
        name for name, in files.collect() if is_folder(spark, f"{volumes_dir}/{name}")
    ]


def _split_on_carriage_returns(rows: DataFrame) -> DataFrame:
    """Split ``text`` on bare carriage returns and move each line terminator to ``ending``."""
    text = col("text")
    line = rtrim("piece", lit("\r\n"))
    segments = when(text.contains("\r"), split(text, r"(?<=\r)(?!\n)")).otherwise(
        array(text)
    )
    return (
        rows.select("*", posexplode(segments).alias("place", "piece"))
        .withColumns({"line_text": line, "ending": substr("piece", length(line) + 1)})
        .withColumn("doubtful", may_have_unclosed_quote())
    )


def _decode_and_number_lines(raw_lines: DataFrame) -> DataFrame:
    """Decode and split lines, count their ``bytes``, and keep the raw bytes of non-UTF-8 lines.

    ``line_no`` increases within each band because a single task reads each split sequentially.
    """
    raw, is_first = col("raw"), col("place") == 0
    raw_bytes = when(is_first, concat(raw.cast("binary"), lit(b"\n"))).otherwise(
        lit(b"")
    )
    decoded = raw_lines.withColumnRenamed("line_text", "raw").withColumn(
        "text", concat(decode_utf8_or_cp1252(raw), lit("\n"))
    )
    return (
        _split_on_carriage_returns(decoded)
        .withColumns(
            {
                "band": shiftleft("volume", _BYTES_PER_VOLUME_BITS) + col("offset"),
                "line_no": monotonically_increasing_id(),
                "bytes": when(is_first, octet_length(raw) + 1),
                "undecoded": when(~is_valid_utf8(raw), raw_bytes),
            }
        )
        .select(*_LINE, "volume", "size", "bytes", "undecoded")
    )


def _coalesce_small_files(text: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads many small files.

    Spark counts every file as at least 4 MB, so each task would otherwise read only a few dozen
    exports and write a tiny Parquet file that every downstream pass has to open.
    """
    spark = text.sparkSession
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return text.coalesce(
        max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _scan(
    files: DataFrame, text: DataFrame, folder: str, continued: list[str]
) -> ExportReadResult:
    """Materialize the text in a single pass and keep only the lines of fully read files."""
    spark = files.sparkSession
    volumes_dir = f"{folder}/{_VOLUMES}"
    file_parts = files.withColumn("volume", lit(0).cast("bigint"))
    volume = col("volume")
    if continued:
        volume_columns = {
            "file_id": regexp_replace("file_id", r"/\d++\z", ""),
            "volume": substring_index("file_id", "/", -1).cast("bigint"),
        }
        file_parts = file_parts.unionByName(
            list_files(spark, volumes_dir, continued).withColumns(volume_columns)
        )
        text = text.unionByName(
            _read_text_paths(spark, volumes_dir, continued).withColumns(volume_columns)
        )
    file_parts, lines = materialize_all(
        file_parts, _decode_and_number_lines(_coalesce_small_files(text))
    )

    bytes_read = lines.groupBy(*file_parts.columns, "size").agg(
        F.sum("bytes").alias("bytes")
    )
    path = when(volume > 0, concat_ws("/", lit(_VOLUMES), *file_parts.columns))
    read_stats = file_parts.join(bytes_read, file_parts.columns, "left").withColumn(
        "path", coalesce(path, *FILE_KEY)
    )
    bom_lines = lines.filter(is_little_endian(col("undecoded")).isNotNull())
    encoding_errors = bom_lines.select(
        *FILE_KEY, lit(_UNSUPPORTED_ENCODING).alias("reason")
    )
    errors = union_all([find_incomplete_reads(read_stats, folder), encoding_errors])
    failed_files = stored(
        errors.groupBy(*FILE_KEY).agg(F.min("reason").alias("reason"))
    )
    files = file_parts.filter(volume == 0).select(*FILE_KEY)
    if failed_files.isEmpty():
        return ExportReadResult(files, lines.select(*_LINE), failed_files)
    valid_lines = join_lookup(lines, failed_files, FILE_KEY, "left_anti").select(*_LINE)
    return _recover_utf16_files(
        ExportReadResult(files, valid_lines, failed_files), lines
    )


def _recover_utf16_files(
    scan_result: ExportReadResult, lines: DataFrame
) -> ExportReadResult:
    """Recover files rejected for their encoding if they are well-formed UTF-16."""
    is_encoding_error = col("reason") == _UNSUPPORTED_ENCODING
    candidates = scan_result.refused.filter(is_encoding_error)
    if candidates.isEmpty():
        return scan_result
    decoded = stored(
        decode_utf16_lines(join_lookup(lines, candidates, FILE_KEY, "left_semi"))
    )
    malformed = stored(
        candidates.join(
            decoded.filter(isnull("text")).select(*FILE_KEY).distinct(), *FILE_KEY
        )
    )
    recovered = _split_on_carriage_returns(
        join_lookup(decoded, malformed, FILE_KEY, "left_anti")
    ).withColumn("line_no", col("offset") + col("place"))
    return ExportReadResult(
        scan_result.files,
        scan_result.records.unionByName(recovered.select(*_LINE)),
        scan_result.refused.filter(~is_encoding_error).unionByName(malformed),
    )


def _retry_failed_reads(first: ExportReadResult, folder: str) -> ExportReadResult:
    """Retry files with read errors once, since the failure may have been transient."""
    is_read_error = col("reason") == READ_ERROR
    files = first.refused.filter(is_read_error).select(*FILE_KEY)
    names = [name for name, in files.take(MAX_FILES_PER_BATCH + 1)]
    if not names:
        return first
    if len(names) > MAX_FILES_PER_BATCH:
        raise InvalidDirectoryError(
            f"More than {MAX_FILES_PER_BATCH} files in {folder} cannot be read"
        )
    text = _read_text_paths(files.sparkSession, folder, names)
    retry_result = _scan(files, text, folder, _find_multi_volume_files(files, folder))
    rejected = first.refused.filter(~is_read_error).unionByName(retry_result.refused)
    return ExportReadResult(
        first.files, first.records.unionByName(retry_result.records), rejected
    )


def _parse_exports(
    scan_result: ExportReadResult, folder: str, dialect: Dialect
) -> ExportReadResult:
    """Retry failed reads, then parse the scanned lines into records according to the dialect."""
    scan_result = _retry_failed_reads(scan_result, folder)
    if dialect.aligned:
        aligned_files = find_aligned_files(
            scan_result.records, framed=dialect.strip_framing
        )
        lines = delimit_aligned(scan_result.records, aligned_files)
        scan_result = replace(
            scan_result,
            records=stored(lines.withColumn("doubtful", may_have_unclosed_quote())),
        )
    records = scan_result.records.drop("ending", "doubtful")
    rejected = scan_result.refused
    delimiters = framing = None
    if dialect.multiline:
        merged = merge_multiline_records(
            scan_result.records, partial(_detect_delimiters, dialect)
        )
        truncated_files = merged.cut_off.withColumn("reason", lit("unclosed_quote"))
        records = merged.lines
        rejected = union_all([rejected, truncated_files])
    if dialect.strip_framing:
        records, framing = split_framing(records)
    if dialect.weigh_delimiters:
        delimiters = stored(choose_delimiters(records))
        records = join_lookup(
            records, delimiters.select(*FILE_KEY, "delimiter"), FILE_KEY
        )
    return ExportReadResult(scan_result.files, records, rejected, delimiters, framing)


def _detect_delimiters(dialect: Dialect, records: DataFrame) -> DataFrame:
    """Detect each file's ``delimiter`` using the method that the dialect specifies."""
    if dialect.strip_framing:
        records, _ = split_framing(stored(records))
    return (
        choose_delimiters(stored(records))
        if dialect.weigh_delimiters
        else headers(records)
    )
