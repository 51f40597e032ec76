"""Parse the text lines of exported files into headers and numbered rows of cells.

*Lines* are rows of ``file_id``, ``line_no`` and ``line_text``. Blank lines (empty or only spaces)
are skipped. A file's first non-blank line is its header and the rest are data rows. If there is no
``delimiter`` column, each file's delimiter is inferred from its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    lit,
    map_from_arrays,
    min_by,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from ledgerloom.functions.cells import (
    DELIMITERS,
    detect_delimiter,
    pad_or_truncate_cells,
    split_line,
    strip_byte_order_mark,
)
from ledgerloom.schemas import ACCOUNT_KEY, FILE_KEY
from ledgerloom.skew import (
    join_lookup,
    compute_bucket_offsets,
    id_bucket,
    top_k_per_key,
    cumulative_window,
    with_previous_value,
)

_FILE_ORDER = ("band", "line_no")


def with_bands(lines: DataFrame) -> DataFrame:
    """Add ``band``, a task-sized bucket of consecutive lines, unless the source provides it."""
    return (
        lines
        if "band" in lines.columns
        else lines.withColumn("band", id_bucket("line_no"))
    )


def line_sort_key() -> Column:
    """Return a sort key that orders a file's lines by ``band`` and ``line_no``."""
    return struct(*_FILE_ORDER)


def filter_content_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines with their ``band``."""
    return with_bands(lines).filter(trim("line_text") != "")


def _declared_delimiter(lines: DataFrame) -> Column:
    """Return an aggregate expression for the declared delimiter, or null if there is none."""
    delimiter = (
        first("delimiter") if "delimiter" in lines.columns else lit(None).cast("string")
    )
    return delimiter.alias("delimiter")


def _with_layout(df: DataFrame, first_line: Column) -> DataFrame:
    header = col("header")
    return (
        df.withColumn("header", strip_byte_order_mark(first_line))
        .withColumn("delimiter", coalesce("delimiter", detect_delimiter(header)))
        .withColumn("column_names", split_line(header, col("delimiter")))
    )


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return the columns of ``headers`` plus the raw ``header`` line without a byte order mark."""
    files = (
        filter_content_lines(lines)
        .groupBy("file_id")
        .agg(
            min_by("line_text", line_sort_key()).alias("first_line"),
            (count("*") - 1).alias("data_rows"),
            _declared_delimiter(lines),
        )
    )
    return _with_layout(files, col("first_line")).drop("first_line")


def headers(lines: DataFrame) -> DataFrame:
    """Return the ``delimiter``, ``column_names`` and ``data_rows`` count per file with a header."""
    return extract_header_lines(lines).select(
        "file_id", "delimiter", "column_names", "data_rows"
    )


def data_rows(lines: DataFrame, file_metadata: DataFrame | None = None) -> DataFrame:
    """Return each data row's zero-based ``row_no``, ``line_text`` and ``cells`` (one per column).

    If given, ``file_metadata`` has one row per file to include. Its columns are added without
    another shuffle of the lines.

    Lines are numbered within their bucket (``band``) and then offset by the size of the file's
    earlier buckets, so a large file is spread over as many tasks as it has buckets.
    """
    content_lines = filter_content_lines(lines)
    bucket_offsets = compute_bucket_offsets(
        content_lines,
        FILE_KEY,
        lit(1),
        F.min("line_no").alias("first_line_no"),
        min_by("line_text", "line_no").alias("first_line"),
        _declared_delimiter(lines),
    )
    header_line = first("first_line").over(cumulative_window(FILE_KEY, ["band"]))
    bucket_offsets = _with_layout(bucket_offsets, header_line).select(
        "file_id",
        "band",
        "before_band",
        "delimiter",
        size("column_names").alias("width"),
        when(col("before_band") == 0, col("first_line_no")).alias("header_line_no"),
    )
    metadata_columns = []
    if file_metadata is not None:
        bucket_offsets = bucket_offsets.join(file_metadata, "file_id")
        metadata_columns = [name for name in file_metadata.columns if name != "file_id"]

    raw_cells = split_line(col("line_text"), col("delimiter"))
    # Use a sort-merge join: numbering already sorted the lines, and broadcasting them would
    # process all rows in a single task.
    return (
        top_k_per_key(content_lines.drop("delimiter"), ["file_id", "band"], ["line_no"])
        .join(bucket_offsets.hint("merge"), ["file_id", "band"])
        .filter(~col("line_no").eqNullSafe(col("header_line_no")))
        .select(
            "file_id",
            (col("before_band") + col("place") - 2).alias("row_no"),
            "line_text",
            pad_or_truncate_cells(raw_cells, col("width")).alias("cells"),
            *metadata_columns,
        )
    )


def collect_leading_lines(lines: DataFrame, num_rows: int) -> DataFrame:
    """Return the layout and first ``num_rows`` data rows (as ``lines``) per file with a header."""
    sorted_lines = sort_array(collect_list(struct("place", "line_text")))["line_text"]
    leading_lines = (
        top_k_per_key(filter_content_lines(lines), FILE_KEY, _FILE_ORDER, num_rows + 1)
        .groupBy("file_id")
        .agg(sorted_lines.alias("lines"), _declared_delimiter(lines))
    )
    return _with_layout(leading_lines, get("lines", 0)).select(
        "file_id",
        "delimiter",
        "column_names",
        F.slice("lines", 2, num_rows).alias("lines"),
    )


def cells_of(line: Column) -> Column:
    """Split a line from ``collect_leading_lines`` into one cell per header column."""
    return pad_or_truncate_cells(
        split_line(line, col("delimiter")), size("column_names")
    )


def detect_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's delimiter, columns, and total, short and long row counts.

    Lines are pre-aggregated by their cell count under every candidate delimiter, which avoids
    shuffling individual lines to join them to their header.
    """
    line, layouts = col("line_text"), headers(lines)
    widths = (
        when(
            line.contains(delimiter), size(split_line(line, lit(delimiter)))
        ).otherwise(1)
        for delimiter in DELIMITERS
    )
    width_counts = (
        filter_content_lines(lines)
        .groupBy("file_id", array(*widths).alias("widths"))
        .count()
    )
    width = map_from_arrays(lit(list(DELIMITERS)), "widths")[col("delimiter")]

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    ragged_row_counts = (
        join_lookup(width_counts, layouts, FILE_KEY)
        .groupBy(*layouts.columns)
        .agg(
            count_lines_where(width < size("column_names")).alias("short_rows"),
            count_lines_where(width > size("column_names")).alias("long_rows"),
        )
    )
    return files.select("file_id").join(ragged_row_counts, "file_id", "left").fillna(0)


def detect_layout_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return uploads whose layout differs from the account's previous upload.

    A saved mapping may no longer apply to these files.
    """
    uploads = with_previous_value(
        files.join(headers(lines), "file_id"),
        ACCOUNT_KEY,
        levels=[
            col("received_at").cast("date"),
            struct("received_at", id_bucket("file_id")),
            "file_id",
        ],
        value=struct("file_id", "delimiter", "column_names"),
    )
    names = col("column_names")
    previous_names = col("previous.column_names")
    delimiter_changed = col("delimiter") != col("previous.delimiter")
    return uploads.filter(delimiter_changed | (names != previous_names)).select(
        "file_id",
        "account_id",
        col("previous.file_id").alias("previous_file_id"),
        delimiter_changed.alias("delimiter_changed"),
        sort_array(array_except(names, previous_names)).alias("added"),
        sort_array(array_except(previous_names, names)).alias("dropped"),
    )
