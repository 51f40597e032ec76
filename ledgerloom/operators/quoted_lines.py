"""Reassemble multiline records whose quoted cells contain line breaks.

A quote opens a quoted cell only if it is the cell's first character. Inside the cell, a doubled
quote is an escaped quote and a single quote character closes it; any other quote is literal text.

Spark's ``multiLine`` option reads each file in a single task. This module instead evaluates each
line for both initial states, outside and inside quotes. A line either resets, preserves or toggles
the state, so the state after any line follows from running totals that can be partitioned by band.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    isnull,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.cells import (
    BYTE_ORDER_MARK,
    DELIMITERS,
    has_unclosed_quote,
    join_cells,
    split_line,
    strip_byte_order_mark,
)
from ledgerloom.functions.logic import any_of, all_not_null
from ledgerloom.operators.layouts import (
    filter_content_lines,
    headers,
    line_sort_key,
    with_bands,
)
from ledgerloom.schemas import FILE_KEY
from ledgerloom.skew import join_lookup, cumulative_window
from ledgerloom.workspace import stored

_BAND_KEY = ["file_id", "band"]
_LINE_COLUMNS = [*_BAND_KEY, "line_no", "line_text"]


@dataclass(frozen=True)
class MergedRecords:
    """Complete records (``lines``) and the files truncated inside a quoted cell (``cut_off``)."""

    lines: DataFrame
    cut_off: DataFrame


def merge_multiline_records(
    lines: DataFrame, infer_layouts: Callable[[DataFrame], DataFrame] = headers
) -> MergedRecords:
    """Merge the lines of each record into one row. Truncated files produce no records.

    Lines are concatenated with their ``ending``, or with a line feed if that column is absent. Files
    with no unclosed quote on any line pass through without a shuffle. A source can skip the scan for
    unclosed quotes by storing ``may_have_unclosed_quote`` as the ``doubtful`` column.

    ``infer_layouts`` returns each file's ``delimiter``. It receives records merged on the assumption
    that any supported delimiter can start a cell.
    """
    lines = with_bands(lines)
    defaults = {"ending": lit("\n"), "doubtful": may_have_unclosed_quote()}
    lines = lines.withColumns(
        {name: defaults[name] for name in defaults.keys() - lines.columns}
    )
    candidate_files = lines.filter("doubtful").select(*FILE_KEY)
    if candidate_files.isEmpty():
        return MergedRecords(lines.select(*_LINE_COLUMNS), candidate_files.limit(0))

    candidate_files = stored(candidate_files.distinct())
    candidate_lines = stored(join_lookup(lines, candidate_files, FILE_KEY, "left_semi"))
    file_starts = (
        filter_content_lines(candidate_lines)
        .groupBy(*FILE_KEY)
        .agg(F.min(line_sort_key()).alias("start"))
    )
    # Header quotes wrap whole cells, so the header's end can be found before the delimiter is known.
    provisional_ends = _with_record_ends(
        candidate_lines, file_starts.withColumn("delimiter", lit("".join(DELIMITERS)))
    )
    layouts = infer_layouts(_joined(provisional_ends))
    file_metadata = stored(
        file_starts.join(layouts.select(*FILE_KEY, "delimiter"), "file_id", "left")
    )
    lines_with_ends = stored(_with_record_ends(candidate_lines, file_metadata))
    truncated_files = stored(
        lines_with_ends.filter(isnull("end")).select(*FILE_KEY).distinct()
    )
    passthrough_lines = join_lookup(
        lines, candidate_files, FILE_KEY, "left_anti"
    ).select(*_LINE_COLUMNS)
    merged_records = stored(
        _joined(join_lookup(lines_with_ends, truncated_files, FILE_KEY, "left_anti"))
    )
    return MergedRecords(passthrough_lines.unionByName(merged_records), truncated_files)


def requote_records(records: DataFrame) -> DataFrame:
    """Requote records that would not round-trip through a file, preserving their cell values."""
    line = col("line_text")
    delimiter = col("delimiter")
    needs_requoting = (
        may_have_unclosed_quote() | line.contains("\n") | line.contains("\r")
    )
    unsafe_records = records.filter(needs_requoting)
    if unsafe_records.isEmpty():
        return records
    without_bom = strip_byte_order_mark(line)
    is_header_with_bom = (without_bom != line) & (
        split_line(without_bom, delimiter) == col("column_names")
    )
    requoted_line = when(
        is_header_with_bom,
        concat(lit(BYTE_ORDER_MARK), join_cells(col("column_names"), delimiter)),
    ).otherwise(join_cells(split_line(line, delimiter), delimiter))
    requoted_records = join_lookup(
        unsafe_records, headers(records), FILE_KEY
    ).withColumn("line_text", requoted_line)
    return records.filter(~needs_requoting).unionByName(
        requoted_records.select(*records.columns)
    )


def may_have_unclosed_quote() -> Column:
    """True if a line has an unclosed quote under any delimiter, read as a header or a data row."""

    def is_unclosed_for_any_delimiter(text: Column) -> Column:
        return any_of(
            has_unclosed_quote(text, lit(delimiter)) for delimiter in DELIMITERS
        )

    line = col("line_text")
    is_unclosed_as_header = line.startswith(
        BYTE_ORDER_MARK
    ) & is_unclosed_for_any_delimiter(strip_byte_order_mark(line))
    return line.contains('"') & (
        is_unclosed_for_any_delimiter(line) | is_unclosed_as_header
    )


def _in_quotes_after_row(window: WindowSpec, starts_in_quotes: bool) -> Column:
    """Return the quote state after each row, given its ``from_outside`` and ``from_inside`` states."""
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = count_if(from_outside & ~from_inside).over(window)
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") + toggle_count
    )
    last_reset_offset = last(reset_offset, ignorenulls=True).over(window)
    return (
        coalesce(last_reset_offset, lit(int(starts_in_quotes))) + toggle_count
    ) % 2 == 1


def _with_record_ends(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Add ``end``, the sort key of the last line of each line's record; null if unterminated."""
    line = col("line_text")
    line = when(line_sort_key() == col("start"), strip_byte_order_mark(line)).otherwise(
        line
    )
    delimiter = coalesce("delimiter", lit(","))
    band_window = cumulative_window(_BAND_KEY, ["line_no"])
    line_states = (
        join_lookup(lines, file_metadata, FILE_KEY)
        .withColumns(
            {
                "from_outside": has_unclosed_quote(line, delimiter),
                "from_inside": has_unclosed_quote(concat(lit('"'), line), delimiter),
            }
        )
        .select(
            *lines.columns,
            _in_quotes_after_row(band_window, False).alias("from_outside"),
            _in_quotes_after_row(band_window, True).alias("from_inside"),
        )
    )

    state_columns = ("from_outside", "from_inside")
    band_starts_in_quotes = lag("left_inside", 1, False).over(
        Window.partitionBy(*FILE_KEY).orderBy("band")
    )

    def select_by_initial_state(prefix: str) -> Column:
        return when(col("entered_inside"), col(f"{prefix}from_inside")).otherwise(
            col(f"{prefix}from_outside")
        )

    band_states = (
        line_states.groupBy(*_BAND_KEY)
        .agg(
            *(max_by(name, "line_no").alias(name) for name in state_columns),
            *(
                F.min(when(~col(name), line_sort_key())).alias(f"end_{name}")
                for name in state_columns
            ),
        )
        .withColumn(
            "left_inside",
            _in_quotes_after_row(cumulative_window(FILE_KEY, ["band"]), False),
        )
        .withColumn("entered_inside", band_starts_in_quotes)
        .withColumn("first_end", select_by_initial_state("end_"))
    )
    reverse_band_window = Window.partitionBy(*FILE_KEY).orderBy(desc("band"))
    end_in_later_band = F.min("first_end").over(
        reverse_band_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_line_window = cumulative_window(_BAND_KEY, [desc("line_no")])
    end_in_band = F.min(when(~select_by_initial_state(""), line_sort_key())).over(
        reverse_line_window
    )
    return line_states.join(
        band_states.select(
            *_BAND_KEY, "entered_inside", end_in_later_band.alias("later_end")
        ),
        _BAND_KEY,
    ).select(*lines.columns, coalesce(end_in_band, "later_end").alias("end"))


def _joined(lines_with_ends: DataFrame) -> DataFrame:
    """Concatenate each terminated record into one row, keyed by the position of its last line."""
    fragment = concat_ws(
        "", "line_text", when(line_sort_key() != col("end"), col("ending"))
    )
    fragments = sort_array(
        collect_list(struct("band", "line_no", fragment.alias("piece")))
    )
    return (
        lines_with_ends.filter(all_not_null("end"))
        .groupBy("file_id", "end")
        .agg(array_join(fragments["piece"], "").alias("line_text"))
        .select("file_id", "end.*", "line_text")
    )
