"""Reassemble UTF-16 exports from a scan that split them at every line feed byte.

In UTF-16 that byte also occurs within many other characters, so a split is a real line break only
at the right alignment and next to a zero byte. Offsets and line numbers are prefix sums computed
per bucket (``band``), so the file is not re-read and no task holds more than one input split of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    endswith,
    length,
    lit,
    min_by,
    rtrim,
    sort_array,
    startswith,
    struct,
    substr,
    substring,
    unhex,
    when,
)

from ledgerloom.functions.encodings import decode_utf16, is_little_endian
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.layouts import line_sort_key
from ledgerloom.schemas import FILE_KEY
from ledgerloom.skew import join_lookup, compute_bucket_offsets, cumulative_window
from ledgerloom.sources.completeness import is_compressed
from ledgerloom.workspace import stored

_BUCKET_KEY = ["file_id", "band"]


def decode_utf16_lines(scanned_df: DataFrame) -> DataFrame:
    """Decode scanned files into lines, each with its ``band``, byte ``offset`` and ``text``.

    ``text`` ends with a line feed. It is null if the line contains an unpaired surrogate, or if the
    file has no byte order mark or is truncated mid-character.
    """
    chunk = col("chunk")
    offset = col("offset")
    little_endian = col("little_endian")
    starts_line = (
        little_endian
        & col("follows_cut")
        & (offset % 2 == 1)
        & startswith(chunk, lit(b"\0"))
    )
    ends_line = (
        ~little_endian
        & ((offset + length(chunk)) % 2 == 0)
        & endswith(chunk, lit(b"\0\n"))
    )
    chunks_df = stored(
        _with_prefix_sum(_extract_byte_chunks(scanned_df), "offset", length(chunk))
    )
    sorted_chunks = sort_array(
        collect_list(struct(offset, F.hex(chunk).alias("digits")))
    )
    lines_df = (
        _with_prefix_sum(chunks_df, "line", (starts_line | ends_line).cast("int"))
        .groupBy(
            *FILE_KEY,
            little_endian,
            coalesce(col("line") + starts_line.cast("int"), offset)
        )
        .agg(
            F.min("band").alias("band"),
            F.min(offset).alias("offset"),
            unhex(array_join(sorted_chunks["digits"], "")).alias("chunk"),
        )
    )
    # Skip the byte order mark, or the second byte of the previous line's line feed.
    start = when(offset == 0, 2).otherwise(offset % 2).cast("int")
    text = decode_utf16(substr(chunk, start + 1), little_endian)
    terminated_text = concat(rtrim(text, lit("\n")), lit("\n"))
    return lines_df.select(*_BUCKET_KEY, "offset", terminated_text.alias("text"))


def _extract_byte_chunks(scanned_df: DataFrame) -> DataFrame:
    """Return each scanned line's raw bytes, with the file's byte order if it can be UTF-16."""
    raw_bytes = coalesce("undecoded", concat("line_text", "ending").cast("binary"))
    chunks_df = stored(
        scanned_df.select(
            *_BUCKET_KEY,
            "line_no",
            "size",
            raw_bytes.alias("chunk"),
            all_not_null("bytes").alias("follows_cut")
        )
    )
    leading_bytes = min_by(substring("chunk", 1, 2), line_sort_key())
    has_complete_code_units = is_compressed("file_id") | (F.max("size") % 2 == 0)
    byte_orders_df = chunks_df.groupBy(*FILE_KEY).agg(
        when(has_complete_code_units, is_little_endian(leading_bytes)).alias(
            "little_endian"
        )
    )
    return join_lookup(chunks_df, byte_orders_df, FILE_KEY)


def _with_prefix_sum(
    chunks_df: DataFrame, output_col: str, weight: Column
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` over the chunks of each file."""
    bucket_offsets_df = compute_bucket_offsets(chunks_df, FILE_KEY, weight).select(
        *_BUCKET_KEY, "before_band"
    )
    return (
        chunks_df.withColumn(
            output_col,
            F.sum(weight).over(cumulative_window(_BUCKET_KEY, ["line_no"])) - weight,
        )
        .join(bucket_offsets_df, _BUCKET_KEY)
        .select(
            *chunks_df.columns, (col("before_band") + col(output_col)).alias(output_col)
        )
    )
