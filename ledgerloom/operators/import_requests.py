"""Process requests to import a range of a file's rows with a user-defined mapping.

A range runs from ``start_row`` (null: 0) through ``end_row`` (null or -1: the last row) and is
clipped to the file. Rows with the same ``request_id`` are retries and are deduplicated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    stack,
    when,
)

from ledgerloom.functions import fields
from ledgerloom.operators.layouts import data_rows, headers
from ledgerloom.operators.standardize import (
    ColumnMapping,
    resolved_mapping,
    with_lenient_fields,
)
from ledgerloom.schemas import FIELDS, FILE_KEY
from ledgerloom.skew import join_lookup, compute_bucket_offsets, id_bucket

END_OF_FILE = -1
ACCEPTED = "accepted"

# The range join uses blocks of 2^8 rows, exploded from coarse blocks of 2^24 to keep arrays short.
_BLOCK_BITS, _COARSE_BLOCK_BITS = 8, 24


def filter_row_range(
    df: DataFrame, start_row: int = 0, end_row: int = END_OF_FILE
) -> DataFrame:
    """Keep each file's rows whose ``row_no`` is within the inclusive bounds."""
    if start_row < 0 or end_row < END_OF_FILE:
        raise ValueError(f"Row bounds must not be negative: {start_row} to {end_row}")
    df = df.filter(col("row_no") >= start_row)
    return df if end_row == END_OF_FILE else df.filter(col("row_no") <= end_row)


def validate_requests(requests: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Deduplicate requests and add their ``status``, clipped range and row count (``rows``).

    ``file_headers`` is the output of ``headers``. The status is ``accepted`` or a rejection reason:
    ``unknown_file``, ``negative_bound`` or ``reversed_range``.
    """
    start = coalesce("start_row", lit(0))
    end = nullif("end_row", lit(END_OF_FILE))
    clipped_end = least(end, col("data_rows") - 1)
    status = (
        when(isnull("data_rows"), "unknown_file")
        .when((start < 0) | (end < 0), "negative_bound")
        .when(end < start, "reversed_range")
        .otherwise(ACCEPTED)
    )
    return join_lookup(requests.distinct(), file_headers, FILE_KEY).withColumns(
        {
            "status": status,
            "first_row": start,
            "last_row": clipped_end,
            "rows": when(
                (status == ACCEPTED) & (start <= clipped_end), clipped_end - start + 1
            ).otherwise(0),
        }
    )


def _with_row_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``row_block`` that it overlaps."""

    def get_block_bounds(bits: int) -> tuple[Column, Column]:
        return shiftright("first_row", bits), shiftright("last_row", bits)

    fan_out = 1 << (_COARSE_BLOCK_BITS - _BLOCK_BITS)
    first_block, last_block = get_block_bounds(_BLOCK_BITS)
    coarse_start = col("coarse_block") * fan_out
    row_blocks = sequence(
        greatest(first_block, coarse_start),
        least(last_block, coarse_start + fan_out - 1),
    )
    return ranges.withColumn(
        "coarse_block", explode(sequence(*get_block_bounds(_COARSE_BLOCK_BITS)))
    ).withColumn("row_block", explode(row_blocks))


def get_requested_rows(
    validated_requests: DataFrame, lines: DataFrame, run_date: date
) -> DataFrame:
    """Return the standardized rows for each validated request.

    Overlapping requests each get their own copy of a row. The join key includes the row block, so
    importing a large file in many small ranges does not compare every row with every range.
    """
    defaults = ColumnMapping()
    ranges = (
        validated_requests.filter(col("rows") > 0)
        .fillna(
            {
                name: getattr(defaults, name)
                for name in (
                    "date_column",
                    "description_column",
                    "amount_column",
                    "type_column",
                )
            }
        )
        .select(
            "request_id",
            "file_id",
            "first_row",
            "last_row",
            fields.normalize_category_rules(col("category_rules")).alias(
                "category_rules"
            ),
            *resolved_mapping(),
        )
    )
    requested_rows = (
        data_rows(lines)
        .withColumn("row_block", shiftright("row_no", _BLOCK_BITS))
        .join(_with_row_blocks(ranges).hint("merge"), ["file_id", "row_block"])
        .filter(col("row_no").between(col("first_row"), col("last_row")))
    )
    standardized = with_lenient_fields(
        requested_rows,
        run_date,
        lambda lowercased: fields.rule_category(lowercased, col("category_rules")),
    )
    return standardized.select("request_id", "row_no", "file_id", *FIELDS)


def row_range_coverage(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each file into maximal row ranges covered by the same number of ``requests``.

    A count of 0 means not yet imported, and a count above 1 means imported more than once. The
    sweep-line algorithm processes only range endpoints, never the rows between them.
    """
    file_sizes = headers(lines).select("file_id", "data_rows")
    bounds = requests.select("request_id", "file_id", "start_row", "end_row")

    def to_sweep_events(
        df: DataFrame, start: Column, stop: Column, weight: int
    ) -> DataFrame:
        endpoints = stack(lit(2), start, lit(weight), stop, lit(-weight))
        return df.select("file_id", "data_rows", endpoints.alias("first_row", "step"))

    position = col("first_row")
    row_count = col("data_rows")
    ranges = validate_requests(bounds, file_sizes).filter(col("rows") > 0)
    boundaries = (
        to_sweep_events(ranges, position, col("last_row") + 1, 1)
        .unionByName(to_sweep_events(file_sizes, lit(0).cast("bigint"), row_count, 0))
        .groupBy("file_id", "data_rows", "first_row")
        .agg(F.sum("step").alias("step"))
        .filter((col("step") != 0) | (position == 0) | (position == row_count))
        .withColumn("band", id_bucket(position))
    )
    file_window = Window.partitionBy("file_id").orderBy("band")
    bucket_window = Window.partitionBy("file_id", "band").orderBy(position)
    bucket_offsets = compute_bucket_offsets(
        boundaries, FILE_KEY, col("step"), F.min(position).alias("band_start")
    )
    bucket_offsets = bucket_offsets.withColumn(
        "next_band_start", lead("band_start").over(file_window)
    )
    return (
        boundaries.join(bucket_offsets.hint("merge"), ["file_id", "band"])
        .select(
            "file_id",
            position,
            (coalesce(lead(position).over(bucket_window), "next_band_start") - 1).alias(
                "last_row"
            ),
            (col("before_band") + F.sum("step").over(bucket_window)).alias("requests"),
        )
        .filter(col("last_row").isNotNull())
    )
