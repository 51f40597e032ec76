"""Read and write bank and card statements in Open Financial Exchange (v1 SGML or v2 XML).

    <BANKACCTFROM><BANKID>0<ACCTID>7<ACCTTYPE>CHECKING</BANKACCTFROM>
    <BANKTRANLIST><DTSTART>20240105<DTEND>20240201000000.000
    <STMTTRN><TRNTYPE>DEBIT<DTPOSTED>20240105<TRNAMT>-4.50<FITID>41<NAME>Cafe</STMTTRN>

Version 1 omits closing tags and may be one very long line, so neither an XML reader nor a line
reader can parse it. Instead, the text is split into fragments at every ``<STMTTRN>``, which lets
multiple tasks read one file in parallel. Each transaction (*entry*) then gets its account from the
nearest preceding statement header, which is forward-filled across input splits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    inline,
    isnull,
    last,
    lit,
    make_dt_interval,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rpad,
    struct,
    substring_index,
    translate,
    upper,
    when,
)

from ledgerloom.functions.encodings import decode_utf8_or_cp1252
from ledgerloom.functions.logic import first_match, once, all_not_null
from ledgerloom.functions.markup import extract_tag_value, format_element
from ledgerloom.functions.numbers import parse_number
from ledgerloom.schemas import FIELDS, FILE_KEY
from ledgerloom.skew import join_lookup, preceding_rows_window, union_all
from ledgerloom.sources.listing import list_files
from ledgerloom.sources.named_files import relative_path, write_named_files
from ledgerloom.workspace import stored, materialize_all

# Columns that uniquely identify an account. ``bank`` is null for card statements.
BANK_ACCOUNT_KEY = ("bank", "account")

# OFX transaction types for each ``txn_type``. The first in each tuple is used when writing.
_OFX_TYPES_BY_TXN_TYPE = {
    "expense": (
        "DEBIT",
        "CASH",
        "CHECK",
        "DIRECTDEBIT",
        "FEE",
        "PAYMENT",
        "REPEATPMT",
        "SRVCHG",
    ),
    "income": ("CREDIT", "DEP", "DIRECTDEP", "DIV"),
    "transfer": ("XFER",),
}
_SIGN_DEPENDENT_OFX_TYPES = ("ATM", "INT", "POS")

_OPENING, _CLOSING = "<STMTTRN>", "</STMTTRN>"
_SUCCESS = "<STATUS><CODE>0<SEVERITY>INFO</STATUS>"
_FILE_HEADER = (
    "OFXHEADER:100\nDATA:OFXSGML\nVERSION:103\nSECURITY:NONE\nENCODING:UTF-8\nCHARSET:NONE\n"
    "COMPRESSION:NONE\nOLDFILEUID:NONE\nNEWFILEUID:NONE\n\n"
    f"<OFX><SIGNONMSGSRSV1><SONRS>{_SUCCESS}<DTSERVER>%s<LANGUAGE>ENG</SONRS></SIGNONMSGSRSV1>"
    "<BANKMSGSRSV1>"
)
_FILE_FOOTER = "</BANKMSGSRSV1></OFX>"
_STATEMENT_HEADER = (
    f"<STMTTRNRS><TRNUID>0{_SUCCESS}<STMTRS><CURDEF>USD"
    "<BANKACCTFROM>%s<ACCTTYPE>CHECKING</BANKACCTFROM><BANKTRANLIST><DTSTART>%s<DTEND>%s"
)
_STATEMENT_FOOTER = "</BANKTRANLIST></STMTRS></STMTTRNRS>"

_SPLIT_KEY = ["file_id", "split"]


@dataclass(frozen=True)
class OfxReadResult:
    """The ``entries`` of the valid files, and the rejected files in ``refused`` with a ``reason``.

    Each entry has ``file_id``, ``bank``, ``account``, ``as_of`` (the statement end time in UTC),
    the bank-assigned ``entry_id`` and the six ledger fields. The category is always null. For a
    correction, ``corrects`` is the ID of the original entry and ``removed`` is true if it deletes
    that entry. ``problem`` is ``no_account``, ``no_id``, ``bad_date``, ``bad_amount`` or null.
    """

    entries: DataFrame
    refused: DataFrame


def read_ofx_files(spark: SparkSession, folder: str) -> OfxReadResult:
    """Recursively read all OFX files in a directory, encoded as UTF-8 or Windows-1252.

    Each file is either read completely or rejected as ``not_ofx`` or ``cut_off``. An unparseable
    value becomes null without affecting other values. Storage errors fail the job.
    """
    text = spark.read.text(folder, lineSep=_OPENING, recursiveFileLookup=True).select(
        relative_path(spark, folder).alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        decode_utf8_or_cp1252(col("value")).alias("text"),
    )
    files, fragments = materialize_all(
        list_files(spark, folder),
        _forward_fill_headers_in_splits(_parse_fragments(text)),
    )
    rejected = stored(_find_malformed_files(files, fragments))
    entries = _with_statement_headers(
        join_lookup(fragments, rejected, FILE_KEY, "left_anti")
    )
    problem = (
        when(isnull("heading.account"), "no_account")
        .when(isnull("entry_id"), "no_id")
        .when(col("removed"), None)
        .when(isnull("txn_date"), "bad_date")
        .when(isnull("amount"), "bad_amount")
    )
    columns = *FILE_KEY, "heading.*", "entry_id", "corrects", "removed", *FIELDS
    return OfxReadResult(entries.select(*columns, problem.alias("problem")), rejected)


def write_ofx_files(entries: DataFrame, folder: str) -> int:
    """Write OFX v1 files with one statement per account and ``as_of``, and return the file count.

    A single task writes each ``file_id``. Text values are trimmed but not truncated to the OFX
    length limits. Balances are omitted because the ledger does not track them.
    """
    statement = struct(*BANK_ACCOUNT_KEY, "as_of").alias("statement")

    def build_line(section: int, step: int, text: Column) -> Column:
        sort_keys = lit(section).alias("section"), lit(step).alias("step")
        return struct(*sort_keys, text.alias("text"))

    def build_envelope(
        header_section: int, header: Column, footer_section: int, footer: str
    ) -> Column:
        return inline(
            array(
                build_line(header_section, 0, header),
                build_line(footer_section, 2, lit(footer)),
            )
        )

    posted_date = coalesce("txn_date", col("as_of").cast("date"))
    account = concat_ws(
        "", format_element("BANKID", "bank"), format_element("ACCTID", "account")
    )
    file_header = format_string(_FILE_HEADER, _format_timestamp("as_of"))
    statement_header = format_string(
        _STATEMENT_HEADER,
        account,
        _format_timestamp("first_day"),
        _format_timestamp("as_of"),
    )
    files = entries.groupBy(*FILE_KEY).agg(F.max("as_of").alias("as_of"))
    statements = entries.groupBy(*FILE_KEY, *BANK_ACCOUNT_KEY, "as_of").agg(
        F.min(posted_date).alias("first_day")
    )
    lines = union_all(
        [
            files.select(*FILE_KEY, build_envelope(0, file_header, 2, _FILE_FOOTER)),
            statements.select(
                *FILE_KEY,
                statement,
                build_envelope(1, statement_header, 1, _STATEMENT_FOOTER),
            ),
            entries.select(
                *FILE_KEY,
                statement,
                "entry_id",
                inline(array(build_line(1, 1, _format_entry(posted_date)))),
            ),
        ]
    )
    position = struct("section", "statement", "step", "entry_id").alias("position")
    return write_named_files(
        lines.select(col("file_id").alias("path"), position, "text"), folder
    )


def _format_entry(posted_date: Column) -> Column:
    ofx_type = first_match(
        (col("txn_type") == name, ofx_types[0])
        for name, ofx_types in _OFX_TYPES_BY_TXN_TYPE.items()
    )
    action = when(col("removed"), "DELETE").when(all_not_null("corrects"), "REPLACE")
    return concat_ws(
        "",
        lit(_OPENING),
        format_element("TRNTYPE", ofx_type.otherwise("OTHER")),
        format_element("DTPOSTED", _format_timestamp(posted_date)),
        format_element("TRNAMT", coalesce(col("amount").cast("string"), lit("0"))),
        format_element("FITID", "entry_id"),
        format_element("CORRECTFITID", "corrects"),
        format_element("CORRECTACTION", action),
        format_element("NAME", "merchant"),
        format_element("MEMO", "description"),
        lit(_CLOSING),
    )


def _format_timestamp(timestamp: Column | str) -> Column:
    """Format a date or timezone-naive timestamp as ``YYYYMMDD[HHMMSS[.XXX]]``."""
    timestamp_str = (col(timestamp) if isinstance(timestamp, str) else timestamp).cast(
        "string"
    )
    digits = translate(timestamp_str, "-: ", "")
    return when(digits.contains("."), rpad(digits, 18, "0")).otherwise(digits)


def _day(stamp: Column) -> Column:
    """Parse the date part of an OFX timestamp, ignoring any time or time zone."""
    digits = regexp_extract(stamp, r"\A(?!0000)\d{8}", 0)
    return regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")


def _parse_timestamp(stamp: Column) -> Column:
    """Parse an OFX date with an optional time and zone (such as ``[-5:EST]``) into UTC."""
    time_digits = rpad(regexp_extract(stamp, r"\A\d{8}(\d{0,6})", 1), 6, "0")
    local_timestamp = concat(
        _day(stamp).cast("string"),
        regexp_replace(time_digits, r"(..)(..)(..)", " $1:$2:$3"),
        regexp_extract(stamp, r"\A\d{14}(\.\d{1,6})", 1),
    )
    offset_hours = regexp_extract(stamp, r"\[([+-]?\d\d?(?:\.\d++)?)", 1).try_cast(
        "double"
    )
    utc_offset = make_dt_interval(mins=coalesce(offset_hours * 60, lit(0)).cast("int"))
    return local_timestamp.try_cast("timestamp_ntz") - utc_offset


def _parse_fragments(text: DataFrame) -> DataFrame:
    """Parse each fragment's entry and the last statement header (``heading``) that follows it."""

    def extract_field(tag: str) -> Column:
        return extract_tag_value("entry", tag)

    fragment = col("text")
    ofx_type = col("kind")
    amount = col("amount")
    is_entry = fragment.contains(_CLOSING)
    last_header_text = regexp_extract(fragment, r"(?s)\A.*<(?:BANK|CC)ACCTFROM>(.*)", 1)
    header = struct(
        extract_tag_value("heading", "BANKID").alias("bank"),
        extract_tag_value("heading", "ACCTID").alias("account"),
        once(extract_tag_value("heading", "DTEND"), _parse_timestamp).alias("as_of"),
    )
    type_from_sign = when(amount < 0, "expense").when(amount > 0, "income")
    txn_type = first_match(
        (ofx_type.isin(*ofx_types), name)
        for name, ofx_types in _OFX_TYPES_BY_TXN_TYPE.items()
    )
    return (
        text.withColumns(
            {
                "entry": when(is_entry, substring_index(fragment, _CLOSING, 1)),
                "heading": when(fragment.contains("ACCTFROM>"), last_header_text),
            }
        )
        .select(
            *_SPLIT_KEY,
            "position",
            is_entry.alias("is_entry"),
            regexp_count(fragment, lit(r"<OFX[\s>]")).alias("opened"),
            regexp_count(fragment, lit("</OFX>")).alias("closed"),
            when(all_not_null("heading"), header).alias("heading"),
            extract_field("FITID").alias("entry_id"),
            extract_field("CORRECTFITID").alias("corrects"),
            upper(extract_field("CORRECTACTION")).eqNullSafe("DELETE").alias("removed"),
            _day(extract_field("DTPOSTED")).alias("txn_date"),
            extract_field("MEMO").alias("description"),
            # OFX allows a decimal comma but no thousands separator.
            once(translate(extract_field("TRNAMT"), ",", "."), parse_number).alias(
                "amount"
            ),
            extract_field("NAME").alias("merchant"),
            lit(None).cast("string").alias("category"),
            upper(extract_field("TRNTYPE")).alias("kind"),
        )
        .withColumn(
            "txn_type",
            txn_type.when(ofx_type.isin(*_SIGN_DEPENDENT_OFX_TYPES), type_from_sign),
        )
        .drop("kind")
    )


def _find_malformed_files(files: DataFrame, fragments: DataFrame) -> DataFrame:
    """Find files that are truncated or not OFX.

    In a valid file, every fragment except the first closes an entry and every ``<OFX>`` is closed.
    """
    open_tag_count = coalesce(F.sum("opened"), lit(0))
    is_complete = (count_if(~col("is_entry")) == 1) & (
        open_tag_count == F.sum("closed")
    )
    reason = (
        when(open_tag_count == 0, "not_ofx")
        .when(~is_complete, "cut_off")
        .alias("reason")
    )
    return (
        union_all([files, fragments])
        .groupBy(*FILE_KEY)
        .agg(reason)
        .filter(all_not_null("reason"))
    )


def _forward_fill_headers_in_splits(fragments: DataFrame) -> DataFrame:
    """Add ``carried``, the last statement header before each fragment in its input split.

    Fragments must be in scan order. A single task reads each split sequentially, so no shuffle or
    sort is needed.
    """

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            has_header = np.array(batch["heading"].is_valid())
            headers = pa.concat_batches(
                [
                    *carryover,
                    batch.select([*_SPLIT_KEY, "heading"]).filter(pa.array(has_header)),
                ]
            )
            previous_indices = np.cumsum(has_header) - has_header + len(carryover) - 1
            previous_headers = headers.take(
                pa.array(previous_indices, mask=previous_indices < 0)
            )
            is_same_split = pc.and_(
                *(pc.equal(previous_headers[name], batch[name]) for name in _SPLIT_KEY)
            )
            fill_indices = pc.if_else(is_same_split, pa.array(previous_indices), None)
            yield batch.append_column("carried", headers["heading"].take(fill_indices))
            carryover = [headers.slice(len(headers) - 1)] if len(headers) else []

    return fragments.mapInArrow(
        forward_fill, fragments.withColumn("carried", col("heading")).schema
    )


def _with_statement_headers(fragments: DataFrame) -> DataFrame:
    """Return the entries with ``heading`` replaced by the nearest preceding header in the file.

    Only entries with no preceding header in their own split are joined to earlier splits' headers.
    """
    last_split_header = max_by(
        "heading", when(all_not_null("heading"), col("position"))
    )
    previous_header = last(last_split_header, ignorenulls=True).over(
        preceding_rows_window(FILE_KEY, ["split"])
    )
    entries = (
        fragments.filter("is_entry")
        .drop("heading")
        .withColumnRenamed("carried", "heading")
    )
    unresolved = entries.filter(isnull("heading")).drop("heading")
    inherited_headers = (
        union_all(
            [
                fragments.filter(all_not_null("heading")),
                unresolved.select(*_SPLIT_KEY).distinct(),
            ]
        )
        .groupBy(*_SPLIT_KEY)
        .agg(previous_header.alias("heading"))
    )
    return entries.filter(all_not_null("heading")).unionByName(
        join_lookup(unresolved, stored(inherited_headers), _SPLIT_KEY)
    )
