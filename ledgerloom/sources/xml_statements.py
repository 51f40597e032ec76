"""Read and write XML statements with nested transactions.

    <statement account_id="7" import_id="12" page="0">
        <transaction entry_no="0" txn_id="41" date="2024-01-05" amount="-4.5000" merchant="Cafe"/>
    </statement>

Values are stored as attributes, because only attributes preserve all whitespace on a round trip.
Nulls are omitted. Parsers limit attribute size, so very long text is chunked into ``continued``
child elements of the transaction. Very long statements are paginated so that every element fits in
a single task's memory.
"""

from collections.abc import Iterable
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    greatest,
    is_valid_utf8,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.numbers import parse_number
from ledgerloom.schemas import JSON_KEYS
from ledgerloom.skew import numbered
from ledgerloom.sources.filesystem import replacing, to_pyarrow_uri
from ledgerloom.sources.listing import list_files
from ledgerloom.sources.named_files import relative_path

MAX_ENTRIES_PER_PAGE = 20_000
MAX_ATTRIBUTE_CHARS = 100_000

STATEMENT_KEY = ("account_id", "import_id")
TEXT_FIELDS = ("description", "merchant", "category", "txn_type")

# Maps each transaction column to its XML attribute name.
_XML_ATTRIBUTES = {"entry_no": "entry_no", "txn_id": "txn_id", **JSON_KEYS}

# Matches any character outside the XML 1.0 Char production.
_INVALID_XML_CHAR_PATTERN = (
    r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)
_ISO_DATE_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\d\z"


def has_invalid_xml_chars() -> Column:
    """Return whether a ledger row contains a character that is illegal in XML 1.0, even escaped."""
    combined_text = concat_ws(" ", *TEXT_FIELDS)
    return combined_text.rlike(_INVALID_XML_CHAR_PATTERN) | ~is_valid_utf8(
        combined_text
    )


def write_statements(
    ledger_df: DataFrame, folder: str, entries_per_page: int = MAX_ENTRIES_PER_PAGE
) -> None:
    """Write one statement per account and import, ordered by ``txn_id``, overwriting prior output.

    Rows must not contain invalid XML characters (see ``has_invalid_xml_chars``).
    """

    def to_attribute(column: str, chunk_index: Column | int = 0) -> Column:
        start = lit(chunk_index) * MAX_ATTRIBUTE_CHARS + 1
        text = substring(col(column).cast("string"), start, MAX_ATTRIBUTE_CHARS)
        return text.alias(f"_{_XML_ATTRIBUTES.get(column, column)}")

    last_chunk_index = floor(greatest(*map(length, TEXT_FIELDS)) / MAX_ATTRIBUTE_CHARS)
    continuations = transform(
        when(last_chunk_index > 0, sequence(lit(1), last_chunk_index)),
        lambda chunk_index: struct(
            *(to_attribute(name, chunk_index) for name in TEXT_FIELDS)
        ),
    )
    element = struct(
        *map(to_attribute, _XML_ATTRIBUTES), continuations.alias("continued")
    )
    entry = struct("entry_no", element.alias("element"))
    statements_df = (
        numbered(ledger_df, STATEMENT_KEY, "txn_id")
        .withColumnRenamed("number", "entry_no")
        .groupBy(
            *STATEMENT_KEY, floor(col("entry_no") / entries_per_page).alias("page")
        )
        .agg(sort_array(collect_list(entry))["element"].alias("transaction"))
        .select(*map(to_attribute, (*STATEMENT_KEY, "page")), "transaction")
    )
    with replacing(
        ledger_df.sparkSession, folder, ("_SUCCESS", "_temporary", "part-")
    ) as output_path:
        statements_df.write.xml(output_path, rootTag="statements", rowTag="statement")


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read every transaction in a folder as a ledger row with its ``entry_no`` and ``file_id``.

    An unparseable value becomes null without affecting other values. For an invalid date or amount,
    ``problem`` is ``bad_date`` or ``bad_amount``, in that order of precedence, and ``as_written``
    holds the raw value. If the parser fails partway through a file, a single row with the problem
    ``unparsed`` represents the rest of that file.
    """

    def build_attribute_ddl(columns: Iterable[str]) -> str:
        return ", ".join(f"_{_XML_ATTRIBUTES[column]}: string" for column in columns)

    def get_attribute(column: str) -> Column:
        return col(f"entry._{_XML_ATTRIBUTES[column]}")

    def concat_text_chunks(column: str) -> Column:
        return concat(
            get_attribute(column),
            concat_ws("", f"entry.continued._{_XML_ATTRIBUTES[column]}"),
        )

    # Read all values as strings, because one failed cast makes Spark reject the whole statement.
    entry_schema = f"struct<{build_attribute_ddl(_XML_ATTRIBUTES)}, continued: array<struct<{build_attribute_ddl(TEXT_FIELDS)}>>>"
    statements_df = spark.read.load(
        folder,
        "xml",
        f"_account_id string, _import_id string, transaction array<{entry_schema}>, unparsed string",
        rowTag="statement",
        ignoreSurroundingSpaces=False,
        columnNameOfCorruptRecord="unparsed",
        recursiveFileLookup=True,
    )
    is_unparsed = all_not_null("unparsed")
    raw_date = get_attribute("txn_date")
    is_date_null = isnull("txn_date")
    is_amount_null = isnull("amount")
    problem = when(is_unparsed, "unparsed").when(is_date_null, "bad_date")
    return (
        statements_df.withColumn("file_id", relative_path(spark, folder))
        .withColumn("entry", explode_outer(when(~is_unparsed, col("transaction"))))
        .filter(is_unparsed | all_not_null("entry"))
        .withColumns(
            {
                **{name: col(f"_{name}").try_cast("bigint") for name in STATEMENT_KEY},
                **{
                    name: get_attribute(name).try_cast("bigint")
                    for name in ("entry_no", "txn_id")
                },
                **{name: concat_text_chunks(name) for name in TEXT_FIELDS},
                "txn_date": when(raw_date.rlike(_ISO_DATE_PATTERN), raw_date).try_cast(
                    "date"
                ),
                "amount": parse_number(get_attribute("amount")),
            }
        )
        .select(
            *STATEMENT_KEY,
            *_XML_ATTRIBUTES,
            problem.when(is_amount_null, "bad_amount").alias("problem"),
            when(is_date_null, raw_date)
            .when(is_amount_null, get_attribute("amount"))
            .alias("as_written"),
            "file_id",
        )
    )


def find_malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed file's ``file_id``, with the parse error and its position in ``fault``.

    Spark's reader does not detect a file truncated between two statements, so every file is also
    streamed through a parser that only checks well-formedness.
    """
    uri = to_pyarrow_uri(spark, folder)

    def get_parse_error(file_system: fs.FileSystem, path: str) -> str | None:
        with file_system.open_input_stream(path, buffer_size=1 << 16) as stream:
            try:
                expat.ParserCreate().ParseFile(stream)
            except expat.ExpatError as error:
                return str(error)
        return None

    @arrow_udf("string")
    def parse_error_udf(file_ids: pa.Array) -> pa.Array:
        file_system, root = fs.FileSystem.from_uri(uri)
        errors = [
            get_parse_error(file_system, f"{root}/{file_id}")
            for file_id in file_ids.to_pylist()
        ]
        return pa.array(errors, pa.string())

    # File names are tiny relative to the parsing work, so set the partition count explicitly.
    files_df = list_files(spark, folder).repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    return files_df.withColumn(
        "fault", parse_error_udf.asNondeterministic()("file_id")
    ).filter(all_not_null("fault"))
