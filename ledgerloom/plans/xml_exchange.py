"""Jobs that export a ledger as XML statements and import those statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, isnull, lit, when, xxhash64

from ledgerloom.errors import ReconciliationError
from ledgerloom.schemas import FIELDS
from ledgerloom.skew import union_all
from ledgerloom.sources.tables import WriteResult, write_dataset
from ledgerloom.sources.xml_statements import (
    STATEMENT_KEY,
    has_invalid_xml_chars,
    find_malformed_files,
    read_statements,
    write_statements,
)

_ROW = ("txn_id", *STATEMENT_KEY, *FIELDS)


def export_statements(ledger: DataFrame, output_dir: str) -> WriteResult:
    """Write XML to ``statements/``, and write and return the rows that cannot be exported.

    Rows that contain invalid XML characters go to ``withheld/``.
    """
    rows = ledger.select(*_ROW)
    write_statements(rows.filter(~has_invalid_xml_chars()), f"{output_dir}/statements")
    withheld = rows.filter(has_invalid_xml_chars()).withColumn(
        "problem", lit("bad_text")
    )
    return write_dataset(withheld, f"{output_dir}/withheld")


def import_statements(
    spark: SparkSession, input_dir: str, output_dir: str
) -> WriteResult:
    """Read XML statements and write their transactions, partitioned as ``rows/outcome=<outcome>/``.

    Each transaction is ``accepted``, or ``quarantined`` with a reason in ``problem``. Malformed
    files are listed in ``malformed/``; statements before the parse error are still imported.
    """
    write_dataset(find_malformed_files(spark, input_dir), f"{output_dir}/malformed")
    outcome = when(isnull("problem"), "accepted").otherwise("quarantined")
    rows = read_statements(spark, input_dir).withColumn("outcome", outcome)
    return write_dataset(rows, f"{output_dir}/rows", folders=["outcome"])


def round_trip_statements(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Export and reimport a ledger, returning all accepted, quarantined and withheld rows.

    Raises ``ReconciliationError`` if their row count or checksum over all values differs from the
    ledger's. A rerun overwrites all outputs.
    """
    withheld = export_statements(ledger, output_dir)
    imported = import_statements(
        ledger.sparkSession, f"{output_dir}/statements", output_dir
    )
    rows = union_all([imported.rows, withheld.rows])
    expected = _compute_count_and_checksum(ledger)
    actual = _compute_count_and_checksum(rows)
    if expected != actual:
        raise ReconciliationError(
            f"{expected[0]} rows were sent, and the {actual[0]} that came back are not the same"
        )
    return rows.select("txn_id", *STATEMENT_KEY, "entry_no", *FIELDS, "problem")


def _compute_count_and_checksum(rows: DataFrame) -> tuple[int, int | None]:
    return tuple(rows.agg(count("*"), bit_xor(xxhash64(*_ROW))).first())
