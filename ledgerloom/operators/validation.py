"""Checking that a table can be analysed as a ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType

from ledgerloom.errors import InvalidLedgerError
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import parse_number
from ledgerloom.schemas import ACCOUNT_KEY, MONEY_TYPE, REQUIRED_FIELDS, Keys

_COLUMN_PARSERS = {
    "txn_date": ("date", parse_date),
    "amount": (MONEY_TYPE, parse_number),
}


def validate_ledger(
    table: DataFrame, keys: Keys = ACCOUNT_KEY, strict: bool = False
) -> DataFrame:
    """The table as a typed ledger, or a ``LedgerError`` if it is empty or lacks a needed column.

    The type is optional. Dates and amounts may be text; one that cannot be read becomes null and
    its row stays, unless ``strict`` makes it fail the job that meets it.
    """
    missing = [
        name
        for name in (*keys, "txn_id", *REQUIRED_FIELDS)
        if name not in table.columns
    ]
    if missing:
        raise InvalidLedgerError(
            f"The ledger lacks required columns: {', '.join(missing)}"
        )
    if table.isEmpty():
        raise InvalidLedgerError("The ledger is empty")
    if "txn_type" not in table.columns:
        table = table.withColumn("txn_type", lit(None).cast("string"))
    return table.withColumns(
        {name: _cast_column(table, name, strict) for name in _COLUMN_PARSERS}
    )


def _cast_column(table: DataFrame, name: str, strict: bool) -> Column:
    data_type, parse = _COLUMN_PARSERS[name]
    given = col(name)
    is_text = isinstance(table.schema[name].dataType, StringType)
    value = parse(given) if is_text else given.try_cast(data_type)
    if not strict:
        return value
    complaint = concat(lit(f"Unreadable {name}: "), given.cast("string"))
    return coalesce(value, when(given.isNotNull(), raise_error(complaint)))
