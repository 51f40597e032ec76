"""Helpers for building small test tables from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLE_SCHEMAS

BASE_DATE = date(2024, 1, 1)
RUN_DATE = date(2025, 3, 1)


def day(number: int | None) -> date | None:
    """Return the date ``number`` days after ``BASE_DATE``, passing None through."""
    return None if number is None else BASE_DATE + timedelta(days=number)


def money(value) -> Decimal | None:
    """Convert a number or numeric string to a Decimal, passing None through."""
    return None if value is None else Decimal(str(value))


def _make_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_table_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all standard tables as Parquet, empty unless provided, and return the directory."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(ddl, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def transactions(rows: Iterable[Mapping]) -> list[dict]:
    """Build ledger rows, filling omitted fields with sequential IDs and default values."""
    defaults = {
        "account_id": 1,
        "import_id": 1,
        "txn_date": BASE_DATE,
        "description": "purchase",
        "merchant": "Shop",
        "category": "Home",
        "txn_type": "expense",
        "loaded_at": datetime(2024, 2, 1),
    }
    return [
        {"txn_id": txn_id, **defaults, **row, "amount": money(row.get("amount", 10))}
        for txn_id, row in enumerate(rows)
    ]


def make_ledger_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a ledger DataFrame, applying the defaults from ``transactions``."""
    return make_table_df(spark, "ledger", transactions(rows))


def make_line_rows(files: Mapping[int, Sequence[str]], step: int = 1) -> list[dict]:
    """Build ``statement_lines`` rows with line numbers ``step`` apart."""
    return [
        {"file_id": file_id, "line_no": i * step, "line_text": text}
        for file_id, lines in files.items()
        for i, text in enumerate(lines)
    ]


def make_lines_df(
    spark: SparkSession, *files: Sequence[str], step: int = 1
) -> DataFrame:
    """Create a ``statement_lines`` DataFrame with file IDs starting at 0."""
    return make_table_df(
        spark, "statement_lines", make_line_rows(dict(enumerate(files)), step)
    )


def evaluate(
    spark: SparkSession, expression: Column, cells: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``cell`` column and map each input to its result."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(cells), pa.string())}))
    return dict(df.select(col("cell"), expression).collect())


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = table.select(*columns) if columns else table
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
