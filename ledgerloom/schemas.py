"""Column names, data types and table schemas shared across the library."""

from collections.abc import Sequence

MONEY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Grouping key columns that identify a ledger. An empty sequence treats all rows as one ledger.
Keys = Sequence[str]
ACCOUNT_KEY = ("account_id",)
FILE_KEY = ("file_id",)

# The six fields of a standardized transaction. All except txn_type are required for analysis.
FIELDS = ("txn_date", "description", "amount", "merchant", "category", "txn_type")
REQUIRED_FIELDS = FIELDS[:-1]
FIELDS_DDL = (
    f"txn_date date, description string, amount {MONEY_TYPE}, "
    "merchant string, category string, txn_type string"
)

# Maps each field to its key in a JSON ledger.
JSON_KEYS = {
    "txn_date": "date",
    "description": "description",
    "amount": "amount",
    "merchant": "merchant",
    "category": "category",
    "txn_type": "type",
}

# String columns of a pre-split export, in order, and the source headers of the three renamed ones.
EXPORT_COLUMNS = (
    "raw_date",
    "description",
    "amount",
    "debit",
    "credit",
    "ref_no",
    "note",
    "memo",
    "payee",
    "merchant",
    "vendor",
    "store",
    "raw_type",
    "transaction_type",
    "kind",
    "category_type",
    "category",
    "raw_class",
)
HEADER_TO_EXPORT_COLUMN = {"date": "raw_date", "type": "raw_type", "class": "raw_class"}

TABLE_SCHEMAS = {
    "ledger": (
        f"txn_id bigint, account_id bigint, import_id bigint, {FIELDS_DDL}, "
        "loaded_at timestamp_ntz"
    ),
    "ledger_updates": (
        f"update_id bigint, txn_id bigint, account_id bigint, removed boolean, {FIELDS_DDL}, "
        "changed_at timestamp_ntz"
    ),
    "ledger_files": "ledger_file_id bigint, account_id bigint, saved_at timestamp_ntz, body string",
    "statement_files": (
        "file_id bigint, account_id bigint, file_name string, received_at timestamp_ntz"
    ),
    "statement_lines": "file_id bigint, line_no bigint, line_text string",
    "multiline_lines": "file_id bigint, line_no bigint, line_text string",
    "import_requests": (
        "request_id bigint, file_id bigint, start_row bigint, end_row bigint, "
        "date_column string, description_column string, amount_column string, "
        "credit_column string, debit_column string, category_column string, type_column string, "
        "merchant_rule string, "
        "category_rules array<struct<label: string, keywords: array<string>>>, "
        "requested_at timestamp_ntz"
    ),
    "export_rows": (
        "row_id bigint, account_id bigint, "
        + "".join(f"{name} string, " for name in EXPORT_COLUMNS)
        + "received_at timestamp_ntz"
    ),
    "keyword_rules": "rule_id bigint, rule_label string, keywords array<string>",
}
