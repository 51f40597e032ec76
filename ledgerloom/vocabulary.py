"""Keywords used to identify columns, transaction types and categories."""

# Substrings of a lowercased header name that indicate the column's role.
HEADER_KEYWORDS = {
    "date": ("date", "time", "when", "day"),
    "description": (
        "description",
        "memo",
        "note",
        "detail",
        "payee",
        "merchant",
        "vendor",
    ),
    "amount": ("amount", "value", "total", "price", "sum"),
    "debit": ("debit", "withdrawal", "expense", "out", "spent"),
    "credit": ("credit", "deposit", "income", "in", "received"),
    "category": ("category", "type", "class", "group"),
}

# Well-known source headers for a field in addition to its mapped column, in priority order.
DESCRIPTION_HEADERS = ("note", "memo", "description", "payee", "merchant")
MERCHANT_HEADERS = ("merchant", "payee", "vendor", "store")
TYPE_HEADERS = ("type", "transaction_type", "kind", "category_type")
CATEGORY_HEADERS = ("category", "type", "class")

# Values that banks use in a transaction type column.
EXPENSE_WORDS = ("expense", "debit", "withdrawal", "payment", "out")
INCOME_WORDS = ("income", "credit", "deposit", "in")

# Category keywords suggested for an export without a category column. The first match wins.
SUGGESTED_CATEGORIES = {
    "Food": ("restaurant", "cafe", "food", "coffee", "dinner", "lunch"),
    "Transport": ("fuel", "gas", "uber", "taxi", "parking"),
    "Shopping": ("store", "shop", "amazon", "market"),
    "Utilities": ("electric", "water", "internet", "phone"),
    "Entertainment": ("movie", "cinema", "netflix", "spotify"),
}

# Fallback category keywords. The first match wins.
BUILTIN_CATEGORIES = {
    "Food & Dining": ("restaurant", "food", "cafe", "dinner", "lunch"),
    "Transportation": ("fuel", "gas", "parking", "uber", "taxi"),
    "Groceries": ("grocery", "market", "supermarket"),
    "Shopping": ("amazon", "store", "shop"),
    "Utilities": ("electric", "water", "internet", "phone", "utility"),
}

# Cell values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Default values for fields missing from an export.
NO_DESCRIPTION = "No description"
UNKNOWN_MERCHANT = "Unknown"
OTHER_CATEGORY = "Other"

# Header substrings that identify a running balance column.
BALANCE_KEYWORDS = ("balance", "saldo")

# First-cell labels that identify a summary row.
SUMMARY_LABELS = (
    "total",
    "totals",
    "subtotal",
    "grand total",
    "sum",
    "summe",
    "balance",
    "opening balance",
    "closing balance",
    "beginning balance",
    "ending balance",
    "balance brought forward",
    "balance carried forward",
    "saldo",
    "solde",
)
