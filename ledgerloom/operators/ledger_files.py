"""Parse and validate JSON ledger files, each an array of records held in the ``body`` column.

A field is *present* in a file if any record contains its key, even with a null value. Fields are
read as variants to distinguish an absent key, a null, a number and a quoted number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.ledger import infer_type_from_sign
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.numbers import parse_number
from ledgerloom.schemas import FIELDS, JSON_KEYS, REQUIRED_FIELDS, Keys

RECORD_SCHEMA = "struct<{}>".format(
    ", ".join(f"{key}: variant" for key in JSON_KEYS.values())
)
LEDGER_FILE_KEY = ("ledger_file_id",)
VALID = "valid"

# The parser would round a number in scientific notation to a double. To preserve precision, such
# amounts are wrapped as strings in an object with this key.
_EXACT_NUMBER_KEY = "exact_number"
_AMOUNT_WITH_EXPONENT = r'"amount"\s*+:\s*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?+[eE][+-]?\d++)'


def _with_raw_records(files: DataFrame) -> DataFrame:
    """Add the ``raw`` records parsed from each body, or a ``defect`` saying why there are none."""
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = regexp_replace(
        "body", _AMOUNT_WITH_EXPONENT, f'"amount":{{"{_EXACT_NUMBER_KEY}":"$1"}}'
    )
    # The parser stops after one value. To detect trailing text, wrap the body in an array with its
    # hash as a sentinel: any trailing text prevents the sentinel from being the second element.
    sentinel = xxhash64("body")
    wrapped_body = concat(lit("["), body, lit(","), sentinel, lit("]"))
    is_single_value = try_variant_get("json", "$[1]", "bigint").eqNullSafe(sentinel)
    defect = (
        when(isnull("body"), "missing")
        .when(~is_single_value, "malformed")
        .when(isnull("elements"), "not_array")
        .when(size("elements") == 0, "empty")
    )
    return (
        files.withColumn("json", try_parse_json(wrapped_body))
        .withColumn(
            "elements", try_variant_get("json", "$[0]", f"array<{RECORD_SCHEMA}>")
        )
        .withColumn("defect", defect)
        .withColumn("raw", when(isnull("defect"), col("elements")))
    )


def _cast_record(record: Column) -> Column:
    values = {name: record[key].try_cast("string") for name, key in JSON_KEYS.items()}
    exact_amount = try_variant_get(record["amount"], f"$.{_EXACT_NUMBER_KEY}", "string")
    values["txn_date"] = parse_date(values["txn_date"])
    values["amount"] = parse_number(coalesce(exact_amount, values["amount"]))
    return struct(*(value.alias(name) for name, value in values.items()))


def _present_keys() -> Column:
    keys_if_present = (
        when(exists(col("raw")[key], lambda value: value.isNotNull()), key)
        for key in JSON_KEYS.values()
    )
    return when(all_not_null("raw"), array_compact(array(*keys_if_present)))


def _count_cast_failures(field_name: str) -> Column:
    """Count the records whose non-null value for the field became null when cast."""
    raw_values = col("raw")[JSON_KEYS[field_name]].try_cast("array<string>")
    parsed_values = col("transactions")[field_name]
    failure_count = array_size(array_compact(raw_values)) - array_size(
        array_compact(parsed_values)
    )
    return failure_count.cast("bigint")


def parse_ledger_files(files: DataFrame) -> DataFrame:
    """Replace each ``body`` with its validation status, counts and typed ``transactions``.

    ``status`` is the first that applies of ``missing``, ``malformed``, ``not_array``, ``empty``,
    ``incomplete`` (see ``missing_fields``) and ``valid``. The other added columns are null unless
    there are records. An unparseable date or amount becomes null and is counted as bad. If an
    object has duplicate keys, the last value is used; the session config is set to allow this.
    """
    missing_fields = array_except(
        lit([JSON_KEYS[name] for name in REQUIRED_FIELDS]), "fields"
    )
    status = coalesce(
        "defect", when(size(missing_fields) > 0, "incomplete"), lit(VALID)
    )
    has_quoted_amounts = exists(
        "raw.amount", lambda v: schema_of_variant(v) == "STRING"
    )
    return (
        _with_raw_records(files)
        .withColumns(
            {"transactions": transform("raw", _cast_record), "fields": _present_keys()}
        )
        .select(
            *(name for name in files.columns if name != "body"),
            status.alias("status"),
            array_size("raw").cast("bigint").alias("records"),
            missing_fields.alias("missing_fields"),
            array_contains("fields", "type").alias("has_type"),
            _count_cast_failures("txn_date").alias("bad_dates"),
            _count_cast_failures("amount").alias("bad_amounts"),
            has_quoted_amounts.alias("has_quoted_amounts"),
            "transactions",
        )
    )


def _explode_records(
    parsed_files: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Explode the records of files matching ``condition``.

    Filtering inside the generator ensures that the JSON is parsed only once.
    """
    records = posexplode(when(condition, col("transactions"))).alias(
        "record_no", "record"
    )
    return parsed_files.select(*columns, records).select(
        *columns, col("record_no").cast("bigint"), "record.*"
    )


def valid_records(parsed_files: DataFrame, keys: Keys = LEDGER_FILE_KEY) -> DataFrame:
    """Return the typed records of valid files, with a zero-based ``record_no``."""
    return _explode_records(parsed_files, col("status") == VALID, *keys)


def get_rejected_files(
    parsed_files: DataFrame, keys: Keys = LEDGER_FILE_KEY
) -> DataFrame:
    """Return the invalid files with their rejection ``reason`` and any ``missing_fields``."""
    return parsed_files.filter(col("status") != VALID).select(
        *keys, col("status").alias("reason"), "missing_fields"
    )


def chart_rejection_reason() -> Column:
    """Return the reason a parsed file cannot be charted, or null if it can.

    Charts require fewer fields than the analysis does, but reject any bad date or amount.
    """
    return (
        when(isnull("records"), col("status"))
        .when(array_contains("missing_fields", "date"), "no_date")
        .when(array_contains("missing_fields", "amount"), "no_amount")
        .when(col("bad_dates") > 0, "bad_date")
        .when((col("bad_amounts") > 0) | col("has_quoted_amounts"), "bad_amount")
    )


def get_chartable_records(
    parsed_files: DataFrame, keys: Keys = LEDGER_FILE_KEY
) -> DataFrame:
    """Return the records used for charts, as a ledger with a ``has_description`` flag.

    If a file has no type field, types are inferred from the sign of the amount. Otherwise, records
    without a type are dropped.
    """
    flagged_files = parsed_files.withColumn(
        "has_description", ~array_contains("missing_fields", "description")
    )
    txn_type = when(col("has_type"), col("txn_type")).otherwise(infer_type_from_sign())
    return (
        _explode_records(
            flagged_files,
            chart_rejection_reason().isNull(),
            *keys,
            "has_type",
            "has_description",
        )
        .withColumn("txn_type", txn_type)
        .filter(all_not_null("txn_type"))
        .select(*keys, "has_description", col("record_no").alias("txn_id"), *FIELDS)
    )
