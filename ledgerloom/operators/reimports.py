"""Distinguish duplicates caused by reimports from legitimate repeat purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerloom.functions.ledger import top_by_weight
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup


def mark_reimported_rows(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Add ``is_reimport`` and ``dropped_copies`` to a ledger that has an ``import_id``.

    Rows are grouped by ``keys``, date, amount and description. A legitimate repeat purchase appears
    more than once within a single import, so the import with the most rows in a group is treated
    as authoritative, with ties going to the earliest. The group's other rows are flagged as
    reimports. Rows with a null date or amount are never flagged.
    """
    dedup_keys = [*keys, "txn_date", "amount", "description"]
    duplicate_groups_df = (
        ledger.filter(all_not_null("txn_date", "amount"))
        .groupBy(*dedup_keys, "import_id")
        .agg(count("*").alias("copies"))
        .groupBy(*dedup_keys)
        .agg(
            top_by_weight("import_id", "copies")["import_id"].alias("believed_import"),
            (F.sum("copies") - F.max("copies")).alias("dropped_copies"),
        )
        .filter(col("dropped_copies") > 0)
    )
    return (
        join_lookup(ledger, duplicate_groups_df, dedup_keys)
        .withColumns(
            {
                "dropped_copies": coalesce("dropped_copies", lit(0)),
                "is_reimport": coalesce(
                    col("import_id") != col("believed_import"), lit(False)
                ),
            }
        )
        .drop("believed_import")
    )
