"""A stored ledger that accepts out-of-order inserts, updates and deletes.

Each row records the update that last changed it, and deleted rows are kept as tombstones. Stale or
duplicate updates are therefore detected regardless of which batch they arrive in.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from ledgerloom.schemas import FIELDS, FIELDS_DDL, MONEY_TYPE
from ledgerloom.skew import top_k_per_key
from ledgerloom.sources.store import Store, Table

LEDGER = Table(
    "ledger",
    f"txn_id bigint, account_id bigint, {FIELDS_DDL}, origin string, "
    "removed boolean, changed_at timestamp_ntz, update_id bigint, "
    f"replaced struct<account_id: bigint, category: string, amount: {MONEY_TYPE}, removed: boolean>",
    key=("txn_id",),
    sorted_by="txn_id",
)
INITIAL_LOAD = "initial-load"
_VERSION_COLUMNS = ("changed_at", "update_id")


def build_initial_versions(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the ``LEDGER`` schema, with null version columns."""
    return ledger.withColumns(
        {
            "origin": lit("kept"),
            "removed": lit(False),
            **dict.fromkeys([*_VERSION_COLUMNS, "replaced"], lit(None)),
        }
    )


def get_newer_versions(updates_df: DataFrame, store: Store) -> DataFrame:
    """Return ``LEDGER`` rows for the updates that are newer than the stored version.

    Keeps the latest update per transaction, breaking ties by highest ``update_id``. The
    ``replaced`` struct holds selected columns of the stored row, if one exists.
    """
    latest_df = top_k_per_key(
        updates_df, LEDGER.key, [desc(name) for name in _VERSION_COLUMNS], k=1
    )
    previous_row = struct(
        "account_id", "category", "amount", "origin", "removed", *_VERSION_COLUMNS
    )
    stored_df = store.lookup(LEDGER, updates_df).select(
        "txn_id", previous_row.alias("replaced")
    )
    stored_version = struct(
        *(col("replaced")[name].alias(name) for name in _VERSION_COLUMNS)
    )
    origin = when(col("replaced.origin") != "inserted", "updated").otherwise("inserted")
    return (
        latest_df.join(stored_df, "txn_id", "left")
        .filter(
            isnull("replaced.update_id") | (struct(*_VERSION_COLUMNS) > stored_version)
        )
        .withColumn("origin", origin)
    )


def load_ledger(ledger: DataFrame, store: Store) -> None:
    """Run the initial load of the ledger, unless it is already committed to the store."""
    if not store.has(INITIAL_LOAD):
        with store.batch(INITIAL_LOAD) as batch:
            batch.write(LEDGER, build_initial_versions(ledger))


def merge_updates(updates_df: DataFrame, store: Store) -> None:
    """Upsert the updates in a single batch, writing only the changed rows."""
    with store.batch("updates") as batch:
        batch.write(LEDGER, get_newer_versions(updates_df, store))


def read_current_ledger(store: Store) -> DataFrame:
    """Return non-deleted transactions, with ``origin`` as ``kept``, ``updated`` or ``inserted``."""
    active_df = store.read(LEDGER).filter(~col("removed"))
    return active_df.select("txn_id", "account_id", *FIELDS, "origin")
