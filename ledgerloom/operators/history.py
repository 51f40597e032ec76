"""Transaction history (SCD Type 2), point-in-time snapshots and restatements of closed months.

A *version* is the state of a transaction from ``valid_from`` (inclusive) to ``valid_to``
(exclusive). ``valid_to`` is null for the current version.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    isnull,
    struct,
    unix_date,
    when,
)

from ledgerloom.functions.dates import (
    month_close_date,
    timestamp_ntz_literal,
    month_start,
)
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import any_of, all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, FIELDS, Keys
from ledgerloom.skew import join_lookup, id_bucket, union_all, with_previous_value


def build_transaction_history(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each transaction, with the ``update_id`` that created it, if any.

    A ledger row is valid from its load time until its first update. Updates are deduplicated by
    ``update_id``, and each is valid until the next in ``changed_at``, ``update_id`` order. A delete
    only closes a version, and zero-duration versions are dropped. The current versions therefore
    equal the ledger with all updates merged into it.

    Only the updates are sorted. A transaction's updates are sorted in stages, by day and then by
    timestamp, rather than all at once.
    """
    changed_at = col("changed_at")
    newest_first = [
        -unix_date(changed_at.cast("date")),
        struct(
            timestamp_ntz_literal(datetime(1970, 1, 1)) - changed_at,
            -id_bucket("update_id"),
        ),
        bitwise_not("update_id"),
    ]
    updated_versions = (
        with_previous_value(
            updates.dropDuplicates(["update_id"]), ["txn_id"], newest_first, changed_at
        )
        .filter(~col("removed"))
        .withColumnsRenamed({"changed_at": "valid_from", "previous": "valid_to"})
    )
    first_changes = updates.groupBy("txn_id").agg(F.min(changed_at).alias("valid_to"))
    initial_versions = join_lookup(ledger, first_changes, ["txn_id"]).withColumnRenamed(
        "loaded_at", "valid_from"
    )
    return (
        union_all([initial_versions, updated_versions])
        .filter(_is_valid_after(col("valid_from")))
        .select("txn_id", "valid_from", "valid_to", "update_id", *ACCOUNT_KEY, *FIELDS)
    )


def ledger_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the ledger at ``as_of``, for running any analysis at a point in time."""
    is_valid = (col("valid_from") <= timestamp_ntz_literal(as_of)) & _is_valid_after(
        timestamp_ntz_literal(as_of)
    )
    return history.filter(is_valid).select("txn_id", *ACCOUNT_KEY, *FIELDS)


def month_restatements(
    history: DataFrame, grace_days: int, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Reconcile the closed and current totals of each month that changed after it closed.

    A month closes ``grace_days`` after it ends, using the versions valid just before the close.
    Later changes count as ``added``, ``dropped`` or ``corrected`` (amount changed). A transaction
    moved to another month or ledger is dropped from the old one and added to the new one.
    ``closed_total`` plus the three changes equals ``current_total``. Amounts are signed, and nulls
    count as 0.
    """
    closed_at = month_close_date("txn_date", grace_days).cast("timestamp_ntz")
    is_current = isnull("valid_to")
    is_valid_at_close = (col("valid_from") < closed_at) & (
        is_current | (col("valid_to") >= closed_at)
    )
    # Unchanged versions get a null id so that they are partially aggregated before the shuffle.
    changed_id = when(is_valid_at_close != is_current, col("txn_id")).alias(
        "changed_id"
    )
    transactions = (
        history.filter(all_not_null("txn_date") & (is_valid_at_close | is_current))
        .groupBy(*keys, month_start("txn_date").alias("month_start"), changed_id)
        .agg(
            when(
                bool_or(is_valid_at_close),
                total(when(is_valid_at_close, col("amount"))),
            ).alias("before"),
            when(bool_or(is_current), total(when(is_current, col("amount")))).alias(
                "after"
            ),
        )
    )
    before, after = col("before"), col("after")
    changes = {
        "added": when(before.isNull(), after),
        "dropped": when(after.isNull(), -before),
        "corrected": when(after != before, after - before),
    }
    return (
        transactions.groupBy(*keys, "month_start")
        .agg(
            *(count(change).alias(name) for name, change in changes.items()),
            total(before).alias("closed_total"),
            *(
                total(change).alias(f"{name}_change")
                for name, change in changes.items()
            ),
            total(after).alias("current_total"),
        )
        .filter(any_of(col(name) > 0 for name in changes))
    )


def _is_valid_after(timestamp: Column) -> Column:
    return isnull("valid_to") | (col("valid_to") > timestamp)
