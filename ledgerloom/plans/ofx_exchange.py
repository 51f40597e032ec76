"""Jobs that merge a directory of OFX downloads into one ledger and export a ledger as OFX."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    length,
    lit,
    lower,
    pmod,
    struct,
    when,
    year,
)

from ledgerloom.errors import ReconciliationError
from ledgerloom.functions.ledger import is_type
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import FIELDS
from ledgerloom.skew import join_lookup, id_bucket, union_all
from ledgerloom.sources.export_folder import SUBFOLDERS
from ledgerloom.sources.ofx import BANK_ACCOUNT_KEY, read_ofx_files, write_ofx_files
from ledgerloom.sources.tables import WriteResult, write_dataset
from ledgerloom.workspace import unique_subfolder, stored


def resolve_current_transactions(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries and apply corrections, returning one row per current transaction.

    A correction supersedes the entry it corrects, even if that entry is downloaded again later, and
    may itself be corrected. Duplicates and conflicting corrections are resolved by latest
    statement, then highest id, then greatest field values. ``subject`` is the id that the selected
    entry corrects, or else its own id, and ``entries`` counts all entries for that subject. Entries
    are partially aggregated map-side.

    Only a correction can be selected for its subject and still be superseded, so corrections are
    resolved first. All other entries are then shuffled only once.
    """
    entry_id = col("entry_id")
    winner = col("winner")
    subject_keys = [*BANK_ACCOUNT_KEY, "subject"]

    def deduplicate_by_subject(df: DataFrame) -> DataFrame:
        return df.groupBy(*subject_keys).agg(
            F.max(winner).alias("winner"), F.sum("entries").alias("entries")
        )

    precedence = (
        all_not_null("corrects").alias("corrected"),
        "as_of",
        length(entry_id).alias("digits"),
    )
    candidates_df = entries_df.select(
        *BANK_ACCOUNT_KEY,
        coalesce("corrects", entry_id).alias("subject"),
        struct(*precedence, entry_id, "removed", *FIELDS).alias("winner"),
        lit(1).alias("entries"),
    )
    superseded_df = entries_df.filter(col("corrects") != entry_id).select(
        *BANK_ACCOUNT_KEY,
        col("corrects").alias("entry_id"),
        lit(True).alias("replaced"),
    )
    latest_df = deduplicate_by_subject(
        candidates_df.filter(winner["corrected"])
    ).withColumn("entry_id", winner["entry_id"])
    corrections_df = (
        join_lookup(
            latest_df, superseded_df.distinct(), [*BANK_ACCOUNT_KEY, "entry_id"]
        )
        .withColumn(
            "winner",
            winner.withField("removed", winner["removed"] | all_not_null("replaced")),
        )
        .select(*candidates_df.columns)
    )
    return (
        deduplicate_by_subject(
            candidates_df.filter(~winner["corrected"]).unionByName(corrections_df)
        )
        .select(*subject_keys, "winner.*", "entries")
        .filter(~col("removed"))
        .select(*subject_keys, "entry_id", *FIELDS, "corrected", "entries")
    )


def import_downloads(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[WriteResult, WriteResult]:
    """Import OFX downloads, then write and return all ``entries/`` and the resulting ``ledger/``.

    Invalid entries go to ``entries/outcome=quarantined/`` and are excluded from the ledger.
    ``refused/`` lists the rejected files. A rerun overwrites all three outputs.
    """
    downloads = read_ofx_files(spark, input_dir)
    write_dataset(downloads.refused, f"{output_dir}/refused")
    outcome = when(isnull("problem"), "accepted").otherwise("quarantined")
    classified_df = downloads.entries.withColumn("outcome", outcome)
    entries_result = write_dataset(
        classified_df, f"{output_dir}/entries", folders=["outcome"]
    )
    ledger = resolve_current_transactions(
        entries_result.rows.filter(col("outcome") == "accepted")
    )
    return entries_result, write_dataset(ledger, f"{output_dir}/ledger")


def to_ofx_entries(ledger: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Convert ledger rows to OFX entries and updates to corrections, with one file per id bucket.

    Following the OFX convention, expenses are negative and income is positive. Other rows keep
    their sign.
    """

    def build_file_id(prefix: str, id_col: str) -> Column:
        bucket = id_bucket(id_col)
        return format_string(f"%d/{prefix}-%d.ofx", pmod(bucket, SUBFOLDERS), bucket)

    txn_id = col("txn_id").cast("string")
    abs_amount = F.abs("amount")
    transactions_df = ledger.withColumns(
        {
            "file_id": build_file_id("transactions", "txn_id"),
            "as_of": col("loaded_at"),
            "entry_id": txn_id,
            "removed": lit(False),
        }
    )
    corrections_df = stored(updates_df.dropDuplicates(["update_id"])).withColumns(
        {
            "file_id": build_file_id("corrections", "update_id"),
            "as_of": col("changed_at"),
            "entry_id": concat(lit("C"), "update_id"),
            "corrects": txn_id,
        }
    )
    signed_amount = when(is_type("expense"), -abs_amount).when(
        is_type("income"), abs_amount
    )
    return (
        union_all([transactions_df, corrections_df])
        .withColumns(
            {
                "bank": lit("0"),
                "account": col("account_id").cast("string"),
                "amount": signed_amount.otherwise(col("amount")),
                "txn_type": lower("txn_type"),
            }
        )
        .select(
            "file_id",
            *BANK_ACCOUNT_KEY,
            "as_of",
            "entry_id",
            "corrects",
            "removed",
            *FIELDS,
        )
    )


def round_trip_ofx(
    ledger: DataFrame, updates_df: DataFrame, output_dir: str
) -> DataFrame:
    """Export a ledger and its updates to OFX, reimport them, and return the current transactions.

    OFX has no category field and requires an amount and a date with a four-digit year; versions
    without them go to ``withheld/``. Each run writes its files to a unique directory. Raises
    ``ReconciliationError`` unless every exported entry is accepted on import.
    """
    entries_df = to_ofx_entries(ledger, updates_df)
    has_valid_year = year("txn_date").between(1, 9999)
    is_exportable = col("removed") | (
        all_not_null("txn_date", "amount") & has_valid_year
    )
    write_dataset(entries_df.filter(~is_exportable), f"{output_dir}/withheld")
    exported_df = entries_df.filter(is_exportable)
    export_dir = unique_subfolder(output_dir, "downloads")
    write_ofx_files(exported_df, export_dir)

    entries_result, ledger_result = import_downloads(
        ledger.sparkSession, export_dir, output_dir
    )
    expected_count = exported_df.count()
    accepted_count = entries_result.rows.filter(col("outcome") == "accepted").count()
    if expected_count != accepted_count:
        raise ReconciliationError(
            f"{expected_count} entries were sent, but {accepted_count} were accepted"
        )
    return ledger_result.rows.select(
        col("account").cast("bigint").alias("account_id"),
        col("subject").cast("bigint").alias("txn_id"),
        *(name for name in FIELDS if name != "category"),
        "corrected",
        "entries",
    )
