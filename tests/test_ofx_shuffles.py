"""Tests that reading OFX entries avoids unnecessary shuffles."""

from ledgerloom.sources.ofx import read_ofx_files
from tests.builders import rows_of
from tests.test_ofx import make_ofx_statement, entry


def test_headers_propagate_across_batches_and_splits_without_sort(
    spark, settings, tmp_path, capsys
):
    entry_ids = [f"{i:02}" for i in range(40)]
    for name, accounts in {"a.ofx": "123", "b.ofx": "4"}.items():
        statements = (
            make_ofx_statement(*map(entry, entry_ids), account=account)
            for account in accounts
        )
        (tmp_path / name).write_text("".join(statements))
    (tmp_path / "c.ofx").write_text(f"<OFX>{entry('lost')}</OFX>")
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        entries_df = read_ofx_files(spark, str(tmp_path)).entries
    assert rows_of(entries_df.filter("problem IS NULL"), "account", "entry_id") == [
        (account, entry_id) for account in "1234" for entry_id in entry_ids
    ]
    assert rows_of(entries_df.filter("problem = 'no_account'"), "entry_id") == [
        ("lost",)
    ]
    entries_df.explain()
    assert "Window" not in capsys.readouterr().out
