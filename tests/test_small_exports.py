"""Folders of many small exports are read in few tasks, and their lines are never broadcast."""

from pyspark.sql.functions import get

from ledgerloom.operators.layouts import data_rows
from ledgerloom.sources.export_folder import read_export_folder
from tests.builders import rows_of


def test_small_exports_are_coalesced_into_fewer_files(spark, settings, tmp_path):
    file_names = sorted(
        f"{n}.csv" for n in range(8 * spark.sparkContext.defaultParallelism)
    )
    for name in file_names:
        (tmp_path / name).write_text("amount\n0\n1\n")
    with settings({"spark.sql.files.openCostInBytes": "128m"}):
        lines_df = read_export_folder(spark, str(tmp_path))
    assert len(lines_df.inputFiles()) <= len(file_names) // 2
    assert rows_of(
        data_rows(lines_df).select("file_id", "row_no", get("cells", 0))
    ) == [(name, row_no, str(row_no)) for name in file_names for row_no in range(2)]
