"""Command line: turn a folder of bank exports into ledgers, findings and illustrated reports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.plans.statements import statements_to_reports
from ledgerloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the end-to-end job and print the file count for each status."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "input_dir", help="folder of CSV exports, in any mix of layouts"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; earlier ones go to _earlier/"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD given to rows without a readable date (default: today)",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="infer columns from whole files and quarantine rows without a readable date or amount",
    )
    parser.add_argument(
        "--weigh-delimiters",
        action="store_true",
        help="choose each file's delimiter by all of its rows and not by its header alone",
    )
    parser.add_argument(
        "--strip-framing",
        action="store_true",
        help="set aside lines above the header, repeated headers, sums and closing remarks",
    )
    parser.add_argument(
        "--aligned",
        action="store_true",
        help="also read files without a delimiter whose columns are lined up with spaces",
    )
    parser.add_argument(
        "--documents",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="write a Markdown report with four charts per file",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        runs = statements_to_reports(build_session(), **vars(args))
    except InvalidDirectoryError as error:
        parser.error(str(error))
    for status, file_count in (
        runs.rows.groupBy("status").count().orderBy("status").collect()
    ):
        print(f"{status}: {file_count}")


if __name__ == "__main__":
    main()
