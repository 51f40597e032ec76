"""Tests for locating the data table in an export. Statements and account details are synthetic."""

from random import Random
from ledgerloom.plans.statements import statements_to_reports
from tests.builders import RUN_DATE, day, money, rows_of


def generate_labeled_export_lines(rng):
    """Generate the lines of a random export, each paired with its expected role."""
    delimiter = rng.choice(";,\t|")
    column_count = rng.randint(4, 8)
    is_padded = rng.random() < 0.5
    is_quoted = rng.random() < 0.5

    def make_line(role, *cells):
        cells += ("",) * (column_count - len(cells)) * is_padded
        return (
            delimiter.join(
                f'"{c}"' if is_quoted or delimiter in c else c for c in cells
            ),
            role,
        )

    def make_data_row(payee):
        return make_line(
            None, payee, "March 5, 2024", "-4,50", *["x; y"] * (column_count - 3)
        )

    column_names = [
        "payee",
        "date",
        "amount",
        *(f"note {n}" for n in range(column_count - 3)),
    ]
    preamble_cells = [
        ("Statement",),
        ("Account:", "1234"),
        ("Doe, Jane", "Giro"),
        ("Balance", "9.50"),
    ]
    lines = [
        make_line("preamble", *cells)
        for cells in rng.sample(preamble_cells, rng.randint(0, 4))
    ]
    lines += [
        make_line(None, *column_names),
        make_data_row("Cafe"),
        make_data_row("Shop"),
    ]
    body_lines = [
        make_data_row("Total"),
        make_data_row('5"" nail'),
        make_line(None, "lone cell"),
        make_line("repeated_header", *column_names),
        make_line("summary", "", "Subtotal:", "12.00"),
    ]
    for body_line in rng.choices(body_lines, k=rng.randint(0, 6)):
        lines += [body_line, make_data_row("Inn")]
    footer_lines = [
        make_line("summary", "CLOSING BALANCE", "1.00"),
        make_line("trailer", "7 entries listed"),
    ]
    return lines + rng.sample(
        [*footer_lines, make_line(None, "Kiosk", "2024-03-09")], rng.randint(0, 3)
    )


def test_pipeline_imports_only_table_rows(spark, tmp_path):
    text = (
        'Kontoauszug für Jörg Doe\r\n"Konto:";"1234"\r\n\r\n'
        'date|memo, long|amount\r\n2024-01-02|"Café\r\nam Eck €"|4.50\r\n2024-01-03|Miete|900\r\n'
        "Total||904.50\r\nEnde\r\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(text.encode("cp1252"))
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    statements_to_reports(
        spark, *folders, RUN_DATE, weigh_delimiters=True, strip_framing=True
    )
    ledger_df, framing_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("transactions", "framing")
    )
    assert rows_of(ledger_df, "txn_date", "description", "amount") == [
        (day(1), "Café\r\nam Eck €", money("4.5")),
        (day(2), "Miete", money(900)),
    ]
    assert rows_of(framing_df, "role", "line_text") == [
        ("preamble", '"Konto:";"1234"'),
        ("preamble", "Kontoauszug für Jörg Doe"),
        ("summary", "Total||904.50"),
        ("trailer", "Ende"),
    ]
