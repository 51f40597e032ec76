"""Small edge-case tables consisting mostly of nulls, ties, boundary values and malformed text.

All data is synthetic, and the corrupt cells and files are intentional.
Values are sampled from small pools with a fixed seed so that duplicates are frequent.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from ledgerloom.schemas import EXPORT_COLUMNS, FIELDS
from tests.builders import day, make_line_rows, transactions

TEXTS = [
    "",
    "  ",
    "\u00a0",
    "Corner Cafe - Main St",
    "NETFLIX monthly plan",
    "  Las Vegas hotel\t",
    "Q&Z 24-7 MARKET",
    "(ref) Shop",
    "Shop [12]",
    "-dash first",
    "A small shop",
    "ÉCOLE d'été",
    "ЯБЛОКО рынок",
    "水道\u3000料金",
    "𝐀𝐁 😀 TAXI",
    'say "hi", twice; or|not',
    "back\\slash 50% a_b",
    "City supermarket",
    "phone utility",
    "x" * 3000 + " coffee",
]
AMOUNT_CELLS = [
    "12.50",
    "-7",
    "+3.",
    ".5",
    " 8\u00a0",
    "1250e-2",
    "1E3",
    "0.00005",
    "-0.00005",
    "0.000049",
    "0",
    "99999999999999.9999",
    "-99999999999999",
    "100000000000000",
    "$1,234.56",
    "(5.00)",
    "12,50",
    "-$12,50",
    "($1,234)",
    "1,23,456",
    "12d",
    "NaN",
    "-",
    ".",
    "1.2.3",
    "--5",
    "١٢",
    " ",
    "$-5",
    "(5",
]
DATE_CELLS = [
    "2024-01-05",
    "2024/2/9",
    "20240229",
    "20230229",
    "03/04/2024",
    "13/04/2024",
    "04/13/2024",
    "5.5.2024",
    "31-12-2023",
    "13/13/2024",
    " 1/2/2024\t",
    "Jan 5, 2024",
    "5 MARCH 2024",
    "Sept 5, 2024",
    "2024-01-31T23:30:00-05:00",
    "2/3/2024 9:15 pm",
    "2023-02-29",
    "5/18/23",
    "1234",
    "pending",
    " ",
    "0000-01-01",
    "1999-12-31",
]
TYPE_CELLS = [
    "expense",
    " DEBIT ",
    "Deposit",
    "in",
    "out\u3000",
    "transfer",
    " ",
    "payment due",
]
MERCHANTS = [
    None,
    "",
    "Unknown",
    "No",
    "Shop",
    "shop ",
    "SHOP 12",
    "Greengrocer",
    "Greengrcer",
    "Greengrce",
    "Żabka",
    "😀",
    "～",
    "123",
]
CATEGORIES = [
    None,
    "",
    " ",
    "Other",
    "other ",
    "Food",
    "food",
    " Food",
    "Home",
    "Éco",
    "😀",
    "～",
]
TYPES = [
    None,
    "expense",
    "expense",
    "EXPENSE",
    "expense ",
    "Income",
    "income",
    "transfer",
    "",
]
AMOUNTS = [None, 0, 5, 5, 10, 10, -10, "10.0001", "9.99", -250, 1000, "0.0001"]
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 9, 30, 12),
    datetime(2024, 10, 1),
    datetime(2025, 2, 1),
]
CELLS_BY_HEADER = {
    **dict.fromkeys(["date", "Booking Day", "posted", "Value Date"], DATE_CELLS),
    **dict.fromkeys(
        [
            "amount",
            "Debit",
            "Credit",
            "money in",
            "money out",
            "Running Balance",
            "Routing",
            "eur",
        ],
        AMOUNT_CELLS[:11] * 6 + AMOUNT_CELLS,
    ),
    **dict.fromkeys(
        ["type", "Type", "kind", "transaction_type", "category_type"], TYPE_CELLS
    ),
    **dict.fromkeys(
        [
            "description",
            "memo",
            "note",
            "Payee",
            "payee",
            "merchant",
            "store",
            "text",
            "",
            "a;b",
            "category",
            "class",
            "Group",
        ],
        TEXTS,
    ),
}


def _make_series(
    account_id: int, merchant: str, day_offsets: list, amounts: list, **fields
) -> list[dict]:
    return [
        {
            "account_id": account_id,
            "merchant": merchant,
            "txn_date": day(offset),
            "amount": amount,
            **fields,
        }
        for offset, amount in zip(day_offsets, amounts, strict=True)
    ]


def _boundary_rows() -> list[dict]:
    max_amount = "99999999999999.9999"
    return [
        *_make_series(10, "just steady", [0, 7, 14], [89, 100, 111]),
        *_make_series(
            10, "exactly a tenth", [0, 7, 14, 21], ["0.9", "1.1", "0.9", "1.1"]
        ),
        *_make_series(10, "deviation of seven", [0, 7, 28], [5, 5, 5]),
        *_make_series(10, "doubled monthly", [0, 0, 30, 30, 60, 60], ["9.99"] * 6),
        *_make_series(10, "same day", [3, 3, 3], ["9.99"] * 3),
        *_make_series(10, "partly undated", [None, 5, 38], ["9.99"] * 3),
        *_make_series(10, "one date", [None, None, 5], [4, 4, 4]),
        *_make_series(10, "null amount", [0, 7, 14, 21], [4, 4, None, 4]),
        *_make_series(10, "negative", [0, 30, 60, 90, 120], [-8, -8, -8, -9, -9]),
        *_make_series(10, "rise within a day", [0, 1, 2, 2, 3], [8, 8, 8, 9, 9]),
        *_make_series(10, "busy day", [0, 1, 2, 2, 2, 3], [8, 8, 8, "8.5", 9, 9]),
        *_make_series(11, "no dates", [None] * 3, [1, 2, 3]),
        *_make_series(12, "no amounts", [0, 40, 80], [None] * 3),
        *_make_series(13, "no types", [0, 1, 40, 41], [0, -5, None, 7], txn_type=None),
        *_make_series(14, "five percent", [0, 40], ["0.2", "0.21"]),
        *_make_series(15, "equal days", list(range(30)), ["0.1"] * 30),
        *_make_series(16, "largest", [0, 31, 62, 93], [max_amount] * 4),
        *_make_series(17, "from nothing", [0, 40], [0, 50]),
        *_make_series(18, "no spread", [0] * 5, [5, 5, 5, 5, 6]),
        *_make_series(19, "two deviations", list(range(9)), [12, 8] + [10] * 7),
        *_make_series(-20, "far apart", [-20000, 0, 20000], [1, 1, 1]),
        *_make_series(21, "one type", [0, None], [5, None], txn_type=None)[:1],
        *_make_series(
            21, "one type", [None], [None], txn_type="transfer", category=None
        ),
    ]


def _random_fields(rng: Random) -> dict:
    return {
        "txn_date": rng.choice([None, *map(day, range(0, 250, 5))]),
        "description": rng.choice([None, *TEXTS]),
        "amount": rng.choice(AMOUNTS),
        "merchant": rng.choice(MERCHANTS),
        "category": rng.choice(CATEGORIES),
        "txn_type": rng.choice(TYPES),
    }


def _generate_ledger(rng: Random) -> list[dict]:
    rows = [
        {"account_id": rng.choice([1, 1, 1, 2, 3, 4]), **_random_fields(rng)}
        for _ in range(500)
    ]
    rows += rng.choices(rows[:40], k=80) + [rows[0]] * 30 + _boundary_rows()
    rows += [
        {"account_id": n % 4, "description": "Sunday Brunch", "category": "Food"}
        for n in range(9)
    ]
    rows += [
        {"description": "brunch", "category": category}
        for category in ("Home", "Other")
    ]
    rng.shuffle(rows)
    txn_ids = rng.sample(range(-20_000, 60_000), len(rows))
    return transactions(
        {
            **row,
            "txn_id": txn_id,
            "import_id": rng.randrange(3),
            "loaded_at": rng.choice(TIMESTAMPS),
        }
        for row, txn_id in zip(rows, txn_ids)
    )


def _generate_updates(rng: Random, ledger: list[dict]) -> list[dict]:
    target_ids = [row["txn_id"] for row in ledger[:25]] + list(range(90_000, 90_010))
    updates = []
    for update_id, row in enumerate(
        transactions(_random_fields(rng) for _ in range(90))
    ):
        is_delete = rng.random() < 0.3
        updates.append(
            {
                "update_id": update_id,
                "txn_id": rng.choice(target_ids),
                "account_id": rng.choice([1, 2, 99]),
                "removed": is_delete,
                "changed_at": rng.choice(TIMESTAMPS[:3]),
                **{name: None if is_delete else row[name] for name in FIELDS},
            }
        )
    return updates + updates[::7]


def _generate_export_lines(rng: Random) -> list[str]:
    delimiter = rng.choice(";,\t|")
    columns = rng.choices(list(CELLS_BY_HEADER), k=rng.randint(1, 7))
    columns += rng.choice([[], [], ["Debit", "Credit"], ["date", "amount"]])
    missing_rates = {name: rng.choice([0, 0, 0, 0.3, 1]) for name in columns}

    def format_line(cells: list[str]) -> str:
        def quote_cell(cell: str) -> str:
            needs_quotes = set(cell) & set(';,\t|"') or rng.random() < 0.1
            return '"{}"'.format(cell.replace('"', '""')) if needs_quotes else cell

        return delimiter.join(map(quote_cell, cells))

    def random_cell(name: str) -> str:
        is_missing = rng.random() < missing_rates[name]
        return rng.choice(
            ["", "NA", "null", "#N/A"] if is_missing else CELLS_BY_HEADER[name]
        )

    header = rng.choice(["", "", "\ufeff"]) + format_line(columns)
    lines = [*rng.choice([[], [], ["", "  "]]), header]
    for _ in range(rng.choice([0, 1, 3, 10, 14, 30])):
        cells = [random_cell(name) for name in columns]
        lines.append(
            rng.choice(
                [format_line(cells)] * 12
                + [format_line(cells[:1]), format_line(cells * 2), " ", header]
            )
        )
    return lines


def _generate_statement_texts(rng: Random) -> dict[int, list[str]]:
    numeric_lines = [f"{n},{n % 2}" for n in range(120)]
    fixed_cases = [
        ["", "   "],
        ["\ufeff", "only cell"],
        ["\ufeff\ufeffdate,amount", "2024-01-01,5"],
        ["a;b,c", "1;2,3", "\t"],
        ["x,y", *numeric_lines[:99], "text in time,1"],
        ["x,y", *numeric_lines[:100], "text too late,1"],
        ["debit,credit", "-99999999999999,99999999999999", "1,2"],
    ]
    return dict(
        enumerate(fixed_cases + [_generate_export_lines(rng) for _ in range(70)])
    )


def _generate_statement_files(
    rng: Random, lines_by_file: dict[int, list[str]]
) -> list[dict]:
    file_ids = [*list(lines_by_file)[:-2], 500, 501]
    return [
        {
            "file_id": file_id,
            "account_id": rng.randrange(4),
            "file_name": rng.choice(
                ["relevé 1.csv", "Relevé 1.csv", "a/b.csv", f"{file_id}.csv"]
            ),
            "received_at": rng.choice(TIMESTAMPS),
        }
        for file_id in file_ids
    ]


def _random_keywords(rng: Random) -> list | None:
    pool = [
        None,
        "shop",
        "Shop",
        "cafe",
        "50%",
        "a_b",
        "a.b",
        "(ref",
        "料金",
        "😀",
        "e",
        "market",
        "supermarket",
    ]
    return rng.choice([None, [], *(rng.choices(pool, k=3) for _ in range(6))])


def _random_rule_label(rng: Random) -> str | None:
    return rng.choice([None, "", "kid's 2go", "EATING-OUT", "santé", "home & garden"])


def _generate_import_requests(
    rng: Random, lines_by_file: dict[int, list[str]]
) -> list[dict]:
    requests = []
    for request_id in range(160):
        file_id = rng.choice([*lines_by_file, 500, 999])
        header = next(
            (line for line in lines_by_file.get(file_id, []) if line.strip()), ""
        )
        columns = [
            None,
            None,
            "absent",
            *(name for name in CELLS_BY_HEADER if name in header),
        ]
        rules = [
            {"label": _random_rule_label(rng), "keywords": _random_keywords(rng)}
            for _ in range(3)
        ]
        roles = ["date", "description", "amount", "category", "type"]
        roles += rng.choice([[], [], ["credit"], ["credit", "debit"]])
        requests.append(
            {
                "request_id": request_id,
                "file_id": file_id,
                "start_row": rng.choice([None, None, 0, 1, 3, 4, 99, -1]),
                "end_row": rng.choice([None, -1, -1, 0, 2, 3, 9, 2**63 - 1, -2]),
                "merchant_rule": rng.choice(
                    [
                        None,
                        "last_word",
                        "extract_first_two_words",
                        "extract_uppercase_words",
                        "extract_before_separator",
                    ]
                ),
                "category_rules": rng.choice([None, [], rules, [None, *rules]]),
                "requested_at": TIMESTAMPS[0],
                **{f"{role}_column": rng.choice(columns) for role in roles},
            }
        )
    return requests + requests[::9]


def _generate_export_rows(rng: Random) -> list[dict]:
    pools = {
        "raw_date": DATE_CELLS * 9,
        **dict.fromkeys(["amount", "debit", "credit", "ref_no"], AMOUNT_CELLS),
        **dict.fromkeys(
            ["raw_type", "transaction_type", "kind", "category_type"], TYPE_CELLS
        ),
    }
    return [
        {
            "row_id": row_id,
            "account_id": rng.randrange(3),
            "received_at": rng.choice(TIMESTAMPS),
            **{
                name: rng.choice([None] * 40 + pools.get(name, TEXTS))
                for name in EXPORT_COLUMNS
            },
        }
        for row_id in range(600)
    ]


def _generate_ledger_json(rng: Random) -> str:
    keys = ["date", "description", "amount", "merchant", "category", "type"]
    missing_key = rng.choice([None] * 8 + ["type"] * 3 + keys)
    is_clean = rng.random() < 0.6
    records = []
    for i in range(rng.choice([1, 4, 40])):
        fields = _random_fields(rng)
        fields["txn_date"] = fields["txn_date"] and str(fields["txn_date"])
        fields["amount"] = fields["amount"] and float(fields["amount"])
        if i % 4 == 3:
            fields |= {
                "txn_date": str(date(2024, 1, 1) + timedelta(weeks=i)),
                "amount": 9.99,
            }
            fields["merchant"] = "Gym"
        elif not is_clean:
            fields["txn_date"] = rng.choice([fields["txn_date"], *DATE_CELLS])
            fields["amount"] = rng.choice(
                [1.00005, 1e15, True, [1], "x", "12.50", " 1e2 ", "$5"]
            )
        record = {
            key: value
            for key, value in zip(keys, fields.values())
            if key != missing_key
        }
        records.append(
            rng.choice([record] * 12 + [{}, None, 7, json.dumps(record), [record]])
        )
    return json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _generate_ledger_files(rng: Random) -> list[dict]:
    null_record = json.dumps(
        dict.fromkeys(["date", "description", "amount", "merchant", "category"])
    )
    fixed_cases = [
        None,
        "",
        " ",
        "null",
        "7",
        '"[1]"',
        "[]",
        " [ ]\n",
        null_record,
        f"[{null_record}]",
        f"[{null_record}] x",
        f"[{null_record}][]",
        f"[{null_record}], 1",
        f"[{null_record}]]",
        f"[{null_record}, {null_record[:30]}",
        "[1, 2]",
        "[null]",
        f'[{{"nested": {null_record}}}]',
        f"[{null_record.replace('date', 'Date')}]",
        f'[{null_record}, {{"type": null, "amount": 1234567.56785}}]',
        f'[{null_record}, {{"\\u0061mount": 125e-1}}]',
    ]
    return [
        {
            "ledger_file_id": file_id,
            "account_id": file_id % 9,
            "saved_at": rng.choice(TIMESTAMPS),
            "body": body,
        }
        for file_id, body in enumerate(
            fixed_cases + [_generate_ledger_json(rng) for _ in range(60)]
        )
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every standard table, keyed by table name."""
    rng = Random(seed)
    ledger = _generate_ledger(rng)
    lines_by_file = _generate_statement_texts(rng)
    # Space line numbers widely so even a short file spans several buckets and bucket groups.
    lines = make_line_rows(lines_by_file, step=5000)
    rng.shuffle(lines)
    rules = [
        {
            "rule_id": rule_id,
            "rule_label": _random_rule_label(rng),
            "keywords": _random_keywords(rng),
        }
        for rule_id in rng.sample(range(-5, 90), 20)
    ]
    return {
        "ledger": ledger,
        "ledger_updates": _generate_updates(rng, ledger),
        "statement_files": _generate_statement_files(rng, lines_by_file),
        "statement_lines": lines,
        "import_requests": _generate_import_requests(rng, lines_by_file),
        "export_rows": _generate_export_rows(rng),
        "ledger_files": _generate_ledger_files(rng),
        "keyword_rules": [
            *rules,
            {"rule_id": 99, "rule_label": "the rest", "keywords": [""]},
        ],
    }
