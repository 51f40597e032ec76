"""DuckDB SQL fragments shared by the reference statements defined alongside the queries.

The rules are deliberately reimplemented rather than imported, so that tests catch library bugs.
"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
IS_EXPENSE = "lower(txn_type) = 'expense'"
MONTH = "date_trunc('month', txn_date)::DATE"
EXPENSES = f"(SELECT * REPLACE (abs(amount) AS amount) FROM ledger WHERE {IS_EXPENSE})"
IN_REQUESTED_RANGE = """coalesce(start_row, 0) BETWEEN 0 AND row_no
    AND (coalesce(end_row, -1) = -1 OR row_no <= end_row)"""


def _bind_variable(name: str, value: str, expression: str) -> str:
    return f"list_transform([{value}], lambda {name}: {expression})[1]"


def total(amount: str) -> str:
    """Sum amounts as an exact decimal, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 4)"


def units(amount: str) -> str:
    """Convert a monetary amount to an integer number of ten-thousandths."""
    return f"(({amount})::DECIMAL(33, 4) * 10000)::HUGEINT"


def place(partition_by: str, order_by: str) -> str:
    """Return the 1-based row number within a partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def non_blank(text: str) -> str:
    """Return the trimmed text, or null if it is empty."""
    return f"nullif({strip(text)}, '')"


NORMALIZED_CATEGORY = f"nullif(nullif(lower({strip('category')}), ''), 'other')"


def number(cell: str) -> str:
    """Parse a cell as a decimal amount, or return null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return _bind_variable(
        "n",
        strip(cell),
        f"if(regexp_full_match(n, '{pattern}'), TRY_CAST(n AS DECIMAL(18, 4)), NULL)",
    )


def difference(credit: str, debit: str) -> str:
    """Subtract debit from credit, treating nulls as 0."""
    net_amount = f"coalesce({credit}, 0)::DECIMAL(19, 4) - coalesce({debit}, 0)"
    return f"TRY_CAST({net_amount} AS DECIMAL(18, 4))"


def day(cell: str) -> str:
    """Parse a cell as a date, or return null if it is invalid."""
    pattern = (
        r"\d{4}[-/]\d\d?[-/]\d\d?|\d{8}|\d\d?[-/.]\d\d?[-/.]\d{4}"
        r"|[A-Za-z]+ \d\d?, \d{4}|\d\d? [A-Za-z]+ \d{4}"
    )
    year_first_formats = ["%Y-%m-%d", "%Y/%m/%d", "%Y%m%d"]
    year_last_formats = [
        sep.join(parts)
        for parts in (("%m", "%d", "%Y"), ("%d", "%m", "%Y"))
        for sep in "/-."
    ]
    year_last_formats += ["%B %d, %Y", "%b %d, %Y", "%d %B %Y", "%d %b %Y"]
    return _bind_variable(
        "d",
        rf"regexp_replace({strip(cell)}, '(?s)[T ]\d\d?:\d\d.*', '')",
        rf"""CASE WHEN NOT regexp_full_match(d, '{pattern}') THEN NULL
             WHEN regexp_matches(d, '^0000|0000$') THEN NULL
             WHEN regexp_matches(d, '^\d{{4}}') THEN try_strptime(d, {year_first_formats})::DATE
             ELSE try_strptime(d, {year_last_formats})::DATE END""",
    )


def type_word(cell: str) -> str:
    """Normalize a transaction type cell to 'expense' or 'income', or null if unrecognized."""
    return _bind_variable(
        "w",
        f"lower({strip(cell)})",
        """CASE WHEN w IN ('expense', 'debit', 'withdrawal', 'payment', 'out') THEN 'expense'
           WHEN w IN ('income', 'credit', 'deposit', 'in') THEN 'income' END""",
    )


def words(text: str) -> str:
    """Tokenize text on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def uppercase_words(text: str, min_length: int) -> str:
    """Extract words of at least ``min_length`` with an uppercase letter and no lowercase ones."""
    return rf"""list_filter({words(text)}, lambda w: length(w) >= {min_length}
        AND regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}'))"""


def merchant(text: str, rule: str, *merchant_cells: str) -> str:
    """Return the first non-blank merchant cell, else apply the extraction rule to the text."""
    candidates = ", ".join(map(non_blank, merchant_cells))
    before_separator = strip(rf"regexp_extract({text}, '^[^-(\[]*')")
    return f"""coalesce({candidates}, nullif(CASE {rule}
        WHEN 'extract_first_two_words' THEN array_to_string({words(text)}[1:2], ' ')
        WHEN 'extract_uppercase_words' THEN array_to_string({uppercase_words(text, 3)}, ' ')
        WHEN 'extract_before_separator' THEN {before_separator}
        END, ''), {words(text)}[1], 'Unknown')"""


def builtin_category(text: str) -> str:
    """Return the fallback category from the built-in keyword rules."""
    return f"""CASE
        WHEN regexp_matches(lower({text}), 'restaurant|food|cafe|dinner|lunch') THEN 'Food & Dining'
        WHEN regexp_matches(lower({text}), 'fuel|gas|parking|uber|taxi') THEN 'Transportation'
        WHEN regexp_matches(lower({text}), 'grocery|market') THEN 'Groceries'
        WHEN regexp_matches(lower({text}), 'amazon|store|shop') THEN 'Shopping'
        WHEN regexp_matches(lower({text}), 'electric|water|internet|phone|utility') THEN 'Utilities'
        ELSE 'Other' END"""


def suggested_category(text: str) -> str:
    """Return the category suggested by an inferred mapping, or null if no keyword matches."""
    return f"""CASE
        WHEN regexp_matches(lower({text}), 'restaurant|cafe|food|coffee|dinner|lunch') THEN 'Food'
        WHEN regexp_matches(lower({text}), 'fuel|gas|uber|taxi|parking') THEN 'Transport'
        WHEN regexp_matches(lower({text}), 'store|shop|amazon|market') THEN 'Shopping'
        WHEN regexp_matches(lower({text}), 'electric|water|internet|phone') THEN 'Utilities'
        WHEN regexp_matches(lower({text}), 'movie|cinema|netflix|spotify') THEN 'Entertainment'
        END"""


def title_case(text: str) -> str:
    """Convert text to title case by capitalizing each sequence of letters."""
    return rf"""array_to_string(list_transform(regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+'),
        lambda run: upper(run[1]) || lower(run[2:])), '')"""


def fences(source: str, keys: str) -> str:
    """Compute the count (``amounts``), quartiles and IQR outlier bounds per key.

    Quartiles and bounds are expressed in eighths of a ten-thousandth.
    """

    def quartile_sql(quartile: int) -> str:
        index = f"{quartile} * (amounts - 1) // 4"
        weight = f"({quartile} * (amounts - 1) % 4)"
        return f"2 * (sorted[{index} + 1] * (4 - {weight}) + coalesce(sorted[{index} + 2], 0) * {weight})"

    return f"""(
        SELECT {keys}, amounts, {quartile_sql(1)} AS q1, {quartile_sql(2)} AS q2, {quartile_sql(3)} AS q3,
               q1 - 3 * (q3 - q1) // 2 AS low, q3 + 3 * (q3 - q1) // 2 AS high
        FROM (SELECT {keys}, count(*) AS amounts, list_sort(list({units("amount")})) AS sorted
              FROM {source} WHERE amount IS NOT NULL GROUP BY ALL))"""


AMOUNT_IN_EIGHTHS = f"8 * {units('amount')}"


def largest(source: str, key: str, column: str) -> str:
    """Select the ``column`` value with the largest total amount per key, as ``top_<column>``."""
    return f"""(
        SELECT {key}, first({column} ORDER BY total DESC, {column}) AS top_{column}
        FROM (SELECT {key}, {column}, {total("amount")} AS total
              FROM {source} WHERE {column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""


def series(source: str, key: str = "account_id", by: str = "merchant") -> str:
    """Compute amount and gap statistics, ``is_steady`` and ``is_regular`` per key and ``by``."""
    return f"""(
        SELECT {key}, {by}, count(*) AS occurrences,
               sum(whole)::DOUBLE / (10000 * count(whole)) AS mean_amount,
               min(amount) AS minimum, max(amount) AS maximum, max(txn_date) AS last_date,
               count(*) >= 3 AND count(amount) = count(*) AND sum(amount) > 0 AND CASE
                   WHEN max(abs(amount)) >= 1e10 THEN stddev_pop(amount) < 0.1 * avg(amount)
                   ELSE 100 * (count(*) * sum(small * small) - sum(small) * sum(small))
                        < sum(small) * sum(small) END AS is_steady,
               count(gap) AS gaps, sum(gap) AS span, avg(gap) AS mean_gap,
               stddev_pop(gap) AS gap_std_dev,
               gaps > 0 AND (gaps * sum(gap * gap) - span * span < 49 * gaps * gaps
                             OR count(DISTINCT nullif(gap, 0) // 7) = 1) AS is_regular,
               CASE WHEN NOT is_regular THEN NULL
                    WHEN mean_gap BETWEEN 5 AND 9 THEN 'weekly'
                    WHEN mean_gap BETWEEN 12 AND 16 THEN 'bi-weekly'
                    WHEN mean_gap BETWEEN 28 AND 33 THEN 'monthly'
                    ELSE 'every ' || span // gaps || ' days' END AS frequency
        FROM (SELECT *, {units("amount")} AS whole, if(abs(amount) < 1e10, whole, 0) AS small,
                     txn_date - lag(txn_date) OVER (PARTITION BY {key}, {by} ORDER BY txn_date)
                         AS gap
              FROM {source} WHERE {by} IS NOT NULL)
        GROUP BY {key}, {by})"""


def recurring(source: str, key: str = "account_id", by: str = "merchant") -> str:
    """Filter ``series`` to groups with stable amounts and regular intervals."""
    return f"(FROM {series(source, key, by)} WHERE is_steady AND is_regular)"


def high_days(source: str, key: str = "account_id") -> str:
    """Select days more than two sample standard deviations above the key's mean daily total."""
    return f"""(
        SELECT *, avg(total) OVER own AS daily_mean,
               daily_mean + 2 * stddev_samp(total) OVER own AS threshold
        FROM (SELECT {key}, txn_date, {total("amount")} AS total, count(*) AS entries
              FROM {source} WHERE txn_date IS NOT NULL GROUP BY ALL)
        WINDOW own AS (PARTITION BY {key})
        QUALIFY total > threshold + 1e-12 * abs(threshold))"""


def trend(source: str, key: str = "account_id") -> str:
    """Compute earlier and recent monthly means and trend direction for keys with 2+ months."""
    return f"""(
        SELECT {key}, len(totals) AS months,
               list_avg(totals[1:if(months >= 6, 3, 1)]) AS earlier,
               list_avg(totals[-if(months >= 3, 3, 1):]) AS recent,
               if(earlier = 0, 0, (recent - earlier) / earlier * 100) AS change_pct,
               CASE WHEN round(change_pct, 9) > 5 THEN 'Increasing'
                    WHEN round(change_pct, 9) < -5 THEN 'Decreasing' ELSE 'Stable' END AS direction
        FROM (SELECT {key}, list(total ORDER BY month_start) AS totals
              FROM (SELECT {key}, {MONTH} AS month_start, {total("amount")} AS total
                    FROM {source} WHERE txn_date IS NOT NULL GROUP BY ALL)
              GROUP BY ALL HAVING count(*) >= 2))"""


def split(line: str) -> str:
    """Split a CSV line into cells, using the separator in the ``delimiter`` column."""
    pattern = """'("(?:[^"]|"")*"|[^' || delimiter || ']*)[' || delimiter || ']'"""
    return f"""list_transform(regexp_extract_all({line} || delimiter, {pattern}, 1),
        lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c))"""


# Parse the statement lines into ``headers``, ``header_columns``, ``data_rows`` and ``data_cells``.
STATEMENT_CTES = f"""
numbered AS (
    SELECT file_id, line_text,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 2 AS row_no
    FROM statement_lines WHERE NOT regexp_full_match(line_text, ' *')),
headers AS MATERIALIZED (
    SELECT file_id, delimiter, {split("header")} AS column_names
    FROM (SELECT file_id, header,
                 coalesce(list_filter([';', ',', chr(9), '|'], lambda mark:
                     contains(regexp_replace(header, '"[^"]*"', '', 'g'), mark)
                 )[1], ',') AS delimiter
          FROM (SELECT file_id, regexp_replace(line_text, '^' || chr(65279), '') AS header
                FROM numbered WHERE row_no = -1))),
header_columns AS (
    SELECT file_id, unnest(range(len(column_names)))::INT AS column_no,
           unnest(column_names) AS column_name
    FROM headers),
data_rows AS MATERIALIZED (
    SELECT *, list_transform(list_resize(written, len(column_names)), lambda c: if(
               c IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, c
           )) AS cells
    FROM (SELECT *, {split("line_text")} AS written
          FROM numbered JOIN headers USING (file_id) WHERE row_no >= 0)),
data_cells AS (
    SELECT file_id, column_no, column_name, row_no, cells[column_no + 1] AS cell
    FROM header_columns LEFT JOIN data_rows USING (file_id))"""


def cell(column_name: str) -> str:
    """Look up a data row's cell by column name, using the first match if names are duplicated."""
    return f"cells[list_position(column_names, {column_name})]"


def _json_text(key: str) -> str:
    return f"(record ->> '$.{key}')"


# Parse the saved JSON ledgers into ``saved_records``, ``saved_files`` and ``valid_records``.
SAVED_LEDGER_CTES = f"""
bodies AS (
    SELECT *, CASE WHEN body IS NULL THEN 'missing'
                   WHEN NOT json_valid(body) THEN 'malformed'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                   WHEN json_array_length(body) = 0 THEN 'empty' END AS defect,
           json_extract(if(defect IS NULL, body, '[]'), '$[*]') AS elements
    FROM ledger_files),
saved_records AS MATERIALIZED (
    SELECT ledger_file_id, record_no, account_id, {day(_json_text("date"))} AS txn_date,
           {_json_text("description")} AS description, {number(_json_text("amount"))} AS amount,
           {_json_text("merchant")} AS merchant, {_json_text("category")} AS category,
           {_json_text("type")} AS txn_type, json_keys(record) AS held,
           {_json_text("date")} AS date_text, {_json_text("amount")} AS amount_text,
           json_type(record, '$.amount') = 'VARCHAR' AS is_quoted
    FROM (SELECT ledger_file_id, account_id, unnest(range(len(elements))) AS record_no,
                 unnest(elements) AS record FROM bodies)),
saved_files AS MATERIALIZED (
    SELECT * EXCLUDE (body, elements),
           coalesce(defect, if(len(missing_fields) > 0, 'incomplete', 'valid')) AS status
    FROM bodies LEFT JOIN (
        SELECT *, list_contains(held, 'type') AS has_type,
               list_filter(['date', 'description', 'amount', 'merchant', 'category'],
                           lambda field: NOT list_contains(held, field)) AS missing_fields
        FROM (SELECT ledger_file_id, count(*) AS records, flatten(list(held)) AS held,
                     count(date_text) - count(txn_date) AS bad_dates,
                     count(amount_text) - count(amount) AS bad_amounts,
                     count(*) FILTER (is_quoted) AS quoted_amounts
              FROM saved_records GROUP BY ALL)) USING (ledger_file_id)),
valid_records AS (
    FROM saved_records
    WHERE ledger_file_id IN (SELECT ledger_file_id FROM saved_files WHERE status = 'valid'))"""
