"""Queries that import uploaded exports into ledgers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count, translate

from ledgerloom.operators.layouts import data_rows
from ledgerloom.plans import account_reports, imports, statements
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.defaults import RUN_DATE
from ledgerloom.queries.layouts import QUICK_MAPPINGS, WHOLE_FILE_MAPPINGS
from ledgerloom.sources.export_folder import (
    Dialect,
    load_exports,
    upload_id,
    write_export_folder,
    restore_uploads,
)
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table, write_dataset
from ledgerloom.vocabulary import SUMMARY_LABELS
from ledgerloom.workspace import unique_subfolder, resolve_output_folder


def _cells_by_header(*headers: str) -> list[str]:
    return [sql.cell(f"'{name}'") for name in headers]


def _standardize_rows_sql(
    id_columns: str,
    mapped_rows: str,
    keyword_category_expr: str,
    type_column: str = "'type'",
) -> str:
    """Build SQL that derives the six ledger fields from data rows joined to their column mapping."""
    description_exprs = [
        sql.cell("description_column"),
        *_cells_by_header("note", "memo", "description", "payee", "merchant"),
    ]
    type_exprs = [
        sql.cell(type_column),
        *_cells_by_header("type", "transaction_type", "kind", "category_type"),
    ]
    merchant_exprs = _cells_by_header("merchant", "payee", "vendor", "store")
    credit, debit = (
        sql.number(sql.cell(f"{side}_column")) for side in ("credit", "debit")
    )
    return f"""
    SELECT {id_columns}, coalesce({sql.day(sql.cell("date_column"))}, DATE '{RUN_DATE}') AS txn_date,
           wording AS description,
           coalesce(if(coalesce(credit_column, debit_column) IS NOT NULL,
                       {sql.difference(credit, debit)},
                       coalesce({sql.number(sql.cell("amount_column"))},
                                list_any_value(
                                    list_transform(cells, lambda c: {sql.number("c")})))),
                    0) AS amount,
           {sql.merchant("wording", "merchant_rule", *merchant_exprs)} AS merchant,
           coalesce(if(category_column IS NULL, {keyword_category_expr},
                       {sql.strip(sql.cell("category_column"))}),
                    {", ".join(map(sql.strip, _cells_by_header("category", "type", "class")))},
                    {sql.builtin_category("wording")}) AS category,
           coalesce({", ".join(map(sql.type_word, type_exprs))}, 'expense') AS txn_type
    FROM (SELECT *, {sql.strip(f"coalesce({', '.join(description_exprs)}, 'No description')")} AS wording
          FROM {mapped_rows})"""


def standardize_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Standardize every export row using its file's column mapping and write the ledger."""
    lines = read_table(spark, data_dir, "statement_lines")
    _, ledger = imports.import_statements(
        lines, resolve_output_folder(spark, output_dir), run_date
    )
    return ledger.rows


STANDARDIZE_STATEMENTS_SQL = (
    f"WITH {sql.STATEMENT_CTES}, {QUICK_MAPPINGS}"
    + _standardize_rows_sql(
        "file_id, row_no",
        "data_rows JOIN mappings USING (file_id)",
        sql.suggested_category("wording"),
    )
)


def run_import_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Import and store each request's row range using the request's column mapping."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    requests = read_table(spark, data_dir, "import_requests")
    imports.run_import_requests(
        requests, read_table(spark, data_dir, "statement_lines"), store, run_date
    )
    return imports.imported_rows(store)


RUN_IMPORT_REQUESTS_SQL = f"WITH {sql.STATEMENT_CTES}" + _standardize_rows_sql(
    "request_id, row_no, file_id",
    f"""(SELECT DISTINCT * REPLACE (coalesce(date_column, 'date') AS date_column,
             coalesce(description_column, 'description') AS description_column,
             coalesce(amount_column, 'amount') AS amount_column) FROM import_requests)
        JOIN data_rows USING (file_id) WHERE {sql.IN_REQUESTED_RANGE}""",
    sql.title_case(
        """list_filter(category_rules, lambda r: r.label IS NOT NULL
        AND len(list_filter(r.keywords, lambda k: contains(lower(wording), k))) > 0)[1].label"""
    ),
    "type_column",
)


def import_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import valid rows and quarantine the rest. Return both, with the reason in ``problem``."""
    lines = read_table(spark, data_dir, "statement_lines")
    _, write_result = imports.import_with_quarantine(
        lines, resolve_output_folder(spark, output_dir)
    )
    return write_result.rows.select(
        "file_id", "row_no", "txn_date", "amount", "txn_type", "problem"
    )


_CASE_INSENSITIVE_TYPE_EXPRS = ", ".join(
    sql.type_word(
        f"cells[list_position(list_transform(column_names, lambda n: lower(n)), '{name}')]"
    )
    for name in ("type", "transaction_type", "kind", "category_type")
)

IMPORT_WITH_QUARANTINE_SQL = f"""
WITH {sql.STATEMENT_CTES}, {WHOLE_FILE_MAPPINGS}
SELECT file_id, row_no, {sql.day(sql.cell("date_column"))} AS txn_date,
       CASE WHEN debit_column IS NULL THEN {sql.number(sql.cell("amount_column"))}
            WHEN credit IS NULL AND debit IS NULL THEN NULL
            WHEN credit IS NOT NULL AND {sql.number("credit")} IS NULL THEN NULL
            WHEN debit IS NOT NULL AND {sql.number("debit")} IS NULL THEN NULL
            ELSE {sql.difference(sql.number("credit"), sql.number("debit"))} END AS amount,
       coalesce({_CASE_INSENSITIVE_TYPE_EXPRS},
                if(debit_column IS NOT NULL AND amount > 0, 'income', 'expense')) AS txn_type,
       CASE WHEN txn_date IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount' END AS problem
FROM (SELECT *, {sql.cell("credit_column")} AS credit, {sql.cell("debit_column")} AS debit
      FROM data_rows JOIN mappings USING (file_id))"""


def import_with_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import using each file's day/month order, parsing free-form dates and formatted amounts."""
    lines = read_table(spark, data_dir, "statement_lines")
    _, write_result = imports.import_with_repairs(
        lines, resolve_output_folder(spark, output_dir)
    )
    return write_result.rows.select(
        "file_id", "row_no", "txn_date", "amount", "txn_type", "problem", "day_first"
    )


def reconcile_statement_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each change in an export's running balance with its transaction amounts."""
    lines = read_table(spark, data_dir, "statement_lines")
    return imports.check_balances(lines, resolve_output_folder(spark, output_dir)).rows


def read_multiline_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Restore and import exports with multiline cells, and return each record's cells.

    Files that end with an unterminated quoted cell are listed in ``refused/``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    exports_dir = unique_subfolder(output_root, "exports")
    write_export_folder(
        read_table(spark, data_dir, "multiline_lines"), exports_dir, spread=True
    )
    exports = load_exports(spark, exports_dir)
    write_dataset(exports.refused, f"{output_root}/refused")
    imports.import_statements(exports.records, output_root, run_date)
    lines_spanned = regexp_count("line_text", lit(r"\n")).cast("bigint") + 1
    return data_rows(exports.records).select(
        upload_id().alias("file_id"),
        "row_no",
        "cells",
        lines_spanned.alias("lines_spanned"),
    )


def import_with_delimiter_detection(
    lines: DataFrame, output_dir: str | None = None, run_date: date = RUN_DATE
) -> DataFrame:
    """Restore uploads and import each file using the delimiter inferred from its rows.

    Each stored line is one record, so embedded line breaks are replaced with spaces. Returns the
    rows written to ``delimiters/``: each file's detected delimiter and supporting statistics.
    """
    output_root = resolve_output_folder(lines.sparkSession, output_dir)
    exports_dir = unique_subfolder(output_root, "exports")
    single_line_records = lines.withColumn(
        "line_text", translate("line_text", "\r\n", "  ")
    )
    write_export_folder(single_line_records, exports_dir, spread=True)
    dialect = Dialect(multiline=False, weigh_delimiters=True)
    exports = load_exports(lines.sparkSession, exports_dir, dialect)
    _, ledger = imports.import_statements(exports.records, output_root, run_date)
    imports.reconcile(exports.delimiters, ledger.rows)
    detected_delimiters = exports.delimiters.withColumn("file_id", upload_id())
    return write_dataset(detected_delimiters, f"{output_root}/delimiters").rows


def import_without_framing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Import each export's transaction table and count the non-data lines that were skipped."""
    lines = read_table(spark, data_dir, "statement_lines")
    return imports.import_without_framing(
        lines, resolve_output_folder(spark, output_dir), run_date
    ).rows


IMPORT_WITHOUT_FRAMING_SQL = rf"""
WITH content AS MATERIALIZED (
    SELECT file_id, line_no, ltrim(line_text, chr(65279)) AS line,
           replace(regexp_replace(line, '"[;,\t| ]*([^";,\t|]*)[^"]*"?', '\1', 'g'), ' ', '')
               AS outline,
           regexp_matches(outline, '(^|[;,\t|])[(+$€£.-]*[0-9]') AS has_figure,
           regexp_matches(line, '(?i)^[;,\t| "]*({"|".join(SUMMARY_LABELS)})[: "]*([;,\t|]|$)')
               AS is_labelled
    FROM statement_lines WHERE NOT regexp_full_match(line_text, ' *')),
shapes AS (
    SELECT file_id, mark AS delimiter, min(line_no) AS header_no, max(line_no) AS last_no,
           arg_min(line, line_no) AS header,
           NOT arg_min(has_figure, line_no) AND 2 * count_if(has_figure) >= count(*) AS is_table
    FROM (SELECT *, string_split(outline, mark) AS cells, len(cells) AS width
          FROM content, (VALUES (1, ';'), (2, ','), (3, chr(9)), (4, '|')) marks(priority, mark))
    WHERE width > 1 AND 2 * len([cell FOR cell IN cells IF cell <> '']) > width
    GROUP BY file_id, priority, mark, width
    QUALIFY {sql.place("file_id", "count(*) * (width - 1) DESC, priority, width DESC")} = 1),
marked AS (
    SELECT file_id,
           CASE WHEN line_no < header_no THEN 'preamble'
                WHEN line_no = header_no OR header_no IS NULL THEN NULL
                WHEN line = header THEN 'repeated_header'
                WHEN is_labelled AND list_count(
                    list_transform({sql.split("line")}, lambda c: {sql.day("c")})) = 0
                    THEN 'summary'
                WHEN line_no > last_no
                    AND len([cell FOR cell IN string_split(outline, delimiter) IF cell <> '']) < 2
                    THEN 'trailer' END AS part
    FROM content LEFT JOIN (FROM shapes WHERE is_table) USING (file_id))
SELECT file_id, count(*) FILTER (part IS NULL) - 1 AS transactions,
       count(*) FILTER (part = 'preamble') AS preamble_lines,
       count(*) FILTER (part = 'repeated_header') AS repeated_header_lines,
       count(*) FILTER (part = 'summary') AS summary_lines,
       count(*) FILTER (part = 'trailer') AS trailer_lines
FROM marked GROUP BY file_id HAVING count(*) > 1"""


def uploads_to_account_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore uploads, merge them into one ledger per account, write reports and summarize each."""
    output_root = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "statement_files")
    exports_dir = unique_subfolder(output_root, "exports")
    restore_uploads(
        files, read_table(spark, data_dir, "statement_lines"), exports_dir, spread=True
    )
    exports = load_exports(spark, exports_dir)
    lines, rejected_files = (
        rows.withColumn("file_id", upload_id())
        for rows in (exports.records, exports.refused)
    )
    return account_reports.report_on_uploads(
        files, lines, rejected_files, output_root
    ).rows


def statements_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Restore uploads as CSV files, run the end-to-end job on them and summarize each file."""
    output_root = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "statement_files")
    exports_dir = unique_subfolder(output_root, "exports")
    restore_uploads(
        files, read_table(spark, data_dir, "statement_lines"), exports_dir, spread=True
    )
    file_summaries = statements.statements_to_reports(
        spark, exports_dir, output_root, run_date
    ).rows
    return files.select("file_id", "account_id").join(
        file_summaries.withColumn("file_id", upload_id()).drop("reason"), "file_id"
    )


STATEMENTS_TO_REPORTS_SQL = f"""
WITH imported AS MATERIALIZED ({STANDARDIZE_STATEMENTS_SQL})
SELECT file_id, account_id,
       CASE WHEN count(row_no) > 0 THEN 'done'
            WHEN file_id IN (SELECT file_id FROM statement_lines
                             WHERE regexp_matches(line_text, '[^ ]')) THEN 'empty'
            ELSE 'unreadable' END AS status,
       count(row_no) AS transactions, {sql.total("amount")} AS total,
       {sql.total("if(txn_type = 'expense', abs(amount), 0)")} AS expense_total,
       {sql.total("if(txn_type = 'income', abs(amount), 0)")} AS income_total,
       count(DISTINCT {sql.MONTH}) AS months,
       count(*) FILTER ({sql.AMOUNT_IN_EIGHTHS} NOT BETWEEN low AND high) AS outliers,
       any_value(top_category) AS top_category
FROM statement_files LEFT JOIN imported USING (file_id)
LEFT JOIN {sql.fences("imported", "file_id")} USING (file_id)
LEFT JOIN {sql.largest("imported", "file_id", "category")} USING (file_id)
GROUP BY file_id, account_id"""
