"""Queries that categorize transactions and normalize merchant names across the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import keyword_rules, merchants
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import read_table, write_dataset
from ledgerloom.workspace import resolve_output_folder

_RULE_MATCHES_CTE = """matches AS (
    SELECT DISTINCT txn_id, rule_id
    FROM (SELECT txn_id, lower(description) AS lowered FROM ledger)
    JOIN (SELECT rule_id, unnest(keywords) AS keyword
          FROM keyword_rules WHERE rule_label IS NOT NULL)
      ON contains(lowered, keyword)),
winners AS (SELECT txn_id, min(rule_id) AS winner FROM matches GROUP BY ALL)"""


def categorize_by_own_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recategorize each transaction by its first matching keyword rule and write the ledger."""
    recategorized = keyword_rules.categorize_by_rules(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "keyword_rules"),
    )
    write_result = write_dataset(
        recategorized, f"{resolve_output_folder(spark, output_dir)}/ledger"
    )
    return write_result.rows.select("txn_id", "rule_id", "category")


CATEGORIZE_BY_OWN_RULES_SQL = f"""
WITH {_RULE_MATCHES_CTE}
SELECT txn_id, rule_id, coalesce({sql.title_case("rule_label")}, category) AS category
FROM ledger LEFT JOIN winners USING (txn_id) LEFT JOIN keyword_rules ON rule_id = winner"""


def keyword_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each keyword rule matches and applies to, exposing unused and shadowed rules."""
    return keyword_rules.keyword_rule_coverage(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "keyword_rules"),
    )


KEYWORD_RULE_COVERAGE_SQL = f"""
WITH {_RULE_MATCHES_CTE}
SELECT rule_id, coalesce(sum(taken), 0)::BIGINT AS matched,
       coalesce(sum(taken) FILTER (winner = rule_id), 0)::BIGINT AS won,
       first(winner ORDER BY taken DESC, winner) FILTER (winner <> rule_id) AS shadowed_by
FROM keyword_rules LEFT JOIN (
    SELECT rule_id, winner, count(*) AS taken FROM matches JOIN winners USING (txn_id) GROUP BY ALL
) USING (rule_id)
GROUP BY ALL"""


def fill_categories_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose for each uncategorized transaction the category most accounts use for its merchant."""
    return merchants.fill_categories_by_merchant(read_table(spark, data_dir, "ledger"))


FILL_CATEGORIES_BY_MERCHANT_SQL = f"""
WITH filed AS (
    SELECT txn_id, account_id, lower({sql.strip("merchant")}) AS shop, {sql.NORMALIZED_CATEGORY} AS label
    FROM ledger),
favourites AS (
    FROM (SELECT shop, label AS proposed, count(DISTINCT account_id) AS votes FROM filed
          WHERE label IS NOT NULL AND shop NOT IN ('', 'unknown', 'no') GROUP BY ALL)
    QUALIFY {sql.place("shop", "votes DESC, proposed")} = 1)
SELECT txn_id, proposed, coalesce(votes, 0) AS votes
FROM filed LEFT JOIN favourites USING (shop) WHERE label IS NULL"""


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that reliably predict a category, as candidates for new keyword rules."""
    return keyword_rules.suggest_keywords(read_table(spark, data_dir, "ledger"))


SUGGEST_KEYWORDS_SQL = rf"""
WITH uses AS (
    SELECT account_id, {sql.NORMALIZED_CATEGORY} AS own_label,
           unnest(list_distinct(regexp_extract_all(lower(description), '\pL{{4,}}'))) AS keyword
    FROM ledger)
SELECT keyword, label, count(own_label) AS labelled_rows,
       count(*) FILTER (own_label = label) AS agreeing_rows,
       count(*) FILTER (own_label IS NULL) AS unlabelled_rows
FROM uses JOIN (SELECT keyword, mode(own_label) AS label FROM uses GROUP BY ALL) USING (keyword)
GROUP BY keyword, label
HAVING count(DISTINCT account_id) FILTER (own_label IS NOT NULL) >= 3
   AND agreeing_rows >= 0.9 * labelled_rows"""


def merchant_name_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table that maps each merchant name variant to its most frequent spelling."""
    clusters = merchants.cluster_merchant_names(read_table(spark, data_dir, "ledger"))
    return write_dataset(
        clusters, f"{resolve_output_folder(spark, output_dir)}/merchant_names"
    ).rows
