"""Categorize transactions with a table of keyword rules, audit those rules and suggest new ones.

A rule (``rule_id``, ``rule_label``, ``keywords``) matches a row if any keyword is a literal,
case-sensitive substring of the lowercased description. The lowest matching id takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    sequence,
    sha2,
    sort_array,
    startswith,
    substr,
    substring,
    when,
    xxhash64,
)

from ledgerloom.functions.ledger import category_label, top_by_weight
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.text import extract_distinct_words, title_case
from ledgerloom.operators.sieve import bloom_might_contain
from ledgerloom.skew import join_lookup
from ledgerloom.workspace import stored

_ANCHOR_LENGTH = 6
_DIGEST_LENGTH = 64


def with_matching_rules(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_ids``, the ids of all rules that match the row, in ascending order.

    Each distinct description is scanned once for positions where a keyword may start. Only those
    candidates are joined to the keywords on a prefix hash and then compared in full. This avoids
    a cross join of descriptions and rules, so it scales to large rule sets.
    """
    keywords = stored(
        rules.filter(all_not_null("rule_label"))
        .select("rule_id", explode("keywords").alias("keyword"))
        .filter(all_not_null("keyword"))
        .withColumn("opening", substring("keyword", 1, _ANCHOR_LENGTH).cast("binary"))
        .withColumns(
            {"keyword": col("keyword").cast("binary"), "anchor": xxhash64("opening")}
        )
    )
    text = lower("description")
    distinct_texts = (
        ledger.filter(all_not_null("description")).select(text.alias("text")).distinct()
    )
    matches = (
        _find_candidate_positions(distinct_texts, keywords)
        .join(keywords, "anchor")
        .filter(startswith("ahead", "keyword"))
        .groupBy("_text_key")
        .agg(sort_array(collect_set("rule_id")).alias("rule_ids"))
    )
    return (
        join_lookup(
            ledger.withColumn("_text_key", _text_key(text)), matches, ["_text_key"]
        )
        .withColumn("rule_ids", coalesce("rule_ids", array()))
        .drop("_text_key")
    )


def _text_key(text: Column) -> Column:
    """Return a join key: the text if it is shorter than a SHA-256 digest, otherwise its digest."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _find_candidate_positions(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return all positions matching a keyword prefix (``opening``), plus a few false positives.

    Two Bloom filters prune positions without a join: first on ``head``, a hash at the shortest
    prefix length, and then on ``anchor``, a hash at each distinct prefix length. Instead of the
    full text, candidates carry its key and a lookahead (``ahead``) with as many bytes as the
    longest keyword. This keeps shuffle size linear rather than quadratic in text length.
    """
    length_stats = keywords.agg(
        collect_set(F.length("opening")), F.max(F.length("keyword"))
    ).first()
    prefix_lengths = sorted(set(length_stats[0]) - {0}) or [1]
    max_keyword_length = length_stats[1] or 0

    def slice_bytes(length: int) -> Column:
        return substr("bytes", "start", lit(length))

    def explode_prefix_hashes(lengths: list[int]) -> Column:
        # Explode so that the filter reads the hash; a plain expression is recomputed at each use.
        return explode(array(*(xxhash64(slice_bytes(length)) for length in lengths)))

    min_prefix_hashes = keywords.select(
        xxhash64(substring("opening", 1, prefix_lengths[0])).alias("head")
    )
    # Positions are byte offsets, which can be accessed without scanning the text. The position
    # past the last byte has an empty prefix, so it matches empty keywords.
    start_positions = sequence(lit(1), F.length("bytes") + 1)
    text = col("text")
    return (
        texts.select(
            _text_key(text).alias("_text_key"), text.cast("binary").alias("bytes")
        )
        .withColumn("start", explode(start_positions))
        .withColumn("head", explode_prefix_hashes(prefix_lengths[:1]))
        .filter(bloom_might_contain(min_prefix_hashes, "head"))
        .withColumn("anchor", explode_prefix_hashes(prefix_lengths))
        .filter(bloom_might_contain(keywords, "anchor"))
        .select("_text_key", "anchor", slice_bytes(max_keyword_length).alias("ahead"))
    )


def categorize_by_rules(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the lowest matching ``rule_id`` and set the category to that rule's title-cased label.

    Unmatched rows keep their category.
    """
    labels = rules.select("rule_id", title_case("rule_label").alias("rule_category"))
    ledger_with_rule = with_matching_rules(ledger, rules).withColumn(
        "rule_id", get("rule_ids", 0)
    )
    return (
        join_lookup(ledger_with_rule, labels, ["rule_id"])
        .withColumn("category", coalesce("rule_category", "category"))
        .select(*ledger.columns, "rule_id")
    )


def keyword_rule_coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's ``matched`` and ``won`` row counts and the rule that shadows it most."""
    row_count = col("rows")
    winning_rule_id = get("rule_ids", 0)
    coverage = (
        with_matching_rules(ledger.select("description"), rules)
        .select(
            winning_rule_id.alias("winner"), explode_outer("rule_ids").alias("rule_id")
        )
        .groupBy("rule_id", nullif(col("winner"), col("rule_id")).alias("rival"))
        .agg(count("*").alias("rows"))
        .groupBy("rule_id")
        .agg(
            F.sum(row_count).alias("matched"),
            F.sum(when(col("rival").isNull(), row_count)).alias("won"),
            top_by_weight("rival", "rows")["rival"].alias("shadowed_by"),
        )
    )
    all_rules = join_lookup(rules.select("rule_id"), coverage, ["rule_id"])
    return all_rules.fillna(0, ["matched", "won"])


def suggest_keywords(
    ledger: DataFrame,
    min_length: int = 4,
    min_accounts: int = 3,
    min_agreement_pct: int = 90,
) -> DataFrame:
    """Return description words that reliably predict one category, as candidates for new rules.

    A word must occur in labelled rows of at least ``min_accounts`` accounts, so that one account's
    habit does not become a rule. ``unlabelled_rows`` counts the rows the new rule would categorize.
    """
    row_count = col("rows")
    is_labelled = all_not_null("label")
    keyword_counts = (
        ledger.withColumn("label", category_label())
        .withColumn(
            "keyword", explode(extract_distinct_words("description", min_length))
        )
        .groupBy(
            "keyword", "label", when(is_labelled, col("account_id")).alias("account_id")
        )
        .agg(count("*").alias("rows"))
    )
    keyword_support = keyword_counts.groupBy("keyword").agg(
        count_distinct("account_id").alias("accounts"),
        F.sum(when(is_labelled, row_count).otherwise(0)).alias("labelled_rows"),
        F.sum(when(is_labelled, 0).otherwise(row_count)).alias("unlabelled_rows"),
    )
    top_labels = (
        keyword_counts.groupBy("keyword", "label")
        .agg(F.sum(row_count).alias("agreeing_rows"))
        .groupBy("keyword")
        .agg(top_by_weight("label", "agreeing_rows").alias("top"))
    )
    return (
        join_lookup(
            keyword_support.filter(col("accounts") >= min_accounts),
            top_labels,
            ["keyword"],
        )
        .filter(
            col("top.agreeing_rows") * 100 >= col("labelled_rows") * min_agreement_pct
        )
        .select(
            "keyword",
            "top.label",
            "labelled_rows",
            "top.agreeing_rows",
            "unlabelled_rows",
        )
    )
