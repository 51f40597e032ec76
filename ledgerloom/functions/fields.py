"""Derive description, merchant, type and category from the cells of an export row."""

from collections.abc import Iterable, Sequence
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    exists,
    expr,
    get,
    lit,
    regexp_extract,
    transform,
    try_element_at,
)

from ledgerloom import vocabulary
from ledgerloom.functions.logic import any_of, first_match
from ledgerloom.functions.text import (
    normalize_text,
    matches,
    null_if_empty,
    stripped,
    title_case,
)


class MerchantRule(StrEnum):
    """Strategies for extracting a merchant name from a description."""

    FIRST_WORD = "extract_first_word"
    FIRST_TWO_WORDS = "extract_first_two_words"
    UPPERCASE_WORDS = "extract_uppercase_words"
    BEFORE_SEPARATOR = "extract_before_separator"


def uppercase_word_pattern(min_length: int = 1) -> str:
    """Build a Unicode-aware regex for words with an uppercase letter and no lowercase letters."""
    return rf"(?U)(?<!\S)(?=\S*?\p{{Upper}})[^\s\p{{Lower}}\p{{Lt}}]{{{min_length},}}+(?!\S)"


def first_non_null_text(cells: Iterable[Column]) -> Column:
    """Return the first non-null cell, stripped. A blank cell is not skipped and yields ``""``."""
    return stripped(coalesce(*cells))


def description(cells: Iterable[Column]) -> Column:
    """Return the first non-null cell, stripped, or a placeholder if all are null."""
    return coalesce(first_non_null_text(cells), lit(vocabulary.NO_DESCRIPTION))


def first_non_blank_merchant(cells: Iterable[Column]) -> Column:
    """Return the first non-blank merchant cell, stripped, or null if there is none."""
    return coalesce(*(null_if_empty(stripped(cell)) for cell in cells))


def _apply_merchant_rule(text: Column, rule: MerchantRule) -> Column:
    """Apply one extraction rule, returning an empty string if nothing matches."""
    word_pattern = r"(?U)\S++"
    match rule:
        case MerchantRule.FIRST_TWO_WORDS:
            return array_join(F.slice(matches(text, word_pattern), 1, 2), " ")
        case MerchantRule.UPPERCASE_WORDS:
            return array_join(matches(text, uppercase_word_pattern(min_length=3)), " ")
        case MerchantRule.BEFORE_SEPARATOR:
            return stripped(regexp_extract(text, r"\A[^-(\[]*+", 0))
        case _:
            return regexp_extract(text, word_pattern, 0)


def extract_merchant(text: Column, rule: MerchantRule | Column) -> Column:
    """Extract the merchant from a description using a rule or a column of rule names.

    Falls back to the first word if the rule is null, is unknown or matches nothing.
    """
    if isinstance(rule, MerchantRule):
        merchant = _apply_merchant_rule(text, rule)
    else:
        merchant = first_match(
            (rule == member.value, _apply_merchant_rule(text, member))
            for member in MerchantRule
        )
    first_word = _apply_merchant_rule(text, MerchantRule.FIRST_WORD)
    return coalesce(
        null_if_empty(merchant),
        null_if_empty(first_word),
        lit(vocabulary.UNKNOWN_MERCHANT),
    )


def type_of(cell: Column) -> Column:
    """Map a type keyword to ``expense`` or ``income``, ignoring case. Return null if unknown."""
    map_entries = [f"'{word}', 'expense'" for word in vocabulary.EXPENSE_WORDS]
    map_entries += [f"'{word}', 'income'" for word in vocabulary.INCOME_WORDS]
    return try_element_at(expr(f"map({', '.join(map_entries)})"), normalize_text(cell))


def extract_explicit_type(cells: Iterable[Column]) -> Column:
    """Return the first recognized transaction type in the cells, or null."""
    return coalesce(*map(type_of, cells))


def categorize_by_keyword(
    lowered: Column, rules: Iterable[tuple[str, Sequence[str]]]
) -> Column:
    """Return the first label with a keyword that is a substring of the lowercased text, or null."""
    branches = [
        (any_of(map(lowered.contains, keywords)), label)
        for label, keywords in rules
        if keywords
    ]
    return first_match(branches) if branches else lit(None).cast("string")


def suggested_category(lowered: Column) -> Column:
    """Return the category an inferred mapping suggests for a lowercased description, or null."""
    return categorize_by_keyword(lowered, vocabulary.SUGGESTED_CATEGORIES.items())


def builtin_category(lowered: Column) -> Column:
    """Return the built-in fallback category for a lowercased description."""
    category = categorize_by_keyword(lowered, vocabulary.BUILTIN_CATEGORIES.items())
    return category.otherwise(vocabulary.OTHER_CATEGORY)


def normalize_category_rules(rules: Column) -> Column:
    """Drop null-label entries from an array of (label, keywords) and title-case the labels."""
    labelled_rules = F.filter(rules, lambda rule: rule["label"].isNotNull())
    return transform(
        labelled_rules, lambda rule: rule.withField("label", title_case(rule["label"]))
    )


def rule_category(lowered: Column, rules: Column) -> Column:
    """Like ``categorize_by_keyword``, but with per-row rules from ``normalize_category_rules``."""
    matching_rules = F.filter(
        rules,
        lambda rule: exists(
            rule["keywords"], lambda keyword: lowered.contains(keyword)
        ),
    )
    return get(matching_rules, 0)["label"]
