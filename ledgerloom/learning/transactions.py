"""Predict a transaction's category and type from its text and amount.

Models are trained on rows loaded before a cutoff, so that accuracy is measured on held-out rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnull,
    lit,
    log2,
    when,
)

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.functions.ledger import category_label
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.text import normalize_text, extract_distinct_words
from ledgerloom.learning.classifier import (
    ClassificationResult,
    train_and_score,
    feature_token,
    binary_logistic_learner,
)
from ledgerloom.learning.naive_bayes import naive_bayes


def transaction_tokens() -> Column:
    """Tokenize the description and merchant, and add a token for the amount's order of magnitude.

    The sign is ignored because it only reflects the account's sign convention.
    """
    amount_bucket = coalesce(floor(log2(F.abs("amount").cast("double") + 1)), lit(-1))
    words = extract_distinct_words(concat_ws(" ", "description", "merchant"))
    return concat(words, array(feature_token("size", amount_bucket)))


def learn_categories(
    ledger: DataFrame, cutoff: datetime, output_dir: str
) -> ClassificationResult:
    """Train on categorized rows loaded before ``cutoff`` and predict categories from then on."""
    is_history = col("loaded_at") < timestamp_ntz_literal(cutoff)
    columns = (
        "txn_id",
        transaction_tokens().alias("tokens"),
        category_label().alias("label"),
    )
    examples = ledger.filter(is_history).select(*columns).filter(all_not_null("label"))
    unseen = ledger.filter(~is_history).select(*columns)
    return train_and_score(examples, unseen, output_dir, naive_bayes, default=None)


def learn_missing_types(
    ledger: DataFrame, cutoff: datetime, output_dir: str
) -> ClassificationResult:
    """Classify every row with a null type as income or expense.

    Labelled rows loaded at or after ``cutoff`` are also scored and flagged ``is_test``. Income is
    rare, so class weights are balanced.
    """
    is_history = col("loaded_at") < timestamp_ntz_literal(cutoff)
    normalized_type = normalize_text("txn_type")
    df = ledger.withColumn(
        "label", when(normalized_type.isin("expense", "income"), normalized_type)
    )
    columns = (
        "txn_id",
        all_not_null("label").alias("is_test"),
        transaction_tokens().alias("tokens"),
        "label",
    )
    examples = df.filter(is_history & all_not_null("label")).select(*columns)
    unseen = df.filter(
        isnull("txn_type") | (~is_history & all_not_null("label"))
    ).select(*columns)
    learner = binary_logistic_learner("expense", "income")
    return train_and_score(examples, unseen, output_dir, learner, default="expense")
