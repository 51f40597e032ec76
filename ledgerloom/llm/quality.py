"""Quality filtering by weak supervision, with rule accuracies estimated from rule agreement."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide, when

from ledgerloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from ledgerloom.llm.text_statistics import with_text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function based on the ratio of two columns, usually text statistics.

    Votes good if the ratio is within the ``usual`` range and bad if it is outside the wider
    ``tolerable`` range. Abstains in between, and when the denominator is null or below
    ``min_support``.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_support: int = MIN_WORDS

    def vote(self) -> Column:
        """Return the rule's vote: 1 for good, -1 for bad and 0 to abstain."""
        has_min_support = col(self.denominator) >= self.min_support
        ratio = when(has_min_support, try_divide(self.numerator, self.denominator))
        return (
            when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
            .alias(self.name)
        )


LABELING_RULES = (
    LabelingRule(
        "word_length", "word_chars", "n_words", usual=(4, 7.5), tolerable=(3, 10)
    ),
    LabelingRule(
        "symbols", "n_symbols", "n_words", usual=(0, 0.02), tolerable=(0, 0.1)
    ),
    LabelingRule(
        "letters", "n_letters", "word_chars", usual=(0.9, 1), tolerable=(0.8, 1)
    ),
    LabelingRule(
        "plain_words", "n_plain_words", "n_words", usual=(0.95, 1), tolerable=(0.8, 1)
    ),
    LabelingRule(
        "capitals", "n_upper_words", "n_words", usual=(0, 0.1), tolerable=(0, 0.3)
    ),
    LabelingRule(
        "stop_words",
        "n_stop_words",
        "n_words",
        (0.12, inf),
        (0.04, inf),
        min_support=40,
    ),
    LabelingRule(
        "variety", "n_distinct_words", "n_words", usual=(0.35, 1), tolerable=(0.15, 1)
    ),
    LabelingRule(
        "doubled_words",
        "n_doubled_words",
        "n_words",
        usual=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    LabelingRule(
        "repeated_runs", "n_repeat_words", "n_words", usual=(0, 0.1), tolerable=(0, 0.3)
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), min_support=4
    ),
)


def fit_quality_model(
    docs: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents. No labels are used."""
    return fit_label_model(
        with_text_statistics(docs).select([rule.vote() for rule in rules])
    )


def score_quality(
    docs: DataFrame,
    model: LabelModel | None = None,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the text statistics, the rules' ``votes``, the posterior ``quality`` and filter flags.

    ``base_failed`` marks documents rejected regardless of the votes: fewer than 20 words (including
    null and empty texts), or over 30% of the words in repeated n-grams. Any other document is
    ``kept`` if its quality is at least the threshold, so one negative vote need not reject it.

    If ``model`` is not given, one is first fitted to these documents. Neither pass shuffles
    documents. Duplicate rows are all counted and retained. Output columns overwrite input columns
    of the same name.
    """
    model = model or fit_quality_model(docs, rules)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        with_text_statistics(docs)
        .withColumn("votes", struct([rule.vote() for rule in rules]))
        .withColumn("quality", model.probability(col("votes")))
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )
