"""Aggregate votes from noisy labeling rules without ground truth (Dawid and Skene, 1979).

Each row has a latent class, good or bad. Each rule has a separate accuracy per class, rules are
conditionally independent given the class, and abstentions carry no information.
Expectation-maximization (EM) estimates the accuracies that best explain the observed agreement.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote combination, and there are up to 3 ** num_rules of them.
MAX_RULES = 12

# Priors and their weight in pseudo-votes. They break the symmetry between the two classes and
# prevent accuracies of 0 or 1 on small datasets.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_RATE = 0.7
PRIOR_PSEUDOCOUNT = 2.0

TOLERANCE = 1e-9
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_bad: Mapping[str, float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given a struct of votes by rule."""
        log_odds = lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, good_accuracy in self.accuracy_on_good.items():
            good_weight, bad_weight = _vote_log_odds(
                good_accuracy, self.accuracy_on_bad[rule]
            )
            log_odds += (
                when(votes[rule] == GOOD, float(good_weight))
                .when(votes[rule] == BAD, float(bad_weight))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def _vote_log_odds(good_accuracy, bad_accuracy):
    """Return the contributions of a GOOD vote and a BAD vote to the log odds that a row is good."""
    return np.log(good_accuracy / (1 - bad_accuracy)), np.log(
        (1 - good_accuracy) / bad_accuracy
    )


def fit_label_model(votes_df: DataFrame) -> LabelModel:
    """Fit the model on all rows of a DataFrame with one vote column per rule.

    Spark counts each vote combination in a single pass; EM then runs on the driver on those counts.
    """
    rules = votes_df.columns
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can be combined, not {len(rules)}")
    histogram = np.array(sorted(votes_df.groupBy(*rules).count().collect()), float)
    histogram = histogram.reshape(-1, len(rules) + 1)
    voted_good = histogram[:, :-1] == GOOD
    voted_bad = histogram[:, :-1] == BAD
    counts = histogram[:, -1]
    voted = voted_good | voted_bad

    def smooth_rate(successes, trials, prior: float):
        return (successes + prior * PRIOR_PSEUDOCOUNT) / (trials + PRIOR_PSEUDOCOUNT)

    # Initialize from the filter this model replaces: a row is good if no rule votes BAD.
    posterior = (~voted_bad.any(axis=1)).astype(float)
    for _ in range(MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_rate = smooth_rate(good_counts.sum(), counts.sum(), PRIOR_GOOD_RATE)
        good_accuracy = smooth_rate(
            good_counts @ voted_good, good_counts @ voted, PRIOR_ACCURACY
        )
        bad_accuracy = smooth_rate(
            bad_counts @ voted_bad, bad_counts @ voted, PRIOR_ACCURACY
        )
        good_weights, bad_weights = _vote_log_odds(good_accuracy, bad_accuracy)
        log_odds = (
            np.log(good_rate / (1 - good_rate))
            + voted_good @ good_weights
            + voted_bad @ bad_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=TOLERANCE):
            break
    return LabelModel(
        float(good_rate),
        dict(zip(rules, good_accuracy.tolist())),
        dict(zip(rules, bad_accuracy.tolist())),
    )
