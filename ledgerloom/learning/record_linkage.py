"""Record linkage for transactions that are resent without an id and with some fields changed.

1. *Blocking.* An update is compared only with rows that share a blocking key, and among those only
   with the nearest by date or amount. This bounds the candidate count regardless of account size.
2. *Comparison.* Each field of a pair gets an agreement level, as in Fellegi and Sunter (1969).
3. *Weights.* Logistic regression learns a weight per level from updates with a known match. The
   number of agreement patterns is bounded, so it is fitted on pattern counts over all pairs.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    concat,
    datediff,
    desc,
    exp,
    explode,
    floor,
    inline,
    last,
    lit,
    log1p,
    map_from_arrays,
    min_by,
    signum,
    struct,
    try_element_at,
    unix_date,
    xxhash64,
)

from ledgerloom.functions.ledger import normalize_name
from ledgerloom.functions.logic import first_match
from ledgerloom.learning.logistic import fit_logistic
from ledgerloom.operators.sieve import bloom_might_contain
from ledgerloom.schemas import ACCOUNT_KEY, FIELDS
from ledgerloom.skew import join_lookup, preceding_rows_window, union_all
from ledgerloom.workspace import stored

# Each rule is (blocking key fields, sort field used to find the nearest rows within a block).
BLOCKING_RULES = (
    (("description", "amount", "merchant", "category", "txn_type"), "txn_date"),
    (("description", "txn_date", "merchant", "category", "txn_type"), "amount"),
    (("description", "amount"), "txn_date"),
    (("description",), "txn_date"),
    (("merchant", "txn_date"), "amount"),
    (("merchant", "amount"), "txn_date"),
    (("merchant",), "txn_date"),
)

DAY_DIFF_THRESHOLDS = (3, 10, 20, 45)
AMOUNT_DIFF_PERCENT_THRESHOLDS = (5, 15, 30, 60)

# Prior log-odds: a pair that differs in one field is a likely match; one that differs in two is not.
DEFAULT_WEIGHTS = {
    f"changes={count}": 6.0 - 4 * count for count in range(len(FIELDS) + 1)
}
PRIOR_STRENGTH = 0.3


def transaction() -> Column:
    """Return the six transaction fields as a struct, which makes comparisons null-safe."""
    return struct(*FIELDS)


def generate_candidate_pairs(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return candidate ledger rows for each ``update_id``, as ``txn_id``, ``row`` and ``levels``.

    An update has at most three candidates per blocking rule. Rows with equal fields are
    deduplicated to the lowest id. Bloom filters prune the ledger at scan time, so rows that match
    no update are rarely shuffled.
    """
    position_keys = ["block", "position"]
    update_blocks = updates.select("update_id", _blocking_keys())
    ledger_blocks = ledger.select("txn_id", _blocking_keys()).filter(
        bloom_might_contain(update_blocks, "block")
    )
    matched_blocks = join_lookup(
        ledger_blocks, update_blocks.select("block").distinct(), ["block"], "left_semi"
    )
    prev_id, next_id = (
        last("txn_id", ignorenulls=True).over(preceding_rows_window(["block"], [order]))
        for order in (asc("position"), desc("position"))
    )
    neighbors = (
        union_all([matched_blocks, update_blocks])
        .groupBy(*position_keys)
        .agg(F.min("txn_id").alias("txn_id"), F.count("update_id").alias("seekers"))
        .withColumn("nearest", array_compact(array(prev_id, "txn_id", next_id)))
        .filter(col("seekers") > 0)
        .select(*position_keys, "nearest")
    )
    pairs = join_lookup(update_blocks, neighbors, position_keys).select(
        "update_id", explode("nearest").alias("txn_id")
    )
    pairs = stored(pairs.distinct())
    candidate_rows = ledger.filter(bloom_might_contain(pairs, "txn_id"))
    return (
        pairs.join(
            updates.select("update_id", *ACCOUNT_KEY, transaction().alias("version")),
            "update_id",
        )
        .join(
            candidate_rows.select("txn_id", *ACCOUNT_KEY, transaction().alias("row")),
            ["txn_id", *ACCOUNT_KEY],
        )
        .select("update_id", "txn_id", "row", _levels(col("version"), col("row")))
    )


def fit_weights(pairs: DataFrame) -> dict[str, float]:
    """Fit a log-odds weight per agreement level, using the ``right`` column as the match label."""
    patterns = sorted(pairs.groupBy("levels", "right").count().collect())
    level_names = sorted(
        {*DEFAULT_WEIGHTS, *(level for row in patterns for level in row.levels)}
    )
    features = np.array([np.isin(level_names, row.levels) for row in patterns], float)
    weights = fit_logistic(
        features.reshape(-1, len(level_names)),
        np.array([row.right for row in patterns], float),
        np.array([row["count"] for row in patterns], float),
        np.array([DEFAULT_WEIGHTS.get(name, 0.0) for name in level_names]),
        PRIOR_STRENGTH,
    )
    return dict(zip(level_names, weights.round(6).tolist()))


def select_best_matches(pairs: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return the best candidate for each ``update_id``, if its match odds exceed 1.

    Ties are broken by lowest id. ``confidence`` is the candidate's odds normalized over all
    candidates plus the possibility that the update is a new transaction.
    """
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    level_weights = (
        try_element_at(weight_map, col("levels")[i]) for i in range(len(FIELDS) + 1)
    )
    odds = col("odds")
    return (
        pairs.withColumn(
            "odds", exp(sum(coalesce(weight, lit(0.0)) for weight in level_weights))
        )
        .groupBy("update_id")
        .agg(
            min_by(struct("txn_id", "row"), struct(-odds, "txn_id")).alias("best"),
            F.max(odds).alias("odds"),
            F.round(F.max(odds) / (1 + F.sum(odds)), 9).alias("confidence"),
        )
        .filter(odds > 1)
        .select(
            "update_id",
            col("best.txn_id").alias("linked_txn_id"),
            "best.row",
            "confidence",
        )
    )


def _blocking_keys() -> Column:
    """Explode a row into one ``block`` and ``position`` per blocking rule.

    Positions are days or 0.1% amount buckets, which bounds their number regardless of block size.
    """
    amount = col("amount").cast("double")
    positions = {
        "txn_date": unix_date("txn_date").cast("bigint"),
        "amount": floor(signum(amount) * log1p(F.abs(amount) * 100) * 1_000),
    }

    def hash_block_key(rule_index: int, key_fields: tuple[str, ...]) -> Column:
        values = (
            normalize_name(name) if name == "merchant" else name for name in key_fields
        )
        return xxhash64(lit(rule_index), *ACCOUNT_KEY, *values).alias("block")

    return inline(
        array(
            *(
                struct(
                    hash_block_key(rule_index, key_fields),
                    positions[sort_field].alias("position"),
                )
                for rule_index, (key_fields, sort_field) in enumerate(BLOCKING_RULES)
            )
        )
    )


def _levels(update: Column, candidate: Column) -> Column:
    """Return per-field agreement levels (e.g. ``amount=within_5``) and the changed-field count."""

    def fuzzy_match_cases(
        name: str, new: Column, old: Column
    ) -> list[tuple[Column, str]]:
        if name == "txn_date":
            return [
                ((datediff(new, old) * sign).between(0, days), f"{direction}_{days}")
                for sign, direction in ((-1, "earlier"), (1, "later"))
                for days in DAY_DIFF_THRESHOLDS
            ]
        if name == "amount":
            return [(new == -old, "opposite")] + [
                (F.abs(new - old) * 100 <= F.abs(old) * percent, f"within_{percent}")
                for percent in AMOUNT_DIFF_PERCENT_THRESHOLDS
            ]
        return [(normalize_name(new) == normalize_name(old), "same_letters")]

    def compare_field(name: str) -> Column:
        new, old = update[name], candidate[name]
        base_cases = [
            (new == old, "same"),
            (new.isNull() & old.isNull(), "both_missing"),
            (new.isNull() | old.isNull(), "one_missing"),
        ]
        level = first_match(base_cases + fuzzy_match_cases(name, new, old)).otherwise(
            "different"
        )
        return concat(lit(f"{name}="), level)

    num_changes = sum(
        (~update[name].eqNullSafe(candidate[name])).cast("int") for name in FIELDS
    )
    return array(
        *map(compare_field, FIELDS), concat(lit("changes="), num_changes)
    ).alias("levels")
