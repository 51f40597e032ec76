"""Score how anomalous a transaction is for its account, using four components.

The model consists of three aggregate tables: per account, per account and category, and per account
and merchant. It is fitted with aggregations and applied with joins, so it scales with the ledger
and is never collected to the driver. Each component is a surprisal in nats, 0 for typical rows:

- ``amount``: deviation from what the account usually pays that merchant. With little merchant
  history, the estimate shrinks toward the category's, which in turn shrinks toward the account's.
- ``merchant``, ``category``: how much rarer they are than those of the account's typical row.
- ``timing``: an unusual weekday for the account, or an unusual day of month for the merchant.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    cos,
    count_if,
    dayofmonth,
    get,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    rint,
    sin,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from ledgerloom.functions.ledger import category_label, merchant_name, normalize_name
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.functions.text import null_if_empty
from ledgerloom.schemas import ACCOUNT_KEY
from ledgerloom.skew import join_lookup
from ledgerloom.sources.tables import write_dataset

SCORE_COMPONENTS = ("amount", "merchant", "category", "timing")

# Prior mean and variance of log amounts, and the variance floor.
_PRIOR_MEAN = 3.5
_PRIOR_VARIANCE = 2.0
_MIN_VARIANCE = 0.01
# Log amounts are heavy-tailed, so they are modelled with a Student's t distribution.
_DEGREES_OF_FREEDOM = 8
_WEEKDAYS = range(7)


@dataclass(frozen=True)
class AnomalyModel:
    """The fitted model: one table per level, with aggregates in a struct named ``of_<level>``."""

    accounts: DataFrame
    categories: DataFrame
    merchants: DataFrame


def _extract_features(ledger: DataFrame) -> DataFrame:
    angle = dayofmonth("txn_date") * (2 * math.pi / 31)
    return ledger.select(
        "txn_id",
        "account_id",
        category_label().alias("category"),
        null_if_empty(normalize_name(merchant_name())).alias("merchant"),
        log1p(F.abs("amount").cast("double")).alias("size"),
        weekday("txn_date").alias("weekday"),
        cos(angle).alias("x"),
        sin(angle).alias("y"),
    )


def _aggregate_level_stats(
    features: DataFrame, level: str, *extra_aggs: Column
) -> DataFrame:
    keys = ACCOUNT_KEY if level == "account" else (*ACCOUNT_KEY, level)
    log_amount = col("size")
    stats = struct(
        F.count("*").alias("rows"),
        F.count(log_amount).alias("sizes"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
        *extra_aggs,
    )
    return (
        features.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(stats.alias(f"of_{level}"))
    )


def fit_anomaly_model(ledger: DataFrame, model_dir: str) -> AnomalyModel:
    """Fit per-account statistics, write them to ``model_dir`` and return the reloaded model."""
    features = _extract_features(ledger)

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return write_dataset(df, f"{model_dir}/{name}").rows

    def compute_mean_log_count(df: DataFrame, level: str) -> DataFrame:
        row_count = col(f"of_{level}.rows")
        weighted_mean = F.sum(row_count * log(row_count)) / F.sum(row_count)
        return df.groupBy(*ACCOUNT_KEY).agg(weighted_mean.alias(f"typical_{level}"))

    day_aggs = (
        F.count("x").alias("days"),
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
    )
    weekday_counts = array(*(count_if(col("weekday") == day) for day in _WEEKDAYS))
    categories = save_table("categories", _aggregate_level_stats(features, "category"))
    merchants = save_table(
        "merchants", _aggregate_level_stats(features, "merchant", *day_aggs)
    )
    accounts = (
        _aggregate_level_stats(
            features, "account", day_aggs[0], weekday_counts.alias("weekdays")
        )
        .join(compute_mean_log_count(categories, "category"), *ACCOUNT_KEY, "left")
        .join(compute_mean_log_count(merchants, "merchant"), *ACCOUNT_KEY, "left")
    )
    return AnomalyModel(save_table("accounts", accounts), categories, merchants)


def _with_amount_moments(df: DataFrame, self_count: int) -> DataFrame:
    """Add the log amount's ``mean`` and ``variance``, with each parent level as a one-row prior."""
    log_amount = col("size")
    mean = col("mean")
    variance = col("variance")
    df = df.withColumns({"mean": lit(_PRIOR_MEAN), "variance": lit(_PRIOR_VARIANCE)})
    for level in ("account", "category", "merchant"):
        stats = col(f"of_{level}")
        count = stats["sizes"] - self_count + 1
        first_moment = try_divide(
            stats["size_sum"] - self_count * log_amount + mean, count
        )
        second_moment = try_divide(
            stats["size_squares"]
            - self_count * log_amount * log_amount
            + variance
            + mean * mean,
            count,
        )
        df = df.withColumns(
            {
                "mean": coalesce(first_moment, mean),
                "variance": coalesce(
                    second_moment - first_moment * first_moment, variance
                ),
            }
        )
    return df


def _clip_at_zero(surprisal: Column) -> Column:
    return greatest(surprisal, lit(0.0))


def _timing_surprisal(self_count: int) -> Column:
    account = col("of_account")
    merchant = col("of_merchant")
    weekday_count = get(account["weekdays"], col("weekday")) - self_count + 1
    by_weekday = -log(
        weekday_count * len(_WEEKDAYS) / (account["days"] - self_count + len(_WEEKDAYS))
    )
    # Day of month is cyclic; its mean on the unit circle parameterizes a wrapped Cauchy density.
    x, y = (
        (merchant[axis] - self_count * col(axis)) / (merchant["days"] - self_count + 2)
        for axis in "xy"
    )
    squared_distance = F.pow(col("x") - x, 2) + F.pow(col("y") - y, 2)
    by_day_of_month = log(try_divide(squared_distance, 1 - x * x - y * y))
    return _clip_at_zero(by_weekday) + _clip_at_zero(by_day_of_month)


def score_transactions(
    ledger: DataFrame, model: AnomalyModel, fitted_on_these: bool
) -> DataFrame:
    """Return each row's ``score``, its four components, and the largest one's name as ``reason``.

    Set ``fitted_on_these`` when scoring the training data. Rows are then scored leave-one-out, so
    an outlier cannot mask itself. Null fields contribute 0 to the score.
    """
    self_count = int(fitted_on_these)
    df = join_lookup(
        _extract_features(ledger), model.categories, (*ACCOUNT_KEY, "category")
    )
    df = join_lookup(df, model.merchants, (*ACCOUNT_KEY, "merchant"))
    df = _with_amount_moments(join_lookup(df, model.accounts, ACCOUNT_KEY), self_count)

    def rarity_surprisal(level: str) -> Column:
        other_count = coalesce(col(f"of_{level}.rows") - self_count, lit(0))
        return when(all_not_null(level), col(f"typical_{level}") - log1p(other_count))

    squared_z = F.pow(col("size") - col("mean"), 2) / (col("variance") + _MIN_VARIANCE)
    surprisals = {
        "amount": (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(squared_z / _DEGREES_OF_FREEDOM),
        "merchant": rarity_surprisal("merchant"),
        "category": rarity_surprisal("category"),
        "timing": _timing_surprisal(self_count),
    }
    # Round so that scores do not depend on the floating-point summation order of the aggregates.
    rounded = transform(
        array(*(surprisals[name] for name in SCORE_COMPONENTS)),
        lambda surprisal: rint(_clip_at_zero(surprisal) * 1e6) / 1e6,
    )
    components = {name: col("surprises")[i] for i, name in enumerate(SCORE_COMPONENTS)}
    max_surprisal = nullif(array_max("surprises"), lit(0.0))
    return df.withColumn("surprises", rounded).select(
        "txn_id",
        "account_id",
        sum(components.values()).alias("score"),
        first_match(
            (value == max_surprisal, name) for name, value in components.items()
        ).alias("reason"),
        *(value.alias(f"{name}_surprise") for name, value in components.items()),
    )
