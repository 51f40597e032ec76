"""Multinomial naive Bayes stored as two tables, so labels and tokens need not fit on one node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.ledger import top_by_weight
from ledgerloom.functions.logic import all_not_null
from ledgerloom.skew import full_partition_window, join_lookup, union_all
from ledgerloom.sources.tables import write_dataset
from ledgerloom.workspace import stored

SMOOTHING = 0.1

# Tokens that occur with more than this many labels are "broad"; the rest are "narrow".
NARROW_LABELS = 16

# Size partitions by row count: (token set, label) pairs compress too well for bytes to be a guide.
CANDIDATES_PER_TASK = 250_000


def naive_bayes(examples: DataFrame, unseen: DataFrame, model_dir: str) -> DataFrame:
    """Save the counts from ``examples`` and score ``unseen`` by joining it to the saved tables.

    ``tokens/`` holds token-label co-occurrence counts, and ``labels/`` holds example and token
    counts per label. A row's candidates are the labels seen with any of its tokens. It gets the
    most likely one, with the posterior normalized over the candidates as ``confidence``. A row with
    no known token gets the most frequent label, with confidence 0. Rows with identical tokens are
    scored once.
    """
    grouped_pairs = examples.select("label", explode("tokens").alias("token")).groupBy(
        "token", "label"
    )
    label_totals = examples.groupBy("label").agg(
        count("*").alias("examples"), F.sum(size("tokens")).alias("all_tokens")
    )
    token_counts = write_dataset(grouped_pairs.count(), f"{model_dir}/tokens").rows
    label_stats = write_dataset(label_totals, f"{model_dir}/labels").rows

    most_frequent_label = label_stats.agg(
        top_by_weight("label", "examples")["label"]
    ).scalar()
    predictions = _predict_labels(
        unseen.select("tokens").distinct(), token_counts, label_stats
    )
    return join_lookup(unseen, predictions, ["tokens"]).withColumns(
        {
            "predicted": coalesce("predicted", most_frequent_label),
            "confidence": coalesce("confidence", lit(0.0)),
        }
    )


def _predict_labels(
    token_sets: DataFrame, token_counts: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Predict a label and confidence for each token set that has a known token.

    All tokens never seen with a label contribute equally to its score, so scoring needs only the
    observed token-label pairs and the number of known tokens. Sets with the same known-token count
    and the same broad tokens form a *group*, and their scores differ only for the few labels of
    their narrow tokens. All other labels are therefore scored once per group and joined to each
    set as a single row holding the best label and the summed odds.

    Token sets are repartitioned according to the estimated number of candidate labels.
    """
    weight = log1p(col("count") / SMOOTHING).cast("decimal(20,12)").alias("weight")
    weights = token_counts.select("token", "label", weight)
    group_keys = ["broad", "known"]
    split_sets = stored(_split_tokens_by_label_count(token_sets, token_counts))
    num_partitions = _estimate_num_partitions(split_sets, label_stats)
    vocab_size = token_counts.agg(count_distinct("token")).scalar()

    def with_score(evidence: DataFrame) -> DataFrame:
        log_normalizer = col("known") * log(col("all_tokens") + SMOOTHING * vocab_size)
        score = log("examples") + col("evidence") - log_normalizer
        return join_lookup(evidence, label_stats, ["label"]).withColumn("score", score)

    groups = split_sets.select(*group_keys).distinct()
    group_scores = _best_and_odds(
        with_score(_broad_evidence(groups, weights)), group_keys
    )
    set_scores = with_score(_narrow_evidence(split_sets, weights, num_partitions))
    entries = union_all(
        [set_scores, join_lookup(split_sets, group_scores, group_keys)]
    ).filter(all_not_null("score"))
    predictions = _best_and_odds(
        entries.repartition(num_partitions, "set_id"), ["set_id"]
    ).join(split_sets, "set_id")
    confidence = least(1 / col("odds"), lit(1.0)).alias("confidence")
    return predictions.select("tokens", col("label").alias("predicted"), confidence)


def _split_tokens_by_label_count(
    token_sets: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Split each set into ``broad`` and ``narrow`` tokens, with their total count as ``known``.

    ``reach`` is the sum of the label counts of the narrow tokens.
    """

    def collect_tokens_where(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("token"))))

    is_broad = col("count") > NARROW_LABELS
    exploded_df = token_sets.withColumn("token", explode("tokens"))
    return (
        join_lookup(exploded_df, token_counts.groupBy("token").count(), ["token"])
        .groupBy("tokens")
        .agg(
            collect_tokens_where(is_broad).alias("broad"),
            collect_tokens_where(~is_broad).alias("narrow"),
            F.sum(when(~is_broad, col("count")).otherwise(0)).alias("reach"),
        )
        .withColumns(
            {
                "known": size(array_union("broad", "narrow")),
                "set_id": monotonically_increasing_id(),
            }
        )
    )


def _estimate_num_partitions(split_sets: DataFrame, label_stats: DataFrame) -> int:
    """Estimate the partition count, counting each candidate label once per broad token."""
    num_candidates = least("reach", lit(label_stats.count())) * greatest(
        size("broad"), lit(1)
    )
    num_rows = split_sets.agg(F.sum(num_candidates + 1)).first()[0] or 0
    return max(
        num_rows // CANDIDATES_PER_TASK + 1,
        split_sets.sparkSession.sparkContext.defaultParallelism,
    )


def _broad_evidence(groups: DataFrame, weights: DataFrame) -> DataFrame:
    return (
        groups.withColumn("token", explode("broad"))
        .join(weights, "token")
        .groupBy(*groups.columns, "label")
        .agg(F.sum("weight").alias("evidence"), lit(1.0).alias("odds"))
    )


def _narrow_evidence(
    split_sets: DataFrame, weights: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum all evidence for the labels of narrow tokens; ``odds`` excludes the group's contribution.

    Sets with no broad token skip the second join, where they would cause skew on the label key.
    """
    candidate_keys = ["set_id", "known", "label"]
    has_broad = size("broad") > 0
    narrow_sum = col("narrow_evidence")
    broad_sum = F.sum("weight")
    narrow_tokens = (
        weights.groupBy("token").count().filter(col("count") <= NARROW_LABELS)
    )
    weights_by_token = stored(
        join_lookup(weights, narrow_tokens, ["token"], "left_semi")
        .groupBy("token")
        .agg(collect_list(struct("label", "weight")).alias("weights"))
    )

    def generate_candidates(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("token", explode("narrow"))
            .join(weights_by_token, "token")
            .repartition(num_partitions, "set_id")
            .select("set_id", "known", "broad", inline("weights"))
            .groupBy(*candidate_keys, "broad")
            .agg(F.sum("weight").alias("narrow_evidence"))
        )

    narrow_only_df = generate_candidates(split_sets.filter(~has_broad)).withColumns(
        {"evidence": narrow_sum, "odds": lit(1.0)}
    )
    return (
        generate_candidates(split_sets.filter(has_broad))
        .withColumn("token", explode("broad"))
        .join(weights, ["token", "label"], "left")
        .repartition(num_partitions, "set_id")
        .groupBy(*candidate_keys, narrow_sum)
        .agg(
            (narrow_sum + coalesce(broad_sum, lit(0))).alias("evidence"),
            when(broad_sum.isNull(), 1.0).otherwise(-expm1(-narrow_sum)).alias("odds"),
        )
        .unionByName(narrow_only_df.drop("broad"))
    )


def _best_and_odds(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's best ``label`` and ``score``, and total ``odds`` relative to that label."""
    score = col("score")
    relative_odds = col("odds") * exp(
        score - F.max(score).over(full_partition_window(keys, ["label"]))
    )
    return (
        entries.withColumn("odds", relative_odds)
        .groupBy(*keys)
        .agg(
            top_by_weight("label", "score")["label"].alias("label"),
            F.max(score).alias("score"),
            F.sum("odds").alias("odds"),
        )
    )
