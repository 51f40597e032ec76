"""Weighted data mixing, with token budgets allocated over a hierarchy of domains and languages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.llm.texts import pack_row_struct
from ledgerloom.skew import (
    full_partition_window,
    join_lookup,
    compute_bucket_offsets,
    cumulative_window,
)
from ledgerloom.workspace import stored

# Sum weights as decimals so that budgets do not depend on row order.
_WEIGHT_TYPE = "decimal(24,9)"


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    ``levels`` lists the hierarchy columns, top level first. ``weights`` maps a node's path to its
    weight relative to its siblings; unlisted nodes use ``default_weight``, and a weight of 0
    excludes a node. The total budget is ``tokens`` if set, otherwise ``corpus_share`` times the
    corpus token count. Each leaf is sampled for at most ``max_epochs`` epochs.
    """

    weights: Mapping[tuple[str | None, ...], float]
    levels: Sequence[str] = ("domain", "lang", "source")
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        numeric_settings = [
            self.default_weight,
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if min(*numeric_settings, *self.weights.values()) < 0:
            raise ValueError("Weights, budgets and epochs cannot be negative")
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                f"Each path must name a node of the tree {tuple(self.levels)}"
            )

    @property
    def path(self) -> list[str]:
        """Internal column aliases for the hierarchy levels."""
        return [f"level_{depth}" for depth in range(len(self.levels))]

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` on each row's path."""
        weight = when(lit(False), None)
        for path, value in self.weights.items():
            if len(path) == depth:
                conditions = (
                    col(level).eqNullSafe(name) for level, name in zip(self.path, path)
                )
                weight = weight.when(reduce(and_, conditions), float(value))
        return weight.otherwise(float(self.default_weight)).cast(_WEIGHT_TYPE)


def word_count(text: Column | str = "text") -> Column:
    """Count words, as an approximation for when token counts are unavailable."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def build_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample the mixture, returning one row per document and zero-based ``epoch``.

    ``docs`` must contain ``doc_id``, ``n_tokens`` and the configured level columns. Each leaf is
    sampled epoch by epoch, in a different seeded order each time, until its budget is reached. The
    document that reaches the budget is included, so a leaf overshoots by less than one document.

    Null is a regular value at every level. A null or negative ``n_tokens`` counts as 0, and a leaf
    with no tokens produces no rows. Rows with the same leaf and ``doc_id`` (including null) all
    count toward the budget and are sampled together. Other columns are passed through, but an
    existing ``epoch`` column is overwritten.

    The sampling plan has one row per leaf, so the documents themselves are never sorted.
    """
    leaf_cutoffs = _with_sampling_cutoff(
        stored(_select_document_sizes(docs, config)), config
    )
    rows = docs.drop("epoch")
    rows = rows.select(pack_row_struct(rows), "doc_id", *_path_columns(config))
    in_partial_epoch = coalesce(_sampling_key(config) <= col("last_lot"), lit(False))
    num_epochs = col("full_epochs") + in_partial_epoch.cast("int")
    return (
        join_lookup(rows, stored(leaf_cutoffs), config.path)
        .select(
            "row",
            explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1))).alias(
                "epoch"
            ),
        )
        .select("row.*", "epoch")
    )


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``documents`` and ``tokens`` counts and its allocated ``budget``."""
    budgets = _allocate_budgets(_select_document_sizes(docs, config), config)
    return budgets.withColumnsRenamed(dict(zip(config.path, config.levels)))


def _path_columns(config: MixtureConfig) -> list[Column]:
    return [col(level).alias(name) for level, name in zip(config.levels, config.path)]


def _select_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    size = greatest(col("n_tokens").cast("bigint"), lit(0))
    return docs.select("doc_id", *_path_columns(config), size.alias("size"))


def _allocate_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down, capping each node at its subtree's capacity.

    A node's shortfall is redistributed to its siblings in proportion to their weights. Only when
    all of them are at capacity does the remainder go to the parent's siblings.
    """
    path = config.path
    is_included = reduce(
        and_, (config.weight_at(depth + 1) > 0 for depth in range(len(path)))
    )
    capacity = when(
        is_included, floor(col("tokens") * float(config.max_epochs))
    ).otherwise(0)
    leaves = stored(
        doc_sizes.groupBy(*path)
        .agg(count("*").alias("documents"), F.sum("size").alias("tokens"))
        .withColumn("capacity", capacity)
    )
    default_budget = F.sum("tokens") * float(config.corpus_share)
    node_budgets = leaves.agg(
        coalesce(lit(config.tokens), default_budget).alias("budget")
    )
    for depth in range(1, len(path) + 1):
        children = (
            leaves.filter(col("capacity") > 0)
            .groupBy(*path[:depth])
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("weight", config.weight_at(depth))
        )
        rates = _tokens_per_weight(children, node_budgets, path[: depth - 1])
        allocation = least("capacity", col("rate") * col("weight"))
        node_budgets = join_lookup(children, rates, path[: depth - 1]).select(
            *path[:depth], allocation.alias("budget")
        )
    budget = coalesce(F.round("budget").cast("bigint"), lit(0)).alias("budget")
    return join_lookup(leaves, node_budgets, path).select(
        *path, "documents", "tokens", budget
    )


def _tokens_per_weight(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each parent's water-filling ``rate``, in tokens per unit of child weight.

    At this rate the children, each capped at its capacity, use up the parent's budget. Children
    saturate in order of capacity per weight. Assuming that exactly those before a given child are
    saturated gives a lower bound on the rate, and the largest such bound is the true rate.
    Children with the same capacity and weight are aggregated first.
    """
    child_groups = children.groupBy(*keys, "capacity", "weight").count()
    capacity = col("capacity") * col("count")
    weight = col("weight") * col("count")
    order = [col("capacity").cast("double") / col("weight"), "weight"]
    saturated_tokens = F.sum(capacity).over(cumulative_window(keys, order)) - capacity
    saturated_weight = F.sum(weight).over(cumulative_window(keys, order)) - weight
    rate = (col("budget") - saturated_tokens) / (
        F.sum(weight).over(full_partition_window(keys, order)) - saturated_weight
    )
    candidate_rates = join_lookup(child_groups, parents, keys).select(
        *keys, rate.alias("rate")
    )
    return candidate_rates.groupBy(*keys).agg(F.max("rate").alias("rate"))


def _sampling_key(config: MixtureConfig) -> Column:
    """Return the seeded hash that orders documents within a leaf's final, partial epoch."""
    return xxhash64(lit(config.seed), "full_epochs", "doc_id")


def _with_sampling_cutoff(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the cutoff key (``last_lot``) of its partial epoch.

    For a leaf with n documents, the sampling keys are split into about sqrt(n) range buckets.
    Bucket totals locate the bucket in which the budget is reached, and only that one is sorted.
    """
    path = config.path
    leaves = stored(
        _allocate_budgets(doc_sizes, config)
        .filter(col("budget") > 0)
        .select(
            *path,
            expr("budget div tokens").cast("int").alias("full_epochs"),
            (col("budget") % col("tokens")).alias("rest"),
            (63 - floor(log2("documents") / 2)).cast("int").alias("band_shift"),
        )
    )
    bucketed_docs = (
        join_lookup(doc_sizes, leaves, path)
        .filter(col("rest") > 0)
        .withColumn("lot", _sampling_key(config))
        .withColumn("band", expr("shiftright(lot, band_shift)"))
    )
    remaining_tokens = col("rest") - col("before_band")
    cutoff_buckets = (
        compute_bucket_offsets(
            bucketed_docs, path, col("size"), F.max("rest").alias("rest")
        )
        .filter(remaining_tokens.between(1, col("in_band")))
        .select(*path, "band", remaining_tokens.alias("needed"))
    )
    cutoff_keys = (
        join_lookup(bucketed_docs, stored(cutoff_buckets), [*path, "band"])
        .filter(col("needed").isNotNull())
        .withColumn("read", F.sum("size").over(cumulative_window(path, ["lot"])))
        .filter(col("read") >= col("needed"))
        .groupBy(*path)
        .agg(F.min("lot").alias("last_lot"))
    )
    return join_lookup(leaves.select(*path, "full_epochs"), cutoff_keys, path)
