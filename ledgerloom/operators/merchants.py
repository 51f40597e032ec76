"""Canonicalize merchant names and infer their categories using data from all accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    sequence,
    substr,
    substring,
    when,
)

from ledgerloom.functions.ledger import (
    category_label,
    top_by_weight,
    merchant_name,
    normalize_name,
)
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.components import connected_components
from ledgerloom.skew import join_lookup
from ledgerloom.workspace import checkpoint_dataframe


def _build_deletion_edges(names: DataFrame, min_letters: int) -> DataFrame:
    """Build edges from each normalized name (``core``) to those with one extra letter.

    Each name is joined on its single-letter deletions, so the cost grows with the total number of
    letters and no pairwise comparison is needed.
    """
    normalized_names = (
        names.select("core").filter(length("core") >= min_letters).distinct()
    )
    position = col("at")
    deletion_variant = concat(
        substring("core", 1, position - 1), substr("core", position + 1)
    )
    deletions = (
        normalized_names.filter(length("core") > min_letters)
        .withColumn("at", explode(sequence(lit(1), length("core"))))
        .select(deletion_variant.alias("source"), col("core").alias("target"))
    )
    return join_lookup(
        deletions,
        normalized_names.withColumnRenamed("core", "source"),
        ["source"],
        "left_semi",
    )


def cluster_merchant_names(ledger: DataFrame, min_letters: int = 8) -> DataFrame:
    """Map each merchant spelling to the most frequent one in its cluster, as ``canonical``.

    Two names are linked if their lowercase letters match, or if deleting one letter from one gives
    the other and leaves at least ``min_letters``. Clusters are the connected components.
    """
    names = checkpoint_dataframe(
        ledger.filter(all_not_null("merchant"))
        .groupBy("merchant")
        .agg(count("*").alias("rows"))
        .withColumn("core", normalize_name("merchant"))
    )
    components = connected_components(_build_deletion_edges(names, min_letters))
    # A name without letters is its own cluster key, which cannot collide with a normalized name.
    cluster_key = when(col("core") == "", col("merchant")).otherwise(
        coalesce("component", "core")
    )
    clustered_names = join_lookup(
        names, components.withColumnRenamed("node", "core"), ["core"]
    ).select("merchant", "rows", cluster_key.alias("group"))
    clusters = clustered_names.groupBy("group").agg(
        top_by_weight("merchant", "rows")["merchant"].alias("canonical"),
        count("*").alias("spellings"),
        F.sum("rows").alias("transactions"),
    )
    return join_lookup(clustered_names, clusters, ["group"]).drop("rows", "group")


def with_canonical_merchants(ledger: DataFrame, name_clusters: DataFrame) -> DataFrame:
    """Replace each merchant with its canonical name, leaving unmatched names unchanged."""
    return (
        join_lookup(ledger, name_clusters.select("merchant", "canonical"), ["merchant"])
        .withColumn("merchant", coalesce("canonical", "merchant"))
        .drop("canonical")
    )


def fill_categories_by_merchant(ledger: DataFrame) -> DataFrame:
    """Propose a category for each uncategorized row: the one most accounts use for its merchant.

    Each account votes once per category, so repeated rows or one large account cannot dominate.
    """
    transactions = ledger.select(
        "txn_id",
        "account_id",
        merchant_name().alias("name"),
        category_label().alias("proposed"),
    )
    top_categories = (
        transactions.groupBy("name", "proposed")
        .agg(count_distinct("account_id").alias("votes"))
        .groupBy("name")
        .agg(
            when(all_not_null("name"), top_by_weight("proposed", "votes")).alias(
                "favourite"
            )
        )
    )
    uncategorized = transactions.filter(col("proposed").isNull()).select(
        "txn_id", "name"
    )
    return join_lookup(uncategorized, top_categories, ["name"]).select(
        "txn_id",
        "favourite.proposed",
        coalesce("favourite.votes", lit(0)).alias("votes"),
    )
