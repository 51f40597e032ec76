"""Segmenting accounts by how their spending is spread over categories.

An account's *profile* is each label's share of its labelled spend. Labels are an open vocabulary,
so profiles, centres and distances are kept as rows per label. Only k-means itself sees vectors:
sparse ones, with a dimension for every label.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.ledger import category_label, top_by_weight, total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.schemas import ACCOUNT_KEY
from ledgerloom.skew import join_lookup, rank_bucketed
from ledgerloom.sources.tables import write_dataset
from ledgerloom.workspace import resolve_output_folder, stored

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3


def compute_spending_shares(ledger: DataFrame) -> DataFrame:
    """Each account's ``spend`` and ``share`` of every ``label`` that it spent anything on."""
    spend = (
        filter_explicit_expenses(ledger)
        .withColumn("label", category_label())
        .filter(all_not_null("label") & (col("amount") > 0))
        .groupBy("account_id", "label")
        .agg(total("amount").alias("spend"))
    )
    accounts = spend.groupBy("account_id").agg(
        F.sum("spend").cast("double").alias("whole")
    )
    share = (col("spend") / col("whole")).alias("share")
    return join_lookup(spend, accounts, ACCOUNT_KEY).select(*spend.columns, share)


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Each account's sparse ``vector``, and a hash of it as ``profile``.

    SQL has no constructor for sparse vectors, so they are written in the layout that MLlib stores.
    """
    labels = stored(shares.select("label").distinct())
    numbered = rank_bucketed(labels, (), pmod(xxhash64("label"), 4096), ["label"])
    entries = col("entries")
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(labels.count()).alias("size"),
        entries["at"].alias("indices"),
        entries["share"].alias("values"),
    )
    rows = (
        join_lookup(shares, numbered, ["label"])
        .withColumn("at", col("place") - 1)
        .groupBy("account_id")
        .agg(sort_array(collect_list(struct("at", "share"))).alias("entries"))
        .select(
            "account_id", xxhash64(entries).alias("profile"), vector.alias("vector")
        )
    )
    path = resolve_output_folder(shares.sparkSession)
    rows.write.parquet(path)
    schema = rows.drop("vector").schema.add("vector", VectorUDT())
    return shares.sparkSession.read.schema(schema).parquet(path)


def _has_distinct_vectors() -> Column:
    return F.min("profile") < F.max("profile")


def _assign_segments(vectors: DataFrame, segments: int, seed: int) -> DataFrame:
    """Run k-means, and give each segment that it leaves empty one vector from a mixed segment."""
    if not vectors.agg(_has_distinct_vectors()).first()[0]:
        return vectors.withColumn("segment", lit(0))
    k_means = KMeans(k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
    model = k_means.setFeaturesCol("vector").setPredictionCol("segment").fit(vectors)
    members = model.transform(vectors)
    for unused in (
        at for at, size in enumerate(model.summary.clusterSizes) if size == 0
    ):
        spare = (
            members.groupBy("segment")
            .agg(when(_has_distinct_vectors(), F.max("profile")).alias("spare"))
            .agg(F.max("spare"))
            .first()[0]
        )
        if spare is None:
            break
        moved = when(col("profile") == spare, unused).otherwise(col("segment"))
        members = members.withColumn("segment", moved)
    return members


def _compute_centroid_distances(shares: DataFrame, centres: DataFrame) -> DataFrame:
    """Each account's distance to its centre, over its own labels and those that it lacks."""
    mean = col("mean_share")
    whole_centres = centres.groupBy("segment").agg(
        F.sum(mean * mean).alias("all_squares"), count("*").alias("all_labels")
    )
    accounts = (
        join_lookup(shares, centres, ["segment", "label"])
        .groupBy("account_id", "segment")
        .agg(
            top_by_weight("label", "spend")["label"].alias("top_label"),
            F.sum(F.pow(col("share") - mean, 2)).alias("differences"),
            F.sum(mean * mean).alias("own_squares"),
            count("*").alias("own_labels"),
        )
    )
    lacking = expr(
        "if(own_labels < all_labels, greatest(all_squares - own_squares, 0), 0)"
    )
    distance = sqrt(col("differences") + lacking).alias("distance")
    return join_lookup(accounts, whole_centres, ["segment"]).select(
        "account_id", "top_label", "segment", distance
    )


def cluster_accounts(
    ledger: DataFrame, output_dir: str, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Give every account with labelled spend a ``segment`` and its ``distance`` to the centre.

    A centre is its segment's mean profile. ``centres/`` holds a row per segment and label.
    """
    shares = stored(compute_spending_shares(ledger))
    members = _assign_segments(_build_feature_vectors(shares), segments, seed).select(
        "account_id", "segment"
    )
    shares = join_lookup(shares, members, ACCOUNT_KEY)

    sizes = members.groupBy("segment").agg(count("*").alias("accounts"))
    sums = shares.groupBy("segment", "label").agg(F.sum("share").alias("share"))
    centres = join_lookup(sums, sizes, ["segment"]).select(
        "segment",
        "accounts",
        "label",
        (col("share") / col("accounts")).alias("mean_share"),
    )
    return _compute_centroid_distances(
        shares, write_dataset(centres, f"{output_dir}/centres").rows
    )
