"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.skew import join_lookup
from ledgerloom.workspace import stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``source``, ``target``) with its ``component``.

    In each iteration, a hash seeded with the iteration number decides whether a node merges into a
    neighbour or stays, and the resulting self-loops are dropped. The graph shrinks by a constant
    fraction per iteration regardless of topology, so even a long chain converges in O(log n)
    iterations. The first iteration follows edge direction instead, which immediately resolves a
    star whose edges point to its centre.

    Each iteration is materialized as a table. A checkpoint would inherit Spark's size estimate,
    which is cubed on every iteration until query planning is dominated by multiplying numbers with
    millions of digits.
    """
    edges_df = stored(edges_df.select("source", "target"))
    merge_history = []
    for iteration in count():
        merges_df = stored(_select_merge_targets(edges_df, iteration))
        merge_history.append(merges_df)
        contracted_df = _apply_merges(
            _apply_merges(edges_df, "source", merges_df), "target", merges_df
        )
        edges_df = stored(
            contracted_df.filter(col("source") != col("target")).distinct()
        )
        if edges_df.isEmpty():
            break
    # Compose the merges in reverse order so that only the final join involves all nodes.
    components_df = merge_history.pop()
    for merges_df in reversed(merge_history):
        resolved_df = _apply_merges(
            merges_df.toDF("origin", "reached"), "reached", components_df
        )
        components_df = resolved_df.toDF(*merges_df.columns)
    return components_df.withColumnRenamed("merged_into", "component")


def _select_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to its ``merged_into`` target, which is a neighbour or the node itself."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(iteration), node_col).alias("lot"), col(node_col).alias("node")
        )

    candidate = (
        least(hash_priority("source"), hash_priority("target"))
        if iteration
        else hash_priority("target")
    )
    return (
        edges_df.select(
            explode(array("source", "target")).alias("node"), candidate.alias("winner")
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("merged_into"))
    )


def _apply_merges(df: DataFrame, node_col: str, merges_df: DataFrame) -> DataFrame:
    return (
        join_lookup(df, merges_df.withColumnRenamed("node", node_col), [node_col])
        .withColumn(node_col, coalesce("merged_into", node_col))
        .drop("merged_into")
    )
