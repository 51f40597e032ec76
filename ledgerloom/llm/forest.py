"""A random forest trained with Spark ML and evaluated as a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class Forest:
    """Decision trees over the ``features`` columns. Each maps node IDs to nodes; 0 is the root."""

    features: Sequence[str]
    trees: Sequence[Mapping[int, Row]]

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, features: Sequence[str]
    ) -> "Forest":
        """Load a saved model, collecting fewer than 2 ** (depth + 1) nodes per tree."""
        trees: dict[int, dict[int, Row]] = {}
        nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData")
        for tree_id, node in nodes_df.collect():
            trees.setdefault(tree_id, {})[node.id] = node
        return cls(features, [trees[tree_id] for tree_id in sorted(trees)])

    def probability(self) -> Column:
        """Return the fraction of positive examples in a row's leaf, averaged over all trees."""
        sum_expr = " + ".join(self._descend(tree, tree[0]) for tree in self.trees)
        return expr(sum_expr) / len(self.trees)

    def _descend(self, tree: Mapping[int, Row], node: Row) -> str:
        if node.leftChild < 0:
            return f"{1 - node.impurityStats[0] / sum(node.impurityStats)!r}D"
        feature = self.features[node.split.featureIndex]
        return (
            f"if(`{feature}` <= {node.split.leftCategoriesOrThreshold[0]!r}D, "
            f"{self._descend(tree, tree[node.leftChild])}, "
            f"{self._descend(tree, tree[node.rightChild])})"
        )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    model_path: str,
    num_trees: int = 25,
    max_depth: int = 9,
    seed: int = 0,
) -> Forest:
    """Train on non-null numeric features and a boolean label, and save to a new directory."""
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        train_df.select(*features, col(label_col).cast("double").alias("label"))
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.4",
        seed=seed,
    )
    classifier.fit(assembled_df).save(model_path)
    return Forest.load(train_df.sparkSession, model_path, features)
