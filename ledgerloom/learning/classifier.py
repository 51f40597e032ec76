"""Training, scoring and evaluation steps shared by the supervised jobs that classify token sets."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from ledgerloom.functions.logic import all_not_null
from ledgerloom.sources.filesystem import replacing
from ledgerloom.sources.tables import write_dataset
from ledgerloom.workspace import stored

logger = logging.getLogger(__name__)

# Takes training examples, unseen rows and a model directory. Saves a model there, then uses the
# reloaded model to add ``predicted`` and ``confidence`` to the unseen rows.
Learner = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class ClassificationResult:
    """Predictions, and the total (``rows``) and ``correct`` counts for each true ``label``."""

    predictions: DataFrame
    accuracy: DataFrame


def feature_token(prefix: str, value: Column) -> Column:
    """Build a ``prefix=value`` token that cannot collide with a word; null if the value is null."""
    return concat(lit(f"{prefix}="), value.cast("string"))


def binary_logistic_learner(
    negative_label: str, positive_label: str, num_features: int = 1 << 18
) -> Learner:
    """Return a binary logistic regression learner with balanced class weights.

    Unlike naive Bayes, it lets one informative token outweigh many uninformative ones. There is no
    vocabulary: every token is hashed into one of ``num_features`` buckets.
    """

    def fit_predict(
        examples: DataFrame, unseen: DataFrame, model_dir: str
    ) -> DataFrame:
        spark = examples.sparkSession
        is_positive = col("label") == positive_label
        counts = examples.agg(count_if(~is_positive), count_if(is_positive)).first()
        class_sizes = [max(count, 1) for count in counts]
        weighted_df = examples.withColumns(
            {
                "label": is_positive.cast("double"),
                "weight": min(class_sizes)
                / when(is_positive, class_sizes[1]).otherwise(class_sizes[0]),
            }
        )
        stages = [
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=num_features
            ),
            LogisticRegression(
                weightCol="weight",
                regParam=1e-3,
                standardization=False,
                maxIter=30,
                tol=1e-3,
            ),
        ]
        with replacing(spark, model_dir, ("metadata", "stages")) as target_dir:
            Pipeline(stages=stages).fit(weighted_df).write().session(spark).save(
                target_dir
            )
        return (
            PipelineModel.read()
            .session(spark)
            .load(model_dir)
            .transform(unseen)
            .select(
                *unseen.columns,
                when(col("prediction") == 1, positive_label)
                .otherwise(negative_label)
                .alias("predicted"),
                array_max(vector_to_array("probability")).alias("confidence"),
            )
        )

    return fit_predict


def train_and_score(
    examples: DataFrame,
    unseen: DataFrame,
    output_dir: str,
    learner: Learner,
    default: str | None,
) -> ClassificationResult:
    """Train on all ``examples``, save to ``model/`` and score ``unseen`` with the reloaded model.

    Both inputs need non-empty ``tokens`` and a ``label``. Labels in ``unseen`` may be null and are
    used only to measure accuracy. Writes ``predictions/`` and ``accuracy/``. If ``examples`` is
    empty, every row gets the ``default`` label, or no predictions are made if that is ``None``.
    """
    examples = stored(examples.select("tokens", "label"))
    if examples.isEmpty():
        fallback = {"predicted": lit(default).cast("string"), "confidence": lit(0.0)}
        scored_df = unseen.withColumns(fallback).filter(all_not_null("predicted"))
    else:
        scored_df = learner(examples, unseen, f"{output_dir}/model")
    predictions = write_dataset(
        scored_df.drop("tokens"), f"{output_dir}/predictions"
    ).rows
    return ClassificationResult(
        predictions, _report_accuracy(predictions, f"{output_dir}/accuracy")
    )


def _report_accuracy(predictions: DataFrame, path: str) -> DataFrame:
    """Write and log per-label accuracy, plus overall accuracy in a row with a null label."""
    metrics = (
        predictions.filter(all_not_null("label"))
        .withColumn("is_right", col("predicted") == col("label"))
        .rollup("label")
        .agg(F.count("*").alias("rows"), count_if("is_right").alias("correct"))
        .withColumn("share", try_divide("correct", "rows"))
    )
    accuracy = write_dataset(metrics, path, "json").rows
    if logger.isEnabledFor(logging.INFO):
        for row in accuracy.orderBy(desc("rows")).take(20):
            logger.info(
                "%s: %d of %d right", row.label or "All labels", row.correct, row.rows
            )
    return accuracy
