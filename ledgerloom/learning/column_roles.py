"""Predict the column roles of a new export, training on users' manual column mappings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    desc,
    floor,
    row_number,
    try_divide,
    when,
)

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.functions.text import normalize_text, extract_distinct_words
from ledgerloom.learning.classifier import (
    ClassificationResult,
    train_and_score,
    feature_token,
)
from ledgerloom.learning.naive_bayes import naive_bayes
from ledgerloom.operators.mappings import ROLE_COLUMNS, ROLES
from ledgerloom.operators.profiling import profile_columns
from ledgerloom.schemas import FILE_KEY
from ledgerloom.skew import top_k_per_key
from ledgerloom.workspace import checkpoint_dataframe

OTHER = "other"


def _with_tokens(profile: DataFrame) -> DataFrame:
    """Add feature tokens for name, content type, position within type, fill rate and cardinality."""

    def ratio_bucket(count_col: str) -> Column:
        return floor(try_divide(col(count_col) * 5, "data_rows"))

    content_type = (
        when(col("is_dated"), "dates")
        .when(col("is_numeric"), "numbers")
        .when(col("filled") > 0, "text")
        .otherwise("unused")
    )
    position_in_type = row_number().over(
        Window.partitionBy("file_id", "kind").orderBy("column_no")
    )
    name = normalize_text("column_name")
    features = {
        "name": name,
        "name_and_kind": concat_ws("/", name, "kind"),
        "nth_of_kind": concat_ws("/", "kind", position_in_type),
        "filled": concat_ws("/", "kind", ratio_bucket("filled")),
        "variety": concat_ws("/", "kind", ratio_bucket("distinct_cells")),
    }
    tokens = array(
        *(feature_token(prefix, value) for prefix, value in features.items())
    )
    return profile.withColumn("kind", content_type).withColumn(
        "tokens", concat(extract_distinct_words("column_name"), tokens)
    )


def predict_column_roles(
    files: DataFrame,
    lines: DataFrame,
    requests: DataFrame,
    cutoff: datetime,
    output_dir: str,
) -> ClassificationResult:
    """Predict a role, or ``other``, for every column of the files received at or after ``cutoff``.

    Labels come from each file's latest request that specifies a date column.
    """
    latest_mappings = top_k_per_key(
        requests.filter(all_not_null("date_column")),
        FILE_KEY,
        [desc("request_id")],
        k=1,
    )
    role = first_match(
        (col("column_name") == col(column), name)
        for name, column in zip(ROLES, ROLE_COLUMNS)
    ).when(all_not_null("date_column"), OTHER)
    labelled_df = (
        _with_tokens(profile_columns(lines))
        .join(files, "file_id")
        .join(latest_mappings, "file_id", "left")
        .select(
            "file_id",
            "column_no",
            "column_name",
            "tokens",
            role.alias("label"),
            (col("received_at") < timestamp_ntz_literal(cutoff)).alias("is_history"),
        )
    )
    columns_df = checkpoint_dataframe(labelled_df)
    examples = columns_df.filter(col("is_history") & all_not_null("label"))
    unseen = columns_df.filter(~col("is_history")).drop("is_history")
    return train_and_score(examples, unseen, output_dir, naive_bayes, default=OTHER)
