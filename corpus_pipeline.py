"""Pipeline from raw documents to training tokens, materializing each stage as a Parquet table.

Null and empty texts pass all three filters. Duplicate rows are removed during near-duplicate
removal, and source mixing then repeats the documents it upsamples. Extra columns are passed
through up to the last stage, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import settings, stages
from ledgerloom.workspace import stored

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix_sources),
    ("token_output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = settings.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
