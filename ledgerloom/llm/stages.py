"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the directory containing the
corpus tables. All stages except the last preserve the input schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from ledgerloom.llm import settings
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.mixing import build_mixture, word_count
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.texts import pack_row_struct
from ledgerloom.llm.token_store import write_token_store
from ledgerloom.llm.tokenizer import TokenizerFile
from ledgerloom.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity_model
from ledgerloom.sources.tables import read_table_with_inferred_schema
from ledgerloom.workspace import resolve_output_folder


def held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table_with_inferred_schema(spark, data_dir, "labels").filter(
        ~held_out()
    )
    return fit_toxicity_model(settings.documents(spark, data_dir), train_labels)


def mixing_columns() -> list[Column]:
    """Return the columns needed for data mixing, using word count as a proxy for token count."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in settings.DOMAIN_SOURCES.items()
    ]
    domain = coalesce(*domain_cases, lit(settings.DEFAULT_DOMAIN)).alias("domain")
    return [
        col("doc_id"),
        domain,
        col("lang"),
        col("source"),
        word_count().alias("n_tokens"),
    ]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by the mixture config, returning one row each time one is sampled."""
    return build_mixture(
        docs.select(pack_row_struct(docs), *mixing_columns()), settings.MIXTURE_CONFIG
    ).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token store and return per-document metadata read back from its files.

    The columns are ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. The store is sorted by
    ``doc_id``, so copies of an upsampled document are adjacent. The training job is expected to
    choose its own read order, which random access makes cheap.
    """
    tokenizer = TokenizerFile.read(settings.TRAINING_TOKENIZER)
    store = write_token_store(
        docs,
        resolve_output_folder(spark, output_dir),
        tokenizer,
        settings.TRAINING_EOS_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)
