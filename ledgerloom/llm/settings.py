"""Standard input tables and default settings for corpus preparation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.mixing import MixtureConfig
from ledgerloom.sources.tables import read_table_with_inferred_schema

TRAINING_TOKENIZER = "word_bpe_49k.json"
TRAINING_EOS_ID = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_EOS_ID = 0
SEQUENCE_TOKENS = 2048

WHITENED_COMPONENTS = 8

# Sources for each curated domain. All other sources are treated as web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedia": ("src8",),
}
DEFAULT_DOMAIN = "web"

DOMAIN_WEIGHTS = {"web": 50, "books": 20, "news": 15, "encyclopedia": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 16}

MIXTURE_CONFIG = MixtureConfig(
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, language): weight
            for domain in DOMAIN_WEIGHTS
            for language, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    corpus_share=0.8,
    max_epochs=2,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return read_table_with_inferred_schema(spark, data_dir, "documents")
