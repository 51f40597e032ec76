"""Queries that run each corpus operator on a directory of tables with the default settings.

Where a result can be expressed in SQL, the query is followed by a DuckDB reference for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from ledgerloom.llm import settings, stages, toxicity
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.extraction import extract_main_text
from ledgerloom.llm.infilling import fill_in_middle, restore_original_text
from ledgerloom.llm.mixing import build_mixture
from ledgerloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ledgerloom.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.settings import documents
from ledgerloom.llm.token_counts import TokenCountCache, count_tokens
from ledgerloom.llm.tokenizer import TokenizerFile
from ledgerloom.llm.whitening import fit_whitening, identity_error, whiten
from ledgerloom.sources.tables import read_table_with_inferred_schema
from ledgerloom.workspace import resolve_output_folder, stored


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability and filter flags."""
    return score_quality(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM numbered QUALIFY len(run) = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
FROM split LEFT JOIN covered USING (doc_id)
"""


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids and read back each one's location, length and checksum."""
    return stages.write_tokens(spark, documents(spark, data_dir), data_dir, output_dir)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default mixture, one row per document and epoch, with its leaf and size."""
    doc_sizes_df = stored(documents(spark, data_dir).select(*stages.mixing_columns()))
    return build_mixture(doc_sizes_df, settings.MIXTURE_CONFIG)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(
        read_table_with_inferred_schema(spark, data_dir, "pages")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles_df.select("page_id", "url", "text", n_chars)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Pass ``cache_dir`` to reuse cached counts."""
    counts_df = count_tokens(
        documents(spark, data_dir),
        TokenizerFile.read(settings.COUNTING_TOKENIZER),
        TokenCountCache(spark, resolve_output_folder(spark, cache_dir)),
    )
    over_limit = col("n_tokens") > settings.CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and the number of matched items."""
    benchmark_df = read_table_with_inferred_schema(spark, data_dir, "benchmark")
    return find_contamination(documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_ASCII = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all({_LOWER_ASCII}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), numbered AS (
    SELECT row_no, doc_id, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM texts)
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM numbered
), windows AS (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND len(run) = least(n_words, 13)
), tried AS (
    SELECT doc_id, place, run[:size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS place
        FROM tried JOIN windows USING (run)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    model = stages.fit_corpus_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(documents(spark, data_dir), model).select(
        "doc_id",
        stages.held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top eight principal components.

    All results are mean-centred, so they do not depend on the origin of the quantization grid. At a
    few million vectors or more, ``deviation`` overflows 64 bits and is null; ``wide_deviation``
    still holds the value.
    """
    vectors_df = read_table_with_inferred_schema(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(vectors_df, settings.WHITENED_COMPONENTS)
    whitened_df = stored(whiten(vectors_df, model).drop("embedding"))
    coordinates = posexplode("whitened").alias("axis", "coordinate")
    return whitened_df.select("vec_id", "deviation", coordinates).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("coordinate").alias("whitened"),
        get(lit(model.explained), "axis").alias("explained"),
        lit(identity_error(whitened_df, model)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split and format, with digests of its output and restored text."""
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(), 256).alias("restored_sha256"),
    )


INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT
            FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parted AS (
    SELECT *, coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                     ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parted
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    tokenizer = TokenizerFile.read(settings.PACKING_TOKENIZER)
    capacity = settings.SEQUENCE_TOKENS
    chunks_df = tokenize_and_chunk(
        documents(spark, data_dir), tokenizer, capacity, settings.PACKING_EOS_ID
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
