"""Toxicity scoring based on abusive clauses, using a lexicon learned from labelled documents."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrays_zip,
    broadcast,
    col,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    size,
    when,
    xxhash64,
)

from ledgerloom.learning.logistic import fit_logistic
from ledgerloom.llm.minhash import CirculantMinHash, shingle_hashes
from ledgerloom.llm.selection import bounded_sample
from ledgerloom.llm.texts import pack_row_struct, sanitize_text, with_arrow_columns
from ledgerloom.llm.toxic_grammar import INSULTS, ClauseMatcher, stem_of, tokenize
from ledgerloom.skew import join_lookup
from ledgerloom.workspace import stored

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES_PER_CLASS = 10_000

# A candidate insult must occur in at least this many toxic examples, and at least this weighted
# share of the examples containing it must be toxic.
MIN_TOXIC_EXAMPLES = 3
MIN_TOXIC_SHARE = 0.8

# A candidate is pruned if every toxic example containing it also contains a candidate with more
# than this multiple of its support.
MIN_IMPROVEMENT = 3

# Examples are near-duplicates if at least this fraction of their MinHash signatures matches. Only
# examples that share an LSH band of BAND_PLACES values are compared.
NEAR_DUPLICATE_THRESHOLD = 0.5
SHINGLE_WORDS, BAND_PLACES = 3, 4

# Logistic coefficients used without labels, and the strength of regularization towards them.
DEFAULT_COEFFICIENTS = (-2.0, 4.5, -0.6)
PRIOR_STRENGTH = 0.1

# Score cap for texts whose clauses are all negated or reported speech, regardless of the fit.
MAX_UNASSERTED_SCORE = 0.5

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "weight": pa.float64(),
        "asserted": pa.bool_(),
    }
)
_EVIDENCE_TYPE = pa.struct({"n_words": pa.int64(), "clauses": pa.list_(_CLAUSE_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon and the logistic regression coefficients used to score a text.

    The coefficients apply to the intercept, ln(1 + total clause weight) and ln(1 + word count).
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, the matched ``clauses`` and a ``score`` in [0, 1], using only the text.

    Texts with no matched clause, including null and empty texts, score 0. Texts with no asserted
    clause score at most ``MAX_UNASSERTED_SCORE``. Rows are scored independently, without a shuffle.
    Output columns overwrite input columns of the same name.
    """
    log_odds = sum(
        coef * feature for coef, feature in zip(model.coefficients, _feature_columns())
    )
    max_score = (
        when(_has_asserted_clause(), 1.0)
        .when(size("clauses") > 0, MAX_UNASSERTED_SCORE)
        .otherwise(0.0)
    )
    score = max_score / (1 + exp(-log_odds))
    return _with_clauses(docs, model.insults).withColumn("score", score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(docs.select(pack_row_struct(docs), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Learn additional insults and logistic coefficients from ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples_per_class`` documents per class are sampled by a hash of their ids and
    reweighted to the original class proportions. Null labels are ignored, identical texts are
    deduplicated, and a text is toxic if any of its labels is. Near-duplicates with the same label
    share the weight of one example. Returns the default model if either class has no examples.
    """
    valid_labels = labels.filter(col("toxic").isNotNull()).select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    )
    toxic_sample, toxic_weight = bounded_sample(
        valid_labels.filter("toxic"), max_examples_per_class
    )
    non_toxic_sample, non_toxic_weight = bounded_sample(
        valid_labels.filter("NOT toxic"), max_examples_per_class
    )
    examples = stored(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(toxic_sample.union(non_toxic_sample)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", xxhash64("text"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    class_weight = when(col("toxic"), toxic_weight).otherwise(non_toxic_weight)
    examples = _with_duplicate_counts(examples).withColumn(
        "weight", class_weight / col("copies")
    )
    insults = _learn_insults(examples) | dict.fromkeys(INSULTS, 1.0)
    matched = _with_clauses(examples, insults).filter(_has_asserted_clause())
    rows = matched.select(
        *_feature_columns(), col("toxic").cast("double"), "weight"
    ).collect()
    train = np.array(sorted(rows), float).reshape(-1, len(DEFAULT_COEFFICIENTS) + 2)
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = fit_logistic(
        train[:, :-2], train[:, -2], train[:, -1], prior, PRIOR_STRENGTH
    )
    return ToxicityModel(insults, tuple(coefficients.round(6).tolist()))


def _with_clauses(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    matcher = ClauseMatcher(insults)

    def match_clauses(texts: pa.Array) -> Iterator[tuple]:
        return (
            (len(text.split()), matcher.clauses(text)) for text in texts.to_pylist()
        )

    return with_arrow_columns(docs, match_clauses, _EVIDENCE_TYPE, sanitize_text())


def _has_asserted_clause() -> Column:
    return array_contains("clauses.asserted", True)


def _feature_columns() -> list[Column]:
    total_weight = aggregate(
        "clauses.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    return [lit(1.0), log1p(total_weight), log1p("n_words")]


def _with_duplicate_counts(examples: DataFrame) -> DataFrame:
    """Add ``copies``, the size of each example's cluster of near-duplicates with the same label.

    Each example joins the cluster with the most similar leader (first member), so texts that only
    share a passage are not merged transitively. Signatures are collected to the driver, not texts.
    """
    minhash = CirculantMinHash()

    def compute_signatures(texts: pa.Array) -> Iterator[tuple]:
        for shingles in shingle_hashes(texts, SHINGLE_WORDS):
            yield (minhash.signature(shingles).astype(np.uint16).tobytes(),)

    signatures_df = with_arrow_columns(
        examples, compute_signatures, pa.struct({"signature": pa.binary()}), col("text")
    )
    rows = sorted(signatures_df.select("example", "toxic", "signature").collect())
    signatures = np.array([np.frombuffer(row.signature, np.uint16) for row in rows])
    cluster_ids = np.arange(len(rows))
    leaders_by_band = defaultdict(list)
    for i, (row, signature) in enumerate(zip(rows, signatures)):
        bands = [
            bytes([row.toxic]) + band.tobytes()
            for band in signature.reshape(-1, BAND_PLACES)
        ]
        candidates = sorted(
            {leader for band in bands for leader in leaders_by_band.get(band, ())}
        )
        similarity = (signatures[candidates] == signature).mean(axis=1)
        if similarity.max(initial=0) >= NEAR_DUPLICATE_THRESHOLD:
            cluster_ids[i] = candidates[similarity.argmax()]
        else:
            for band in bands:
                leaders_by_band[band].append(i)
    cluster_sizes = np.bincount(cluster_ids)[cluster_ids]
    size_table = pa.table(
        {"example": [row.example for row in rows], "copies": cluster_sizes}
    )
    return examples.join(
        broadcast(examples.sparkSession.createDataFrame(size_table)), "example"
    )


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict the toxic label, with a confidence weight for each.

    A stem aggregates the support of all its forms, which may be too rare to learn individually.

    Rare words in a heavily duplicated toxic text also occur only in toxic examples. To avoid
    learning them, a near-duplicate cluster contributes the support of a single example, and a
    candidate is pruned if every toxic example containing it has one with much higher support. The
    best-supported candidate of each example is always retained, however many candidates it has.
    """

    def extract_distinct_words(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            form_counts = dict.fromkeys(tokenize(text), 1)
            form_counts.update(Counter(filter(None, map(stem_of, form_counts))))
            yield list(form_counts), list(form_counts.values())

    def explode_words(df: DataFrame) -> DataFrame:
        schema = pa.struct(
            {"word": pa.list_(pa.string()), "forms": pa.list_(pa.int32())}
        )
        tokenized = with_arrow_columns(df, extract_distinct_words, schema, col("text"))
        words = inline(arrays_zip("word", "forms"))
        return tokenized.select("example", "toxic", "weight", "copies", words)

    def sum_if_toxic(value: Column) -> Column:
        return F.sum(when(col("toxic"), value))

    weight = col("weight") * col("forms")
    candidates = stored(
        explode_words(examples)
        .groupBy("word")
        .agg(
            count_if("toxic").alias("toxic_examples"),
            F.round(sum_if_toxic(col("forms") / col("copies")), 9).alias("support"),
            F.round(sum_if_toxic(weight) / F.sum(weight), 9).alias("toxic_share"),
        )
        .filter(col("toxic_examples") >= MIN_TOXIC_EXAMPLES)
        .filter(col("toxic_share") >= MIN_TOXIC_SHARE)
    )
    support = col("support")
    confidence = col("toxic_share") * support / (support + MIN_TOXIC_EXAMPLES)
    return dict(
        join_lookup(explode_words(examples.filter("toxic")), candidates, ["word"])
        .filter(support.isNotNull())
        .withColumn("best_support", F.max(support).over(Window.partitionBy("example")))
        .filter(col("best_support") <= MIN_IMPROVEMENT * support)
        .groupBy("word")
        .agg(F.round(F.max(confidence), 6))
        .collect()
    )
