"""Secret scanning: regexes find candidate credentials and a random forest filters false positives.

Everything runs in the JVM as column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    substr,
    when,
    xxhash64,
)

from ledgerloom.llm.forest import Forest, fit_forest
from ledgerloom.llm.secret_features import (
    ASSIGNMENT_PATTERN,
    SECRET_PATTERNS,
    URL_USER_PATTERN,
    features,
)
from ledgerloom.llm.selection import bounded_sample
from ledgerloom.llm.texts import sanitize_text
from ledgerloom.skew import cumulative_window
from ledgerloom.workspace import resolve_output_folder, stored

MAX_TRAINING_FINDINGS = 20_000
CONTEXT_CHARS = 32

_WORD_START = r"(?<![\w+/-])"
_CANDIDATE = "|".join(
    [
        rf"{_WORD_START}(?:{'|'.join(SECRET_PATTERNS.values())})",
        rf"""{ASSIGNMENT_PATTERN}(?!-----)[^\s"',;]{{6,}}+""",
        rf"{URL_USER_PATTERN}[^\s/@]{{4,256}}+(?=@)",
        rf"{_WORD_START}(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{{20,}}+"
        r"""(?!["']?[ \t]{0,8}[:=][ \t]{0,8}["']|=[^\s=])={0,2}""",
    ]
)


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one row per candidate credential, in the schema used for labelling findings.

    The columns are ``doc_id``, ``path``, ``kind``, ``start`` and ``end`` (code point offsets, end
    exclusive), the ``value``, and the context ``before`` and ``after`` it. Null and empty texts
    have no candidates. Rows with the same id, path and text are deduplicated.

    Only the candidates are shuffled, to compute their offsets; the full texts are not.
    """
    text, pattern = sanitize_text(), lit(_CANDIDATE)
    split_df = docs.filter(text.rlike(_CANDIDATE)).select(
        "doc_id",
        (col(path) if isinstance(path, str) else path).cast("string").alias("path"),
        xxhash64(text).alias("text_hash"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        split(text, _CANDIDATE).alias("gaps"),
    )
    matches_with_context = arrays_zip(
        "match",
        F.slice("gaps", 1, size("match")).alias("gap"),
        F.slice("gaps", 2, size("match")).alias("next_gap"),
    )
    doc_keys = ["doc_id", "path", "text_hash"]
    matches_df = split_df.select(
        *doc_keys, posexplode(matches_with_context).alias("number", "found")
    ).select(
        *doc_keys,
        "number",
        "found.match",
        (length("found.gap") + length("found.match")).alias("advance"),
        right("found.gap", lit(CONTEXT_CHARS)).alias("gap"),
        left("found.next_gap", lit(CONTEXT_CHARS)).alias("after"),
    )
    prefix = regexp_extract(
        "match", rf"\A(?:{ASSIGNMENT_PATTERN}|{URL_USER_PATTERN})", 0
    )
    value = substr("match", length(prefix) + 1)
    kind = coalesce(
        *(
            when(value.rlike(rf"\A(?:{regex})"), name)
            for name, regex in SECRET_PATTERNS.items()
        ),
        when(prefix == "", "opaque_string").when(
            prefix.startswith(":"), "url_password"
        ),
        lit("assignment"),
    )
    end = F.sum("advance").over(cumulative_window(doc_keys, ["number"]))
    return matches_df.distinct().select(
        "doc_id",
        "path",
        kind.alias("kind"),
        (end - length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        right(concat("gap", prefix), lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )


def fit_secret_filter(
    findings: DataFrame,
    folder: str | None = None,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> Forest | None:
    """Train a random forest on labelled findings.

    ``findings`` needs the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    The model is fitted to a hash-based sample of at most ``max_findings`` rows and saved in
    ``folder``, which must be new. Unlabelled rows are ignored. Returns ``None`` unless the sample
    contains both positive and negative examples.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled_df = findings.select(*columns).filter(col("is_secret").isNotNull())
    sample_df, _ = bounded_sample(labelled_df, max_findings)
    feature_cols = features()
    training_df = stored(
        sample_df.withColumns(feature_cols).select(*feature_cols, "is_secret")
    )
    if training_df.select("is_secret").distinct().count() < 2:
        return None
    folder = resolve_output_folder(findings.sparkSession, folder)
    return fit_forest(training_df, list(feature_cols), "is_secret", folder)


def scan_secrets(
    docs: DataFrame,
    forest: Forest | None,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates from ``find_candidates`` with a ``score`` and an ``is_secret`` flag.

    Raw values are omitted; their SHA-256 ``fingerprint`` identifies repeated occurrences. If
    ``forest`` is ``None``, every candidate scores 1 and none is ruled out. Input columns other than
    id, text and path are ignored.
    """
    score = forest.probability() if forest else lit(1.0)
    return (
        find_candidates(docs, path)
        .withColumns(features())
        .select(
            "doc_id",
            "path",
            "kind",
            "start",
            "end",
            sha2("value", 256).alias("fingerprint"),
            score.alias("score"),
        )
        .withColumn("is_secret", col("score") >= threshold)
    )
