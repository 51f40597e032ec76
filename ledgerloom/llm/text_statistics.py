"""Per-document text statistics used for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.texts import Words, sanitize_text, with_arrow_columns

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by
    der die und den von zu das mit sich des auf für ist im dem nicht
    de la le et les en un du une que est pour qui dans
    el y los se del las por con no una su para
""".split()

STATISTICS_SCHEMA = pa.struct(
    [
        (name, pa.int64())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_lines",
            "n_distinct_words",
            "n_doubled_words",
            "n_stop_words",
            "n_upper_words",
            "n_plain_words",
            "n_letters",
        )
    ]
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following count columns. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct_words``: total and distinct words.
    - ``word_chars``: code points in words.
    - ``n_letters``: letters.
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_doubled_words``: words equal to the previous word.
    - ``n_stop_words``, ``n_upper_words``: stop words and all-uppercase words.
    - ``n_plain_words``: alphanumeric words with only the punctuation typical of prose.
    """
    return with_arrow_columns(
        docs, _compute_statistics, STATISTICS_SCHEMA, sanitize_text()
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    vocabulary = words.vocabulary
    without_blank_lines = pc.replace_substring_regex(texts, r"(?m)^[ \t\v\f\r]+$", "")
    lines = Words.from_lists(pc.split_pattern(without_blank_lines, "\n"))
    letters = pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", "")
    plain_word_pattern = r"^\pP?[\pL\pM\pN]+(?:\pP[\pL\pM\pN]+)*[\p{Pe}\p{Pf}\"']?\pP?[\p{Pe}\p{Pf}\"']?$"
    is_doubled = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": lines.counts - lines.distinct_counts(),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": lines.counts,
        "n_distinct_words": words.distinct_counts(),
        "n_doubled_words": np.bincount(
            words.owners[1:][is_doubled], minlength=words.texts
        ),
        "n_stop_words": words.total(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_plain_words": words.total(
            pc.match_substring_regex(vocabulary, plain_word_pattern)
        ),
        "n_letters": words.total(pc.utf8_length(letters)),
    }


def _count_words_in_repeated_ngrams(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Uses prefix doubling for an exact result: an n-gram can repeat only if both of its halves do.
    """
    starts = np.arange(len(words.codes))
    keys = words.owners << 32 | words.codes
    ngram_size = 1
    while True:
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        if ngram_size == REPEAT_WINDOW:
            break
        # N-gram ids are scoped to one text, so a pair that spans two texts never repeats.
        ngram_id_at = np.full(len(words.codes) + ngram_size, -1)
        ngram_id_at[starts] = ngram_ids[is_repeated]
        starts = starts[ngram_id_at[starts + ngram_size] >= 0]
        keys = ngram_id_at[starts] << 32 | ngram_id_at[starts + ngram_size]
        ngram_size = 2 * ngram_size
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=words.texts)
