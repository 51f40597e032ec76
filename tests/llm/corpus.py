"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba co di fe gu ha ki lo mu ne pi ra so tu ve wä ño".split()
COMMON_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï ÇODE İstanbul ΟΔΟΣ 中文 🙂 no break é \x00nul\x1c\x85sep",
    "it's <|endoftext|> here  and\n\n there <|startoftext|>　 x",
    "z" * 50_000,
]


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text with stop words, periods and line breaks.

    For a given seed, a shorter text is a prefix of a longer one.
    """
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    separators = [" "] * 30 + [". ", ". ", ".\n"]
    return "".join(
        random_word() + rng.choice(separators) for _ in range(num_words)
    ).rstrip()


def make_docs_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with up to two partitions. IDs start at 0 unless provided."""
    texts = list(texts)
    table = pa.table(
        {
            "doc_id": pa.array(
                list(range(len(texts)) if ids is None else ids), pa.int64()
            ),
            "text": pa.array(texts, pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, common temporary names and a dotted name."""
    return df.withColumns(
        dict.fromkeys([*names, "row", "count", "digest", "a.b"], lit("mine"))
    )
