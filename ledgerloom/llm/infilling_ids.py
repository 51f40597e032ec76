"""Encode fill-in-the-middle examples as token IDs, with a dedicated token for each sentinel.

Tokenizing an example's output as plain text would split the sentinels and merge their brackets with
adjacent text. Each segment is therefore tokenized separately, as it will be at inference time.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.texts import sanitize_text, with_arrow_columns
from ledgerloom.llm.tokenizer import TokenizerFile

_ENCODED_SCHEMA = pa.struct({"ids": pa.binary(), "middle_start": pa.int64()})


class SentinelIds(NamedTuple):
    """Token IDs of the sentinels that precede each segment and end the sequence."""

    prefix: int
    suffix: int
    middle: int
    end: int


def encode_examples(
    examples: DataFrame, tokenizer: TokenizerFile, sentinels: SentinelIds
) -> DataFrame:
    """Add ``ids`` and ``middle_start`` to the output of ``fill_in_middle``, without a shuffle.

    ``ids`` holds little-endian uint32 values, as expected by ``sequences.chunk_token_ids``.
    ``middle_start`` is the token offset of the middle segment, where a middle-only loss would
    begin. A plain example has only the end sentinel and a null ``middle_start``, so a null or empty
    text encodes to a single token. Rows are never truncated, and result columns overwrite input
    columns of the same name.
    """

    def encode_batch(
        texts: pa.Array, forms: pa.Array, *lengths: pa.Array
    ) -> Iterator[tuple]:
        segments = []
        for text, start, length in zip(
            *(column.to_pylist() for column in (texts, *lengths))
        ):
            start, end = (
                (len(text), len(text)) if start is None else (start, start + length)
            )
            segments += text[:start], text[end:], text[start:end]
        encoded = tokenizer.encode(pa.array(segments, pa.large_string()))
        segment_ids = np.split(
            encoded.flatten().to_numpy(), np.cumsum(encoded.value_lengths())[:-1]
        )
        for form, (prefix, suffix, middle) in zip(
            forms.to_pylist(), batched(segment_ids, 3)
        ):
            prefix_parts = [[sentinels.prefix], prefix]
            suffix_parts = [[sentinels.suffix], suffix]
            context = [
                *(
                    suffix_parts + prefix_parts
                    if form == "spm"
                    else prefix_parts + suffix_parts
                ),
                [sentinels.middle],
            ]
            parts = [prefix] if form == "plain" else [*context, middle]
            token_ids = np.concatenate([*parts, [sentinels.end]]).astype("<u4")
            yield token_ids.tobytes(), (
                None if form == "plain" else sum(map(len, context))
            )

    split_cols = map(col, ["form", "prefix_chars", "middle_chars"])
    return with_arrow_columns(
        examples, encode_batch, _ENCODED_SCHEMA, sanitize_text(), *split_cols
    )
