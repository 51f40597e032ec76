"""Tests for fill-in-the-middle encoding (checked against `tokenizers`) and sequence packing."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.infilling import fill_in_middle
from ledgerloom.llm.infilling_ids import SentinelIds, encode_examples
from ledgerloom.llm.packing import assemble_sequences, assign_chunks_to_sequences
from ledgerloom.llm.sequences import chunk_token_ids, position_ids, unpack_sequences
from ledgerloom.llm.tokenizer import TokenizerFile
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return TokenizerFile.read("byte_bpe_50k.json")


def test_encoded_examples_match_reference_tokenizer_with_sentinel_tokens(
    spark, tokenizer
):
    base_tokenizer, fim_tokenizer = (
        Tokenizer.from_buffer(tokenizer.content) for _ in range(2)
    )
    fim_tokenizer.add_special_tokens(["<P>", "<S>", "<M>"])
    sentinels = SentinelIds(
        *map(fim_tokenizer.token_to_id, ["<P>", "<S>", "<M>"]), end=0
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        prose(0, 30_000),
        *(prose(seed, 12) for seed in range(60)),
    ]
    docs_df = make_docs_df(
        spark, [*texts, "same", "same", "unnamed"], [*range(len(texts)), 99, 99, None]
    )
    examples_df = fill_in_middle(
        with_conflicting_columns(docs_df, "ids", "middle_start")
    )

    rows = encode_examples(examples_df, tokenizer, sentinels).collect()
    assert len(rows) == len(texts) + 3 and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        reference_tokenizer = base_tokenizer if row.form == "plain" else fim_tokenizer
        ids = [
            *reference_tokenizer.encode(row.output, add_special_tokens=False).ids,
            sentinels.end,
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.middle_start == (
            None if row.form == "plain" else ids.index(sentinels.middle) + 1
        )
    assert (
        encode_examples(
            fill_in_middle(make_docs_df(spark, [])), tokenizer, sentinels
        ).collect()
        == []
    )


def test_encoded_documents_round_trip_through_packing(spark):
    doc_lengths = [
        *enumerate([0, 1, 7, 8, 9, 16, 20_003], 1),
        (8, 3),
        (8, 3),
        (None, 2),
    ]
    docs = [
        (doc_id, np.arange(length, dtype="<u4") + 70_000)
        for doc_id, length in doc_lengths
    ]
    table = pa.table(
        {
            "doc_id": [0, *(doc_id for doc_id, _ in docs)],
            "ids": [None, *(ids.tobytes() for _, ids in docs)],
        }
    )
    chunks_df = chunk_token_ids(
        with_conflicting_columns(spark.createDataFrame(table), "piece", "cut"), 8
    )
    expected = [
        (doc_id, chunk_index, ids[max(0, end - 8) : end].tobytes(), max(0, end - 8))
        for doc_id, ids in docs
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -8)))
    ]
    assert Counter(rows_of(chunks_df, "doc_id", "piece", "ids", "start")) == Counter(
        expected
    )

    sequences_df = assemble_sequences(assign_chunks_to_sequences(chunks_df, 8))
    unpacked = rows_of(unpack_sequences(sequences_df), "doc_id", "piece", "ids")
    assert Counter(unpacked) == Counter(row[:3] for row in expected)
    for chunks, positions in sequences_df.select("pieces", position_ids()).collect():
        assert positions == [
            position for chunk in chunks for position in range(chunk.length)
        ]
