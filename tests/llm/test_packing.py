"""Test packing plans against naive best-fit decreasing and sequences against tokenizer output."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, when, xxhash64
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.best_fit import best_fit_decreasing
from ledgerloom.llm.packing import pack_documents, assign_chunks_to_sequences
from ledgerloom.llm.queries import packed_pieces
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


def reference_best_fit(lengths, capacity):
    """Return sorted bin loads from best-fit decreasing, scanning every bin for each chunk."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    """Return sorted bin loads from (bin, offset, length) rows, asserting there are no gaps."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_chunks(tokenizer, docs, capacity):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.content)
    for doc_id, text in docs:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@given(st.data(), st.integers(1, 40))
def test_run_length_plan_matches_naive_best_fit(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 30)))
    placements, ranks = [], defaultdict(list)
    for run in best_fit_decreasing(counts, capacity):
        ranks[run.length] += range(run.first_rank, run.end_rank)
        for i in range(run.end_rank - run.first_rank):
            bin_index, slot_index = divmod(i, run.per_bin)
            offset = run.first_offset + slot_index * run.length
            placements.append((run.first_bin + bin_index, offset, run.length))
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert get_contiguous_bin_loads(placements) == reference_best_fit(
        Counter(counts).elements(), capacity
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    plan = list(best_fit_decreasing(counts, 2048))
    assert sum(run.end_rank - run.first_rank for run in plan) == sum(counts.values())
    assert len(plan) < 2 * 2048 * (math.log2(2048) + 2)


def test_join_fanout_is_bounded_for_length_with_many_placements(spark):
    counts = dict.fromkeys(range(1_025, 2_040), 1_000) | {3: 10**8}
    lengths_df, plan_df = packing._build_placement_tables(spark, counts, 2048)
    short_plan_df = plan_df.join(lengths_df, "length").filter("length = 3")
    n_placements, n_join_matches = short_plan_df.agg(
        count_distinct("first_rank"), F.sum("stride")
    ).first()
    assert n_placements > 500 and n_join_matches <= 2.01 * counts[3]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(best_fit_decreasing({length: 1}, 8))


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(pmod(xxhash64("id"), 50) + 1)
    chunks_df = spark.range(3_000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length.alias("length")
    )
    assigned_df = assign_chunks_to_sequences(
        with_conflicting_columns(chunks_df, "offset", "lot", "rank", "band"), 50
    )
    rows = rows_of(assigned_df, "sequence_id", "offset", "length", "doc_id")
    assert get_contiguous_bin_loads(row[:3] for row in rows) == reference_best_fit(
        [row[2] for row in rows], 50
    )
    reassigned_df = assign_chunks_to_sequences(chunks_df.repartition(5), 50)
    assert rows == rows_of(reassigned_df, "sequence_id", "offset", "length", "doc_id")
    assert assigned_df.first()["rank"] == "mine"


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *["same text"] * 3,
    ]
    doc_ids = [*range(len(texts) - 3), 70, 70, None]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, doc_ids), "length", "ids", "piece"
    )
    actual = Counter()
    for sequence in pack_documents(docs_df, tokenizer, 64, 0).collect():
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 64
        for offset, length, doc_id, chunk_index in sequence.pieces:
            actual[
                doc_id,
                chunk_index,
                bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
            ] += 1
    expected = reference_chunks(tokenizer, zip(doc_ids, texts), 64)
    assert actual == Counter(
        (doc_id, chunk_index, data) for doc_id, chunk_index, _, data in expected
    )
    assert pack_documents(make_docs_df(spark, []), tokenizer, 64, 0).collect() == []


def test_right_pads_sequences_to_capacity(spark, tokenizer):
    sequences_df = pack_documents(
        make_docs_df(spark, [" a" * 7, " a" * 4, None]), tokenizer, 8, 0, 70_000
    )
    assert sorted(
        (row.n_tokens, np.frombuffer(row.ids, "<u4")[row.n_tokens - 1 :].tolist())
        for row in sequences_df.collect()
    ) == [(6, [0, 70_000, 70_000]), (8, [0])]


def test_packing_query_matches_brute_force(spark, tokenizer, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = sorted(
        (*chunk_key, len(data) // 4, zlib.crc32(data))
        for *chunk_key, data in reference_chunks(
            tokenizer, zip(docs["doc_id"], docs["text"]), 2048
        )
    )
    result_df = packed_pieces(spark, sample_dir)
    assert (
        rows_of(result_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    loads = get_contiguous_bin_loads(
        rows_of(result_df, "sequence_id", "offset", "length")
    )
    assert loads == reference_best_fit([row[3] for row in expected], 2048)
    n_split_docs = sum(row[1] == 1 for row in expected)
    n_tokens = sum(loads)
    assert packing.compute_packing_efficiency(result_df, 2048).first() == pytest.approx(
        (
            len(docs["doc_id"]),
            n_split_docs,
            n_tokens,
            len(loads),
            -(-n_tokens // 2048),
            n_tokens / 2048 / len(loads),
        )
    )
