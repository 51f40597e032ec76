"""Test tokenization, directly addressable codes, the token store and the token count cache."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.llm import queries, tokenizer
from ledgerloom.llm.addressable_codes import AddressableCodes
from ledgerloom.llm.token_counts import TokenCountCache, count_tokens
from ledgerloom.llm.token_shard import TokenShard
from ledgerloom.llm.token_store import write_token_store
from ledgerloom.llm.tokenizer import TokenizerFile
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="No vocabulary files"
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aB1'.,!=é中 \n\t",
    "  ",
    "'s",
    " ",
    " ",
    "\x85",
    "́",
    "Σ",
    "<|endoftext|>",
]


def library(name):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 2_000)
    tokenizer_file = TokenizerFile.read(name)
    reference_encode = library(name)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text()
        )
    )
    def assert_matches_reference(texts):
        encoded = tokenizer_file.encode(pa.array(["skipped", *texts])[1:])
        assert encoded.to_pylist() == [reference_encode(text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_batched_word_encoding_matches_reference_for_unicode_letters(name):
    letters = filter(str.isalpha, map(chr, [*range(0x2200), *range(0xFB00, 0xFB07)]))
    texts = [f"of {letter} {letter}x x{letter}" for letter in letters]
    encoded = TokenizerFile.read(name).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library(name), texts))


def test_punctuation_stays_attached_with_whitespace_pre_tokenizer():
    model = Tokenizer(
        models.WordLevel({"?": 0, "end": 1, "end.": 2, ".": 3}, unk_token="?")
    )
    model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer_file = TokenizerFile("tokenizers", model.to_str().encode())
    assert tokenizer_file.encode(pa.array(["end end.\nend ."])).to_pylist() == [
        [1, 2, 1, 3]
    ]


def test_sentencepiece_models_encode_full_texts():
    tokenizer_file = TokenizerFile.read("piece_bpe_32k.model")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = SentencePieceProcessor(model_proto=tokenizer_file.content).encode(texts)
    assert tokenizer_file.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 200_000])
def test_addressable_codes_round_trip_and_support_random_access(size):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 1 << 32, size) >> rng.integers(0, 32, size)).astype(
        np.uint32
    )
    codes = AddressableCodes.encode(values)
    indices = rng.permutation(size)
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.at(indices), values[indices])
    with pytest.raises(IndexError):
        codes.at([size])


def test_frequent_ids_encode_to_one_chunk_regardless_of_magnitude():
    values = 49_000 - np.random.default_rng(0).zipf(1.3, 100_000).clip(max=49_000)
    codes = AddressableCodes.encode(values.astype(np.uint32))
    assert sum(section.nbytes for section in codes.sections()) < 1.6 * len(values)


def test_token_store_round_trips_in_id_order_and_supports_random_access(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 10 * seed) for seed in range(30))]
    doc_ids = [(i * 17) % 41 - 5 for i in range(len(texts))]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, doc_ids), "start", "text_hash"
    )
    store = write_token_store(
        docs_df, str(tmp_path / "a b"), TokenizerFile.read(WORDS), 1, 1_000
    )

    reference_encode = library(WORDS)
    token_stream = []
    expected = []
    for doc_id, text in sorted(zip(doc_ids, texts)):
        token_ids = [*reference_encode(text), 1]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                struct.pack(f"<{len(token_ids)}I", *token_ids),
            )
        )
        token_stream += token_ids
    assert rows_of(store.documents()) == expected
    assert store.manifest().count() > 5

    positions_df = spark.range(-7, len(token_stream) + 7, 7).toDF("position")
    assert rows_of(store.tokens_at(positions_df)) == list(enumerate(token_stream))[::7]

    first_shard_path = Path(
        store.folder, store.manifest().orderBy("start").first().file
    )
    assert (
        TokenShard.open(first_shard_path.as_uri()).document(0).tobytes()
        == expected[0][3]
    )
    truncated_path = tmp_path / "cut.dac"
    truncated_path.write_bytes(first_shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="bytes in place of"):
        TokenShard.open(truncated_path.as_uri())
    with pytest.raises(InvalidDirectoryError):
        write_token_store(docs_df, store.folder, TokenizerFile.read(WORDS), 1)


def test_token_store_handles_duplicate_rows_and_empty_input(spark, tmp_path):
    tokenizer_file = TokenizerFile.read(WORDS)
    docs_df = make_docs_df(spark, ["a", "a", None], [3, 3, None])
    store = write_token_store(docs_df, str(tmp_path), tokenizer_file, 1)
    assert rows_of(store.documents().drop("ids")) == [
        (None, 0, 1),
        (3, 1, 2),
        (3, 3, 2),
    ]
    empty_store = write_token_store(
        make_docs_df(spark, []), str(tmp_path / "empty"), tokenizer_file, 1
    )
    assert empty_store.documents().collect() == []


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    tokenizer_file = TokenizerFile.read(BYTES)
    cache = TokenCountCache(spark, str(tmp_path))
    reference_encode = library(BYTES)
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 40)] * 20]
    counts_df = count_tokens(
        with_conflicting_columns(make_docs_df(spark, texts), "n_tokens"),
        tokenizer_file,
        cache,
    )
    assert rows_of(counts_df) == [
        (doc_id, len((text or "").encode()), len(reference_encode(text)), False)
        for doc_id, text in enumerate(texts)
    ]
    n_entries = len({text or "" for text in texts})
    assert cache.counts(tokenizer_file).count() == n_entries

    second_batch_df = make_docs_df(
        spark, ["one", "new text", "new text", "new text"], [1, 2, 2, None]
    )
    assert rows_of(
        count_tokens(second_batch_df, tokenizer_file, cache),
        "doc_id",
        "n_tokens",
        "cached",
    ) == [
        (None, 2, False),
        (1, 1, True),
        (2, 2, False),
        (2, 2, False),
    ]
    assert cache.counts(tokenizer_file).count() == n_entries + 1
    assert count_tokens(make_docs_df(spark, []), tokenizer_file, cache).collect() == []


def test_cache_is_keyed_by_content_and_tokenizer(spark, tmp_path):
    tokenizer_file = TokenizerFile.read(BYTES)
    cache = TokenCountCache(spark, str(tmp_path))
    cache.append(
        tokenizer_file,
        spark.sql("SELECT unhex(sha2('one', 256)) AS digest, 99L AS n_tokens"),
    )
    docs_df = make_docs_df(spark, [" one "])
    assert rows_of(count_tokens(docs_df, tokenizer_file, cache, trim), "n_tokens") == [
        (99,)
    ]
    other_tokenizer_df = count_tokens(docs_df, TokenizerFile.read(WORDS), cache, trim)
    assert rows_of(other_tokenizer_df, "n_tokens") == [(1,)]


def test_token_queries_match_reference_tokenizers(spark, small_dir):
    docs = rows_of(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    encode_byte_bpe = library(BYTES)
    encode_word_bpe = library(WORDS)
    assert rows_of(
        queries.token_counts(spark, small_dir), "doc_id", "n_tokens", "over_limit"
    ) == [
        (doc_id, count := len(encode_byte_bpe(text)), count > 1024)
        for doc_id, text in docs
    ]
    assert rows_of(queries.token_files(spark, small_dir), "doc_id", "ids_crc32") == [
        (doc_id, zlib.crc32(np.array([*encode_word_bpe(text), 1], "<u4")))
        for doc_id, text in docs
    ]
