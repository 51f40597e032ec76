"""Batch encoding with a pretrained tokenizer, using a word-level cache to avoid repeated work."""

import hashlib
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.texts import from_bytes, get_text_bytes_and_offsets

IDS = pa.large_list(pa.uint32())
REMEMBERED_BYTES = 64 << 20
TEXTS_PER_CALL = 512

# Covers cases where tokenization can depend on context across a space: common phrases, repeated
# whitespace, contractions, numbers, punctuation and combining marks.
_PROBE = (
    "It's one of the  best\n in the U.S. , 1 000 's \u0301e ΟΔΟΣ ( a ) \u00a0 \t 中 文 ! ! \n"
    "Yes, no...\nA well-known f(x)=y;\n\nand/or a@b.org!\r\nend\n"
)

# The second-to-last UTF-8 byte of every non-ASCII character that any library treats as whitespace.
_NEAR_WHITE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Some tokenizers treat apostrophes and underscores as part of a word, depending on what follows.
_MARKS = set(string.punctuation) - set("'_")
_PLAIN_WORD = r"\A [\p{Latin}\p{Cyrillic}]+\z"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with the Spark tasks that use it."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a ``.json`` or ``.model`` file from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a hash of the file contents and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, without added special tokens, truncation or padding."""
        return _get_cached_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_cached_encoder(file: TokenizerFile) -> "_Encoder":
    """Return one encoder per worker process so that its word cache is reused across tasks."""
    return _Encoder(file)


class _Encoder:
    """Encoder that caches token ids per word if the tokenizer never merges across spaces."""

    def __init__(self, file: TokenizerFile):
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], IDS)
        if file.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=file.content)
            self._call = lambda texts: model.encode(texts, num_threads=1)
            self._by_word = False
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(file.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._call = lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE])
        self._breaks = _build_word_boundary_mask(tokenizer)
        self._by_word = (
            not any(
                token.rstrip or " " in token.content.lstrip(" ")
                for token in added_tokens
            )
            and len(set(tokenizer.encode("of the", add_special_tokens=False).word_ids))
            == 2
            and self._encode_by_word(probe).equals(self._encode_whole(probe))
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        batches = batched(texts.to_pylist(), TEXTS_PER_CALL)
        chunks = [pa.array(self._call(list(batch)), IDS) for batch in batches]
        return pa.concat_arrays([pa.array([], IDS), *chunks])

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        words, text_offsets = _split_into_words(texts, self._breaks)
        dict_encoded = words.dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for distinct ``words``, encoding and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self._encode_new(uncached_words)]),
        )
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        """Encode uncached words, concatenating plain words into batches.

        The library's per-text overhead is about as large as the cost of encoding one word.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        batches = batched(words.filter(is_plain).to_pylist(), TEXTS_PER_CALL)
        chunks = [
            self._encode_whole(words.filter(~is_plain)),
            *map(self._encode_run, batches),
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_run(self, words: tuple[str, ...]) -> pa.LargeListArray:
        """Encode the concatenated words and assign each token to the word it starts in."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_offsets = np.searchsorted(token_starts, np.cumsum([0, *map(len, words)]))
        return pa.LargeListArray.from_arrays(
            word_offsets, pa.array(encoding.ids, pa.uint32())
        )


def _build_word_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values at which the tokenizer starts a new word.

    Splitting on these as well as on spaces improves the cache hit rate: "end", "end," and "end."
    share one entry, and the last word of a line is separated from the first word of the next, a
    pair that rarely recurs.
    """
    reserved_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def starts_word(char: str, prefix: str) -> bool:
        encoding = tokenizer.encode(f"{prefix}{char}the", add_special_tokens=False)
        is_boundary = encoding.char_to_word(len(prefix) - 1) != encoding.char_to_word(
            len(prefix)
        )
        return is_boundary and char not in reserved_chars

    boundary_chars = [" ", *(char for char in _MARKS if starts_word(char, "of"))]
    if all(starts_word("\n", prefix) for prefix in ("of", "of.", "1")):
        boundary_chars.append("\n")
    return np.isin(np.arange(256), list(map(ord, boundary_chars)))


def _split_into_words(
    texts: pa.Array, boundary_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before boundary bytes, returning the words and each text's first word index.

    Splits at whitespace only if it follows non-whitespace, and at punctuation only if it follows
    an ASCII letter.
    """
    data, offsets = get_text_bytes_and_offsets(texts)
    candidates = np.flatnonzero(boundary_mask[data[2:]]) + 2
    prev_bytes = data[candidates - 1]
    follows_whitespace = (prev_bytes <= 0x20) | (
        (prev_bytes >= 0x80) & _NEAR_WHITE_SPACE[data[candidates - 2]]
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = np.where(
        data[candidates] <= 0x20, ~follows_whitespace, _LETTERS[prev_bytes]
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return from_bytes(data, split_offsets), np.searchsorted(split_offsets, offsets)
