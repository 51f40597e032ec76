"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), which move a middle span to the end.

Texts are split at *unit* boundaries. A unit is a run of ASCII letters or any other single code
point, so a split never falls inside an ASCII word or a multi-byte character.
"""

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from ledgerloom.llm.fenwick import FenwickTree
from ledgerloom.llm.texts import (
    get_text_bytes_and_offsets,
    sanitize_text,
    with_arrow_columns,
)

BLOCK_BYTES = 128
_UNITS, _CODE_POINTS = 0, 1
_SPLIT_SCHEMA = pa.struct(
    dict.fromkeys(["n_units", "prefix_chars", "middle_chars"], pa.int64())
)


@dataclass(frozen=True)
class InfillingConfig:
    """The percentage of texts to transform, the suffix-first percentage of those, and sentinels."""

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Percentages must lie between 0 and 100")
        # Otherwise a sentinel and its adjacent text could be mistaken for another sentinel.
        if any(
            sentinel.startswith(other)
            for sentinel, other in permutations(self.marks, 2)
        ) or any(
            sentinel[0] in other[1:] for sentinel in self.marks for other in self.marks
        ):
            raise ValueError(
                "No mark may start with another, or repeat any mark's first character"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The sentinels that precede the prefix, suffix and middle, in that order."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` columns.

    The ``psm`` form is prefix-suffix-middle and ``spm`` is suffix-prefix-middle, with each segment
    preceded by its sentinel. A ``plain`` output is the original text, and both its length columns
    are null. Null and empty texts produce an empty plain output, and texts that contain a sentinel
    stay plain. Equal split points produce an empty middle.

    Sampling of the split points and form depends only on the seed and ``doc_id``, so reruns and
    duplicate rows produce the same output; all null IDs share the same random values. No shuffle is
    needed, texts are never truncated, and empty input produces empty output. Result columns
    overwrite input columns of the same name.
    """
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    )
    text, form = sanitize_text(), col("form")
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    sampled_form = when(is_plain, "plain").when(
        form_hash % 100 < config.suffix_first_percent, "spm"
    )

    prefix_chars = col("prefix_chars")
    middle_chars = col("middle_chars")
    prefix = lit(config.prefix_mark), left(text, prefix_chars)
    suffix = lit(config.suffix_mark), substr(text, prefix_chars + middle_chars + 1)
    middle = lit(config.middle_mark), substr(text, prefix_chars + 1, middle_chars)
    return (
        with_arrow_columns(
            docs, _find_split_points, _SPLIT_SCHEMA, text, split_hash_a, split_hash_b
        )
        .withColumn("form", sampled_form.otherwise("psm"))
        .withColumns(
            {
                "output": when(form == "psm", concat(*prefix, *suffix, *middle))
                .when(form == "spm", concat(*suffix, *prefix, *middle))
                .otherwise(text),
                "prefix_chars": when(form != "plain", prefix_chars),
                "middle_chars": when(form != "plain", middle_chars),
            }
        )
    )


def restore_original_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""
    context = substring_index("output", config.middle_mark, 1)

    def extract_segment(sentinel: str, other_sentinel: str) -> Column:
        return substring_index(
            substring_index(context, sentinel, -1), other_sentinel, 1
        )

    restored = concat(
        extract_segment(config.prefix_mark, config.suffix_mark),
        substring_index("output", config.middle_mark, -1),
        extract_segment(config.suffix_mark, config.prefix_mark),
    )
    return when(col("form") == "plain", col("output")).otherwise(restored)


class _UnitIndex:
    """Fenwick tree of unit and code point counts over fixed-size blocks of concatenated texts.

    Each is counted at its first byte, so one that spans a block boundary is counted only once.
    """

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        num_blocks = len(data) // BLOCK_BYTES + 1
        lowercased = data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        follows_letter = np.insert(is_letter, 0, False)
        follows_letter[text_starts] = False
        is_start = np.zeros((2, num_blocks * BLOCK_BYTES), bool)
        is_start[:, : len(data)] = data & 0xC0 != 0x80
        is_start[_UNITS, : len(data)] &= ~(is_letter & follows_letter[:-1])
        self._starts = is_start.reshape(2, num_blocks, BLOCK_BYTES)
        self._tree = FenwickTree(
            np.bitwise_count(np.packbits(self._starts, axis=2)).sum(axis=2).T
        )

    def before_byte(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, offsets_in_block = np.divmod(byte_offsets, BLOCK_BYTES)
        is_before = np.arange(BLOCK_BYTES) < offsets_in_block[:, None]
        return self._tree.before(blocks).T + (self._starts[:, blocks] & is_before).sum(
            axis=2
        )

    def code_points_before_unit(self, units: np.ndarray) -> np.ndarray:
        """Return each unit's code point offset. One past the last unit maps to the total length."""
        blocks, prefix_sums = self._tree.descend(_UNITS, units)
        is_start = self._starts.take(blocks, axis=1, mode="clip")
        is_before = (
            is_start[_UNITS].cumsum(axis=1) <= (units - prefix_sums[:, _UNITS])[:, None]
        )
        offsets_in_block = (is_start[_CODE_POINTS] & is_before).sum(axis=1)
        return prefix_sums[:, _CODE_POINTS] + np.where(
            blocks < self._starts.shape[1], offsets_in_block, 0
        )


def _find_split_points(texts: pa.Array, *draws: pa.Array) -> dict:
    data, offsets = get_text_bytes_and_offsets(texts)
    index = _UnitIndex(data, offsets)
    unit_offsets, char_offsets = index.before_byte(offsets)
    n_units = np.diff(unit_offsets)
    splits = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    start, end = (
        index.code_points_before_unit(unit_offsets[:-1] + split) for split in splits
    )
    return {
        "n_units": n_units,
        "prefix_chars": start - char_offsets[:-1],
        "middle_chars": end - start,
    }
