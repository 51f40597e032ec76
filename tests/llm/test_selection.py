"""Test bounded sampling and Bloom filter splitting."""

import pytest

from ledgerloom.llm import selection
from tests.builders import rows_of


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    (single_partition_df, sample_weight), (multi_partition_df, _) = (
        selection.bounded_sample(spark.range(5_000, numPartitions=n_partitions), 100)
        for n_partitions in (1, 4)
    )
    assert rows_of(single_partition_df) == rows_of(multi_partition_df)
    assert (single_partition_df.count(), sample_weight) == (100, 50)
    assert selection.bounded_sample(spark.range(7), 100)[0].count() == 7


@pytest.mark.parametrize("words, most", [(1 << 20, 510), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(selection, "FILTER_WORDS", words)
    keys_df = spark.range(0, 20_000, 40)
    matched, unmatched = map(
        rows_of, selection.split_by_bloom_filter(spark.range(20_000), keys_df, "id")
    )
    assert set(rows_of(keys_df)) <= set(matched)
    assert len(set(matched)) == len(matched) <= most
    assert sorted(matched + unmatched) == [(i,) for i in range(20_000)]
