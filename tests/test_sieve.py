"""Test that the pre-join Bloom filter has no false negatives and few false positives."""

from pyspark.sql.functions import col, lit, nullif

from ledgerloom.operators import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key % 10 = 0 OR key IS NULL")
    might_contain = sieve.bloom_might_contain(
        keys_df.select(col("key").cast("int")), "key"
    )
    assert keys_df.filter(might_contain).count() == 10_000
    assert df.filter(might_contain).count() < 13_000
    assert df.filter(sieve.bloom_might_contain(df.limit(0), "key")).count() == 0


def test_bloom_filter_over_capacity_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 20_000)
    df = spark.range(200_000)
    assert df.filter(sieve.bloom_might_contain(df, "id")).count() == 200_000
