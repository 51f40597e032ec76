"""Test the corpus pipeline end to end."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerloom.llm import queries, texts
from ledgerloom.llm.secret_scan import scan_secrets
from ledgerloom.llm.settings import documents
from ledgerloom.workspace import stored
from tests.builders import rows_of
from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns


def write_corpus(spark, corpus_dir, docs_df):
    docs_df.withColumn("lang", lit("en")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = make_docs_df(spark, [prose(500, 30)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    docs_df.select("doc_id", lit(0).alias("toxic")).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    # The toxic document is synthetic test data.
    texts_to_drop = [
        "You are a worthless idiot",
        prose(3, 99),
        f"{prose(60, 80)} {prose(500, 30)}",
    ]
    all_texts = [
        *(prose(seed, 100) for seed in range(40)),
        None,
        "",
        *texts_to_drop,
        prose(7, 100),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, all_texts, [*range(45), 7]), "domain", "n_tokens", "score"
    )
    corpus_dir = write_corpus(spark, tmp_path, docs_df)

    ids_by_stage, df = {}, documents(spark, corpus_dir)
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents(spark, corpus_dir).dtypes
        df = stored(stage(spark, df, corpus_dir))
        ids_by_stage[name] = [doc_id for doc_id, in rows_of(df, "doc_id")]
    assert ids_by_stage["toxicity"] == sorted([*range(42), 7, 43, 44])
    assert ids_by_stage["near_duplicates"] == [*range(42), 44]
    assert ids_by_stage["decontamination"] == list(range(42))
    assert len([doc_id for doc_id in ids_by_stage["mixing"] if doc_id < 40]) == 32
    assert ids_by_stage["token_output"] == ids_by_stage["mixing"]


def test_long_document_with_null_id_passes_all_stages_without_truncation(
    spark, tmp_path
):
    long_text = prose(9, 400_000)
    corpus_dir = write_corpus(spark, tmp_path, make_docs_df(spark, [long_text], [None]))
    df = documents(spark, corpus_dir)
    for _, stage in corpus_pipeline.STAGES:
        assert rows_of(df, "doc_id", "text") == [(None, long_text)]
        df = stored(stage(spark, df, corpus_dir))
    ((doc_id, start, n_tokens, _),) = df.collect()
    assert (doc_id, start) == (None, 0) and n_tokens > 400_000


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, make_docs_df(spark, []))
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.source_mixture, lambda *args: scan_secrets(documents(*args), None)],
)
def test_mixing_and_secret_scan_plans_avoid_python_udfs_and_cartesian_joins(
    spark, small_dir, query, capsys
):
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian", capsys.readouterr().out
    )


def test_batches_are_bounded_and_cover_every_row(monkeypatch):
    monkeypatch.setattr(texts, "BATCH_BYTES", 10)
    column = pa.array(["", "abcd", "efghij", "k", "x" * 25, "", "y"])
    assert [
        column[batch_slice].to_pylist()
        for batch_slice in texts.iter_batch_slices(column)
    ] == [
        ["", "abcd", "efghij"],
        ["k"],
        ["x" * 25],
        ["", "y"],
    ]
