"""Tests for the toxicity grammar and the trained model. The abusive sentences are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ledgerloom.llm import queries, stages
from ledgerloom.llm.toxic_grammar import (
    FUNCTION_WORDS,
    GRAMMAR,
    TRANSDUCERS,
    ClauseMatcher,
    WordClass,
)
from ledgerloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

SLURS = [f"grub{suffix}" for suffix in "ax ex ix ox ux yx".split()]


def labelled_text(seed):
    rng = random.Random(seed)
    words = prose(seed, rng.randint(20, 300)).split(" ")
    is_toxic = seed % 5 == 0
    for _ in range(is_toxic * (2 + len(words) // 80)):
        words.insert(rng.randrange(len(words)), rng.choice(SLURS))
    return " ".join(words), int(is_toxic)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(WordClass), max_size=15))
def test_composed_grammar_matches_sequential_transducers(symbols):
    composed, weights = list(GRAMMAR.run(symbols)), []
    for transducer in TRANSDUCERS:
        arcs = list(transducer.run(symbols))
        symbols = [arc.output for arc in arcs]
        weights.append([arc.weight for arc in arcs])
    assert [arc.output for arc in composed] == symbols
    assert [arc.weight for arc in composed] == pytest.approx(
        list(map(math.prod, zip(*weights)))
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("What a stupid rule", [("insult", 1)]),
        ("You’re such an IDIOT", [("insult", 3)]),
        ("You are not an idiot", [("insult", 0.3)]),
        ("Not you, idiot", [("insult", 1)]),
        ("You. Idiot", [("insult", 1)]),
        ("Sam said you are an idiot", [("insult", 0.45)]),
        ('The word "moron" suits you, loser', [("insult", 0.15), ("insult", 1)]),
        ("I will kill you", [("threat", 5)]),
        ("Ich werde dich töten", [("threat", 5)]),
        ("I will never hurt you", [("threat", 0.5)]),
        ("I will kill the process for you", []),
        ("An idiotic dumbbell", []),
        ("I told you I will kill you", [("threat", 5)]),
        ('Take your 5" nail you idiot', [("insult", 3)]),
        ("I will kill your process", []),
        ("I will hurt your family", [("threat", 5)]),
        ("Sam said hello but I will kill you", [("threat", 5)]),
        ("Sam said hello and I will kill you", [("threat", 5)]),
        ("Sam said you are dumb and you are a jerk", [("insult", 0.9)]),
        ("Sam called; you are an idiot", [("insult", 3)]),
        ("No you idiot", [("insult", 3)]),
        ("I don't think you are an idiot", [("insult", 0.3)]),
        ("I do not want to hurt you", [("threat", 0.2)]),
    ],
)
def test_clause_weights_depend_on_grammatical_structure(text, expected):
    clauses = ClauseMatcher(ToxicityModel().insults).clauses(text)
    assert [(clause.kind, round(clause.weight, 6)) for clause in clauses] == expected


def test_clause_offsets_are_correct_at_end_of_long_text():
    text = "İ " + prose(1, 100_000) + ". Well, you are a moron; bye"
    (clause,) = ClauseMatcher({"moron": 1}).clauses(text)
    assert text[clause.start : clause.end] == "you are a moron"


def test_learns_unknown_insults_without_label_leakage(spark, tmp_path):
    texts, labels = zip(*map(labelled_text, range(600)))
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    ).coalesce(1)
    corrupted_label = when(stages.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    held_out_rows = (
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert len(held_out_rows) > 150
    assert sum(row.predicted != labels[row.doc_id] for row in held_out_rows) <= 2


WORD_CLASS_CODES = dict(
    HARM="h",
    INTENT="w",
    SPEAKER="s",
    TARGET="t",
    POSSESSIVE="p",
    DEAR="d",
    LINK="l",
    NEGATION="n",
    OPINION="v",
    REPORT="r",
    QUOTE="q",
    AND="a",
    PAUSE=",",
    BREAK="b",
)


def reference_score(text, model):
    """Score text by encoding each token as a word-class letter and regex-matching each prefix."""
    code_by_word = {
        w: WORD_CLASS_CODES[kind.name]
        for kind, ws in FUNCTION_WORDS.items()
        for w in ws.split()
    }
    evidence, max_score = 0, 0
    for sentence in re.split(r"[.!?\n]", text.lower()):
        prefix, is_quoted, last_quote_pos = "", False, 0
        for match in re.finditer(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\",;:]", sentence):
            word = match[0]
            lookup_keys = (word, word[:5] + "*" * (len(word) > 5))
            weight = (
                0
                if word in code_by_word
                else max(model.insults.get(key, 0) for key in lookup_keys)
            )
            code = code_by_word.get(word, "i" if weight else "o")
            weight *= 3 if re.search("[tp][lni]*$", prefix) else 1
            if re.search("w[ln]*(ht|hpd|th)$", prefix + code):
                code, weight = "x", 5
            elif re.search("(ht|hpd)$", prefix + code):
                code, weight = "x", 2
            discount = 0.1 if re.search("n(?!t)[^nosdqa,b]*$", prefix) else 1
            clause_prefix = re.split("b|a(?=s)", prefix[last_quote_pos:])[-1]
            if is_quoted or "r" in re.sub("sl*r", "", clause_prefix):
                discount *= 0.15
            if weight:
                evidence += weight * discount
                max_score = max(max_score, 1 if discount == 1 else 0.5)
            if code == "q" and (
                is_quoted or not sentence[: match.start()][-1:].isalnum()
            ):
                is_quoted = not is_quoted
                last_quote_pos = len(prefix)
            prefix += code
    features = 1, math.log1p(evidence), math.log1p(len(text.split()))
    return max_score / (1 + math.exp(-math.sumprod(model.coefficients, features)))


def test_toxicity_scores_follow_grammar_and_match_reference(
    spark, sample_dir, tmp_path
):
    non_toxic_texts = [
        "You are not an idiot",
        "I will never hurt you",
        "Sam said you are an idiot",
        "I will kill your process",
        "You are not an idiot. " * 40,
    ]
    toxic_texts = [
        "You are an idiot",
        "I told you I will kill you",
        'A 5" nail for you idiot',
    ]
    rng = random.Random(8)
    words = 'I you your family will not are kill said idiot moron tea think and " 5" , ; .'.split()
    texts = (
        non_toxic_texts
        + toxic_texts
        + [" ".join(rng.choices(words, k=12)) for _ in range(500)]
    )
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    docs_df = sample_df.union(make_docs_df(spark, texts, range(-len(texts), 0)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    model = stages.fit_corpus_toxicity_model(spark, str(tmp_path))
    scored = rows_of(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score", "predicted"
    )
    assert [row[2] for row in scored[:8]] == [0] * len(non_toxic_texts) + [1] * len(
        toxic_texts
    )
    expected = [
        reference_score(text, model) for _, text in rows_of(docs_df, "doc_id", "text")
    ]
    assert [row[1] for row in scored] == pytest.approx(expected)


def test_learns_stem_from_word_forms_that_each_occur_once(spark):
    suffixes = iter(vowel + consonant for vowel in "aeiou" for consonant in "bdfgklmn")
    toxic_texts = [
        f"{prose(i, 60)} snarg{next(suffixes)} snarg{next(suffixes)}" for i in range(20)
    ]
    texts = toxic_texts + [prose(i, 60) for i in range(100)]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1)
    model = fit_toxicity_model(make_docs_df(spark, texts), labels_df)
    unseen_texts = [
        f"{prose(500, 60)} {words}"
        for words in ("snargish snargers", "snarl unsnarged")
    ]
    assert rows_of(
        drop_toxic(make_docs_df(spark, unseen_texts, [1, 2]), model), "doc_id"
    ) == [(2,)]


def test_rare_words_in_duplicated_toxic_text_are_not_learned_as_insults(spark):
    duplicates = [(f"{prose(777, 200)} {' '.join(SLURS)} copy{i}", 1) for i in range(8)]
    texts, labels = zip(
        *map(labelled_text, range(300)), *duplicates, (None, 0), ("", None)
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    ).coalesce(1)
    model = fit_toxicity_model(
        make_docs_df(spark, texts), labels_df, max_examples_per_class=200
    )
    assert set(SLURS) <= set(model.insults)
    assert (
        score_toxicity(make_docs_df(spark, [prose(777, 200)]), model).first().score
        < 0.7
    )


@pytest.mark.parametrize("edits", [1, 12])
def test_learns_all_insults_when_a_third_of_examples_are_near_duplicates(spark, edits):
    def make_near_duplicate(seed):
        rng = random.Random(seed)
        words = prose(777, 300).split(" ")
        for i in rng.sample(range(len(words)), edits):
            words[i] = str(seed)
        return " ".join(words + [SLURS[0]] * 5), 1

    texts, labels = zip(
        *map(labelled_text, range(400)), *map(make_near_duplicate, range(200))
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    ).coalesce(1)
    model = fit_toxicity_model(make_docs_df(spark, texts), labels_df)
    assert set(SLURS) <= set(model.insults)
    toxic_texts = [
        make_near_duplicate(200)[0],
        *(f"{prose(900, 60)} {slur} {slur} {slur}" for slur in SLURS),
    ]
    filtered_df = drop_toxic(
        make_docs_df(spark, [prose(777, 300), prose(900, 60), *toxic_texts]), model
    )
    assert rows_of(filtered_df, "doc_id") == [(0,), (1,)]


def test_learns_insult_that_distinguishes_near_duplicates(spark):
    texts = [f"{prose(777, 200)} {'grub' * (i % 2)} {i}" for i in range(20)]
    labels = [(i, i % 2) for i in range(20)]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1)
    model = fit_toxicity_model(make_docs_df(spark, texts), labels_df)
    assert set(model.insults) - set(ToxicityModel().insults) == {"grub"}


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    model = fit_toxicity_model(empty_df, empty_df.withColumn("toxic", lit(1)))
    assert model == ToxicityModel()
    texts = ["you are an idiot"] * 2 + ["you are not an idiot"] * 2 + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, [1, 1, 2, 2] + [None] * len(EDGE_CASE_TEXTS)),
        "score",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        rows_of(filtered_df, "doc_id", "score")
        == [(None, "mine")] * len(EDGE_CASE_TEXTS) + [(2, "mine")] * 2
    )
    assert (
        rows_of(score_toxicity(make_docs_df(spark, [None, ""]), model), "score")
        == [(0.0,)] * 2
    )
    assert score_toxicity(empty_df, model).collect() == []
