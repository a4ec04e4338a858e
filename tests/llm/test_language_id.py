"""Tests for language identification against a reference implementation and held-out documents. Short texts are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import product
from random import Random
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_and_check_passthrough, documents
from tests.support import assert_rows_equal
from wattloom.llm import queries
from wattloom.llm.language_id import fit_language_model, identify_languages

ALPHABETS = {"aa": "abcdé", "bb": "cdefñ", "cc": "af황사"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "1 AS size", "2 AS level"
    )


def collect_predictions(spark, model, texts):
    docs = documents(spark, enumerate(texts)).withColumn("score", F.lit("replaced"))
    rows = sorted(
        collect_and_check_passthrough(identify_languages(docs, model)),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == texts
    return [(row["lang_pred"], row["score"]) for row in rows]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def compute_reference_probabilities(training_rows, texts):
    counts = defaultdict(Counter)
    priors = Counter(lang for lang, _ in training_rows)
    for lang, text in set(training_rows):
        for word, order in product(regex.findall(r"\pL+", text.lower()), range(6)):
            counts[lang, order].update(features(word, order))

    def score_word(word, lang):
        for order in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, order)
                if any(counts[other_lang, order][f] for other_lang in priors)
            ]
            if known_features:
                unseen_probability, lang_counts = (
                    0.2
                    / max(counts[other_lang, order].total() for other_lang in priors),
                    counts[lang, order],
                )
                return fmean(
                    math.log(lang_counts[f] / lang_counts.total() or unseen_probability)
                    for f in known_features
                )
        return 0

    for text in texts:
        words = regex.findall(r"\pL+", text.lower())
        weights = {
            lang: priors[lang] * math.exp(sum(score_word(word, lang) for word in words))
            for lang in priors
        }
        yield {lang: weights[lang] / sum(weights.values()) for lang in weights}


def test_scores_match_reference_word_to_ngram_backoff(spark):
    rng = Random(0)

    def generate_text(alphabet, n_words):
        return ", ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
        ).title()

    rows = [
        (lang, generate_text(ALPHABETS[lang], 20))
        for lang in ["aa"] * 9 + ["bb"] * 5 + ["cc"] * 2
    ]
    texts = [generate_text("abcdéfñ황xyz", rng.randint(1, 3)) for _ in range(200)]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, rows[0], (None, "xyz"), ("aa", None)])
    )
    for (lang, score), expected in zip(
        collect_predictions(spark, model, texts),
        compute_reference_probabilities([*rows, rows[0]], texts),
    ):
        assert [score, expected[lang]] == pytest.approx(
            [max(expected.values())] * 2, rel=1e-4
        )


def test_handles_non_alphabetic_texts_ties_unknown_scripts_and_long_texts(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("b", "same one"), ("a", "same two")])
    )
    non_alphabetic_texts = [*EDGE_CASE_TEXTS[:3], "12 ?! 😀 ́"]
    assert collect_predictions(spark, model, non_alphabetic_texts) == [("und", 0.0)] * 4
    assert collect_predictions(spark, model, ["SAME", "SAME", "ДА"]) == [("a", 0.5)] * 3
    assert collect_predictions(
        spark, model, ["two " * 300_000 + "one " * 400_000, "n" * 500_000]
    )[0] == ("b", 1.0)


def test_handles_empty_tables(spark):
    empty_model, empty_vocabulary_model = (
        fit_language_model(make_labelled_df(spark, rows))
        for rows in ([], [("a", "12")])
    )
    assert collect_predictions(spark, empty_model, []) == []
    assert collect_predictions(spark, empty_model, ["word", None]) == [("und", 0.0)] * 2
    assert collect_predictions(spark, empty_vocabulary_model, ["word", None]) == [
        ("a", 1.0),
        ("und", 0.0),
    ]


def test_training_sample_is_bounded_and_retains_rare_language(spark):
    rng = Random(0)
    rows = [("common", "".join(rng.choices("abcdefgh", k=10))) for _ in range(2000)]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, *rows[:1] * 1000, ("rare", "xyz")]),
        0,
        max_training_bytes=2000,
    )
    assert 190 < len(model.names) <= 200
    assert model.owners.tolist().count(model.languages.index("rare")) == 1


def test_noisy_labels_do_not_exhaust_training_budget(spark):
    rng = Random(0)

    def generate_text(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(40))

    rows = [
        (alphabet, generate_text(alphabet))
        for alphabet in ("abc", "def")
        for _ in range(200)
    ]
    noisy_rows = [(f"stray {number}", "x") for number in range(300)]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, *noisy_rows]), max_training_bytes=20_000
    )
    assert [
        lang
        for lang, _ in collect_predictions(
            spark, model, [generate_text("abc"), generate_text("def")]
        )
    ] == ["abc", "def"]


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.predicted_languages(spark, sample_dir)
    joined_df = docs.join(predictions_df, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )
    relabelled_df = joined_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.predicted_languages(spark, str(tmp_path)), predictions_df)
