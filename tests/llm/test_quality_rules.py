"""Tests for line-level and document-level quality filtering, using synthetic prose, menus and spam."""

from random import Random

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
    generate_sentence,
)
from wattloom.llm import queries, queries_sql
from wattloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_failed_line_rule,
)

FAULTS = {
    "Home | News | About us | Contact.": "navigation",
    "Start > Section > Page": "navigation",
    "Read more…": "navigation",
    "Weiterlesen …": "navigation",
    "Lees verder...": "navigation",
    "← Artículo anterior.": "navigation",
    "Seite 1 2 3 … 12 Weiter": "navigation",
    "Cliquez ici !": "navigation",
    "Diese Seite verwendet Cookies.": "boilerplate",
    "Tous droits réservés.": "boilerplate",
    "Consulte nuestra política de privacidad.": "boilerplate",
    "(C) 2019 Voorbeeld BV, alle rechten voorbehouden.": "boilerplate",
    "Testo disponibile con licenza CC BY-SA 4.0.": "boilerplate",
    "Sie wartete lange, und dann …": None,
    "Elle a fait des cookies pour la fête.": None,
    "This site uses cookies.": "boilerplate",
    "© 2024 Example. ALL RIGHTS RESERVED.": "boilerplate",
    "a heading without any end": "punctuation",
    "see example.org for more": "punctuation",
    "BUY!! NOW!! cheap$$$ pills###.": "punctuation",
    "": None,
    'She said "it works."': None,
    "It ended. Then the text was cut": None,
    "今天天气很好。": None,
    "A long discussion of the terms of use is no notice, " * 4 + "after all.": None,
    "One | separator in a sentence that goes on for a good while makes no menu.": None,
}


def test_reports_first_failed_rule_for_each_line(spark):
    failed_rule = first_failed_line_rule(
        F.col("text"), F.length("text"), QualityRules()
    )
    assert (
        dict(documents(spark, enumerate(FAULTS)).select("text", failed_rule).collect())
        == FAULTS
    )


def test_filters_lines_before_applying_document_thresholds(spark):
    rng = Random(0)
    body = generate_sentence(rng, 40)
    long_text = generate_sentence(rng, 60_000)
    ten_words = "a b c d e f g h i j."
    expected_by_text = {
        f"Home | News\n{body}\n\nAll rights reserved.": (f"{body}\n", True),
        f"{ten_words}\n{'x' * 20}": (ten_words, True),
        f"{ten_words}\n{'x' * 21}": (ten_words, False),
        "Only nine words are not enough for a document.": (
            "Only nine words are not enough for a document.",
            False,
        ),
        f"{body} {body}": (f"{body} {body}", False),
        long_text: (long_text, True),
        "": ("", False),
        None: ("", False),
    }
    rows = [(None, text) for text in expected_by_text] * 2
    actual = collect_and_check_passthrough(
        apply_quality_rules(
            documents(spark, rows).withColumn("Kept", F.lit("replaced"))
        )
    )
    assert [(row["clean_text"], row["kept"]) for row in actual] == [
        expected_by_text[text] for _, text in rows
    ]
    assert [
        actual[0][f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [1, 1, 0]
    assert "Kept" not in actual[0]


def test_quality_metrics_match_sql_on_edge_cases(spark, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b ", "c\n", "\n", " ", "é|#"], k=size))
        for size in range(90)
    ]
    boundary_texts = [
        f"a b c d e {generate_sentence(rng, count)} a b c d e" for count in (39, 40)
    ]
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, *texts, *boundary_texts]))
    docs.select("doc_id", "text").toPandas().to_parquet(tmp_path / "documents.parquet")
    assert_matches_corpus_sql(
        apply_quality_rules(docs), queries_sql.QUALITY_MEASURES, str(tmp_path)
    )


def test_generated_corpus_matches_sql_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_corpus_sql(quality_df, queries_sql.QUALITY_MEASURES, sample_dir)
    labelled_df = quality_df.where("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_quality_filter_avoids_python_udfs_shuffles_and_recomputation(
    spark, sample_dir
):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_dir).where("kept"))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("xxhash64") == 1


def clean_lines_reference(lines):
    """Return the cleaned text and fraction of characters removed, using the rule violations in ``FAULTS``."""
    n_removed_chars = sum(len(line.strip()) for line in lines if FAULTS[line.strip()])
    valid_lines = [line for line in lines if not FAULTS[line.strip()]]
    return "\n".join(valid_lines), n_removed_chars / max(
        sum(len(line.strip()) for line in lines), 1
    )


def test_quality_rules_match_reference_on_random_documents(spark):
    rng = Random(2)
    line_pool = [*FAULTS, *(f" {line}\r" for line in FAULTS)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(300)]
    for row in collect_and_check_passthrough(
        apply_quality_rules(documents(spark, enumerate(texts)))
    ):
        clean_text, removed_fraction = clean_lines_reference(row["text"].split("\n"))
        assert (row["clean_text"], row["lost_share"]) == (clean_text, removed_fraction)
        assert row["kept"] == (removed_fraction <= 0.5 and not row["base_failed"])
