"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_sentence,
)
from tests.support import assert_rows_equal, list_data_files, stop_before_commit
from wattloom.sources.parquet_files import save_parquet
from wattloom.storage.workspace import get_shared_folder


def test_each_stage_applies_expected_edits_and_filters(spark, tmp_path):
    rng = Random(0)
    clean_text, passage, unique_text, null_id_text, long_text = (
        generate_sentence(rng, count) for count in (200, 60, 300, 20, 20_000)
    )
    repeated_lines = "\n".join(generate_sentence(rng, 8) for _ in range(3))
    first_line = generate_sentence(rng, 12)
    texts = {
        1: f"Home | News\n{clean_text}",
        2: "WIN!! BIG!! $$$ " + " ".join(f"NOW{number}!!" for number in range(20)),
        3: f"{repeated_lines}\n{passage}",
        4: f"{first_line}\n{repeated_lines}",
        5: repeated_lines,
        6: f"Changed {clean_text}",
        7: f"{unique_text} {passage}",
        8: long_text,
        None: null_id_text,
    }
    rows = [*texts.items(), (8, long_text), *enumerate(EDGE_CASE_TEXTS, 20)]
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.lit(None).cast("long"), "kept": F.lit("mine")}
    )
    expected_changes = [
        ({1: clean_text}, 2),
        ({4: first_line}, 5),
        ({}, 6),
        ({7: unique_text}, -1),
    ]

    for (name, stage), (edited_texts, dropped_id) in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_changes
    ):
        result_df = save_parquet(stage(spark, docs, ""), f"{tmp_path}/{name}")
        assert result_df.dtypes == docs.dtypes
        docs, texts = result_df, {
            doc_id: text
            for doc_id, text in (texts | edited_texts).items()
            if doc_id != dropped_id
        }
        actual = collect_and_check_passthrough(docs)
        assert {row["doc_id"]: row["text"] for row in actual} == texts, name
        assert all(
            (row["n_chars"], row["kept"]) == (len(row["text"]), "mine")
            for row in actual
        )
    assert len(actual) == len(texts)
    assert {
        row.doc_id
        for row in corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, "").collect()
    } == set(texts)


def test_pipeline_handles_empty_input_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert not list(shared_dir.glob("*-steps-*"))
    assert [
        name
        for name, _ in corpus_pipeline.PIPELINE_STAGES
        if list(shared_dir.glob(f"*/{name}"))
    ] == ["best_fit_packing"]


def test_pipeline_drops_mostly_duplicate_documents_and_resumes_after_interruption(
    spark, tmp_path
):
    rng = Random(1)
    lines = [generate_sentence(rng, 30) for _ in range(6)]
    passage = generate_sentence(rng, 60)
    texts = [
        "\n".join(lines),
        "\n".join([f"Edited {lines[0]}", *lines[1:4], f"Edited {lines[4]}", lines[5]]),
        f"{generate_sentence(rng, 40)} {passage}",
        f"Just four more words. {passage}",
        f"Only a heading.\n{lines[2]}",
        "\n".join([generate_sentence(rng, 70), *lines[:2]]),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    with stop_before_commit(2):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    first_stage_files = list_data_files(tmp_path / "out/quality_rules")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows_equal(packed_df.select("doc_id").distinct(), [(0,), (2,), (5,)])
    assert first_stage_files and first_stage_files < list_data_files(tmp_path / "out")
