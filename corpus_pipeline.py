"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last preserves the
input columns: ``n_chars`` stays in sync with the text, and other columns pass through regardless of their names.
Nulls, ties and duplicate rows are handled as documented by each stage's operator, and every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.llm.columns import isolate_columns, split_words
from wattloom.llm.jaccard_join import drop_similar_documents
from wattloom.llm.line_dedup import SingleLineThresholds, remove_repeated_lines
from wattloom.llm.packing import pack_pieces
from wattloom.llm.quality_rules import QualityRules, apply_quality_rules
from wattloom.llm.queries import checksummed_pieces, read_table
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.sources.parquet_files import save_parquet
from wattloom.storage.commit_log import CommitLog
from wattloom.storage.settings import pin_settings
from wattloom.storage.workspace import make_unique_path, temporary_folder

# Duplicate lines totaling at least this many words count as copied content, not boilerplate like a notice or signature.
_COPIED_WORDS = 50


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and strip their failing lines. Null and empty texts are dropped."""
    return _filter_by_quality_rules(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines and long or frequent single lines, keeping the first occurrence.

    Drop a document if it becomes blank, falls below the minimum length, or loses most of its words (at least 50).
    Such a near-duplicate would retain only its few edited lines, which no later stage could match to the original.
    """
    return _strip_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_similar_documents(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that become too short."""
    return _strip_duplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a sequence. Null text is treated as empty."""
    return pack_pieces(checksummed_pieces(docs))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result (to the shared folder by default) and reading it back.

    If ``output`` is set, every stage's result is kept there and an interrupted run resumes after the last
    completed stage. Otherwise, intermediate results are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or make_unique_path(spark, "corpus")
    pin_settings(spark, output_dir, documents=sf_dir)
    commit_log, (final_stage_name, _) = (
        CommitLog(spark, f"{output_dir}/progress"),
        PIPELINE_STAGES[-1],
    )
    with temporary_folder(spark, "corpus-steps") as temp_dir:
        for name, stage in PIPELINE_STAGES:
            path = f"{output_dir if output or name == final_stage_name else temp_dir}/{name}"
            if name not in commit_log:
                save_parquet(stage(spark, docs, sf_dir), path)
                commit_log.commit(name, {})
            docs = spark.read.parquet(path)
    return docs


@isolate_columns("text", "n_chars")
def _filter_by_quality_rules(docs: DataFrame) -> DataFrame:
    return _to_documents(
        apply_quality_rules(docs).filter("kept"), F.col("clean_text"), docs.columns
    )


@isolate_columns("doc_id", "text", "n_chars")
def _strip_duplicate_lines(docs: DataFrame) -> DataFrame:
    words_before = F.col("words_before")
    words_left = F.col("words_left")
    deduped_df = remove_repeated_lines(
        docs.withColumn("words_before", F.size(split_words(F.col("text")))),
        singles=SingleLineThresholds(),
    )
    counted_df = deduped_df.withColumn(
        "words_left", evaluate_once(F.size(split_words(F.col("text"))))
    )
    filtered_df = counted_df.filter(
        (words_before - words_left < _COPIED_WORDS) | (2 * words_left >= words_before)
    )
    return _filter_by_min_words(
        filtered_df, words_before - words_left, words_left, docs.columns
    )


@isolate_columns("doc_id", "text", "n_chars")
def _strip_duplicate_passages(docs: DataFrame) -> DataFrame:
    words_removed = F.col("n_removed")
    return _filter_by_min_words(
        remove_repeated_passages(docs),
        words_removed,
        F.col("n_words") - words_removed,
        docs.columns,
    )


def _filter_by_min_words(
    df: DataFrame, words_removed: Column, words_left: Column, columns: list[str]
) -> DataFrame:
    """Drop documents that deduplication took below the minimum word count, or emptied if they were already below it."""
    required_words = F.when(
        words_removed + words_left >= QualityRules.min_words, QualityRules.min_words
    ).otherwise(1)
    return _to_documents(
        df.filter((words_removed == 0) | (words_left >= required_words)),
        F.col("text"),
        columns,
    )


def _to_documents(df: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    return df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*columns)
