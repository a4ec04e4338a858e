"""Queries that run each corpus operator on its full input table, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.chat_formatting import rotate_perspectives
from wattloom.llm.collocations import mine_collocations
from wattloom.llm.columns import split_words
from wattloom.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from wattloom.llm.jaccard_join import link_similar_documents
from wattloom.llm.language_id import fit_language_model, identify_languages
from wattloom.llm.line_dedup import SingleLineThresholds, remove_repeated_lines
from wattloom.llm.packing import cut_documents, pack_pieces
from wattloom.llm.quality_rules import apply_quality_rules
from wattloom.llm.sentence_pieces import encode_n_best
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.token_counts import count_tokens
from wattloom.llm.top_k import quantize, search_top_k
from wattloom.llm.vocabularies import resolve_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir))
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal statistics."""
    return apply_quality_rules(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return the position of each chunk."""
    return pack_pieces(checksummed_pieces(_texts(spark, data_dir)).drop("ids"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 1,024 tokens, with token ``ids`` and an ``ids_crc32`` checksum."""
    chunks = cut_documents(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        END_OF_DOCUMENT,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three segmentations of each document, with token ids, their hash and a round-trip check."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_n_best(_texts(spark, data_dir), model_path, n_best=3, verify=True)
    summary_cols = {
        "n_pieces": F.array_size("ids").cast("long"),
        "ids_hash": F.xxhash64("ids"),
    }
    return encoded.withColumns(summary_cols).select(
        "doc_id", "rank", "score", "ids", *summary_cols, "round_trip"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    return count_tokens(
        _texts(spark, data_dir), resolve_tokenizer_path(BYTE_VOCABULARY)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line spans and long or frequent lines across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(
        _texts(spark, data_dir), singles=SingleLineThresholds()
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation with every participant as the assistant in turn, including the training spans."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return link_similar_documents(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), min_count=30, max_words=4, top=2000
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from model training."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"),
        fit_language_model(docs.filter("NOT held_out")),
        keep_text=False,
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
