"""Cross-document substring deduplication using recompression.

1. Recompression assigns each window a top-level symbol, shared by identical windows. Consecutive windows with
   the same symbol are merged into a *span*, so only about one row per twenty words is shuffled.
2. Windows whose symbol occurs in only one document are filtered out.
3. A span that appears in full in an earlier document is a duplicate. This covers the interior of long passages.
4. The remaining spans with shared symbols, at passage boundaries, are verified window by window.

Each step compares an occurrence with the earliest one for its key, avoiding pairwise comparison. Spans and
windows are considered equal when both their symbol and a 64-bit hash of all their words match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, derive_columns, expand_ranges, map_slices
from wattloom.llm.columns import (
    document_key,
    select_keyed_texts,
    isolate_columns,
    join_document_results,
)
from wattloom.llm.groups import with_group_stats
from wattloom.llm.recompression import find_top_symbols
from wattloom.llm.scratch import ScratchSpace, keep
from wattloom.llm.text_chunks import is_space
from wattloom.llm.word_hashes import hash_windows, hash_words

_SPAN_SCHEMA = "document struct<doc_id: long, variant: long>, symbol long, name long, start int, windows int"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


@isolate_columns("doc_id", "text")
def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Returns every row with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (half-open ranges of removed word indices). Words are split on ASCII whitespace and compared
    without normalization. Windows are matched against the original input. Remaining text keeps its whitespace.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicates within a document are
    kept. Rows with the same ``doc_id``, including duplicate rows, are not deduplicated against each other. Rows
    with a null id are excluded from matching. Empty input returns an empty DataFrame.
    Output columns overwrite existing columns of the same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    with ScratchSpace(docs.sparkSession, "passages") as scratch:
        duplicate_spans = _find_duplicate_spans(
            select_keyed_texts(docs), window, scratch
        )
        repeats_agg = F.collect_set(F.struct("start", "windows")).alias("repeats")
        spans_by_doc = keep(
            duplicate_spans.groupBy("document").agg(repeats_agg), "passages"
        )
    joined = join_document_results(docs.select("*", document_key()), spans_by_doc).drop(
        "document"
    )
    return derive_columns(
        joined,
        ["text", "repeats"],
        partial(_deduplicate_texts, window=window),
        _DEDUP_RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return spans (``document``, ``start``, ``windows``) that together cover exactly the duplicate windows."""
    doc_id = F.col("document.doc_id")
    doc_id_bounds = {"first": F.min(doc_id), "last": F.max(doc_id)}
    is_shared = F.col("first") < F.col("last")
    is_duplicate = doc_id > F.col("first")

    spans = scratch.save(
        map_slices(texts, partial(_build_spans, window=window), _SPAN_SCHEMA)
    )
    hashes_differ = F.min("name") < F.max("name")
    shared_spans = with_group_stats(
        spans, ["symbol"], "document", is_shared, varies=hashes_differ, **doc_id_bounds
    )
    shared_spans = scratch.save(shared_spans.drop(*doc_id_bounds))
    span_stats = scratch.save(
        with_group_stats(
            shared_spans, ["symbol", "name"], "document", first=F.min(doc_id)
        )
    )

    edges_agg = F.collect_set(F.struct("symbol", "start", "windows")).alias("edges")
    boundary_spans = (
        span_stats.filter(F.col("varies") & ~is_duplicate)
        .groupBy("document")
        .agg(edges_agg)
    )
    to_verify = join_document_results(texts, boundary_spans, "inner")
    windows = scratch.save(
        map_slices(to_verify, partial(_split_into_windows, window=window), _SPAN_SCHEMA)
    )
    window_stats = with_group_stats(
        windows, ["symbol", "name"], "document", is_shared, **doc_id_bounds
    )

    dup_spans, dup_windows = (
        df.filter(is_duplicate).select("document", "start", "windows")
        for df in (span_stats, window_stats)
    )
    return dup_spans.union(dup_windows)


def _build_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Merge each text's consecutive windows with the same top symbol into spans, hashed by summing window hashes."""
    word_hashes, offsets = hash_words(batch["text"])
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = expand_ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(batch.num_rows), counts)
    symbols = find_top_symbols(word_hashes, window)[starts].view(np.int64)
    span_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(symbols, prepend=0)
    )
    return {
        "document": batch["document"].take(rows[span_starts]),
        "symbol": symbols[span_starts],
        "name": np.add.reduceat(
            hash_windows(word_hashes, window)[starts], span_starts
        ).view(np.int64),
        "start": starts[span_starts] - offsets[rows[span_starts]],
        "windows": np.diff(span_starts, append=len(starts)),
    }


def _split_into_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Split the spans in ``edges`` into single-window spans."""
    word_hashes, offsets = hash_words(batch["text"])
    symbols, span_starts, counts = (
        field.to_numpy() for field in batch["edges"].flatten().flatten()
    )
    rows = np.repeat(
        np.repeat(np.arange(batch.num_rows), batch["edges"].value_lengths()), counts
    )
    starts = expand_ranges(span_starts, counts)
    return {
        "document": batch["document"].take(rows),
        "symbol": np.repeat(symbols, counts),
        "name": hash_windows(word_hashes, window)[offsets[rows] + starts].view(
            np.int64
        ),
        "start": starts,
        "windows": np.ones_like(starts),
    }


def _deduplicate_texts(texts: pa.Array, repeats: pa.Array, window: int) -> Columns:
    results = [
        (
            _remove_duplicate_windows(text, matches.values, window)
            if matches.is_valid
            else (text, len((text or b"").split()), 0, [])
        )
        for text, matches in zip(texts.cast(pa.large_binary()).to_pylist(), repeats)
    ]
    deduped, n_words, n_removed, spans = map(list, zip(*results))
    deduped = pa.array(deduped, pa.binary()).view(pa.string())
    return {
        "text": deduped,
        "n_words": n_words,
        "n_removed": n_removed,
        "removed_spans": spans,
    }


def _remove_duplicate_windows(
    text: bytes, repeats: pa.StructArray, window: int
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove the words in duplicate windows, along with their trailing whitespace."""
    word_starts = _mask_to_ranges(~is_space(np.frombuffer(text, np.uint8)))[:, 0]
    n_words = len(word_starts)
    starts, n_windows = (field.to_numpy() for field in repeats.flatten())
    n_starts, n_ends = (
        np.bincount(pos, minlength=n_words + 1)
        for pos in (starts, starts + n_windows + window - 1)
    )
    removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    spans = _mask_to_ranges(removed)
    bounds = [0, *np.append(word_starts, len(text))[spans.ravel()], len(text)]
    deduped = b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return (
        deduped.rstrip() if removed[-1] else deduped,
        n_words,
        int(removed.sum()),
        list(map(tuple, spans.tolist())),
    )


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Return the half-open ranges where ``mask`` is true, one per row."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
