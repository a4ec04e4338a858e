"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split round-robin into shards, which are scanned cyclically. Counting of a phrase starts right
after the scan in which its prefix and suffix (each one word shorter) have both reached the threshold, so
phrases of all lengths are counted concurrently. Counting stops once it has covered every shard.

Counters are stored in a table keyed by phrase hash and start scan. The only other state a scan needs is a
fixed-size array, indexed by a few bits of the phrase hash, that records when a phrase reached the threshold.
Slot collisions can only start counters early or unnecessarily: each counter still covers one full cycle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, map_slices, sum_counts
from wattloom.llm.phrase_places import NEVER, PhraseOccurrences, PhraseIndex
from wattloom.llm.scratch import ScratchSpace, keep

UNKNOWN_LANGUAGE = "und"

# A counter key packs the start scan into its low bits and the phrase hash into the remaining bits.
_START_BITS = 8
_BITMAP_BITS = 15


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    shards: int = 3,
    slot_bits: int = 24,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for the phrases that occur at least ``min_count`` times.

    ASCII letters are lowercased, texts are split into segments at ``.,;:!?`` and line breaks, and segments into
    words at spaces and tabs. A phrase is up to ``max_words`` words joined by single spaces, and overlapping
    occurrences all count. The empty phrase occurs once per word.

    The slot array takes ``2 ** slot_bits`` bytes. Having fewer slots than frequent phrases does not change
    the result, but causes increasingly many infrequent phrases to be counted as well.

    A null ``lang`` is treated as ``und`` and a null ``text`` as empty. Texts are not truncated, duplicate rows
    are all counted, other columns are ignored regardless of name, and empty input gives an empty result.
    """
    if (
        min(min_count, max_words, shards, slot_bits) < 1
        or max_words * (shards + 1) >= NEVER
    ):
        raise ValueError(
            f"All settings must be positive, and max_words times one more than shards below {NEVER}."
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    shard = (
        (F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()) % shards
    ).alias("shard")
    is_frequent = F.col("count") >= min_count
    start_scan = F.pmod("key", F.lit(1 << _START_BITS))
    reached = np.full(1 << slot_bits, NEVER, np.uint8)
    with ScratchSpace(docs.sparkSession, "phrases") as scratch:
        texts = scratch.save(
            docs.select(language, F.col("text").cast("string"), shard),
            partition_by=["shard"],
        )
        counters, prev_num_frequent, last_scan = None, 0, shards - 1
        # A frequent phrase of k words has reached the threshold by the end of the k-th cycle.
        for scan in range(max_words * shards):
            oldest_scan = scan - shards + 1
            with _phrase_scanner(
                texts.filter(F.col("shard") == scan % shards), reached, max_words
            ) as run_scan:
                shard_counts = run_scan(
                    partial(_count, oldest=oldest_scan, newest=scan),
                    "key long, count long",
                )
                merged_counts = sum_counts(
                    shard_counts if counters is None else shard_counts.union(counters)
                )
                counters = scratch.save_state(
                    merged_counts.filter(is_frequent | (start_scan > oldest_scan))
                )
            num_frequent, slot_mask = _collect_slot_bitmap(
                counters.filter(is_frequent), len(reached)
            )
            reached[slot_mask & (reached == NEVER)] = scan
            if num_frequent > prev_num_frequent:
                prev_num_frequent, last_scan = num_frequent, scan + shards
            if scan == last_scan:
                break
        with _phrase_scanner(texts, reached, max_words) as run_scan:
            phrase_texts = run_scan(
                _extract_phrase_text, "key long, lang string, phrase binary, seen long"
            )
            return keep(
                _join_phrase_text(counters.filter(is_frequent), phrase_texts).filter(
                    is_frequent
                ),
                "frequent-phrases",
            )


def _collect_slot_bitmap(counters: DataFrame, num_slots: int) -> tuple[int, np.ndarray]:
    """Return the number of counters and a mask of their slots. The driver collects only one bit per slot."""
    slot = F.pmod(F.shiftright("key", _START_BITS), F.lit(num_slots))
    width = 1 << _BITMAP_BITS
    blocks = counters.groupBy(F.shiftright(slot, _BITMAP_BITS)).agg(
        F.bitmap_construct_agg(slot % width), F.count("*")
    )
    total = 0
    bits = np.zeros((max(num_slots // width, 1), width // 8), np.uint8)
    for block_id, bitmap, count in blocks.collect():
        bits[block_id] = np.frombuffer(bitmap, np.uint8)
        total += count
    return total, np.unpackbits(bits, count=num_slots, bitorder="little").view(bool)


def _join_phrase_text(counters: DataFrame, phrase_texts: DataFrame) -> DataFrame:
    """Join counters to their phrase text. On a key collision, each phrase keeps only its own share of the count."""
    phrases = phrase_texts.groupBy("key", "lang", "phrase").agg(
        F.sum("seen").alias("seen")
    )
    joined = phrases.join(counters.hint("shuffle_hash"), "key")
    return joined.select(
        "lang", F.col("phrase").cast("string"), F.least("count", "seen").alias("count")
    )


@contextmanager
def _phrase_scanner(
    texts: DataFrame, reached: np.ndarray, max_words: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that maps the texts' phrases to rows. The broadcast of ``reached`` is destroyed on exit."""
    broadcast_reached = texts.sparkSession.sparkContext.broadcast(reached)

    def run_scan(
        compute: Callable[[PhraseIndex], Iterator[Columns]], schema: str
    ) -> DataFrame:
        def process_batch(batch: pa.RecordBatch) -> Columns:
            phrases = PhraseIndex(batch, broadcast_reached.value, max_words)
            result = pa.concat_batches(
                [pa.record_batch(columns) for columns in compute(phrases)]
            )
            return dict(zip(result.column_names, result.columns))

        return map_slices(
            texts.select("lang", "text", F.xxhash64("lang").alias("seed")),
            process_batch,
            schema,
        )

    try:
        yield run_scan
    finally:
        broadcast_reached.destroy()


def _count(phrases: PhraseIndex, oldest: int, newest: int) -> Iterator[Columns]:
    """Count the phrases whose start scan is between ``oldest`` and ``newest``, inclusive."""
    for occurrences in phrases:
        active_indices = np.flatnonzero(
            (occurrences.started >= oldest) & (occurrences.started <= newest)
        )
        keys, counts = np.unique(_keys(occurrences, active_indices), return_counts=True)
        yield {"key": keys, "count": counts}


def _extract_phrase_text(phrases: PhraseIndex) -> Iterator[Columns]:
    """Yield the text and per-batch occurrence count of each phrase that has reached the threshold."""
    for occurrences in phrases:
        frequent_indices = np.flatnonzero(occurrences.reached < NEVER)
        keys = pa.array(_keys(occurrences, frequent_indices)).dictionary_encode()
        key_ids = keys.indices.to_numpy()
        positions = np.empty(len(keys.dictionary), np.int64)
        positions[key_ids] = occurrences.places[frequent_indices]
        yield {
            "key": keys.dictionary,
            "seen": np.bincount(key_ids),
            **phrases.spell(positions, occurrences.size),
        }


def _keys(occurrences: PhraseOccurrences, indices: np.ndarray) -> np.ndarray:
    return (
        occurrences.names[indices].view(np.int64) << _START_BITS
        | occurrences.started[indices]
    )
