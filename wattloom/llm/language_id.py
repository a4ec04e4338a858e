"""Language identification by word-first backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean log frequency of its known character n-grams, backing off from the longest to shorter
ones until one matches. A language that lacks a known feature is assigned a small fixed frequency for it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, derive_columns, expand_ranges, map_slices
from wattloom.llm.columns import isolate_columns
from wattloom.llm.letter_features import WHOLE_WORD, hash_features, extract_words

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 32 << 20
MAX_LANGUAGES = 10_000

# Pseudocount for a feature unseen in a language, relative to the total count of the largest language.
_SMOOTHING_COUNT = 0.2
_LEVELS_PER_HALVING = 64


@dataclass(frozen=True)
class LanguageModel:
    """Feature log frequencies, stored sparsely as each language's gain over the unseen-feature baseline.

    The layout is CSR: the entries for feature hash ``names[i]`` are the slice ``offsets[i]:offsets[i + 1]``
    of ``owners`` (language indices) and ``gains``.
    """

    languages: list[str]
    log_priors: np.ndarray
    longest_gram: int
    names: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language (``lang_pred``) and its probability (``score``) for each text."""
        words, text_ids = extract_words(texts)
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores = self._log_scores(words.dictionary_encode(), text_ids, len(texts))
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_words = np.bincount(text_ids, minlength=len(texts)) > 0
        lang_ids = np.where(has_words, scores.argmax(axis=0), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            "score": posteriors * has_words,
        }

    def _log_scores(
        self, words: pa.DictionaryArray, text_ids: np.ndarray, texts: int
    ) -> np.ndarray:
        """Return log scores with one row per language and one column per text. Each distinct word is looked up once."""
        word_ids, entries, weights = map(
            np.concatenate, zip(*self._evidence(words.dictionary))
        )
        sort_order = np.argsort(self.owners[entries], kind="stable")
        boundaries = np.searchsorted(
            self.owners[entries[sort_order]], np.arange(1, len(self.languages))
        )
        encoded_words = words.indices.to_numpy()
        scores = np.empty((len(self.languages), texts))
        for lang_id, indices in enumerate(np.split(sort_order, boundaries)):
            word_scores = np.bincount(
                word_ids[indices],
                self.gains[entries[indices]] * weights[indices],
                len(words.dictionary),
            )
            scores[lang_id] = (
                np.bincount(text_ids, word_scores[encoded_words], texts)
                + self.log_priors[lang_id]
            )
        return scores

    def _evidence(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, model entry indices and weights from the first backoff order that matches each word."""
        unscored = np.arange(len(words))
        for order in (WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            hashes, word_ids = hash_features(words.take(unscored), order)
            feature_ids = np.searchsorted(self.names, hashes)
            is_known = feature_ids < len(self.names)
            is_known[is_known] = self.names[feature_ids[is_known]] == hashes[is_known]
            feature_ids = feature_ids[is_known]
            word_ids = word_ids[is_known]
            match_counts = np.bincount(word_ids, minlength=len(unscored))
            entry_counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
            word_ids = np.repeat(word_ids, entry_counts)
            yield unscored[word_ids], expand_ranges(
                self.offsets[feature_ids], entry_counts
            ), 1 / match_counts[word_ids]
            unscored = unscored[match_counts == 0]


def fit_language_model(
    docs: DataFrame, longest_gram: int = 5, max_training_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``. No other column is read.

    ``max_training_bytes`` bounds the model size. The budget is split equally among languages and any unused quota
    is redistributed, so spurious labels cannot starve a language. Each language is trained on as many whole,
    deduplicated texts as fit its quota, sampled by text hash. Its prior is its fraction of all labelled rows.
    More than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``; with no labels, the model is empty.
    """
    labelled = docs.select(F.col("lang").cast("string"), _valid_text()).dropna()
    lang_stats = labelled.groupBy("lang").agg(
        F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("bytes")
    )
    stats_rows = lang_stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(stats_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = [row["lang"] for row in stats_rows]
    doc_counts = np.array([row["count"] for row in stats_rows])
    sample = _sample_per_language(
        labelled,
        _max_min_fair_share([row["bytes"] for row in stats_rows], max_training_bytes),
    )
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    feature_counts = _count_features(
        sample.select(lang_index.cast("short").alias("owner"), "text"), longest_gram
    )
    table = feature_counts.toArrow().sort_by(
        [("name", "ascending"), ("owner", "ascending")]
    )
    hashes, lang_ids, orders, counts = (
        table[column].to_numpy() for column in ("name", "owner", "order", "count")
    )

    totals = np.zeros((len(languages), longest_gram + 1))
    np.add.at(totals, (lang_ids, orders), counts)
    gains = np.log(
        counts
        / totals[lang_ids, orders]
        * totals.max(axis=0, initial=0)[orders]
        / _SMOOTHING_COUNT
    )
    unique_hashes, starts = np.unique(hashes, return_index=True)
    offsets = np.append(starts, len(hashes))
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages,
        log_priors,
        longest_gram,
        unique_hashes,
        offsets,
        lang_ids,
        gains.astype(np.float32),
    )


@isolate_columns("text")
def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model is empty.
    Text in an unseen script falls back to the priors. Ties resolve to the language that sorts first.

    Rows are scored independently, so duplicates are preserved and empty input gives an empty result. Other
    columns pass through, but existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    sanitized = docs.withColumn("text", _valid_text())
    schema = "lang_pred string, score double"
    return derive_columns(
        sanitized,
        ["text"],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        keep_text,
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _max_min_fair_share(demands: list[int], budget: int) -> int:
    """Return the largest cap, up to ``budget``, that keeps the sum of the capped demands within the budget."""
    remaining = budget
    for num_satisfied, demand in enumerate(sorted(demands)):
        if demand > (share := remaining // (len(demands) - num_satisfied)):
            return share
        remaining -= demand
    return budget


def _sample_per_language(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample up to ``max_bytes`` of distinct texts per language, taking whole hash levels from the rarest down.

    Levels are logarithmic, so a language has at most a few thousand regardless of its number of texts.
    """
    uniform = (F.shiftrightunsigned(F.col("draw"), 11) + 1) / 2**53
    hashed = labelled.withColumns(
        {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    hashed = hashed.filter(F.col("size") <= max_bytes).withColumn(
        "level", F.floor(-F.log2(uniform) * _LEVELS_PER_HALVING)
    )
    levels = (
        hashed.drop("text")
        .distinct()
        .groupBy("lang", "level")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = levels.withColumn(
        "so_far",
        F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("level"))),
    )
    cutoffs = (
        cumulative.filter(F.col("so_far") <= max_bytes)
        .groupBy("lang")
        .agg(F.min("level").alias("lowest"))
    )
    return (
        hashed.join(F.broadcast(cutoffs), "lang")
        .filter("level >= lowest")
        .select("lang", "text")
        .distinct()
    )


def _count_features(sample: DataFrame, longest_gram: int) -> DataFrame:
    """Count feature occurrences per language. N-grams come from the aggregated word counts, not the raw texts."""
    word_counts = (
        map_slices(sample, _explode_words, "owner short, word binary")
        .groupBy("owner", "word")
        .count()
    )
    explode_features = partial(_explode_features, longest_gram=longest_gram)
    features = map_slices(
        word_counts, explode_features, "name long, owner short, order byte, count long"
    )
    return features.groupBy("name", "owner", "order").agg(F.sum("count").alias("count"))


def _explode_words(texts: pa.RecordBatch) -> Columns:
    words, text_ids = extract_words(texts["text"])
    return {"owner": texts["owner"].take(text_ids), "word": words}


def _explode_features(words: pa.RecordBatch, longest_gram: int) -> Columns:
    hashes, word_ids = zip(
        *(hash_features(words["word"], order) for order in range(longest_gram + 1))
    )
    orders = np.repeat(
        np.arange(longest_gram + 1, dtype=np.int8),
        [len(order_hashes) for order_hashes in hashes],
    )
    word_rows = words.select(["owner", "count"]).take(np.concatenate(word_ids))
    return {
        "name": np.concatenate(hashes),
        "owner": word_rows["owner"],
        "order": orders,
        "count": word_rows["count"],
    }
