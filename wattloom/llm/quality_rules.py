"""Rule-based quality filtering: remove non-prose lines, then reject documents with too much text removed.

Implemented as a single row-wise projection of built-in functions, so no shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.columns import (
    expand_struct,
    let,
    lines,
    index_range,
    isolate_columns,
    trim_whitespace,
    split_words,
)

# Link and button labels in English, German, French and Spanish, matched against the whole line.
NAVIGATION_LABELS = (
    *(
        "back to top",
        "click here",
        "contact us",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
    ),
    *("read more", "share this", "sign in", "sign up", "skip to content"),
    *(
        "anmelden",
        "hier klicken",
        "mehr erfahren",
        "nach oben",
        "nächste seite",
        "startseite",
        "weiterlesen",
    ),
    *(
        "accueil",
        "cliquez ici",
        "en savoir plus",
        "haut de page",
        "lire la suite",
        "page suivante",
        "se connecter",
    ),
    *(
        "haz clic aquí",
        "iniciar sesión",
        "inicio",
        "leer más",
        "página siguiente",
        "volver arriba",
    ),
)

# Phrases that mark a short line as a legal or technical notice, in the same languages.
NOTICE_PHRASES = (
    *(
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
    ),
    *(
        "released under the",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    ),
    *(
        "alle rechte vorbehalten",
        "datenschutzerklärung",
        "nutzungsbedingungen",
        "verwenden cookies",
    ),
    "verwendet cookies",
    *(
        "mentions légales",
        "politique de confidentialité",
        "tous droits réservés",
        "utilise des cookies",
    ),
    "utilisons des cookies",
    *(
        "aviso legal",
        "derechos reservados",
        "política de privacidad",
        "utiliza cookies",
        "utilizamos cookies",
    ),
)

# Language-independent patterns. Links are up to three words with an ellipsis or arrow, or a pagination row.
_LINK_PATTERN = r"^\S+(?: \S+){0,2} ?(?:…|\.\.\.|[→›])$|^[←‹→›] ?\S+(?: \S+){0,2}$|^(?:\S+ )?1 2 3(?: \S{1,12}){0,12}$"
# Matches a copyright symbol, a dated copyright statement or a licence identifier. Expects lowercase input.
_NOTICE_PATTERN = r"[©℗]|(?:\(c\)|copyright) ?[12][0-9]{3}|\bcc[ -]by\b|\bspdx-"

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_SYMBOL_RUN = r"[#*$%&|<>!?~^=_]{2,}"
_MENU_SEPARATOR = r" [|>›·•](?!\S)"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level quality filters."""

    max_menu_item_chars: int = 30
    max_notice_chars: int = 160
    max_piled_mark_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES


@isolate_columns("text")
def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the line rules and then the document rules to ``text``. Return all rows with these columns added:

    - ``clean_text``: the text without the lines flagged by ``first_failed_line_rule``. Blank lines are preserved.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: lines removed by each rule.
    - ``lost_share``: the fraction of line characters removed.
    - ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of
      an earlier line) and ``n_repeat_words`` (words in repeated 5-grams), all computed on the original text.
    - ``base_failed``: the original text has too few words, or too many of them are in repeated 5-grams.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is within the threshold.

    Null or empty text gives zero counts, an empty ``clean_text`` and a false ``kept``. Long texts are not
    truncated. Rows are evaluated independently, so ids, ties and duplicates have no effect. Empty input gives
    empty output. Added columns overwrite existing columns of the same name.
    """
    text = F.col("text")
    metrics_df = docs.select("*", expand_struct(_quality_metrics(text))).select(
        "*", expand_struct(_clean_text(text, rules))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def first_failed_line_rule(line: Column, length: Column, rules: QualityRules) -> Column:
    """Return the first rule that a trimmed line of the given length fails, or null for prose and blank lines.

    - ``navigation``: short items between menu separators, or a standalone link matched by pattern or label.
    - ``boilerplate``: a short line that matches a notice pattern or phrase.
    - ``punctuation``: no sentence terminator, or too high a share of symbol runs such as ``!!`` and ``$$$``.
    """
    is_short = length <= rules.max_notice_chars
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
        lambda n_separators: (n_separators > 0)
        & (length / (n_separators + 1) <= rules.max_menu_item_chars),
    )
    is_nav_label = F.btrim(F.lower(line), F.lit(" .!¡…«»")).isin(
        list(rules.navigation_labels)
    )
    phrases = F.lit(list(rules.notice_phrases)).cast("array<string>")
    is_notice = is_short & let(
        F.lower(line),
        lambda lower: lower.rlike(_NOTICE_PATTERN)
        | F.exists(phrases, lambda p: lower.contains(p)),
    )
    symbol_run_chars = F.length(
        F.array_join(F.regexp_extract_all(line, F.lit(_SYMBOL_RUN), 0), "")
    )
    return (
        F.when(length == 0, None)
        .when(
            is_menu | (is_short & (is_nav_label | line.rlike(_LINK_PATTERN))),
            "navigation",
        )
        .when(is_notice, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END)
            | (symbol_run_chars > rules.max_piled_mark_share * length),
            "punctuation",
        )
    )


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def label_line(line: Column) -> Column:
        trimmed = trim_whitespace(line)
        return let(
            F.length(trimmed),
            lambda length: F.struct(
                line.alias("line"),
                length.alias("chars"),
                first_failed_line_rule(trimmed, length, rules).alias("fault"),
            ),
        )

    def count_chars(labeled: Column) -> Column:
        return F.aggregate(
            labeled, F.lit(0).cast("long"), lambda total, line: total + line["chars"]
        )

    def count_failures(labeled: Column, rule: str) -> Column:
        return (
            F.size(F.filter(labeled, lambda line: line["fault"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    def summarize(labeled: Column) -> Column:
        passed_lines = F.filter(labeled, lambda line: line["fault"].isNull())
        failed_lines = F.filter(labeled, lambda line: line["fault"].isNotNull())
        return F.struct(
            F.array_join(passed_lines["line"], "\n").alias("clean_text"),
            *(
                count_failures(labeled, rule)
                for rule in ("navigation", "boilerplate", "punctuation")
            ),
            (
                count_chars(failed_lines) / F.greatest(count_chars(labeled), F.lit(1))
            ).alias("lost_share"),
        )

    return let(F.transform(lines(text), label_line), summarize)


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": let(_repeated_window_starts(words), _count_covered_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(split_words(text), compute_metrics)


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start indices of repeated word windows. Sorting by hash makes duplicates adjacent."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )

    def find_adjacent_duplicates(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def find_repeated_starts(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, F.array()).otherwise(
            let(F.sort_array(windows), find_adjacent_duplicates)
        )

    return let(
        F.transform(index_range(F.size(words) - _REPEAT_WINDOW + 1), hash_window),
        find_repeated_starts,
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start to avoid double counting."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)
