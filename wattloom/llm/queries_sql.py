"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"(SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"


def _ngrams_sql(width: int) -> str:
    """Build a subquery of each document's ``width``-word n-grams, as a ``phrase`` hash and a 1-based ``start``."""
    return f"""(
        SELECT doc_id, unnest(starts) AS start,
               unnest([md5(array_to_string(words[i : i + {width - 1}], ' ')) FOR i IN starts]) AS phrase
        FROM (SELECT *, range(1, len(words) - {width - 2}) AS starts FROM {_WORDS})
    )"""


NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
    QUALIFY rank <= 5
"""

REPEATED_PASSAGES = f"""
    WITH removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS goes
        FROM (FROM {_ngrams_sql(50)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
    ), kept AS (
        SELECT doc_id, count(goes) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL) AS rest
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_WORDS})
        LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
    FROM {_WORDS} LEFT JOIN kept USING (doc_id)
"""

QUALITY_MEASURES = rf"""
    WITH repeats AS (
        SELECT doc_id, count(DISTINCT place) AS covered
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place
              FROM (FROM {_ngrams_sql(5)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
        GROUP BY doc_id
    ), lined AS (
        SELECT *, [l FOR l IN string_split(coalesce(text, ''), chr(10))
                   IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM {_WORDS})
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)
"""

DEDUPLICATED_LINES = r"""
    WITH lines AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
              FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
    ), runs AS (
        SELECT doc_id, place, lead(place) OVER w AS last_place, [bare, lead(bare) OVER w] AS run
        FROM lines WHERE bare <> '' WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL
    ), singles AS (
        SELECT doc_id, place FROM lines WHERE bare <> ''
        QUALIFY row_number() OVER (PARTITION BY bare ORDER BY doc_id, place) > 1
            AND (len(regexp_extract_all(bare, '[^\x20\x09-\x0D]+')) >= 5 OR length(bare) >= 40
                 OR count(DISTINCT doc_id) OVER (PARTITION BY bare) >= 10)
    ), removed AS (
        SELECT doc_id, unnest(range(place, last_place + 1)) AS place, true AS goes
        FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1)
        UNION SELECT doc_id, place, true FROM singles)
    SELECT doc_id, CASE WHEN count(line) > 0
                   THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') END AS text,
           count(line) AS n_lines, count(goes) AS n_removed_lines
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT doc_id, phrase FROM {_ngrams_sql(5)}
              UNION SELECT doc_id, array_to_string(words, ' ') FROM {_WORDS} WHERE len(words) BETWEEN 1 AND 4)
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM shingles a JOIN shingles b ON a.phrase = b.phrase AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, min(other) AS class_id, count(links.other) AS n_links
    FROM reached LEFT JOIN links USING (doc_id, other) GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
                     unnest(regexp_split_to_array(
                         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                         '[.,;:!?\x0A-\x0D]')) AS piece
              FROM documents)
    ), counts AS MATERIALIZED (
        SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
        FROM (SELECT lang, unnest([array_to_string(words[i : i + size - 1], ' ')
                                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
              FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
        GROUP BY lang, phrase HAVING f >= 30
    ), scored AS (
        SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
               (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
        JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    ), inside AS (
        SELECT lang, f, array_to_string(words[span[1] : span[2]], ' ') AS phrase
        FROM (SELECT *, unnest([[1, 2], [2, 3], [3, 4], [1, 3], [2, 4]]) AS span FROM counts)
        WHERE span[2] <= len(words) AND span[2] - span[1] + 1 < len(words))
    SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, encode(s.phrase)) AS rank,
           s.phrase, a, l, r, n, score
    FROM scored s JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    ANTI JOIN inside i ON i.lang = s.lang AND i.phrase = s.phrase AND 100 * i.f >= 80 * s.a
    QUALIFY rank <= 2000
"""
