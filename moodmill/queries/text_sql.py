"""DuckDB reference SQL used to test the preprocessing and scoring queries."""

from __future__ import annotations

from collections.abc import Iterable

from moodmill.functions import porter
from moodmill.functions.emotions import EMOTIONS
from moodmill.functions.text import TOKEN_PATTERN
from moodmill.operators.lexicon import MISSING_VALUE_MARKERS


def render_per_emotion(template: str, emotions: Iterable[str] = EMOTIONS) -> str:
    """Render ``template`` with each emotion as ``{e}`` and join the results with commas."""
    return ", ".join(template.format(e=emotion) for emotion in emotions)


def lowered(text: str) -> str:
    """Build SQL for Unicode lowercasing. DuckDB mishandles dotted capital I and final sigma."""
    final_sigma_args = r"'([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g'"
    return f"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), {final_sigma_args}))"


def has_word(text: str, word: str) -> str:
    """Build a SQL predicate that is true if any lowercased token of ``text`` equals ``word``."""
    tokens = f"regexp_extract_all(coalesce({text}, ''), '{TOKEN_PATTERN}')"
    return f"list_contains([lower(token) FOR token IN {tokens}], '{word}')"


def _stemmer_step(
    source_sql: str,
    suffixes: dict[str, str],
    condition: str = "true",
    result_expr: str = "",
) -> str:
    """Build SQL for one stemmer step: replace the longest matching suffix if ``condition`` holds."""
    return f"""
        SELECT token, if(suffix != '' AND ({condition}), {result_expr or "swapped"}, w) AS w
        FROM (
            SELECT *, regexp_extract(w, '({"|".join(suffixes)})$') AS suffix,
                left(w, length(w) - length(suffix)) AS rest,
                len(regexp_extract_all(rest, '[aeiouy][^aeiouy]')) AS measure,
                regexp_matches(rest, '[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$')
                    AS short,
                rest || MAP {suffixes}[suffix] AS swapped
            FROM ({source_sql})
        )"""


def _stems() -> str:
    """Build SQL that returns each ``token`` in ``vocabulary`` with its stem as ``w``."""
    stem_overrides = porter.IRREGULAR_STEMS | {
        word: word for word in porter.INVARIANT_WORDS
    }
    skip_stemming = f"length(w) <= 2 OR w IN {tuple(stem_overrides)}"
    sql = rf"""
        SELECT token, regexp_replace(w, '(^|[aeiouy])y', '\1Y', 'g') AS w
        FROM vocabulary WHERE NOT ({skip_stemming})"""
    for step in (
        (
            {"sses": "ss", "ies": "i", "ss": "ss", "s": ""},
            "true",
            "if(w LIKE '_ies', rest || 'ie', swapped)",
        ),
        (
            {"ied": "i", "eed": "ee", "ed": "", "ing": ""},
            "suffix = 'ied' OR if(suffix = 'eed', measure > 0, regexp_matches(rest, '[aeiouy]'))",
            """CASE
                WHEN w LIKE '_ied' THEN rest || 'ie'
                WHEN suffix IN ('ied', 'eed') THEN swapped
                WHEN regexp_matches(rest, '(at|bl|iz)$') THEN rest || 'e'
                WHEN lower(rest[-1]) = rest[-2] AND NOT contains('aeiouylsz', rest[-1])
                    THEN rest[:-2]
                ELSE if(measure = 1 AND short, rest || 'e', rest)
            END""",
        ),
        ({"y": "i"}, "regexp_matches(rest, '.[^aeiouy]$')"),
        ({"alli": "al"}, "measure > 0"),
        (
            porter.DOUBLE_SUFFIXES | {"ogi": "og"},
            "measure > 0 AND (suffix != 'ogi' OR rest LIKE '%l')",
        ),
        (porter.DERIVATIONAL_SUFFIXES, "measure > 0"),
        (
            porter.RESIDUAL_SUFFIXES | {"ion": ""},
            "measure > 1 AND (suffix != 'ion' OR rest[-1] IN ('s', 't'))",
        ),
        ({"e": ""}, "measure > 1 OR measure = 1 AND NOT short"),
        ({"l": ""}, "measure > 1 AND rest LIKE '%l'"),
    ):
        sql = _stemmer_step(sql, *step)
    return f"""
        SELECT token, replace(w, 'Y', 'y') AS w FROM ({sql})
        UNION ALL
        SELECT token, coalesce(MAP {stem_overrides}[w], w) FROM vocabulary WHERE {skip_stemming}"""


_TOKENS = f"""
    WITH tokens AS (
        SELECT project, post_id, (generate_subscripts(list, 1) - 1)::INT AS position,
            unnest(list) AS token
        FROM (SELECT *, regexp_extract_all(text, '{TOKEN_PATTERN}') AS list FROM stored_posts)
    )"""
_TERMS = f"""{_TOKENS},
    vocabulary AS (SELECT DISTINCT token, {lowered("token")} AS w FROM tokens),
    stems(token, stem) AS MATERIALIZED ({_stems()}),
    nouns AS (
        SELECT surface AS stem, first(lemma ORDER BY length(lemma), lemma) AS lemma
        FROM lemma_forms WHERE pos = 'n' GROUP BY surface
    ),
    terms AS (
        SELECT project, post_id, stem, lemma, coalesce(lemma, stem) AS term,
            (row_number() OVER (PARTITION BY project, post_id ORDER BY tokens.position) - 1)::INT
                AS position
        FROM tokens JOIN stems USING (token) LEFT JOIN nouns USING (stem)
        WHERE token NOT IN (SELECT word FROM stop_words)
    )"""

LEXICON_MATRIX = f"""
    SELECT word, {render_per_emotion("coalesce(max(association) FILTER (emotion = '{e}'), 0) AS {e}")}
    FROM lexicon_entries WHERE word NOT IN {MISSING_VALUE_MARKERS} GROUP BY word"""

# Defines the CTEs ``terms``, ``lexicon`` and ``scored`` (the stored posts with their scores).
WITH_SCORES = f"""{_TERMS},
    lexicon AS ({LEXICON_MATRIX}),
    scored AS (
        SELECT stored_posts.*, count(term) AS terms, count(word) AS matched_terms,
            {render_per_emotion("coalesce(sum({e}), 0)::BIGINT AS {e}")}
        FROM stored_posts LEFT JOIN terms USING (project, post_id) LEFT JOIN lexicon ON term = word
        GROUP BY ALL
    )"""
IS_ENGLISH = has_word("lang", "en")

POST_TOKENS = f"""{_TOKENS}
    SELECT *, token IN (SELECT word FROM stop_words) AS is_stop_word FROM tokens"""

STEM_VOCABULARY = f"""{_TERMS}
    SELECT token, stem, count(*) AS occurrences FROM tokens JOIN stems USING (token) GROUP BY ALL"""

LEMMA_VOCABULARY = f"""{_TERMS}
    SELECT stem, term AS lemma, terms.lemma IS NOT NULL AS in_dictionary, count(*) AS occurrences
    FROM terms GROUP BY ALL"""

POST_TERMS = f"{_TERMS} SELECT project, post_id, position, term FROM terms"

LEXICON_EMOTION_SUMMARY = f"""
    WITH listed AS (SELECT * FROM lexicon_entries WHERE word NOT IN {MISSING_VALUE_MARKERS})
    SELECT emotion, (row_number() OVER (ORDER BY emotion) - 1)::INT AS position,
        count(*) AS listed_words, count(*) FILTER (association > 0) AS associated_words,
        (SELECT count(DISTINCT word) FROM listed) - count(*) AS missing_words
    FROM listed GROUP BY emotion"""

POST_EMOTION_SCORES = f"""{WITH_SCORES}
    SELECT project, post_id, terms, matched_terms, {render_per_emotion("{e}")} FROM scored"""

EMOTION_WORD_HITS = f"""{WITH_SCORES}
    SELECT project, post_id, word, count(*) AS occurrences, min(position) AS first_position,
        {render_per_emotion("sum({e})::BIGINT AS {e}")}
    FROM terms JOIN lexicon ON term = word GROUP BY ALL"""

UNMATCHED_POSTS = f"""{WITH_SCORES}
    SELECT project, post_id, CASE
        WHEN coalesce(text, '') = '' THEN 'no_text'
        WHEN NOT regexp_matches(text, '{TOKEN_PATTERN}') THEN 'no_tokens'
        WHEN terms = 0 THEN 'only_stop_words'
        ELSE 'no_lexicon_word'
    END AS reason
    FROM scored WHERE {IS_ENGLISH} AND matched_terms = 0"""

LEXICON_GAP_TERMS = f"""{WITH_SCORES},
    usage AS (
        SELECT project, term, count(DISTINCT post_id) AS posts,
            count(DISTINCT post_id) FILTER (matched_terms = 0) AS unmatched_posts,
            count(DISTINCT author_id) AS authors
        FROM terms JOIN scored USING (project, post_id)
        WHERE {IS_ENGLISH}
            AND term NOT IN (SELECT word FROM lexicon UNION ALL SELECT word FROM stop_words)
        GROUP BY ALL
    )
    SELECT project, row_number() OVER (PARTITION BY project ORDER BY posts DESC, term)::INT AS rank,
        term, posts, unmatched_posts, authors
    FROM usage QUALIFY rank <= 50"""
