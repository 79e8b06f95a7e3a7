"""DuckDB reference queries used to test a subset of the searches and reports."""

from moodmill.functions.emotions import BASIC_EMOTIONS
from moodmill.queries.text_sql import (
    IS_ENGLISH,
    WITH_SCORES,
    render_per_emotion,
    has_word,
)

_SUMS = render_per_emotion("sum({e})::BIGINT AS {e}")
_WITH_LABELS = f"""{WITH_SCORES},
    labelled AS (
        SELECT *, [{render_per_emotion("{e}", BASIC_EMOTIONS)}] AS basic, list_max(basic) AS highest,
            if(highest > 0, {list(BASIC_EMOTIONS)}[list_position(basic, highest)], 'none')
                AS dominant
        FROM scored
    )"""

BOOL_SEARCH = f"""
    WITH hits AS (
        SELECT 'all' AS search_name, 0 AS skipped, * FROM stored_posts
        UNION ALL
        SELECT 'alarm', 0, * FROM stored_posts
        WHERE {IS_ENGLISH} AND ({has_word("text", "fear")} OR {has_word("text", "panic")})
            AND NOT {has_word("text", "rt")}
        UNION ALL
        SELECT 'weather', 0, * FROM stored_posts
        WHERE ({has_word("text", "storm")} OR {has_word("text", "rain")}) AND NOT {IS_ENGLISH}
        UNION ALL
        SELECT 'second_page', 10, * FROM stored_posts WHERE {has_word("text", "day")}
    )
    SELECT search_name, row_number() OVER newest AS rank, project, post_id,
        count(*) OVER (PARTITION BY search_name) AS total_hits
    FROM hits
    WINDOW newest AS (
        PARTITION BY search_name ORDER BY created_at DESC NULLS LAST, post_id, project
    )
    QUALIFY rank - skipped BETWEEN 1 AND 10"""

PAGED_SCAN = f"""
    WITH numbered AS (
        SELECT post_id, project, row_number() OVER (ORDER BY post_id, project) - 1 AS place
        FROM stored_posts WHERE {IS_ENGLISH}
    )
    SELECT place // 1000 + 1 AS page_no, count(*) AS hits,
        arg_min(post_id, place) AS first_post_id, arg_min(project, place) AS first_project,
        arg_max(post_id, place) AS last_post_id, arg_max(project, place) AS last_project
    FROM numbered GROUP BY page_no"""

EMOTION_ROLLUP = f"""{WITH_SCORES},
    placed AS (
        SELECT *, coalesce(place.country_code, 'unknown') AS code,
            coalesce(place.name, 'unknown') AS name
        FROM scored
    )
    SELECT (3 - bit_count(grouping(placed.project, code, name)))::INT AS level,
        coalesce(placed.project, 'all') AS project, coalesce(code, 'all') AS country,
        coalesce(name, 'all') AS place_name, count(*) AS posts,
        count(DISTINCT author_id) AS authors, {_SUMS}
    FROM placed GROUP BY ROLLUP (placed.project, code, name)"""

DOMINANT_EMOTION_MIX = f"""{_WITH_LABELS},
    counted AS (
        SELECT project, dominant,
            ['negative', 'neutral', 'positive'][sign(positive - negative) + 2] AS polarity,
            count(*) AS posts,
            count(*) FILTER (highest > 0 AND list_sort(basic)[-2] = highest) AS tied_posts
        FROM labelled GROUP BY ALL
    )
    SELECT *, posts / sum(posts) OVER (PARTITION BY project) AS share FROM counted"""

TOP_POSTS_PER_EMOTION = f"""{WITH_SCORES}
    SELECT project, emotion, row_number() OVER strongest::INT AS rank, post_id, score, terms, text
    FROM scored UNPIVOT (score FOR emotion IN ({render_per_emotion("{e}")}))
    WHERE {IS_ENGLISH} AND repost_of_id IS NULL AND score > 0
    WINDOW strongest AS (PARTITION BY project, emotion ORDER BY score DESC, terms, post_id)
    QUALIFY rank <= 5"""

REPLY_EMOTION_TRANSITIONS = f"""{_WITH_LABELS},
    counted AS (
        SELECT reply.project, parent.dominant AS parent_emotion, reply.dominant AS reply_emotion,
            count(*) AS replies
        FROM labelled AS reply JOIN labelled AS parent
            ON reply.project = parent.project AND reply.reply_to_id = parent.post_id
        WHERE reply.post_id != parent.post_id GROUP BY ALL
    )
    SELECT *, replies / sum(replies) OVER (PARTITION BY project, parent_emotion) AS share
    FROM counted"""

REPOST_REACH_BY_EMOTION = f"""{_WITH_LABELS},
    spread AS (
        SELECT original.project, dominant, original.post_id, count(repost.post_id) AS reach
        FROM labelled AS original LEFT JOIN stored_posts AS repost
            ON repost.project = original.project AND repost.repost_of_id = original.post_id
        WHERE original.repost_of_id IS NULL GROUP BY ALL
    )
    SELECT project, dominant, count(*) AS originals, count(*) FILTER (reach > 0) AS reposted,
        sum(reach)::BIGINT AS reposts, sum(reach) / count(*) AS mean_reposts,
        max(reach) AS max_reposts, first(post_id ORDER BY reach DESC, post_id) AS top_post_id
    FROM spread GROUP BY ALL"""
