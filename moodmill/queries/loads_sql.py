"""DuckDB reference queries that define the expected batch load results for tests."""

from moodmill.queries.text_sql import IS_ENGLISH, WITH_SCORES, render_per_emotion

_CELLS = "SELECT row_no, nullif(COLUMNS(* EXCLUDE row_no), '') FROM archive_rows"

ARCHIVE_FIRST_ROWS = f"""
    SELECT row_no, tweetid, tweet_language, tweet_text, tweet_time
    FROM ({_CELLS}) ORDER BY row_no LIMIT 100"""

ARCHIVE_BULK_LOAD = f"""
    SELECT * EXCLUDE row_no FROM ({_CELLS}) WHERE tweetid IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY tweetid)"""

ARCHIVE_INSERT_REJECTS = f"""
    WITH lines AS (
        SELECT row_no, tweetid, list_value(*COLUMNS(* EXCLUDE row_no)) AS cells FROM ({_CELLS})
    )
    SELECT row_no, tweetid,
        CASE
            WHEN tweetid IS NULL THEN 'no_id'
            WHEN cells IS NOT DISTINCT FROM first(cells) OVER same_id THEN 'repeat'
            ELSE 'conflict'
        END AS reason,
        if(tweetid IS NULL, NULL, first(row_no) OVER same_id) AS kept_row_no
    FROM lines WINDOW same_id AS (PARTITION BY tweetid ORDER BY row_no)
    QUALIFY row_no IS DISTINCT FROM kept_row_no"""

TOPIC_STATIC_LOAD = """
    SELECT x, tweetid, tweet_text, topic,
        if(isnan(topic_weight), NULL, topic_weight) AS topic_weight
    FROM topic_rows WHERE x IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY x)"""

BATCH_RESCORE_ENGLISH = f"""{WITH_SCORES}
    SELECT project, post_id, text AS tweet_text, 'online' AS collection_source, {render_per_emotion("{e}")}
    FROM scored WHERE {IS_ENGLISH} AND matched_terms > 0"""
