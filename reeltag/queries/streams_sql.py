"""DuckDB SQL for the final `streams` results that do not depend on micro-batch boundaries."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    FEED_ROWS,
    STORED_ROWS,
    bucket,
    build_feature_ctes,
    build_statement,
    build_training_ctes,
    split_words,
)

INGESTED_LINES = build_statement(
    FEED_ROWS,
    """
SELECT line_id, list_name, title, content, edited_at,
       epoch_us(sent_at) - epoch_us(edited_at) > 3600000000 AS is_late
FROM sent_rows
""",
)

LATEST_PLOTS = build_statement(
    FEED_ROWS,
    """
SELECT title, content AS plot, line_id, edited_at, count(*) OVER (PARTITION BY title) AS n_versions
FROM sent_rows WHERE list_name = 'plot'
QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC NULLS LAST, line_id DESC) = 1
""",
)

DAILY_GENRE_COUNTS = build_statement(
    FEED_ROWS,
    """
SELECT edit_day, genre, count(*) AS n_lines, count(DISTINCT title) AS n_titles,
       count(*) FILTER (make_timestamp(epoch_us(sent_at))::date > edit_day) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(edited_at))::date AS edit_day FROM sent_rows)
JOIN genre_vocab ON genre = content
WHERE list_name = 'genres' AND edited_at IS NOT NULL GROUP BY edit_day, genre
""",
)

COMPLETE_TITLES = build_statement(
    FEED_ROWS,
    """
SELECT title, min(first_at) AS first_sent_at, max(first_at) AS complete_at,
       first(list_name ORDER BY first_at DESC, list_name) AS completed_by
FROM (
    SELECT title, list_name, min(sent_at) AS first_at FROM sent_rows
    WHERE list_name <> 'genres' OR content IN (SELECT genre FROM genre_vocab) GROUP BY ALL
) GROUP BY title HAVING count(*) = 4
""",
)

CURRENT_IDF = build_statement(
    STORED_ROWS,
    FEED_ROWS,
    build_feature_ctes(
        "(FROM stored_rows UNION ALL SELECT list_name, title, content FROM sent_rows)"
    ),
    "SELECT * FROM idf",
)

SUGGESTED_GENRES = build_statement(
    CATALOGUE,
    FEED_ROWS,
    build_training_ctes(),
    f"""
sent_words AS (
    SELECT line_id, {bucket(f"unnest({split_words('content')})")} AS bucket
    FROM sent_rows WHERE list_name = 'plot'
),
yes_votes AS (
    SELECT line_id, genre, genre_pos
    FROM sent_words JOIN idf USING (bucket) JOIN weights USING (bucket)
    WHERE view_name = 'plot' GROUP BY ALL HAVING sum(idf * weight) > 1e-9
)""",
    """
SELECT line_id, title,
       coalesce(list(genre ORDER BY genre_pos) FILTER (genre IS NOT NULL), []) AS predicted_genres
FROM sent_rows LEFT JOIN yes_votes USING (line_id) WHERE list_name = 'plot' GROUP BY line_id, title
""",
)
