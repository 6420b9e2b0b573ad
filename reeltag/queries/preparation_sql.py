"""DuckDB reference queries for `preparation`."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    DUMP_ROWS,
    FEED_ROWS,
    is_not_blank,
    build_statement,
)

_DELIVERY_CTE = f"""
delivered AS (SELECT * FROM dump_rows WHERE {is_not_blank("title")} AND {is_not_blank("content")})"""

DUMP_PLOTS = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, title, content AS plot FROM dump_rows WHERE list_name = 'plot'
""",
)

DUMP_CREDITS = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, content AS actor, title FROM dump_rows WHERE list_name = 'actors'
""",
)

DUMP_KEYWORDS = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, title, content AS keyword FROM dump_rows WHERE list_name = 'keywords'
""",
)

DUMP_GENRES = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, title, content AS genre,
       content IN (SELECT genre FROM genre_vocab) AS in_vocab
FROM dump_rows WHERE list_name = 'genres'
""",
)

KEYWORD_BODY_LINES = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, line_text FROM body_lines WHERE list_name = 'keywords'
""",
)

TAGGED_LINES = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, tag, payload FROM plot_lines WHERE tag IN ('MV:', 'PL:')
UNION ALL SELECT file_name, line_no, '-', NULL FROM plot_lines WHERE tag LIKE '-%'
""",
)

RECORD_AUDIT = build_statement(
    DUMP_ROWS,
    """
SELECT file_name, line_no, n_titles, n_plot_lines, status FROM plot_records
""",
)

FEED_PLOTS = build_statement(
    FEED_ROWS,
    """
SELECT line_id, title, content AS plot FROM sent_rows WHERE list_name = 'plot'
""",
)

FEED_PAIRS = build_statement(
    FEED_ROWS,
    """
SELECT line_id, list_name, title, content AS term FROM sent_rows WHERE list_name <> 'plot'
""",
)

REJECTED_LINES = build_statement(
    FEED_ROWS,
    """
SELECT line_id, list_name, line_text, reason FROM sent_lines WHERE reason IS NOT NULL
""",
)

EXPORTED_LINES = build_statement(
    CATALOGUE,
    r"""
SELECT view_name AS list_name,
       CASE view_name WHEN 'plot' THEN title || ':::' || content
                      WHEN 'actors' THEN content || chr(9) || title
                      ELSE title || chr(9) || content END AS line_text
FROM usable
WHERE NOT regexp_matches(title || content, '[\r\n]')
  AND NOT if(view_name = 'plot', title LIKE '%:::%' OR content LIKE '%:::%' OR title LIKE '%:',
             contains(title || content, chr(9)))
""",
)

MERGED_PLOTS = build_statement(
    CATALOGUE,
    DUMP_ROWS,
    _DELIVERY_CTE,
    """
old_plots AS (SELECT DISTINCT title, content AS plot FROM usable WHERE view_name = 'plot'),
new_plots AS (
    SELECT title, last(content ORDER BY file_name, line_no) AS plot
    FROM delivered WHERE list_name = 'plot' GROUP BY title
)""",
    """
SELECT *, if(title IN (SELECT title FROM old_plots), 'updated', 'inserted') AS status FROM new_plots
UNION ALL SELECT *, 'kept' FROM old_plots ANTI JOIN new_plots USING (title)
""",
)

MERGED_PAIRS = build_statement(
    CATALOGUE,
    DUMP_ROWS,
    _DELIVERY_CTE,
    """
SELECT list_name, title, content AS term,
       if(is_old, if(is_new, 'confirmed', 'kept'), 'inserted') AS status
FROM (SELECT DISTINCT view_name AS list_name, title, content, true AS is_old FROM usable)
FULL JOIN (SELECT DISTINCT list_name, title, content, true AS is_new FROM delivered)
USING (list_name, title, content)
WHERE list_name <> 'plot'
""",
)
