"""DuckDB SQL equivalents of the `profiling` queries, with exact values for the approximate ones."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    SAMPLE_DRAW,
    SPLIT_DRAW,
    md5_hash,
    build_statement,
)

GENRE_SHARES = build_statement(
    CATALOGUE,
    """
SELECT genre, n_titles, share,
       share >= 0.001 AND genre NOT IN ('Short', 'Game-Show', 'Talk-Show') AS kept
FROM (SELECT genre, count(*) AS n_titles,
             count(*) / (SELECT count(DISTINCT title) FROM genre_rows) AS share
      FROM genre_rows GROUP BY genre)
""",
)

GENRE_PAIRS = build_statement(
    CATALOGUE,
    """
sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM labels)""",
    """
SELECT a.genre AS genre_a, b.genre AS genre_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(*) FROM labelled_views) / (n_a * n_b) AS lift
FROM sized a JOIN sized b ON a.title = b.title AND a.genre_pos < b.genre_pos
GROUP BY a.genre, b.genre, a.n, b.n
""",
)

ACTOR_GENRE_AFFINITY = build_statement(
    CATALOGUE,
    """
roles AS (
    SELECT DISTINCT content AS actor, title, genre, genre_pos
    FROM view_rows JOIN labels USING (title) WHERE view_name = 'actors'
)""",
    """
SELECT actor, n_titles, count(*)::int AS n_genres,
       first(genre ORDER BY n DESC, genre_pos) AS top_genre, max(n) AS n_top,
       max(n) / n_titles AS loyalty
FROM (SELECT actor, genre, genre_pos, count(*) AS n FROM roles GROUP BY ALL)
JOIN (SELECT actor, count(DISTINCT title) AS n_titles FROM roles GROUP BY ALL) USING (actor)
GROUP BY actor, n_titles
""",
)

VIEW_SET_TITLES = build_statement(
    CATALOGUE,
    """
view_sets AS (
    SELECT view_set, string_split(replace('genres+' || view_set, '+none', ''), '+') AS wanted
    FROM unnest(['none', 'plot', 'keywords', 'actors', 'plot+keywords', 'plot+actors',
                 'keywords+actors', 'plot+keywords+actors']) names(view_set)
)""",
    """
SELECT view_set, count(title) AS n_at_least, count(*) FILTER (len(views) = len(wanted)) AS n_exactly
FROM view_sets LEFT JOIN labelled_views ON list_has_all(views, wanted) GROUP BY view_set
""",
)

STAGE_TITLES = build_statement(
    CATALOGUE,
    f"""
kept AS (
    SELECT sampling_percent, title, list(DISTINCT view_name) AS views
    FROM (SELECT *, unnest([100, 50]) AS sampling_percent FROM view_rows)
    WHERE {SAMPLE_DRAW} < sampling_percent / 100 GROUP BY ALL
),
reached AS (
    SELECT sampling_percent, unnest(views) AS stage, title FROM kept
    UNION ALL SELECT 100, 'labelled', title FROM labelled_views
    UNION ALL SELECT 50, 'labelled', title FROM kept SEMI JOIN labels USING (title)
    WHERE sampling_percent = 50 AND list_contains(views, 'actors')
    UNION ALL SELECT sampling_percent, if({SPLIT_DRAW} < 0.7, 'train', 'test'), title
    FROM kept SEMI JOIN labels USING (title) WHERE len(views) = 3
)""",
    """
SELECT sampling_percent, stage, count(title) AS n_titles
FROM (SELECT stage, unnest([100, 50]) AS sampling_percent
      FROM unnest(['plot', 'keywords', 'actors', 'labelled', 'train', 'test']) names(stage))
LEFT JOIN reached USING (sampling_percent, stage) GROUP BY ALL
""",
)

_NORMALIZED_TITLE = "translate(trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNLABELLED_TITLES = build_statement(
    CATALOGUE,
    f"""
SELECT view_name, title, count(*) AS n_rows,
       if(title IN (SELECT title FROM genre_rows), 'other_genres', 'no_genre') AS reason, near_title
FROM view_rows ANTI JOIN labels USING (title)
LEFT JOIN (SELECT {_NORMALIZED_TITLE} AS loose, min(title) AS near_title FROM labels GROUP BY ALL)
ON loose = {_NORMALIZED_TITLE}
GROUP BY view_name, title, near_title
""",
)

BUCKET_LOADS = build_statement(
    CATALOGUE,
    f"""
loads AS (
    SELECT *, {md5_hash("term")} % (1 << bits) AS bucket,
           count(*) OVER (PARTITION BY view_name, bits, bucket) AS n_sharing
    FROM (SELECT *, unnest([16, 18, 20, 22]) AS bits
          FROM (SELECT view_name, term, count(*) AS n FROM terms GROUP BY ALL))
)""",
    """
SELECT view_name, bits, count(*) AS n_terms, count(DISTINCT bucket) AS n_buckets,
       count(*) FILTER (n_sharing > 1) AS n_colliding, max(n_sharing) AS max_load,
       sum(if(n_sharing > 1, n, 0)) / sum(n) AS colliding_share
FROM loads GROUP BY view_name, bits
""",
)

EXACT_VOCABULARY_SIZES = build_statement(
    CATALOGUE,
    """
SELECT view_name, genre, count(DISTINCT term) AS n_terms
FROM terms JOIN labels USING (title) GROUP BY ALL
UNION ALL SELECT view_name, 'Total', count(DISTINCT term) FROM terms GROUP BY view_name
""",
)

EXACT_TERM_COUNTS = build_statement(
    CATALOGUE,
    """
SELECT view_name, term, count(*) AS n, sum(n) OVER (PARTITION BY view_name)::bigint AS n_total
FROM terms GROUP BY view_name, term
""",
)

EXACT_BAG_SIZES = build_statement(
    CATALOGUE,
    """
SELECT view_name, list(size) AS sizes
FROM (SELECT view_name, count(*) AS size FROM terms GROUP BY view_name, title) GROUP BY view_name
""",
)
