"""DuckDB reference queries for the deterministic results in `models`."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    bucket,
    build_statement,
    build_training_ctes,
)

MODEL_WEIGHTS = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT genre, view_name, bucket, weight FROM weights WHERE abs(weight) > 1e-9
""",
)

DRAMA_KEYWORD_WEIGHTS = build_statement(
    CATALOGUE,
    build_training_ctes(["keywords"]),
    """
SELECT bucket, weight FROM weights WHERE genre = 'Drama' AND abs(weight) > 1e-9
""",
)

VIEW_VOTES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title, genre, view_name, if(abs(margin) > 1e-9, margin, 0) AS margin,
       (margin > 1e-9)::int AS vote
FROM test_margins
""",
)

MEAN_VOTES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title, genre, y, votes, votes / 3 AS score,
       CASE WHEN y > score THEN 'missed' WHEN y < score THEN 'extra'
            WHEN y = 1 THEN 'correct' ELSE 'absent' END AS outcome
FROM test_votes
""",
)

MAJORITY_DIFFERENCES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title,
    coalesce(list(genre ORDER BY genre_pos) FILTER (y = 1 AND votes >= 2), []) AS correct_genres,
    coalesce(list(genre ORDER BY genre_pos) FILTER (y = 1 AND votes < 2), []) AS missed_genres,
    coalesce(list(genre ORDER BY genre_pos) FILTER (y = 0 AND votes >= 2), []) AS extra_genres
FROM test_votes GROUP BY title
""",
)

PREDICTED_GENRES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title, n_views,
    coalesce(list(genre ORDER BY genre_pos) FILTER (2 * votes > n_views), []) AS predicted_genres,
    coalesce(list(genre ORDER BY genre_pos) FILTER (votes > 0), []) AS possible_genres
FROM (
    SELECT title, genre, count(*)::int AS n_views, count_if(margin > 1e-9) AS votes
    FROM margins ANTI JOIN genre_rows USING (title) GROUP BY ALL
) JOIN vocabulary USING (genre) GROUP BY title, n_views
""",
)

MISSING_GENRES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title, genre, count(*)::int AS votes,
       string_agg(view_name, '+' ORDER BY list_position(['plot', 'keywords', 'actors'], view_name))
       AS yes_views, is_train
FROM margins JOIN targets USING (title, genre) JOIN examples USING (title)
WHERE y = 0 AND margin > 1e-9 GROUP BY title, genre, is_train HAVING count(*) >= 2
""",
)

TOP_WEIGHTED_TERMS = build_statement(
    CATALOGUE,
    build_training_ctes(),
    f"""
bucket_names AS (
    SELECT view_name, {bucket("term")} AS bucket, first(term ORDER BY n DESC, term) AS top_term,
           count(*)::int AS n_terms
    FROM (SELECT view_name, term, count(*) AS n FROM terms GROUP BY ALL) GROUP BY ALL
)""",
    """
SELECT genre, view_name,
       row_number() OVER (PARTITION BY genre, view_name ORDER BY round(weight, 9) DESC, bucket)::int
       AS term_rank, bucket, weight, top_term AS term, n_terms
FROM weights JOIN bucket_names USING (view_name, bucket) WHERE weight > 1e-9 QUALIFY term_rank <= 20
""",
)
