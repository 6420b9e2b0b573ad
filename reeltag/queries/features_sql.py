"""DuckDB reference queries for `features`."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    JAVA_CATALOGUE,
    SAMPLE_DRAW,
    FEED_ROWS,
    bucket,
    build_statement,
    split_words,
)

_COHORT = "cohort AS (SELECT title, draw FROM labelled_views WHERE len(views) = 4)"

LABEL_ROWS = build_statement(
    CATALOGUE,
    """
SELECT title, genre FROM usable JOIN vocabulary ON genre = content WHERE view_name = 'genres'
""",
)

LABEL_VECTORS = build_statement(
    CATALOGUE,
    """
SELECT *, list_sum(genre_flags)::int AS n_genres FROM label_vectors
""",
)

SAMPLED_LABEL_VECTORS = build_statement(
    CATALOGUE,
    f"""
SELECT *, list_sum(genre_flags)::int AS n_genres FROM label_vectors
WHERE title IN (SELECT title FROM view_rows WHERE view_name = 'actors' AND {SAMPLE_DRAW} < 0.5)
""",
)

VIEW_TITLES = build_statement(
    CATALOGUE, "SELECT DISTINCT view_name, title FROM view_rows"
)

PLOT_AND_ACTOR_FEATURES = build_statement(
    CATALOGUE,
    """
SELECT view_name, title, bucket, value FROM features WHERE view_name <> 'keywords'
""",
)

TARGETS = build_statement(CATALOGUE, "SELECT title, genre, y FROM targets")

SAMPLED_ROWS = build_statement(
    CATALOGUE, f"SELECT * FROM view_rows WHERE {SAMPLE_DRAW} < 0.5"
)

SPLIT = build_statement(
    CATALOGUE, _COHORT, "SELECT title, draw < 0.7 AS is_train FROM cohort"
)

PLOT_TOKENS = build_statement(
    CATALOGUE,
    f"""
SELECT title, {split_words("content")} AS tokens, len(tokens)::int AS n_tokens
FROM view_rows WHERE view_name = 'plot'
""",
)

PLOT_COUNTS = build_statement(
    CATALOGUE,
    """
SELECT title, bucket, term_count FROM counts WHERE view_name = 'plot'
""",
)

PLOT_IDF = build_statement(CATALOGUE, "SELECT * FROM idf")

MIN_DF_IDF = build_statement(
    CATALOGUE,
    """
SELECT bucket, df, df < 2 AS muted, if(muted, 0, idf) AS idf FROM idf
""",
)

PLOT_TFIDF = build_statement(
    CATALOGUE,
    """
SELECT title, bucket, value AS tfidf FROM features WHERE view_name = 'plot'
""",
)

FEED_PLOT_TFIDF = build_statement(
    CATALOGUE,
    FEED_ROWS,
    f"""
SELECT line_id, bucket, count(*) * ln(((FROM corpus) + 1) / (coalesce(df, 0) + 1)) AS tfidf,
       df IS NULL AS unseen
FROM (SELECT line_id, {bucket(f"unnest({split_words('content')})")} AS bucket
      FROM sent_rows WHERE list_name = 'plot')
LEFT JOIN idf USING (bucket) GROUP BY line_id, bucket, df
""",
)

TERM_BAGS = build_statement(
    CATALOGUE,
    """
SELECT view_name, title, list(term ORDER BY term) AS terms, list(n ORDER BY term) AS term_counts,
       sum(n)::bigint AS n_rows
FROM (SELECT *, count(*) AS n FROM terms WHERE view_name <> 'plot' GROUP BY ALL) GROUP BY ALL
""",
)

BAG_COUNTS = build_statement(
    CATALOGUE, "SELECT * FROM counts WHERE view_name <> 'plot'"
)

ACTIVE_BUCKETS = build_statement(
    CATALOGUE,
    """
SELECT view_name, title, list(bucket ORDER BY bucket) AS active_buckets, count(*)::int AS n_active
FROM counts WHERE view_name <> 'plot' GROUP BY ALL
""",
)

JAVA_BUCKET_COUNTS = build_statement(JAVA_CATALOGUE, "SELECT * FROM counts")

EXAMPLES = build_statement(
    CATALOGUE,
    _COHORT,
    """
SELECT title, genre_flags,
       list(bucket ORDER BY bucket) FILTER (view_name = 'plot') AS plot_buckets,
       list(value ORDER BY bucket) FILTER (view_name = 'plot') AS plot_values,
       list(bucket ORDER BY bucket) FILTER (view_name = 'keywords') AS keyword_buckets,
       list(term_count ORDER BY bucket) FILTER (view_name = 'keywords') AS keyword_counts,
       list(bucket ORDER BY bucket) FILTER (view_name = 'actors') AS actor_buckets,
       list(term_count ORDER BY bucket) FILTER (view_name = 'actors') AS actor_counts
FROM cohort JOIN label_vectors USING (title) JOIN features USING (title) GROUP BY title, genre_flags
""",
)

COHORT_COUNTS = build_statement(
    CATALOGUE,
    _COHORT,
    """
SELECT title, view_name, bucket, term_count FROM counts JOIN cohort USING (title)
WHERE view_name <> 'plot'
""",
)
