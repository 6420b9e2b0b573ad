"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The statements assume a view per table. They are written for clarity, not for scale, and share no
logic with the Spark code that they validate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

ALL_VIEWS = ("plot", "keywords", "actors")


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def is_not_blank(expr: str) -> str:
    return f"coalesce(trim({expr}, ' ') <> '', false)"


def md5_hash(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 8))::bigint"


def bucket(term: str) -> str:
    return f"({md5_hash(term)} % 1048576)::int"


def java_bucket(term: str) -> str:
    code_units = f"""flatten([
        if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + (code - 65536) % 1024])
        FOR code IN [unicode(letter) FOR letter IN regexp_extract_all({term}, '(?s).')]
    ])"""
    return f"list_reduce({code_units}, lambda so_far, unit: (so_far * 31 + unit) % 1048576, 0)::int"


def split_words(expr: str) -> str:
    return f"string_split(rtrim({expr}, ' '), ' ')"


SPLIT_DRAW = md5_hash("'11:' || title") + " / 4294967296"
SAMPLE_DRAW = md5_hash("'5:' || title || ':' || content") + " / 4294967296"

STORED_ROWS = """
stored_rows AS (
    SELECT 'plot' AS list_name, title, plot AS content FROM movie_plots
    UNION ALL SELECT 'keywords', title, keyword FROM movie_keywords
    UNION ALL SELECT 'actors', title, actor FROM movie_actors
    UNION ALL SELECT 'genres', title, genre FROM movie_genres
)"""

FEED_ROWS = rf"""
cut_lines AS (
    SELECT DISTINCT *, CASE WHEN list_name = 'plot' THEN string_split(line_text, ':::')
                            ELSE regexp_split_to_array(line_text, '\t+') END AS fields
    FROM list_feed
),
sent_lines AS (
    SELECT *, fields[if(list_name = 'actors', 2, 1)] AS title,
              fields[if(list_name = 'actors', 1, 2)] AS content,
           CASE WHEN list_name NOT IN ('plot', 'keywords', 'actors', 'genres') THEN 'unknown_list'
                WHEN NOT {is_not_blank("line_text")} THEN 'empty_line'
                WHEN len(fields) < 2 THEN 'no_separator'
                WHEN NOT {is_not_blank("fields[1]")} THEN 'blank_first_field'
                WHEN NOT {is_not_blank("fields[2]")} THEN 'blank_second_field' END AS reason
    FROM cut_lines
),
sent_rows AS (SELECT * FROM sent_lines WHERE reason IS NULL)"""

DUMP_ROWS = rf"""
plot_lines AS (
    SELECT file_name, line_no, left(line_text, 3) AS tag,
           substr(regexp_replace(line_text, '[\t-\r ]+$', ''), 5) AS payload,
           count_if(line_text LIKE '-%') OVER (PARTITION BY file_name ORDER BY line_no) AS record,
           count_if(line_text LIKE '-%') OVER (PARTITION BY file_name) AS n_separators
    FROM plot_dump
),
plot_records AS (
    SELECT file_name, min(line_no) AS line_no,
           count(*) FILTER (tag = 'MV:') AS n_titles, count(*) FILTER (tag = 'PL:') AS n_plot_lines,
           min(payload) FILTER (tag = 'MV:') AS title,
           string_agg(payload || ' ', '' ORDER BY line_no) FILTER (tag = 'PL:') AS plot,
           CASE WHEN n_titles = 0 THEN 'no_title'
                WHEN n_titles > 1 THEN 'several_titles'
                WHEN arg_min(tag, line_no) = 'PL:' THEN 'plot_first'
                WHEN title = '' THEN 'empty_title'
                WHEN NOT bool_or(tag = 'PL:' AND payload <> '') THEN 'no_plot'
                WHEN record = max(n_separators) THEN 'unclosed'
                ELSE 'good' END AS status
    FROM plot_lines WHERE tag IN ('MV:', 'PL:') GROUP BY file_name, record
),
edge_lines AS (
    SELECT 'keywords' AS list_name, file_name, line_no, line_text FROM keyword_dump
    UNION ALL SELECT 'genres', file_name, line_no, line_text FROM genre_dump
    UNION ALL SELECT 'actors', file_name, line_no, coalesce(array_to_string(
        [chr(('0x' || byte)::int) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''), '')
    FROM actor_dump
),
body_lines AS (
    SELECT *, CASE WHEN list_name = 'actors'
                   THEN regexp_split_to_array(line_text, '[\t-\r ]{{2,}}|\t')
                   ELSE regexp_split_to_array(line_text, '\t+') END AS fields
    FROM edge_lines
    QUALIFY coalesce(line_no > min(line_no) FILTER (regexp_full_match(line_text, '=+'))
                                            OVER (PARTITION BY list_name, file_name), true)
),
credits AS (
    SELECT *, last_value(nullif(fields[1], '') IGNORE NULLS)
              OVER (PARTITION BY file_name ORDER BY line_no) AS actor
    FROM body_lines WHERE list_name = 'actors'
),
dump_rows AS (
    SELECT 'plot' AS list_name, file_name, line_no, title, plot AS content
    FROM plot_records WHERE status = 'good'
    UNION ALL SELECT list_name, file_name, line_no, fields[2], actor
    FROM credits WHERE actor IS NOT NULL AND fields[2] <> ''
    UNION ALL SELECT list_name, file_name, line_no, fields[1], fields[2] FROM body_lines
    WHERE list_name <> 'actors' AND {is_not_blank("fields[1]")} AND {is_not_blank("fields[2]")}
)"""


def build_feature_ctes(
    source: str = "stored_rows",
    vocabulary: str = "genre_vocab",
    kept: str = "true",
    bucket_of: Callable[[str], str] = bucket,
) -> str:
    """Build the ``labels``, ``terms``, ``counts``, ``idf`` and ``features`` CTEs from list rows."""
    return f"""
vocabulary AS (SELECT genre, genre_pos FROM {vocabulary}),
usable AS (
    SELECT list_name AS view_name, title, content FROM {source}
    WHERE {is_not_blank("title")} AND {is_not_blank("content")} AND (list_name = 'genres' OR {kept})
),
view_rows AS (SELECT * FROM usable WHERE view_name <> 'genres'),
genre_rows AS (SELECT DISTINCT title, content AS genre FROM usable WHERE view_name = 'genres'),
labels AS (SELECT * FROM genre_rows JOIN vocabulary USING (genre)),
terms AS (
    SELECT view_name, title, unnest(if(view_name = 'plot', {split_words("content")}, [content])) AS term
    FROM view_rows
),
counts AS (
    SELECT view_name, title, {bucket_of("term")} AS bucket, count(*) AS term_count
    FROM terms GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT title) AS n_documents FROM view_rows WHERE view_name = 'plot'),
idf AS (
    SELECT bucket, count(*) AS df, ln(((FROM corpus) + 1) / (count(*) + 1)) AS idf
    FROM counts WHERE view_name = 'plot' GROUP BY bucket
),
features AS (
    SELECT counts.*, df, term_count * if(view_name = 'plot', idf.idf, 1) AS value
    FROM counts LEFT JOIN idf USING (bucket)
),
labelled_views AS (
    SELECT title, list(DISTINCT view_name) AS views, {SPLIT_DRAW} AS draw
    FROM usable SEMI JOIN labels USING (title) GROUP BY title
),
label_vectors AS (
    SELECT title, list((labels.genre IS NOT NULL)::int ORDER BY vocabulary.genre_pos) AS genre_flags
    FROM (SELECT title, unnest((SELECT list(genre) FROM vocabulary)) AS genre FROM labelled_views)
    JOIN vocabulary USING (genre) LEFT JOIN labels USING (title, genre) GROUP BY title
),
targets AS (
    SELECT title, genre, genre_pos, y
    FROM (SELECT title, unnest(genre_flags) AS y, unnest(range(len(genre_flags))) AS genre_pos
          FROM label_vectors)
    JOIN vocabulary USING (genre_pos)
)"""


CATALOGUE = f"{STORED_ROWS},{build_feature_ctes()}"
JAVA_CATALOGUE = f"{STORED_ROWS},{build_feature_ctes(bucket_of=java_bucket)}"


def build_training_ctes(
    views: Sequence[str] = ALL_VIEWS,
    iterations: Sequence[int] = (100,),
    train_below: float = 0.7,
    test_from: float | None = None,
    value: str = "value",
) -> str:
    """Build the ``weights``, ``margins`` and ``test_votes`` CTEs for the given iteration counts.

    Requires the CTEs from `build_feature_ctes`.
    """
    return f"""
examples AS (
    SELECT title, row_number() OVER (ORDER BY title) AS example,
           draw < {train_below} AS is_train, draw >= {test_from or train_below} AS is_test
    FROM labelled_views WHERE list_has_all(views, {list(views)})
),
vectors AS MATERIALIZED (
    SELECT title, view_name, bucket, {value} AS x,
           list_position({list(views)}, view_name) AS view_no
    FROM features WHERE view_no > 0
),
pulls AS MATERIALIZED (
    SELECT example, view_no, genre_pos, bucket, (2 * y - 1) * x AS pull
    FROM vectors JOIN examples USING (title) JOIN targets USING (title) WHERE is_train
),
descent AS (
    SELECT DISTINCT 0 AS t, view_no, genre_pos, bucket, 0::double AS weight FROM pulls
    UNION ALL
    SELECT t + 1, view_no, genre_pos, bucket,
           (1 - 0.01 / sqrt(t + 1)) * weight
           + coalesce(g, 0) / ((SELECT count_if(is_train) FROM examples) * sqrt(t + 1))
    FROM descent LEFT JOIN (
        SELECT view_no, genre_pos, bucket, sum(pull) AS g
        FROM pulls JOIN (
            SELECT example, view_no, genre_pos
            FROM pulls JOIN descent USING (view_no, genre_pos, bucket)
            GROUP BY ALL HAVING sum(pull * weight) < 1 - 1e-9
        ) USING (example, view_no, genre_pos)
        GROUP BY ALL
    ) USING (view_no, genre_pos, bucket)
    WHERE t < {max(iterations)}
),
weights AS MATERIALIZED (
    SELECT t AS iterations, {list(views)}[view_no] AS view_name, genre, genre_pos, bucket, weight
    FROM descent JOIN vocabulary USING (genre_pos) WHERE list_contains({list(iterations)}, t)
),
margins AS (
    SELECT iterations, title, view_name, genre, coalesce(sum(x * weight), 0) AS margin
    FROM (SELECT *, unnest((SELECT list(genre) FROM vocabulary)) AS genre
          FROM (SELECT *, unnest({list(iterations)}) AS iterations FROM vectors))
    LEFT JOIN weights USING (iterations, view_name, genre, bucket) GROUP BY ALL
),
test_margins AS (
    SELECT * FROM margins JOIN targets USING (title, genre)
    WHERE title IN (SELECT title FROM examples WHERE is_test)
),
test_votes AS (
    SELECT iterations, title, genre, genre_pos, y, count_if(margin > 1e-9)::int AS votes,
           y = 0 AND votes = count(*) AS is_fp, y = 1 AND votes = 0 AS is_fn
    FROM test_margins GROUP BY iterations, title, genre, genre_pos, y
)"""


def errors(
    predictions: str = "test_votes",
    keys: str = "iterations",
    runs: str = "SELECT 100 AS iterations",
) -> str:
    """Build the ``errors`` CTE for the given ``runs`` from rows with ``is_fp`` and ``is_fn``."""
    return f"""
runs AS ({runs}),
per_genre AS (
    SELECT {keys}, genre, count(title) AS n,
           count(*) FILTER (is_fp) AS fp, count(*) FILTER (is_fn) AS fn
    FROM (SELECT *, unnest((SELECT list(genre) FROM vocabulary)) AS genre FROM runs)
    LEFT JOIN {predictions} USING ({keys}, genre) GROUP BY ALL
),
per_run AS (
    SELECT {keys}, count(title) AS n_test, count(*) FILTER (is_exact) AS n_exact
    FROM runs LEFT JOIN (
        SELECT {keys}, title, NOT bool_or(is_fp OR is_fn) AS is_exact FROM {predictions} GROUP BY ALL
    ) USING ({keys}) GROUP BY ALL
),
errors AS (
    SELECT {keys}, genre, n, fp, fn, fp + fn AS n_wrong, n - fp - fn AS n_right,
           fp / nullif(n, 0) AS fp_rate, fn / nullif(n, 0) AS fn_rate,
           n_wrong / nullif(n, 0) AS wrong_rate, n_right / nullif(n, 0) AS right_rate,
           n_exact, n_exact / nullif(n_test, 0) AS exact_rate
    FROM (
        FROM per_genre UNION ALL BY NAME
        SELECT {keys}, 'Total' AS genre, n_test, n_exact,
               sum(n)::bigint AS n, sum(fp)::bigint AS fp, sum(fn)::bigint AS fn
        FROM per_genre JOIN per_run USING ({keys}) GROUP BY ALL
    )
)"""
