"""DuckDB reference queries for `history`."""

from reeltag.queries.inputs_sql import build_statement

_DETAIL_PATTERN = (
    r"(?s)^(.+): correctly classified: \[([^][]*)\] \| not classified: \[([^][]*)\]"
    r" \| too much classified: \[([^][]*)\]$"
)

_RUN_REPORT_CTES = rf"""
run_lines AS (
    SELECT *, try_cast(substr(run_folder, 4) AS int) AS iterations FROM run_reports
    WHERE regexp_full_match(run_folder, 'res(0|[1-9][0-9]{{0,5}})')
),
csv_lines AS (
    SELECT experiment, iterations, split_part(line_text, ',', 1) AS genre,
           string_split(first(line_text ORDER BY file_name, line_no), ',') AS f
    FROM run_lines
    WHERE regexp_full_match(line_text, '[^,]+(,-?[0-9]{{1,15}},-?[0-9]\.[0-9]{{6}}){{4}}')
    GROUP BY ALL
),
figures AS (
    SELECT experiment, iterations, genre,
           f[2]::bigint AS fp, f[3]::double AS fp_rate, f[4]::bigint AS fn, f[5]::double AS fn_rate,
           f[6]::bigint AS n_wrong, f[7]::double AS wrong_rate,
           f[8]::bigint AS n_right, f[9]::double AS right_rate
    FROM csv_lines
),
genre_figures AS (SELECT * FROM figures SEMI JOIN genre_vocab USING (genre)),
exact_matches AS (
    SELECT experiment, iterations, try_cast(split_part(line_text, ' ', 3) AS bigint) AS n_exact,
           try_cast(split_part(line_text, ' ', 5) AS bigint) AS n_test
    FROM run_lines
    WHERE n_test > 0 AND regexp_full_match(line_text, '## Total: [0-9]{{1,15}} of [0-9]{{1,15}} '
        || '\([0-9][.,][0-9]{{6}}\) movies completely correctly classified ##')
    QUALIFY row_number() OVER (PARTITION BY experiment, iterations ORDER BY file_name, line_no) = 1
),
detail_pieces AS (
    SELECT experiment, iterations, regexp_extract(line_text, '{_DETAIL_PATTERN}', 1) AS title,
           string_split(regexp_extract(line_text, '{_DETAIL_PATTERN}', 2), ',') AS a,
           string_split(regexp_extract(line_text, '{_DETAIL_PATTERN}', 3), ',') AS b,
           string_split(regexp_extract(line_text, '{_DETAIL_PATTERN}', 4), ',') AS c
    FROM run_lines WHERE title <> ''
    QUALIFY 1 = row_number()
        OVER (PARTITION BY experiment, iterations, title ORDER BY file_name, line_no)
),
details AS (
    SELECT experiment, iterations, title,
           list_filter(a, lambda g, i: g <> '' AND list_position(a, g) = i) AS correct_genres,
           list_filter(b, lambda g, i: g <> '' AND list_position(b, g) = i) AS missed_genres,
           list_filter(c, lambda g, i: g <> '' AND list_position(c, g) = i) AS extra_genres
    FROM detail_pieces
)"""

_RUN_COLUMNS = ", ".join(
    f"max(figure) FILTER (iterations = {count}) AS res{count}"
    for count in range(0, 101, 5)
)

RUN_METRICS = build_statement(_RUN_REPORT_CTES, "SELECT * FROM genre_figures")

METRIC_MATRIX = build_statement(
    _RUN_REPORT_CTES,
    f"""
SELECT experiment, genre, metric, {_RUN_COLUMNS}
FROM (
    SELECT *,
           unnest([fp, fp_rate, fn, fn_rate, n_wrong, wrong_rate, n_right, right_rate]) AS figure,
           unnest(string_split('fp fp_rate fn fn_rate n_wrong wrong_rate n_right right_rate', ' '))
           AS metric
    FROM genre_figures WHERE list_contains(range(0, 101, 5), iterations)
) GROUP BY ALL
""",
)

EXACT_MATCH_RATES = build_statement(
    _RUN_REPORT_CTES,
    """
SELECT *, n_exact / n_test AS exact_rate,
       lag(exact_rate) OVER (PARTITION BY experiment ORDER BY iterations) AS previous_rate,
       rank() OVER (PARTITION BY experiment ORDER BY exact_rate DESC, iterations) = 1 AS is_best
FROM exact_matches
""",
)

RUN_AUDIT = build_statement(
    _RUN_REPORT_CTES,
    """
SELECT experiment, iterations, count(g.genre)::int AS n_genres, n_test,
       CASE WHEN n_genres = 0 THEN 'unreadable'
            WHEN n_genres < (SELECT count(*) FROM genre_vocab) OR n_test IS NULL OR total.fp IS NULL
            THEN 'incomplete'
            WHEN total.fp <> sum(g.fp) OR total.fn <> sum(g.fn) THEN 'inconsistent'
            ELSE 'ok' END AS status,
       if(n_test IS NULL, NULL, count(*) FILTER (g.n_right <> n_test - g.fp - g.fn))::int
       AS n_miscounted
FROM (SELECT DISTINCT experiment, iterations FROM run_lines)
LEFT JOIN genre_figures g USING (experiment, iterations)
LEFT JOIN (SELECT * FROM figures WHERE genre = 'Total') total USING (experiment, iterations)
LEFT JOIN exact_matches USING (experiment, iterations)
GROUP BY experiment, iterations, n_test, total.fp, total.fn
""",
)

BEST_ITERATIONS = build_statement(
    _RUN_REPORT_CTES,
    """
SELECT experiment, genre, count(*)::int AS n_runs, best_wrong,
       first(iterations ORDER BY n_wrong, iterations) AS best_iterations,
       min(iterations) FILTER (20 * (n_wrong - best_wrong) <= abs(best_wrong)) AS enough_iterations
FROM (SELECT *, min(n_wrong) OVER (PARTITION BY experiment, genre) AS best_wrong FROM genre_figures)
GROUP BY experiment, genre, best_wrong
""",
)

ERROR_OSCILLATIONS = build_statement(
    _RUN_REPORT_CTES,
    """
SELECT experiment, genre, (count(*) - 1)::int AS n_steps,
       count(*) FILTER (fp > fp0 AND fn < fn0 OR fp < fp0 AND fn > fn0)::int AS n_swaps,
       count(*) FILTER (fp > fp0 AND fp > fp2 OR fp < fp0 AND fp < fp2)::int AS fp_turns,
       count(*) FILTER (fn > fn0 AND fn > fn2 OR fn < fn0 AND fn < fn2)::int AS fn_turns
FROM (
    SELECT *, lag(fp) OVER curve AS fp0, lead(fp) OVER curve AS fp2,
              lag(fn) OVER curve AS fn0, lead(fn) OVER curve AS fn2
    FROM genre_figures WINDOW curve AS (PARTITION BY experiment, genre ORDER BY iterations)
) GROUP BY experiment, genre
""",
)

TITLE_DETAILS = build_statement(_RUN_REPORT_CTES, "SELECT * FROM details")

CONFUSED_GENRES = build_statement(
    _RUN_REPORT_CTES,
    """
misses AS (
    SELECT *, count(*) OVER (PARTITION BY experiment, iterations, missed_genre) AS n_missing
    FROM (SELECT *, unnest(missed_genres) AS missed_genre FROM details)
)""",
    """
SELECT experiment, iterations, missed_genre, extra_genre, count(*) AS n_titles,
       count(*) / max(n_missing) AS share
FROM (SELECT *, unnest(extra_genres) AS extra_genre FROM misses) GROUP BY ALL
""",
)

RUN_FILE_LINES = build_statement(
    _RUN_REPORT_CTES,
    r"""
SELECT experiment, iterations, run_folder || '.txt' AS run_file,
       row_number() OVER (PARTITION BY experiment, iterations ORDER BY file_name, line_no)
       AS line_pos,
       regexp_replace(line_text, '[\r\n]', ' ', 'g') AS line_text
FROM run_lines
""",
)
