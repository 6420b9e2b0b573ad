"""DuckDB SQL reference queries for `classification`."""

from reeltag.queries.inputs_sql import (
    CATALOGUE,
    DUMP_ROWS,
    JAVA_CATALOGUE,
    SAMPLE_DRAW,
    FEED_ROWS,
    STORED_ROWS,
    errors,
    build_feature_ctes,
    build_statement,
    build_training_ctes,
)


def _error_table_sql(*ctes: str) -> str:
    return build_statement(*ctes, errors(), "SELECT * EXCLUDE (iterations) FROM errors")


def _rate(count: str, total: str = "n") -> str:
    """Build SQL that formats a rate to six decimals, rounding half up with integer arithmetic."""
    millionths = f"((2000000 * {count} + {total}) // nullif(2 * {total}, 0))"
    return f"coalesce(printf('%d.%06d', {millionths} // 1000000, {millionths} % 1000000), 'NaN')"


def _genre_list_sql(condition: str) -> str:
    return f"string_agg(genre, ',' ORDER BY genre_pos) FILTER ({condition})"


def _csv_report_sql(error_table: str, *ctes: str) -> str:
    return build_statement(
        *ctes,
        build_training_ctes(),
        errors(),
        f"""
SELECT coalesce(genre_pos + 1, (SELECT count(*) + 2 FROM vocabulary))::int AS line_no,
       concat_ws(',', genre, {_METRIC_COLUMNS}) AS line_text
FROM {error_table} LEFT JOIN vocabulary USING (genre)
UNION ALL SELECT (SELECT count(*) + 1 FROM vocabulary)::int, {_EXACT_LINE} FROM per_run
""",
    )


_METRIC_COLUMNS = ", ".join(
    f"{count}, {_rate(count)}" for count in ("fp", "fn", "n_wrong", "n_right")
)
_PROSE_LINE = f"""printf('%s: false-positives: %d (%s) | false-negatives: %d (%s) | '
    || '%d wrong classifications (%s) | right classifications: %d (%s)', genre, {_METRIC_COLUMNS})"""
_EXACT_LINE = f"""printf('## Total: %d of %d (%s) movies completely correctly classified ##',
    n_exact, n_test, {_rate("n_exact", "n_test")})"""
_FOUR_GENRES = "(VALUES ('Horror', 0), ('Thriller', 1), ('Comedy', 2), ('Short', 3)) chosen(genre, genre_pos)"

GENRE_ERRORS = _error_table_sql(CATALOGUE, build_training_ctes())
PLOT_ERRORS = _error_table_sql(CATALOGUE, build_training_ctes(["plot"]))
KEYWORD_ERRORS = _error_table_sql(CATALOGUE, build_training_ctes(["keywords"]))
ACTOR_ERRORS = _error_table_sql(CATALOGUE, build_training_ctes(["actors"]))
SAMPLED_ERRORS = _error_table_sql(
    STORED_ROWS, build_feature_ctes(kept=f"{SAMPLE_DRAW} < 0.5"), build_training_ctes()
)
FEED_LINE_ERRORS = _error_table_sql(
    FEED_ROWS, build_feature_ctes("sent_rows"), build_training_ctes()
)
FOUR_GENRE_ERRORS = _error_table_sql(
    STORED_ROWS,
    build_feature_ctes(vocabulary=_FOUR_GENRES),
    build_training_ctes(["plot", "keywords"], train_below=0.8),
)

DETAILED_REPORT = build_statement(
    CATALOGUE,
    build_training_ctes(),
    errors(),
    f"""
SELECT 'detail' AS section, title AS subject, concat(title,
    ': correctly classified: [', {_genre_list_sql("y = 1 AND votes = 3")},
    '] | not classified: [', {_genre_list_sql("y = 1 AND votes < 3")},
    '] | too much classified: [', {_genre_list_sql("y = 0 AND votes > 0")}, ']') AS line_text
FROM test_votes GROUP BY title
UNION ALL SELECT 'genre', genre, {_PROSE_LINE} FROM errors WHERE genre <> 'Total'
UNION ALL SELECT 'exact', 'Total', {_EXACT_LINE} FROM per_run
UNION ALL SELECT 'total', genre, '## ' || {_PROSE_LINE} || ' ##' FROM errors WHERE genre = 'Total'
""",
)

DUMP_REPORT = _csv_report_sql("errors", DUMP_ROWS, build_feature_ctes("dump_rows"))

LEGACY_REPORT = _csv_report_sql(
    "(SELECT * REPLACE (if(genre = 'Total', n_right, n - 2 * fn) AS n_right) FROM errors)",
    JAVA_CATALOGUE,
)
