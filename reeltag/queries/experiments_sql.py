"""DuckDB SQL reference queries for `experiments`."""

from collections.abc import Iterable, Sequence

from reeltag.queries.inputs_sql import (
    ALL_VIEWS,
    CATALOGUE,
    errors,
    build_statement,
    build_training_ctes,
)


def _run_comparison_sql(runs: Iterable[tuple[str, str]]) -> str:
    """Build a query that compares the error totals of several 50-iteration runs.

    Each run is a pair of its leading SELECT columns and its training CTEs.
    """
    totals_sql = """n_test, fp, fn, errors.n_exact
        FROM errors JOIN per_run USING (iterations) WHERE genre = 'Total'"""
    error_ctes = errors(runs="SELECT 50 AS iterations")
    return " UNION ALL ".join(
        f"({build_statement(CATALOGUE, training_ctes, error_ctes, f'SELECT {columns}, {totals_sql}')})"
        for columns, training_ctes in runs
    )


def _iteration_sweep_sql(views: Sequence[str], *sql_parts: str) -> str:
    """Build a query over the ``errors`` after 0, 5, ..., 100 iterations."""
    error_ctes = errors(runs="SELECT unnest(range(0, 101, 5))::int AS iterations")
    return build_statement(
        CATALOGUE, build_training_ctes(views, range(0, 101, 5)), error_ctes, *sql_parts
    )


LEARNING_CURVE = _iteration_sweep_sql(ALL_VIEWS, "SELECT * FROM errors")

OUTCOME_CHANGES = _iteration_sweep_sql(
    ALL_VIEWS,
    """
outcomes AS (
    SELECT *, outcome <> lag(outcome) OVER (PARTITION BY title, genre ORDER BY iterations) AS flips
    FROM (SELECT *, if(y = 1, if(votes = 3, 'correct', 'missed'), if(votes > 0, 'extra', 'absent'))
                    AS outcome
          FROM test_votes)
)""",
    """
SELECT title, genre, count_if(outcome IN ('missed', 'extra'))::int AS n_wrong_runs,
       (count(*) FILTER (flips))::int AS n_flips, arg_max(outcome, iterations) AS final_outcome,
       coalesce(max(iterations) FILTER (flips), 0)::int AS settled_iterations
FROM outcomes GROUP BY title, genre HAVING n_wrong_runs > 0
""",
)

SINGLE_VIEW_CURVES = " UNION ALL ".join(
    "("
    + _iteration_sweep_sql([view], f"SELECT '{view}' AS view_name, * FROM errors")
    + ")"
    for view in ALL_VIEWS
)

_RUN_COLUMNS = ", ".join(
    f"max(figure) FILTER (iterations = {n_steps}) AS res{n_steps}"
    for n_steps in range(0, 101, 5)
)

KEYWORD_MATRIX = _iteration_sweep_sql(
    ["keywords"],
    """
printed AS (
    SELECT iterations, genre,
           unnest(flatten([[tally::double, ((2000000 * tally + n) // (2 * n)) / 1000000]
                           FOR tally IN [fp, fn, n_wrong, n_right]])) AS figure,
           unnest(string_split('fp fp_rate fn fn_rate n_wrong wrong_rate n_right right_rate', ' '))
           AS metric
    FROM errors WHERE n > 0 AND genre <> 'Total'
)""",
    f"""
SELECT 'keywords' AS experiment, genre, metric, {_RUN_COLUMNS} FROM printed GROUP BY genre, metric
""",
)

_VIEW_SET_DECISIONS = """
ballots AS (
    SELECT view_set, unnest(['unanimous', 'majority']) AS voting_rule
    FROM unnest(['plot', 'keywords', 'actors', 'plot+keywords', 'plot+actors', 'keywords+actors',
                 'plot+keywords+actors']) view_sets(view_set)
),
view_set_decisions AS (
    SELECT view_set, voting_rule, title, genre,
           if(voting_rule = 'unanimous', bool_and((margin > 1e-9) <> (y = 1)),
              (2 * count_if(margin > 1e-9) > count(*)) <> (y = 1)) AS is_wrong,
           is_wrong AND y = 0 AS is_fp, is_wrong AND y = 1 AS is_fn
    FROM (SELECT *, unnest(string_split(view_set, '+')) AS view_name FROM ballots)
    JOIN test_margins USING (view_name) GROUP BY view_set, voting_rule, title, genre, y
)"""

VIEW_SET_ERRORS = build_statement(
    CATALOGUE,
    build_training_ctes(iterations=[50]),
    _VIEW_SET_DECISIONS,
    errors("view_set_decisions", "view_set, voting_rule", "FROM ballots"),
    "SELECT * FROM errors",
)

LOSS_CURVE = build_statement(
    CATALOGUE,
    build_training_ctes(["plot"], range(101)),
    errors(runs="SELECT unnest(range(101))::int AS iterations"),
    """
SELECT genre, iterations, penalty + loss AS objective, fp, fn
FROM per_genre
LEFT JOIN (SELECT iterations, genre, 0.005 * sum(weight ** 2) AS penalty FROM weights GROUP BY ALL)
USING (iterations, genre)
LEFT JOIN (
    SELECT iterations, genre, avg(greatest(0, 1 - (2 * y - 1) * margin)) AS loss
    FROM margins JOIN targets USING (title, genre) JOIN examples USING (title)
    WHERE is_train GROUP BY ALL
) USING (iterations, genre)
""",
)

VOTING_RULE_SCORES = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
judged AS (
    SELECT 'majority' AS voting_rule, genre, y, (votes >= 2)::int AS said FROM test_votes
    UNION ALL SELECT 'unanimous', genre, y, CASE votes WHEN 3 THEN 1 WHEN 0 THEN 0 ELSE y END
    FROM test_votes
)""",
    """
SELECT voting_rule, coalesce(genre, 'Total') AS genre,
       count(*) FILTER (said = 1 AND y = 1) AS tp, count(*) FILTER (said = 1 AND y = 0) AS fp,
       count(*) FILTER (said = 0 AND y = 1) AS fn, count(*) FILTER (said = 0 AND y = 0) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (fp + fn) / nullif(count(y), 0) AS wrong_rate
FROM (SELECT genre, unnest(['unanimous', 'majority']) AS voting_rule FROM vocabulary)
LEFT JOIN judged USING (voting_rule, genre) GROUP BY voting_rule, ROLLUP (genre)
""",
)

FLAGGED_DECISIONS = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT title, genre, 'unanimous' AS voting_rule, y, votes, is_fp, is_fn FROM test_votes
UNION ALL SELECT title, genre, 'majority', y, votes, y = 0 AND votes >= 2, y = 1 AND votes < 2
FROM test_votes
""",
)

BASELINE_GAINS = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT genre, count(*) FILTER (y = 1) AS n_positive,
       count(*) FILTER ((votes >= 2) <> (y = 1)) AS n_wrong,
       n_positive / nullif(count(y), 0) AS prevalence, n_wrong / nullif(count(y), 0) AS wrong_rate,
       1 - n_wrong / nullif(n_positive, 0) AS gain
FROM vocabulary LEFT JOIN test_votes USING (genre) GROUP BY genre
""",
)

ERROR_DISTRIBUTION = build_statement(
    CATALOGUE,
    build_training_ctes(),
    """
SELECT n_fp, n_fn, count(*) AS n_titles, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT count_if(is_fp)::int AS n_fp, count_if(is_fn)::int AS n_fn
      FROM test_votes GROUP BY title)
GROUP BY n_fp, n_fn
""",
)

THRESHOLD_COUNTS = build_statement(
    CATALOGUE,
    build_training_ctes(["plot"]),
    """
SELECT genre, threshold_tenths,
       count(*) FILTER (said AND y = 1) AS tp, count(*) FILTER (said AND y = 0) AS fp,
       count(*) FILTER (NOT said AND y = 1) AS fn, count(*) FILTER (NOT said AND y = 0) AS tn
FROM (
    SELECT *, margin > threshold_tenths / 10 + 1e-9 AS said
    FROM (SELECT genre, unnest(range(-20, 21))::int AS threshold_tenths FROM vocabulary)
    LEFT JOIN test_margins USING (genre)
) GROUP BY ALL
""",
)

MIN_DF_TOTALS = _run_comparison_sql(
    (
        f"{min_doc_freq} AS min_df, (SELECT count(*) FROM idf WHERE df >= {min_doc_freq}) AS n_buckets",
        build_training_ctes(
            ["plot"], [50], value=f"if(df >= {min_doc_freq}, value, 0)"
        ),
    )
    for min_doc_freq in (1, 2, 10)
)

BAG_KIND_TOTALS = _run_comparison_sql(
    (
        f"'{view}' AS view_name, '{bag_kind}' AS bag_kind",
        build_training_ctes([view], [50], value=value_expr),
    )
    for view in ("keywords", "actors")
    for bag_kind, value_expr in (("count", "value"), ("binary", "least(value, 1)"))
)

TRAIN_SHARE_TOTALS = _run_comparison_sql(
    (
        f"{percent} AS train_percent, (SELECT count(*) FROM examples WHERE is_train) AS n_train",
        build_training_ctes(
            ["keywords"], [50], train_below=percent / 100, test_from=0.7
        ),
    )
    for percent in (10, 30, 50, 70)
)
