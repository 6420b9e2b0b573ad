from dataclasses import replace

import pytest

from reeltag import ReportStyle, RunOptions
from reeltag.operators import metrics, reports
from reeltag.operators.scoring import compute_genre_differences
from tests.helpers import create_df, collect_sorted

DEFAULT_VOTING_OPTIONS = RunOptions(genres=["B", "A"])
MAJORITY_VOTING_OPTIONS = replace(DEFAULT_VOTING_OPTIONS, voting_rule="majority")


@pytest.fixture
def scored(spark):
    """Build four scored titles from labels for two genres and counts of positive view votes."""
    titles = [
        ("e1", [1, 0], [3, 0]),
        ("e2", [1, 0], [1, 2]),
        ("e3", [0, 1], [3, 3]),
        ("e4", [1, 1], [2, 0]),
    ]
    rows = [
        (
            title,
            labels,
            *(
                [1.0 if count > view_index else 1e-9 for count in votes]
                for view_index in range(3)
            ),
        )
        for title, labels, votes in titles
    ]
    margin_schema = ", ".join(
        f"{view} array<double>" for view in DEFAULT_VOTING_OPTIONS.views
    )
    return create_df(
        spark, rows, f"title string, genre_flags array<int>, {margin_schema}"
    )


def report(errors_df, style, details_df=None):
    lines_df = reports.order_report_lines(
        reports.format_summary_lines(errors_df, DEFAULT_VOTING_OPTIONS.genres, style),
        details_df,
    )
    return [row.line_text for row in lines_df.collect()]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            DEFAULT_VOTING_OPTIONS,
            [
                ("A", 0, 1, 0.25, None),
                ("B", 1, 0, 0.25, None),
                ("Total", 1, 1, 0.25, 2),
            ],
        ),
        (
            MAJORITY_VOTING_OPTIONS,
            [("A", 1, 1, 0.5, None), ("B", 1, 1, 0.5, None), ("Total", 2, 2, 0.5, 1)],
        ),
    ],
)
def test_split_votes_are_errors_only_under_the_majority_rule(scored, options, expected):
    errors_df = metrics.evaluate(scored, options)
    assert (
        collect_sorted(errors_df, "genre", "fp", "fn", "wrong_rate", "n_exact")
        == expected
    )


def test_text_report_with_details(scored):
    details_df = reports.format_detail_lines(
        compute_genre_differences(scored, DEFAULT_VOTING_OPTIONS)
    )
    assert report(
        metrics.evaluate(scored, DEFAULT_VOTING_OPTIONS), ReportStyle(), details_df
    ) == [
        "e1: correctly classified: [B] | not classified: [] | too much classified: []",
        "e2: correctly classified: [] | not classified: [B] | too much classified: [A]",
        "e3: correctly classified: [A] | not classified: [] | too much classified: [B]",
        "e4: correctly classified: [] | not classified: [B,A] | too much classified: []",
        "B: false-positives: 1 (0.250000) | false-negatives: 0 (0.000000)"
        " | 1 wrong classifications (0.250000) | right classifications: 3 (0.750000)",
        "A: false-positives: 0 (0.000000) | false-negatives: 1 (0.250000)"
        " | 1 wrong classifications (0.250000) | right classifications: 3 (0.750000)",
        "## Total: 2 of 4 (0.500000) movies completely correctly classified ##",
        "## Total: false-positives: 1 (0.125000) | false-negatives: 1 (0.125000)"
        " | 2 wrong classifications (0.250000) | right classifications: 6 (0.750000) ##",
    ]


def test_majority_voting_details_match_predictions(scored):
    assert collect_sorted(compute_genre_differences(scored, MAJORITY_VOTING_OPTIONS))[
        3
    ] == ("e4", ["B"], ["A"], [])


def test_legacy_miscount_does_not_affect_total(scored):
    style = ReportStyle(csv=True, legacy_right=True, noun="shows")
    assert report(metrics.evaluate(scored, DEFAULT_VOTING_OPTIONS), style) == [
        "B,1,0.250000,0,0.000000,1,0.250000,4,1.000000",
        "A,0,0.000000,1,0.250000,1,0.250000,2,0.500000",
        "## Total: 2 of 4 (0.500000) shows completely correctly classified ##",
        "Total,1,0.125000,1,0.125000,2,0.250000,6,0.750000",
    ]


def test_report_with_empty_test_set(scored):
    assert report(
        metrics.evaluate(scored.limit(0), DEFAULT_VOTING_OPTIONS), ReportStyle(csv=True)
    ) == [
        "B,0,NaN,0,NaN,0,NaN,0,NaN",
        "A,0,NaN,0,NaN,0,NaN,0,NaN",
        "## Total: 0 of 0 (NaN) movies completely correctly classified ##",
        "Total,0,NaN,0,NaN,0,NaN,0,NaN",
    ]


def test_rates_round_half_up_to_six_decimals(spark):
    sizes = (128, 640, 3200, 80_000, 2_000_000)
    ties = [(n, fp) for n in sizes for fp in range(1, min(n, 4000), 2)]
    schema = "genre string, n bigint, fp bigint, fn bigint, n_exact bigint"
    counts_df = create_df(spark, [("A", n, fp, 0, None) for n, fp in ties], schema)
    for line in report(metrics.with_error_rates(counts_df, 2), ReportStyle(csv=True)):
        _, fp, rate, *_, n_correct, _ = line.split(",")
        n = int(fp) + int(n_correct)
        assert rate == f"0.{(2_000_000 * int(fp) + n) // (2 * n):06d}"
