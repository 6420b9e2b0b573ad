"""Tests that approximate profiling queries stay within their documented error bounds."""

import numpy as np
import pytest

from reeltag.queries import profiling, profiling_sql
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_expected_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_vocabulary_sizes(spark, data_dir):
    estimates = sorted(profiling.approx_vocabulary_sizes(spark, data_dir).collect())
    exact_sizes = sorted(
        get_expected_rows(profiling_sql.EXACT_VOCABULARY_SIZES, data_dir)
    )
    for estimate, (view, genre, n_terms) in zip(estimates, exact_sizes, strict=True):
        assert estimate == (view, genre, pytest.approx(n_terms, rel=0.05, abs=2))


def test_frequent_terms(spark, data_dir):
    rows = profiling.approx_frequent_terms(spark, data_dir).collect()
    estimates = {(row.view_name, row.term): row for row in rows}
    assert len(estimates) == len(rows)
    for view, term, exact_count, n_total in get_expected_rows(
        profiling_sql.EXACT_TERM_COUNTS, data_dir
    ):
        if row := estimates.pop((view, term), None):
            assert exact_count >= 0.001 * n_total and row.n_total == n_total
            assert abs(row.n_estimate - exact_count) <= 0.0005 * n_total
        else:
            assert exact_count < 0.002 * n_total
    assert not estimates


def test_bag_size_quantiles(spark, data_dir):
    rows = sorted(profiling.approx_bag_size_quantiles(spark, data_dir).collect())
    exact_sizes = dict(get_expected_rows(profiling_sql.EXACT_BAG_SIZES, data_dir))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == [
        (view, pct) for view in sorted(exact_sizes) for pct in percentiles
    ]
    for row in rows:
        sizes = np.array(exact_sizes[row.view_name])
        assert (row.n_titles, row.max_size) == (len(sizes), sizes.max())
        assert row.bag_size in sizes
        assert 100 * np.mean(sizes < row.bag_size) <= row.pct + 0.5
        assert 100 * np.mean(sizes <= row.bag_size) >= row.pct - 0.5
