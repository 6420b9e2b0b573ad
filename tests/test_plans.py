"""Tests for the physical plan properties that scalability depends on."""

import re
from unittest import mock

import pytest

from reeltag import RunOptions
from reeltag.operators import examples
from reeltag.operators.examples import build_title_vectors
from reeltag.queries import features, history, preparation, profiling
from reeltag.sources.tables import read_catalogue
from tests.helpers import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan))


def test_title_vectors_use_one_shuffle_and_no_join(spark, small_dir):
    plan = get_physical_plan(
        build_title_vectors(read_catalogue(spark, small_dir), RunOptions())
    )
    assert count_shuffles(plan) == 1
    assert "Join" not in plan


def test_each_list_is_scanned_once_with_oversized_titles(spark, small_dir, monkeypatch):
    monkeypatch.setattr(examples, "ORDINARY_TITLE_BYTES", 400)
    with mock.patch.object(
        examples, "materialize", wraps=examples.materialize
    ) as materialize_spy:
        vectors_df = build_title_vectors(read_catalogue(spark, small_dir), RunOptions())
    (hashed_df,) = (call.args[0] for call in materialize_spy.call_args_list)
    assert get_physical_plan(hashed_df).count("FileScan") == 4
    assert not any("movie_" in file for file in vectors_df.inputFiles())


def test_only_selected_views_are_read(spark, small_dir):
    vectors_df = build_title_vectors(
        read_catalogue(spark, small_dir), RunOptions(views=["keywords"])
    )
    tables = {file.rsplit("/", 1)[1] for file in vectors_df.inputFiles()}
    assert tables == {"movie_keywords.parquet", "movie_genres.parquet"}


def test_tfidf_hashes_the_plots_once(spark, small_dir):
    tfidf_df = features.plot_tfidf(spark, small_dir)
    tfidf_df.collect()
    final_plan = get_physical_plan(tfidf_df).split("== Initial Plan ==")[0]
    assert final_plan.count("md5(") == 1


def test_list_filter_is_pushed_down_to_scan(spark, small_dir):
    plots_df = preparation.read_plot_list(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        plots_df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(list_name,plot)" in plan
    assert "sent_at" not in plan


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.tokenize_plots, 0),
        (features.sample_view_rows, 0),
        (features.hashed_bags, 1),
        (features.legacy_bucket_counts, 1),
        (features.binary_targets, 1),
        (features.train_test_split, 1),
        (profiling.stage_counts, 1),
        (profiling.view_coverage, 1),
        (history.read_run_reports, 1),
        (history.error_oscillation, 2),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, small_dir, query, expected
):
    plan = get_physical_plan(query(spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapInArrow", plan)
