import time
from collections import Counter

import pytest
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import Vectors

from reeltag import RunOptions
from reeltag.config import VIEWS
from reeltag.operators import examples, features
from reeltag.operators.examples import build_title_vectors
from reeltag.operators.features import Idf
from reeltag.sources.tables import read_catalogue
from tests.brute_force import bucket
from tests.helpers import create_catalogue, collect_sorted

PLOTS = [("one", "a b b"), ("two", "a c"), ("three", "a"), ("three", "b")]


@pytest.mark.parametrize("min_doc_freq", [1, 2])
def test_idf_matches_spark_ml(spark, min_doc_freq):
    documents = [
        (Vectors.dense(counts),) for counts in ([1, 2, 0], [1, 0, 1], [1, 1, 0])
    ]
    model = IDF(minDocFreq=min_doc_freq, inputCol="_1").fit(
        spark.createDataFrame(documents)
    )
    idf_df = Idf.fit(create_catalogue(spark, plot=PLOTS).rows("plot")).table(
        min_doc_freq
    )
    expected = dict(zip(map(bucket, "abc"), model.idf))
    assert dict(collect_sorted(idf_df, "bucket", "idf")) == pytest.approx(expected)


def test_idf_values_match_with_and_without_broadcast(spark, monkeypatch):
    plots_df = create_catalogue(spark, plot=PLOTS).rows("plot")
    broadcast_result = collect_sorted(Idf.fit(plots_df).transform(plots_df))
    monkeypatch.setattr(features, "MAX_BROADCAST_BUCKETS", 0)
    assert collect_sorted(Idf.fit(plots_df).transform(plots_df)) == broadcast_result


def test_higher_sampling_rate_returns_superset(spark, small_dir):
    catalogue = read_catalogue(spark, small_dir)
    small_sample, large_sample, all_rows = (
        Counter(collect_sorted(catalogue.sampled(rate, seed=5).stacked(VIEWS)))
        for rate in (0.2, 0.6, 1)
    )
    assert small_sample < large_sample < all_rows
    assert large_sample.total() / all_rows.total() == pytest.approx(0.6, abs=0.05)
    assert (
        catalogue.sampled(0.2, seed=5).rows("genres").count()
        == catalogue.rows("genres").count()
    )


@pytest.mark.parametrize(
    "options", [RunOptions(), RunOptions(["actors"], required_views=["plot"])]
)
def test_oversized_title_handling_produces_same_vectors(
    spark, odd_dir, monkeypatch, options
):
    catalogue = read_catalogue(spark, odd_dir)
    expected = collect_sorted(build_title_vectors(catalogue, options))
    monkeypatch.setattr(examples, "ORDINARY_TITLE_BYTES", 400)
    assert collect_sorted(build_title_vectors(catalogue, options)) == expected


def test_long_plot_term_counts_are_complete_and_fast_with_filter(spark):
    words = [f"w{i % 2500}" for i in range(40_000)]
    catalogue = create_catalogue(
        spark, plot=[("T", " ".join(words))], genres=[("T", "War")]
    )
    start_time = time.monotonic()
    vectors_df = build_title_vectors(catalogue, RunOptions(views=["plot"]))
    (row,) = vectors_df.filter("is_example AND size(plot) > 0").collect()
    assert time.monotonic() - start_time < 60
    assert row.plot == sorted(Counter(map(bucket, words)).items())


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [("both", [0, 1]), ("no cast", [1, 0])]),
        ({"required_views": ["actors"]}, [("both", [0, 1])]),
        (
            {"keep_other_genres": True},
            [("both", [0, 1]), ("no cast", [1, 0]), ("short", [0, 0])],
        ),
    ],
)
def test_example_selection_respects_run_options(spark, changes, expected):
    catalogue = create_catalogue(
        spark,
        keywords=[
            (title, "heist") for title in ("both", "no cast", "short", "no genre")
        ],
        actors=[("both", "Doe"), ("no keyword", "Doe")],
        genres=[
            *(("both", genre) for genre in ("Drama", "Drama", "Short")),
            *(("no cast", "Comedy"), ("short", "Short"), ("no keyword", "Drama")),
        ],
    )
    options = RunOptions(views=["keywords"], genres=["Comedy", "Drama"], **changes)
    examples_df = build_title_vectors(catalogue, options).filter("is_example")
    assert collect_sorted(examples_df, "title", "genre_flags") == expected
