"""Tests that a model's bucket metadata is small and is collected to the driver only once."""

from unittest import mock

import pytest

from reeltag import RunOptions
from reeltag.operators import gradients
from reeltag.operators.svm import Trainer
from reeltag.plans.classify import build_vectors
from tests.helpers import create_catalogue, get_physical_plan

OPTIONS = RunOptions(views=["plot"], genres=["Drama", "War"], iterations=1)


@pytest.fixture(scope="module")
def catalogue(spark):
    # Synthetic data: few titles with a large vocabulary.
    plots = [
        (f"Film {n}", " ".join(f"w{n}x{k}" for k in range(4000))) for n in range(50)
    ]
    genres = [(f"Film {n}", OPTIONS.genres[n % 2]) for n in range(50)]
    return create_catalogue(spark, plot=plots, genres=genres)


@pytest.fixture(scope="module")
def fetch(catalogue):
    """Return the DataFrame the trainer collects to the driver and the model's bucket count."""
    vectors_df = build_vectors(catalogue, OPTIONS)
    df_class = type(vectors_df)
    with mock.patch.object(
        df_class, "toArrow", autospec=True, side_effect=df_class.toArrow
    ) as to_arrow_spy:
        with Trainer(vectors_df, OPTIONS) as trainer:
            to_arrow_spy.assert_called_once()
            return to_arrow_spy.call_args.args[0], len(
                trainer.untrained.models["plot"].buckets
            )


def test_training_collects_bounded_bytes_per_bucket(fetch):
    metadata_df, n_buckets = fetch
    assert metadata_df.toArrow().nbytes < 14 * n_buckets


def test_training_does_not_broadcast_the_document_frequencies(fetch):
    assert "BroadcastExchange" not in get_physical_plan(fetch[0])
