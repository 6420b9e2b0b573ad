"""Tests that models are trained, stored and applied without being collected to the driver."""

from dataclasses import replace

import numpy as np
import pytest

from reeltag import RunOptions
from reeltag.operators import gradients, models
from reeltag.operators.svm import Trainer, train
from reeltag.plans.classify import build_vectors
from reeltag.sources.tables import read_catalogue

OPTIONS = RunOptions(views=["plot"], iterations=3)


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    return build_vectors(read_catalogue(spark, odd_dir), OPTIONS)


@pytest.fixture(scope="module")
def bank(vectors):
    return train(vectors, OPTIONS)


def test_sharded_training_matches_single_task_weights_and_loss_curve(
    vectors, bank, monkeypatch
):
    def run_training():
        with Trainer(
            vectors, replace(OPTIONS, split_seed=5), watch_test_titles=True
        ) as trainer:
            refined_model = trainer.refine(bank, 3).models["plot"]
            return (
                trainer.titles["plot"].n_shards,
                refined_model.weights,
                trainer.loss_curve("plot", 2),
            )

    _, weights, curve = run_training()
    monkeypatch.setattr(gradients, "MIN_SHARD_ENTRIES", 1)
    monkeypatch.setattr(gradients, "MIN_ENTRIES_PER_ROW", 1)
    monkeypatch.setattr(gradients, "MIN_TASK_ENTRIES", 1)
    monkeypatch.setattr(gradients, "STEPS_PER_STORE", 2)
    n_shards, sharded_weights, sharded_curve = run_training()
    assert n_shards > 1
    np.testing.assert_array_equal(sharded_weights, weights)
    np.testing.assert_allclose(sharded_curve, curve, rtol=1e-12)


def test_releasing_model_bank_deletes_scratch_files(vectors):
    trained_bank = train(vectors, OPTIONS)
    (model_files,) = trained_bank.models["plot"].files
    assert model_files.folder.exists()
    trained_bank.release()
    assert not model_files.folder.exists()


@pytest.fixture
def no_fetching(monkeypatch):
    monkeypatch.setattr(gradients, "MAX_FETCH_BYTES", 0)
    monkeypatch.setattr(
        models.ViewModel, "weights", property(lambda _: pytest.fail("fetched"))
    )


def test_refine_does_not_collect_existing_weights(spark, vectors, bank, no_fetching):
    with Trainer(vectors, replace(OPTIONS, split_seed=5)) as trainer:
        refined_bank = trainer.refine(bank, 1)
    expected_buckets = np.union1d(
        bank.models["plot"].buckets, trainer.untrained.models["plot"].buckets
    )
    assert (
        sorted(row.bucket for row in refined_bank.to_frame(spark).collect())
        == expected_buckets.tolist()
    )
