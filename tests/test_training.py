from dataclasses import replace

import numpy as np
import pytest
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from reeltag import RunOptions
from reeltag.operators import gradients, svm
from reeltag.operators.convergence import converge
from reeltag.operators.scoring import score, explode_view_votes
from reeltag.operators.svm import Trainer, train
from reeltag.plans.classify import build_vectors
from reeltag.sources.tables import read_catalogue
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.helpers import create_catalogue

WAR_KEYWORD_OPTIONS = RunOptions(
    views=["keywords"], genres=["War"], keep_other_genres=True
)
SHORT_RUN_OPTIONS = RunOptions(iterations=4)


def make_keyword_vectors(spark, counts, is_war):
    """Build stored training vectors where title ``i`` has keyword ``j`` ``counts[i][j]`` times."""
    titles = brute_force.generate_split_titles(len(counts), training=True)
    keywords = [
        (title, str(term))
        for title, row in zip(titles, counts)
        for term, count in enumerate(row)
        for _ in range(count)
    ]
    genres = [
        (title, "War" if label else "Other") for title, label in zip(titles, is_war)
    ]
    return build_vectors(
        create_catalogue(spark, keywords=keywords, genres=genres), WAR_KEYWORD_OPTIONS
    )


def get_keyword_weights(bank, n_terms):
    model = bank.models["keywords"]
    weight_by_bucket = dict(zip(model.buckets, model.weights[:, 0]))
    return [weight_by_bucket[brute_force.bucket(str(term))] for term in range(n_terms)]


def assert_models_equal(actual, expected):
    for view, model in actual.models.items():
        np.testing.assert_array_equal(model.buckets, expected.models[view].buckets)
        np.testing.assert_array_equal(model.weights, expected.models[view].weights)


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    return build_vectors(read_catalogue(spark, odd_dir), SHORT_RUN_OPTIONS)


@pytest.fixture(scope="module")
def bank(vectors):
    return train(vectors, SHORT_RUN_OPTIONS)


def test_weights_match_reference_values(spark):
    """In step 2 the third title has a margin of exactly 1 and must not affect the gradient."""
    expected = {
        0: [0, 0, 0],
        1: [0.75, -1, 0],
        2: [0.921473394, -0.992928932, 0],
        3: [1.060490833, -1.131533822, -0.144337567],
        10: [1.031806872, -1.100928303, -0.140433551],
    }
    train_vectors = make_keyword_vectors(
        spark, [[2, 0, 1], [1, 0, 0], [0, 1, 1], [0, 3, 0]], [1, 1, 0, 0]
    )
    with Trainer(train_vectors, WAR_KEYWORD_OPTIONS) as trainer:
        trained_bank = trainer.untrained
        for iterations, weights in expected.items():
            trained_bank = trainer.advance(trained_bank, iterations)
            assert get_keyword_weights(trained_bank, 3) == pytest.approx(
                weights, abs=1e-9
            )


def test_weights_match_mllib(spark):
    rng = np.random.default_rng(1)
    counts = rng.poisson(3, (61, 6))
    is_war = rng.random(61) < 0.4
    points = spark.sparkContext.parallelize(
        map(LabeledPoint, is_war, counts.astype(float)), 2
    )
    expected = SVMWithSGD.train(points, iterations=12, convergenceTol=0.0).weights
    trained_bank = train(
        make_keyword_vectors(spark, counts, is_war),
        replace(WAR_KEYWORD_OPTIONS, iterations=12),
    )
    assert get_keyword_weights(trained_bank, 6) == pytest.approx(
        list(expected), abs=1e-12
    )


def test_duplicate_features_share_a_weight_row_and_match_mllib(spark):
    rng = np.random.default_rng(3)
    counts = (rng.poisson(1, (40, 4)) + [1, 0, 0, 0])[:, [0, 1, 1, 1, 2, 3, 3]]
    is_war = rng.random(40) < 0.5
    points = spark.sparkContext.parallelize(
        map(LabeledPoint, is_war, counts.astype(float)), 2
    )
    expected = SVMWithSGD.train(points, iterations=9, convergenceTol=0.0).weights
    with Trainer(
        make_keyword_vectors(spark, counts, is_war), WAR_KEYWORD_OPTIONS
    ) as trainer:
        assert sorted(trainer.twins["keywords"].sizes) == [1, 1, 2, 3]
        trained_bank = trainer.advance(trainer.untrained, 9)
    assert get_keyword_weights(trained_bank, 7) == pytest.approx(
        list(expected), abs=1e-12
    )


def test_refine_updates_pretrained_weights_with_new_titles(spark):
    rng = np.random.default_rng(4)
    old_counts = rng.poisson(1, (30, 5)) + 1
    new_counts = (rng.poisson(1, (9, 3)) + 1)[:, [0, 0, 1, 2, 2]]
    labels = rng.choice([-1, 1], 9)
    pretrained_bank = train(
        make_keyword_vectors(spark, old_counts, rng.random(30) < 0.5),
        replace(WAR_KEYWORD_OPTIONS, iterations=3),
    )
    initial_weights = weights = np.array(get_keyword_weights(pretrained_bank, 5))
    for step in (4, 5, 6, 7):
        neg_gradient = (labels * (labels * (new_counts @ weights) < 1)) @ new_counts
        weights = weights + (
            neg_gradient / 39 - 0.01 * (weights - initial_weights)
        ) / np.sqrt(step)
    with Trainer(
        make_keyword_vectors(spark, new_counts, labels > 0), WAR_KEYWORD_OPTIONS
    ) as trainer:
        refined_bank = trainer.refine(pretrained_bank, 4)
    assert refined_bank.n_train == 39
    assert get_keyword_weights(refined_bank, 5) == pytest.approx(
        list(weights), abs=1e-12
    )


def test_large_cluster_partitioning_gives_identical_weights(vectors, bank, monkeypatch):
    """Force many tasks and blocks, genres processed in batches, and executor-side aggregation."""
    monkeypatch.setattr(gradients, "MAX_TASK_ENTRIES", 700)
    monkeypatch.setattr(gradients, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(gradients, "MAX_WEIGHT_BYTES", 150_000)
    monkeypatch.setattr(gradients, "MAX_FETCH_BYTES", 0)
    monkeypatch.setattr(svm, "UPDATE_ROWS", 100)
    assert_models_equal(train(vectors, SHORT_RUN_OPTIONS), bank)


def test_training_recovers_from_cache_loss(vectors, bank):
    with Trainer(vectors, SHORT_RUN_OPTIONS) as trainer:
        intermediate_bank = trainer.advance(trainer.untrained, 2)
        for cached_blocks in trainer.titles.values():
            cached_blocks.release()
        assert_models_equal(trainer.advance(intermediate_bank, 4), bank)


def test_training_unpersists_cached_rdds(spark, vectors):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    train(vectors, replace(SHORT_RUN_OPTIONS, iterations=1))
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_multi_pass_scoring_matches_single_pass(vectors, bank, monkeypatch):
    expected = explode_view_votes(score(vectors, bank), SHORT_RUN_OPTIONS).toArrow()
    monkeypatch.setattr(gradients, "MAX_WEIGHT_BYTES", 60_000)
    assert_same_rows(
        explode_view_votes(score(vectors, bank), SHORT_RUN_OPTIONS), expected
    )


def test_outlier_title_does_not_stall_convergence(spark):
    rng = np.random.default_rng(2)
    counts = rng.poisson(0.3, (80, 12)) + np.eye(80, 12, dtype=int)[np.arange(80) % 12]
    is_war = counts[:, 0] > counts[:, 1]
    counts[0], is_war[0] = rng.integers(500, 4000, 12), True
    with Trainer(
        make_keyword_vectors(spark, counts, is_war), WAR_KEYWORD_OPTIONS
    ) as trainer:
        weights = np.array(get_keyword_weights(converge(trainer), 12))[:, None]
    features = counts.astype(float)
    labels = 2.0 * is_war[:, None] - 1
    lower_bound = brute_force.objective_lower_bound(features, labels)
    assert (
        brute_force.objective(features, labels, weights) <= 1.02 * lower_bound + 0.002
    )
