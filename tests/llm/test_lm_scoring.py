import math
import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltag.llm import queries, tree_softmax, unigrams
from reeltag.llm.attention import (
    ForwardPass,
    WindowBatch,
    init_weights,
    iter_window_batches,
)
from reeltag.llm.lm_scoring import AttentionSettings, score_documents
from reeltag.llm.tables import read_table
from reeltag.llm.tree_softmax import BRANCHING_FACTOR, build_huffman_tree, exponentiate
from tests.helpers import collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows

N_IDS, WIDTH, CONTEXT = 300, 6, 5
COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def model():
    """Return random float64 weights and the paths of an unbalanced Huffman tree."""
    rng = np.random.default_rng(0)
    tree = build_huffman_tree(1 / np.arange(1, N_IDS + 1) ** 2)
    initial_weights = init_weights(tree, WIDTH, CONTEXT, 0)
    return {
        name: w + rng.normal(0, 0.4, w.shape) for name, w in initial_weights.items()
    }, tree.paths


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_log_probability(weights, paths, context, target):
    embeddings = weights["embedding"][context]
    logits = (embeddings @ weights["key"]) @ (embeddings[-1] @ weights["query"])
    attention = softmax(logits + weights["distance"][: len(context), 0][::-1])
    state = np.append(
        (embeddings[-1] + attention @ embeddings @ weights["value"]).clip(-1, 1)[:-1], 1
    )
    path = [divmod(edge, BRANCHING_FACTOR) for edge in paths[:, target] if edge >= 0]
    return sum(
        np.log(softmax(state @ weights["output"][node])[branch])
        for node, branch in path
    )


def test_batched_scores_match_per_token_reference(model):
    ids = np.random.default_rng(1).integers(N_IDS, size=40)
    (batch,) = iter_window_batches(ids, np.array([0, 40]), CONTEXT, 2)
    inputs = np.roll(ids, 1)
    starts = [max(0, (position - 2) // 3 * 3) for position in range(40)]
    expected = [
        reference_log_probability(*model, inputs[starts[n] : n + 1], ids[n])
        for n in range(40)
    ]
    assert ForwardPass(*model, batch).log_probabilities == pytest.approx(expected)


def test_float32_exp_is_within_tolerance_and_strictly_increasing():
    logits = np.linspace(-40, 40, 10_001, dtype=np.float32)
    actual = exponentiate(logits.copy())
    assert (
        np.abs(actual / np.exp(logits) - 1).max() < 0.03 and (np.diff(actual) > 0).all()
    )


def test_clips_extreme_logits_regardless_of_position():
    logits = np.zeros(200_000, np.float32)
    logits[[0, -1]] = -1e9, 1e9
    np.testing.assert_array_equal(
        exponentiate(logits.copy()), exponentiate(logits.clip(-40, 40))
    )


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_probabilities_sum_to_one(model, precision):
    model = {
        name: values.astype(precision) for name, values in model[0].items()
    }, model[1]
    inputs = np.tile([3, 1, 4, 1, 5], (N_IDS, 1))
    batch = WindowBatch(
        inputs, np.arange(N_IDS) * CONTEXT + 3, np.arange(N_IDS), np.zeros(N_IDS, int)
    )
    assert np.exp(ForwardPass(*model, batch).log_probabilities).sum() == pytest.approx(
        1
    )


def test_gradients_match_finite_differences(model):
    (weights, paths), rng = model, np.random.default_rng(2)
    (batch,) = iter_window_batches(
        rng.zipf(1.3, 200) % N_IDS, np.array([0, 3, 200]), CONTEXT, 1
    )
    for name, (rows, gradient) in (
        ForwardPass(weights, paths, batch).gradients().items()
    ):
        perturbation = rng.normal(0, 1e-7, weights[name].shape)
        lower, upper = (
            ForwardPass(
                weights | {name: weights[name] + sign * perturbation}, paths, batch
            ).log_probabilities
            for sign in (-1, 1)
        )
        assert (gradient * perturbation[rows]).sum() == pytest.approx(
            (lower - upper).sum() / 2, rel=1e-4
        )


def test_rarely_visited_nodes_have_bounded_logit_overhead():
    frequencies = 1 / np.arange(1, 50_001)
    tree = build_huffman_tree(frequencies)
    ids = np.random.default_rng(3).choice(
        50_000, 4096, p=frequencies / sum(frequencies)
    )
    (batch,) = iter_window_batches(ids, np.array([0, 4096]), 16, 0)
    with mock.patch.object(tree_softmax, "exponentiate", wraps=exponentiate) as spy:
        ForwardPass(init_weights(tree, 16, 16, 0), tree.paths, batch)
    min_logit_count = BRANCHING_FACTOR * (tree.paths[:, ids] >= 0).sum()
    assert min_logit_count <= spy.call_args.args[0].size < 1.7 * min_logit_count


@settings(deadline=None)
@given(st.lists(st.integers(1, 2000), min_size=1), st.integers(0, 7), st.booleans())
def test_each_token_is_predicted_exactly_once(lengths, overlap, shuffled):
    ids = np.arange(sum(lengths))
    offsets = np.cumsum([0, *lengths])
    batches = iter_window_batches(
        ids, offsets, 8, overlap, np.random.default_rng(0) if shuffled else None
    )
    actual = sorted(
        pair for batch in batches for pair in zip(batch.targets, batch.owners)
    )
    assert actual == list(zip(ids, np.repeat(np.arange(len(lengths)), lengths)))


def assert_counts(scores_df, rows, is_held_out):
    tokenized_docs = [
        (doc_id, (text or "").encode().lower().split() + [None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            n_train_tokens,
            base_score,
        )

    expected = sorted((build_expected_row(*doc) for doc in tokenized_docs), key=repr)
    assert collect_sorted(scores_df, *COUNT_COLUMNS) == [
        (*row[:-1], pytest.approx(row[-1])) for row in expected
    ]


@pytest.mark.parametrize("common_words", [5, 1000])
def test_scores_edge_case_rows_with_partial_or_full_vocab_broadcast(
    spark, tokenizer, monkeypatch, common_words
):
    monkeypatch.setattr(unigrams, "COMMON_WORDS", common_words)
    rows = make_edge_case_rows() + [
        (2, "X" * 100 + " Éa\x1cb\x85c"),
        (3, "x" * 100 + " éa unseen"),
    ]
    scores_df = score_documents(
        create_documents_df(spark, rows), tokenizer, F.col("doc_id") == 3
    )
    assert_counts(scores_df, rows, lambda doc_id: doc_id in (3, None))
    assert all(-math.inf < score < 0 for (score,) in collect_sorted(scores_df, "score"))


def test_common_word_is_tokenized_once_across_tasks(spark, tokenizer):
    encode_count = spark.sparkContext.accumulator(0)

    def encode_pretokens(pretokens):
        encode_count.add(pretokens.dictionary.to_pylist().count(b" everywhere"))
        return tokenizer.encode_pretokens(pretokens)

    spy_tokenizer = SimpleNamespace(
        size=tokenizer.size, encode_pretokens=encode_pretokens
    )
    docs_df = create_documents_df(
        spark, [(n, f"everywhere {n}") for n in range(40)]
    ).repartition(4)
    assert len(score_documents(docs_df, spy_tokenizer, F.lit(False)).collect()) == 40
    assert encode_count.value == 1


def test_handles_empty_input_and_empty_training_set(spark, tokenizer):
    assert (
        score_documents(
            create_documents_df(spark, []), tokenizer, F.lit(False)
        ).collect()
        == []
    )
    row = score_documents(
        create_documents_df(spark, [(1, "the end")]), tokenizer, F.lit(True)
    ).first()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0)
    assert row.perplexity == pytest.approx(tokenizer.size + 1, rel=1e-3)


def test_averaged_models_learn_non_adjacent_dependencies(spark, tokenizer):
    """The word after "is" repeats the word two positions back, so predicting it requires attention."""
    rng = random.Random(0)
    nouns = "cat dog sun sea car box map key".split()

    def generate_document(consistent):
        first_nouns = rng.choices(nouns, k=300)
        second_nouns = first_nouns if consistent else rng.sample(first_nouns, 300)
        return " ".join(
            f"the {first} is {second}"
            for first, second in zip(first_nouns, second_nouns)
        )

    docs_df = create_documents_df(
        spark, [(n, generate_document(consistent=n >= 5)) for n in range(600)]
    )
    small_task_settings = AttentionSettings(task_tokens=100_000)
    scores_df = score_documents(
        docs_df, tokenizer, F.col("doc_id") < 10, small_task_settings
    )
    held_out = sorted(scores_df.filter("held_out").collect())
    assert (
        min(row.score for row in held_out[5:])
        > max(row.score for row in held_out[:5]) + 200
    )
    assert all(row.score > row.base_score / 2 for row in held_out[5:])


def test_lm_scores_query_has_exact_counts_and_is_competitive_with_unigram_baseline(
    spark, medium_dir
):
    rows = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    scores_df = queries.lm_scores(spark, medium_dir)
    assert_counts(
        scores_df, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 1.1 * base_score


def test_outperforms_unigram_baseline_on_held_out_text_with_10k_documents(spark):
    scores_df = queries.lm_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
