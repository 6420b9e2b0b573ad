import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltag.llm import quality, queries
from reeltag.llm.ngrams import hash_tokens, hash_token_ngrams
from reeltag.llm.quality import kth_largest, resample
from reeltag.llm.tables import read_good_documents, read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

HIGH_QUALITY_DOCS = [(n, generate_text(n, 200)) for n in range(60)]
# Synthetic text, deliberately corrupted for these tests.
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(n, 4000).upper().replace(" ", "!! ")) for n in range(5)
]
LOW_QUALITY_DOCS += [(105, "zz " * 3000)]


@settings(deadline=None)
@given(st.lists(st.text("ab É!?\n", max_size=12)))
def test_token_hashes_are_position_independent(texts):
    punctuation = re.escape(string.punctuation)
    tokens = [
        re.findall(f"[{punctuation}]+|[^{punctuation} \n]+", text) for text in texts
    ]
    hashes, offsets = hash_tokens(pa.array(["skipped", *texts], pa.binary())[1:])
    assert np.diff(offsets).tolist() == list(map(len, tokens))
    pairs = set(zip(sum(tokens, []), hashes))
    assert len(pairs) == len(set(hashes)) == len(dict(pairs))


def test_importance_weights_and_sample_match_brute_force(spark):
    rows = HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + [(200, "short one")]
    ngrams = {
        n: hash_token_ngrams(pa.array([text], pa.binary()), 14)[0] for n, text in rows
    }
    raw_counts = np.bincount(np.concatenate(list(ngrams.values())), minlength=2**14)
    target_counts = np.bincount(
        np.concatenate([ngrams[n] for n in range(20)]), minlength=2**14
    )
    raw_counts = raw_counts + 10 * raw_counts.sum() / target_counts.sum()
    target_counts = target_counts + 10
    log_ratios = np.log(target_counts / target_counts.sum()) - np.log(
        raw_counts / raw_counts.sum()
    )

    actual = resample(
        create_documents_df(spark, rows),
        create_documents_df(spark, HIGH_QUALITY_DOCS[:20]),
        size=25,
    ).collect()
    expected = {
        n: log_ratios[buckets].mean() * min(len(buckets), 256)
        for n, buckets in ngrams.items()
    }
    assert {row.doc_id: row.log_weight for row in actual} == pytest.approx(expected)
    ranked_rows = sorted(actual, key=lambda row: -row.gumbel_key)
    assert [row.kept for row in ranked_rows] == [True] * 25 + [False] * (len(rows) - 25)


def test_rejects_low_quality_and_keeps_edge_case_rows_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + make_edge_case_rows()
    )
    target_df = create_documents_df(spark, HIGH_QUALITY_DOCS + [(0, None)])
    result_df = resample(docs_df, target_df)
    assert collect_sorted(result_df.filter("NOT kept"), "doc_id") == [
        (n,) for n, _ in LOW_QUALITY_DOCS
    ]
    assert result_df.count() == docs_df.count()
    assert collect_sorted(
        resample(docs_df.repartition(3), target_df)
    ) == collect_sorted(result_df)


def test_keys_follow_standard_gumbel_distribution_when_target_is_empty(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    result_df = resample(docs_df, create_documents_df(spark, []))
    stats = result_df.agg(
        F.mean("gumbel_key"), F.variance("gumbel_key"), F.min("kept")
    ).first()
    assert tuple(stats[:2]) == pytest.approx((np.euler_gamma, math.pi**2 / 6), rel=0.05)
    assert stats[2]


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            create_documents_df(spark, []),
            create_documents_df(spark, HIGH_QUALITY_DOCS),
        ).collect()
        == []
    )


@pytest.mark.parametrize("k", [1, 333, 700, 1000])
def test_kth_largest_is_exact_with_ties_and_high_quantile_error(spark, monkeypatch, k):
    monkeypatch.setattr(quality, "QUANTILE_ERROR", 0.02)
    rng = random.Random(0)
    values = [rng.random() for _ in range(700)] + [0.3] * 300
    assert (
        kth_largest(create_df(spark, zip(values), "key double"), "key", k)
        == sorted(values)[-k]
    )


def test_predicts_held_out_labels(spark, medium_dir):
    is_train = F.col("doc_id") % 2 == 0
    target_df = read_good_documents(spark, medium_dir).filter(is_train)
    result_df = resample(read_table(spark, medium_dir, "documents"), target_df)
    held_out_df = result_df.join(
        read_table(spark, medium_dir, "labels").filter(~is_train), "doc_id"
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.mean(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_quality_sample_query_returns_one_row_per_document(spark, small_dir):
    ids = collect_sorted(read_table(spark, small_dir, "documents"), "doc_id")
    assert collect_sorted(queries.quality_sample(spark, small_dir), "doc_id") == ids
