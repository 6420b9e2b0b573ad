"""Select documents that resemble a target corpus using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models are fitted, one to the target corpus and one to the raw corpus. A document's
weight is the ratio of its probabilities under them. Adding Gumbel noise to the log weights and
taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.arrays import sum_segments
from reeltag.llm.batches import map_column_in_arrow, compute_histogram
from reeltag.llm.documents import text_bytes, text_hash, select_texts
from reeltag.llm.ngrams import hash_token_ngrams
from reeltag.sources.storage import materialize

# Relative error of the quantile sketch used to find the k-th key. Each iteration retains about
# 4 times this fraction of the rows.
QUANTILE_ERROR = 1e-3


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for computing document importance weights.

    Attributes:
        bucket_bits: Unigrams and bigrams are hashed to ``2**bucket_bits`` buckets.
        pseudo_count: Smoothing added to each bucket of the smaller corpus, scaled up for the other.
        passage_ngrams: Longer documents get the weight of their average passage of this length,
            so that length does not dominate content.
        tolerance: How far below zero a document's mean log ratio per n-gram can be while still
            counting towards the default sample size.
        seed: Seed for the Gumbel noise, which is hashed from the document so that it is
            deterministic across retries.
    """

    bucket_bits: int = 14
    pseudo_count: float = 10.0
    passage_ngrams: int = 256
    tolerance: float = 0.25
    seed: int = 0


def resample(
    docs: DataFrame,
    target: DataFrame,
    size: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Sample ``size`` documents so that the sample resembles the ``text`` column of ``target``.

    ``size`` defaults to the number of documents that the target model scores at least about as
    high as the raw model does, so a corpus with no low-quality documents is kept in full. Returns
    ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key``, ``kept`` and ``text_hash`` for every
    document. Both models are fitted on their full corpus, and no text is shuffled.

    Null and empty texts have log weight 0, as do all texts if the target is empty. Long texts are
    not truncated. Duplicate rows tie, and all rows tied with the last sampled row are kept. Null
    ids pass through, extra columns are ignored, and an empty input produces an empty result.
    """
    log_ratios = compute_log_ratios(
        *(_count_ngrams(df, settings) for df in (target, docs)), settings.pseudo_count
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batch(texts: pa.BinaryArray) -> list[np.ndarray]:
        buckets, offsets = hash_token_ngrams(texts, settings.bucket_bits)
        n_ngrams = np.diff(offsets)
        return [
            n_ngrams,
            sum_segments(broadcast_ratios.value.take(buckets), offsets)
            / np.maximum(n_ngrams, 1),
        ]

    texts_df = select_texts(docs, "doc_id").select("doc_id", text_hash(), text_bytes())
    capped_ngram_count = F.least("n_ngrams", F.lit(settings.passage_ngrams))
    weighted_df = materialize(
        map_column_in_arrow(texts_df, "text", score_batch, "n_ngrams long, mean double")
        .withColumn("log_weight", F.col("mean") * capped_ngram_count)
        .withColumn("gumbel_key", F.col("log_weight") + _gumbel_noise(settings.seed))
    )
    if size is None:
        size = weighted_df.filter(F.col("mean") >= -settings.tolerance).count()
    is_sampled = F.col("gumbel_key") >= kth_largest(weighted_df, "gumbel_key", size)
    columns = [
        "doc_id",
        "n_ngrams",
        "log_weight",
        "gumbel_key",
        is_sampled.alias("kept"),
        "text_hash",
    ]
    return weighted_df.select(*columns)


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Return the smoothed log ratio of target probability to raw probability for each bucket."""
    min_total = min(target_counts.sum(), raw_counts.sum())
    if not min_total:
        return np.zeros(len(raw_counts))
    scaled_target, scaled_raw = (
        counts * (min_total / counts.sum()) for counts in (target_counts, raw_counts)
    )
    return np.log((scaled_target + pseudo_count) / (scaled_raw + pseudo_count))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest of a column's values without sorting or collecting them.

    Values must be finite. Each iteration estimates two bounds with a quantile sketch, uses exact
    counts to find which of the resulting ranges contains the value, and narrows the search to that
    range. The result is infinite if ``k`` is out of range.
    """
    value, n_candidates = F.col(column), df.count()
    if not 0 < k <= n_candidates:
        return math.inf if k <= 0 else -math.inf
    while True:
        quantile = 1 - (k - 0.5) / n_candidates
        probabilities = [
            max(0.0, quantile - 2 * QUANTILE_ERROR),
            min(1.0, quantile + 2 * QUANTILE_ERROR),
        ]
        low, high = df.approxQuantile(column, probabilities, QUANTILE_ERROR)
        ranges = [
            (value > high, None),
            (value == high, high),
            ((value < high) & (value > low), None),
            ((value < high) & (value == low), low),
            (value < low, None),
        ]
        range_counts = df.agg(*(F.count_if(in_range) for in_range, _ in ranges)).first()
        for (in_range, exact_value), n_candidates in zip(ranges, range_counts):
            if k <= n_candidates:
                break
            k -= n_candidates
        if exact_value is not None:
            return exact_value
        df = df.filter(in_range)


def _count_ngrams(docs: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    def compute_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return hash_token_ngrams(batch["text"], settings.bucket_bits)[0]

    return compute_histogram(
        select_texts(docs).select(text_bytes()),
        "text",
        compute_buckets,
        2**settings.bucket_bits,
    )


def _gumbel_noise(seed: int) -> Column:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12
    )
    return -F.log(-F.log((random_bits + 0.5) / 2.0**52))
