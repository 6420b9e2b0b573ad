"""Exact corpus word counts and a unigram model with add-one (Laplace) smoothing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.llm.arrays import (
    lengths_to_offsets,
    get_list_offsets,
    pack_lists,
    sum_segments,
)
from reeltag.llm.batches import slice_batches
from reeltag.operators.joins import salted_join
from reeltag.sources.storage import materialize

# Limits on the most frequent words that are broadcast: maximum count and maximum length in bytes.
COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 64

# Word counts are pre-aggregated per slice of this size before the shuffle.
COUNT_BATCH_BYTES = 2**23

PARTIAL_SCORE_SCHEMA = (
    "n_words long, n_common_known long, common_sum double, rare_words array<binary>"
)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with per-text offsets."""

    values: pa.DictionaryArray
    bounds: np.ndarray


def split_words(texts: pa.BinaryArray) -> WordBatch:
    """Split texts into words on ASCII whitespace, lowercasing A-Z."""
    strings = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(strings))
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return WordBatch(
        words.filter(is_nonempty).dictionary_encode(),
        lengths_to_offsets(is_nonempty)[get_list_offsets(word_lists)],
    )


def lookup_common_indices(words: WordBatch, common_words: pa.Table) -> pa.Int32Array:
    """Return each distinct word's row index in ``common_words``, or null if it is absent."""
    # Arrow rehashes the second argument on every call, so pass the smaller side there.
    matches = (
        pc.index_in(common_words["word"], words.values.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    common_indices = np.full(len(words.values.dictionary), -1, np.int32)
    matched_rows = np.flatnonzero(matches >= 0)
    common_indices[matches[matched_rows]] = matched_rows
    return pa.array(common_indices, mask=common_indices < 0)


def score_common_words(
    words: WordBatch, common_indices: pa.Int32Array, common_words: pa.Table
) -> list:
    """Return the `PARTIAL_SCORE_SCHEMA` columns: common-word scores and the unscored rare words."""
    train_counts = (
        common_words["n_trained"].take(common_indices).fill_null(-1).to_numpy()
    )
    word_ids = words.values.indices.to_numpy().astype(np.intp)
    rare_positions = np.flatnonzero((train_counts < 0).take(word_ids))
    rare_words = words.values.take(rare_positions).dictionary_decode()
    return [
        np.diff(words.bounds),
        sum_segments((train_counts > 0).take(word_ids), words.bounds),
        sum_segments(
            np.log10(np.maximum(train_counts, 0) + 1).take(word_ids), words.bounds
        ),
        pack_lists(rare_words, np.searchsorted(rare_positions, words.bounds)),
    ]


class UnigramModel:
    """Unigram model with token probability ``(c + 1) / (N + V + 1)`` and an end token per text.

    ``c`` is the token's count, ``N`` the total token count and ``V`` the vocabulary size, excluding
    ``held_out`` rows. The vocabulary grows with the corpus, so it is kept as a DataFrame. The
    ``common`` words would be hot join keys, so they are scored map-side; only the rest are shuffled.
    """

    def __init__(self, df: DataFrame) -> None:
        """Count the words in a DataFrame with a binary ``text`` column and a ``held_out`` flag."""
        partial_counts = df.mapInArrow(
            _count_words, "word binary, n_seen long, n_trained long"
        )
        sums = [F.sum(column).alias(column) for column in ("n_seen", "n_trained")]
        self._counts = materialize(partial_counts.groupBy("word").agg(*sums))
        totals = self._counts.agg(
            F.sum("n_trained"),
            F.count_if(F.col("n_trained") > 0),
            F.sum(F.when(F.length("word") == 0, F.col("n_trained"))),
        )
        self.n_tokens, self.n_distinct, self._n_ends = (
            total or 0 for total in totals.first()
        )
        self.common = _select_common_words(
            self._counts.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
        )

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` per ``row_no``.

        ``partial_scores`` has ``row_no`` and the `PARTIAL_SCORE_SCHEMA` columns.
        """
        rare_words = partial_scores.select(
            "row_no", F.explode("rare_words").alias("word")
        )
        train_counts = self._counts.filter(F.col("n_trained") > 0).drop("n_seen")
        rare_scores = salted_join(rare_words, train_counts, ["word"], "row_no").select(
            "row_no",
            F.lit(0).alias("n_tokens"),
            F.lit(1).alias("n_known"),
            F.log10(F.col("n_trained") + 1).alias("base_score"),
        )
        n_tokens = F.col("n_words") + 1
        log_normalizer = n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
        common_scores = partial_scores.select(
            "row_no",
            n_tokens.alias("n_tokens"),
            (F.col("n_common_known") + min(self._n_ends, 1)).alias("n_known"),
            (F.col("common_sum") + math.log10(self._n_ends + 1) - log_normalizer).alias(
                "base_score"
            ),
        )
        sums = [F.sum(column).alias(column) for column in common_scores.columns[1:]]
        return common_scores.unionByName(rare_scores).groupBy("row_no").agg(*sums)


def _select_common_words(counts: DataFrame) -> DataFrame:
    """Select the words above the lowest frequency threshold that keeps at most `COMMON_WORDS`.

    There are far fewer distinct frequencies than words, so this avoids sorting the vocabulary.
    """
    histogram = counts.groupBy("n_seen").count().orderBy(F.desc("n_seen"))
    frequencies, n_words = map(
        np.asarray, histogram.limit(COMMON_WORDS + 1).toArrow().columns
    )
    threshold = frequencies[np.cumsum(n_words) > COMMON_WORDS].max(initial=0)
    return counts.filter(F.col("n_seen") > int(threshold)).drop("n_seen")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, using the empty string as the end token."""
    for batch in slice_batches(batches, "text", COUNT_BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        vocabulary = pa.concat_arrays([words.dictionary, pa.array([b""])])
        token_ids = np.append(
            words.indices.to_numpy(), np.full(len(batch), len(vocabulary) - 1)
        )
        train_token_ids = token_ids[
            np.append(np.repeat(is_train, np.diff(offsets)), is_train)
        ]
        counts = [
            np.bincount(ids, minlength=len(vocabulary))
            for ids in (token_ids, train_token_ids)
        ]
        yield pa.record_batch([vocabulary, *counts], ["word", "n_seen", "n_trained"])
