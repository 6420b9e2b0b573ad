"""Scoring documents with a causal self-attention model that is trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes
from reeltag.llm.attention import (
    SCORING_POSITIONS,
    Adagrad,
    ForwardPass,
    Weights,
    init_weights,
    iter_window_batches,
)
from reeltag.llm.batches import (
    map_column_in_arrow,
    compute_histogram,
    slice_batches,
    sum_over_partitions,
)
from reeltag.llm.byte_bpe import ByteBpe
from reeltag.llm.documents import unique_row_id, text_bytes, select_texts
from reeltag.llm.tree_softmax import build_huffman_tree
from reeltag.llm.unigrams import (
    PARTIAL_SCORE_SCHEMA,
    UnigramModel,
    WordBatch,
    lookup_common_indices,
    score_common_words,
    split_words,
)
from reeltag.sources.storage import materialize

# Bytes of text that are tokenized together, and of ids whose windows are shuffled together.
SLICE_BYTES = 2**22

# Added to every subword's count, so that unseen ones have a leaf and a probability too.
PSEUDO_COUNT = 0.01

# Weights are averaged as integers of this unit, so the order of the tasks does not matter.
WEIGHT_UNIT = 2**-32


@dataclass(frozen=True)
class AttentionSettings:
    """The size of the model and how it is trained.

    Attributes:
        width: Components of an embedding.
        context: Tokens in a window.
        overlap: Tokens that a scoring window shares with the one before, as context only.
        rounds: How often the tasks' models are averaged during the one pass over the corpus.
        task_tokens: About how many tokens a task learns from in a round.
        rate: The step size of the first round. It falls linearly over the rounds.
    """

    width: int = 16
    context: int = 16
    overlap: int = 4
    rounds: int = 4
    task_tokens: int = 2**22
    rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be smaller than the context")


def score_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    held_out: Column,
    settings: AttentionSettings = AttentionSettings(),
) -> DataFrame:
    """Train on every document for which ``held_out`` is false, and score all of them.

    A text is taken as its words, with A-Z lower-cased, and one end token. The result has
    ``doc_id``, ``held_out`` and:

    * ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, from a `UnigramModel`;
    * ``score``, the attention model's log10 probability of the words' subwords and the end;
    * ``n_subwords`` and ``perplexity``, which is per subword.

    A null or empty text is the end token alone. A very long text takes more windows, in batches of
    fixed size. A row for which ``held_out`` is null is held out. Repeated rows are each learnt from
    and get the same scores. Without training rows all subwords are equally likely. Other columns
    are ignored, and an empty table gives an empty result. The counts are exact; the trained
    weights depend on how the corpus is partitioned.
    """
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    rows = select_texts(marked, "doc_id", "held_out").withColumn("text", text_bytes())
    unigrams = UnigramModel(rows.drop("doc_id"))
    # Nearly every task meets the common words, so they are cut into subwords once for all.
    spelled = map_column_in_arrow(
        unigrams.common.withColumn("subwords", F.col("word")),
        "subwords",
        lambda words: [_encode_words(words, tokenizer)],
        "subwords binary",
    )
    common = docs.sparkSession.sparkContext.broadcast(
        spelled.toArrow().combine_chunks()
    )

    def tokenize(values: pa.BinaryArray) -> list:
        words = split_words(values)
        places = lookup_common_indices(words, common.value)
        known = common.value["subwords"].take(places).combine_chunks()
        subwords = _encode_texts(words, known, tokenizer)
        return [subwords, *score_common_words(words, places, common.value)]

    tokenized = map_column_in_arrow(
        rows, "text", tokenize, f"subwords binary, {PARTIAL_SCORE_SCHEMA}", SLICE_BYTES
    )
    stored = materialize(tokenized.select(unique_row_id(), "*"))
    model = train(stored.filter(~F.col("held_out")), tokenizer.size + 1, settings)
    scored = model.score(stored.select("row_no", "doc_id", "held_out", "subwords"))
    return scored.join(unigrams.complete(stored), "row_no").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        F.pow(F.lit(10), -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


@dataclass(frozen=True)
class AttentionModel:
    """Broadcast weights and output tree. Their size depends on the vocabulary and width alone."""

    weights: Broadcast
    paths: Broadcast
    n_ids: int
    settings: AttentionSettings

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with ``score`` and ``n_subwords`` in place of their packed ``subwords``."""
        return map_column_in_arrow(
            rows, "subwords", self._score, "score double, n_subwords long"
        )

    def _score(self, packed: pa.BinaryArray) -> list[np.ndarray]:
        ids, bounds = _unpack_ids(packed, self.n_ids)
        sums = np.zeros(len(packed))
        context = self.settings.context
        overlap = self.settings.overlap
        for batch in iter_window_batches(
            ids, bounds, context, overlap, batch_positions=SCORING_POSITIONS
        ):
            found = ForwardPass(self.weights.value, self.paths.value, batch)
            sums += np.bincount(batch.owners, found.log_probabilities, len(sums))
        return [sums / math.log(10), np.diff(bounds)]


def train(rows: DataFrame, n_ids: int, settings: AttentionSettings) -> AttentionModel:
    """Learn from every token of some rows of ``row_no`` and packed ``subwords``, once.

    The rows are divided among the rounds. In a round, each task goes on from the current weights
    with its own rows, and the results are averaged by the number of tokens behind each.
    """
    context = rows.sparkSession.sparkContext
    counts = compute_histogram(
        rows.select("subwords"),
        "subwords",
        lambda batch: _unpack_ids(batch[0], n_ids)[0],
        n_ids,
    )
    tree = build_huffman_tree(counts + PSEUDO_COUNT)
    paths = context.broadcast(tree.paths)
    weights = init_weights(tree, settings.width, settings.context, settings.seed)
    round_tokens = counts.sum() / settings.rounds
    n_tasks = math.ceil(round_tokens / settings.task_tokens)
    for number in range(settings.rounds if n_tasks else 0):
        model = AttentionModel(context.broadcast(weights), paths, n_ids, settings)
        share = rows.filter(F.col("row_no") % settings.rounds == number).select(
            "subwords"
        )
        rate = settings.rate * (1 - number / settings.rounds)
        flat = _flatten_weights(weights)
        learn = partial(_train_partition, model, rate, round_tokens)
        total = sum_over_partitions(share.coalesce(n_tasks), learn, len(flat) + 1)
        weights = _unflatten_weights(weights, flat + total[:-1] / max(total[-1], 1))
        model.weights.destroy()
    return AttentionModel(context.broadcast(weights), paths, n_ids, settings)


def _train_partition(
    model: AttentionModel,
    rate: float,
    round_tokens: float,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """A task's change to the weights and a final 1, both times its share of the round's tokens."""
    descent = Adagrad(model.weights.value, rate)
    n_tokens = 0
    random = np.random.default_rng(model.settings.seed)
    for rows in slice_batches(batches, "subwords", SLICE_BYTES):
        ids, bounds = _unpack_ids(rows["subwords"], model.n_ids)
        n_tokens += len(ids)
        for batch in iter_window_batches(
            ids, bounds, model.settings.context, 0, random
        ):
            descent.step(
                ForwardPass(descent.weights, model.paths.value, batch).gradients()
            )
    change = _flatten_weights(descent.weights) - _flatten_weights(model.weights.value)
    return np.rint(
        np.append(change, 1.0) * (n_tokens / round_tokens / WEIGHT_UNIT)
    ).astype(int)


def _encode_words(words: pa.BinaryArray, tokenizer: ByteBpe) -> pa.BinaryArray:
    """The packed ids of each word after a space."""
    spaced = pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
    pretokens = pa.DictionaryArray.from_arrays(
        np.arange(len(words), dtype=np.int32), spaced
    )
    ids, bounds = tokenizer.encode_pretokens(pretokens)
    return pack_bytes(ids.astype(np.min_scalar_type(tokenizer.size)), bounds)


def _encode_texts(
    words: WordBatch, known: pa.BinaryArray, tokenizer: ByteBpe
) -> pa.BinaryArray:
    """Each text's packed ids: those of its words, and then the end token.

    ``known`` has the result of `_spell` for each distinct word, or null where it is still needed.
    """
    missing = known.is_null()
    rest = _encode_words(words.values.dictionary.filter(missing), tokenizer)
    spelled = pc.replace_with_mask(known.cast(pa.binary()), missing, rest)
    ids, word_bounds = _unpack_ids(
        spelled.take(words.values.indices), tokenizer.size + 1
    )
    bounds = word_bounds[words.bounds]
    closed = np.insert(ids, bounds[1:], tokenizer.size)
    return pack_bytes(closed, bounds + np.arange(len(bounds)))


def _unpack_ids(packed: pa.BinaryArray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = unpack_bytes(packed)
    kind = np.min_scalar_type(n_ids - 1)
    return data.view(kind), bounds // kind.itemsize


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])


def _unflatten_weights(weights: Weights, flat: np.ndarray) -> Weights:
    pieces = np.split(
        flat, lengths_to_offsets([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: piece.reshape(values.shape).astype(values.dtype)
        for (name, values), piece in zip(weights.items(), pieces)
    }
