"""Model scoring: margins, per-view votes and ensemble predictions."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reeltag.config import EPSILON, MAJORITY, RunOptions
from reeltag.functions.genres import index_to_genre, decode_genre_mask
from reeltag.operators.examples import encoded_vector, in_train_split
from reeltag.operators.gradients import Batches, fits_broadcast, split_genre_batches
from reeltag.operators.kernels import (
    select_known_entries,
    compute_margins,
    sparse_matmul_rows,
    to_slabs,
)
from reeltag.operators.models import ModelBank, arrow_batches_to_df
from reeltag.operators.tiles import Tile, add_tile, shuffle_to_partitions
from reeltag.runtime import map_concurrently
from reeltag.sources.storage import MaterializedRDD

# Genre batches whose weights a task holds in memory at once; enough for three views by default.
CHUNKS_PER_PASS = 3

# Size bounds for a shard of packed titles. Each shard gets its own copy of the weights, so it should
# be large enough to amortize the copy and small enough to recompute after a failure.
MIN_SHARD_BYTES = 48 * 2**20
MAX_SHARD_BYTES = 1024 * 2**20


class PackedVectors:
    """Title vectors packed once for scoring with multiple banks from the same training run.

    Those banks have the same buckets and scales, which are broadcast once as ``layouts``.
    """

    def __init__(self, vectors: DataFrame, bank: ModelBank) -> None:
        self.vectors = vectors
        spark = vectors.sparkSession
        view_layouts = {
            view: (model.buckets, model.scale) for view, model in bank.models.items()
        }
        self.layouts = layouts_bc = spark.sparkContext.broadcast(view_layouts)

        def pack_batches(batches: Batches) -> Batches:
            buckets = {
                view: model_buckets
                for view, (model_buckets, _) in layouts_bc.value.items()
            }
            for batch in batches:
                slabs = {
                    v: to_slabs(*select_known_entries(batch[v], buckets[v]))
                    for v in buckets
                }
                block = batch.drop_columns(list(buckets)), slabs
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        encoded = vectors.withColumns(
            {view: encoded_vector(view, bank.options) for view in view_layouts}
        )
        packed = encoded.hint("rebalance").mapInArrow(pack_batches, "block binary").rdd
        materialized = MaterializedRDD(
            spark, packed.map(lambda row: row.block), scoped=True
        )
        self.blocks = materialized.records
        n_bytes = materialized.folder.size()
        target_shards = min(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MIN_SHARD_BYTES)
        )
        self.n_shards = max(1, target_shards, math.ceil(n_bytes / MAX_SHARD_BYTES))


class Scorer:
    """A reusable scorer that applies a model bank to DataFrames.

    A small bank is broadcast once, so scoring needs no shuffle. A larger bank is never collected to
    the driver: the titles are partitioned into shards and the weights are shuffled to each shard.
    Scoring takes several passes if the weights exceed the per-task limit.
    """

    def __init__(self, spark: SparkSession, bank: ModelBank) -> None:
        self.options = bank.options
        self._spark = spark
        self._bank = bank
        # Maps each intermediate margin column to its view and genre batch.
        self._pieces = {
            f"{view}_from_{genres[0]}": (view, genres)
            for view, model in bank.models.items()
            for genres in split_genre_batches(len(model.buckets), model.n_genres)
        }
        self._shuffled: list[RDD] = []
        self._shared: dict[str, Broadcast] = {}
        if fits_broadcast(bank.n_bytes):
            self._shared = map_concurrently(spark, self._broadcast, bank.models)

    def margins(self, vectors: DataFrame) -> DataFrame:
        """Replace each view's vector with an array of ``w . x`` per genre (0 for empty vectors)."""
        if not self._shared:
            return self.packed_margins(PackedVectors(vectors, self._bank))
        views = list(self.options.views)
        chunks = self._pieces
        broadcasts = self._shared

        def add_margins(batches: Batches) -> Batches:
            for batch in batches:
                for column, (view, _) in chunks.items():
                    batch = batch.append_column(
                        column, compute_margins(batch[view], *broadcasts[view].value)
                    )
                yield batch.drop_columns(views)

        encoded = vectors.withColumns(
            {view: encoded_vector(view, self.options) for view in views}
        )
        return self._joined(
            encoded.mapInArrow(add_margins, self._schema(vectors)), vectors
        )

    def packed_margins(self, packed: PackedVectors) -> DataFrame:
        """Compute `margins` for vectors that are already packed."""
        schema = self._schema(packed.vectors)
        chunks = self._pieces
        broadcasts = self._shared
        blocks = packed.blocks

        def to_scored_batch(block: bytes) -> pa.RecordBatch:
            batch, slabs = pickle.loads(block)
            for column, (view, _) in chunks.items() if broadcasts else ():
                margins = sparse_matmul_rows(
                    slabs[view], len(batch), broadcasts[view].value[1]
                )
                batch = batch.append_column(column, margins)
            return batch

        if not broadcasts:
            for start in range(0, len(chunks), CHUNKS_PER_PASS):
                columns = list(chunks)[start : start + CHUNKS_PER_PASS]
                blocks = self._shuffled_pass(blocks, packed, columns)
            self._shuffled = [blocks]
        scored = arrow_batches_to_df(self._spark, blocks.map(to_scored_batch), schema)
        return self._joined(scored, packed.vectors)

    def release(self) -> None:
        """Free the broadcasts or the latest shuffle files. Do not evaluate results afterwards."""
        for broadcast in self._shared.values():
            broadcast.destroy()
        for blocks in self._shuffled:
            blocks.cleanShuffleDependencies()

    def _broadcast(self, view: str) -> Broadcast:
        model = self._bank.models[view]
        scaled_weights = model.weights * model.scale[:, None]
        return self._spark.sparkContext.broadcast((model.buckets, scaled_weights))

    def _shuffled_pass(
        self, blocks: RDD, packed: PackedVectors, columns: Sequence[str]
    ) -> RDD:
        """Shuffle the weights to each shard and append the given margin columns to its blocks."""
        chunks = {column: self._pieces[column] for column in columns}
        models = self._bank.models
        n_shards = packed.n_shards
        layouts_bc = packed.layouts

        def replicate_tile(column: str, tile: Tile) -> list[tuple]:
            is_needed = np.isin(tile[1], chunks[column][1]).any()
            return [(shard, (column, tile)) for shard in range(n_shards) if is_needed]

        def assign_round_robin(
            partition_id: int, partition: Iterable[bytes]
        ) -> Iterator[tuple]:
            return (
                (idx % n_shards, (None, block))
                for idx, block in enumerate(partition, partition_id)
            )

        def add_margins(records: Iterable[tuple]) -> Iterator[bytes]:
            layouts = layouts_bc.value
            weights = {
                c: np.zeros((len(layouts[v][0]), len(g)))
                for c, (v, g) in chunks.items()
            }
            is_scaled = False
            for target_col, payload in records:
                if target_col is not None:
                    view, genres = chunks[target_col]
                    add_tile(weights[target_col], layouts[view][0], genres, payload)
                    continue
                batch, slabs = pickle.loads(payload)
                for column, (view, _) in chunks.items():
                    if not is_scaled:
                        weights[column] *= layouts[view][1][:, None]
                    margins = sparse_matmul_rows(
                        slabs[view], len(batch), weights[column]
                    )
                    batch = batch.append_column(column, margins)
                is_scaled = True
                yield pickle.dumps((batch, slabs))

        tile_rdds = (
            models[view].tiles.flatMap(partial(replicate_tile, c))
            for c, (view, _) in chunks.items()
        )
        title_blocks = shuffle_to_partitions(
            blocks.mapPartitionsWithIndex(assign_round_robin), n_shards
        )
        combined = shuffle_to_partitions(reduce(RDD.union, tile_rdds), n_shards).union(
            title_blocks
        )
        return combined.values().mapPartitions(add_margins)

    def _schema(self, vectors: DataFrame) -> StructType:
        margin_fields = [
            StructField(column, ArrayType(DoubleType())) for column in self._pieces
        ]
        return StructType(
            vectors.drop(*self.options.views).schema.fields + margin_fields
        )

    def _joined(self, scored: DataFrame, vectors: DataFrame) -> DataFrame:
        margins = {
            view: F.concat(
                *(
                    column
                    for column, (chunk_view, _) in self._pieces.items()
                    if chunk_view == view
                )
            )
            for view in self.options.views
        }
        return scored.withColumns(margins).select(*vectors.columns)


def score(vectors: DataFrame, bank: ModelBank) -> DataFrame:
    """Score title vectors with a model bank; see `Scorer.margins`."""
    return Scorer(vectors.sparkSession, bank).margins(vectors)


def _vote_count_sql(views: Sequence[str]) -> str:
    return " + ".join(f"int({view}[slot] > {EPSILON}D)" for view in views)


def vote_counts(views: Sequence[str]) -> Column:
    """Count the views that vote for each genre, that is, have a positive margin."""
    return F.expr(f"transform({views[0]}, (margin, slot) -> {_vote_count_sql(views)})")


def predictions(views: Sequence[str], voting_rule: str) -> Column:
    """Combine the views' votes into a 0/1 prediction per genre.

    Under ``unanimous``, a split vote falls back to the true label in ``genre_flags``. That rule is
    therefore only valid for evaluating models, not for labeling new titles.
    """
    votes_sql = _vote_count_sql(views)
    if voting_rule == MAJORITY:
        prediction_sql = f"int(2 * ({votes_sql}) > {len(views)})"
    else:
        prediction_sql = (
            f"CASE {votes_sql} WHEN {len(views)} THEN 1 WHEN 0 THEN 0 ELSE truth END"
        )
    return F.expr(f"transform(genre_flags, (truth, slot) -> {prediction_sql})")


def explode_view_votes(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return one ``margin`` and ``vote`` per ``title``, ``genre`` and ``view_name``."""
    unpivoted = scored.unpivot("title", list(options.views), "view_name", "margins")
    exploded = unpivoted.select(
        "title", "view_name", F.posexplode("margins").alias("genre_pos", "m")
    )
    margin = F.col("m")
    return exploded.select(
        "title",
        index_to_genre(F.col("genre_pos"), options.genres).alias("genre"),
        "view_name",
        F.when(F.abs(margin) > EPSILON, margin).otherwise(0.0).alias("margin"),
        (margin > EPSILON).cast("int").alias("vote"),
    )


def compute_mean_votes(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return label ``y``, ``votes``, mean vote ``score`` and ``outcome`` per title and genre."""
    zipped = F.arrays_zip(
        F.col("genre_flags").alias("y"), vote_counts(options.views).alias("votes")
    )
    exploded = scored.select("title", F.posexplode(zipped).alias("genre_pos", "cell"))
    label = F.col("cell.y")
    mean_vote = F.col("cell.votes") / len(options.views)
    outcome = (
        F.when(label > mean_vote, "missed")
        .when(label < mean_vote, "extra")
        .when(label == 1, "correct")
        .otherwise("absent")
    )
    genre = index_to_genre(F.col("genre_pos"), options.genres).alias("genre")
    return exploded.select(
        "title", genre, "cell.*", mean_vote.alias("score"), outcome.alias("outcome")
    )


def compute_genre_differences(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return ``correct_genres``, ``missed_genres`` and ``extra_genres`` for each ``title``.

    Under ``unanimous``, these lists are stricter than the error counts: a single incorrect view
    marks a genre as missed or extra. Under ``majority``, they follow the prediction.
    """
    if options.voting_rule == MAJORITY:
        scores = predictions(options.views, MAJORITY)
    else:
        scores = F.transform(
            vote_counts(options.views), lambda votes: votes / len(options.views)
        )

    def filter_genres(predicate: Callable[[Column, Column], Column]) -> Column:
        return decode_genre_mask(
            F.zip_with("genre_flags", "scores", predicate), options.genres
        )

    return scored.withColumn("scores", scores).select(
        "title",
        filter_genres(lambda y, y_score: (y == 1) & (y_score == 1)).alias(
            "correct_genres"
        ),
        filter_genres(lambda y, y_score: y > y_score).alias("missed_genres"),
        filter_genres(lambda y, y_score: y < y_score).alias("extra_genres"),
    )


def predict_genres(vectors: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict genres from each title's available views; missing views do not vote.

    Adds ``n_views``, ``predicted_genres`` (voted for by more than half of the available views) and
    ``possible_genres`` (voted for by at least one).
    """
    views = scorer.options.views
    genres = scorer.options.genres
    n_views = reduce(add, ((F.size(view) > 0).cast("int") for view in views))
    scored = scorer.margins(vectors.withColumn("n_views", n_views))
    majority_mask = F.transform("votes", lambda votes: 2 * votes > F.col("n_views"))
    any_vote_mask = F.transform("votes", lambda votes: votes > 0)
    prediction_cols = {
        "predicted_genres": decode_genre_mask(majority_mask, genres),
        "possible_genres": decode_genre_mask(any_vote_mask, genres),
    }
    with_votes = scored.withColumn("votes", vote_counts(views))
    return with_votes.withColumns(prediction_cols).drop("votes", *views)


def find_missing_genres(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return majority-voted genres missing from a title's labels, with the supporting views."""
    explode_expr = F.posexplode(F.arrays_zip("genre_flags", *options.views)).alias(
        "genre_pos", "cell"
    )
    view_votes = {view: F.col("cell")[view] > EPSILON for view in options.views}
    votes = reduce(
        add, (is_positive.cast("int") for is_positive in view_votes.values())
    )
    yes_views = F.concat_ws(
        "+", *(F.when(is_positive, view) for view, is_positive in view_votes.items())
    )
    return (
        scored.select("title", explode_expr)
        .filter((F.col("cell.genre_flags") == 0) & (2 * votes > len(options.views)))
        .select(
            "title",
            index_to_genre(F.col("genre_pos"), options.genres).alias("genre"),
            votes.alias("votes"),
            yes_views.alias("yes_views"),
            in_train_split(options).alias("is_train"),
        )
    )
