"""Trained linear models. Weights are kept on shared storage and processed on executors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltag.config import EPSILON, RunOptions
from reeltag.functions.genres import index_to_genre
from reeltag.operators.kernels import inflate
from reeltag.operators.tiles import (
    Tile,
    assemble_tiles,
    split_into_tiles,
    shuffle_to_partitions,
)
from reeltag.runtime import map_concurrently, union_all
from reeltag.sources.storage import MaterializedRDD

MODEL_SCHEMA = "view_name string, bucket int, scale double, weights array<double>"

# Target size of the weights that a single task converts to rows.
STRIPE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ViewModel:
    """The per-genre SVMs for a single view.

    Attributes:
        buckets: The buckets seen in training, in ascending order. All others have zero weight.
        scale: The feature value of one occurrence in each bucket: the IDF for plots, otherwise 1.
        n_genres: The number of weights per bucket.
        tiles: The tiled weight matrix; see `tiles`.
        files: The scratch files that back ``tiles`` and are owned by this model.
    """

    buckets: np.ndarray
    scale: np.ndarray
    n_genres: int
    tiles: RDD
    files: tuple[MaterializedRDD, ...] = ()

    @property
    def n_bytes(self) -> int:
        return 8 * len(self.buckets) * self.n_genres

    @cached_property
    def weights(self) -> np.ndarray:
        """The bucket-by-genre weight matrix, collected to the driver. Check `n_bytes` first."""
        return assemble_tiles(
            self.tiles.collect(), self.buckets, np.arange(self.n_genres)
        )

    def holding(self, materialized: MaterializedRDD) -> ViewModel:
        """Return a copy of this model that uses the materialized tiles as its weights."""
        return replace(self, tiles=materialized.records, files=(materialized,))

    def release(self) -> None:
        for materialized in self.files:
            materialized.release()

    def corrected_by(self, spark: SparkSession, delta: ViewModel) -> ViewModel:
        """Return the sum of both models, using the scale from ``delta`` for shared buckets."""
        all_buckets = np.concatenate([delta.buckets, self.buckets])
        buckets, first_indices = np.unique(all_buckets, return_index=True)
        scale = np.concatenate([delta.scale, self.scale])[first_indices]
        summed = ViewModel(buckets, scale, self.n_genres, self.tiles.union(delta.tiles))
        return summed.holding(MaterializedRDD(spark, summed._whole_rows()))

    def adding_genres(
        self, spark: SparkSession, other: ViewModel, genre_mask: np.ndarray
    ) -> ViewModel:
        """Return this model plus a copy of ``other``'s weights for the genres in ``genre_mask``."""
        if not genre_mask.any():
            return self

        def select_genres(tile: Tile) -> Iterator[Tile]:
            buckets, genres, weights = tile
            return split_into_tiles(
                buckets,
                genres[genre_mask[genres]],
                inflate(weights)[:, genre_mask[genres]],
            )

        materialized = MaterializedRDD(spark, other.tiles.flatMap(select_genres))
        return replace(
            self,
            tiles=self.tiles.union(materialized.records),
            files=(*self.files, materialized),
        )

    def to_frame(self, spark: SparkSession, view: str) -> DataFrame:
        """Return this view's rows for `ModelBank.to_frame`."""
        model_buckets, scale = self.buckets, self.scale

        def to_batch(tile: Tile) -> pa.RecordBatch:
            buckets, genres, weights = tile
            offsets = np.arange(len(buckets) + 1, dtype=np.int32) * len(genres)
            columns = {
                "view_name": pa.repeat(view, len(buckets)),
                "bucket": pa.array(buckets, pa.int32()),
                "scale": scale[np.searchsorted(model_buckets, buckets)],
                "weights": pa.ListArray.from_arrays(offsets, inflate(weights).ravel()),
            }
            return pa.record_batch(columns)

        return arrow_batches_to_df(
            spark, self._whole_rows().map(to_batch), MODEL_SCHEMA
        )

    @classmethod
    def from_frame(cls, df: DataFrame, n_genres: int) -> ViewModel:
        """Load `to_frame` output. The weights are copied, so the source can later be replaced."""

        def to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = batch["weights"].flatten().to_numpy().reshape(-1, n_genres)
                for tile in split_into_tiles(
                    batch["bucket"].to_numpy(), np.arange(n_genres), weights
                ):
                    yield pa.record_batch({"tile": [pickle.dumps(tile)]})

        pickled = df.select("bucket", "weights").mapInArrow(to_tiles, "tile binary").rdd
        materialized = MaterializedRDD(
            df.sparkSession, pickled.map(lambda row: pickle.loads(row.tile))
        )
        layout = df.select("bucket", "scale").toArrow().sort_by("bucket")
        return cls(
            *map(np.asarray, layout.columns),
            n_genres,
            materialized.records,
            (materialized,),
        )

    def _whole_rows(self) -> RDD:
        """Retile the weights so that each tile spans all genres and each bucket appears once."""
        model_buckets = self.buckets
        all_genres = np.arange(self.n_genres)
        rows_per_stripe = max(1, STRIPE_BYTES // (8 * self.n_genres))
        bounds = model_buckets[rows_per_stripe::rows_per_stripe].copy()

        def key_by_stripe(tile: Tile) -> Iterator[tuple[int, Tile]]:
            buckets, genres, weights = tile
            stripe_ids = np.searchsorted(bounds, buckets, side="right")
            for stripe_id in np.unique(stripe_ids).tolist():
                mask = stripe_ids == stripe_id
                subtiles = (
                    [tile]
                    if mask.all()
                    else split_into_tiles(buckets[mask], genres, inflate(weights)[mask])
                )
                yield from ((stripe_id, subtile) for subtile in subtiles)

        def sum_tiles(stripe_id: int, tiles: Iterable[Tile]) -> Iterator[Tile]:
            buckets = model_buckets[
                stripe_id * rows_per_stripe : (stripe_id + 1) * rows_per_stripe
            ]
            return split_into_tiles(
                buckets, all_genres, assemble_tiles(tiles, buckets, all_genres)
            )

        stripes = shuffle_to_partitions(
            self.tiles.flatMap(key_by_stripe),
            max(1, math.ceil(len(model_buckets) / rows_per_stripe)),
        )
        return stripes.values().mapPartitionsWithIndex(sum_tiles)


@dataclass(frozen=True)
class ModelBank:
    """One SVM per genre and view.

    Attributes:
        options: The training options; ``iterations`` is the number of steps completed so far.
        n_train: The number of training titles.
        models: The models, keyed by view name.
    """

    options: RunOptions
    n_train: int
    models: dict[str, ViewModel]

    @property
    def n_bytes(self) -> int:
        return sum(model.n_bytes for model in self.models.values())

    def release(self) -> None:
        """Free the weights' scratch files before the application ends. Invalidates the bank."""
        for model in self.models.values():
            model.release()

    @staticmethod
    def side_by_side(snapshots: Sequence[ModelBank]) -> ModelBank:
        """Concatenate snapshots of one training run along the genre axis into a single bank."""

        def shift_genre_indices(offset: int, tile: Tile) -> Tile:
            return tile[0], tile[1] + offset, tile[2]

        def concat_snapshots(view: str, first_model: ViewModel) -> ViewModel:
            tile_rdds = (
                bank.models[view].tiles.map(
                    partial(shift_genre_indices, idx * first_model.n_genres)
                )
                for idx, bank in enumerate(snapshots)
            )
            n_genres = first_model.n_genres * len(snapshots)
            return ViewModel(
                first_model.buckets,
                first_model.scale,
                n_genres,
                reduce(RDD.union, tile_rdds),
            )

        models = {
            view: concat_snapshots(view, model)
            for view, model in snapshots[0].models.items()
        }
        return replace(snapshots[0], models=models)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return rows of ``view_name``, ``bucket``, ``scale`` and a per-genre ``weights`` array."""
        return union_all(
            model.to_frame(spark, view) for view, model in self.models.items()
        )

    @classmethod
    def from_frame(cls, df: DataFrame, options: RunOptions, n_train: int) -> ModelBank:
        """Load a bank from `to_frame` output, for the views in ``options``."""

        def load_view(view: str) -> ViewModel:
            return ViewModel.from_frame(
                df.filter(F.col("view_name") == view), len(options.genres)
            )

        return cls(
            options,
            n_train,
            map_concurrently(df.sparkSession, load_view, options.views),
        )


def arrow_batches_to_df(
    spark: SparkSession, batches: RDD, schema: StructType | str
) -> DataFrame:
    """Convert an RDD of Arrow record batches to a DataFrame."""

    def deserialize(pickled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pickle.loads(payload.as_buffer())
            for batch in pickled
            for payload in batch["batch"]
        )

    rows = batches.map(lambda batch: (pickle.dumps(batch),))
    return spark.createDataFrame(rows, "batch binary").mapInArrow(deserialize, schema)


def explode_genre_weights(
    bank_df: DataFrame, genres: Sequence[str], include_zeros: bool = False
) -> DataFrame:
    """Explode a bank's rows into one ``weight`` per ``genre``, ``view_name`` and ``bucket``.

    Near-zero weights are dropped unless ``include_zeros`` is set.
    """
    exploded = bank_df.select("*", F.posexplode("weights").alias("genre_pos", "weight"))
    if not include_zeros:
        exploded = exploded.filter(F.abs("weight") > EPSILON)
    genre = index_to_genre(F.col("genre_pos"), genres).alias("genre")
    return exploded.select(genre, "view_name", "bucket", "weight")
