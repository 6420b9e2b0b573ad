"""Linear SVMs for all genres and views, trained together by full-batch subgradient descent.

Per genre and view, with ``y`` = +1 or -1, no intercept and ``n`` training titles, step ``t`` is::

    w <- (1 - 0.01 / sqrt(t)) * w + sum(y * x where y * (w . x) < 1) / (n * sqrt(t))

Views are trained concurrently. See `gradients` for how each view is partitioned across tasks.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.config import PLOT, RunOptions
from reeltag.operators.descent import GradientDescent
from reeltag.operators.examples import (
    encoded_vector,
    is_training_title,
    compute_plot_idf,
    compute_dataset_stats,
)
from reeltag.operators.features import Idf
from reeltag.operators.gradients import PackedTitles
from reeltag.operators.kernels import narrowed
from reeltag.operators.models import ModelBank, ViewModel
from reeltag.runtime import map_concurrently

log = logging.getLogger(__name__)

# Weights are updated in blocks of rows small enough to fit in the CPU cache.
UPDATE_ROWS = 4096


@dataclass(frozen=True)
class DuplicateBucketGroups:
    """Groups of buckets that have the same value in every title, and so learn the same weights.

    These are typically rare terms that occur in a single title. Training keeps one row of weights
    per group, which reduces the data transferred in each step.

    Attributes:
        leaders: Index in the model of each group's representative bucket.
        sizes: Number of buckets in each group.
        group_of: Group index of each bucket in the model.
    """

    leaders: np.ndarray
    sizes: np.ndarray
    group_of: np.ndarray

    @classmethod
    def from_runs(cls, leads: np.ndarray, order: np.ndarray) -> DuplicateBucketGroups:
        """Build the groups from a list of buckets in which each group is contiguous.

        ``leads`` flags the first bucket of each group, and ``order`` is the argsort of the buckets.
        """
        starts = np.flatnonzero(leads)
        model_indices = np.empty(len(order), np.int32)
        model_indices[order] = np.arange(len(order), dtype=np.int32)
        group_ids = np.cumsum(leads, dtype=np.int32)[order] - 1
        return cls(
            *map(
                narrowed,
                (model_indices[starts], np.diff(starts, append=len(leads)), group_ids),
            )
        )


class Trainer:
    """SVM trainer that caches a run's training titles on the executors. Use as a context manager.

    Args:
        vectors: Materialized output of `examples.build_title_vectors`; it is read several times.
        options: Views, genres, split and encoding. The iteration count is passed to each method.
        idf: IDF weights for plots. Defaults to the IDF of all plots in ``vectors``.
        watch_test_titles: Also cache the test titles, so that `loss_curve` can count their errors.
        trains: Predicate that selects the training examples, overriding the configured split.
    """

    def __init__(
        self,
        vectors: DataFrame,
        options: RunOptions,
        idf: Idf | None = None,
        watch_test_titles: bool = False,
        trains: Column | None = None,
    ) -> None:
        self.options = options
        trains = is_training_title(options) if trains is None else trains
        self.census = compute_dataset_stats(vectors, options, trains)
        self.n_train = self.census.titles["train"]
        self._n_held = self.n_train + (
            self.census.titles["test"] if watch_test_titles else 0
        )
        log.info("Titles per stage: %s", self.census.titles)
        if idf is None and PLOT in options.views:
            idf = compute_plot_idf(vectors, options, self.census.titles[PLOT])
        self.idf = idf
        self.spark = vectors.sparkSession
        titles = vectors.withColumn("trains", trains)
        titles = titles.filter("is_example" if watch_test_titles else "trains")
        prepared = map_concurrently(
            self.spark, partial(self._prepare, titles), options.views
        )
        self.titles = {view: packed for view, (packed, _, _) in prepared.items()}
        self.twins = {
            view: bucket_groups for view, (_, bucket_groups, _) in prepared.items()
        }
        initial_models = {view: model for view, (_, _, model) in prepared.items()}
        self.untrained = ModelBank(
            replace(options, iterations=0), self.n_train, initial_models
        )
        self._layouts = {view: self._share_layout(view) for view in options.views}

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for packed in self.titles.values():
            packed.release()
        for layout in self._layouts.values():
            layout.destroy()

    def advance(self, bank: ModelBank, iterations: int) -> ModelBank:
        """Resume training ``bank`` on the same titles, up to a total of ``iterations`` steps.

        Steps do not depend on the total count, so the result matches an uninterrupted run.
        """
        steps = range(bank.options.iterations + 1, iterations + 1)
        if iterations < bank.options.iterations:
            raise ValueError(
                f"the models have already taken {bank.options.iterations} steps"
            )

        def train_view(view: str) -> ViewModel:
            model = bank.models[view]
            optimizer = self._rule(view, self.n_train)
            return model.holding(
                self.titles[view].descend(optimizer, model.tiles, steps)
            )

        models = map_concurrently(self.spark, train_view, bank.models)
        log.info("Finished %d iterations on %s", iterations, ", ".join(models))
        return ModelBank(
            replace(bank.options, iterations=iterations), self.n_train, models
        )

    def refine(self, bank: ModelBank, n_steps: int, n_seen: int = 0) -> ModelBank:
        """Incrementally update previously trained models with this trainer's titles.

        The existing weights stand in for the earlier training data: only a delta is learned and
        regularized, and each new title is weighted by the cumulative title count. The step size
        schedule resumes where batch training stopped. Only the new titles' buckets change.
        ``n_seen`` of the titles were already trained on in an earlier version and are not counted
        again.
        """
        n_titles = bank.n_train + self.n_train - n_seen
        steps = range(
            bank.options.iterations + 1, bank.options.iterations + n_steps + 1
        )

        def refine_view(view: str) -> ViewModel:
            base_model = bank.models[view]
            initial_model = self.untrained.models[view]
            optimizer = self._rule(view, n_titles, has_base=True)
            delta = initial_model.holding(
                self.titles[view].descend(
                    optimizer, initial_model.tiles, steps, base_model.tiles
                )
            )
            updated_model = base_model.corrected_by(self.spark, delta)
            delta.release()
            return updated_model

        return ModelBank(
            bank.options,
            n_titles,
            map_concurrently(self.spark, refine_view, bank.models),
        )

    def loss_curve(self, view: str, iterations: int) -> np.ndarray:
        """Return the objective, false positives and false negatives for steps 0 to ``iterations``.

        The metrics are computed during each step's gradient pass. The result is indexed by step,
        metric and genre. The objective is NaN if there are no training titles.
        """
        optimizer = self._rule(view, self.n_train)
        initial_tiles = self.untrained.models[view].tiles
        curve = self.titles[view].trace(
            optimizer, initial_tiles, range(1, iterations + 2)
        )
        loss, fp, fn, penalty = curve.swapaxes(0, 1)
        return np.stack([penalty + loss / (self.n_train or math.nan), fp, fn], axis=1)

    def _prepare(
        self, titles: DataFrame, view: str
    ) -> tuple[PackedTitles, DuplicateBucketGroups, ViewModel]:
        titles = titles.withColumn("vector", encoded_vector(view, self.options))
        keyed_titles = titles.withColumn("key", F.xxhash64("title"))
        bucket_stats = (
            keyed_titles.select("key", "trains", F.inline("vector"))
            .groupBy("bucket")
            .agg(
                F.sum(F.when(F.col("trains"), F.col("value"))).alias("total"),
                F.bit_xor(F.xxhash64("key", "value")).alias("pattern"),
            )
            .dropna(subset="total")
        )
        scale = F.lit(1.0)
        layout_columns = ["bucket", "leads", "total_bits"]
        if view == PLOT:
            bucket_stats = self.idf.attach(bucket_stats)
            scale = self.idf.weight(self.options.min_doc_freq)
            layout_columns = [*layout_columns, "scale"]
        # Collects at most one row per bucket to the driver.
        layout = (
            _group_duplicate_buckets(bucket_stats.withColumn("scale", scale))
            .select(layout_columns)
            .toArrow()
        )
        order = np.argsort(layout["bucket"].to_numpy())
        buckets = layout["bucket"].to_numpy()[order]
        scales = (
            layout["scale"].to_numpy()[order] if view == PLOT else np.ones(len(order))
        )
        bucket_groups = DuplicateBucketGroups.from_runs(
            layout["leads"].to_numpy(), order
        )
        packed = PackedTitles(
            titles.select("vector", "genre_flags", "trains"),
            buckets[bucket_groups.leaders],
            len(self.options.genres),
            self.census.training_entries[view] * self._n_held // max(1, self.n_train),
            2 ** int(layout["total_bits"].to_numpy().max(initial=0)) - 1,
        )
        empty_tiles = self.spark.sparkContext.emptyRDD()
        return (
            packed,
            bucket_groups,
            ViewModel(buckets, scales, len(self.options.genres), empty_tiles),
        )

    def _share_layout(self, view: str) -> Broadcast:
        initial_model = self.untrained.models[view]
        count_type = self.titles[view].count_type
        layout = {
            "buckets": initial_model.buckets,
            "scale": initial_model.scale,
            "count_type": count_type,
        }
        return self.spark.sparkContext.broadcast(layout | vars(self.twins[view]))

    def _rule(
        self, view: str, n_titles: int, has_base: bool = False
    ) -> GradientDescent:
        groups = self.titles[view].groups
        return GradientDescent(
            self._layouts[view], groups, n_titles, UPDATE_ROWS, has_base
        )


def _group_duplicate_buckets(bucket_stats: DataFrame) -> DataFrame:
    """Sort buckets by duplicate group and add the ``leads`` and ``total_bits`` columns.

    ``leads`` flags the first bucket of each group (see `DuplicateBucketGroups`). Frequent groups
    come first, which improves CPU cache locality for their weights.
    """
    group_keys = {
        "rarity": -F.col("total"),
        "signature": F.xxhash64("pattern", "scale"),
    }
    is_first_in_group = (
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("bucket")) == 1
    )
    return (
        bucket_stats.withColumns(group_keys)
        .repartitionByRange(*group_keys)
        .withColumns(
            {
                "leads": is_first_in_group,
                "total_bits": F.length(F.bin("total")).cast("byte"),
            }
        )
        .sortWithinPartitions(*group_keys, "bucket")
    )


def train(vectors: DataFrame, options: RunOptions) -> ModelBank:
    """Train one SVM per genre and view on the training split of materialized title vectors."""
    with Trainer(vectors, options) as trainer:
        return trainer.advance(trainer.untrained, options.iterations)
