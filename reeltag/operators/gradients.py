"""Distributed training jobs that keep weights and gradients on the executors.

Titles are packed once into cached blocks and split into shards. Genres are independent, so they
are split into groups. Each task handles one shard and one genre group, and caches a replica of
that group's weights. Each step is an all-reduce: one shuffle sums the shards' gradients, another
redistributes the result, and every replica applies the same update. Gradients are shuffled as
compressed integers. Their size is bounded by the hash width times the number of shards, which is
why shards are few and large.

These jobs use RDDs because the blocks are opaque to the query planner, and because co-partitioned
cached RDDs can be read together without a shuffle.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from reeltag.operators.descent import (
    BASE,
    BLOCK,
    GRADIENT,
    WEIGHTS,
    GradientDescent,
    Records,
)
from reeltag.operators.kernels import (
    Block,
    add_stripes,
    deflate,
    compute_gradient,
    inflate,
    pack_block,
)
from reeltag.operators.tiles import shuffle_to_partitions
from reeltag.sources.storage import MaterializedRDD

Batches = Iterator[pa.RecordBatch]
Loss = Callable[[Block, np.ndarray, np.ndarray], tuple[np.ndarray, list]]

# Maximum size of one view's weights per task. Larger weight matrices are split by genre.
MAX_WEIGHT_BYTES = 256 * 2**20

# Weights up to this size are collected and broadcast for scoring. Larger ones stay distributed.
MAX_FETCH_BYTES = 16 * 2**20

# Non-zero values per task: enough to justify scheduling overhead, and few enough for cheap retries.
MIN_TASK_ENTRIES = 100_000
MAX_TASK_ENTRIES = 100_000_000

# Each shard replicates the weights and takes part in two shuffles per step. These are the minimum
# non-zero counts, in total and per weight row, that justify that cost.
MIN_SHARD_ENTRIES = 8_000_000
MIN_ENTRIES_PER_ROW = 16

# With fewer genres than this, a task spends more time on weight lookups than on multiplication.
MIN_TASK_GENRES = 8

# Non-zero values that a task deserialises at a time.
BLOCK_ENTRIES = 1_000_000

# Steps between weight checkpoints, which truncate the lineage and free its shuffle files.
STEPS_PER_STORE = 10


def split_genre_batches(
    n_rows: int, n_genres: int, min_batches: int = 1
) -> list[np.ndarray]:
    """Split genre indices into the fewest contiguous batches whose weights each fit in a task."""
    batch_size = max(1, MAX_WEIGHT_BYTES // max(1, 8 * n_rows))
    return np.array_split(
        np.arange(n_genres), max(min_batches, math.ceil(n_genres / batch_size))
    )


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether weights of this size can be collected to the driver and broadcast."""
    return n_bytes <= min(MAX_FETCH_BYTES, MAX_WEIGHT_BYTES)


class PackedTitles:
    """The titles of one view, cached across the cluster until `release` is called.

    Blocks lost with an executor are recomputed from ``titles``. Training steps do not extend
    that lineage.

    Args:
        titles: Rows of ``vector`` (counts), ``genre_flags`` and ``trains``.
        buckets: The bucket of each weight row. Entries in other buckets are dropped.
        n_genres: The length of ``genre_flags``.
        n_entries: The approximate number of non-zero values in the vectors.
        max_bucket_total: An upper bound on any bucket's total count over all training titles.
    """

    def __init__(
        self,
        titles: DataFrame,
        buckets: np.ndarray,
        n_genres: int,
        n_entries: int,
        max_bucket_total: int,
    ) -> None:
        self._spark = titles.sparkSession
        self._context = titles.sparkSession.sparkContext
        self.count_type = np.min_scalar_type(-max_bucket_total - 1)
        n_cores = self._context.defaultParallelism
        shard_entries = max(MIN_SHARD_ENTRIES, MIN_ENTRIES_PER_ROW * len(buckets))
        target_shards = min(max(2, n_cores), math.ceil(n_entries / shard_entries))
        self.n_shards = n_shards = max(
            1, target_shards, math.ceil(n_entries / MAX_TASK_ENTRIES)
        )
        min_groups = min(
            n_cores // n_shards,
            n_genres // MIN_TASK_GENRES,
            n_entries // MIN_TASK_ENTRIES,
        )
        self.groups = split_genre_batches(len(buckets), n_genres, min_groups)
        n_groups = len(self.groups)
        self._n_tasks = n_shards * n_groups

        def route_blocks(partition_id: int, rows: Iterable) -> Iterator[tuple]:
            for row in rows:
                block, first_task = (
                    pickle.loads(row.block),
                    partition_id % n_shards * n_groups,
                )
                yield from (
                    (task, (BLOCK, block))
                    for task in range(first_task, first_task + n_groups)
                )

        n_partitions = n_shards * max(
            1, math.ceil(n_entries / n_shards / BLOCK_ENTRIES)
        )
        packed = titles.repartition(n_partitions).mapInArrow(
            _make_block_packer(buckets), "block binary"
        )
        blocks = self._delivered(packed.rdd.mapPartitionsWithIndex(route_blocks))
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self._blocks.unpersist()

    def descend(
        self,
        optimiser: GradientDescent,
        start: RDD,
        steps: range,
        base: RDD | None = None,
    ) -> MaterializedRDD:
        """Run gradient descent from the weight tiles ``start`` and materialise the resulting tiles.

        Gradients are summed as integers, so the result does not depend on the partitioning.
        ``base`` holds frozen weight tiles, which contribute to the margins but are not trained.
        """
        if self.n_shards > 1:
            return self._together(optimiser, start, steps, base)[0]
        return self._stored(
            self._alone(partial(optimiser.run_alone, steps, False), start, base)
        )

    def trace(self, optimiser: GradientDescent, start: RDD, steps: range) -> np.ndarray:
        """Return the `kernels.hinge` metrics and penalty before each step, one column per genre."""
        if self.n_shards > 1:
            checkpointed, history = self._together(optimiser, start, steps, trace=True)
            checkpointed.release()
            return np.array(history)
        return np.dstack(
            self._alone(partial(optimiser.run_alone, steps, True), start).collect()
        )

    def pull(
        self, weights: np.ndarray, loss_fn: Loss, genres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the negative loss gradient over the titles and collect it to the driver.

        Args:
            weights: The weights applied to raw counts, one row per bucket and one column per genre.
            loss_fn: Maps margins to gradient coefficients and three metrics; see `kernels.hinge`.
            genres: The ``genre_flags`` index of each column of ``weights``.

        Returns:
            The negative gradient, shaped like ``weights``, and the summed metrics, one per row.
        """
        group_columns = [
            np.flatnonzero(np.isin(genres, group)) for group in self.groups
        ]
        broadcasts = [
            self._context.broadcast(weights.take(columns, axis=1))
            for columns in group_columns
        ]
        n_shards = self.n_shards
        n_groups = len(group_columns)

        def compute_partial_gradient(
            task: int, records: Records
        ) -> Iterator[tuple[int, tuple]]:
            group = task % n_groups
            blocks = (block for _, block in records)
            result = compute_gradient(
                blocks,
                broadcasts[group].value,
                loss_fn,
                genres[group_columns[group]],
                float,
            )
            for shard, stripe in enumerate(np.array_split(np.vstack(result), n_shards)):
                if stripe.size:
                    yield shard * n_groups + group, deflate(stripe)

        total = np.zeros((len(weights) + 3, len(genres)))
        stripes = np.array_split(total, n_shards)
        try:
            partials = self._each_task(self._blocks, compute_partial_gradient)
            if n_shards > 1:
                partials = shuffle_to_partitions(partials, self._n_tasks).mapPartitions(
                    partial(add_stripes, float)
                )
                partials = partials.mapValues(deflate)
            for task, compressed in partials.collect():
                stripes[task // n_groups][:, group_columns[task % n_groups]] = inflate(
                    compressed
                )
        finally:
            for broadcast in broadcasts:
                broadcast.destroy()
        return total[:-3], total[-3:]

    def _alone(self, task_fn: Callable, start: RDD, base: RDD | None = None) -> RDD:
        return self._each_task(self._dealt(start, base).union(self._blocks), task_fn)

    def _together(
        self,
        optimiser: GradientDescent,
        start: RDD,
        steps: range,
        base: RDD | None = None,
        trace: bool = False,
    ) -> tuple[MaterializedRDD, list[np.ndarray]]:
        checkpointed, history = None, []
        for offset in range(0, max(1, len(steps)), STEPS_PER_STORE):
            states = [self._cached(self._dealt(start, base), optimiser.begin)]
            try:
                for step in steps[offset : offset + STEPS_PER_STORE]:
                    metrics, gradients = self._exchange(
                        partial(optimiser.pull, trace), states[-1]
                    )
                    history.append(metrics)
                    if len(states) > 1:
                        states.pop(0).unpersist()
                    states.append(
                        self._cached(
                            states[-1].union(gradients), partial(optimiser.step, step)
                        )
                    )
                previous, checkpointed = checkpointed, self._stored(
                    self._each_task(states[-1], optimiser.end)
                )
            finally:
                for state in states:
                    state.unpersist()
            if previous is not None:
                previous.release()
            start = checkpointed.records
        return checkpointed, history

    def _exchange(self, gradient_fn: Callable, state: RDD) -> tuple[np.ndarray, RDD]:
        """Run one pass over the titles; return its metrics and each task's all-reduced gradient."""
        n_tasks = self._n_tasks
        n_groups = len(self.groups)
        count_type = self.count_type

        def scatter(task: int, records: Records) -> Iterator[tuple]:
            metrics, stripes = gradient_fn(task, records)
            # Send the metrics to a dedicated partition so they can be collected without the gradients.
            yield n_tasks, (task % n_groups, deflate(metrics))
            for index, stripe in enumerate(stripes):
                yield (index * n_groups + task % n_groups) % n_tasks, stripe

        def reduce_and_replicate(
            task: int, stripes: Iterator[tuple]
        ) -> Iterator[tuple]:
            for row_offset, total in add_stripes(count_type, stripes):
                record = GRADIENT, (row_offset, deflate(total))
                yield from (
                    (target, record)
                    for target in range(task % n_groups, n_tasks, n_groups)
                )

        partials = shuffle_to_partitions(
            self._each_task(state.union(self._blocks), scatter), n_tasks + 1
        ).values()
        metrics_by_group = dict(
            self._context.runJob(partials, partial(add_stripes, float), [n_tasks])
        )
        metrics = np.hstack([metrics_by_group[group] for group in range(n_groups)])
        return metrics, self._delivered(self._each_task(partials, reduce_and_replicate))

    def _dealt(self, start: RDD, base: RDD | None) -> RDD:
        """Replicate each tile to the tasks that handle any of its genres."""
        groups, n_tasks = self.groups, self._n_tasks

        def route_tile(record_type: int, tile: tuple) -> Iterator[tuple]:
            for group, genres in enumerate(groups):
                if np.isin(genres, tile[1]).any():
                    yield from (
                        (task, (record_type, tile))
                        for task in range(group, n_tasks, len(groups))
                    )

        keyed_records = start.flatMap(partial(route_tile, WEIGHTS))
        if base is not None:
            keyed_records = keyed_records.union(base.flatMap(partial(route_tile, BASE)))
        return self._delivered(keyed_records)

    def _delivered(self, keyed_records: RDD) -> RDD:
        pairs = shuffle_to_partitions(keyed_records, self._n_tasks)
        return pairs.map(lambda pair: pair[1], preservesPartitioning=True)

    def _each_task(self, records: RDD, task_fn: Callable, stays: bool = False) -> RDD:
        n_tasks = self._n_tasks

        def process_partition(task: int, partition: Iterable) -> Iterator:
            partition = iter(partition)
            if task < n_tasks:
                yield from task_fn(task, partition)
            # Drain the iterator: Spark only reuses a Python worker that has consumed all its input.
            deque(partition, maxlen=0)

        return records.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=stays
        )

    def _cached(self, records: RDD, task_fn: Callable) -> RDD:
        state = self._each_task(records, task_fn, stays=True)
        return state.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _stored(self, tiles: RDD) -> MaterializedRDD:
        checkpointed = MaterializedRDD(self._spark, tiles)
        tiles.cleanShuffleDependencies(blocking=True)
        return checkpointed


def _make_block_packer(buckets: np.ndarray) -> Callable[[Batches], Batches]:
    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            n_blocks = max(1, math.ceil(len(batch["vector"].flatten()) / BLOCK_ENTRIES))
            rows_per_block = math.ceil(len(batch) / n_blocks)
            for row_offset in range(0, len(batch), rows_per_block):
                block = pack_block(batch.slice(row_offset, rows_per_block), buckets)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    return pack_batches
