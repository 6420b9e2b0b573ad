"""Helpers for running NumPy and Arrow code over a DataFrame in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltag.llm.arrays import find_run_starts

# Intermediate arrays are many times larger than the input text; this keeps them in the CPU cache.
SLICE_SIZE = 2**19


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit ``column`` to ``slice_size`` bytes or list items, plus one row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        starts = find_run_starts(
            np.cumsum(length_fn(values).fill_null(0).to_numpy()) // slice_size
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]
        # Otherwise Arrow retains the worker's peak memory while NumPy allocates in later tasks.
        pa.default_memory_pool().release_unused()


def map_column_in_arrow(
    df: DataFrame,
    column: str,
    map_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, computed from its values by ``map_fn``.

    Each task gets its own copy of ``map_fn``, so it may keep state between calls.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_size):
            result = batch.drop_columns(column)
            for field, values in zip(arrow_schema, map_fn(batch[column]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        map_partition, StructType(df.drop(column).schema.fields + added_schema.fields)
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the fixed-length integer vectors that ``aggregate_fn`` returns for each partition.

    The entries are summed in a grouped aggregation, so only the total is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = aggregate_fn(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch([indices, vector[indices]], ["place", "amount"])

    partial_sums = df.mapInArrow(aggregate_partition, "place long, amount long")
    sums = partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(length, np.int64)
    total[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return total


def compute_histogram(
    df: DataFrame,
    column: str,
    bin_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_bins: int,
) -> np.ndarray:
    """Count the bin indices that ``bin_fn`` returns for all rows, slicing batches by ``column``."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_bins, np.int64)
        for batch in slice_batches(batches, column):
            np.add.at(counts, bin_fn(batch), 1)
        return counts

    return sum_over_partitions(df, count_bins, n_bins)
