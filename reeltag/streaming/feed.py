"""Helpers for reading the feed as a stream and running streaming queries on it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reeltag.config import LISTS
from reeltag.operators.lists import accepted, parse_lines
from reeltag.sources.tables import SCHEMAS

# Keep state on disk and checkpoint only each batch's changes. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so the defaults are set only while it starts.
_query_start_lock = threading.Lock()


def open_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed's Parquet files as a stream from a folder or glob pattern."""
    reader = spark.readStream.schema(SCHEMAS["list_feed"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def parse_valid_lines(feed: DataFrame, list_names: Iterable[str] = LISTS) -> DataFrame:
    """Parse the lines of the given lists and drop malformed ones. Duplicates are not removed."""
    return accepted(
        parse_lines(feed.filter(F.col("list_name").isin(*list_names)))
    ).drop("line_text")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_id``.

    Lines can arrive arbitrarily late, so this state must not be evicted by a watermark. It holds
    only the IDs, which are evenly distributed and stored on disk.
    """
    return deduplicate_by_key(lines, ["line_id"])


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    Streaming ``dropDuplicates`` shuffles every duplicate, without the partial aggregation that a
    batch query uses. To reduce the shuffle, each task first deduplicates within each Arrow batch.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key)


def get_first_arrival_times(
    lines: DataFrame, list_names: Sequence[str], time_col: str
) -> DataFrame:
    """Return the earliest ``time_col`` per list for each title present in all the given lists."""
    times_by_list = {
        name: F.when(F.col("list_name") == name, F.col(time_col)) for name in list_names
    }
    min_times = (
        F.min(time_expr).alias(name) for name, time_expr in times_by_list.items()
    )
    return lines.groupBy("title").agg(*min_times).dropna()


def run(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    """Run a streaming query, checkpointing to ``output/checkpoint``, with RocksDB state by default.

    Without ``interval``, the call returns once all available input is processed. With a trigger
    interval such as ``"1 minute"``, the query keeps polling for new input.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{output}/checkpoint"
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_version(
    changes: DataFrame,
    callback: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> None:
    """Call ``callback`` with each micro-batch's new or updated rows and a 1-based version number.

    After a restart, the unfinished batch is replayed with the same rows and version, which a
    `VersionedTable` commits at most once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # State is only committed if the whole batch is evaluated, even on a replay.
            batch_df.persist().count()
            callback(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    run(changes.sparkSession, writer, output, interval)
