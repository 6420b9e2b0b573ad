"""Keyed streaming state seeded from the catalogue.

The catalogue data is snapshotted once under ``output/seed`` and loaded into the state with the
first micro-batch. Later batches read only their own lines, and restarts are unaffected by
subsequent changes to the catalogue.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reeltag.catalogue import Catalogue
from reeltag.config import LISTS, RunOptions
from reeltag.operators.examples import row_buckets
from reeltag.operators.joins import MAX_HOT_KEYS
from reeltag.sources.storage import StoragePath, write_table

# Each title's state is sharded by bucket, with one shard per ROWS_PER_SHARD catalogue rows.
ROWS_PER_SHARD, MAX_SHARDS = 50_000, 64


def create_seed_stream(df: DataFrame, output: str) -> DataFrame:
    """Return a stream that emits the rows of ``df`` once, from a snapshot taken on the first run."""
    return df.sparkSession.readStream.schema(df.schema).parquet(
        _write_snapshot_once(df, output, "rows")
    )


def stream_changed_titles(
    lines: DataFrame, catalogue: Catalogue, options: RunOptions, output: str
) -> DataFrame:
    """Stream the full counts (catalogue plus feed) of every title that receives a new line.

    The columns are ``title``, ``view_name``, ``bucket``, ``value`` and ``is_old``, which is true if
    the title had this bucket before the current batch. For genres, the bucket is the genre's index.
    """
    catalogue_df = catalogue.stacked(options.needed_lists)
    seed = catalogue_df.select(
        "title", F.explode(_encode_slots(options)).alias("slot")
    ).groupBy("title", "slot")
    seed = create_seed_stream(seed.agg(F.count("*").alias("value")), output)
    shard_counts = _shard_counts(catalogue_df, output)
    n_shards = F.coalesce("n_shards", F.lit(1))
    shard = F.pmod(F.floor(F.col("slot") / len(LISTS)), n_shards).alias("shard")

    # Each line also gets one negative sentinel slot per shard, so all of its title's shards emit.
    sentinel_slots = F.sequence(-n_shards * len(LISTS), F.lit(-1), F.lit(len(LISTS)))
    feed_entries = (
        lines.withColumnRenamed("list_name", "view_name")
        .join(shard_counts, "title", "left")
        .withColumn("slot", F.explode(F.concat(_encode_slots(options), sentinel_slots)))
        .select("title", shard, "slot")
    )
    seed_entries = seed.join(shard_counts, "title", "left").select(
        "title", shard, "slot", "value"
    )
    entries = seed_entries.withColumn("is_old", F.lit(True)).unionByName(
        _count_per_batch(feed_entries).withColumn("is_old", F.lit(False))
    )
    return _accumulate_counts(entries).select(
        "title",
        F.get(F.lit(list(LISTS)), (F.col("slot") % len(LISTS)).cast("int")).alias(
            "view_name"
        ),
        (F.floor(F.col("slot") / len(LISTS)) - 1).cast("int").alias("bucket"),
        "value",
        "is_old",
    )


def _write_snapshot_once(df: DataFrame, output: str, name: str) -> str:
    snapshot_dir = StoragePath(df.sparkSession, f"{output}/seed/{name}")
    if not snapshot_dir.is_complete():
        write_table(df, snapshot_dir.path)
    return snapshot_dir.path


def _shard_counts(df: DataFrame, output: str) -> DataFrame:
    """Return ``n_shards`` for the titles with the most rows, a set small enough to broadcast."""
    n_shards = F.least(F.ceil(F.count("*") / ROWS_PER_SHARD), F.lit(MAX_SHARDS)).alias(
        "n_shards"
    )
    hot_keys = df.groupBy("title").agg(n_shards).where(F.col("n_shards") > 1)
    hot_keys = hot_keys.orderBy(F.desc("n_shards"), "title").limit(MAX_HOT_KEYS)
    reader = df.sparkSession.read.schema(hot_keys.schema)
    return F.broadcast(reader.parquet(_write_snapshot_once(hot_keys, output, "shards")))


def _encode_slots(options: RunOptions) -> Column:
    """Encode the bucket and list index of each term in a stacked row as one non-negative integer."""
    list_index = F.array_position(F.lit(list(LISTS)), F.col("view_name")) - 1
    return F.transform(
        row_buckets(options), lambda bucket: (bucket + 1) * len(LISTS) + list_index
    )


def _count_per_batch(df: DataFrame) -> DataFrame:
    """Count identical rows within each Arrow batch, like a batch query's partial aggregation."""
    keys = df.columns

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns([*keys, "value"]).to_batches()

    return df.mapInArrow(count_rows, "title string, shard long, slot long, value long")


def _accumulate_counts(entries: DataFrame) -> DataFrame:
    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        counts = Counter(dict(zip(*state.get)) if state.exists else {})
        existing_slots, should_emit = set(counts), False
        for pdf in pdf_iter:
            columns = (pdf[name].tolist() for name in ("slot", "value", "is_old"))
            for slot, value, is_old in zip(*columns):
                should_emit |= slot < 0
                if slot >= 0:
                    counts[slot] += value
                if is_old:
                    existing_slots.add(slot)
        slots = list(counts)
        values = list(counts.values())
        state.update((slots, values))
        if should_emit and slots:
            is_old = [slot in existing_slots for slot in slots]
            yield pd.DataFrame(
                {"title": key[0], "slot": slots, "value": values, "is_old": is_old}
            )

    return entries.groupBy("title", "shard").applyInPandasWithState(
        update_state,
        outputStructType="title string, slot long, value long, is_old boolean",
        stateStructType="slots array<long>, counts array<long>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
