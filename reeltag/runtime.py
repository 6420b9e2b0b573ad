"""SparkSession defaults and helpers for DataFrames and concurrent jobs."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# On-disk size of text that takes long enough to hash to justify a separate task.
BYTES_PER_TASK = 256 * 2**10

# On-disk bytes per core at which a scan has enough parallelism without repartitioning.
REPARTITION_THRESHOLD_BYTES = 32 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs many short jobs, each broadcasting weights that do not compress.
    "spark.broadcast.compress": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Convert weights to rows in parallel tasks instead of during query planning.
    "spark.sql.execution.arrow.localRelationThreshold": "1m",
    # Sweeps and streams repeat the same queries, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_local_config(memory: str, cores: int | None = None) -> dict[str, str]:
    """Build the Spark config for local mode, using all cores unless ``cores`` is set.

    Spark's defaults allocate memory aggressively, which on a small machine costs more than the
    computation itself. Small pages and a small young generation encourage memory reuse instead.
    """
    java_options = (
        "-XX:-UseG1GC -XX:+UseParallelGC -XX:MaxNewSize=512m -XX:MetaspaceSize=384m"
    )
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every local file it creates.
        java_options += " -Djdk.lang.Process.launchMechanism=VFORK"
    return {
        "spark.master": f"local[{cores or '*'}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.shuffle.partitions": str(cores or os.cpu_count()),
        "spark.buffer.pageSize": "2m",
    }


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. ``spark-submit`` sets master and resources."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    return "{}:{}".format(*df.agg(F.count("*"), hash_sum).first())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(
    df: DataFrame, threshold_bytes: int = REPARTITION_THRESHOLD_BYTES
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row processing.

    Input that is large enough to saturate the cluster, by Spark's size estimate, is left unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if BYTES_PER_TASK < size_bytes < cores * threshold_bytes:
        return df.repartition(min(cores, math.ceil(size_bytes / BYTES_PER_TASK)))
    return df


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run the actions with `map_concurrently` and wait for all of them to finish."""
    map_concurrently(spark, lambda action: action(), actions)
