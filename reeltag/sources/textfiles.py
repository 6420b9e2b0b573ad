"""Readers and writers for line-oriented text files: dumps, lists and reports."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltag.config import ACTORS, GENRES, KEYWORDS, PLOT
from reeltag.operators.joins import LookupTable
from reeltag.runtime import estimate_size_bytes, union_all
from reeltag.sources import mounted
from reeltag.sources.storage import StoragePath, materialize

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
DUMP_CHARSETS = {PLOT: UTF_8, KEYWORDS: UTF_8, ACTORS: LATIN_1, GENRES: UTF_8}

# Report path patterns: a run file, or a file in a folder written by a sweep or the main job.
RUN_FILE_PATTERN = r"/(res[0-9]+)\.txt\z"
RUN_REPORT_PATTERN = r"/(res[0-9]+)(?:\.txt|(?:/report)?/[^/]+)\z"

# Target on-disk bytes per scan task, regardless of the number of small files.
SCAN_TASK_BYTES = 16 * 2**20

# Characters Spark escapes in partition folder names, and its placeholder for null or empty values.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _decode_value(charset: str) -> Column:
    # The text reader returns undecoded bytes regardless of its encoding option.
    return (
        F.col("value")
        if charset == UTF_8
        else F.decode(F.col("value").cast("binary"), charset)
    )


def scan_lines(
    spark: SparkSession, path: str, charset: str = UTF_8, matching: str | None = None
) -> DataFrame:
    """Read plain or compressed files into ``file_name``, 1-based ``line_no`` and ``line_text``.

    Splits are read in parallel and numbered independently, then joined to per-split line offsets.
    The scan is materialized first, which keeps the numbering stable across retries, decompresses
    gzip files only once and makes them splittable for later stages. The charset must use
    ASCII-compatible line endings. If ``matching`` is set, files are listed recursively and
    filtered to paths that match that regex.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=bool(matching))
    cores = spark.sparkContext.defaultParallelism
    row_id = F.monotonically_increasing_id()
    n_tasks = max(4 * cores, math.ceil(estimate_size_bytes(raw_df) / SCAN_TASK_BYTES))
    if matching:
        raw_df = raw_df.filter(F.col("_metadata.file_path").rlike(matching))
    lines = raw_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        _decode_value(charset).alias("line_text"),
    )
    scanned_df = materialize(lines.coalesce(n_tasks).withColumn("serial", row_id))
    split_stats = scanned_df.groupBy("uri", "split").agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("uri").orderBy("split"))
    offsets = split_stats.select(
        "uri",
        "split",
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (last_line_no - F.col("last_serial")).alias("offset"),
    )
    joined_df = LookupTable(offsets, ["uri", "split"]).join(
        scanned_df, spread_by="serial"
    )
    line_no = F.col("serial") + F.col("offset")
    return joined_df.select("file_name", line_no.alias("line_no"), "line_text")


def scan_dump(
    spark: SparkSession, list_name: str, path: str, charset: str | None = None
) -> DataFrame:
    """Read a list's raw dump files as numbered lines, defaulting to that list's usual charset."""
    return scan_lines(spark, path, charset or DUMP_CHARSETS[list_name])


def scan_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all reports in a sweep folder, or a folder of sweeps, as numbered lines.

    Each run is read from the ``res<count>`` folder written by a sweep or the main job, falling back
    to the run file ``res<count>.txt``. ``experiment`` is the name of the parent ``sweep_folder``.
    """
    lines = _scan_runs(spark, root, RUN_REPORT_PATTERN)
    join_keys = ["sweep_folder", "run_folder"]
    in_run_file = F.col("in_run_file")
    run_folders = LookupTable(
        lines.filter(~in_run_file).select(*join_keys).distinct(), join_keys
    )
    fallback_lines = run_folders.join(lines.filter(in_run_file), "line_no", "left_anti")
    return lines.filter(~in_run_file).unionByName(fallback_lines).drop("in_run_file")


def scan_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Read reports like `scan_run_folders`, but only from run files."""
    return _scan_runs(spark, root, RUN_FILE_PATTERN).drop("in_run_file")


def _scan_runs(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    sweep_folder = F.regexp_extract("file_name", f"(?s)(.*){pattern}", 1)
    return scan_lines(spark, root, matching=pattern).select(
        F.substring_index(sweep_folder, "/", -1).alias("experiment"),
        F.regexp_extract("file_name", f"(?s)(.*){pattern}", 2).alias("run_folder"),
        F.substring_index("file_name", "/", -1).alias("file_name"),
        "line_no",
        "line_text",
        sweep_folder.alias("sweep_folder"),
        F.col("file_name").rlike(RUN_FILE_PATTERN).alias("in_run_file"),
    )


def read_list_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    charsets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read list files, keyed by list name, as ``file_name``, ``list_name`` and ``line_text``.

    Lists missing from ``charsets`` are read as UTF-8.
    """
    return union_all(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(name).alias("list_name"),
            _decode_value((charsets or {}).get(name, UTF_8)).alias("line_text"),
        )
        for name, path in paths.items()
    )


def write_lines(lines: DataFrame, folder: str, divide_by: Sequence[str] = ()) -> None:
    """Write ``line_text`` as UTF-8 files in the current row order, replacing previous output."""
    target = StoragePath(lines.sparkSession, folder)
    if divide_by and target.is_mounted():
        target.fill(partial(_write_partitioned, lines, divide_by))
    else:
        target.fill(
            lines.select(*divide_by, "line_text").write.partitionBy(*divide_by).text
        )


def _write_partitioned(lines: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write Hive-style partitions to a mounted folder, avoiding Spark's per-file overhead."""
    target = StoragePath(lines.sparkSession, folder)
    file_name = F.format_string("part-%05d.txt", F.spark_partition_id())
    path = F.concat_ws("/", F.lit(folder), *map(_partition_folder, keys), file_name)
    indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
    sorted_df = indexed_df.withColumn("path", path).sortWithinPartitions(
        "path", "place"
    )
    mounted.write_files(sorted_df, target.working_folder())
    target.mark_complete()


def _partition_folder(key: str) -> Column:
    def escape_char(char: Column) -> Column:
        percent_encoded = F.format_string("%%%02X", F.ascii(char))
        return F.when(char.rlike(PARTITION_ESCAPE_PATTERN), percent_encoded).otherwise(
            char
        )

    value = F.coalesce(
        F.nullif(F.col(key).cast("string"), F.lit("")), F.lit(HIVE_DEFAULT_PARTITION)
    )
    escaped = F.array_join(F.transform(F.split(value, ""), escape_char), "")
    partition_value = F.when(value.rlike(PARTITION_ESCAPE_PATTERN), escaped).otherwise(
        value
    )
    return F.concat(F.lit(f"{key}="), partition_value)


def write_named_files(lines: DataFrame, root: str) -> None:
    """Write each ``line_text`` to its ``path`` under ``root``, ordered by ``place``.

    On a mounted file system, tasks write the files under their final names. On other file
    systems, Spark writes part files to a staging folder and the driver then renames them.
    """
    spark = lines.sparkSession
    target = StoragePath(lines.sparkSession, root)
    if target.is_mounted():
        target.make_folder()
        partitioned_df = lines.repartition("path").sortWithinPartitions("path", "place")
        mounted.write_files(partitioned_df, target.working_folder())
        return
    keyed_df = lines.withColumn("key", F.md5("path"))
    staging = target.new_folder("_staging")
    sorted_df = keyed_df.repartition("key").sortWithinPartitions("key", "place")
    write_lines(sorted_df, staging.path, divide_by=["key"])
    for key, path in keyed_df.select("key", "path").distinct().toLocalIterator():
        folder = staging / f"key={key}"
        (part_file,) = (name for name in folder.names() if name.startswith("part-"))
        StoragePath(spark, path).take_over(folder / part_file)
    staging.remove()


def print_lines(lines: DataFrame) -> None:
    """Print ``line_text`` in the current row order, fetching one partition at a time."""
    for row in lines.select("line_text").toLocalIterator():
        print(row.line_text)
