"""Tables maintained incrementally from the feed.

Each job takes the feed as a streaming DataFrame, stores its table and checkpoint under ``output``
and returns the table's rows. Results do not depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.config import GENRES, LISTS, PLOT
from reeltag.operators.lists import parse_lines
from reeltag.sources.versioned import VersionedTable
from reeltag.streaming.feed import (
    get_first_arrival_times,
    deduplicate_lines,
    deduplicate_by_key,
    for_each_version,
    run,
    parse_valid_lines,
)

LATENESS_THRESHOLD = timedelta(hours=1)
QUARANTINE = "quarantine"


def ingest_lists(
    feed: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Append deduplicated lines to ``output/lines`` and return the valid ones.

    The table has one partition per list, plus ``destination=quarantine`` for malformed lines with
    their raw text and rejection reason. ``is_late`` flags lines sent over an hour after editing.
    """
    spark = feed.sparkSession
    lines_path = f"{output}/lines"
    is_malformed = F.isnotnull("reason")
    lines = parse_lines(deduplicate_lines(feed)).withColumns(
        {
            "line_text": F.when(is_malformed, F.col("line_text")),
            "is_late": F.col("sent_at")
            > F.col("edited_at") + F.lit(LATENESS_THRESHOLD),
            "destination": F.when(is_malformed, QUARANTINE).otherwise(
                F.col("list_name")
            ),
        }
    )
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", lines_path)
    )
    run(spark, writer, output, interval)
    ingested = spark.read.schema(lines.schema).parquet(lines_path)
    return ingested.filter(F.col("destination") != QUARANTINE).select(
        "line_id", "list_name", "title", "content", "edited_at", "is_late"
    )


def _upsert(
    changes: DataFrame, key_columns: Sequence[str], output: str, interval: str | None
) -> DataFrame:
    table = VersionedTable(changes.sparkSession, f"{output}/table")
    for_each_version(
        changes,
        lambda batch_df, version: table.add(batch_df, version, key_columns),
        output,
        interval,
    )
    return table.read_or_empty(changes.schema)


def latest_plots(
    feed: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the most recently edited plot and ``n_versions`` for each ``title``.

    A null edit time sorts as the oldest, and ties are broken by the highest ``line_id``.
    """
    version = F.struct("edited_at", "line_id", F.col("content").alias("plot"))
    by_title = deduplicate_lines(parse_valid_lines(feed, [PLOT])).groupBy("title")
    latest = by_title.agg(
        F.max(version).alias("last"), F.count("*").alias("n_versions")
    )
    changes = latest.select(
        "title", "last.plot", "last.line_id", "last.edited_at", "n_versions"
    )
    return _upsert(changes, ["title"], output, interval)


def _utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(
        F.unix_seconds(timestamp_column) / timedelta(days=1).total_seconds()
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def daily_genre_counts(
    feed: DataFrame, genres: Sequence[str], output: str, interval: str | None = None
) -> DataFrame:
    """Count distinct lines, titles and lines sent on a later day, per ``edit_day`` and ``genre``.

    Streaming queries do not support distinct counts, and a set per day would grow without bound.
    Instead, each line is exploded into a line row and a title row, then deduplicated and counted.
    """
    lines = parse_valid_lines(feed, [GENRES]).filter(F.col("content").isin(*genres))
    lines = lines.dropna(subset="edited_at")
    is_line_row = F.col("of_line")
    exploded = lines.withColumn("of_line", F.explode(F.lit([True, False]))).select(
        _utc_date("edited_at").alias("edit_day"),
        F.col("content").alias("genre"),
        F.when(is_line_row, F.col("line_id")).alias("line_id"),
        F.when(~is_line_row, F.col("title")).alias("title"),
        (is_line_row & (_utc_date("sent_at") > _utc_date("edited_at"))).alias(
            "is_late"
        ),
    )
    by_day_and_genre = deduplicate_by_key(exploded, exploded.columns).groupBy(
        "edit_day", "genre"
    )
    counts = by_day_and_genre.agg(
        F.count("line_id").alias("n_lines"),
        F.count("title").alias("n_titles"),
        F.count_if("is_late").alias("n_late"),
    )
    return _upsert(counts, ["edit_day", "genre"], output, interval)


def complete_titles(
    feed: DataFrame, genres: Sequence[str], output: str, interval: str | None = None
) -> DataFrame:
    """Track titles present in all four lists, with the completion time and last list to arrive.

    The state is four timestamps per title. Taking the minimum makes redelivery idempotent.
    """
    lines = parse_valid_lines(feed).filter(
        (F.col("list_name") != GENRES) | F.col("content").isin(*genres)
    )
    list_names = sorted(LISTS)
    complete_at = F.greatest(*list_names)
    last_list_candidates = (
        F.when(F.col(name) == complete_at, name) for name in list_names
    )
    changes = get_first_arrival_times(lines, list_names, "sent_at").select(
        "title",
        F.least(*list_names).alias("first_sent_at"),
        complete_at.alias("complete_at"),
        F.coalesce(*last_list_candidates).alias("completed_by"),
    )
    return _upsert(changes, ["title"], output, interval)
