"""Streaming jobs that process all available data in the feed table and then stop.

Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltag.config import PLOT, VIEWS
from reeltag.plans.models import train_and_store
from reeltag.queries.inputs import load_run_inputs
from reeltag.sources.storage import resolve_output_folder
from reeltag.sources.tables import read_catalogue, read_genres, table_path
from reeltag.streaming import models, tables
from reeltag.streaming.feed import open_feed


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The file stream source only accepts a single file as a glob. This glob also matches a folder.
    return open_feed(spark, table_path(data_dir, "{list_feed}"))


def stream_ingest_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, deduplicate and store the valid lines of the feed."""
    return tables.ingest_lists(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output)
    )


def stream_upsert_plots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest plot for each title by edit time, regardless of arrival order."""
    return tables.latest_plots(
        _read_feed_stream(spark, data_dir), resolve_output_folder(spark, output)
    )


def stream_daily_genre_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count genre assignments by edit date and genre, including late-arriving lines."""
    feed = _read_feed_stream(spark, data_dir)
    genres = read_genres(spark, data_dir)
    return tables.daily_genre_counts(feed, genres, resolve_output_folder(spark, output))


def stream_complete_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return titles that have received a plot, keyword, actor and genre, with completion times."""
    feed = _read_feed_stream(spark, data_dir)
    genres = read_genres(spark, data_dir)
    return tables.complete_titles(feed, genres, resolve_output_folder(spark, output))


def stream_plot_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the catalogue's IDF with the plots from the feed."""
    catalogue = read_catalogue(spark, data_dir, [PLOT])
    idf = models.maintain_idf(
        _read_feed_stream(spark, data_dir),
        catalogue,
        resolve_output_folder(spark, output),
    )
    return idf.table()


def stream_score_plots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict genres for each incoming plot using the main job's plot models."""
    output = resolve_output_folder(spark, output)
    inputs = load_run_inputs(spark, data_dir, views=[PLOT], required_views=VIEWS)
    train_and_store(*inputs, f"{output}/model")
    return models.suggest_genres(
        _read_feed_stream(spark, data_dir), f"{output}/model", output
    )


def stream_update_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the main job's models with new examples from the feed and return their weights."""
    (catalogue, options), output = load_run_inputs(
        spark, data_dir
    ), resolve_output_folder(spark, output)
    train_and_store(catalogue, options, f"{output}/trained")
    updated = models.update_models(
        _read_feed_stream(spark, data_dir), catalogue, f"{output}/trained", output
    )
    return updated.weights()
