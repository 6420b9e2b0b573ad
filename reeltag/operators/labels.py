"""Build multi-hot label vectors and binary one-vs-rest targets from genre rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import GENRES
from reeltag.functions.genres import encode_multi_hot, index_to_genre, genre_to_index


def filter_genre_rows(catalogue: Catalogue, genres: Sequence[str]) -> DataFrame:
    """Return the valid genre rows that exactly match one of ``genres``."""
    return catalogue.rows(GENRES).filter(F.col("content").isin(*genres))


def get_genre_positions(catalogue: Catalogue, genres: Sequence[str]) -> DataFrame:
    """Return the distinct genre indices (``positions``) of each ``title`` with any of ``genres``."""
    positions = F.collect_set(genre_to_index(F.col("content"), genres))
    return (
        filter_genre_rows(catalogue, genres)
        .groupBy("title")
        .agg(positions.alias("positions"))
    )


def multi_hot_encode(catalogue: Catalogue, genres: Sequence[str]) -> DataFrame:
    """Return 0/1 ``genre_flags`` and their sum ``n_genres`` per ``title`` with any of ``genres``."""
    return get_genre_positions(catalogue, genres).select(
        "title",
        encode_multi_hot(F.col("positions"), genres).alias("genre_flags"),
        F.size("positions").alias("n_genres"),
    )


def build_one_vs_rest_labels(labels: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return one row per ``title`` and ``genre``; ``y`` is 1 if the title has the genre, else 0."""
    exploded = labels.select(
        "title", F.posexplode("genre_flags").alias("genre_pos", "y")
    )
    return exploded.select(
        "title", index_to_genre(F.col("genre_pos"), genres).alias("genre"), "y"
    )
