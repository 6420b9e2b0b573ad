"""Schemas and readers for the ``<table>.parquet`` tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import ACTORS, GENRES, KEYWORDS, LISTS, PLOT
from reeltag.sources.textfiles import DUMP_CHARSETS

SCHEMAS = {
    "movie_plots": "title string, plot string",
    "movie_keywords": "title string, keyword string",
    "movie_actors": "title string, actor string",
    "movie_genres": "title string, genre string",
    "genre_vocab": "genre string, genre_pos int",
    "plot_dump": "file_name string, line_no bigint, line_text string",
    "keyword_dump": "file_name string, line_no bigint, line_text string",
    "actor_dump": "file_name string, line_no bigint, line_bytes binary",
    "genre_dump": "file_name string, line_no bigint, line_text string",
    "list_feed": (
        "line_id bigint, list_name string, line_text string, edited_at timestamp, sent_at timestamp"
    ),
    "run_reports": (
        "experiment string, run_folder string, file_name string, line_no bigint, line_text string"
    ),
}

# Content column name for each list. Table names are also derived from it.
CONTENT_COLUMNS = {PLOT: "plot", KEYWORDS: "keyword", ACTORS: "actor", GENRES: "genre"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_catalogue(
    spark: SparkSession, data_dir: str, list_names: Iterable[str] = LISTS
) -> Catalogue:
    """Read the given lists into a catalogue without accessing the other tables."""

    def read_list(name: str) -> DataFrame:
        column = CONTENT_COLUMNS[name]
        return read_table(spark, data_dir, f"movie_{column}s").withColumnRenamed(
            column, "content"
        )

    return Catalogue({name: read_list(name) for name in list_names})


def read_genres(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Collect the target genres in order. The list is small regardless of catalogue size."""
    vocabulary = read_table(spark, data_dir, "genre_vocab").collect()
    return tuple(row.genre for row in sorted(vocabulary, key=lambda row: row.genre_pos))


def read_dump(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read a list's raw dump as ``file_name``, ``line_no`` and decoded ``line_text``."""
    lines = read_table(spark, data_dir, f"{CONTENT_COLUMNS[list_name]}_dump")
    if "line_bytes" not in lines.columns:
        return lines
    text = F.decode("line_bytes", DUMP_CHARSETS[list_name])
    return lines.select("file_name", "line_no", text.alias("line_text"))


def read_feed(
    spark: SparkSession, data_dir: str, list_names: Iterable[str] | None = None
) -> DataFrame:
    """Read and deduplicate the feed's lines, optionally filtered to the given lists."""
    lines = read_table(spark, data_dir, "list_feed").select(
        "line_id", "list_name", "line_text"
    )
    if list_names is not None:
        lines = lines.filter(F.col("list_name").isin(*list_names))
    return lines.distinct()
