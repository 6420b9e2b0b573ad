"""Ingest raw dumps and feed lines into the catalogue, and export it as list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.config import ACTORS, EDGE_LISTS, GENRES, KEYWORDS, PLOT
from reeltag.operators.dumps import audit_records, assign_record_ids, parse_tagged_lines
from reeltag.operators.lists import parse_lines, filter_rejected_rows
from reeltag.operators.ordered import strip_header
from reeltag.plans import prepare
from reeltag.runtime import union_all
from reeltag.sources.storage import resolve_output_folder
from reeltag.sources.tables import (
    CONTENT_COLUMNS,
    read_catalogue,
    read_dump,
    read_feed,
    read_genres,
)


def _prepare(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    dump = read_dump(spark, data_dir, name)
    rows = prepare.prepare_list(spark, name, dump, resolve_output_folder(spark, output))
    return rows.withColumnRenamed("content", CONTENT_COLUMNS[name])


def flatten_plot_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the multi-line plot dump into one (title, plot) row per valid record."""
    return _prepare(spark, data_dir, PLOT, output)


def convert_actor_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the grouped Latin-1 actor dump into one (actor, title) row per credit."""
    credits = _prepare(spark, data_dir, ACTORS, output)
    return credits.select("file_name", "line_no", "actor", "title")


def prepare_keyword_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the keyword dump, skipping its header and any malformed lines."""
    return _prepare(spark, data_dir, KEYWORDS, output)


def prepare_genre_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the genre dump and flag the genres in the classifier's vocabulary."""
    in_vocab = F.col("genre").isin(*read_genres(spark, data_dir))
    return _prepare(spark, data_dir, GENRES, output).withColumn("in_vocab", in_vocab)


def strip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword dump's lines for inspection, with each file's header removed."""
    return strip_header(read_dump(spark, data_dir, KEYWORDS))


def extract_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the separator, title and text lines that make up the plot dump's records."""
    return parse_tagged_lines(read_dump(spark, data_dir, PLOT))


def audit_plot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each plot dump record and report its rejection reason, if any."""
    return audit_records(assign_record_ids(read_dump(spark, data_dir, PLOT))).drop(
        "record"
    )


def read_plot_list(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse titles and plots from the feed. Quarantine malformed lines, or fail if ``strict``."""
    lines = read_feed(spark, data_dir, [PLOT])
    rows = prepare.load_list_lines(lines, output, strict)
    return rows.select("line_id", "title", F.col("content").alias("plot"))


def read_edge_lists(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse keyword, actor and genre feed lines as in `read_plot_list`, keyed by title."""
    lines = read_feed(spark, data_dir, EDGE_LISTS)
    rows = prepare.load_list_lines(lines, output, strict)
    return rows.select("line_id", "list_name", "title", F.col("content").alias("term"))


def reject_list_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write unparseable feed lines and their rejection reasons to ``output/quarantine``."""
    rejected_lines = filter_rejected_rows(parse_lines(read_feed(spark, data_dir))).drop(
        "title", "content"
    )
    return prepare.quarantine(
        rejected_lines, resolve_output_folder(spark, output), "lines"
    )


def export_list_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as four list files under ``output/lists`` and return their lines."""
    return prepare.export_lists(
        read_catalogue(spark, data_dir), resolve_output_folder(spark, output)
    )


def merge_plot_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the plot dump into the catalogue's plots by title."""
    base = read_catalogue(spark, data_dir, [PLOT])
    dumps = {PLOT: read_dump(spark, data_dir, PLOT)}
    merged = prepare.merge_delivery(
        spark, dumps, resolve_output_folder(spark, output), base
    )
    return merged.lists[PLOT].withColumnRenamed("content", "plot")


def merge_edge_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the keyword, actor and genre dumps into the catalogue and deduplicate the rows."""
    base = read_catalogue(spark, data_dir, EDGE_LISTS)
    dumps = {name: read_dump(spark, data_dir, name) for name in EDGE_LISTS}
    merged = prepare.merge_delivery(
        spark, dumps, resolve_output_folder(spark, output), base
    )
    return union_all(
        rows.selectExpr(f"'{name}' AS list_name", "title", "content AS term", "status")
        for name, rows in merged.lists.items()
    )
