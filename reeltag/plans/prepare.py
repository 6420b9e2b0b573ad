"""Jobs that parse raw dumps into lists, export lists and merge deliveries into catalogue tables.

Each job writes to fixed subfolders of its ``output``: ``lists/<list>`` for text files,
``tables/<list>`` for stored tables and ``quarantine/<name>`` for rejected rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue, filter_valid_rows
from reeltag.config import LISTS, PLOT
from reeltag.operators.dumps import parse_dump
from reeltag.operators.lists import (
    accepted,
    raise_if_malformed,
    format_lines,
    parse_lines,
    filter_rejected_rows,
)
from reeltag.operators.merges import merge_pairs, upsert_plots
from reeltag.runtime import (
    map_concurrently,
    compute_checksum,
    run_concurrently,
    union_all,
)
from reeltag.sources.storage import materialize, resolve_output_folder, write_table
from reeltag.sources.textfiles import scan_dump, write_lines
from reeltag.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# A path or glob of dump files, or a DataFrame with ``file_name``, ``line_no`` and ``line_text``.
DumpSource = str | DataFrame


def quarantine(rejected_rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write rejected rows to ``output/quarantine/name`` and return them."""
    folder = f"{output}/quarantine/{name}"
    quarantined_rows = write_table(rejected_rows, folder)
    if log.isEnabledFor(logging.INFO):
        log.info("Set %d flawed rows aside in %s", quarantined_rows.count(), folder)
    return quarantined_rows


def load_list_lines(
    lines: DataFrame, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse list lines and return the valid rows with their ``title`` and ``content``.

    Malformed lines are quarantined, or raise `lists.MalformedInputError` if ``strict`` is set.
    """
    parsed = parse_lines(lines)
    rejected_rows = filter_rejected_rows(parsed).drop("title", "content")
    if strict:
        raise_if_malformed(rejected_rows)
    else:
        quarantine(
            rejected_rows, resolve_output_folder(lines.sparkSession, output), "lines"
        )
    return accepted(parsed).drop("line_text")


def _resolve_dump_lines(spark: SparkSession, name: str, dump: DumpSource) -> DataFrame:
    return scan_dump(spark, name, dump) if isinstance(dump, str) else dump


def prepare_list(
    spark: SparkSession,
    name: str,
    dump: DumpSource,
    output: str,
    keep_unclosed: bool = False,
) -> DataFrame:
    """Convert a raw dump to a line-delimited list, overwriting earlier output, and return its rows.

    Rows are written unmodified. Plot lists cannot escape ``:::``, so a plot containing it is
    truncated when the file is read; `prepare_catalogue` preserves the full text. Rows that do not
    round-trip are also written to ``quarantine/<list>_lossy``.
    """
    rows, rejected_rows = parse_dump(
        _resolve_dump_lines(spark, name, dump), name, keep_unclosed
    )
    rows = materialize(rows) if name == PLOT else rows
    lines = format_lines(rows, name)
    run_concurrently(
        spark,
        lambda: quarantine(rejected_rows, output, name),
        lambda: quarantine(
            filter_rejected_rows(lines).drop("title", "content"),
            output,
            f"{name}_lossy",
        ),
        lambda: write_lines(lines, f"{output}/lists/{name}"),
    )
    return rows


def _list_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/tables/{name}")


def load_stored_catalogue(
    spark: SparkSession, folder: str, names: Iterable[str] = LISTS
) -> Catalogue:
    """Load the lists that `prepare_catalogue` or `merge_delivery` wrote to ``folder``."""
    return Catalogue({name: _list_table(spark, folder, name).read() for name in names})


def prepare_catalogue(
    spark: SparkSession, dumps: Mapping[str, DumpSource], output: str
) -> Catalogue:
    """Parse raw dumps into stored tables, reusing any table whose dump checksum is unchanged."""

    def prepare_table(name: str) -> DataFrame:
        table = _list_table(spark, output, name)
        lines = _resolve_dump_lines(spark, name, dumps[name])
        checksum = compute_checksum(lines)
        if table.notes.get("source") == checksum:
            log.info("Reusing the finished %s list", name)
        else:
            rows, rejected_rows = parse_dump(lines, name)
            quarantine(rejected_rows, output, name)
            table.replace(rows, source=checksum)
        return table.read()

    return Catalogue(map_concurrently(spark, prepare_table, dumps))


def export_lists(catalogue: Catalogue, output: str) -> DataFrame:
    """Write each list as text files and return the lines as ``list_name`` and ``line_text``.

    Rows that would not round-trip are quarantined.
    """

    def export_list(name: str) -> DataFrame:
        formatted = format_lines(catalogue.lists[name], name)
        quarantine(filter_rejected_rows(formatted).drop("line_text"), output, name)
        write_lines(accepted(formatted), f"{output}/lists/{name}")
        return accepted(formatted).select(F.lit(name).alias("list_name"), "line_text")

    return union_all(
        map_concurrently(catalogue.spark, export_list, catalogue.lists).values()
    )


def merge_delivery(
    spark: SparkSession,
    dumps: Mapping[str, DumpSource],
    output: str,
    base: Catalogue | None = None,
) -> Catalogue:
    """Merge raw dumps into the stored catalogue, adding a ``status`` column.

    Plots are upserted by title and pairs are inserted if absent. Each list is updated atomically
    and records its dump's checksum, so a retry or rerun skips the lists already merged.

    Args:
        dumps: The dumps to merge, keyed by list name.
        output: The folder containing the stored tables.
        base: Initial contents for lists that have no table yet. By default they start empty.
    """
    if not dumps:
        raise ValueError("name at least one dump to merge")

    def merge_list(name: str) -> DataFrame:
        table = _list_table(spark, output, name)
        lines = _resolve_dump_lines(spark, name, dumps[name])
        checksum = compute_checksum(lines)
        if table.notes.get("delivery") == checksum:
            log.info("The %s list already has this delivery", name)
            return table.read()
        incoming_rows, rejected_rows = parse_dump(lines, name)
        quarantine(rejected_rows, output, name)
        if base is None or table.exists():
            existing_rows = table.read_or_empty("title string, content string")
        else:
            existing_rows = base.rows(name)
        merge_fn = upsert_plots if name == PLOT else merge_pairs
        table.replace(
            merge_fn(
                filter_valid_rows(existing_rows), filter_valid_rows(incoming_rows)
            ),
            delivery=checksum,
        )
        return table.read()

    return Catalogue(map_concurrently(spark, merge_list, dumps))
