"""Order-dependent operations on numbered lines that avoid shuffling a whole file to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltag.operators.joins import LookupTable
from reeltag.sources.storage import checkpoint

# Rows per chunk at each level, and the number of levels. With two levels, the top-level window
# over a trillion-line file processes about 60,000 rows.
CHUNK_SIZE, CHUNK_LEVELS = 4096, 2

HEADER_END_PATTERN = r"\A=+\z"


def strip_header(lines: DataFrame, end_pattern: str = HEADER_END_PATTERN) -> DataFrame:
    """Drop each file's lines up to and including the first match of ``end_pattern``, if any."""
    markers = lines.filter(F.col("line_text").rlike(end_pattern))
    header_ends = markers.groupBy("file_name").agg(F.min("line_no").alias("header_end"))
    in_body = F.isnull("header_end") | (F.col("line_no") > F.col("header_end"))
    joined = LookupTable(header_ends, ["file_name"]).join(
        lines, spread_by="line_no", how="left"
    )
    return joined.filter(in_body).select(*lines.columns)


def forward_fill(lines: DataFrame, value: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` earlier in the same file, or null.

    A window fills each chunk of lines independently. The value carried over from preceding chunks
    is computed by recursively forward-filling a much smaller table with one row per chunk.
    """
    return _forward_fill_by_chunk(lines, "line_no", value, output_col, CHUNK_LEVELS)


def _forward_fill_by_chunk(
    df: DataFrame, order_col: str, value: str, output_col: str, level: int
) -> DataFrame:
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    last_value = F.last(value, ignorenulls=True)
    if level == 0:
        return df.withColumn(
            output_col, last_value.over(window.partitionBy("file_name"))
        )
    chunk_col = f"_chunk{level}"
    carry_col = f"_entering{level}"
    keys = ["file_name", chunk_col]
    df = df.withColumn(chunk_col, F.expr(f"{order_col} div {CHUNK_SIZE}"))
    last_in_chunk = F.max_by(value, F.when(F.isnotnull(value), F.col(order_col)))
    chunks = df.groupBy(*keys).agg(last_in_chunk.alias(value))
    if level == CHUNK_LEVELS:
        # The recursive calls read this table several times; checkpoint to avoid rescanning the lines.
        chunks = checkpoint(chunks)
    chunks = _forward_fill_by_chunk(chunks, chunk_col, value, carry_col, level - 1)
    return (
        df.withColumn(output_col, last_value.over(window.partitionBy(*keys)))
        .join(chunks.select(*keys, carry_col).hint("merge"), keys)
        .withColumn(output_col, F.coalesce(output_col, carry_col))
        .drop(chunk_col, carry_col)
    )
