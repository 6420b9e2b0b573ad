"""Parse and serialise the four line-delimited list formats.

``plot`` lines have the form ``title:::plot``. The others have two tab-separated fields:
``keywords`` and ``genres`` put the title first, ``actors`` puts it second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.config import ACTORS, LISTS, PLOT
from reeltag.functions.text import is_filled

PLOT_SEPARATOR, TAB = ":::", "\t"

# Rejection reason for invalid UTF-8, which usually means the file uses a different encoding.
INVALID_TEXT = "invalid_utf8"


class MalformedInputError(ValueError):
    """Raised for a malformed line or record when the job is set to fail rather than quarantine it."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``title``, ``content`` and ``reason`` to rows of ``list_name`` and ``line_text``.

    ``reason`` is null for a well-formed line and otherwise names the first failed check. Fields
    after the second are dropped, and values are not trimmed.
    """
    list_name = F.col("list_name")
    text = F.col("line_text")
    separator = F.when(list_name == PLOT, PLOT_SEPARATOR).otherwise(TAB)

    def extract_first_field(column: Column) -> Column:
        return F.call_function("substring_index", column, separator, F.lit(1))

    first = extract_first_field(text)
    remainder = F.substr(text, F.length(first) + F.length(separator) + 1)
    second = extract_first_field(
        F.when(list_name == PLOT, remainder).otherwise(F.ltrim(remainder, F.lit(TAB)))
    )
    reason = (
        F.when(~list_name.isin(*LISTS), "unknown_list")
        .when(~is_filled(text), "empty_line")
        .when(~F.is_valid_utf8(text), INVALID_TEXT)
        .when(~text.contains(separator), "no_separator")
        .when(~is_filled(first), "blank_first_field")
        .when(~is_filled(second), "blank_second_field")
    )
    return lines.withColumns(
        {
            "title": F.when(list_name == ACTORS, second).otherwise(first),
            "content": F.when(list_name == ACTORS, first).otherwise(second),
            "reason": reason,
        }
    )


def format_lines(df: DataFrame, list_name: str) -> DataFrame:
    """Add ``line_text`` and ``reason`` to rows of ``title`` and ``content`` from the given list.

    The formats do not support escaping, so ``reason`` is set for rows that would not round-trip.
    """
    title, content = F.col("title"), F.col("content")
    separator = PLOT_SEPARATOR if list_name == PLOT else TAB
    first, second = (content, title) if list_name == ACTORS else (title, content)
    text = F.concat(first, F.lit(separator), second)
    is_ambiguous = (F.substring_index(text, separator, 1) != first) | second.contains(
        separator
    )
    reason = (
        F.when(~(is_filled(title) & is_filled(content)), "blank_field")
        .when(text.contains("\r") | text.contains("\n"), "line_break")
        .when(is_ambiguous, "separator_in_field")
    )
    return df.withColumns({"line_text": text, "reason": reason})


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``, dropping that column."""
    return df.filter(F.isnull("reason")).drop("reason")


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.filter(F.isnotnull("reason"))


def raise_if_malformed(malformed_df: DataFrame) -> None:
    """Raise `MalformedInputError` with an example row if ``malformed_df`` is not empty."""
    if example := malformed_df.first():
        raise MalformedInputError(f"malformed input: {example.asDict()}")
