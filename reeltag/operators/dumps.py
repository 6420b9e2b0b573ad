"""Parse the numbered lines of raw dumps into list rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.config import ACTORS, PLOT
from reeltag.functions.text import strip_line_end
from reeltag.operators.joins import LookupTable
from reeltag.operators.lists import (
    INVALID_TEXT,
    accepted,
    parse_lines,
    filter_rejected_rows,
)
from reeltag.operators.ordered import forward_fill, strip_header
from reeltag.sources.storage import materialize

# Line prefixes in a plot dump: record terminator, title and plot text.
CLOSING_TAG = "-"
TITLE_TAG = "MV:"
TEXT_TAG = "PL:"
PAYLOAD_START = 5

# Field delimiter in an actor dump: a tab, or two or more whitespace characters.
CREDIT_SEPARATOR = r"\s{2,}|\t"

# Placeholder actor name for a line with invalid UTF-8. Real names never contain a delimiter.
UNREADABLE_NAME_SENTINEL = "\t"

LINE = ("file_name", "line_no")
RECORD = ("file_name", "record")

# A record's ID is the line number of the preceding separator. A file's first record uses this ID.
FIRST_RECORD_ID = -(2**63)


class ParsedDump(NamedTuple):
    """The result of parsing a dump. Both DataFrames keep the source ``file_name`` and ``line_no``.

    Attributes:
        rows: Valid rows, with ``title`` and ``content``.
        flawed: Rejected lines, with ``line_text`` and the rejection ``reason``.
    """

    rows: DataFrame
    flawed: DataFrame


def parse_dump(lines: DataFrame, name: str, keep_unclosed: bool = False) -> ParsedDump:
    """Parse the raw dump of the named list. ``keep_unclosed`` applies only to plots."""
    if name == PLOT:
        return assemble_plots(lines, keep_unclosed)
    body = strip_header(lines).withColumn("list_name", F.lit(name))
    parsed = fill_down_credits(body) if name == ACTORS else parse_lines(body)
    rejected = filter_rejected_rows(parsed)
    if name == ACTORS:
        rejected = LookupTable(rejected.select(*LINE, "reason"), LINE).join(
            lines, spread_by="line_no"
        )
    valid_rows = accepted(parsed).select(*LINE, "title", "content")
    return ParsedDump(valid_rows, rejected.select(*LINE, "line_text", "reason"))


def fill_down_credits(lines: DataFrame) -> DataFrame:
    """Return one row per credit from an actor dump, which names actors only on their first line.

    The actor, in ``content``, is forward-filled across empty lines but not across files. A credit
    before any name gets the ``reason`` ``no_actor``. A credit gets `INVALID_TEXT` if its own line
    or its actor's line is not valid UTF-8.
    """
    fields = lines.withColumn("fields", F.split("line_text", CREDIT_SEPARATOR, 3))
    name, title = (F.nullif(F.get("fields", index), F.lit("")) for index in (0, 1))
    is_utf8 = F.is_valid_utf8("line_text")
    name = F.when(is_utf8 | name.isNull(), name).otherwise(UNREADABLE_NAME_SENTINEL)
    parsed = fields.select(
        *LINE, name.alias("name"), title.alias("title"), is_utf8.alias("is_text")
    )
    actor = F.coalesce("name", "earlier_name")
    credits = forward_fill(parsed, "name", "earlier_name").filter(F.isnotnull("title"))
    is_readable = F.col("is_text") & (actor != UNREADABLE_NAME_SENTINEL)
    reason = (
        F.when(actor.isNull(), "no_actor")
        .when(~is_readable, INVALID_TEXT)
        .alias("reason")
    )
    return materialize(credits.select(*LINE, "title", actor.alias("content"), reason))


def parse_tagged_lines(lines: DataFrame) -> DataFrame:
    """Parse a plot dump's tagged lines into ``tag`` and ``payload`` (null for closing lines)."""
    return _filter_and_tag_lines(lines).select(*LINE, "tag", "payload")


def _filter_and_tag_lines(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    is_closing = text.startswith(CLOSING_TAG)
    return lines.filter(
        is_closing | text.startswith(TITLE_TAG) | text.startswith(TEXT_TAG)
    ).withColumns(
        {
            "tag": F.when(is_closing, CLOSING_TAG).otherwise(
                F.substring(text, 1, len(TITLE_TAG))
            ),
            "payload": F.when(
                ~is_closing, F.substr(strip_line_end(text), F.lit(PAYLOAD_START))
            ),
        }
    )


def _canonical_line() -> Column:
    return F.concat_ws(" ", "tag", "payload")


def assign_record_ids(lines: DataFrame) -> DataFrame:
    """Return the `parse_tagged_lines` rows with a ``record`` ID. Records include their closing line.

    The few title and text lines that cannot be reconstructed from their tag and payload keep their
    original text in ``unusual_line``.
    """
    is_closing = F.col("tag") == CLOSING_TAG
    tagged = _filter_and_tag_lines(lines).select(
        *LINE,
        "tag",
        "payload",
        F.when(~is_closing, F.nullif("line_text", _canonical_line())).alias(
            "unusual_line"
        ),
        F.when(is_closing, F.col("line_no")).alias("closed_at"),
    )
    filled = forward_fill(tagged, "closed_at", "record")
    return filled.withColumn(
        "record", F.coalesce("record", F.lit(FIRST_RECORD_ID))
    ).drop("closed_at")


def audit_records(records: DataFrame) -> DataFrame:
    """Validate each record from `assign_record_ids` using counts, without collecting its text.

    Returns the record's first ``line_no``, ``n_titles``, ``n_plot_lines`` and a ``status`` that is
    either ``good`` or the first failed check.
    """
    is_title = F.col("tag") == TITLE_TAG
    is_text = F.col("tag") == TEXT_TAG
    line_no = F.col("line_no")
    has_payload = F.col("payload") != ""
    n_titles = F.count_if(is_title)
    status = (
        F.when(n_titles == 0, "no_title")
        .when(n_titles > 1, "several_titles")
        .when(F.min(F.when(is_title, line_no)) > F.min(line_no), "plot_first")
        .when(F.count_if(is_title & has_payload) == 0, "empty_title")
        .when(F.count_if(is_text & has_payload) == 0, "no_plot")
        .when(
            F.count_if(~F.is_valid_utf8(F.coalesce("unusual_line", "payload"))) > 0,
            INVALID_TEXT,
        )
        .when(F.count_if(F.col("tag") == CLOSING_TAG) == 0, "unclosed")
        .otherwise("good")
    )
    audited = records.groupBy(*RECORD).agg(
        F.min(line_no).alias("line_no"),
        n_titles.alias("n_titles"),
        F.count_if(is_text).alias("n_plot_lines"),
        status.alias("status"),
    )
    return audited.filter(F.col("n_titles") + F.col("n_plot_lines") > 0)


def assemble_plots(lines: DataFrame, keep_unclosed: bool = False) -> ParsedDump:
    """Build one title and plot per valid record, appending a space to each text line.

    Text is collected only after validation, so a file with missing separators does not become one
    oversized group. With ``keep_unclosed``, the end of a file also terminates a record.
    """
    records = materialize(assign_record_ids(lines))
    is_valid = F.col("status").isin(["good", "unclosed"] if keep_unclosed else ["good"])
    invalid_records = audit_records(records).filter(~is_valid)
    rejection_lookup = LookupTable(
        invalid_records.select(*RECORD, F.col("status").alias("reason")), RECORD
    )
    content_lines = records.filter(F.col("tag") != CLOSING_TAG)
    payloads = F.sort_array(F.collect_list(F.struct("line_no", "payload")))["payload"]
    valid_records = (
        rejection_lookup.join(content_lines, spread_by="line_no", how="left_anti")
        .groupBy(*RECORD)
        .agg(F.min("line_no").alias("line_no"), payloads.alias("pieces"))
    )
    title = F.col("pieces")[0]
    plot = F.concat(
        F.array_join(F.slice("pieces", 2, F.size("pieces")), " "), F.lit(" ")
    )
    rejected = rejection_lookup.join(content_lines, spread_by="line_no")
    line_text = F.coalesce("unusual_line", _canonical_line())
    return ParsedDump(
        valid_records.select(*LINE, title.alias("title"), plot.alias("content")),
        rejected.select(*LINE, line_text.alias("line_text"), "reason"),
    )
