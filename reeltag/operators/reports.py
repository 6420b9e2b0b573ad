"""Formatting and parsing of error report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.config import TOTAL, ReportStyle
from reeltag.functions.genres import genre_to_index
from reeltag.operators.metrics import RATE_COLUMNS

# Report line formats. Stored reports and downstream tools depend on these.
DETAIL_FORMAT = (
    "%s: correctly classified: [%s] | not classified: [%s] | too much classified: [%s]"
)
PROSE_FORMAT = (
    "%s: false-positives: %d (%f) | false-negatives: %d (%f)"
    " | %d wrong classifications (%f) | right classifications: %d (%f)"
)
CSV_FORMAT = "%s,%d,%f,%d,%f,%d,%f,%d,%f"
EXACT_MATCH_FORMAT = "## Total: %d of %d (%f) movies completely correctly classified ##"

# Regexes for parsing the formats above, and the folder name for each run of a sweep.
DETAIL_PATTERN = (
    r"(?s)\A(.+): correctly classified: \[([^\[\]]*)\] \| not classified: \[([^\[\]]*)\]"
    r" \| too much classified: \[([^\[\]]*)\]\z"
)
CSV_PATTERN = r"\A[^,]+(,-?[0-9]{1,15},-?[0-9]\.[0-9]{6}){4}\z"
PROSE_PATTERN = (
    r"\A(?:## )?([^,]+): false-positives: (\S+) \((\S+)\) \| false-negatives: (\S+) \((\S+)\)"
    r" \| (\S+) wrong classifications \((\S+)\) \| right classifications: (\S+) \((\S+)\)(?: ##)?\z"
)
EXACT_MATCH_PATTERN = (
    r"\A## Total: ([0-9]{1,15}) of ([0-9]{1,15}) \([0-9][.,][0-9]{6}\)"
    r" movies completely correctly classified ##\z"
)
RUN_FOLDER_FORMAT = "res%d"
RUN_FOLDER_PATTERN = r"\Ares(0|[1-9][0-9]{0,5})\z"

# The eight metrics in a genre line, in order.
METRICS = tuple(name for pair in RATE_COLUMNS.items() for name in pair)
DETAIL_COLUMNS = ("correct_genres", "missed_genres", "extra_genres")
RUN_KEYS = ("experiment", "iterations")


def format_detail_lines(differences: DataFrame) -> DataFrame:
    """Format one detail line per title as ``section``, ``subject`` and ``line_text``."""
    genre_lists = (F.array_join(name, ",") for name in DETAIL_COLUMNS)
    return differences.select(
        F.lit("detail").alias("section"),
        F.col("title").alias("subject"),
        F.format_string(DETAIL_FORMAT, "title", *genre_lists).alias("line_text"),
    )


def format_summary_lines(
    errors: DataFrame,
    genres: Sequence[str],
    style: ReportStyle,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Format an error table as ``line_no``, ``section``, ``subject`` and ``line_text``.

    The sections are ``genre`` (one line per genre, in the given order), ``exact`` and ``total``.
    """
    n, is_total = F.col("n"), F.col("genre") == TOTAL
    if style.legacy_right:
        legacy_n_right = F.when(is_total, F.col("n_right")).otherwise(
            n - 2 * F.col("fn")
        )
        errors = errors.withColumn("n_right", legacy_n_right)

    def divide_or_nan(count_col: str, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(count_col, denominator), F.lit(float("nan")))

    def build_line(line_no: Column | int, section: str, text: Column) -> Column:
        return F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(section).alias("section"),
            F.col("genre").alias("subject"),
            text.alias("line_text"),
        )

    metric_cols = [
        col for name in RATE_COLUMNS for col in (F.col(name), divide_or_nan(name, n))
    ]
    genre_format = CSV_FORMAT if style.csv else PROSE_FORMAT
    n_test = F.expr(f"n div {len(genres)}")
    exact_cols = ("n_exact", n_test, divide_or_nan("n_exact", n_test))
    exact_format = EXACT_MATCH_FORMAT.replace(
        ReportStyle.noun, style.noun.replace("%", "%%")
    )
    genre_text = F.format_string(genre_format, "genre", *metric_cols)
    total_text = genre_text if style.csv else F.format_string("## %s ##", genre_text)
    footer_lines = F.array(
        build_line(
            len(genres) + 1, "exact", F.format_string(exact_format, *exact_cols)
        ),
        build_line(len(genres) + 2, "total", total_text),
    )
    genre_lines = F.array(
        build_line(genre_to_index(F.col("genre"), genres) + 1, "genre", genre_text)
    )
    return errors.select(
        *keys, F.inline(F.when(is_total, footer_lines).otherwise(genre_lines))
    )


def order_report_lines(
    summary: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return ``line_text`` from the existing detail partitions, then one sorted summary partition."""
    sorted_summary = (
        summary.coalesce(1).sortWithinPartitions("line_no").select("line_text")
    )
    return (
        sorted_summary
        if details is None
        else details.select("line_text").unionByName(sorted_summary)
    )


def extract_run_lines(lines: DataFrame) -> DataFrame:
    """Keep report lines from run folders and parse ``iterations`` from the folder name."""
    run_lines = lines.filter(F.col("run_folder").rlike(RUN_FOLDER_PATTERN))
    iterations = F.regexp_extract("run_folder", RUN_FOLDER_PATTERN, 1).try_cast("int")
    return run_lines.withColumn("iterations", iterations)


def convert_prose_to_csv(line: Column) -> Column:
    """Convert a genre or total line from prose to CSV, leaving other lines unchanged."""
    return F.regexp_replace(
        line, PROSE_PATTERN, ",".join(f"${n}" for n in range(1, 10))
    )


def _first_line() -> Column:
    """Select a group's first ``line`` by file and line number to deduplicate retried runs."""
    return F.min_by("line_text", F.struct("file_name", "line_no")).alias("line")


def parse_genre_lines(lines: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Parse the eight metrics, as written, from the first valid CSV line per run and ``genre``."""
    genre = F.substring_index("line_text", ",", 1)
    valid_lines = lines.filter(
        genre.isin(*genres) & F.col("line_text").rlike(CSV_PATTERN)
    )
    deduplicated = valid_lines.groupBy(*RUN_KEYS, genre.alias("genre")).agg(
        _first_line()
    )
    split_lines = deduplicated.withColumn("fields", F.split("line", ","))
    metric_cols = (
        F.get("fields", idx)
        .cast("long" if name in RATE_COLUMNS else "double")
        .alias(name)
        for idx, name in enumerate(METRICS, start=1)
    )
    return split_lines.select(*RUN_KEYS, "genre", *metric_cols)


def parse_exact_match_lines(
    lines: DataFrame, noun: str = ReportStyle.noun
) -> DataFrame:
    """Parse ``n_exact`` and ``n_test`` from each run's first exact-match line with test titles."""
    pattern = EXACT_MATCH_PATTERN.replace(ReportStyle.noun, rf"\Q{noun}\E")

    def extract_count(line_col: str, group: int) -> Column:
        return F.regexp_extract(line_col, pattern, group).try_cast("long")

    exact_lines = lines.filter(
        F.col("line_text").startswith("##") & (extract_count("line_text", 2) > 0)
    )
    deduplicated = exact_lines.groupBy(*RUN_KEYS).agg(_first_line())
    n_exact = extract_count("line", 1)
    n_test = extract_count("line", 2)
    return deduplicated.select(
        *RUN_KEYS, n_exact.alias("n_exact"), n_test.alias("n_test")
    )


def parse_detail_lines(lines: DataFrame) -> DataFrame:
    """Parse three deduplicated genre lists from the first detail line per run and ``title``."""
    text = F.col("line_text")
    title = F.regexp_extract(text, DETAIL_PATTERN, 1).alias("title")
    details = lines.filter(text.endswith("]") & text.rlike(DETAIL_PATTERN))
    deduplicated = details.groupBy(*RUN_KEYS, title).agg(_first_line())

    def extract_genres(group: int) -> Column:
        genre_names = F.split(F.regexp_extract("line", DETAIL_PATTERN, group), ",")
        return F.array_distinct(F.array_remove(genre_names, ""))

    genre_lists = (
        extract_genres(group).alias(name)
        for group, name in enumerate(DETAIL_COLUMNS, start=2)
    )
    return deduplicated.select(*RUN_KEYS, "title", *genre_lists)
