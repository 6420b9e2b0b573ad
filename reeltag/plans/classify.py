"""The main job: train on part of the labelled titles, test on the rest and report the errors."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reeltag.catalogue import Catalogue
from reeltag.config import ReportStyle, RunOptions
from reeltag.operators.examples import is_test_title, build_title_vectors
from reeltag.operators.metrics import evaluate
from reeltag.operators.models import ModelBank
from reeltag.operators.reports import (
    format_detail_lines,
    order_report_lines,
    format_summary_lines,
)
from reeltag.operators.scoring import compute_genre_differences, score
from reeltag.operators.svm import train
from reeltag.plans.prepare import DumpSource, load_list_lines, prepare_catalogue
from reeltag.sources.storage import checkpoint, materialize
from reeltag.sources.textfiles import print_lines, read_list_files, write_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClassificationRun:
    """Trained models, their input title vectors and their results on the test set.

    If ``stores_margins`` is set, test margins are materialized so that scoring runs only once.
    """

    vectors: DataFrame
    bank: ModelBank
    stores_margins: bool = False

    @property
    def options(self) -> RunOptions:
        return self.bank.options

    @cached_property
    def test_margins(self) -> DataFrame:
        """The held-out titles with their ``genre_flags`` and the margins of each view."""
        margins = score(self.vectors.filter(is_test_title(self.options)), self.bank)
        return materialize(margins) if self.stores_margins else margins

    @cached_property
    def errors(self) -> DataFrame:
        """Error metrics, with one row per genre plus a total row."""
        return checkpoint(evaluate(self.test_margins, self.options))

    def details(self) -> DataFrame:
        """Return one report line per test title."""
        return format_detail_lines(
            compute_genre_differences(self.test_margins, self.options)
        )

    def summary(self, style: ReportStyle = ReportStyle()) -> DataFrame:
        """Return numbered report lines for each genre, the exact matches and the total."""
        return format_summary_lines(self.errors, self.options.genres, style)

    def report(
        self, style: ReportStyle = ReportStyle(), folder: str | None = None
    ) -> None:
        """Write the report as text files to ``folder``, or print it if ``folder`` is None."""
        lines = order_report_lines(
            self.summary(style), self.details() if style.details else None
        )
        if folder is None:
            print_lines(lines)
        else:
            write_lines(lines, folder)


def build_vectors(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Read the lists once and materialize the title vectors used by all downstream steps."""
    log.info("Building vectors for %s", options)
    return materialize(build_title_vectors(catalogue, options))


def fit(catalogue: Catalogue, options: RunOptions = RunOptions()) -> ClassificationRun:
    """Train one SVM per genre and view without generating a report."""
    vectors = build_vectors(catalogue, options)
    return ClassificationRun(vectors, train(vectors, options))


def classify(
    catalogue: Catalogue,
    options: RunOptions = RunOptions(),
    style: ReportStyle = ReportStyle(),
    output: str | None = None,
) -> ClassificationRun:
    """Train, evaluate and write the report to ``output/report``, or print it by default."""
    run = replace(fit(catalogue, options), stores_margins=style.details)
    run.report(style, output and f"{output}/report")
    return run


def classify_lines(
    lines: DataFrame,
    options: RunOptions = RunOptions(),
    style: ReportStyle = ReportStyle(),
    output: str | None = None,
    strict: bool = False,
) -> ClassificationRun:
    """Run `classify` on unparsed rows with ``list_name`` and ``line_text`` columns.

    Malformed lines are written to ``output/quarantine``, or fail the job if ``strict`` is set.
    """
    rows = load_list_lines(lines, output, strict)
    return classify(
        Catalogue.from_rows(rows, options.needed_lists), options, style, output
    )


def classify_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    options: RunOptions = RunOptions(),
    style: ReportStyle = ReportStyle(),
    output: str | None = None,
    strict: bool = False,
) -> ClassificationRun:
    """Run `classify_lines` on files keyed by list name. Only the required lists are read."""
    lines = read_list_files(spark, {name: paths[name] for name in options.needed_lists})
    return classify_lines(lines, options, style, output, strict)


def classify_dumps(
    spark: SparkSession,
    dumps: Mapping[str, DumpSource],
    output: str,
    options: RunOptions = RunOptions(),
    style: ReportStyle = ReportStyle(csv=True),
) -> ClassificationRun:
    """Run `classify` on raw dumps, reusing any lists in ``output`` built from the same dumps."""
    if missing := [name for name in options.needed_lists if name not in dumps]:
        raise ValueError(f"no dump given for {', '.join(missing)}")
    required_dumps = {name: dumps[name] for name in options.needed_lists}
    return classify(
        prepare_catalogue(spark, required_dumps, output), options, style, output
    )
